"""Weighted source mixing with a Pfair schedule (Baruah et al., 1996).

Each source's documents are randomly ordered and split into equal-sized blocks, and each block
fills one slot in the mix. The schedule spans the entire mix and uses unrounded weights, so after
any t slots the block count of a source with weight w differs from t * w by less than one.
"""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.errors import ConfigError
from larder.llm.frames import get_shuffle_partitions, stage, total, unwrap_row, wrap_row
from larder.llm.pfair import pfair_schedule
from larder.operators.small import collect_at_most, create_local_dataframe

# Weights are held in memory and broadcast, so exceeding this many sources raises an error.
MAX_SOURCES = 1_000_000

_RESULT_COLUMNS = ("epoch", "block_no", "release", "deadline", "slot", "position")

Weights = Mapping[str | None, float]


def temperature_weights(
    docs: DataFrame, exponent: float = 0.5, max_epochs: float = 2
) -> Weights:
    """Compute sampling weights proportional to each source's row count raised to `exponent`.

    This upsamples small sources. Weights are capped so that a corpus-sized mix reads each source
    at most about `max_epochs` times. Rows with a null `source` are treated as one source.
    """
    if max_epochs < 1 or not 0 <= exponent <= 1:
        raise ConfigError("the exponent must be in [0, 1] and max_epochs at least 1")
    counts = dict(
        collect_at_most(docs.groupBy("source").count(), MAX_SOURCES, "sources")
    )
    n_rows = sum(counts.values())
    normalizer = math.fsum(n**exponent for n in counts.values())
    weights, remaining = {}, 1.0
    for source, n in sorted(counts.items(), key=lambda item: (item[1], repr(item[0]))):
        weights[source] = min(
            remaining * n**exponent / normalizer, max_epochs * n / n_rows
        )
        remaining = remaining - weights[source]
        normalizer = normalizer - n**exponent
    return weights


def to_integer_weights(weights: Weights) -> dict[str | None, int]:
    """Scale weights to the smallest integers with exactly the same ratios, dropping zeros."""
    if not all(0 <= weight < math.inf for weight in weights.values()):
        raise ConfigError("weights must be finite and not negative")
    rationals = {
        s: Fraction(str(weights[s])) for s in sorted(weights, key=repr) if weights[s]
    }
    total_weight = sum(rationals.values())
    scale = math.lcm(
        *((weight / total_weight).denominator for weight in rationals.values())
    )
    return {
        source: int(weight / total_weight * scale)
        for source, weight in rationals.items()
    }


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    block_size: int = 4,
    length: int | None = None,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Sample a mix in which each `source` keeps its target proportion throughout.

    `block_size` and `length` are measured in documents, or in units of `size` (e.g. tokens) if
    given. `length` defaults to the total size of the weighted sources. Sources larger than their
    share are downsampled, and smaller ones repeat for additional epochs. Documents are never
    split: each belongs to the block it starts in, and a null or non-positive size counts as 1.
    A source is guaranteed to appear only if its share is at least one block. The schedule has one
    row per block, so when using `size`, make blocks roughly as large as a document or larger.

    Returns one row per sample, unordered: the document's columns plus `epoch`, its block's
    `block_no`, `release`, `deadline` and `slot`, and its unique `position` in the mix. Existing
    columns with these names are overwritten. The None key sets the weight of the null source, and
    unweighted sources are excluded. Duplicate rows and null IDs are sampled like any other row,
    and empty input returns an empty result.
    """
    if block_size < 1 or (length or 0) < 0:
        raise ConfigError("the block size must be positive and the length not negative")
    spark = docs.sparkSession
    int_weights = to_integer_weights(weights)
    total_weight = sum(int_weights.values())
    source_rows = [
        (i, name, int_weights[name] / total_weight)
        for i, name in enumerate(int_weights)
    ]
    sources = create_local_dataframe(
        spark, source_rows, "source_no long, name string, share double"
    )

    # Hash rows with a null ID by their content so that they are also distributed across tasks.
    sampling_key = F.coalesce(F.col("doc_id").cast("string"), F.to_json(F.struct("*")))
    doc_size = F.lit(1) if size is None else F.greatest(size, F.lit(1))
    rows = wrap_row(
        docs, size=doc_size.cast("long"), draw=F.xxhash64(F.lit(seed), sampling_key)
    )
    rows = rows.join(
        F.broadcast(sources), F.col("row.source").eqNullSafe(F.col("name"))
    )
    rows_with_offsets, total_size = _with_offsets(rows)
    length = total_size if length is None else length
    schedule = stage(
        pfair_schedule(spark, list(int_weights.values()), -(-length // block_size))
    )

    # Add two blocks of slack: a source is less than one block ahead, and the mix may end mid-block.
    required_size = F.ceil(length * F.col("share")) + 2 * block_size
    epochs = F.sequence(F.lit(0), F.floor(required_size / F.col("source_size")))
    samples = (
        rows_with_offsets.withColumn("epoch", F.explode(epochs))
        .withColumn("offset", F.expr("epoch * source_size + offset"))
        .withColumn("block_no", F.expr(f"offset DIV {block_size}"))
        .join(schedule, ["source_no", "block_no"])
        .withColumn("position", F.expr(f"slot * {block_size} + offset % {block_size}"))
        .filter(F.col("position") < length)
    )
    return unwrap_row(samples, **{name: F.col(name) for name in _RESULT_COLUMNS})


def interleave_sources(
    docs: DataFrame, weights: Weights, block_size: int = 4
) -> DataFrame:
    """Return the `mix_sources` samples sorted by position, with exactly the columns of `docs`."""
    rows = wrap_row(docs, doc_id=F.col("doc_id"), source=F.col("source"))
    return unwrap_row(mix_sources(rows, weights, block_size).orderBy("position"))


def _with_offsets(rows: DataFrame) -> tuple[DataFrame, int]:
    """Add `source_size` and each row's `offset` within its source, ordered by the `draw` hash.

    Each source is bucketed by the leading bits of the hash so that no task sorts an entire source.
    Also returns the total size of all sources.
    """
    bucket_bits = (4 * get_shuffle_partitions(rows)).bit_length()
    bucketed = rows.withColumn("slice", F.shiftright("draw", 64 - bucket_bits))
    source_window = Window.partitionBy("source_no")
    bucket_sizes = stage(
        bucketed.groupBy("source_no", "slice")
        .agg(F.sum("size").alias("slice_size"))
        .withColumn(
            "slice_end", F.sum("slice_size").over(source_window.orderBy("slice"))
        )
        .withColumn("source_size", F.sum("slice_size").over(source_window))
    )
    bucket_window = Window.partitionBy("source_no", "slice").orderBy("draw", "size")
    running_size = F.sum("size").over(
        bucket_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    offset = F.expr("slice_end - slice_size - size") + running_size
    result = bucketed.join(bucket_sizes, ["source_no", "slice"]).withColumn(
        "offset", offset
    )
    return result, total(bucket_sizes, "slice_size")
