"""Compute corpus-wide n-gram statistics and join them back to the source documents.

A corpus has about as many n-grams as words, so shuffling one row per n-gram would move several
times the size of the text. Instead, documents are stored as tokenised blocks of a few megabytes:

1. Each block pre-aggregates its n-grams and hash-partitions them into buckets, emitting one
   request row per bucket.
2. Each bucket, which is one partition of the corpus-wide table, reduces its requests by key
   and joins the totals back to the request rows.
3. The responses are cogrouped with their block, where each word's n-gram total is looked up.

An n-gram is shuffled once per block regardless of its frequency, so common words, repeated
passages and duplicate documents do not cause task skew.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from larder.llm.arrays import (
    to_binary_array,
    from_binary_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    serialise_arrays,
    find_run_starts,
    deserialise_arrays,
)
from larder.llm.frames import get_shuffle_partitions, stage, total, use_small_batches
from larder.llm.words import Words

KEYS_PER_BUCKET = 1_000_000
# Target number of words per post-shuffle task, about 128 MB of keys and values.
WORDS_PER_TASK = 8_000_000

_REQUESTS = "block long, bucket long, keys binary, values binary"
_ANSWERS = "block long, bucket long, shared binary, totals binary"


class Block(NamedTuple):
    """A batch of complete documents: their tokenised text and a struct of their other columns."""

    words: Words
    documents: pa.StructArray


class Totals(NamedTuple):
    """A mask of the block's keys that also occur in other blocks, and their corpus-wide values."""

    shared: np.ndarray
    values: np.ndarray

    def complete(self, local_values: np.ndarray) -> np.ndarray:
        """Return the corpus-wide value of every key, using the local value for unshared keys."""
        values = local_values.astype(np.int64)
        values[self.shared] = self.values
        return values


Entries = Callable[[Block], tuple[np.ndarray, np.ndarray]]
BlockFunction = Callable[[Block, list[Totals]], Mapping[str, np.ndarray | pa.Array]]


@dataclass(frozen=True)
class WordBlocks:
    """A tokenised corpus staged in shared storage, so every pass and retry sees the same blocks."""

    table: DataFrame
    n_words: int

    @classmethod
    def of(cls, docs: DataFrame) -> Self:
        """Tokenise `text` into blocks, preserving the other columns (at least one is required)."""
        use_small_batches(docs.sparkSession)
        packed = docs.mapInArrow(_pack_blocks, "n_words long, payload binary")
        table = stage(
            packed.withColumn("block", F.monotonically_increasing_id()), "none"
        )
        return cls(table, total(table, "n_words"))

    def beside(self, other: Self) -> Self:
        """Union two corpora created by `of`, preserving this corpus's block IDs."""
        renumbered = other.table.withColumn("block", -1 - F.col("block"))
        return type(self)(
            self.table.unionByName(renumbered), self.n_words + other.n_words
        )

    def reduce_by_key(
        self, entries: Entries, combine: np.ufunc, waves: int = 1
    ) -> DataFrame:
        """Reduce values by key across all blocks and stage the responses for `map_with`.

        `entries` returns a block's distinct 64-bit hashes in ascending order, and their values.
        Buckets are processed in `waves` rounds; more rounds take more passes but use less disk.
        """
        n_buckets = max(
            get_shuffle_partitions(self.table),
            math.ceil(self.n_words / KEYS_PER_BUCKET),
        )

        def build_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block_id, payload in zip(
                    batch["block"].to_pylist(), batch["payload"]
                ):
                    yield _build_bucket_requests(
                        block_id, *entries(_load(payload)), n_buckets
                    )

        def aggregate_bucket(requests: pa.Table) -> pa.Table:
            return _aggregate_requests(requests, combine)

        requests = self.table.mapInArrow(build_requests, _REQUESTS)
        requests_by_wave = (
            requests.where(F.col("bucket") % waves == wave) for wave in range(waves)
        )
        buckets = (
            self._grouped(wave_requests, "bucket") for wave_requests in requests_by_wave
        )
        responses = [
            stage(grouped.applyInArrow(aggregate_bucket, _ANSWERS))
            for grouped in buckets
        ]
        return reduce(DataFrame.unionByName, responses)

    def map_with(
        self, responses: Sequence[DataFrame], function: BlockFunction, schema: str
    ) -> DataFrame:
        """Apply `function` to each block and its totals from each DataFrame in `responses`."""
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
        n_passes = len(responses)

        def map_block(blocks: pa.Table, rows: pa.Table) -> pa.Table:
            if not len(blocks):
                return arrow_schema.empty_table()
            totals = [
                _assemble_totals(rows.filter(pc.equal(rows["pass"], n)))
                for n in range(n_passes)
            ]
            return pa.table(function(_load(blocks["payload"][0]), totals)).cast(
                arrow_schema
            )

        tagged_responses = (
            df.withColumn("pass", F.lit(n)) for n, df in enumerate(responses)
        )
        by_block = self._grouped(
            reduce(DataFrame.unionByName, tagged_responses), "block"
        )
        return (
            self._grouped(self.table, "block")
            .cogroup(by_block)
            .applyInArrow(map_block, schema)
        )

    def _grouped(self, rows: DataFrame, key: str) -> GroupedData:
        """Group by `key`, repartitioning if there are too few shuffle partitions for the corpus."""
        n_partitions = math.ceil(self.n_words / WORDS_PER_TASK)
        if n_partitions > get_shuffle_partitions(rows):
            rows = rows.repartition(n_partitions, key)
        return rows.groupBy(key)


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = Words.split(batch["text"])
        payload = serialise_arrays(
            documents=batch.drop_columns("text").to_struct_array(), **vars(words)
        )
        yield pa.record_batch({"n_words": [len(words.ids)], "payload": [payload]})


def _load(payload: pa.Scalar) -> Block:
    arrays = deserialise_arrays(payload.as_buffer())
    words = Words(
        arrays["vocabulary"], arrays["ids"].to_numpy(), arrays["lengths"].to_numpy()
    )
    return Block(words, arrays["documents"])


def _build_bucket_requests(
    block: int, keys: np.ndarray, values: np.ndarray, n_buckets: int
) -> pa.RecordBatch:
    buckets = ((keys >> 32) * n_buckets >> 32).view(np.int64)
    starts = find_run_starts(buckets)
    offsets = np.append(starts, len(keys))
    return pa.record_batch(
        {
            "block": np.full(len(starts), block),
            "bucket": buckets[starts],
            "keys": to_binary_array(keys, offsets),
            "values": to_binary_array(values.astype(np.int64), offsets),
        }
    )


def _aggregate_requests(requests: pa.Table, combine: np.ufunc) -> pa.Table:
    keys, offsets = from_binary_array(requests["keys"], np.uint64)
    values, _ = from_binary_array(requests["values"], np.int64)
    order = np.argsort(keys)
    starts = find_run_starts(keys[order])
    n_blocks = np.diff(starts, append=len(keys))
    totals = combine.reduceat(values[order], starts)

    group_ids = np.empty(len(keys), np.int64)
    group_ids[order] = lengths_to_parent_indices(n_blocks)
    shared = (n_blocks > 1)[group_ids]
    return pa.table(
        {
            "block": requests["block"],
            "bucket": requests["bucket"],
            "shared": to_binary_array(shared, offsets),
            "totals": to_binary_array(
                totals[group_ids[shared]], lengths_to_offsets(shared)[offsets]
            ),
        }
    )


def _assemble_totals(responses: pa.Table) -> Totals:
    ordered = responses.sort_by("bucket")
    shared, _ = from_binary_array(ordered["shared"], np.bool_)
    values, _ = from_binary_array(ordered["totals"], np.int64)
    return Totals(shared, values)
