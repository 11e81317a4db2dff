"""Pfair schedules (Baruah et al., 1996) of any length, computed in parallel over slot ranges.

For a source with share w, block j (zero-based) is released at slot floor(j / w) and must be
scheduled before slot ceil((j + 1) / w). Earliest-deadline-first scheduling meets every deadline,
so after any t slots each source's block count differs from t * w by less than one. Ties go to the
lowest source index. Weights are arbitrary-precision integers, so there is no rounding error.

A range does not need the schedule of earlier ranges. At its start, each source has at most one
open block (released but not yet due), and the only state required is which of these are pending.
This is derived from the backlog, the number of pending blocks, which equals releases minus elapsed
slots regardless of scheduling order.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from heapq import heappop, heappush
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Number of slots a task computes at a time. Does not affect the resulting schedule.
RANGE_SLOTS = 50_000


def pfair_schedule(
    spark: SparkSession,
    weights: Sequence[int],
    n_slots: int,
    range_slots: int = RANGE_SLOTS,
) -> DataFrame:
    """Return `source_no` (index in `weights`), `block_no`, `release` and `deadline` per `slot`."""
    # Each range scans every source once, which would dominate the runtime of a shorter range.
    step = max(range_slots, len(weights))
    end = n_slots if weights else 0
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_partitions = max(1, min(n_partitions, _ceil_div(end, step)))
    starts = spark.range(0, end, step, n_partitions).toDF("start")

    min_backlogs = _expand_ranges(
        starts.filter("start > 0"),
        lambda start: (
            (start, *row) for row in compute_min_backlogs(weights, start - step, start)
        ),
        ("start", "source_no", "block_no", "low"),
    )
    block_window = Window.partitionBy("source_no", "block_no").orderBy("start")
    open_blocks = (
        min_backlogs.withColumn("low", F.min("low").over(block_window))
        .groupBy("start")
        .agg(F.collect_list(F.array("low", "source_no")).alias("lows"))
    )
    return _expand_ranges(
        starts.join(open_blocks.hint("merge"), "start", "left").repartition(
            n_partitions
        ),
        lambda start, lows: pfair_slots(
            weights, start, min(start + step, end), lows or ()
        ),
        ("source_no", "block_no", "release", "deadline", "slot"),
    )


def pfair_slots(
    weights: Sequence[int],
    start: int,
    stop: int,
    min_backlogs: Iterable[Sequence[int]] = (),
) -> Iterator[tuple[int, ...]]:
    """Yield (source, block, release, deadline, slot) for each slot in [`start`, `stop`).

    `min_backlogs` holds a (minimum backlog since release, source) pair for each block open at
    `start`. That minimum bounds how many of the blocks released no later than this one can still
    be pending, and the pending blocks are those with the latest deadlines.
    """
    total_weight, ready_heap = sum(weights), []

    def release_block(source: int, block: int) -> None:
        heappush(
            ready_heap,
            (_ceil_div((block + 1) * total_weight, weights[source]), source, block),
        )

    for min_backlog, source in sorted(min_backlogs):
        release_block(source, start * weights[source] // total_weight)
        if len(ready_heap) > min_backlog:
            heappop(ready_heap)
    idle_sources = set(range(len(weights))) - {source for _, source, _ in ready_heap}
    next_blocks = (
        (source, _ceil_div(start * weights[source], total_weight))
        for source in idle_sources
    )
    release_heap = sorted(
        (block * total_weight // weights[source], source, block)
        for source, block in next_blocks
    )

    for slot in range(start, stop):
        while release_heap and release_heap[0][0] <= slot:
            release_block(*heappop(release_heap)[1:])
        deadline, source, block = heappop(ready_heap)
        yield source, block, block * total_weight // weights[source], deadline, slot
        heappush(
            release_heap,
            ((block + 1) * total_weight // weights[source], source, block + 1),
        )


def compute_min_backlogs(
    weights: Sequence[int], start: int, stop: int
) -> Iterator[tuple[int, ...]]:
    """Yield (source, block, minimum backlog in the range while open) per block open at `stop`."""
    total_weight, initial_backlog, deltas = sum(weights), -start, [-1] * (stop - start)
    for weight in weights:
        first_block = _ceil_div(start * weight, total_weight)
        initial_backlog += first_block
        for block in range(first_block, _ceil_div(stop * weight, total_weight)):
            deltas[block * total_weight // weight - start] += 1
    backlogs = [initial_backlog + delta for delta in accumulate(deltas)]
    suffix_min = list(accumulate(reversed(backlogs), min))[::-1]
    for source, weight in enumerate(weights):
        block, is_open = divmod(stop * weight, total_weight)
        if is_open:
            yield source, block, suffix_min[
                max(block * total_weight // weight - start, 0)
            ]


def _expand_ranges(
    ranges: DataFrame,
    generate_rows: Callable[..., Iterable[Sequence[int]]],
    names: Sequence[str],
) -> DataFrame:
    """Flat-map each range to integer rows, passing its columns to `generate_rows` by keyword."""

    def expand_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_idx in range(len(batch)):
                (kwargs,) = batch.slice(row_idx, 1).to_pylist()
                if columns := [
                    pa.array(c, pa.int64()) for c in zip(*generate_rows(**kwargs))
                ]:
                    yield pa.record_batch(columns, names=names)

    return ranges.mapInArrow(
        expand_batches, ", ".join(f"{name} long" for name in names)
    )


def _ceil_div(a: int, b: int) -> int:
    return -(-a // b)
