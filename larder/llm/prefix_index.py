"""Index-level skipping: probe posting lists without scanning entries that cannot match.

Each token's posting list is split into blocks by set size, and each block is sorted by ascending
token position within the set. An entry's `reach` is the largest set size it can match, and it
decreases as the position increases. A probe therefore prunes blocks whose set size exceeds its own
`reach`, and stops scanning each remaining block at the first entry whose `reach` is below the
probe's set size.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.arrays import (
    list_lengths,
    lengths_to_parent_indices,
    ranges,
    find_run_starts,
)
from larder.llm.frames import replicate_to_tiles, salt_large_groups

# Longer posting lists are salted into buckets, and each pair of buckets is probed separately.
LIST_ENTRIES = 512

_PROBES_AT_ONCE = 2048
# Exceeds any `size` or `reach`, so the composite key id * _STRIDE + value sorts by (id, value).
_STRIDE = 1 << 40


def find_candidate_pairs(families: DataFrame) -> DataFrame:
    """Return the distinct family pairs (`a` < `b`) that may contain a pair of similar sets."""
    posting = F.inline(F.arrays_zip("prefix.token", "prefix.size", "prefix.reach"))
    postings = families.select("family", posting.alias("token", "size", "reach"))
    salted = salt_large_groups(
        postings, ["token"], F.lit(1 / LIST_ENTRIES), F.col("family")
    )
    posting_lists = (
        replicate_to_tiles(salted)
        .groupBy("token", "low", "high")
        .agg(F.collect_list(F.struct("family", "size", "reach")).alias("entries"))
        .filter(F.size("entries") > 1)
    )
    return (
        posting_lists.select("entries")
        .mapInArrow(_probe_batches, "a long, b long")
        .distinct()
    )


def probe_postings(
    list_ids: np.ndarray, sizes: np.ndarray, max_sizes: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (probe indices, match indices) for entries in the same posting list.

    A match is no larger than its probe, and neither size exceeds the other's `max_sizes` value.
    """
    order = np.lexsort((-max_sizes, sizes, list_ids))
    list_ids = list_ids[order] * _STRIDE
    sizes = sizes[order]
    max_sizes = max_sizes[order]
    block_starts = find_run_starts(list_ids, sizes)
    block_keys = (list_ids + sizes)[block_starts]
    entry_keys = (
        lengths_to_parent_indices(np.diff(block_starts, append=len(order))) * _STRIDE
        - max_sizes
    )

    for start in range(0, len(order), _PROBES_AT_ONCE):
        probes = np.arange(start, min(start + _PROBES_AT_ONCE, len(order)))
        first_blocks = np.searchsorted(block_keys, list_ids[probes])
        max_keys = list_ids[probes] + np.minimum(sizes[probes], max_sizes[probes])
        n_blocks = np.searchsorted(block_keys, max_keys, "right") - first_blocks
        probes = np.repeat(probes, n_blocks)
        blocks = ranges(first_blocks, n_blocks)

        ends = np.searchsorted(entry_keys, blocks * _STRIDE - sizes[probes], "right")
        n_matches = ends - block_starts[blocks]
        yield order[np.repeat(probes, n_matches)], order[
            ranges(block_starts[blocks], n_matches)
        ]


def _probe_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        family_ids, sizes, max_sizes = (
            field.to_numpy() for field in batch["entries"].flatten().flatten()
        )
        for probes, matches in probe_postings(
            lengths_to_parent_indices(list_lengths(batch["entries"])), sizes, max_sizes
        ):
            a, b = np.sort([family_ids[probes], family_ids[matches]], axis=0)
            order = np.lexsort((a, b))
            unique_idx = order[find_run_starts(a[order], b[order])]
            unique_idx = unique_idx[a[unique_idx] < b[unique_idx]]
            yield pa.record_batch({"a": a[unique_idx], "b": b[unique_idx]})
