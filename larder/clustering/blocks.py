"""Cache feature vectors as matrix blocks for fast, repeated in-memory scans."""

import math
from collections.abc import Iterator, Sequence
from functools import partial
from typing import Any, Self

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.clustering.kernels import Merge, Request, as_block, standardise
from larder.clustering.model import Scaler
from larder.clustering.scaling import assemble_features
from larder.errors import ModelError
from larder.functions.values import uniform_hash
from larder.session import session_defaults

# Below this many values, a task's startup overhead exceeds its compute time.
MIN_VALUES_PER_TASK = 160_000

# Approximate maximum number of partial results merged per node; sets the `treeAggregate` depth.
MERGE_FAN_IN = 64

Batches = Iterator[pa.RecordBatch]
ScanResults = dict[int, Any]


def ensure_parallelism(df: DataFrame, max_useful_tasks: int) -> tuple[DataFrame, int]:
    """Return `df` and its partition count, repartitioning only if many cores would be idle."""
    current = df.rdd.getNumPartitions()
    target = min(max_useful_tasks, df.sparkSession.sparkContext.defaultParallelism)
    return (
        (df.repartition(target), target) if 0 < 2 * current <= target else (df, current)
    )


def as_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert equal-length arrays to the rows of a matrix. Null elements become NaN."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


class PointBlocks:
    """Context manager that standardises feature rows, packs them into blocks and caches them.

    As in Spark ML, each block is a matrix of thousands of points, stored in a persisted RDD. A
    pass is a `treeAggregate`, so it needs no query planning and no per-point work outside NumPy.
    The cache spills to disk, and lost partitions are recomputed from the input.
    Each point has a pseudo-random *draw* in [0, 1), hashed from its features and its row's `key`.

    To fit multiple groups, pass a scaler and an approximate row count for each. The `group`
    column then holds each row's index into `scalers` and `sizes`.
    """

    def __init__(
        self,
        df: DataFrame,
        scalers: Sequence[Scaler],
        sizes: Sequence[float],
        key: str | None = None,
        group: str | None = None,
    ) -> None:
        self.sizes = sizes
        n_features = len(scalers[0].features)
        points_df = assemble_features(df, scalers[0].features).select(
            (F.col(group) if group else F.lit(0)).alias("group"),
            "point",
            uniform_hash(0, "point", *([key] if key else [])).alias("draw"),
        )
        max_useful_tasks = math.ceil(sum(sizes) * n_features / MIN_VALUES_PER_TASK)
        points_df, self._tasks = ensure_parallelism(points_df, max_useful_tasks)
        if group:
            points_df = points_df.sortWithinPartitions("group")
        pack_fn = partial(
            _pack_blocks, [(scaler.mean, scaler.std) for scaler in scalers]
        )
        packed_df = points_df.mapInArrow(pack_fn, "group int, packed binary")
        self._blocks = packed_df.rdd.mapValues(partial(_unpack_block, n_features))

    def __enter__(self) -> Self:
        self._blocks.persist(StorageLevel.MEMORY_AND_DISK)
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._blocks.unpersist()

    def scan(self, requests: Sequence[Request], merge: Merge = sum) -> list[Any]:
        """Evaluate all requests in one pass over the points. Results must be bounded in size."""
        depth = max(1, math.ceil(math.log(max(self._tasks, 1), MERGE_FAN_IN)))
        combine_fn = partial(_merge_results, merge)
        block_results = self._blocks.map(partial(_evaluate_requests, requests))
        results = block_results.treeAggregate({}, combine_fn, combine_fn, depth)
        if len(results) < len(requests):
            raise ModelError("cannot fit a group that has no rows")
        return [results[index] for index in range(len(requests))]


def _pack_blocks(
    scalings: Sequence[tuple[np.ndarray, np.ndarray]], batches: Batches
) -> Batches:
    for batch in batches:
        groups = batch["group"].to_numpy()
        draws = batch["draw"].to_numpy()
        points = as_matrix(batch["point"])
        unique_groups = np.unique(groups)
        packed = []
        for group in unique_groups:
            coordinates = standardise(points[groups == group], *scalings[group]).T
            packed.append(np.vstack([coordinates, draws[groups == group]]).tobytes())
        yield pa.record_batch(
            {"group": unique_groups, "packed": pa.array(packed, pa.binary())}
        )


def _unpack_block(width: int, packed: bytes) -> np.ndarray:
    return np.frombuffer(packed).reshape(width + 1, -1)


def _evaluate_requests(
    requests: Sequence[Request], cached: tuple[int, np.ndarray]
) -> ScanResults:
    group, values = cached
    block, draws = as_block(values[:-1]), values[-1]
    return {
        index: block_fn(block, draws)
        for index, (request_group, block_fn) in enumerate(requests)
        if request_group == group
    }


def _merge_results(merge: Merge, some: ScanResults, others: ScanResults) -> ScanResults:
    common_keys = some.keys() & others.keys()
    return (
        some
        | others
        | {index: merge([some[index], others[index]]) for index in common_keys}
    )
