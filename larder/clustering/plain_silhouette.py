"""Approximate silhouettes using Euclidean distance, which has no closed form unless squared.

Every row is scored. Its mean distance to a cluster is estimated from that cluster's *landmarks*,
a fixed-size weighted sample, so the cost is linear in the row count. Importance sampling favours
points far from their centre, which affect the mean most (Bachem, Lucic and Krause, 2018).
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.clustering.blocks import Batches, ensure_parallelism
from larder.clustering.kernels import as_block, distance_weights
from larder.clustering.scaling import standardize_features
from larder.clustering.silhouette import summarise_for_silhouette
from larder.clustering.summary import ClusterSummary
from larder.config import PREDICTION, SILHOUETTE_LANDMARKS
from larder.errors import TooManyRowsError
from larder.functions.values import uniform_hash

# Size limit for the landmarks of all clusters, which are collected to the driver and broadcast.
MAX_LANDMARK_BYTES = 64 << 20

_ROWS_PER_TASK = 4_000
_ROWS_AT_ONCE = 64
_SUMS = pa.schema({PREDICTION: pa.int32(), "n_rows": pa.int64(), "total": pa.float64()})


@dataclass(frozen=True, eq=False)
class _ClusterSample:
    label: int
    size: int
    landmarks: np.ndarray
    weights: np.ndarray

    def mean_distances(self, points: np.ndarray) -> np.ndarray:
        """Estimate each point's mean distance to the members of this cluster."""
        # Centre on the landmark median to keep coordinates small enough for float32.
        origin = np.median(self.landmarks, axis=0)
        result = np.empty(len(points))
        coefficients = distance_weights(points - origin).astype(np.float32)
        block = as_block((self.landmarks - origin).T).astype(np.float32)
        normalised_weights = (self.weights / self.weights.sum()).astype(np.float32)
        for start in range(0, len(points), _ROWS_AT_ONCE):
            sq_dists = coefficients[start : start + _ROWS_AT_ONCE] @ block
            distances = np.sqrt(np.abs(sq_dists, out=sq_dists), out=sq_dists)
            result[start : start + _ROWS_AT_ONCE] = distances @ normalised_weights
        return result


def plain_silhouettes(
    df: DataFrame,
    key: str,
    features: Sequence[str],
    seed: int,
    n_landmarks: int = SILHOUETTE_LANDMARKS,
) -> DataFrame:
    """Return the exact `n_products` and estimated mean `silhouette` for each cluster.

    Each row is compared with about `n_landmarks` points per cluster, or all of a smaller cluster.
    """
    summary = summarise_for_silhouette(df, features)
    scaled_df = standardize_features(summary.with_distance(df), summary.scaler)
    samples = _sample_landmarks(scaled_df, summary, key, seed, n_landmarks)
    broadcast_samples = df.sparkSession.sparkContext.broadcast(samples)
    points_df = scaled_df.select(PREDICTION, *summary.scaler.scaled_columns)
    points_df, _ = ensure_parallelism(
        points_df, math.ceil(summary.sizes.sum() / _ROWS_PER_TASK)
    )
    schema = f"{PREDICTION} int, n_rows bigint, total double"
    return (
        points_df.mapInArrow(partial(_sum_silhouettes, broadcast_samples), schema)
        .groupBy(PREDICTION)
        .agg(
            F.sum("n_rows").alias("n_products"),
            (F.sum("total") / F.sum("n_rows")).alias("silhouette"),
        )
    )


def _sample_landmarks(
    rows: DataFrame, summary: ClusterSummary, key: str, seed: int, n_landmarks: int
) -> list[tuple]:
    """Sample landmarks and return a tuple of `_ClusterSample` fields for each cluster."""
    n_bytes = (
        8
        * np.minimum(summary.sizes, n_landmarks).sum()
        * (len(summary.scaler.features) + 2)
    )
    if n_bytes > MAX_LANDMARK_BYTES:
        raise TooManyRowsError(
            f"landmarks would take {n_bytes} bytes; lower silhouette_landmarks"
        )
    size = summary.own(summary.sizes)
    relative_sq_dist = F.try_divide(
        F.col("distance") ** 2, summary.own(summary.scatter)
    )
    probability = n_landmarks / size * (1 + F.coalesce(relative_sq_dist, F.lit(1))) / 2
    weight = F.when(
        (size > n_landmarks) & (probability < 1), 1 / probability
    ).otherwise(1.0)
    sample = rows.withColumn("weight", weight).filter(
        uniform_hash(seed, key) * F.col("weight") < 1
    )
    sample = sample.select(
        PREDICTION, "weight", *summary.scaler.scaled_columns
    ).toArrow()

    matrix = np.column_stack(sample.columns)
    matrix = matrix[np.lexsort(matrix.T)]
    labels = matrix[:, 0]
    weights = matrix[:, 1]
    points = matrix[:, 2:]
    return [
        (label, int(n_members), points[labels == label], weights[labels == label])
        for label, n_members in zip(summary.labels, summary.sizes, strict=True)
    ]


def _sum_silhouettes(drawn: Broadcast, batches: Batches) -> Batches:
    clusters = [_ClusterSample(*fields) for fields in drawn.value]
    for batch in batches:
        labels = batch[PREDICTION].to_numpy()
        all_points = np.column_stack(batch.columns[1:])
        for cluster in clusters:
            if len(points := all_points[labels == cluster.label]):
                total = (
                    _compute_silhouettes(points, cluster, clusters).sum()
                    if cluster.size > 1
                    else 0.0
                )
                yield pa.record_batch(
                    [[cluster.label], [len(points)], [total]], schema=_SUMS
                )


def _compute_silhouettes(
    points: np.ndarray, cluster: _ClusterSample, clusters: Sequence[_ClusterSample]
) -> np.ndarray:
    a = cluster.mean_distances(points) * cluster.size / (cluster.size - 1)
    b = np.min(
        [other.mean_distances(points) for other in clusters if other is not cluster], 0
    )
    return np.divide(b - a, np.maximum(a, b), out=np.zeros_like(a), where=a != b)
