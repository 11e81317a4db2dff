"""Cluster sizes, centres and scatter, computed from labelled rows."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.clustering.kernels import standardise
from larder.clustering.model import Scaler
from larder.clustering.scaling import standardize_features
from larder.config import MAX_CLUSTERS, PREDICTION
from larder.functions.sql_text import double_array, int_array
from larder.operators.moments import feature_moments
from larder.operators.small import collect_at_most


@dataclass(frozen=True, eq=False)
class ClusterSummary:
    """Per-cluster statistics in ascending label order, using a scaler fitted on all rows.

    A centre is the mean of its cluster's members; `scatter` is their mean squared distance to it.
    """

    scaler: Scaler
    labels: list[int]
    sizes: np.ndarray
    centres: np.ndarray
    scatter: np.ndarray

    def position(self) -> Column:
        """Return the zero-based index of the row's assigned cluster in `labels`."""
        return F.expr(
            f"int(array_position({int_array(self.labels)}, {PREDICTION})) - 1"
        )

    def own(self, values: Iterable[float]) -> Column:
        """Look up the value for the row's assigned cluster, given one value per cluster."""
        return F.get(F.expr(double_array(values)), self.position())

    def with_distance(self, df: DataFrame) -> DataFrame:
        """Add each row's Euclidean `distance` to the centre of its assigned cluster."""
        z_cols = self.scaler.scaled_columns
        centre_coords = map(self.own, self.centres.T)
        diffs = (
            F.col(name) - value
            for name, value in zip(z_cols, centre_coords, strict=True)
        )
        distance = F.sqrt(sum(diff**2 for diff in diffs))
        return (
            standardize_features(df, self.scaler)
            .withColumn("distance", distance)
            .drop(*z_cols)
        )


def summarise_clusters(df: DataFrame, features: Sequence[str]) -> ClusterSummary:
    """Summarise rows by `prediction` in one pass, pooling cluster moments to fit the scaler."""
    moments_df = feature_moments(df, features, by=[PREDICTION])
    rows = collect_at_most(
        moments_df, MAX_CLUSTERS * len(features), "cluster statistics"
    )
    labels = sorted({row[PREDICTION] for row in rows})
    stats = {(row[PREDICTION], row["feature"]): row for row in rows}

    def pivot(stat_name: str) -> np.ndarray:
        values = [
            [stats[label, feature][stat_name] for feature in features]
            for label in labels
        ]
        return np.reshape(values, (len(labels), len(features)))

    sizes = pivot("n_rows")[:, 0]
    means = pivot("mean")
    within_sum_sq = pivot("std") ** 2 * (sizes[:, None] - 1)
    mean = sizes @ means / max(sizes.sum(), 1)
    total_sum_sq = within_sum_sq.sum(axis=0) + sizes @ (means - mean) ** 2
    has_variance = pivot("min_value").min(0, initial=np.inf) != pivot("max_value").max(
        0, initial=-np.inf
    )
    std = np.sqrt(total_sum_sq / max(sizes.sum() - 1, 1)) * has_variance
    scatter = standardise(within_sum_sq, 0.0, std**2).sum(axis=1) / sizes
    scaler = Scaler(tuple(features), mean, std)
    return ClusterSummary(scaler, labels, sizes, standardise(means, mean, std), scatter)
