"""Silhouette scores (Rousseeuw, 1987) for labelled rows, without computing pairwise distances.

A row scores `(b - a) / max(a, b)`, where `a` is its mean distance to the other members of its
cluster and `b` is its mean distance to the members of the nearest other cluster. The score is 0
for a singleton cluster or when `a` equals `b`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.clustering.model import ClusterModel
from larder.clustering.scoring import SQUARES, with_squared_distances
from larder.clustering.summary import ClusterSummary, summarise_clusters
from larder.errors import ModelError
from larder.functions.geometry import array_argmin
from larder.functions.sql_text import double_array, int_array


def summarise_for_silhouette(df: DataFrame, features: Sequence[str]) -> ClusterSummary:
    """Summarise the clusters, raising `ModelError` if there are fewer than two."""
    summary = summarise_clusters(df, features)
    if len(summary.labels) < 2:
        raise ModelError("a silhouette needs at least two clusters")
    return summary


def _with_silhouettes(df: DataFrame, summary: ClusterSummary) -> DataFrame:
    # Mean squared distance to a cluster's members = squared distance to its centre + its scatter.
    scatter = F.expr(double_array(summary.scatter))
    mean_sq_dists = F.zip_with(
        SQUARES, scatter, lambda sq_dist, variance: sq_dist + variance
    )
    own_index = F.col("_own")
    size = summary.own(summary.sizes)
    inter_cluster_dists = F.transform(
        "_to_members", lambda mean, i: F.when(i != own_index, mean)
    )
    intra_cluster_dist = F.try_divide(F.get("_to_members", own_index) * size, size - 1)

    a, b = F.col("_a"), F.col("_b")
    runner_up = F.get(F.expr(int_array(summary.labels)), array_argmin("_to_others"))
    score = F.when(a != b, (b - a) / F.greatest(a, b)).otherwise(0.0)
    return (
        with_squared_distances(df, ClusterModel(summary.scaler, summary.centres))
        .withColumns({"_to_members": mean_sq_dists, "_own": summary.position()})
        .withColumns({"_to_others": inter_cluster_dists, "_a": intra_cluster_dist})
        .withColumn("_b", F.array_min("_to_others"))
        .select(*df.columns, runner_up.alias("runner_up"), score.alias("silhouette"))
    )


def row_silhouettes(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add the exact squared Euclidean `silhouette` and `runner_up`, the nearest other cluster."""
    return _with_silhouettes(df, summarise_for_silhouette(df, features))


def mean_silhouette(df: DataFrame, features: Sequence[str]) -> float | None:
    """Return the mean squared Euclidean silhouette, or None for fewer than two clusters."""
    summary = summarise_clusters(df, features)
    if len(summary.labels) < 2:
        return None
    return _with_silhouettes(df, summary).agg(F.avg("silhouette")).first()[0]


def silhouette_score(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return one row with `n_products`, `n_clusters` and mean squared Euclidean `silhouette`."""
    summary = summarise_for_silhouette(df, features)
    return _with_silhouettes(df, summary).agg(
        F.count("*").alias("n_products"),
        F.lit(len(summary.labels)).alias("n_clusters"),
        F.avg("silhouette").alias("silhouette"),
    )
