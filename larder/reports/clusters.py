"""Cluster statistics and diagnostics computed from a run's predictions."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.clustering.scaling import standardize_features
from larder.clustering.summary import summarise_clusters
from larder.config import PREDICTION
from larder.functions.geometry import dot_product
from larder.operators.moments import feature_moments, aggregate_per_feature
from larder.operators.ordering import with_running_totals, top_n_per_group
from larder.operators.small import create_local_dataframe
from larder.reports.features import correlations

PERCENTILES = (5, 25, 50, 75, 95)

# The relative rank error of an approximate percentile is at most 1/accuracy.
PERCENTILE_ACCURACY = 1_000


def _round_distance() -> Column:
    """Scale and round the distance so that equal distances tie despite floating-point error."""
    return F.rint(F.col("distance") * 1e12)


def profiles(predictions: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return summary statistics per cluster and feature, with the cluster's size and share."""
    n_total = F.sum("n_rows").over(Window.partitionBy("feature"))
    return feature_moments(predictions, features, by=[PREDICTION]).select(
        PREDICTION,
        "feature",
        F.col("n_rows").alias("n_products"),
        (F.col("n_rows") / n_total).alias("share"),
        "mean",
        "std",
        "min_value",
        "max_value",
    )


def quantiles(
    predictions: DataFrame,
    features: Sequence[str],
    percentiles: Sequence[int] = PERCENTILES,
) -> DataFrame:
    """Estimate percentiles per cluster and feature, using a mergeable sketch to avoid a sort."""
    probabilities = [pct / 100 for pct in percentiles]

    def build_percentile_aggs(feature: str) -> dict[str, Column]:
        estimates = F.percentile_approx(feature, probabilities, PERCENTILE_ACCURACY)
        return {"n_products": F.count("*"), "estimates": estimates}

    estimates_by_pct = F.explode(
        F.map_from_arrays(F.lit(list(percentiles)), "estimates")
    )
    return (
        aggregate_per_feature(
            predictions, features, build_percentile_aggs, by=[PREDICTION]
        )
        .select("*", estimates_by_pct.alias("pct", "estimate"))
        .select(PREDICTION, "feature", "pct", "n_products", "estimate")
    )


def compute_variance_explained(
    predictions: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Return each feature's total and within-cluster sums of squares and explained variance ratio."""
    size = F.col("n_rows")
    mean = F.col("mean")
    feature_window = Window.partitionBy("feature")
    overall_mean = F.sum(size * mean).over(feature_window) / F.sum(size).over(
        feature_window
    )
    within_ss = F.sum(F.col("std") ** 2 * (size - 1))
    between_ss = F.sum(size * (mean - F.col("overall")) ** 2)
    total_ss = F.when(
        F.min("min_value") < F.max("max_value"), within_ss + between_ss
    ).otherwise(0.0)
    return (
        feature_moments(predictions, features, by=[PREDICTION])
        .withColumn("overall", overall_mean)
        .groupBy("feature")
        .agg(
            total_ss.alias("total_ss"),
            within_ss.alias("within_ss"),
            F.try_divide(between_ss, total_ss).alias("explained"),
        )
    )


def separation(predictions: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compare each cluster pair's spreads (mean distance to centre) with their centre distance.

    An `overlap_ratio` near or above 1 means that the two clusters overlap.
    """
    summary = summarise_clusters(predictions, features)
    spreads = dict(
        summary.with_distance(predictions).groupBy(PREDICTION).avg("distance").collect()
    )
    indexed_centres = enumerate(
        zip(summary.labels, summary.centres.tolist(), strict=True)
    )
    rows = (
        (index, label, spreads[label], centre)
        for index, (label, centre) in indexed_centres
    )
    schema = "place int, cluster int, spread double, centre array<double>"
    clusters = create_local_dataframe(predictions.sparkSession, rows, schema)
    a, b = (
        clusters.toDF(*(f"{name}_{side}" for name in clusters.columns)) for side in "ab"
    )
    lower_indices = F.explode(F.sequence(F.lit(0), F.col("place_b") - 1))
    # Safe to broadcast: the summary has checked that there are at most MAX_CLUSTERS rows.
    pairs = (
        b.filter("place_b > 0")
        .withColumn("place_a", lower_indices)
        .join(F.broadcast(a), "place_a")
    )

    squared_diffs = F.zip_with("centre_a", "centre_b", lambda x, y: (x - y) ** 2)
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    return pairs.select(
        *("cluster_a", "cluster_b", "spread_a", "spread_b"),
        distance.alias("centre_distance"),
        F.try_divide(F.col("spread_a") + F.col("spread_b"), distance).alias(
            "overlap_ratio"
        ),
    )


def get_cluster_exemplars(
    predictions: DataFrame, key: str, features: Sequence[str], n: int
) -> DataFrame:
    """Return the `n` members nearest each cluster centre, with their rank (`place`) and `distance`."""
    members = summarise_clusters(predictions, features).with_distance(predictions)
    return top_n_per_group(members, PREDICTION, [_round_distance(), key], n)


def outliers(
    predictions: DataFrame,
    key: str,
    features: Sequence[str],
    rows_per_outlier: int = 100,
) -> DataFrame:
    """Return each cluster's `ceil(size / rows_per_outlier)` farthest members, with their `distance`.

    An approximate percentile gives a guaranteed lower bound on the cutoff distance. Only members
    at or above it are ranked, using an exact, distributed ranking. Ties go to the lower key.
    """
    summary = summarise_clusters(predictions, features)
    members = summary.with_distance(predictions)
    rounded = members.withColumn("_far", _round_distance())
    bound_quantile = max(0.0, 1 - 1 / rows_per_outlier - 3 / PERCENTILE_ACCURACY)
    bound_agg = F.percentile_approx("_far", bound_quantile, PERCENTILE_ACCURACY)
    lower_bounds = [
        bound
        for _, bound in sorted(rounded.groupBy(PREDICTION).agg(bound_agg).collect())
    ]
    candidates = rounded.filter(F.col("_far") >= summary.own(lower_bounds))
    ranked = with_running_totals(
        candidates, PREDICTION, [F.desc("_far"), key], {"_place": F.lit(1)}
    )
    n_outliers = summary.own(np.ceil(summary.sizes / rows_per_outlier))
    return ranked.filter(F.col("_place") <= n_outliers).select(*members.columns)


def compute_pca_coordinates(
    predictions: DataFrame, key: str, features: Sequence[str]
) -> DataFrame:
    """Project each product onto the first two principal components of the standardized features.

    Each component's sign is chosen so that its largest-magnitude loading is positive.
    """
    scaler = summarise_clusters(predictions, features).scaler
    corr_matrix = np.diag((scaler.std > 0).astype(float))
    for a, b, _, correlation in correlations(predictions, features).collect():
        corr_matrix[features.index(b), features.index(a)] = correlation or 0.0
    axes = np.linalg.eigh(corr_matrix, UPLO="L").eigenvectors.T[::-1][:2]
    projections = (
        dot_product(scaler.scaled_columns, axis * np.sign(max(axis, key=abs))).alias(
            f"axis_{n}"
        )
        for n, axis in enumerate(axes, 1)
    )
    return standardize_features(predictions, scaler).select(
        key, PREDICTION, *projections
    )
