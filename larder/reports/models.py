"""Report tables for fitted models, and for scoring products outside the training set."""

from collections.abc import Sequence
from itertools import repeat

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.clustering.kmeans import FitResult
from larder.clustering.model import ClusterModel, Scaler
from larder.clustering.online import update_centres_by_date
from larder.clustering.scoring import assign_clusters, assigned_centre
from larder.config import PREDICTION, ProductSpec
from larder.functions.sql_text import double_fields
from larder.functions.values import count_in_range, count_true, is_missing
from larder.operators.edits import deduplicate_edits, filter_valid_edits
from larder.operators.ordering import collapse_consecutive_values
from larder.operators.quality import add_pushdown_barrier
from larder.operators.small import create_local_dataframe


def build_scaler_table(spark: SparkSession, scaler: Scaler, n_rows: int) -> DataFrame:
    """Return one row of statistics per feature for a scaler fitted on `n_rows` rows."""
    rows = zip(scaler.features, repeat(n_rows), scaler.mean, scaler.std)
    return create_local_dataframe(
        spark, rows, "feature string, n_rows bigint, mean double, std double"
    )


def build_centre_table(
    spark: SparkSession, fits: Sequence[FitResult], best_fit: FitResult | None = None
) -> DataFrame:
    """Return one row per fit and centre, with unscaled and standardised (`z_`) coordinates."""
    scaler = fits[0].model.scaler
    rows = (
        (
            fit.k,
            fit.seed,
            fit.iterations,
            fit.silhouette,
            fit.total_cost,
            fit is best_fit,
        )
        + (
            cluster_no,
            fit.sizes[cluster_no],
            fit.costs[cluster_no],
            *unscaled,
            *fit.model.centres[cluster_no],
        )
        for fit in fits
        for cluster_no, unscaled in enumerate(fit.model.unscaled_centres)
    )
    schema = (
        "k int, seed int, iterations int, silhouette double, total_cost double, is_best boolean, "
        "cluster_no int, n_products bigint, cost double, "
    )
    coordinate_fields = double_fields([*scaler.features, *scaler.scaled_columns])
    return create_local_dataframe(spark, rows, schema + coordinate_fields)


def incomplete_products(
    products: DataFrame, model: ClusterModel, spec: ProductSpec, max_missing: int = 2
) -> DataFrame:
    """Score otherwise valid products that lack 1 to `max_missing` features, using those present."""
    n_valid = count_in_range(spec.ranges)
    n_missing = F.col("n_missing")
    with_missing_count = products.withColumn(
        "n_missing", count_true(map(is_missing, spec.columns))
    )
    is_scorable = n_missing.between(1, max_missing) & (
        n_valid + n_missing == len(spec.features)
    )
    return assign_clusters(
        add_pushdown_barrier(with_missing_count).filter(is_scorable),
        model,
        allow_missing=True,
    )


def impute_products(
    products: DataFrame, model: ClusterModel, spec: ProductSpec
) -> DataFrame:
    """Return `incomplete_products` with missing features imputed from the nearest centre."""
    imputed_columns = {
        feature: F.when(is_missing(feature), centre_value).otherwise(F.col(feature))
        for feature, centre_value in assigned_centre(model).items()
    }
    return incomplete_products(products, model, spec).withColumns(imputed_columns)


def build_cluster_history(
    feed: DataFrame, model: ClusterModel, spec: ProductSpec
) -> DataFrame:
    """Return each product's cluster membership periods, derived from its valid edits."""
    scored = assign_clusters(filter_valid_edits(feed, spec), model)
    edits = deduplicate_edits(scored, spec.key, "edited_at", PREDICTION)
    periods = collapse_consecutive_values(
        edits, spec.key, "edited_at", "update_id", PREDICTION
    )
    return periods.withColumnRenamed("n_rows", "n_updates")


def daily_centres(feed: DataFrame, model: ClusterModel, spec: ProductSpec) -> DataFrame:
    """Return the standardised centres after each day's valid edits, with daily assignment counts."""
    edits = deduplicate_edits(
        filter_valid_edits(feed, spec), "received_at", *spec.columns
    )
    rows = (
        (day, cluster_no, *centre, counts[cluster_no])
        for day, updated_model, counts in update_centres_by_date(
            model, edits, F.col("received_at").cast("date")
        )
        for cluster_no, centre in enumerate(updated_model.centres)
    )
    coordinate_fields = double_fields(model.scaler.scaled_columns)
    schema = (
        f"delivery_date date, cluster_no int, {coordinate_fields}, n_assigned bigint"
    )
    return create_local_dataframe(feed.sparkSession, rows, schema)
