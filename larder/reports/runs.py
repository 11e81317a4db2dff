"""Reports that compare a new run with the published predictions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.clustering.numbering import count_cluster_overlaps
from larder.clustering.stability import adjusted_rand
from larder.config import PREDICTION, ProductSpec
from larder.functions.values import count_true, in_ranges
from larder.operators.small import create_local_dataframe

NO_CLUSTER = -1


def transitions(published: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Count products by old and new cluster number, using -1 for a missing assignment."""
    return count_cluster_overlaps(published, batch, key, missing=NO_CLUSTER)


def agreement(published: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Return one row of counts and the adjusted Rand index for products assigned in both runs.

    Pair counts are derived from cluster sizes and use decimals to avoid 64-bit overflow.
    """
    old = F.col("old_prediction")
    new = F.col("new_prediction")
    size = F.col("size")
    contingency_table = (
        count_cluster_overlaps(published, batch, key, "inner")
        .dropna()
        .cube(old, new)
        .agg(F.sum("n_products").cast("decimal(18, 0)").alias("size"))
    )
    ordered_pairs = size * (size - 1)
    totals = contingency_table.agg(
        F.max(size),
        F.sum(F.when(old == new, size)),
        F.sum(F.when(old.isNotNull() & new.isNotNull(), ordered_pairs)),
        F.sum(F.when(old.isNotNull() & new.isNull(), ordered_pairs)),
        F.sum(F.when(old.isNull() & new.isNotNull(), ordered_pairs)),
    )
    n_shared, n_same, *pair_counts = (int(value or 0) for value in totals.first())
    row = n_shared, n_same, adjusted_rand(n_shared, *pair_counts)
    schema = "n_shared bigint, n_same_number bigint, adjusted_rand double"
    return create_local_dataframe(batch.sparkSession, [row], schema)


def stale_rows(
    published: DataFrame, batch: DataFrame, products: DataFrame, spec: ProductSpec
) -> DataFrame:
    """Return published rows that the batch would not replace, with the first matching `reason`.

    Reasons in priority order: `gone` (missing from the raw table), `invalid` (fails the range
    checks), `changed` (features differ from the published values), otherwise `not_scored`.
    """
    current_products = products.select(
        spec.key,
        F.struct(*spec.columns).alias("current"),
        F.coalesce(in_ranges(spec.ranges), F.lit(False)).alias("is_valid"),
    )
    n_equal = count_true(F.col(name) == F.col("current")[name] for name in spec.columns)
    reason = (
        F.when(F.isnull("is_valid"), "gone")
        .when(~F.col("is_valid"), "invalid")
        .when(n_equal < len(spec.columns), "changed")
        .otherwise("not_scored")
    )
    unmatched = published.join(batch, spec.key, "left_anti").join(
        current_products, spec.key, "left"
    )
    return unmatched.select(spec.key, PREDICTION, reason.alias("reason"))
