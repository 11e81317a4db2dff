"""Data quality and distribution reports for feature values."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.config import ProductSpec
from larder.functions.values import count_in_range
from larder.operators.moments import aggregate_per_feature
from larder.operators.ordering import with_running_totals
from larder.operators.quality import filter_ranges
from larder.operators.small import create_local_dataframe

HISTOGRAM_BINS = 20


def _get_invalid_reason(column: str, spec: ProductSpec) -> Column:
    """Return the reason a value is invalid, or null if it is valid."""
    value, (low, high) = F.col(column), spec.ranges[column]
    return (
        F.when(value.isNull(), "missing")
        .when(value.isNaN(), "nan")
        .when(value < low, "below")
        .when(value > high, "above")
    )


def _count_invalid_features(spec: ProductSpec) -> Column:
    return len(spec.features) - count_in_range(spec.ranges)


def invalid_values(products: DataFrame, spec: ProductSpec) -> DataFrame:
    """Return one row per product and invalid `feature`, with `reason` and any out-of-range value."""
    validation_results = (
        F.struct(
            F.lit(column).alias("feature"),
            _get_invalid_reason(column, spec).alias("reason"),
            F.when(~F.isnan(column), F.col(column)).alias("bad_value"),
        )
        for column in spec.columns
    )
    invalid = products.filter(_count_invalid_features(spec) > 0)
    return invalid.select(spec.key, F.inline(F.array(*validation_results))).dropna(
        subset="reason"
    )


def compute_quality_profile(products: DataFrame, spec: ProductSpec) -> DataFrame:
    """Count each feature's values by validation result, and the products failing only on it."""

    def build_quality_aggs(column: str) -> dict[str, Column]:
        reason = _get_invalid_reason(column, spec)
        return {
            "n_null": F.count_if(reason == "missing"),
            "n_nan": F.count_if(reason == "nan"),
            "n_below": F.count_if(reason == "below"),
            "n_above": F.count_if(reason == "above"),
            "n_in_range": F.count_if(reason.isNull()),
            "n_sole_cause": F.count_if(reason.isNotNull() & (F.col("_faults") == 1)),
        }

    return aggregate_per_feature(
        products.withColumn("_faults", _count_invalid_features(spec)),
        spec.columns,
        build_quality_aggs,
    )


def histograms(
    products: DataFrame, spec: ProductSpec, bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Count valid products in equal-width bins over each feature's range, including empty bins.

    Each bin includes its lower edge; only the last also includes its upper edge.
    """
    widths = {feature: (feature.high - feature.low) / bins for feature in spec.features}
    bin_indices = (
        F.least(((F.col(f.column) - f.low) / width).cast("int"), F.lit(bins - 1)).alias(
            f.column
        )
        for f, width in widths.items()
    )
    binned = filter_ranges(products, spec.ranges).select(*bin_indices)
    counts = (
        binned.unpivot([], None, "feature", "bin_no")
        .groupBy("feature", "bin_no")
        .count()
    )
    edges = (
        (f.column, n, f.low + n * width)
        for f, width in widths.items()
        for n in range(bins)
    )
    schema = "feature string, bin_no int, lower_edge double"
    all_bins = create_local_dataframe(products.sparkSession, edges, schema)
    n_products = F.coalesce("count", F.lit(0)).alias("n_products")
    return all_bins.join(counts, ["feature", "bin_no"], "left").select(
        *all_bins.columns, n_products
    )


def correlations(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return the Pearson `correlation` of each feature pair, or null if either is constant."""
    stddevs = {
        name: F.when(F.min(name) < F.max(name), F.stddev_samp(name))
        for name in features
    }
    pairs = (
        F.struct(
            F.lit(a).alias("feature_a"),
            F.lit(b).alias("feature_b"),
            F.count("*").alias("n_rows"),
            F.try_divide(F.covar_samp(a, b), stddevs[a] * stddevs[b]).alias(
                "correlation"
            ),
        )
        for a, b in combinations(features, 2)
    )
    schema = "array<struct<feature_a string, feature_b string, n_rows bigint, correlation double>>"
    return df.agg(F.array(*pairs).cast(schema).alias("pairs")).select(F.inline("pairs"))


def drift(old_df: DataFrame, new_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return each feature's means, standard deviations and exact Kolmogorov-Smirnov distance.

    Rows are aggregated to counts per distinct value, whose running totals give the old and new
    cumulative distributions. The result is empty if either input is empty.
    """
    sides = "old", "new"
    counts = (
        old_df.select(F.lit("old").alias("_side"), *features)
        .union(new_df.select(F.lit("new"), *features))
        .unpivot("_side", None, "feature", "value")
        .groupBy("feature", "value")
        .agg(*(F.count_if(F.col("_side") == side).alias(side) for side in sides))
    )
    running_total_cols = {f"{side}_so_far": F.col(side) for side in sides}
    cumulative = with_running_totals(counts, "feature", ["value"], running_total_cols)
    feature_stats = cumulative.groupBy("feature").agg(
        *(F.sum(side).alias(f"n_{side}") for side in sides),
        *(_weighted_mean(side).alias(f"mean_{side}") for side in sides),
    )

    def compute_std(side: str) -> Column:
        sum_squares = F.sum(F.col(side) * (F.col("value") - F.col(f"mean_{side}")) ** 2)
        return F.sqrt(sum_squares / F.greatest(F.sum(side) - 1, F.lit(1))).alias(
            f"std_{side}"
        )

    old_cdf, new_cdf = (F.col(f"{side}_so_far") / F.col(f"n_{side}") for side in sides)
    # Safe to broadcast: `feature_stats` has one row per feature.
    return (
        cumulative.join(F.broadcast(feature_stats.dropna()), "feature")
        .groupBy("feature", "mean_old", "mean_new")
        .agg(
            *map(compute_std, sides),
            F.max(F.abs(old_cdf - new_cdf)).alias("max_cdf_gap"),
        )
    )


def _weighted_mean(count_col: str) -> Column:
    """Return the mean of `value` weighted by `count_col`: exact if constant, null if empty."""
    value = F.when(F.col(count_col) > 0, F.col("value"))
    mean = F.try_divide(F.sum(value * F.col(count_col)), F.sum(count_col))
    return F.when(F.min(value) == F.max(value), F.min(value)).otherwise(mean)
