"""Per-feature statistics in one pass."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.sql_text import quoted


def aggregate_per_feature(
    df: DataFrame,
    features: Sequence[str],
    build_aggs: Callable[[str], Mapping[str, Column]],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per group and `feature`, with the named aggregates from `build_aggs`.

    Features are aggregated in wide format, so only the small result needs to be unpivoted.
    """
    feature_structs = (
        F.struct(
            F.lit(feature).alias("feature"),
            *(column.alias(name) for name, column in build_aggs(feature).items()),
        )
        for feature in features
    )
    return (
        df.groupBy(*by)
        .agg(F.array(*feature_structs).alias("_rows"))
        .select(*by, F.inline("_rows"))
    )


def feature_moments(
    df: DataFrame, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute `n_rows`, `mean`, sample `std`, `min_value` and `max_value` per group and `feature`.

    A constant feature has an exact mean and a std of 0, with no floating-point error. Nulls are
    treated as NaN, so they propagate to the mean. Empty input returns no rows.
    """

    def build_moment_aggs(feature: str) -> dict[str, Column]:
        x = f"coalesce(double({quoted(feature)}), double('NaN'))"
        expressions = {
            "n_rows": "count(*)",
            "mean": f"if(min({x}) = max({x}), min({x}), avg({x}))",
            "std": f"if(min({x}) = max({x}), 0D, stddev_samp({x}))",
            "min_value": f"min({x})",
            "max_value": f"max({x})",
        }
        return {name: F.expr(expression) for name, expression in expressions.items()}

    return aggregate_per_feature(df, features, build_moment_aggs, by).filter(
        "n_rows > 0"
    )
