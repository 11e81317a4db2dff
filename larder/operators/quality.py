"""Data quality filters and deduplication."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.values import in_ranges, is_valid_key


def filter_valid_key(df: DataFrame, key: str) -> DataFrame:
    """Drop rows whose key is null, empty or only spaces. Valid keys are not trimmed."""
    return df.filter(is_valid_key(key))


def filter_ranges(
    df: DataFrame, ranges: Mapping[str, tuple[float, float]]
) -> DataFrame:
    """Keep rows where every column is within its inclusive range. Null and NaN are out of range."""
    return df.filter(in_ranges(ranges))


def drop_incomplete(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null or NaN in any of the columns. Infinite values are kept."""
    return df.dropna(subset=list(columns))


def add_pushdown_barrier(df: DataFrame) -> DataFrame:
    """Add a no-op step that blocks predicate pushdown.

    Spark pushes a filter below a projection by inlining a column's expression at every reference.
    For expensive expressions this duplicates work and makes the generated code too large to
    JIT-compile.
    """
    return df.selectExpr("inline(array(struct(*)))")


def dedup_by_key(
    df: DataFrame,
    keys: Sequence[str],
    greatest: Sequence[Column | str] = (),
    count_as: str | None = None,
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest `greatest` values (nulls sort lowest).

    Without `greatest`, rows are compared by value, so the result is deterministic. This uses an
    aggregation rather than a window, so hot keys are reduced map-side before the shuffle and
    streaming state holds one row per key. `count_as` adds a column with each key's row count.
    """
    row = F.struct(*(name for name in df.columns if name not in keys))
    max_row = F.max_by(row, F.struct(*greatest)) if greatest else F.max(row)
    count_columns = [count_as] if count_as else []
    grouped = df.groupBy(*keys).agg(
        max_row.alias("_kept"), *map(F.count("*").alias, count_columns)
    )
    return grouped.select(*keys, "_kept.*", *count_columns)


def count_rows(stages: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row of `stage` and `n_rows` per DataFrame, counted in a single query."""
    counts = (
        df.agg(F.lit(stage).alias("stage"), F.count("*").alias("n_rows"))
        for stage, df in stages.items()
    )
    return reduce(DataFrame.union, counts)
