"""Reshape nested records into long measurement tables and wide feature tables."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from larder.config import ProductSpec
from larder.functions.entries import (
    entry_amounts,
    first_entry_positions,
    has_feature_entry,
)
from larder.functions.sql_text import quoted
from larder.functions.values import nulls_last_sort_key, parse_amount
from larder.operators.quality import filter_valid_key

_INTEGER_BITS = {"tinyint": 8, "smallint": 16, "int": 32, "bigint": 64}
_DECIMAL_BITS = 126


def explode_entries(df: DataFrame, array_column: str, keep: Sequence[str]) -> DataFrame:
    """Explode an array into `entry_pos` and `entry`. A null or empty array yields one null row."""
    return df.select(
        *keep, F.posexplode_outer(array_column).alias("entry_pos", "entry")
    )


def project_struct_fields(
    df: DataFrame, struct_column: str, aliases: Mapping[str, str]
) -> DataFrame:
    """Replace a struct column with the selected fields, renamed according to `aliases`."""
    fields = {
        alias: F.col(struct_column).getField(name) for name, alias in aliases.items()
    }
    return df.withColumns(fields).drop(struct_column)


def cast_to_double(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast numeric and string columns to double. Malformed strings become null without raising."""

    def to_double(name: str) -> Column:
        is_string = isinstance(df.schema[name].dataType, StringType)
        return parse_amount(F.col(name)) if is_string else F.col(name).cast("double")

    return df.withColumns({name: to_double(name) for name in columns})


def filter_in_list(df: DataFrame, column: str, values: Sequence[Any]) -> DataFrame:
    """Keep rows where `column` is in `values`. Matching is case- and whitespace-sensitive."""
    return df.filter(F.col(column).isin(*values))


def rename_columns(df: DataFrame, renames: Mapping[str, str]) -> DataFrame:
    """Rename columns. Unlike `withColumnsRenamed`, raise an error if a column is missing."""
    if missing := [name for name in renames if name not in df.columns]:
        raise ValueError(f"cannot rename {missing}: the columns are {df.columns}")
    return df.withColumnsRenamed(dict(renames))


def pivot_first(
    df: DataFrame,
    key: str,
    name_column: str,
    value_column: str,
    names: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Pivot to one row per key and one column per name, taking the first value even if null.

    Rows are ordered by `order_by` ascending, nulls last. Keys with none of the names are dropped.
    Conditional aggregation needs one shuffle, whereas `pivot` needs two.
    """
    first_value_aggs = (
        F.min_by(
            value_column, F.when(F.col(name_column) == name, F.col("_order"))
        ).alias(name)
        for name in names
    )
    filtered = filter_in_list(df, name_column, names).withColumn(
        "_order", _build_sort_key(df, order_by)
    )
    return filtered.groupBy(key).agg(*first_value_aggs)


def _build_sort_key(df: DataFrame, columns: Sequence[str]) -> Column:
    """Build a nulls-last sort key, packed into one decimal if the columns are integers that fit.

    A numeric key allows hash aggregation, whereas a struct forces sort-based aggregation.
    """
    bit_widths = [
        _INTEGER_BITS.get(df.schema[name].dataType.simpleString()) for name in columns
    ]
    if None in bit_widths or sum(bit_widths) + len(bit_widths) > _DECIMAL_BITS:
        return nulls_last_sort_key(*columns)
    key = "0"
    for name, bits in zip(columns, bit_widths):
        key = f"({key}) * {2 ** (bits + 1)}BD + coalesce({quoted(name)}, {2 ** (bits - 1)}BD)"
    return F.expr(key)


def measurements(
    records: DataFrame, spec: ProductSpec, keep: Sequence[str] = ()
) -> DataFrame:
    """Explode records with a valid key into long format, preserving the amounts' source type."""
    spec = spec.fitted_to(records.columns)
    columns = [name for name in (spec.record_id, spec.key, *keep) if name]
    entries = explode_entries(
        filter_valid_key(records, spec.key), spec.entries, columns
    )
    aliases = {spec.name_field: "nutrient_name", spec.amount_field: "nutrient_value"}
    return project_struct_fields(entries, "entry", aliases)


def extract_feature_measurements(
    records: DataFrame, spec: ProductSpec, keep: Sequence[str] = ()
) -> DataFrame:
    return filter_in_list(
        measurements(records, spec, keep), "nutrient_name", spec.nutrients
    )


def position_column_name(feature: str) -> str:
    """Return the column name `with_feature_columns` uses for a feature's first entry position."""
    return f"_position_of_{feature}"


def with_feature_columns(records: DataFrame, spec: ProductSpec) -> DataFrame:
    """Add one double column per feature, taken from the first entry with a matching name."""
    positions = {
        position_column_name(name): pos
        for name, pos in first_entry_positions(spec).items()
    }
    amounts = entry_amounts(spec)
    features = {
        name: F.get(amounts, F.expr(f"int({quoted(position_column_name(name))}) - 1"))
        for name in spec.columns
    }
    return cast_to_double(
        records.withColumns(positions).withColumns(features), spec.columns
    )


def build_first_value_aggs(spec: ProductSpec) -> list[Column]:
    """Build aggregates that select each feature's first value from `with_feature_columns` output.

    Entries are ordered by record ID. Without a record ID column, they are ordered by array
    position and then by value, so the result is independent of partitioning.
    """

    def build_agg(feature: str) -> Column:
        position = position_column_name(feature)
        sort_key = (
            F.col(spec.record_id)
            if spec.record_id
            else nulls_last_sort_key(position, feature)
        )
        return F.min_by(feature, F.when(F.col(position) > 0, sort_key)).alias(feature)

    return [build_agg(feature) for feature in spec.columns]


def merge_records(
    records: DataFrame, spec: ProductSpec, group_by: Sequence[str] = ()
) -> DataFrame:
    """Merge records with a valid key and a feature entry into one row per `group_by` and key.

    Each feature is merged independently. Arrays are never exploded, and records are reduced
    map-side before the single shuffle, so a placeholder key on most rows does not cause skew.
    """
    spec = spec.fitted_to(records.columns)
    valid_records = filter_valid_key(records, spec.key).filter(has_feature_entry(spec))
    return (
        with_feature_columns(valid_records, spec)
        .groupBy(*group_by, spec.key)
        .agg(*build_first_value_aggs(spec))
    )
