"""Predicates and conversions for keys and numeric values."""

import math
import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from larder.functions.sql_text import double, quoted

# Matches an ASCII decimal, NaN or infinity, with optional surrounding ASCII whitespace.
NUMBER_PATTERN = r"(?i)\A\s*+(?:[+-]?(?:\d++\.?\d*+|\.\d++)(?:e[+-]?\d++)?|nan|[+-]?inf(?:inity)?)\s*+\z"


def is_valid_key(key: str) -> Column:
    """Return false for a null, empty or all-space key. Tabs and non-breaking spaces are valid."""
    return F.isnotnull(key) & (F.trim(key) != "")


def strip_padding(column: str) -> Column:
    """Strip surrounding spaces and leading zeros from a product code."""
    return F.ltrim(F.trim(column), F.lit("0"))


def parse_amount(text: Column) -> Column:
    """Parse a string as a double, returning null for invalid input such as `1,5` or `12 g`."""
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def is_missing(*columns: str) -> Column:
    """Check whether any of the columns is null or NaN."""
    return F.expr(
        " OR ".join(f"isnull({name}) OR isnan({name})" for name in map(quoted, columns))
    )


def is_finite(value: Column) -> Column:
    """Return false for null, NaN and positive or negative infinity."""
    return value.isNotNull() & (F.abs(value) < math.inf)


def in_ranges(ranges: Mapping[str, tuple[float, float]]) -> Column:
    """Check whether every column is within its inclusive range: false for NaN, null for null."""
    # Spark treats both zeros as equal, but Parquet's pushed-down filters order -0.0 below 0.0.
    conditions = (
        f"{quoted(name)} >= {double(low or -0.0)} AND {quoted(name)} <= {double(high or 0.0)}"
        for name, (low, high) in ranges.items()
    )
    return F.expr(" AND ".join(conditions))


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the conditions that are true for each row, treating null as false."""
    return reduce(
        operator.add, (F.when(condition, 1).otherwise(0) for condition in conditions)
    )


def count_in_range(ranges: Mapping[str, tuple[float, float]]) -> Column:
    return count_true(in_ranges({name: bounds}) for name, bounds in ranges.items())


def nulls_last_sort_key(*columns: str) -> Column:
    """Build a struct sort key that orders by each column in turn, ascending with nulls last."""
    fields = ", ".join(f"isnull({name}), {name}" for name in map(quoted, columns))
    return F.expr(f"struct({fields})")


def uniform_hash(seed: int, *columns: str) -> Column:
    """Hash the seed and columns to a deterministic pseudorandom number in [0, 1)."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed).cast("long"), *columns), 11)
    return bits / float(2**53)
