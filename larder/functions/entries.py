"""Query a record's nutrient array without exploding it.

These expressions support whole-stage code generation and nested schema pruning, so Spark reads
only the referenced fields from Parquet.
"""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from larder.config import ProductSpec


def entry_names(spec: ProductSpec) -> Column:
    return F.col(spec.entries).getField(spec.name_field)


def entry_amounts(spec: ProductSpec) -> Column:
    return F.col(spec.entries).getField(spec.amount_field)


def first_entry_positions(spec: ProductSpec) -> dict[str, Column]:
    """Map each feature to its first entry's one-based index: 0 if absent, null for a null array."""
    names = entry_names(spec)
    return {
        feature.column: F.array_position(names, feature.nutrient)
        for feature in spec.features
    }


def has_feature_entry(spec: ProductSpec) -> Column:
    """Check whether the array contains any feature, with or without an amount. Never null."""
    names = entry_names(spec)
    conditions = (F.array_contains(names, nutrient) for nutrient in spec.nutrients)
    return F.coalesce(reduce(operator.or_, conditions), F.lit(False))
