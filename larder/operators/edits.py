"""Flatten and validate the product edit feed, in both batch and streaming queries."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.config import ProductSpec
from larder.functions.entries import has_feature_entry
from larder.functions.values import in_ranges, is_missing, is_valid_key
from larder.operators.quality import add_pushdown_barrier, dedup_by_key
from larder.operators.reshape import with_feature_columns

NO_CODE = "no_code"
NO_NUTRIENTS = "no_nutrients"
INCOMPLETE = "incomplete"
OUT_OF_RANGE = "out_of_range"
VALID = "valid"


def validate_edits(feed: DataFrame, spec: ProductSpec) -> DataFrame:
    """Return each feed row with its feature columns, `edited_at` and validation `outcome`.

    `edited_at` is the producer's `modified_at`, falling back to `received_at` when it is null.
    """
    flattened = with_feature_columns(feed, spec).select(
        "update_id",
        spec.key,
        *spec.columns,
        F.coalesce("modified_at", "received_at").alias("edited_at"),
        "received_at",
        has_feature_entry(spec).alias("_has_nutrients"),
    )
    outcome = (
        F.when(~is_valid_key(spec.key), NO_CODE)
        .when(~F.col("_has_nutrients"), NO_NUTRIENTS)
        .when(is_missing(*spec.columns), INCOMPLETE)
        .when(~in_ranges(spec.ranges), OUT_OF_RANGE)
        .otherwise(VALID)
    )
    return (
        add_pushdown_barrier(flattened)
        .withColumn("outcome", outcome)
        .drop("_has_nutrients")
    )


def filter_loadable_edits(feed: DataFrame, spec: ProductSpec) -> DataFrame:
    """Keep edits with a valid product key and at least one feature entry, regardless of value."""
    is_loadable = ~F.col("outcome").isin(NO_CODE, NO_NUTRIENTS)
    return validate_edits(feed, spec).filter(is_loadable).drop("outcome")


def filter_valid_edits(feed: DataFrame, spec: ProductSpec) -> DataFrame:
    return validate_edits(feed, spec).filter(F.col("outcome") == VALID).drop("outcome")


def deduplicate_edits(edits: DataFrame, *columns: str) -> DataFrame:
    """Select `update_id` and `columns` and deduplicate by ID, however late duplicates arrive.

    Spark deduplicates map-side before the shuffle in batch queries but not in streaming ones, so
    that step is added here. Otherwise a producer that keeps resending an edit would skew one task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch["update_id"], return_index=True)[1])

    df = edits.select("update_id", *columns)
    if df.isStreaming:
        df = df.mapInArrow(deduplicate_batches, df.schema)
    return df.dropDuplicates(["update_id"])


def get_latest_edits(edits: DataFrame, key: str, *columns: str) -> DataFrame:
    """Return `columns` from each key's latest edit, by time then ID. Duplicates have no effect."""
    order_by = ["edited_at", "update_id"]
    return dedup_by_key(
        edits.select(key, *columns, *order_by), [key], greatest=order_by
    ).drop(*order_by)
