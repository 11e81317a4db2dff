"""Streaming jobs that maintain monitoring metrics for the feed."""

from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from larder.clustering.model import Scaler
from larder.operators.edits import (
    VALID,
    validate_edits,
    deduplicate_edits,
    filter_valid_edits,
)
from larder.operators.moments import feature_moments
from larder.plans.warehouse import Warehouse
from larder.sources.keyed_table import KeyedTable
from larder.streaming.runner import read_feed_stream, start
from larder.streaming.tables import upsert_updates

SCALER_DRIFT_REPORT = "scaler_drift"
LATENESS_THRESHOLD = "INTERVAL 1 HOUR"


def get_hourly_quality_table(warehouse: Warehouse) -> KeyedTable:
    schema = "hour_start timestamp_ntz, n_updates bigint, n_valid bigint, n_late bigint"
    path = warehouse.path_of("hourly_quality")
    return KeyedTable(warehouse.spark, path, StructType.fromDDL(schema), "hour_start")


def track_hourly_quality(warehouse: Warehouse) -> StreamingQuery:
    """Count total, valid and late edits per event-time hour. Each batch upserts affected hours."""
    table = get_hourly_quality_table(warehouse)
    edited_at = F.col("edited_at")
    edits = validate_edits(read_feed_stream(warehouse), warehouse.spec)
    # Avoid `date_trunc`: it converts via the session time zone and breaks at DST transitions.
    midnight = edited_at.cast("date").cast("timestamp_ntz")
    hourly_counts = (
        deduplicate_edits(edits, "edited_at", "received_at", "outcome")
        .groupBy(
            F.timestamp_add("HOUR", F.hour(edited_at), midnight).alias("hour_start")
        )
        .agg(
            F.count("*").alias("n_updates"),
            F.count_if(F.col("outcome") == VALID).alias("n_valid"),
            F.count_if(
                F.col("received_at") > edited_at + F.expr(LATENESS_THRESHOLD)
            ).alias("n_late"),
        )
    )
    return upsert_updates(warehouse, "hourly_quality", hourly_counts, table)


def track_scaler_drift(warehouse: Warehouse, scaler: Scaler) -> StreamingQuery:
    """Report each feature's running mean and standard deviation over all valid edits.

    `mean_shift` is the difference from the scaler's mean, divided by its standard deviation.
    """
    spec = warehouse.spec
    report = warehouse.report(SCALER_DRIFT_REPORT)
    edits = deduplicate_edits(
        filter_valid_edits(read_feed_stream(warehouse), spec), *spec.columns
    )
    scaler_mean, scaler_std = (
        F.map_from_arrays(F.lit(list(scaler.features)), F.lit(values.tolist()))[
            F.col("feature")
        ]
        for values in (scaler.mean, scaler.std)
    )
    statistics = feature_moments(edits, spec.columns).select(
        "feature",
        F.col("n_rows").alias("n_updates"),
        "mean",
        "std",
        F.try_divide(F.col("mean") - scaler_mean, scaler_std).alias("mean_shift"),
    )
    writer = statistics.writeStream.outputMode("complete")
    return start(
        warehouse, "scaler_drift", writer.foreachBatch(lambda df, _: report.replace(df))
    )
