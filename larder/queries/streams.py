"""Queries that run each streaming job until all available feed data has been processed."""

from pyspark.sql import DataFrame, SparkSession

from larder.queries import inputs
from larder.queries import sql_parts as sql
from larder.queries.inputs import create_temp_warehouse
from larder.streaming import centres, monitors, sizes, tables


def stream_ingest_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each product's latest edit by event time into the raw table, including late data."""
    warehouse = create_temp_warehouse(
        spark, data_dir, feed="product_updates", raw_table="product_raw"
    )
    tables.ingest_edits(warehouse).awaitTermination()
    return warehouse.raw_table.read()


LATEST_LOADABLE_EDITS_SQL = f"""(
    SELECT code, {sql.FEATURES} FROM {sql.EDITS}
    WHERE outcome NOT IN ('no_code', 'no_nutrients') QUALIFY {sql.IS_LATEST_EDIT})"""

STREAM_INGEST_UPDATES_SQL = (
    f"FROM {sql.upsert('product_raw', LATEST_LOADABLE_EDITS_SQL)}"
)


def stream_score_and_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each product's latest valid edit, scored by the saved model, to a new result table."""
    warehouse = create_temp_warehouse(spark, data_dir, feed="product_updates")
    tables.publish_edits(
        warehouse, inputs.load_saved_model(spark, data_dir)
    ).awaitTermination()
    return warehouse.result_table.read()


STREAM_SCORE_AND_PUBLISH_SQL = f"""
    SELECT code, {sql.FEATURES}, prediction
    FROM {sql.score_rows(sql.VALID_EDITS, "update_id")} QUALIFY {sql.IS_LATEST_EDIT}"""


def stream_validate_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route edits to the clean or quarantine output and return each once, with its outcome."""
    warehouse = create_temp_warehouse(spark, data_dir, feed="product_updates")
    tables.route_edits(warehouse).awaitTermination()
    return tables.read_routed_edits(warehouse).drop(tables.FOLDER)


STREAM_VALIDATE_UPDATES_SQL = (
    f"SELECT update_id, code, {sql.FEATURES}, outcome FROM {sql.EDITS}"
)


def stream_hourly_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, valid and late-arriving edits per event-time hour."""
    warehouse = create_temp_warehouse(spark, data_dir, feed="product_updates")
    monitors.track_hourly_quality(warehouse).awaitTermination()
    return monitors.get_hourly_quality_table(warehouse).read()


STREAM_HOURLY_QUALITY_SQL = f"""
    SELECT date_trunc('hour', edited_at) AS hour_start, count(*) AS n_updates,
           count(*) FILTER (outcome = 'valid') AS n_valid,
           count(*) FILTER (received_at > edited_at + INTERVAL 1 HOUR) AS n_late
    FROM {sql.EDITS} GROUP BY hour_start"""


def stream_scaler_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the feature statistics of valid edits with those of the saved scaler."""
    warehouse = create_temp_warehouse(spark, data_dir, feed="product_updates")
    monitors.track_scaler_drift(
        warehouse, inputs.saved_scaler(spark, data_dir)
    ).awaitTermination()
    return warehouse.report(monitors.SCALER_DRIFT_REPORT).read()


STREAM_SCALER_DRIFT_SQL = f"""
    SELECT feature, count(*) AS n_updates, avg(value) AS mean,
           coalesce(stddev_samp(value), 0) AS std,
           (avg(value) - saved.mean) / nullif(saved.std, 0) AS mean_shift
    FROM {sql.long(sql.VALID_EDITS)} JOIN saved_scaler saved USING (feature)
    GROUP BY feature, saved.mean, saved.std"""


def stream_cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count edited products per cluster of the saved model, based on their latest valid edits."""
    warehouse = create_temp_warehouse(spark, data_dir, feed="product_updates")
    model = inputs.load_saved_model(spark, data_dir)
    sizes.track_cluster_sizes(warehouse, model).awaitTermination()
    return sizes.cluster_sizes(warehouse, model)


STREAM_CLUSTER_SIZES_SQL = f"""
    SELECT cluster_no::INT AS prediction, count(code) AS n_products
    FROM saved_centres LEFT JOIN ({STREAM_SCORE_AND_PUBLISH_SQL}) p ON p.prediction = cluster_no
    GROUP BY cluster_no"""


def stream_adapt_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the saved centres from the feed and return them with weights and distances moved."""
    warehouse = create_temp_warehouse(spark, data_dir, feed="product_updates")
    model = inputs.load_saved_model(spark, data_dir)
    centres.adapt_centres(warehouse, model).awaitTermination()
    return centres.get_adapted_centres(warehouse, model)
