"""Streaming jobs that write feed edits to keyed tables and file sinks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from larder.clustering.model import ClusterModel
from larder.clustering.scoring import assign_clusters, project_predictions
from larder.operators.edits import (
    VALID,
    validate_edits,
    get_latest_edits,
    filter_loadable_edits,
    deduplicate_edits,
    filter_valid_edits,
)
from larder.plans.warehouse import Warehouse
from larder.sources.keyed_table import KeyedTable
from larder.streaming.runner import read_feed_stream, start

ROUTED_EDITS = "edits"
FOLDER = "folder"
CLEAN = "clean"
QUARANTINE = "quarantine"


def upsert_updates(
    warehouse: Warehouse, name: str, aggregate: DataFrame, table: KeyedTable
) -> StreamingQuery:
    """Upsert a streaming aggregate with one row per key into a keyed table.

    Each batch contains the full new state of its updated keys, so replays are idempotent.
    """
    table.create_if_absent()
    writer = aggregate.writeStream.outputMode("update")
    writer = writer.foreachBatch(
        lambda df, _: table.upsert(df, unique_keys=True, defer_merge=True)
    )
    return start(warehouse, name, writer)


def ingest_edits(warehouse: Warehouse) -> StreamingQuery:
    """Upsert each product's latest edit that lists at least one feature into the raw table.

    The state store holds every product's latest edit, so late data cannot overwrite a newer edit.
    """
    spec = warehouse.spec
    latest = get_latest_edits(
        filter_loadable_edits(read_feed_stream(warehouse), spec),
        spec.key,
        *spec.columns,
    )
    return upsert_updates(warehouse, "ingest_edits", latest, warehouse.raw_table)


def publish_edits(warehouse: Warehouse, model: ClusterModel) -> StreamingQuery:
    """Score each product's latest valid edit and upsert it into the result table."""
    spec = warehouse.spec
    latest = get_latest_edits(
        filter_valid_edits(read_feed_stream(warehouse), spec), spec.key, *spec.columns
    )
    scored = project_predictions(assign_clusters(latest, model), spec.key, spec.columns)
    return upsert_updates(warehouse, "publish_edits", scored, warehouse.result_table)


def route_edits(warehouse: Warehouse) -> StreamingQuery:
    """Append deduplicated, flattened edits and their `outcome` to a clean or quarantine partition.

    Both partitions belong to one Spark file sink, so each batch commits to them atomically.
    """
    spec = warehouse.spec
    edits = validate_edits(read_feed_stream(warehouse), spec)
    folder = F.when(F.col("outcome") == VALID, CLEAN).otherwise(QUARANTINE)
    writer = (
        deduplicate_edits(edits, spec.key, *spec.columns, "outcome")
        .withColumn(FOLDER, folder)
        .writeStream.format("parquet")
        .partitionBy(FOLDER)
        .option("path", warehouse.path_of(ROUTED_EDITS))
    )
    return start(warehouse, "route_edits", writer)


def read_routed_edits(warehouse: Warehouse) -> DataFrame:
    """Read the edits committed by `route_edits`. Filter on `FOLDER` for partition pruning."""
    raw_ddl = warehouse.spec.raw_schema.toDDL()
    schema = f"update_id bigint, {raw_ddl}, outcome string, {FOLDER} string"
    path = warehouse.path_of(ROUTED_EDITS)
    return warehouse.spark.read.schema(schema).parquet(path)
