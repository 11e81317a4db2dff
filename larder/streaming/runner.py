"""Source, checkpoint and trigger setup shared by all streaming jobs."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from larder.clustering.model import ClusterModel
from larder.plans.lineage import fingerprint
from larder.plans.warehouse import Warehouse
from larder.session import is_local, session_defaults
from larder.sources.nested import stream_feed

log = logging.getLogger(__name__)

STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_feed_stream(warehouse: Warehouse) -> DataFrame:
    path = warehouse.input_path("feed")
    files_per_batch = warehouse.config.stream.files_per_batch
    return stream_feed(warehouse.spark, path, warehouse.spec, files_per_batch)


def get_model_scoped_name(name: str, model: ClusterModel) -> str:
    """Return the job and output name for a job whose state is valid for only one model.

    Retraining changes the name, and thus the checkpoint, so the job reprocesses the whole feed.
    """
    return f"{name}/{fingerprint(model.to_dict())}"


def start(warehouse: Warehouse, name: str, writer: DataStreamWriter) -> StreamingQuery:
    """Start a streaming query, resuming from the checkpoint for this name if one exists."""
    interval = warehouse.config.stream.interval
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    checkpoint = warehouse.path_of(f"checkpoints/{name}")
    log.info("starting %s from the checkpoint %s", name, checkpoint)
    spark = warehouse.spark
    settings = dict(STATE_STORE_CONFIG)
    if is_local(spark):
        # Each partition has a state store, and Spark's default of 200 overloads a single machine.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    # A query copies the session's settings when it starts.
    with session_defaults(spark, settings):
        return (
            writer.trigger(**trigger).option("checkpointLocation", checkpoint).start()
        )
