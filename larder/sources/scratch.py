"""Checkpoint and scratch storage that survives executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from larder.errors import ConfigError
from larder.session import is_local

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory from `spark.checkpoint.dir` or the SparkContext.

    Only local sessions fall back to a temporary directory if neither is set.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if not is_local(spark):
            raise ConfigError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        checkpoint_dir = "file://" + tempfile.mkdtemp(prefix="larder-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/larder-{uuid.uuid4().hex}"


class ScratchFolder:
    """A removable scratch directory. Its path is always generated by `new_scratch_path`."""

    def __init__(self, spark: SparkSession) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path(new_scratch_path(spark))
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def path(self) -> str:
        return self._path.toString()

    def remove(self) -> None:
        self._fs.delete(self._path, True)


def pin(df: DataFrame) -> DataFrame:
    """Checkpoint `df` so that query plans can reuse it without recomputation."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def store(df: DataFrame) -> DataFrame:
    """Materialise `df` like `pin`, but as Parquet to enable size statistics and column pruning."""
    scratch_path = new_scratch_path(df.sparkSession)
    df.write.parquet(scratch_path)
    return df.sparkSession.read.schema(df.schema).parquet(scratch_path)
