"""Stage outputs stored as plain files at a configured path and fully replaced on each write.

Each version is staged under `PATH.history` and renamed to `PATH` once complete, so an interrupted
write leaves the output unchanged. Any existing content, including files from external tools, is
archived in the history directory, which also stores each version's commit metadata.
"""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from larder.errors import ConcurrentWriteError, MissingDataError
from larder.sources.files import HadoopPath
from larder.sources.versions import CommitMetadata, VersionedFolder


class Output(VersionedFolder):
    """A file or directory in any format that is replaced as a unit."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.target = path.rstrip("/")
        super().__init__(spark, f"{self.target}.history")

    @contextmanager
    def replacing(self, metadata: CommitMetadata | None = None) -> Iterator[str]:
        """Yield a staging path whose content replaces the output if the block succeeds."""
        base_version = self.current()
        staging_path = self.locate(self._new_part())
        yield staging_path
        if self.current().number != base_version.number:
            raise ConcurrentWriteError(f"{self.target} changed during this write")
        target = HadoopPath(self.spark, self.target)
        self._swap(HadoopPath(self.spark, staging_path), target)
        self._commit(
            base_version,
            [target.qualified()],
            {**(metadata or {}), "stamp": target.stamp()},
        )

    def exists(self) -> bool:
        return HadoopPath(self.spark, self.target).exists()

    def data_path(self) -> str:
        """Return the output path, or raise `MissingDataError` if it does not exist."""
        if not self.exists():
            raise MissingDataError(f"{self.target} holds no finished output")
        return self.target

    def stamp(self) -> str:
        """Return a fingerprint for change detection, or an empty string if there is no output."""
        return HadoopPath(self.spark, self.target).stamp() if self.exists() else ""

    def notes(self) -> CommitMetadata:
        """Return the latest commit metadata, or `{}` if the output was since modified externally."""
        metadata = super().notes()
        return metadata if metadata.get("stamp") == self.stamp() else {}

    def _swap(self, staging_path: HadoopPath, target: HadoopPath) -> None:
        backup_path = HadoopPath(self.spark, self.locate(self._new_part()))
        if target.exists():
            target.move_to(backup_path)
        try:
            staging_path.move_to(target)
        finally:
            if backup_path.exists() and not target.exists():
                backup_path.move_to(target)


class ParquetOutput(Output):
    """A Parquet table, such as the model input or the predictions."""

    def replace(self, df: DataFrame, metadata: CommitMetadata | None = None) -> int:
        """Overwrite the output with `df` and return its row count. `df` may read the old output."""
        observation = Observation()
        with self.replacing(
            {**(metadata or {}), "schema": df.schema.jsonValue()}
        ) as path:
            df.observe(observation, F.count("*").alias("rows")).write.parquet(path)
        return observation.get["rows"]

    def read(self) -> DataFrame:
        """Read the current output, which may also be Parquet written by an external tool."""
        reader = self.spark.read
        schema = self.notes().get("schema")
        if schema:
            reader = reader.schema(StructType.fromJson(schema))
        return reader.parquet(self.data_path())


class JsonOutput(Output):
    """A small JSON document in a single file, such as the metrics of a sweep."""

    def replace(self, document: Any, metadata: CommitMetadata | None = None) -> None:
        with self.replacing(metadata) as path:
            HadoopPath(self.spark, path).create_text(
                json.dumps(document, indent=2, allow_nan=False)
            )

    def read(self) -> Any:
        return json.loads(HadoopPath(self.spark, self.data_path()).read_text())
