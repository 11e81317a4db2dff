"""A Parquet table with a fixed schema, one row per key, and upserts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from larder.errors import MissingDataError, RejectedBatchError
from larder.operators.quality import dedup_by_key
from larder.operators.small import get_broadcast_threshold
from larder.sources.files import HadoopPath
from larder.sources.versions import CommitMetadata, Version, VersionedFolder

# Compact a part with all later parts once their total size exceeds this multiple of its own. This
# limits the part count and write amplification, and caps a read at three times the first part.
MERGE_RATIO = 2

# Per-row metadata columns: the version that added the row, and a tombstone flag.
_VERSION = "_version"
_DELETED = "_deleted"


class KeyedTable(VersionedFolder):
    """A merge-on-read table where upserts replace whole rows by key and insert new keys.

    A small upsert writes only a delta, which readers broadcast and merge with the older rows.
    Once the deltas exceed the session's broadcast threshold, the writer compacts them so that
    readers never have to shuffle the table. Batches and adopted files are validated on ingestion,
    so a read always returns one row per key.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, key: str
    ) -> None:
        super().__init__(spark, path)
        self.schema = schema
        self.key = key
        metadata_fields = [
            StructField(_VERSION, LongType()),
            StructField(_DELETED, BooleanType()),
        ]
        self._stored_schema = StructType([*schema, *metadata_fields])
        self._definition = {"key": key, "columns": _get_column_types(schema)}

    def current(self) -> Version:
        version = super().current()
        stored_definition = version.notes.get("definition", self._definition)
        if stored_definition != self._definition:
            raise RejectedBatchError(
                f"{self.path} is defined as {stored_definition}, not {self._definition}"
            )
        return version

    def create_if_absent(self) -> Version:
        version = self.current()
        return version if version.number else self._advance(version, [])

    def adopt(self, parquet_path: str, unique_keys: bool = False) -> None:
        """Initialise an empty table from existing Parquet files without copying or modifying them.

        Keys are validated once, unless `unique_keys` is set. If any are null or duplicated, the
        table uses a deduplicated copy without null keys instead. Otherwise the source files must
        stay in place until the table is fully compacted, for example by `compact`.
        """
        base_version = self.current()
        if base_version.parts:
            raise RejectedBatchError(f"{self.path} already holds rows")
        df = self.spark.read.parquet(parquet_path)
        self._require_schema(df)
        part = HadoopPath(self.spark, parquet_path).qualified()
        if not unique_keys and self._count_faulty_keys(part):
            part = self._new_part()
            dedup_by_key(df.dropna(subset=self.key), [self.key]).write.parquet(
                self.locate(part)
            )
        self._advance(base_version, [part])

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes."""
        version = self.current()
        if not version.number:
            raise MissingDataError(
                f"there is no table at {self.path}; load or adopt one first"
            )
        return (
            self._merged(version, 0).filter(F.isnull(_DELETED)).drop(_VERSION, _DELETED)
        )

    def upsert(
        self,
        batch: DataFrame,
        metadata: CommitMetadata | None = None,
        unique_keys: bool = False,
        defer_merge: bool = False,
    ) -> int:
        """Upsert the batch and return its row count, creating the table if it does not exist.

        A schema mismatch, null key or duplicate key rejects the whole batch. The duplicate check
        shuffles the keys, so set `unique_keys` to skip it for a batch already grouped by key.
        Writers that cannot wait for a full rewrite can set `defer_merge` to leave it to `compact`.
        """
        self._require_schema(batch)
        return self._append(batch, metadata, unique_keys, defer_merge)

    def apply_changes(
        self, changes: DataFrame, is_deletion: Column, unique_keys: bool = False
    ) -> int:
        """Apply upserts and deletes in a single commit. Extra columns are ignored."""
        df = changes.select(
            *self.schema.names, F.when(is_deletion, True).alias(_DELETED)
        )
        self._require_schema(df.drop(_DELETED))
        return self._append(df, None, unique_keys)

    def upsert_by_date(
        self, batches: DataFrame, date_column: str, dates: Sequence[str]
    ) -> None:
        """Upsert one batch per ISO date, in order. Rows must be unique by `date_column` and key.

        A single job writes all batches. Each is then committed separately, with its date stored
        under `date_column` in the commit metadata, so that an interrupted run can resume.
        """
        self._require_schema(batches.drop(date_column))
        version = self.create_if_absent()
        if not dates:
            return
        version_offset = F.array_position(F.lit(list(dates)), F.col(date_column))
        part, _ = self._write_part(
            batches, version.number + version_offset, partition_by=[date_column]
        )
        partition_dirs = HadoopPath(self.spark, self.locate(part)).names()
        for day in dates:
            new_parts = [
                f"{part}/{name}"
                for name in partition_dirs
                if name == f"{date_column}={day}"
            ]
            version = self._advance(
                version, version.parts + new_parts, {date_column: day}
            )
        self._merge_if_outgrown(version)

    def compact(self) -> None:
        """Rewrite the table as a single part in its own directory, so reads are a plain scan."""
        version = self.current()
        if version.parts:
            self._merge_from(version, 0)

    def _require_schema(self, df: DataFrame) -> None:
        if _get_column_types(df.schema) != self._definition["columns"]:
            expected = self.schema.simpleString()
            actual = df.schema.simpleString()
            raise RejectedBatchError(
                f"{self.path} takes the schema {expected}, not {actual}"
            )

    def _count_faulty_keys(self, part: str) -> int:
        key_counts = self._scan([part]).groupBy(self.key).count()
        return key_counts.filter((F.col("count") > 1) | F.isnull(self.key)).count()

    def _append(
        self,
        df: DataFrame,
        metadata: CommitMetadata | None,
        unique_keys: bool,
        defer_merge: bool = False,
    ) -> int:
        base_version = self.create_if_absent()
        part, n_rows = self._write_part(df, F.lit(base_version.number + 1))
        if not unique_keys and (n_duplicate_keys := self._count_faulty_keys(part)):
            raise RejectedBatchError(
                f"rows for {self.path} repeat {n_duplicate_keys} of their keys"
            )
        parts = [*base_version.parts, part] if n_rows else base_version.parts
        self._merge_if_outgrown(
            self._advance(base_version, parts, metadata), defer_merge
        )
        return n_rows

    def _write_part(
        self, df: DataFrame, version_number: Column, partition_by: Sequence[str] = ()
    ) -> tuple[str, int]:
        """Write `df` as an uncommitted part and return its relative path and row count."""
        part = self._new_part()
        observation = Observation()
        observed = df.observe(
            observation, F.count("*").alias("rows"), F.count(self.key).alias("keys")
        )
        versioned = observed.withColumn(_VERSION, version_number.cast("long"))
        versioned.write.partitionBy(*partition_by).parquet(self.locate(part))
        counts = observation.get
        if counts["keys"] < counts["rows"]:
            raise RejectedBatchError(f"rows for {self.path} have a null {self.key}")
        return part, counts["rows"]

    def _scan(self, parts: Sequence[str]) -> DataFrame:
        return self.spark.read.schema(self._stored_schema).parquet(
            *map(self.locate, parts)
        )

    def _merged(self, version: Version, start: int) -> DataFrame:
        """Return the latest row per key in the parts from `start` onwards, including tombstones."""
        base = self._scan(version.parts[start : start + 1])
        delta_parts = version.parts[start + 1 :]
        if not delta_parts:
            return base
        changes = self._scan(delta_parts)
        if len(delta_parts) > 1:
            value_columns = (name for name in changes.columns if name != self.key)
            latest_values = (
                F.max_by(name, _VERSION).alias(name) for name in value_columns
            )
            changes = changes.groupBy(self.key).agg(*latest_values)
        return base.join(changes, self.key, "left_anti").unionByName(changes)

    def _merge_if_outgrown(self, version: Version, defer_merge: bool = False) -> None:
        part_sizes = [
            HadoopPath(self.spark, self.locate(part)).size() for part in version.parts
        ]
        if not defer_merge and sum(part_sizes[1:]) > max(
            get_broadcast_threshold(self.spark), 0
        ):
            self._merge_from(version, 0)
            return
        for start, size in enumerate(part_sizes):
            if sum(part_sizes[start + 1 :]) > MERGE_RATIO * size:
                self._merge_from(version, start)
                return

    def _merge_from(self, version: Version, start: int) -> None:
        merged = self._merged(version, start)
        part = self._new_part()
        if start == 0:
            merged = merged.filter(F.isnull(_DELETED)).drop(_VERSION, _DELETED)
        merged.write.parquet(self.locate(part))
        self._advance(version, [*version.parts[:start], part])

    def _advance(
        self,
        base_version: Version,
        parts: Sequence[str],
        metadata: CommitMetadata | None = None,
    ) -> Version:
        merged_metadata = {
            **base_version.notes,
            **(metadata or {}),
            "definition": self._definition,
        }
        return self._commit(base_version, parts, merged_metadata)


def _get_column_types(schema: StructType) -> dict[str, str]:
    return {field.name: field.dataType.simpleString() for field in schema}
