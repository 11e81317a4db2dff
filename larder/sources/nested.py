"""Readers for the two nested inputs: the catalogue export and the edit feed."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from larder.config import ProductSpec
from larder.errors import ConfigError
from larder.sources.files import HadoopPath


def scan_nested_parquet(spark: SparkSession, path: str, spec: ProductSpec) -> DataFrame:
    """Read only the record id, key, and nutrient names and amounts from an export.

    The read schema is pruned from the file schema, so amounts keep their stored type (string or
    numeric) and unused fields are skipped even in query plans that explode the array.
    """
    file_schema = spark.read.parquet(path).schema
    id_columns = [
        name for name in (spec.fitted_to(file_schema.names).record_id, spec.key) if name
    ]
    *id_fields, entries_field = _select_fields(
        file_schema, [*id_columns, spec.entries], path
    )
    entry_type = (
        entries_field.dataType.elementType
        if isinstance(entries_field.dataType, ArrayType)
        else None
    )
    if not isinstance(entry_type, StructType):
        raise ConfigError(f"{spec.entries} in {path} is not a list of structs")
    pruned_entry_type = StructType(
        _select_fields(entry_type, [spec.name_field, spec.amount_field], path)
    )
    read_schema = StructType(id_fields).add(spec.entries, ArrayType(pruned_entry_type))
    return spark.read.schema(read_schema).parquet(path)


def _select_fields(
    struct: StructType, names: Sequence[str], path: str
) -> list[StructField]:
    if missing := [name for name in names if name not in struct.names]:
        raise ConfigError(f"{path} lacks {missing}; it has {struct.names}")
    return [struct[name] for name in names]


def build_feed_schema(spec: ProductSpec) -> StructType:
    """Build the edit feed schema.

    Each edit contains the product's full nutrient list. Rows sharing an `update_id` are duplicates.
    """
    entry_type = (
        StructType()
        .add(spec.name_field, StringType())
        .add(spec.amount_field, DoubleType())
    )
    return (
        StructType()
        .add("update_id", LongType())
        .add(spec.key, StringType())
        .add("modified_at", TimestampNTZType())
        .add("received_at", TimestampNTZType())
        .add(spec.entries, ArrayType(entry_type))
    )


def scan_feed(spark: SparkSession, path: str, spec: ProductSpec) -> DataFrame:
    """Read all edits delivered so far as a batch DataFrame."""
    return spark.read.schema(build_feed_schema(spec)).parquet(path)


def stream_feed(
    spark: SparkSession,
    path: str,
    spec: ProductSpec,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream edits from a directory as files arrive, or from a single file."""
    if HadoopPath(spark, path).is_file():
        # The file source requires a directory or a glob, so convert the file name to a glob.
        directory, separator, file_name = path.rpartition("/")
        path = (
            directory
            + separator
            + "{"
            + re.sub(r"([\\*?\[\]{},])", r"\\\1", file_name)
            + "}"
        )
    reader = spark.readStream.schema(build_feed_schema(spec))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    return reader.option("maxFileAge", "36500d").parquet(path)
