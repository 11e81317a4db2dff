"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Sequence
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.session import session_defaults
from larder.sources.scratch import ScratchFolder

# Rank assigned to null ids, so that they sort last.
MAX_RANK = 2**63 - 1

_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# A staged row can be megabytes, so the writer must check its buffered size early and often.
_PARQUET_OPTIONS = {"parquet.block.size": 8 << 20, "parquet.page.size.row.check.min": 2}

_intermediates: ContextVar[list[ScratchFolder]] = ContextVar("intermediates")


def stage(df: DataFrame, compression: str = "zstd") -> DataFrame:
    """Eagerly write `df` to shared scratch storage and return a DataFrame that reads it back.

    The staged table survives executor loss, and Spark knows its size when planning a join.
    Upstream shuffle files are released, so a chain of stages needs disk only for its largest step.
    """
    spark = df.sparkSession
    folder = ScratchFolder(df.sparkSession)
    _intermediates.get([]).append(folder)
    with session_defaults(spark, _SHUFFLE_CLEANUP_CONF):
        df.write.options(**_PARQUET_OPTIONS).parquet(
            folder.path, compression=compression
        )
    return spark.read.schema(df.schema).parquet(folder.path)


def staged[**P](compute: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate a function to `stage` its result and then delete its intermediate staged tables."""

    @wraps(compute)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        outer_folders = _intermediates.get([])
        inner_folders = []
        token = _intermediates.set(inner_folders)
        try:
            result = stage(compute(*args, **kwargs))
            outer_folders.append(inner_folders.pop())
            return result
        finally:
            _intermediates.reset(token)
            for folder in inner_folders:
                folder.remove()

    return wrapper


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB, unless the session already configures a size.

    Text processing uses many times its input size in memory, so Spark's 64 MB default would
    exhaust a Python worker. The setting is not restored, because Spark reads it when a DataFrame
    is executed rather than when it is defined.
    """
    if spark.conf.get(_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_KEY, "4MB")


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def total(df: DataFrame, column: Column | str) -> int:
    """Return the sum of an integer column, or 0 for an empty DataFrame."""
    return df.agg(F.sum(column)).first()[0] or 0


def id_to_rank(id_column: str) -> Column:
    return F.coalesce(F.col(id_column).cast("long"), F.lit(MAX_RANK))


def row_key(id_column: str = "doc_id", content_column: str = "text") -> Column:
    """Build a non-null key that sorts by id and breaks ties with a content hash."""
    return F.struct(
        id_to_rank(id_column).alias("rank"), F.xxhash64(content_column).alias("content")
    )


def wrap_row(df: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest the input columns in a `row` struct to avoid name collisions, and add `temp_columns`."""
    return df.select(
        F.struct("*").alias("row"), *(c.alias(name) for name, c in temp_columns.items())
    )


def unwrap_row(df: DataFrame, **results: Column) -> DataFrame:
    """Restore the columns in `row`. Each result replaces the same-named column or is appended."""
    new_columns = {name.lower(): column.alias(name) for name, column in results.items()}
    names = df.schema["row"].dataType.names
    row_columns = [
        new_columns.pop(name.lower(), F.col("row")[name].alias(name)) for name in names
    ]
    return df.select(*row_columns, *new_columns.values())


def salt_large_groups(
    df: DataFrame, keys: Sequence[str], row_weight: Column, salt_by: Column
) -> DataFrame:
    """Salt large groups by hash, adding `part` (the salt) and `parts` (the group's part count).

    `row_weight` is the fraction of a part's capacity that the row uses. The lookup table holds
    only groups that need several parts, so Spark can usually broadcast it; otherwise Spark splits
    the skewed join itself.
    """
    part_counts = df.groupBy(*keys).agg(
        F.ceil(F.sum(row_weight)).cast("int").alias("parts")
    )
    joined = df.join(stage(part_counts.filter("parts > 1")), list(keys), "left").fillna(
        {"parts": 1}
    )
    return joined.withColumn("part", F.pmod(F.xxhash64(salt_by), "parts").cast("int"))


def replicate_to_tiles(salted: DataFrame) -> DataFrame:
    """Replicate rows from `salt_large_groups` to tiles, keyed by a pair of parts (`low`, `high`).

    Any two parts of a group share exactly one tile, and each part also has a tile of its own.
    """
    tiles = salted.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    )
    tile_keys = {"low": F.least("part", "other"), "high": F.greatest("part", "other")}
    return tiles.withColumns(tile_keys).drop("other", "parts")
