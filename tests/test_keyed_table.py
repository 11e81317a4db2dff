from pathlib import Path
from random import Random

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from larder.errors import ConcurrentWriteError, MissingDataError, RejectedBatchError
from larder.sources.keyed_table import KeyedTable
from tests.support import assert_rows_equal, stopping_before

SCHEMA = StructType().add("code", "string").add("fat", "double")


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path / "table"), SCHEMA, "code")


@pytest.fixture
def rows(spark):
    return lambda **values: spark.createDataFrame(list(values.items()), SCHEMA)


def test_upsert_merges_by_key_and_is_idempotent(table, rows):
    table.upsert(rows(a=1.0, b=2.0))
    for _ in range(2):
        assert table.upsert(rows(b=None, c=3.0)) == 2
        assert_rows_equal(table.read(), [("a", 1.0), ("b", None), ("c", 3.0)])


def test_read_raises_until_empty_upsert_creates_table(table, rows):
    with pytest.raises(MissingDataError):
        table.read()
    assert table.upsert(rows()) == table.upsert(rows(a=1.0).filter("false")) == 0
    assert table.read().schema == SCHEMA and table.read().isEmpty()


def test_upsert_matches_columns_by_name(table, rows):
    table.upsert(rows(a=1.0).select("fat", "code"))
    assert_rows_equal(table.read(), [("a", 1.0)])


@pytest.mark.parametrize(
    "spoil",
    [
        lambda df: df.withColumn("code", F.nullif("code", F.lit("b"))),
        lambda df: df.union(df.filter("code = 'b'")),
        lambda df: df.withColumn("fat", F.col("fat").cast("float")),
        lambda df: df.withColumn("salt", F.col("fat")),
        lambda df: df.drop("fat"),
    ],
    ids=["null key", "repeated key", "other type", "extra column", "missing column"],
)
def test_invalid_batch_is_rejected_atomically(table, rows, spoil):
    table.upsert(rows(a=1.0))
    with pytest.raises(RejectedBatchError):
        table.upsert(spoil(rows(a=5.0, b=6.0)))
    assert_rows_equal(table.read(), [("a", 1.0)])


def test_read_rejects_schema_mismatch(spark, table):
    table.create_if_absent()
    with pytest.raises(RejectedBatchError):
        KeyedTable(spark, table.path, SCHEMA[:1], "code").read()


def test_interrupted_upsert_leaves_table_readable_and_can_be_retried(table, rows):
    table.upsert(rows(a=1.0))
    batch_df = rows(a=2.0, b=3.0)
    with pytest.raises(PySparkException):
        table.upsert(
            batch_df.withColumn(
                "fat", F.expr("if(code = 'b', raise_error('lost'), fat)")
            )
        )
    with stopping_before(KeyedTable, "_commit"):
        table.upsert(batch_df)
    assert_rows_equal(table.read(), [("a", 1.0)])
    assert table.unused_parts()
    table.upsert(batch_df)
    assert_rows_equal(table.read(), [("a", 2.0), ("b", 3.0)])


def test_retried_task_writes_and_counts_rows_exactly_once(spark, table):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost")

    batch_df = spark.range(1_000).selectExpr("string(id) AS code", "double(id) AS fat")
    assert table.upsert(batch_df.mapInArrow(fail_first_attempt, SCHEMA)) == 1_000
    assert_rows_equal(table.read(), batch_df.collect())


def test_concurrent_write_from_stale_snapshot_is_rejected(
    spark, table, rows, monkeypatch
):
    stale_snapshot = table.create_if_absent()
    stale_writer = KeyedTable(spark, table.path, SCHEMA, "code")
    monkeypatch.setattr(stale_writer, "current", lambda: stale_snapshot)
    table.upsert(rows(a=1.0))
    with pytest.raises(ConcurrentWriteError):
        stale_writer.upsert(rows(a=2.0))
    assert_rows_equal(table.read(), [("a", 1.0)])


def test_read_is_snapshot_isolated_and_can_be_upserted_into_same_table(table, rows):
    table.upsert(rows(a=1.0))
    snapshot_df = table.read()
    table.upsert(snapshot_df.withColumn("fat", F.col("fat") + 1))
    table.compact()
    assert_rows_equal(snapshot_df, [("a", 1.0)])
    assert_rows_equal(table.read(), [("a", 2.0)])


def test_adopt_deduplicates_by_key_without_modifying_source_files(
    spark, table, rows, tmp_path
):
    source = tmp_path / "source"
    source_rows = [("a", 1.0), ("a", 2.0), (None, 3.0), ("b", 4.0)]
    spark.createDataFrame(source_rows, SCHEMA).write.parquet(str(source))
    original_files = {path: path.read_bytes() for path in source.iterdir()}
    table.adopt(str(source))
    table.upsert(rows(b=5.0))
    assert_rows_equal(table.read(), [("a", 2.0), ("b", 5.0)])
    table.compact()
    (part,) = table.current().parts
    assert_rows_equal(
        spark.read.parquet(str(Path(table.path, part))), [("a", 2.0), ("b", 5.0)]
    )
    assert {path: path.read_bytes() for path in source.iterdir()} == original_files
    with pytest.raises(RejectedBatchError):
        table.adopt(str(source))


def test_incremental_changes_match_dict_without_rewriting_base_part(spark, table, rows):
    rng = Random(1)
    expected = {str(i): rng.random() for i in range(5_000)}
    table.upsert(rows(**expected))
    (base_part,) = table.current().parts
    for _ in range(12):
        changes = {
            str(rng.randrange(8)): rng.choice([-1.0, rng.random()]) for _ in "abc"
        }
        table.apply_changes(rows(**changes), is_deletion=F.col("fat") < 0)
        expected = {code: fat for code, fat in (expected | changes).items() if fat >= 0}
    assert_rows_equal(table.read(), expected.items())
    assert table.current().parts[0] == base_part and len(table.current().parts) < 8
    table.compact()
    assert_rows_equal(table.read(), expected.items())
