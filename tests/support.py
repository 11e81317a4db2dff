"""Test helpers for comparing results and inspecting Spark query execution."""

import io
import itertools
import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

NAN, INF = math.nan, math.inf

# Force large-data code paths on small tables: no broadcast joins, many tasks, many Arrow batches.
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
LARGE_DATA_CONF = {
    **NO_BROADCAST_CONF,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
}

_DUCKDB_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def _sort_key(row: Sequence) -> tuple:
    non_float_keys = [
        (value is None, str(value)) for value in row if not isinstance(value, float)
    ]
    return non_float_keys, [
        f"{value + 0.0:.6g}" for value in row if isinstance(value, float)
    ]


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that rows match in any order. Floats are compared with a tolerance; NaN equals NaN."""
    rows = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_rows, expected_rows = (
        sorted(map(tuple, side), key=_sort_key) for side in (rows, expected)
    )
    assert len(actual_rows) == len(expected_rows), (
        len(actual_rows),
        len(expected_rows),
        actual_rows[:5],
        expected_rows[:5],
    )
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(map(_values_equal, left, right)), (
            left,
            right,
        )


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        # Parquet statistics exclude NaN, so by default DuckDB assumes the data contains none.
        scan_sql = f"read_parquet('{files}', can_have_nan = true)"
        connection.execute(f"CREATE VIEW {path.stem} AS FROM {scan_sql}")
    return connection


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str | Path) -> None:
    expected = connect_duckdb(data_dir).sql(sql)
    types = [_DUCKDB_TYPES.get(name, name.lower()) for name in map(str, expected.types)]
    assert df.dtypes == list(zip(expected.columns, types, strict=True))
    assert_rows_equal(df, expected.fetchall())


def physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def shuffled_columns(df: DataFrame) -> set[str]:
    """Return the names of all columns shuffled in the physical plan."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput.*", stdout.getvalue())
    return set(re.findall(r"(\w+)#\d", " ".join(exchange_inputs)))


def largest_task_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest output partition, as a measure of skew."""
    rows_per_partition = Counter(
        row[0] for row in df.select(F.spark_partition_id(), "*").collect()
    )
    return max(rows_per_partition.values()) / rows_per_partition.total()


@contextmanager
def session_settings(
    spark: SparkSession, settings: dict[str, object]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class SimulatedCrash(Exception):
    """Raised to simulate a crash of the entire application."""


@contextmanager
def stopping_before(
    owner: object, function: str, after_calls: int = 0
) -> Iterator[None]:
    """Patch `function` to crash after `after_calls` calls and expect the block to raise SimulatedCrash."""
    original = getattr(owner, function)
    call_counter = itertools.count()

    def crash_or_delegate(*args: object, **kwargs: object) -> object:
        if next(call_counter) >= after_calls:
            raise SimulatedCrash
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(owner, function, crash_or_delegate)
        yield
