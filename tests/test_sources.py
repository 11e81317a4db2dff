import json
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from larder import ProductSpec
from larder.errors import ConfigError, MissingDataError, ModelError, TooManyRowsError
from larder.operators.small import collect_at_most
from larder.sources import scratch
from larder.sources.model_tables import read_model, read_scaler
from larder.sources.nested import scan_nested_parquet
from larder.sources.outputs import JsonOutput, ParquetOutput
from tests.support import assert_rows_equal

SPEC = ProductSpec()


@pytest.fixture
def written(spark, tmp_path):
    def write_parquet(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / name))
        return str(tmp_path / name)

    return write_parquet


def test_scan_preserves_source_types_and_prunes_unused_fields(spark, awkward_dir):
    export_df = scan_nested_parquet(spark, f"{awkward_dir}/product_dump.parquet", SPEC)
    assert dict(export_df.dtypes) == {
        "row_id": "bigint",
        "code": "string",
        "nutriments": "array<struct<name:string,100g:float>>",
    }


@pytest.mark.parametrize(
    "spec",
    [
        ProductSpec(key="barcode"),
        ProductSpec(entries="countries"),
        ProductSpec(amount_field="kg"),
    ],
)
def test_scan_raises_when_schema_does_not_match_spec(spark, awkward_dir, spec):
    with pytest.raises(ConfigError):
        scan_nested_parquet(spark, f"{awkward_dir}/product_dump.parquet", spec)


def test_output_can_be_overwritten_with_own_subset_or_empty_result(spark, tmp_path):
    output = ParquetOutput(spark, str(tmp_path / "output"))
    assert output.replace(spark.range(5)) == 5
    assert output.replace(output.read().filter("id > 2")) == 2
    assert_rows_equal(output.read(), [(3,), (4,)])
    assert output.replace(output.read().filter("false")) == 0
    assert output.read().columns == ["id"] and output.read().isEmpty()
    assert len(output.unused_parts()) == 2


def test_partial_write_is_not_committed(spark, tmp_path):
    output = ParquetOutput(spark, str(tmp_path / "output"))
    failing_df = spark.range(9).selectExpr("if(id = 8, raise_error('lost'), id) AS id")
    with pytest.raises(PySparkException):
        output.replace(failing_df)
    with pytest.raises(MissingDataError):
        output.read()
    output.replace(spark.range(1))
    with pytest.raises(PySparkException):
        output.replace(failing_df)
    assert_rows_equal(output.read(), [(0,)])


def test_external_parquet_is_preserved_on_failed_write_and_replaced_on_success(
    spark, written
):
    path = written("output", [(1,), (2,)], "other int")
    output = ParquetOutput(spark, path)
    with pytest.raises(PySparkException):
        output.replace(spark.range(1).selectExpr("int(raise_error('lost')) AS id"))
    assert_rows_equal(output.read(), [(1,), (2,)])
    output.replace(spark.range(7, 8), {"origin": "test"})
    assert pq.read_table(path).to_pylist() == [{"id": 7}] and output.has_notes(
        {"origin": "test"}
    )

    spark.range(3).toDF("theirs").write.mode("overwrite").parquet(path)
    assert output.read().columns == ["theirs"] and not output.has_notes(
        {"origin": "test"}
    )


def test_output_rolls_back_when_rename_fails(spark, tmp_path):
    output = JsonOutput(spark, str(tmp_path / "output"))
    output.replace("old")
    with pytest.raises((OSError, Py4JJavaError)), output.replacing():
        pass
    assert output.read() == "old"


def test_json_output_returns_latest_write(spark, tmp_path):
    path = tmp_path / "document.json"
    for number in range(1, 11):
        JsonOutput(spark, str(path)).replace({"number": number / 3})
        assert JsonOutput(spark, str(path)).read() == {"number": number / 3}
    assert json.loads(path.read_text()) == {"number": 10 / 3}


def test_model_tables_are_read_by_name_and_must_include_all_features(spark, written):
    rows = [("b", 2.0, 4.0), ("a", 1.0, 3.0)]
    path = written("scaler", rows, "feature string, mean double, std double")
    scaler = read_scaler(spark, path, ["a", "b"])
    schema = "b double, cluster_no bigint, a double"
    model = read_model(
        spark, written("centres", [(6.0, 1, 5.0), (8.0, 0, 7.0)], schema), scaler
    )
    expected = {
        "features": ["a", "b"],
        "mean": [1, 2],
        "std": [3, 4],
        "centres": [[7, 8], [5, 6]],
    }
    assert model.to_dict() == expected

    with pytest.raises(ModelError, match="cover"):
        read_scaler(spark, path, ["a", "c"])
    with pytest.raises(ModelError, match="cover"):
        read_model(
            spark, written("narrow", [(0, 1.0)], "cluster_no bigint, a double"), scaler
        )
    with pytest.raises(ModelError, match="gaps"):
        read_model(spark, written("gap", [(1.0, 1, 1.0)], schema), scaler)


def test_collect_at_most_raises_instead_of_truncating(spark):
    assert len(collect_at_most(spark.range(3), 3, "rows")) == 3
    with pytest.raises(TooManyRowsError):
        collect_at_most(spark.range(4), 3, "rows")


@pytest.mark.parametrize("keep", [scratch.pin, scratch.store])
def test_intermediate_data_is_written_to_configured_checkpoint_dir(spark, keep):
    checkpoint_dir = Path(spark.conf.get(scratch.CHECKPOINT_DIR_KEY))
    files_before = set(checkpoint_dir.rglob("part-*"))
    assert_rows_equal(keep(spark.range(2)), [(0,), (1,)])
    assert set(checkpoint_dir.rglob("part-*")) > files_before


def test_non_local_master_requires_explicit_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ConfigError, match=scratch.CHECKPOINT_DIR_KEY):
        scratch.get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
