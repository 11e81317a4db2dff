import io
import json
import subprocess
import sys
from contextlib import redirect_stdout
from pathlib import Path

import pytest

import larder
from larder import cli
from larder.plans.reporting import REPORTS


def write_config(work_dir: Path, data_dir: str) -> str:
    paths = {
        "root": str(work_dir / "warehouse"),
        "export": f"{data_dir}/product_dump.parquet",
        "feed": f"{data_dir}/product_updates.parquet",
    }
    spark_conf = {"spark.master": "local[2]", "spark.sql.shuffle.partitions": "2"}
    raw_config = {"paths": paths, "fit": {"min_k": 3, "max_k": 4}, "spark": spark_conf}
    (work_dir / "config.json").write_text(json.dumps(raw_config))
    return str(work_dir / "config.json")


@pytest.fixture(scope="module")
def command(spark, awkward_dir, tmp_path_factory):
    """Return a CLI runner for a warehouse built by running the four pipeline stages separately."""
    config_path = write_config(tmp_path_factory.mktemp("cli"), awkward_dir)

    def run_cli(*arguments):
        with redirect_stdout(io.StringIO()) as stdout:
            assert cli.main([*arguments, "--config", config_path]) == 0
        return json.loads(stdout.getvalue() or "null")

    for stage in ("ingest", "prepare", "train", "publish"):
        assert run_cli(stage)
    assert run_cli("run", "--resume") == {}
    return run_cli


@pytest.mark.parametrize("arguments", [[], ["polish", "--config", "x"], ["prepare"]])
def test_invalid_arguments_exit_with_usage_error(arguments):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(arguments)
    assert exc_info.value.code == 2


def test_missing_config_file_fails(tmp_path, caplog):
    assert cli.main(["prepare", "--config", str(tmp_path / "absent.json")]) == 1
    assert "absent.json" in caplog.text


def test_run_requires_library_only_on_driver(awkward_dir, tmp_path):
    # Only the driver's `sys.path` is extended, so Spark's Python workers cannot import the library.
    script = "import sys; sys.path.append(sys.argv.pop()); from larder.cli import main; main()"
    arguments = ["run", "--config", write_config(tmp_path, awkward_dir)]
    command = [
        sys.executable,
        "-c",
        script,
        *arguments,
        str(Path(larder.__file__).parents[1]),
    ]
    result = subprocess.run(
        command, cwd=tmp_path, capture_output=True, check=True, timeout=600
    )
    assert json.loads(result.stdout)["published"] > 0


@pytest.mark.parametrize("name", REPORTS)
def test_every_report_is_written_as_plain_parquet(spark, command, name):
    result = command("report", name)
    assert spark.read.parquet(result["path"]).count() == result["rows"]


def test_preview_is_unchanged_after_compaction(command):
    rows = command("preview", "--rows", "3")
    assert len(rows) == 3 and rows == sorted(rows, key=lambda row: row["code"])
    command("publish", "--align-numbers")
    assert len(command("describe", "result_table")["parts"]) > 1
    command("compact", "result_table")
    state = command("describe", "result_table")
    assert len(state["parts"]) == 1 and state["unused_parts"]
    assert command("preview", "--rows", "3") == rows


def test_spark_ml_round_trip_preserves_predictions(command):
    command("import-model", "--spark-ml", command("export-model")["path"])
    assert command("resync") == {"changed": 0}
    assert command("score")["predicted"] == command("score-export")["published"]


def test_quarantine_rerun_overwrites_previous_output(command):
    for kind in ("records", "values"):
        assert command("quarantine", kind) == command("quarantine", kind)
    assert len(command("describe", "quarantine/invalid_values")["parts"]) == 1


def test_stream_without_trigger_interval_stops_after_processing_available_data(command):
    assert command("stream", "hourly-quality") is None
    assert command("describe", "hourly_quality")["parts"]
