"""Command-line interface: `python -m larder COMMAND --config FILE`."""

import argparse
import json
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager, nullcontext
from datetime import date
from typing import Any

from pyspark.sql import SparkSession

from larder.config import Config, load_config
from larder.errors import LarderError
from larder.operators.sampling import limit_rows
from larder.plans import exchange, ingest, quarantine, score, train
from larder.plans.prepare import prepare
from larder.plans.promote import promote_if_better
from larder.plans.publish import publish
from larder.plans.reporting import REPORTS, write_report
from larder.plans.warehouse import Warehouse
from larder.plans.workflow import STAGES, run_stages
from larder.sources.keyed_table import KeyedTable
from larder.sources.outputs import Output
from larder.sources.versions import VersionedFolder
from larder.streaming import centres, monitors, sizes, tables

log = logging.getLogger(__name__)

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

TABLE_NAMES = ("raw_table", "result_table")

STREAM_JOBS = {
    "ingest": tables.ingest_edits,
    "validate": tables.route_edits,
    "publish": lambda w: tables.publish_edits(w, w.load_model()),
    "hourly-quality": monitors.track_hourly_quality,
    "scaler-drift": lambda w: monitors.track_scaler_drift(w, w.load_model().scaler),
    "cluster-sizes": lambda w: sizes.track_cluster_sizes(w, w.load_model()),
    "adapt-centres": lambda w: centres.adapt_centres(w, w.load_model()),
}


def _get_table(warehouse: Warehouse, args: Namespace) -> KeyedTable:
    return getattr(warehouse, args.table)


def _run_train(warehouse: Warehouse, args: Namespace) -> dict[str, int]:
    return (
        train.train_and_score_all(warehouse)
        if args.score_all
        else train.train(warehouse)
    )


def _run_refine(warehouse: Warehouse, _: Namespace) -> dict[str, float]:
    fit_result = train.refine(warehouse, warehouse.load_model())
    return {"iterations": fit_result.iterations, "cost": fit_result.total_cost}


def _run_promote(warehouse: Warehouse, _: Namespace) -> dict[str, Any]:
    comparison = promote_if_better(warehouse)
    silhouettes = {
        "saved": comparison.saved_silhouette,
        "new": comparison.new.silhouette,
    }
    return {"promoted": comparison.promoted, "silhouettes": silhouettes}


def _run_quarantine(warehouse: Warehouse, args: Namespace) -> dict[str, int]:
    job = (
        quarantine.quarantine_records
        if args.kind == "records"
        else quarantine.quarantine_values
    )
    return job(warehouse)


def _run_preview(warehouse: Warehouse, args: Namespace) -> list[dict[str, Any]]:
    key = warehouse.spec.key
    rows = (
        limit_rows(warehouse.result_table.read(), args.rows, key).orderBy(key).collect()
    )
    return [row.asDict() for row in rows]


def _run_import_model(warehouse: Warehouse, args: Namespace) -> dict[str, int]:
    if args.tables:
        return exchange.import_model_tables(warehouse, *args.tables)
    return exchange.import_spark_ml(warehouse, args.spark_ml)


def _run_describe(warehouse: Warehouse, args: Namespace) -> dict[str, Any]:
    folder = Output(warehouse.spark, warehouse.path_of(args.name))
    if not folder.current().number:
        folder = VersionedFolder(warehouse.spark, folder.target)
    version = folder.current()
    return {
        "version": version.number,
        "parts": [folder.locate(part) for part in version.parts],
        "notes": version.notes,
        "unused_parts": folder.unused_parts(),
    }


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="larder", description="Cluster products by nutrition."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)

    def add_command(
        name: str, handler: Callable[[Warehouse, Namespace], Any], help_text: str
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(name, help=help_text, description=help_text)
        command.add_argument(
            "--config", required=True, help="the JSON configuration file"
        )
        command.set_defaults(run=handler)
        return command

    command = add_command(
        "run", lambda w, a: run_stages(w, a.first, a.last, a.resume), "run the stages"
    )
    command.add_argument("--first", choices=STAGES, default="ingest")
    command.add_argument("--last", choices=STAGES, default="publish")
    command.add_argument(
        "--resume", action="store_true", help="skip stages that are up to date"
    )

    add_command(
        "ingest", lambda w, _: ingest.ingest(w), "upsert the export into the raw table"
    )
    add_command(
        "prepare", lambda w, _: prepare(w), "write the valid products as model input"
    )

    command = add_command(
        "train", _run_train, "choose and save a model, its metrics and its predictions"
    )
    command.add_argument(
        "--score-all", action="store_true", help="predict beyond the sample"
    )

    command = add_command(
        "publish", lambda w, a: publish(w, a.align_numbers), "upsert the predictions"
    )
    command.add_argument(
        "--align-numbers", action="store_true", help="keep published numbers"
    )

    command = add_command(
        "ingest-deliveries",
        lambda w, a: ingest.ingest_deliveries(w, a.through),
        "upsert the feed into the raw table, day by day",
    )
    command.add_argument(
        "--through", type=date.fromisoformat, help="the last day to load"
    )

    add_command(
        "score",
        lambda w, _: score.score(w, w.load_model()),
        "predict with the saved model",
    )
    add_command(
        "score-export",
        lambda w, _: score.score_export(w, w.load_model()),
        "publish the export's products as the saved model scores them",
    )
    add_command(
        "resync",
        lambda w, _: score.resync(w, w.load_model()),
        "make the result table match the raw table and the saved model",
    )
    add_command(
        "refine", _run_refine, "retrain from the saved centres, keeping their numbers"
    )
    add_command(
        "promote",
        _run_promote,
        "retrain, keep the better of the two models and publish its clusters",
    )

    command = add_command(
        "quarantine", _run_quarantine, "write ignored export records or invalid values"
    )
    command.add_argument("kind", choices=("records", "values"))

    command = add_command(
        "report", lambda w, a: write_report(w, a.name), "write a report as Parquet"
    )
    command.add_argument("name", choices=REPORTS)

    command = add_command(
        "stream",
        lambda w, a: STREAM_JOBS[a.name](w).awaitTermination(),
        "follow the feed",
    )
    command.add_argument("name", choices=STREAM_JOBS)

    add_command(
        "cluster-sizes",
        lambda w, _: dict(sizes.cluster_sizes(w, w.load_model()).collect()),
        "print the sizes that the stream of that name keeps for the saved model",
    )

    command = add_command("preview", _run_preview, "print the first published rows")
    command.add_argument("--rows", type=int, default=10)

    command = add_command(
        "adopt",
        lambda w, a: _get_table(w, a).adopt(a.path),
        "start a table from Parquet",
    )
    command.add_argument("table", choices=TABLE_NAMES)
    command.add_argument("path")

    command = add_command(
        "compact", lambda w, a: _get_table(w, a).compact(), "merge a table's parts"
    )
    command.add_argument("table", choices=TABLE_NAMES)

    command = add_command(
        "describe",
        _run_describe,
        "print the current and unused parts of a table or output",
    )
    command.add_argument("name", help="such as raw_table, predictions or reports/drift")

    command = add_command(
        "import-model",
        _run_import_model,
        "replace the saved model by one from elsewhere",
    )
    source_group = command.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--tables", nargs=2, metavar=("SCALER", "CENTRES"))
    source_group.add_argument("--spark-ml", metavar="PATH")

    add_command(
        "export-model",
        lambda w, _: exchange.export_spark_ml(w, w.load_model()),
        "save a copy of the model that later training leaves alone",
    )
    return parser


def _get_or_create_session(
    command: str, config: Config
) -> AbstractContextManager[SparkSession]:
    """Reuse the active session without stopping it, or create one that stops on context exit."""
    if active_session := SparkSession.getActiveSession():
        return nullcontext(active_session)
    spark_conf = {
        "spark.app.name": f"larder {command}",
        **SESSION_DEFAULTS,
        **config.spark,
    }
    return SparkSession.builder.config(map=spark_conf).getOrCreate()


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, print its result as JSON and return the exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("larder").setLevel(logging.INFO)
    try:
        config = load_config(args.config)
        with _get_or_create_session(args.command, config) as spark:
            result = args.run(Warehouse(spark, config), args)
    except LarderError as error:
        log.error("%s", error)
        return 1
    if result is not None:
        print(json.dumps(result, ensure_ascii=False))
    return 0
