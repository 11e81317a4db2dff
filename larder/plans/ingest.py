"""Ingest nested records into the keyed raw table. Values are stored without validation."""

import logging
from datetime import date
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.operators.reshape import merge_records
from larder.operators.sampling import limit_rows
from larder.operators.small import collect_at_most
from larder.plans.lineage import fingerprint
from larder.plans.warehouse import Warehouse
from larder.sources.files import HadoopPath

log = logging.getLogger(__name__)

DELIVERY_DATE = "delivery_date"
# Each daily batch is one commit. Larger backlogs are rejected; load them in chunks with `through`.
MAX_DELIVERIES = 10_000


def _build_lineage(warehouse: Warehouse) -> dict[str, Any]:
    export_path = HadoopPath(warehouse.spark, warehouse.input_path("export"))
    return {
        "ingested": fingerprint(
            export_path.stamp(), warehouse.spec, warehouse.config.ingest_cap
        )
    }


def is_ingested(warehouse: Warehouse) -> bool:
    return warehouse.raw_table.has_notes(_build_lineage(warehouse))


def ingest(warehouse: Warehouse) -> dict[str, int]:
    """Upsert the export into the raw table, limited to the lowest `ingest_cap` codes if set."""
    # Capture lineage before listing files, so an export modified mid-run is reloaded next time.
    lineage = _build_lineage(warehouse)
    return ingest_records(warehouse, warehouse.export(), lineage)


def ingest_records(
    warehouse: Warehouse, records_df: DataFrame, lineage: dict[str, Any] | None = None
) -> dict[str, int]:
    """Upsert nested records from any source into the raw table, with the same cap as `ingest`."""
    spec = warehouse.spec
    max_rows = warehouse.config.ingest_cap
    products_df = merge_records(records_df, spec)
    if max_rows is not None:
        products_df = limit_rows(products_df, max_rows, spec.key)
    n_rows = warehouse.raw_table.upsert(products_df, lineage, unique_keys=True)
    log.info("ingested %d products into %s", n_rows, warehouse.raw_table.path)
    return {"ingested": n_rows}


def ingest_deliveries(
    warehouse: Warehouse, through: date | None = None
) -> dict[str, int]:
    """Upsert the feed in daily batches by received date, keeping each product's latest delivery.

    The table stores its latest delivery date as a high-water mark. The next run resumes from
    that date and reloads it, in case that day's data was incomplete.
    """
    table = warehouse.raw_table
    feed_df = warehouse.feed()
    if high_water_mark := table.current().notes.get(DELIVERY_DATE):
        feed_df = feed_df.filter(
            F.col("received_at") >= F.lit(high_water_mark).cast("timestamp_ntz")
        )
    feed_df = feed_df.withColumn(
        DELIVERY_DATE, F.col("received_at").cast("date").cast("string")
    )
    if through is not None:
        feed_df = feed_df.filter(F.col(DELIVERY_DATE) <= through.isoformat())
    date_rows = collect_at_most(
        feed_df.select(DELIVERY_DATE).distinct(), MAX_DELIVERIES, "deliveries"
    )
    dates = sorted(row[DELIVERY_DATE] for row in date_rows)
    deliveries_df = merge_records(
        feed_df, warehouse.spec.ordered_by("update_id"), [DELIVERY_DATE]
    )
    table.upsert_by_date(deliveries_df, DELIVERY_DATE, dates)
    log.info("ingested %d deliveries into %s", len(dates), table.path)
    return {"deliveries": len(dates)}
