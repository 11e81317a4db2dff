"""Publish predictions to the keyed result table."""

import logging
from typing import Any

from larder.clustering.numbering import label_mapping_by_overlap, renumbered
from larder.config import PREDICTION
from larder.plans.lineage import fingerprint
from larder.plans.warehouse import Warehouse

log = logging.getLogger(__name__)

# Columns that scoring jobs add for inspection and that are not published.
DIAGNOSTIC_COLUMNS = ("distance", "in_sample")


def _build_lineage(warehouse: Warehouse) -> dict[str, Any]:
    return {"published": fingerprint(warehouse.predictions.stamp())}


def is_published(warehouse: Warehouse) -> bool:
    return warehouse.result_table.has_notes(_build_lineage(warehouse))


def publish(warehouse: Warehouse, align_numbers: bool = False) -> dict[str, int]:
    """Upsert the predictions. Products missing from the batch keep their existing rows.

    With `align_numbers`, each new cluster is first mapped to the published label it overlaps
    most, so that labels stay stable for downstream consumers.
    """
    table = warehouse.result_table
    lineage = _build_lineage(warehouse)
    predictions_df = warehouse.predictions.read().drop(*DIAGNOSTIC_COLUMNS)
    if align_numbers:
        table.create_if_absent()
        label_mapping = label_mapping_by_overlap(
            table.read(), predictions_df, table.key
        )
        predictions_df = predictions_df.withColumn(
            PREDICTION, renumbered(label_mapping)
        )
        log.info("renumbered the clusters: %s", label_mapping)
    n_rows = table.upsert(predictions_df, lineage)
    log.info("published %d predictions to %s", n_rows, table.path)
    return {"published": n_rows}
