"""Batch scoring with a saved model, without retraining."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.clustering.model import ClusterModel
from larder.clustering.scoring import assign_clusters, project_predictions
from larder.operators.changes import DELETE, compute_changeset
from larder.operators.quality import filter_ranges
from larder.operators.reshape import merge_records
from larder.plans.warehouse import Warehouse

log = logging.getLogger(__name__)

RESYNC_REPORT = "resync_changes"


def _score_for_publishing(
    warehouse: Warehouse, products_df: DataFrame, model: ClusterModel
) -> DataFrame:
    spec = warehouse.spec
    return project_predictions(
        assign_clusters(products_df, model), spec.key, spec.columns
    )


def score(warehouse: Warehouse, model: ClusterModel) -> dict[str, int]:
    """Write predictions and centroid distances for all valid products in the raw table."""
    n_rows = warehouse.predictions.replace(
        assign_clusters(warehouse.valid_products(), model)
    )
    log.info("predicted clusters for %d products", n_rows)
    return {"predicted": n_rows}


def score_export(warehouse: Warehouse, model: ClusterModel) -> dict[str, int]:
    """Score the export and upsert directly into the result table, in one job with one shuffle."""
    spec = warehouse.spec
    products_df = filter_ranges(merge_records(warehouse.export(), spec), spec.ranges)
    scored_df = _score_for_publishing(warehouse, products_df, model)
    n_rows = warehouse.result_table.upsert(scored_df, unique_keys=True)
    log.info("published %d products of the export", n_rows)
    return {"published": n_rows}


def resync(warehouse: Warehouse, model: ClusterModel) -> dict[str, int]:
    """Sync the result table to exactly match the model's predictions for the valid raw products.

    The changeset is saved as a report, then applied in one commit. Nothing else is written.
    """
    table = warehouse.result_table
    report = warehouse.report(RESYNC_REPORT)
    target_df = _score_for_publishing(warehouse, warehouse.valid_products(), model)
    table.create_if_absent()
    report.replace(compute_changeset(table.read(), target_df, table.key))
    is_deletion = F.col("change_type") == DELETE
    n_rows = table.apply_changes(report.read(), is_deletion, unique_keys=True)
    log.info("changed %d rows of %s", n_rows, table.path)
    return {"changed": n_rows}
