"""Train on the model input, or warm-start from the saved model."""

import logging
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.clustering.kmeans import FitResult
from larder.clustering.model import ClusterModel
from larder.clustering.refining import refine_model
from larder.clustering.scoring import assign_clusters, project_predictions
from larder.clustering.selection import select_best_k, sweep_k, sweep_metrics
from larder.config import PREDICTION
from larder.plans.lineage import fingerprint
from larder.plans.warehouse import Warehouse

log = logging.getLogger(__name__)


def _build_lineage(warehouse: Warehouse, score_all: bool = False) -> dict[str, Any]:
    training_hash = fingerprint(
        warehouse.model_input.stamp(), warehouse.spec, warehouse.config.fit
    )
    scoring_hash = (
        fingerprint(warehouse.raw_table.current().parts) if score_all else None
    )
    return {"trained": training_hash, "scored_all": scoring_hash}


def _last_run_scored_all(warehouse: Warehouse) -> bool:
    """Return whether the last training run, even if incomplete, was set to score all products."""
    commit_metadata = (
        output.current().notes for output in (warehouse.model, warehouse.predictions)
    )
    return next(
        (bool(meta["scored_all"]) for meta in commit_metadata if "scored_all" in meta),
        False,
    )


def is_trained(warehouse: Warehouse) -> bool:
    """Return whether the model, metrics and predictions match the current input and settings."""
    lineage = _build_lineage(warehouse, _last_run_scored_all(warehouse))
    outputs = warehouse.model, warehouse.metrics, warehouse.predictions
    return all(output.has_notes(lineage) for output in outputs)


def _fit_and_save(
    warehouse: Warehouse, train_df: DataFrame, lineage: dict[str, Any]
) -> FitResult:
    fits = sweep_k(
        train_df, warehouse.spec.columns, warehouse.config.fit, warehouse.spec.key
    )
    best_fit = select_best_k(fits)
    warehouse.save_model(best_fit.model, lineage)
    warehouse.metrics.replace(sweep_metrics(fits), lineage)
    log.info(
        "saved the model for k=%d, with silhouette %.6f",
        best_fit.k,
        best_fit.silhouette,
    )
    return best_fit


def train(warehouse: Warehouse) -> dict[str, int]:
    """Sweep over k, then save the best model, all metrics and the predictions."""
    spec = warehouse.spec
    lineage = _build_lineage(warehouse)
    train_df = warehouse.model_input.read()
    best_fit = _fit_and_save(warehouse, train_df, lineage)
    predictions_df = project_predictions(
        assign_clusters(train_df, best_fit.model), spec.key, spec.columns
    )
    n_rows = warehouse.predictions.replace(predictions_df, lineage)
    log.info("predicted clusters for %d products", n_rows)
    return {"clusters": len(best_fit.sizes), "predicted": n_rows}


def train_and_score_all(warehouse: Warehouse) -> dict[str, int]:
    """Train on the model input, usually a sample, and score all valid products in the raw table.

    The predictions include an `in_sample` column that flags the training rows.
    """
    spec = warehouse.spec
    train_df = warehouse.model_input.read()
    lineage = _build_lineage(warehouse, score_all=True)
    best_fit = _fit_and_save(warehouse, train_df, lineage)
    train_keys_df = train_df.select(spec.key, F.lit(True).alias("in_sample"))
    products_df = (
        warehouse.valid_products().join(train_keys_df, spec.key, "left").fillna(False)
    )
    scored_df = assign_clusters(products_df, best_fit.model)
    n_rows = warehouse.predictions.replace(
        scored_df.select(*products_df.columns, PREDICTION), lineage
    )
    log.info("predicted clusters for %d products", n_rows)
    return {"clusters": len(best_fit.sizes), "predicted": n_rows}


def train_as_before(warehouse: Warehouse) -> dict[str, int]:
    """Retrain after an interruption or a change, scoring all products if the last run did."""
    return (
        train_and_score_all(warehouse)
        if _last_run_scored_all(warehouse)
        else train(warehouse)
    )


def refine(warehouse: Warehouse, model: ClusterModel) -> FitResult:
    """Refit the centroids on the current valid products and save the model, preserving labels."""
    fit = refine_model(warehouse.valid_products(), model, warehouse.config.fit)
    warehouse.save_model(fit.model)
    log.info("refined %d centres in %d iterations", fit.k, fit.iterations)
    return fit
