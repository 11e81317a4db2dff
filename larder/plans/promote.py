"""Retrain and promote the candidate model only if it improves the silhouette score."""

import logging
from dataclasses import dataclass

from larder.clustering.kmeans import FitResult
from larder.clustering.model import ClusterModel
from larder.clustering.scoring import assign_clusters, project_predictions
from larder.clustering.selection import select_best_k, sweep_k, sweep_metrics
from larder.clustering.silhouette import mean_silhouette
from larder.plans.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PromotionResult:
    """Comparison of a candidate fit with the saved model.

    `saved_silhouette` is None if the saved model assigns all products to a single cluster.
    """

    saved: ClusterModel
    saved_silhouette: float | None
    new: FitResult

    @property
    def promoted(self) -> bool:
        return (
            self.saved_silhouette is None or self.new.silhouette > self.saved_silhouette
        )


def promote_if_better(warehouse: Warehouse) -> PromotionResult:
    """Train on all valid products, keep the better model, and publish its predictions.

    Both clusterings are evaluated with the same scaling, fitted on the current products. The
    saved model is kept on a tie, and nothing is written if training fails.
    """
    spec = warehouse.spec
    saved_model = warehouse.load_model()
    products_df = warehouse.valid_products()
    fits = sweep_k(products_df, spec.columns, warehouse.config.fit, spec.key)
    saved_silhouette = mean_silhouette(
        assign_clusters(products_df, saved_model), spec.columns
    )
    result = PromotionResult(saved_model, saved_silhouette, select_best_k(fits))
    log.info("silhouettes: saved %s, new %s", saved_silhouette, result.new.silhouette)
    if result.promoted:
        warehouse.save_model(result.new.model)
        warehouse.metrics.replace(sweep_metrics(fits))
    scored_df = assign_clusters(products_df, warehouse.load_model())
    predictions_df = project_predictions(scored_df, spec.key, spec.columns)
    warehouse.result_table.upsert(predictions_df, unique_keys=True)
    return result
