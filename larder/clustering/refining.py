"""Warm-start retraining from a model's existing centres, preserving its cluster IDs."""

import numpy as np
from pyspark.sql import DataFrame

from larder.clustering import kernels, lloyd
from larder.clustering.blocks import PointBlocks
from larder.clustering.kmeans import FitResult
from larder.clustering.model import ClusterModel
from larder.config import FitSettings


def refine_model(
    df: DataFrame, model: ClusterModel, settings: FitSettings
) -> FitResult:
    """Run Lloyd iterations from the model's centres, reusing its scaler.

    The result is deterministic: the same rows always produce the same centres.
    """
    k, n_rows = len(model.centres), df.count()
    if not n_rows:
        empty_block = kernels.as_block(np.empty((len(model.features), 0)))
        return FitResult(
            model, k, settings.seed, 1, kernels.totals(empty_block, model.centres)
        )
    candidate = lloyd.Candidate(0, k, settings.seed, model.centres)
    with PointBlocks(df, [model.scaler], [n_rows]) as blocks:
        lloyd.run_lloyd_iterations(
            blocks.scan, [candidate], settings.max_iter, settings.tolerance
        )
    return FitResult.of(candidate, model.scaler)
