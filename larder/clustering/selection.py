"""Select the number of clusters by silhouette score."""

import logging
import math
from collections.abc import Sequence
from typing import Any

import numpy as np
from pyspark.sql import DataFrame

from larder.clustering import kernels
from larder.clustering.blocks import PointBlocks
from larder.clustering.kmeans import FitResult, fit_candidates
from larder.clustering.lloyd import Candidate
from larder.clustering.scaling import fit_scaler
from larder.config import FitSettings
from larder.errors import ModelError

log = logging.getLogger(__name__)


def sweep_k(
    df: DataFrame,
    features: Sequence[str],
    settings: FitSettings,
    key: str | None = None,
) -> list[FitResult]:
    """Standardise the features and fit a model for each configured k, in ascending order.

    Each fit includes its mean squared Euclidean silhouette over all rows. Requires at least two
    distinct points. Passing a `key` improves initialisation when many points are duplicates.
    """
    scaler, n_rows = fit_scaler(df, features)
    if not scaler.std.any():
        raise ModelError("cannot form clusters from fewer than two distinct points")
    param_grid = [(k, settings.seed) for k in settings.cluster_counts]
    with PointBlocks(df, [scaler], [n_rows], key) as blocks:
        candidates = fit_candidates(blocks, param_grid, settings)
        sums = blocks.scan(
            [_build_silhouette_request(candidate) for candidate in candidates]
        )
    fits = [
        FitResult.of(c, scaler, total / n_rows)
        for c, total in zip(candidates, sums, strict=True)
    ]
    for fit in fits:
        log.info(
            "k=%d: silhouette %.6f after %d iterations",
            fit.k,
            fit.silhouette,
            fit.iterations,
        )
    return fits


def _build_silhouette_request(candidate: Candidate) -> kernels.Request:
    centres = candidate.centres
    totals = candidate.totals
    if np.count_nonzero(totals[:, kernels.SIZE]) < 2:
        raise ModelError(f"the fit for k={candidate.k} ended with a single cluster")
    return candidate.group, lambda block, _: kernels.silhouette_sum(
        block, centres, totals
    )


def select_best_k(fits: Sequence[FitResult]) -> FitResult:
    """Return the fit with the highest silhouette, ignoring NaN. Ties go to the smallest k."""
    scored = [fit for fit in fits if not math.isnan(fit.silhouette)]
    if not scored:
        raise ModelError("no candidate model has a silhouette")
    return min(scored, key=lambda fit: (-fit.silhouette, fit.k))


def select_lowest_cost(fits: Sequence[FitResult]) -> FitResult:
    """Return the lowest-cost fit among fits with the same k. Ties go to the lowest seed."""
    return min(fits, key=lambda fit: (fit.total_cost, fit.seed))


def sweep_metrics(fits: Sequence[FitResult]) -> list[dict[str, Any]]:
    """Return one JSON-serialisable metrics record per fit, sorted by ascending k."""
    return [
        {"k": fit.k, "silhouette": fit.silhouette, "iterations": fit.iterations}
        for fit in sorted(fits, key=lambda fit: fit.k)
    ]
