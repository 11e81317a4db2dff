"""Fit multiple Euclidean k-means candidates in shared passes over the data.

Spark ML scans the data once per model and iteration, does not accept initial centres, and its
results depend on partitioning. It needs well over a hundred passes to sweep seven values of k.
Here all candidates share every pass, so a sweep needs only as many passes as its slowest fit.
Each iteration is one assignment step and one update step over all rows, regardless of data size.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
from pyspark.sql import DataFrame

from larder.clustering import kernels, lloyd
from larder.clustering.blocks import PointBlocks
from larder.clustering.lloyd import Candidate
from larder.clustering.model import ClusterModel, Scaler
from larder.clustering.scaling import fit_scaler
from larder.config import MAX_CLUSTERS, FitSettings
from larder.errors import ConfigError


@dataclass(frozen=True, eq=False)
class FitResult:
    """A fitted model with its training metadata and per-cluster totals."""

    model: ClusterModel
    k: int
    seed: int
    iterations: int
    totals: np.ndarray
    silhouette: float = math.nan

    @classmethod
    def of(
        cls, fitted: Candidate, scaler: Scaler, silhouette: float = math.nan
    ) -> Self:
        model = ClusterModel(scaler, fitted.centres)
        return cls(
            model, fitted.k, fitted.seed, fitted.iterations, fitted.totals, silhouette
        )

    @property
    def sizes(self) -> list[int]:
        return kernels.sizes(self.totals)

    @property
    def costs(self) -> list[float]:
        """Each cluster's sum of squared distances to its centre."""
        return kernels.costs(self.totals, self.model.centres).tolist()

    @property
    def total_cost(self) -> float:
        return sum(self.costs)


def fit_candidates(
    blocks: PointBlocks, k_seed_pairs: Sequence[tuple[int, int]], settings: FitSettings
) -> list[Candidate]:
    """Fit one candidate per group and (k, seed) pair, ordered by group and then by pair."""
    n_groups = len(blocks.sizes)
    candidates = lloyd.init_candidates(
        blocks.scan, n_groups, k_seed_pairs, settings.start_trials
    )
    lloyd.run_lloyd_iterations(
        blocks.scan, candidates, settings.max_iter, settings.tolerance
    )
    return candidates


def fit_kmeans(
    df: DataFrame,
    features: Sequence[str],
    k: int,
    settings: FitSettings,
    key: str | None = None,
) -> FitResult:
    """Standardise the rows and fit `k` clusters, or fewer if there are fewer distinct points.

    `key` distinguishes duplicate points, which improves initialisation when they are common.
    """
    return _fit_seeds(df, features, k, 1, settings, key)[0]


def fit_restarts(
    df: DataFrame,
    features: Sequence[str],
    k: int,
    n_restarts: int,
    settings: FitSettings,
    key: str | None = None,
) -> list[FitResult]:
    """Fit with consecutive seeds, using one initialisation each to expose seed sensitivity."""
    return _fit_seeds(
        df, features, k, n_restarts, replace(settings, start_trials=1), key
    )


def _fit_seeds(
    df: DataFrame,
    features: Sequence[str],
    k: int,
    n_seeds: int,
    settings: FitSettings,
    key: str | None,
) -> list[FitResult]:
    if not 1 <= k <= MAX_CLUSTERS:
        raise ConfigError(f"k must lie between 1 and {MAX_CLUSTERS}, not {k}")
    scaler, n_rows = fit_scaler(df, features)
    k_seed_pairs = [(k, settings.seed + offset) for offset in range(n_seeds)]
    with PointBlocks(df, [scaler], [n_rows], key) as blocks:
        candidates = fit_candidates(blocks, k_seed_pairs, settings)
    return [FitResult.of(candidate, scaler) for candidate in candidates]
