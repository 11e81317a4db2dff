"""Measure cluster stability across different samples of the training data."""

from collections.abc import Sequence
from fractions import Fraction
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from larder.clustering import kernels
from larder.clustering.blocks import PointBlocks
from larder.clustering.kmeans import fit_candidates
from larder.clustering.scaling import fit_scaler
from larder.config import FitSettings
from larder.functions.values import uniform_hash
from larder.operators.small import create_local_dataframe


def adjusted_rand(
    n_rows: int, pairs_both: int, pairs_a: int, pairs_b: int
) -> float | None:
    """Compute the adjusted Rand index (Hubert and Arabie, 1985): 1 if identical, 0 at chance.

    The `pairs_*` arguments count ordered row pairs that share a cluster in both clusterings and
    in each one. Returns None if the index is undefined because its denominator is zero.
    """
    expected_pairs = Fraction(pairs_a * pairs_b, max(n_rows * (n_rows - 1), 1))
    denominator = Fraction(pairs_a + pairs_b, 2) - expected_pairs
    return float((pairs_both - expected_pairs) / denominator) if denominator else None


def split_half_stability(
    df: DataFrame, key: str, features: Sequence[str], settings: FitSettings
) -> DataFrame:
    """For each `k`, fit two models on disjoint halves and measure their agreement on all rows.

    A `k` that matches real groups gives an `adjusted_rand` near 1. The halves share one scaler
    and every scan of the data, so this costs about as much as one sweep.
    """
    scaler, n_rows = fit_scaler(df, features)
    split_df = df.withColumn(
        "_half", (uniform_hash(settings.seed, key) < 0.5).cast("int")
    )
    param_grid = [(k, settings.seed) for k in settings.cluster_counts]
    with PointBlocks(
        split_df, [scaler] * 2, [n_rows / 2] * 2, key, group="_half"
    ) as blocks:
        candidates = fit_candidates(blocks, param_grid, settings)
        pairs = zip(
            candidates[: len(param_grid)], candidates[len(param_grid) :], strict=True
        )
        counters = [
            partial(_contingency_matrix, a.centres, b.centres) for a, b in pairs
        ]
        counts = blocks.scan(
            [(half, counter) for counter in counters for half in (0, 1)]
        )

    def count_ordered_pairs(sizes: np.ndarray) -> int:
        return sum(int(size) * (int(size) - 1) for size in sizes.flat)

    rows = []
    for k, first, second in zip(
        settings.cluster_counts, counts[::2], counts[1::2], strict=True
    ):
        matrix = first + second
        pair_counts = map(
            count_ordered_pairs, (matrix, matrix.sum(axis=1), matrix.sum(axis=0))
        )
        rows.append((k, n_rows, adjusted_rand(n_rows, *pair_counts)))
    return create_local_dataframe(
        df.sparkSession, rows, "k int, n_products bigint, adjusted_rand double"
    )


def _contingency_matrix(
    first: np.ndarray, second: np.ndarray, block: np.ndarray, _draws: np.ndarray
) -> np.ndarray:
    return kernels.assign(block, first) @ kernels.assign(block, second).T
