"""Centre initialisation with k-means|| (Bahmani et al., VLDB 2012).

A few full scans each sample candidate points, favouring those far from earlier candidates.
A final scan assigns every row to its nearest candidate. The result is a small weighted coreset,
which is clustered to get the initial centres for each fit. Sampling is based on row hashes,
so initialisation does not depend on partitioning.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np

from larder.clustering import kernels

SAMPLING_ROUNDS = 3
# Each round samples twice the largest k, but at least this many points.
MIN_SAMPLE_SIZE = 32
RECLUSTERING_STEPS = 30

# 2^64 divided by the golden ratio, the standard Fibonacci hashing multiplier.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def build_coresets(
    scan: kernels.Scan, n_groups: int, k: int, seed: int
) -> list[np.ndarray]:
    """Return coreset totals per group, with at least `k` rows if it has `k` distinct points."""
    size, samples = max(2 * k, MIN_SAMPLE_SIZE), [[] for _ in range(n_groups)]
    for salt in np.random.default_rng(seed).integers(
        2**63, size=SAMPLING_ROUNDS, dtype=np.uint64
    ):
        requests = [
            partial(_sample_candidates, known=known, salt=salt, size=size)
            for known in samples
        ]
        selected = scan(
            list(enumerate(requests)), partial(_select_top_candidates, size=size)
        )
        samples = [
            np.unique([*known, *new[:, :-1]], axis=0)
            for known, new in zip(samples, selected)
        ]
    return scan(
        [
            kernels.build_totals_request(group, points)
            for group, points in enumerate(samples)
        ],
        sum,
    )


def choose_initial_centres(
    coreset: np.ndarray, k: int, seed: int, n_trials: int
) -> np.ndarray:
    """Cluster the coreset into `k` centres `n_trials` times and return the best centres, sorted."""
    coreset = coreset[coreset[:, kernels.SIZE] > 0]
    weights = coreset[:, kernels.SIZE]
    block = kernels.as_block(coreset[:, : kernels.SIZE].T / weights)
    rng = np.random.default_rng([seed, k])

    def ranking_key(centres: np.ndarray) -> tuple[bool, float]:
        totals = kernels.totals(block, centres, weights)
        return not totals[:, kernels.SIZE].all(), kernels.costs(totals, centres).sum()

    def run_trial() -> np.ndarray:
        initial_centres = centres = _init_kmeans_plus_plus(
            block[: kernels.SIZE], weights, k, rng
        )
        for _ in range(RECLUSTERING_STEPS):
            updated = kernels.compute_cluster_means(
                kernels.totals(block, centres, weights), centres
            )
            if np.array_equal(updated, centres):
                break
            centres = updated
        return min(centres, initial_centres, key=ranking_key)

    best = min((run_trial() for _ in range(n_trials)), key=ranking_key)
    return best[np.lexsort(best.T[::-1])]


def _sample_candidates(
    block: np.ndarray, draws: np.ndarray, known: Sequence, salt: np.uint64, size: int
) -> np.ndarray:
    """Sample a block's candidates for one round, as rows of coordinates plus a sampling key.

    Keys are exponentially distributed with rate equal to the squared distance to the nearest known
    point. Taking the smallest samples in proportion to that distance without needing its sum.
    """
    bits = (draws * 2.0**53).astype(np.uint64) ^ salt
    for _ in range(2):
        bits = (bits ^ (bits >> 32)) * _HASH_MULTIPLIER
    keys = -np.log1p((bits >> 11) / -(2.0**53))
    if len(known):
        keys /= np.maximum(
            (kernels.distance_weights(known) @ block).min(axis=0), kernels.TIE_TOLERANCE
        )
    # Adding zero turns -0.0 into 0.0.
    return _select_top_candidates(
        [np.column_stack([block[: kernels.SIZE].T + 0.0, keys])], size
    )


def _select_top_candidates(entries: Sequence[np.ndarray], size: int) -> np.ndarray:
    """Return up to `size` distinct points with the smallest sampling keys."""
    rows, index_by_point = np.vstack(entries), {}
    for index in np.argsort(rows[:, -1]):
        index_by_point.setdefault(rows[index, :-1].tobytes(), index)
        if len(index_by_point) == size:
            break
    return rows[list(index_by_point.values())]


def _init_kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Choose initial centres with greedy k-means++ (Arthur and Vassilvitskii, 2007)."""

    def compute_sq_dists(index: int) -> np.ndarray:
        offsets = points - points[:, [index]]
        return np.einsum("ij,ij->j", offsets, offsets)

    centre_indices = [rng.choice(len(weights), p=weights / weights.sum())]
    sq_dists = compute_sq_dists(centre_indices[0])
    while len(centre_indices) < k and sq_dists.any():
        candidates = rng.choice(
            len(weights), size=4, p=sq_dists * weights / (sq_dists @ weights)
        )
        trial_sq_dists = np.array(
            [np.minimum(sq_dists, compute_sq_dists(i)) for i in candidates]
        )
        best = np.argmin(trial_sq_dists @ weights)
        centre_indices.append(candidates[best])
        sq_dists = trial_sq_dists[best]
    return points[:, centre_indices].T
