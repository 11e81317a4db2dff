"""NumPy k-means kernels that tasks run on a single block of points.

A block has one column per point: its standardised coordinates, a constant 1 and its squared norm.
With those two extra rows, one matrix product gives all squared distances, and a second gives
each cluster's *totals* (sufficient statistics): coordinate sums, size and sum of squared norms.
Totals are additive across blocks and are used to compute means, costs and silhouette scores.
"""

from collections.abc import Callable, Sequence
from typing import Any

import numpy as np

SIZE, SQUARES = -2, -1

# Tie tolerance, relative to the squared norms involved. The matrix product is not precise enough
# to distinguish squared distances that differ by less than this.
TIE_TOLERANCE = 1e-12

# A scan evaluates requests in one pass. Each request pairs a group with a function of a block and
# its draws; the function's results are merged across all blocks in that group.
Request = tuple[int, Callable[[np.ndarray, np.ndarray], Any]]
Merge = Callable[[list[Any]], Any]
Scan = Callable[[Sequence[Request], Merge], list[Any]]


def standardise(points: np.ndarray, mean: np.ndarray, std: np.ndarray) -> np.ndarray:
    """Convert points (one per row) to z-scores. Constant features map to 0."""
    return (points - mean) / np.where(std > 0, std, np.inf)


def as_block(coordinates: np.ndarray) -> np.ndarray:
    """Build a block from coordinates of shape (n_features, n_points)."""
    sq_norms = np.einsum("ij,ij->j", coordinates, coordinates)
    return np.ascontiguousarray(
        np.vstack([coordinates, np.ones_like(sq_norms), sq_norms])
    )


def distance_weights(centres: np.ndarray) -> np.ndarray:
    """Return the matrix `W` such that `W @ block` gives all squared centre-to-point distances."""
    return np.column_stack(
        [-2 * centres, (centres**2).sum(axis=1), np.ones(len(centres))]
    )


def assign(block: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return a one-hot (n_centres, n_points) nearest-centre matrix. Ties go to the lowest index."""
    weights = distance_weights(centres)
    sq_dists = weights @ block
    threshold = np.abs(sq_dists.min(axis=0)) + TIE_TOLERANCE * (
        block[SQUARES] + weights[:, SIZE].max()
    )
    membership = np.less_equal(sq_dists, threshold, out=sq_dists)
    if membership.sum() > block.shape[1]:
        tied = np.flatnonzero(membership.sum(axis=0) > 1)
        exact_sq_dists = [
            ((block[:SIZE, tied] - centre[:, None]) ** 2).sum(axis=0)
            for centre in centres
        ]
        membership[:, tied] = np.arange(len(centres))[:, None] == np.argmin(
            exact_sq_dists, axis=0
        )
    return membership


def totals(
    block: np.ndarray, centres: np.ndarray, weights: np.ndarray | None = None
) -> np.ndarray:
    membership = assign(block, centres)
    if weights is not None:
        membership *= weights
    return membership @ block.T


def build_totals_request(group: int, centres: np.ndarray) -> Request:
    return group, lambda block, _: totals(block, centres)


def sizes(stats: np.ndarray) -> list[int]:
    return stats[:, SIZE].astype(np.int64).tolist()


def compute_cluster_means(stats: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return each cluster's mean. Empty clusters keep their current centre."""
    counts = stats[:, [SIZE]]
    return np.divide(stats[:, :SIZE], counts, out=centres.copy(), where=counts > 0)


def costs(stats: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return each cluster's sum of squared distances to its centre."""
    return np.maximum((distance_weights(centres) * stats).sum(axis=1), 0.0)


def max_centre_shift(old_centres: np.ndarray, new_centres: np.ndarray) -> float:
    return float(np.linalg.norm(new_centres - old_centres, axis=1).max())


def silhouette_sum(block: np.ndarray, centres: np.ndarray, stats: np.ndarray) -> float:
    """Sum the block's squared-Euclidean silhouette scores, given the totals across all blocks."""
    non_empty = stats[:, SIZE] > 0
    membership = assign(block, centres[non_empty])
    stats = stats[non_empty]
    counts = stats[:, SIZE]
    weights = (
        np.column_stack([-2 * stats[:, :SIZE], stats[:, SQUARES], counts])
        / counts[:, None]
    )
    mean_sq_dists = weights @ block
    cluster_size = counts @ membership
    intra_dist = (
        np.einsum("ij,ij->j", mean_sq_dists, membership)
        * cluster_size
        / np.maximum(cluster_size - 1, 1)
    )
    np.copyto(mean_sq_dists, np.inf, where=membership > 0)
    intra_dist = np.maximum(intra_dist, 0.0)
    inter_dist = np.maximum(mean_sq_dists.min(axis=0), 0.0)
    mask = (cluster_size > 1) & (intra_dist != inter_dist)
    return float(
        (
            (inter_dist - intra_dist)[mask] / np.maximum(intra_dist, inter_dist)[mask]
        ).sum()
    )
