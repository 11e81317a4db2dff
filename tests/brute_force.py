"""Brute-force reference implementations for verifying the library's clustering results."""

import numpy as np
from pyspark.sql import DataFrame


def collect_matrix(df: DataFrame, columns: list[str]) -> np.ndarray:
    return np.array(df.select(*columns).collect(), float).reshape(-1, len(columns))


def standardise(points: np.ndarray, reference: np.ndarray | None = None) -> np.ndarray:
    """Standardise by the mean and sample standard deviation of `reference` (default: `points`)."""
    reference = points if reference is None else reference
    std = np.where(
        np.ptp(reference, axis=0) > 0,
        reference.std(axis=0, ddof=int(len(reference) > 1)),
        np.inf,
    )
    return (points - reference.mean(axis=0)) / std


def compute_squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    return np.column_stack([((points - other) ** 2).sum(axis=1) for other in others])


def assign_nearest_centre(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return compute_squared_distances(points, centres).argmin(axis=1)


def compute_cluster_means(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Run one Lloyd iteration. Centres of empty clusters are left unchanged."""
    labels = assign_nearest_centre(points, centres)
    new_centres = centres.copy()
    for cluster in np.unique(labels):
        new_centres[cluster] = points[labels == cluster].mean(axis=0)
    return new_centres


def run_lloyd(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, int]:
    """Return the centres and iteration count at convergence (tolerance 1e-4) or 50 iterations."""
    iterations, max_shift = 0, np.inf
    while iterations < 50 and max_shift > 1e-4:
        centres, previous = compute_cluster_means(points, centres), centres
        max_shift = np.linalg.norm(centres - previous, axis=1).max()
        iterations = iterations + 1
    return centres, iterations


def compute_assignment_agreement(points: np.ndarray, labels: np.ndarray) -> float:
    clusters = np.unique(labels)
    means = np.array([points[labels == cluster].mean(axis=0) for cluster in clusters])
    return float((clusters[assign_nearest_centre(points, means)] == labels).mean())


def silhouettes(
    points: np.ndarray, labels: np.ndarray, squared: bool = True
) -> np.ndarray:
    distances = compute_squared_distances(points, points) ** (1 if squared else 0.5)
    scores = np.zeros(len(points))
    for index, label in enumerate(labels):
        if (n_other_members := np.count_nonzero(labels == label) - 1) > 0:
            a = distances[index, labels == label].sum() / n_other_members
            b = min(
                distances[index, labels == other].mean()
                for other in set(labels) - {label}
            )
            scores[index] = 0.0 if a == b else (b - a) / max(a, b)
    return scores


def adjusted_rand(labels_a: np.ndarray, labels_b: np.ndarray) -> float:
    pairs = np.triu_indices(len(labels_a), 1)
    a, b = (np.equal.outer(labels, labels)[pairs] for labels in (labels_a, labels_b))
    expected_index = a.mean() * b.mean()
    return ((a & b).mean() - expected_index) / (
        (a.mean() + b.mean()) / 2 - expected_index
    )
