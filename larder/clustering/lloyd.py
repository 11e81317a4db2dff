"""Lloyd's algorithm for multiple candidates, with one shared pass over the data per iteration."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from larder.clustering import kernels, starts


@dataclass(eq=False)
class Candidate:
    """State of a k-means fit on one group. Once fitting ends, `totals` correspond to `centres`."""

    group: int
    k: int
    seed: int
    centres: np.ndarray
    totals: np.ndarray | None = None
    iterations: int = 0
    last_move: float = np.inf


def init_candidates(
    scan: kernels.Scan,
    n_groups: int,
    k_seed_pairs: Sequence[tuple[int, int]],
    n_trials: int,
) -> list[Candidate]:
    """Initialise one candidate per group and (k, seed) pair, ordered by group and then by pair."""
    k_values, seeds = zip(*k_seed_pairs)
    return [
        Candidate(
            group, k, seed, starts.choose_initial_centres(coreset, k, seed, n_trials)
        )
        for group, coreset in enumerate(
            starts.build_coresets(scan, n_groups, max(k_values), min(seeds))
        )
        for k, seed in k_seed_pairs
    ]


def run_lloyd_iterations(
    scan: kernels.Scan, candidates: Sequence[Candidate], max_iter: int, tolerance: float
) -> None:
    """Update each candidate's centres to their cluster means, for up to `max_iter` iterations.

    A candidate converges once no centre shifts by more than `tolerance`. If the last update moved
    any centre, one extra pass recomputes the totals for the final centres.
    """
    while candidates:
        results = scan(
            [kernels.build_totals_request(c.group, c.centres) for c in candidates], sum
        )
        active_candidates = []
        for candidate, totals in zip(candidates, results, strict=True):
            candidate.totals = totals
            if candidate.iterations < max_iter and candidate.last_move > tolerance:
                means = kernels.compute_cluster_means(totals, candidate.centres)
                candidate.last_move = kernels.max_centre_shift(candidate.centres, means)
                candidate.centres, candidate.iterations = (
                    means,
                    candidate.iterations + 1,
                )
                if candidate.last_move:
                    active_candidates.append(candidate)
        candidates = active_candidates
