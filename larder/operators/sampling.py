"""Deterministic row limits and random samples, independent of input order and partitioning."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.values import uniform_hash
from larder.operators.ordering import take_first_rows
from larder.operators.small import fits_broadcast
from larder.sources.scratch import pin

# Oversampling factor, so that a capped sample rarely has fewer rows than its cap.
OVERSAMPLING = 1.2

# Spark's built-in top-n gathers n rows from every partition into one task. On a full table this
# only suits a small n; on little more than n rows it suits any n that easily fits in one task.
SMALL_LIMIT = 1_000
ONE_TASK_LIMIT = 250_000
# The single-partition result is repartitioned so that downstream stages run in parallel.
ROWS_PER_TASK = 25_000

# Expected number of sampled keys among the first n: seven standard deviations below SMALL_LIMIT.
_PROBES_WITHIN_LIMIT = 800


def limit_rows(df: DataFrame, n: int, key: str) -> DataFrame:
    """Return the `n` rows with the lowest keys. Keys must be unique and non-null.

    For a large `n`, a small key sample gives a cutoff slightly above the n-th key. Spark pushes
    that filter down to the scan, so only rows up to the cutoff are sorted. If fewer than `n` rows
    pass the filter, this falls back to ranking all rows.
    """
    if n <= SMALL_LIMIT or fits_broadcast(df):
        return _take_ordered(df, n, [key])
    sampled_keys = sample_bernoulli(
        df.select(key), _PROBES_WITHIN_LIMIT / n, seed=0, keys=[key]
    )
    lowest_keys = sampled_keys.orderBy(key).limit(SMALL_LIMIT).collect()
    if len(lowest_keys) < SMALL_LIMIT:
        return _limit_candidates(df, n, [key])
    candidates = pin(df.filter(F.col(key) <= lowest_keys[-1][key]))
    return (
        _limit_candidates(candidates, n, [key])
        if candidates.count() >= n
        else take_first_rows(df, n, [key])
    )


def sample_bernoulli(
    df: DataFrame, fraction: float, seed: int, keys: Sequence[str]
) -> DataFrame:
    """Keep each key with probability `fraction`.

    Sampling uses a hash of the seed and key. `DataFrame.sample` depends on partitioning, so its
    result can change after a task retry.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"a sampling fraction lies in [0, 1], not {fraction}")
    return df.filter(uniform_hash(seed, *keys) < fraction)


def sample_capped(
    df: DataFrame, max_rows: int, seed: int, key: str, n_rows: int | None = None
) -> DataFrame:
    """Return a uniform sample of at most `max_rows` rows, or all rows if within that limit.

    Triggers a count unless `n_rows` is provided.
    """
    if n_rows is None:
        n_rows = df.count()
    if n_rows <= max_rows:
        return df
    sampled = sample_bernoulli(
        df, min(1.0, OVERSAMPLING * max_rows / n_rows), seed, [key]
    )
    return _limit_candidates(sampled, max_rows, [uniform_hash(seed, key), key])


def _limit_candidates(
    candidates: DataFrame, n: int, order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first `n` rows of a DataFrame that is not much larger than `n` rows."""
    if n <= ONE_TASK_LIMIT:
        return _take_ordered(candidates, n, order_by)
    return take_first_rows(candidates, n, order_by)


def _take_ordered(df: DataFrame, n: int, order_by: Sequence[Column | str]) -> DataFrame:
    top_rows = df.orderBy(*order_by).limit(n)
    n_partitions = math.ceil(n / ROWS_PER_TASK)
    return (
        top_rows.repartition(n_partitions, *order_by) if n_partitions > 1 else top_rows
    )
