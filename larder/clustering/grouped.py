"""Fit a separate k-means model per group, for any number and size of groups.

Models are stored in a table with one row per group, containing `feature_means`, `feature_stds`,
the standardised `centres` and the cluster `sizes`.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import batched
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.clustering import kernels, lloyd
from larder.clustering.blocks import PointBlocks, as_matrix
from larder.clustering.kmeans import fit_candidates
from larder.clustering.model import Scaler
from larder.clustering.scaling import assemble_features
from larder.config import PREDICTION, FitSettings
from larder.functions.geometry import array_argmin
from larder.functions.values import uniform_hash
from larder.operators.joins import lookup_join, materialize_for_size_estimate
from larder.operators.moments import feature_moments
from larder.operators.small import create_local_dataframe
from larder.sources.scratch import new_scratch_path

# Maximum group size (rows times features) that is fitted within a single task.
MAX_VALUES_IN_TASK = 1_000_000

# Number of large groups per batch. Groups in a batch share their passes over the data.
GROUPS_PER_WAVE = 256


def fit_group_models(
    df: DataFrame,
    key: str,
    group: str,
    features: Sequence[str],
    k: int,
    settings: FitSettings,
) -> DataFrame:
    """Scale and fit each non-null group independently. Scans the input multiple times.

    Groups are counted first. Small groups are fitted in parallel, each within a single task. Large
    groups stay distributed and are fitted in shared passes, so no group is downsampled.
    Both paths use the same algorithm and produce the same centres, up to floating-point error.
    """
    spark = df.sparkSession
    scratch_dir = new_scratch_path(df.sparkSession)
    rows = df.select(F.col(key).alias("_key"), F.col(group).alias("_group"), *features)
    rows = rows.filter(F.isnotnull("_group"))
    schema = (
        f"_group {df.schema[group].dataType.simpleString()}, feature_means array<double>, "
        "feature_stds array<double>, centres array<array<double>>, sizes array<bigint>"
    )
    sizes_df = rows.groupBy("_group").agg(F.count("*").alias("_size"))
    large_groups = materialize_for_size_estimate(
        sizes_df.filter(F.col("_size") * len(features) > MAX_VALUES_IN_TASK)
    )

    small_group_rows = lookup_join(
        rows, large_groups, "_group", spread_by="_key"
    ).filter(F.isnull("_size"))
    _fit_small_groups(small_group_rows, features, k, settings, schema).write.parquet(
        scratch_dir
    )
    for group_keys in batched(
        (row["_group"] for row in large_groups.toLocalIterator()), GROUPS_PER_WAVE
    ):
        models_df = create_local_dataframe(
            spark, _fit_large_groups(rows, group_keys, features, k, settings), schema
        )
        models_df.coalesce(1).write.mode("append").parquet(scratch_dir)
    return (
        spark.read.schema(schema)
        .parquet(scratch_dir)
        .withColumnRenamed("_group", group)
    )


def assign_within_groups(
    df: DataFrame, models_df: DataFrame, key: str, group: str, features: Sequence[str]
) -> DataFrame:
    """Add a `prediction` column using each group's model. Rows with no model are dropped."""
    mean = F.col("feature_means")
    std = F.col("feature_stds")
    z_scores = {
        f"_z{index}": F.coalesce(
            F.try_divide(F.col(name) - mean[index], std[index]), F.lit(0.0)
        )
        for index, name in enumerate(features)
    }

    def squared_distance(centre: Column) -> Column:
        return sum(
            (F.col(name) - centre[index]) ** 2 for index, name in enumerate(z_scores)
        )

    return (
        lookup_join(df, models_df, group, spread_by=key, how="inner")
        .withColumns(z_scores)
        .withColumn("_squares", F.transform("centres", squared_distance))
        .select(*df.columns, array_argmin("_squares").alias(PREDICTION))
    )


def get_group_centres(
    models_df: DataFrame, group: str, features: Sequence[str]
) -> DataFrame:
    """Return the unscaled centre and `n_products` for each group and `cluster_no`."""
    centre = F.col("centre")
    mean = F.col("feature_means")
    std = F.col("feature_stds")
    unscaled_cols = (
        (centre[i] * std[i] + mean[i]).alias(name) for i, name in enumerate(features)
    )
    return models_df.select(
        "*", F.posexplode("centres").alias("cluster_no", "centre")
    ).select(
        group,
        "cluster_no",
        *unscaled_cols,
        F.get("sizes", "cluster_no").alias("n_products"),
    )


def _fit_small_groups(
    rows: DataFrame, features: Sequence[str], k: int, settings: FitSettings, schema: str
) -> DataFrame:
    seed = settings.seed
    n_trials = settings.start_trials
    max_iter = settings.max_iter
    tolerance = settings.tolerance

    def fit_group(group_table: pa.Table) -> pa.Table:
        # Sort so that floating-point sums, and hence the centres, are identical on task retries.
        group_table = group_table.sort_by("draw")
        points = as_matrix(group_table["point"].combine_chunks())
        mean = points.mean(axis=0)
        has_variance = np.ptp(points, axis=0) > 0
        std = (
            points.std(axis=0, ddof=1) * has_variance
            if has_variance.any()
            else np.zeros(len(has_variance))
        )
        block = kernels.as_block(kernels.standardise(points, mean, std).T)
        draws = group_table["draw"].to_numpy()

        def scan(requests: Sequence[kernels.Request], _: kernels.Merge) -> list[Any]:
            return [block_fn(block, draws) for _, block_fn in requests]

        (candidate,) = lloyd.init_candidates(scan, 1, [(k, seed)], n_trials)
        lloyd.run_lloyd_iterations(scan, [candidate], max_iter, tolerance)
        return pa.table(
            {
                "_group": group_table["_group"][:1],
                "feature_means": [mean],
                "feature_stds": [std],
                "centres": [candidate.centres.tolist()],
                "sizes": [kernels.sizes(candidate.totals)],
            }
        )

    draw = uniform_hash(0, "point", "_key").alias("draw")
    points_df = assemble_features(rows, features).select("_group", "point", draw)
    # Spark sizes partitions by bytes and would use too few for this small but CPU-heavy input.
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        points_df.repartition(n_partitions, "_group")
        .groupBy("_group")
        .applyInArrow(fit_group, schema)
    )


def _fit_large_groups(
    rows: DataFrame,
    group_keys: Sequence[Any],
    features: Sequence[str],
    k: int,
    settings: FitSettings,
) -> Iterator[tuple[Any, ...]]:
    group_index = (F.array_position(F.lit(list(group_keys)), F.col("_group")) - 1).cast(
        "int"
    )
    batch_df = rows.filter(F.col("_group").isin(*group_keys)).withColumn(
        "_number", group_index
    )
    moments = defaultdict(list)
    for row in feature_moments(batch_df, features, by=["_number"]).collect():
        moments[row["_number"]].append(row)
    scalers = [Scaler.from_rows(moments[i], features) for i in range(len(group_keys))]
    sizes = [moments[i][0]["n_rows"] for i in range(len(group_keys))]

    with PointBlocks(batch_df, scalers, sizes, key="_key", group="_number") as blocks:
        candidates = fit_candidates(blocks, [(k, settings.seed)], settings)
    for group_key, scaler, candidate in zip(
        group_keys, scalers, candidates, strict=True
    ):
        yield group_key, scaler.mean, scaler.std, candidate.centres.tolist(), kernels.sizes(
            candidate.totals
        )
