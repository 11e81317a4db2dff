"""Online k-means: update centres incrementally without rereading earlier rows."""

from collections.abc import Iterator
from dataclasses import replace
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.clustering.model import ClusterModel
from larder.clustering.scaling import standardize_features
from larder.clustering.scoring import assign_clusters
from larder.config import PREDICTION
from larder.sources.files import HadoopPath
from larder.sources.scratch import new_scratch_path


def update_centres(
    model: ClusterModel,
    weights: np.ndarray,
    batch_weights: np.ndarray,
    batch_sums: np.ndarray,
) -> ClusterModel:
    """Update each centre to the weighted mean of its current position and its new rows.

    `weights` are the current centre weights; `batch_weights` and `batch_sums` total the new rows.
    """
    residuals = batch_sums - batch_weights[:, None] * model.centres
    total_weights = (weights + batch_weights)[:, None]
    step = np.divide(
        residuals, total_weights, out=np.zeros_like(residuals), where=total_weights > 0
    )
    return replace(model, centres=model.centres + step)


def update_centres_by_date(
    model: ClusterModel, df: DataFrame, date_col: Column
) -> Iterator[tuple[date, ClusterModel, list[int]]]:
    """Update centres one date at a time, yielding (date, updated model, row counts per cluster).

    Each centre is the running mean of its assigned rows and its initial position, which counts
    as one row. The input is partitioned by date once, so each step reads only one partition.
    """
    spark = df.sparkSession
    scratch_dir = new_scratch_path(df.sparkSession)
    dated_df = df.select(date_col.alias("day"), *model.features)
    dated_df.hint("rebalance", "day").write.partitionBy("day").parquet(scratch_dir)

    reader = spark.read.schema(dated_df.drop("day").schema)
    weights = np.ones(len(model.centres))
    partitions = (
        name
        for name in HadoopPath(spark, scratch_dir).names()
        if name.startswith("day=")
    )
    for partition in partitions:
        counts = np.zeros_like(weights)
        sums = np.zeros_like(model.centres)
        totals_df = aggregate_by_centre(
            reader.parquet(f"{scratch_dir}/{partition}"), model
        )
        for label, n_rows, *feature_sums in totals_df.collect():
            counts[label], sums[label] = n_rows, feature_sums
        model = update_centres(model, weights, counts, sums)
        weights += counts
        yield date.fromisoformat(partition.removeprefix("day=")), model, counts.astype(
            int
        ).tolist()


def aggregate_by_centre(
    df: DataFrame, model: ClusterModel, *group_cols: Column
) -> DataFrame:
    """Return `n_rows` and standardised feature sums, grouped by nearest centre and `group_cols`."""
    scaled_df = standardize_features(assign_clusters(df, model), model.scaler)
    sum_exprs = (F.sum(name).alias(name) for name in model.scaler.scaled_columns)
    return scaled_df.groupBy(PREDICTION, *group_cols).agg(
        F.count("*").alias("n_rows"), *sum_exprs
    )
