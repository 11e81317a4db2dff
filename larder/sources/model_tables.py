"""Readers for a model that an external tool stored as two small Parquet tables."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import SparkSession

from larder.clustering.model import ClusterModel, Scaler
from larder.config import MAX_CLUSTERS
from larder.errors import ModelError
from larder.functions.sql_text import double_fields
from larder.operators.small import collect_at_most

MAX_FEATURES = 10_000


def read_scaler(spark: SparkSession, path: str, features: Sequence[str]) -> Scaler:
    """Read a scaler from rows of `feature`, `mean` and `std`, which must cover all `features`."""
    df = spark.read.schema("feature string, mean double, std double").parquet(path)
    return Scaler.from_rows(
        collect_at_most(df, MAX_FEATURES, "scaled features"), features
    )


def read_model(spark: SparkSession, path: str, scaler: Scaler) -> ClusterModel:
    """Read standardised centres from a table with `cluster_no` and one column per feature."""
    schema = f"cluster_no bigint, {double_fields(scaler.features)}"
    rows = collect_at_most(
        spark.read.schema(schema).parquet(path), MAX_CLUSTERS, "centres"
    )
    if missing := [
        name for name in scaler.features if any(row[name] is None for row in rows)
    ]:
        raise ModelError(f"the centres do not cover the features {missing}")
    centres_by_cluster = {cluster_no: centre for cluster_no, *centre in rows}
    if set(centres_by_cluster) != set(range(len(rows))):
        raise ModelError("cluster numbers must count from 0 without gaps or repeats")
    return ClusterModel(
        scaler,
        np.array([centres_by_cluster[cluster_no] for cluster_no in range(len(rows))]),
    )
