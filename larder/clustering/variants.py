"""Variants of the k sweep for splitting an existing cluster or clustering a vector column."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.clustering.scoring import assign_clusters
from larder.clustering.selection import select_best_k, sweep_k
from larder.config import PREDICTION, FitSettings
from larder.errors import ModelError
from larder.functions.sql_text import quoted
from larder.functions.values import is_finite


def split_largest(
    df: DataFrame, key: str, features: Sequence[str], settings: FitSettings
) -> DataFrame:
    """Split the largest cluster with a k sweep, adding `subcluster` (null for all other rows).

    Ties in cluster size go to the lowest cluster ID.
    """
    largest = (
        df.groupBy(PREDICTION).count().orderBy(F.desc("count"), PREDICTION).first()
    )
    if largest is None:
        raise ModelError("there is no cluster to split")
    is_member = F.col(PREDICTION) == largest[PREDICTION]
    best = select_best_k(sweep_k(df.filter(is_member), features, settings, key))
    subcluster = F.when(is_member, F.col("subcluster")).alias("subcluster")
    return assign_clusters(df, best.model, output="subcluster").select(
        *df.columns, subcluster
    )


def cluster_vectors(
    df: DataFrame, key: str, vector_col: str, n_dims: int, settings: FitSettings
) -> DataFrame:
    """Cluster the rows whose `vector_col` array contains exactly `n_dims` finite numbers.

    Returns the key and `prediction`, with the selected `k` and its `silhouette` on every row.
    """
    features = [f"x{index}" for index in range(n_dims)]
    exprs = (
        f"double(get({quoted(vector_col)}, {i})) AS {name}"
        for i, name in enumerate(features)
    )
    is_valid = (F.size(vector_col) == n_dims) & F.forall(vector_col, is_finite)
    features_df = df.filter(is_valid).selectExpr(quoted(key), *exprs)
    best = select_best_k(sweep_k(features_df, features, settings, key))
    return assign_clusters(features_df, best.model).select(
        key,
        PREDICTION,
        F.lit(best.k).alias("k"),
        F.lit(best.silhouette).alias("silhouette"),
    )
