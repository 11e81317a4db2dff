"""Model scoring. The model is embedded in the query plan, so no join or shuffle is needed."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.clustering.blocks import as_matrix
from larder.clustering.kernels import standardise
from larder.clustering.model import ClusterModel
from larder.clustering.scaling import assemble_features, standardize_features
from larder.config import PREDICTION
from larder.functions.geometry import array_argmin, squared_distances
from larder.functions.sql_text import double_array

# Inlining more centre coordinates would generate a Java method too large for the JIT compiler.
MAX_INLINE_TERMS = 96

SQUARES = "_squares"


def with_squared_distances(
    df: DataFrame, model: ClusterModel, allow_missing: bool = False
) -> DataFrame:
    """Add `SQUARES`, an array of squared distances to each centre. Expects unscaled input."""
    if model.centres.size <= MAX_INLINE_TERMS:
        z_cols = model.scaler.scaled_columns
        features_df = standardize_features(df, model.scaler, allow_missing)
        return features_df.withColumn(
            SQUARES, squared_distances(z_cols, model.centres)
        ).drop(*z_cols)

    mean = model.scaler.mean
    std = model.scaler.std
    centres = model.centres

    @F.arrow_udf("array<double>")
    def squared_distances_udf(vectors: pa.Array) -> pa.Array:
        points = standardise(as_matrix(vectors), mean, std)
        sq_dists = np.column_stack(
            [np.nansum((points - c) ** 2, axis=1) for c in centres]
        )
        offsets = np.arange(0, sq_dists.size + 1, len(centres), dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, sq_dists.ravel())

    features_df = assemble_features(df, model.features, allow_missing)
    return features_df.withColumn(SQUARES, squared_distances_udf("point")).drop("point")


def assign_clusters(
    df: DataFrame,
    model: ClusterModel,
    output: str = PREDICTION,
    allow_missing: bool = False,
) -> DataFrame:
    """Add the nearest centre's cluster ID and the `distance` to it. Ties go to the lowest ID.

    Expects an unscaled batch or streaming DataFrame. With `allow_missing`, distances skip
    missing features; otherwise a null or NaN fails the job.
    """
    nearest = {output: array_argmin(SQUARES), "distance": F.sqrt(F.array_min(SQUARES))}
    return (
        with_squared_distances(df, model, allow_missing)
        .withColumns(nearest)
        .drop(SQUARES)
    )


def assigned_centre(model: ClusterModel) -> dict[str, Column]:
    """Map each feature to its unscaled value at the centre of the row's predicted cluster."""
    return {
        feature: F.get(F.expr(double_array(values)), PREDICTION)
        for feature, values in zip(
            model.features, model.unscaled_centres.T, strict=True
        )
    }


def project_predictions(df: DataFrame, key: str, features: Sequence[str]) -> DataFrame:
    """Select the published columns: the key, the unscaled features and the cluster ID."""
    return df.select(key, *features, PREDICTION)
