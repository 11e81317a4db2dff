"""Feature assembly and standardisation."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from larder.clustering.model import Scaler
from larder.errors import ModelError
from larder.functions.geometry import MISSING_FEATURE_MESSAGE, as_vector, z_score
from larder.operators.moments import feature_moments


def assemble_features(
    df: DataFrame, features: Sequence[str], allow_missing: bool = False
) -> DataFrame:
    """Add a `point` array of the features, in order. Null or NaN fails unless `allow_missing`."""
    point = as_vector(features)
    if not allow_missing:
        # With no match, `array_contains` returns null if any element is null, so this catches both.
        is_complete = ~F.array_contains(point, math.nan)
        point = F.when(is_complete, point).otherwise(
            F.raise_error(MISSING_FEATURE_MESSAGE)
        )
    return df.withColumn("point", point)


def fit_scaler(df: DataFrame, features: Sequence[str]) -> tuple[Scaler, int]:
    """Return a scaler fitted to the features' means and standard deviations, and the row count.

    Fails on empty input or on any null, NaN or infinite value.
    """
    moments = feature_moments(df, features).collect()
    if not moments:
        raise ModelError("cannot scale features without any rows")
    return Scaler.from_rows(moments, features), moments[0]["n_rows"]


def standardize_features(
    df: DataFrame, scaler: Scaler, allow_missing: bool = False
) -> DataFrame:
    """Add a `z_` column per feature. Null or NaN fails, or yields null with `allow_missing`."""
    z_scores = (
        z_score(feature, mean, std, allow_missing)
        for feature, mean, std in zip(
            scaler.features, scaler.mean, scaler.std, strict=True
        )
    )
    return df.withColumns(dict(zip(scaler.scaled_columns, z_scores, strict=True)))


def fit_and_standardize(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Fit a scaler on `df` and apply `standardize_features`. Empty input yields empty output."""
    moments = feature_moments(df, features).collect()
    default_moments = [Row(feature=feature, mean=0.0, std=1.0) for feature in features]
    return standardize_features(
        df, Scaler.from_rows(moments or default_moments, features)
    )
