import json

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pytest import approx

from larder.clustering import scoring
from larder.clustering.model import ClusterModel, Scaler
from larder.clustering.scaling import (
    assemble_features,
    fit_scaler,
    fit_and_standardize,
    standardize_features,
)
from larder.errors import ModelError
from tests.support import NAN, assert_rows_equal

SCHEMA = "x double, y double"
SCALER = Scaler(("x", "y"), np.array([10.0, 0.0]), np.array([2.0, 1.0]))
MODEL = ClusterModel(SCALER, np.array([[1.0, 0.0], [-1.0, 0.0], [0.0, 4.0]]))


@pytest.fixture(
    params=[scoring.MAX_INLINE_TERMS, 0], ids=["small model", "large model"]
)
def any_model_size(request, monkeypatch):
    monkeypatch.setattr(scoring, "MAX_INLINE_TERMS", request.param)


def test_scaler_uses_sample_stddev_and_maps_constant_feature_to_zero(spark):
    df = spark.createDataFrame([(1.0, 0.1), (2.0, 0.1), (3.0, 0.1)], SCHEMA)
    scaler, n_rows = fit_scaler(df, ["x", "y"])
    assert (n_rows, list(scaler.mean), list(scaler.std)) == (3, [2, 0.1], [1, 0])
    scaled_df = standardize_features(df, scaler).drop("x", "y")
    assert_rows_equal(scaled_df, [(-1.0, 0.0), (0.0, 0.0), (1.0, 0.0)])


def test_empty_input_can_be_standardized_but_fit_scaler_raises(spark):
    empty_df = spark.createDataFrame([], SCHEMA)
    assert fit_and_standardize(empty_df, ["x"]).select("z_x").isEmpty()
    with pytest.raises(ModelError):
        fit_scaler(empty_df, ["x"])


def test_assemble_features_uses_given_column_order(spark):
    df = spark.createDataFrame([(0.0, 1.0)], SCHEMA)
    assert assemble_features(df, ["y", "x"]).first()["point"] == [1, 0]


@pytest.mark.usefixtures("any_model_size")
def test_assigns_nearest_centre_and_breaks_ties_by_lowest_label(spark):
    df = spark.createDataFrame([(10.0, 0.0), (2.0, -4.0), (10.0, 3.5)], SCHEMA)
    scored_df = scoring.assign_clusters(df, MODEL).drop("x", "y")
    assert_rows_equal(scored_df, [(0, 1.0), (1, 5.0), (2, 0.5)])


@pytest.mark.usefixtures("any_model_size")
@pytest.mark.parametrize("missing", [None, NAN])
def test_missing_feature_raises_unless_allow_missing_is_set(spark, missing):
    df = spark.createDataFrame([(missing, 3.0)], SCHEMA)
    with pytest.raises(PySparkException, match="null or NaN"):
        scoring.assign_clusters(df, MODEL).collect()
    assert_rows_equal(
        scoring.assign_clusters(df, MODEL, allow_missing=True), [(missing, 3.0, 2, 1.0)]
    )


def test_model_json_round_trip_preserves_precision():
    model = ClusterModel(SCALER, np.random.default_rng(0).normal(size=(3, 2)))
    loaded = ClusterModel.from_dict(json.loads(json.dumps(model.to_dict())))
    assert loaded.features == ("x", "y") and (loaded.centres == model.centres).all()
    assert loaded.unscaled_centres == approx(model.centres * [2, 1] + [10, 0])


@pytest.mark.parametrize(
    "fault",
    [{"centres": []}, {"centres": [[1]]}, {"centres": [[1, NAN]]}, {"std": [1, -1]}],
)
def test_from_dict_rejects_invalid_model(fault):
    with pytest.raises(ModelError):
        ClusterModel.from_dict(MODEL.to_dict() | fault)
