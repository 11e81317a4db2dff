from dataclasses import replace
from string import ascii_lowercase
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import functions as F
from pytest import approx

from larder import FitSettings
from larder.clustering import blocks, grouped, kernels, lloyd, starts
from larder.clustering.kmeans import fit_kmeans
from larder.clustering.refining import refine_model
from larder.clustering.scaling import fit_scaler
from larder.clustering.scoring import assign_clusters
from larder.clustering.selection import (
    select_best_k,
    select_lowest_cost,
    sweep_k,
    sweep_metrics,
)
from larder.clustering.spark_ml import from_spark_ml, to_spark_ml
from larder.errors import ModelError
from tests import brute_force as brute
from tests.support import INF, NAN, NO_BROADCAST_CONF, session_settings

FEATURE_COLUMNS = ["x", "y"]
SETTINGS = FitSettings()


def create_points_df(spark, points):
    rows = [
        (row_id, *point)
        for row_id, point in enumerate(np.array(points, float).tolist())
    ]
    return spark.createDataFrame(rows, "id int, x double, y double")


@pytest.fixture(scope="module")
def points():
    """Generate points from four overlapping, imbalanced clusters."""
    rng = np.random.default_rng(3)
    centres = rng.choice(
        [(0, 0), (4, 1), (1, 5), (7, 7)], 30_000, p=[0.5, 0.3, 0.15, 0.05]
    )
    return (centres + rng.normal(size=centres.shape)) * [100, 1]


@pytest.fixture(scope="module")
def df(spark, points):
    return create_points_df(spark, points).checkpoint()


@pytest.fixture(scope="module")
def fits(df):
    return sweep_k(df, FEATURE_COLUMNS, SETTINGS, key="id")


def test_sweep_fits_converge_or_reach_max_iter(points, fits):
    scaled = brute.standardise(points)
    assert [len(fit.model.centres) for fit in fits] == list(range(2, 9))
    for fit in fits:
        centres = fit.model.centres
        max_shift = np.linalg.norm(
            brute.compute_cluster_means(scaled, centres) - centres, axis=1
        ).max()
        assert max_shift <= (1e-4 if fit.iterations < SETTINGS.max_iter else 0.05)
        assert (
            fit.sizes
            == np.bincount(brute.assign_nearest_centre(scaled, centres)).tolist()
        )


def test_cost_is_no_worse_than_spark_ml_and_imported_model_predictions_match(df, fits):
    assembler = VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True)
    spark_model = Pipeline(
        stages=[assembler, scaler, KMeans(k=4, seed=42, maxIter=50)]
    ).fit(df)
    assert fits[2].total_cost <= spark_model.stages[-1].summary.trainingCost * 1.001

    imported_model = from_spark_ml(spark_model)
    assert imported_model.scaler.std == approx(fits[2].model.scaler.std)
    scored_df = assign_clusters(
        spark_model.transform(df), imported_model, output="ours"
    )
    assert scored_df.where("prediction <> ours").isEmpty()


def test_exported_model_has_same_silhouette_in_spark_ml(spark, df, fits):
    scored_df = to_spark_ml(spark, fits[1].model).transform(df)
    evaluator = ClusteringEvaluator(featuresCol="scaled_features")
    assert fits[1].silhouette == approx(evaluator.evaluate(scored_df), abs=1e-9)


def test_fit_is_independent_of_partitioning_and_merge_fan_in(df, fits, monkeypatch):
    monkeypatch.setattr(blocks, "MERGE_FAN_IN", 3)
    fit = fit_kmeans(df.repartition(7), FEATURE_COLUMNS, 3, SETTINGS, key="id")
    assert fit.sizes == fits[1].sizes
    assert fit.model.centres == approx(fits[1].model.centres)


@pytest.mark.parametrize("n_rows", [1_000, 30_000])
@pytest.mark.parametrize("width", [5, 20])
def test_iterations_match_lloyd_steps_for_any_input_size(spark, n_rows, width):
    values = np.random.default_rng(5).uniform(size=(n_rows, width))
    names = list(ascii_lowercase)
    input_df = spark.createDataFrame(pa.table(list(values.T), names[:width]))
    with mock.patch.object(lloyd, "Candidate", wraps=lloyd.Candidate) as candidate_spy:
        fit = fit_kmeans(input_df, input_df.columns, 7, replace(SETTINGS, max_iter=3))
    expected = candidate_spy.call_args.args[-1]
    for _ in range(3):
        expected = brute.compute_cluster_means(brute.standardise(values), expected)
    assert fit.iterations == 3 and fit.model.centres == approx(expected, abs=1e-10)


def test_coreset_has_bounded_size_and_covers_all_rows(points):
    block = kernels.as_block(points.T)
    draws = np.random.default_rng(0).uniform(size=len(points))
    (coreset,) = starts.build_coresets(
        lambda requests, _: [f(block, draws) for _, f in requests], 1, 8, 42
    )
    assert len(coreset) <= starts.SAMPLING_ROUNDS * starts.MIN_SAMPLE_SIZE
    assert coreset.sum(axis=0) == approx(block.sum(axis=1))


def test_unpersisted_blocks_are_recomputed(spark, df, fits):
    scaler, n_rows = fit_scaler(df, FEATURE_COLUMNS)
    centres = fits[0].model.centres
    request = 0, lambda block, _: kernels.totals(block, centres)
    with blocks.PointBlocks(df, [scaler], [n_rows]) as cached_blocks:
        (expected,) = cached_blocks.scan([request])
        persisted_rdds = list(spark.sparkContext._jsc.getPersistentRDDs().values())
        assert persisted_rdds
        for rdd in persisted_rdds:
            rdd.unpersist(True)
        assert cached_blocks.scan([request])[0] == approx(expected)


def test_fit_converges_on_high_dimensional_data(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(9_000, 20)) + rng.integers(0, 2, (9_000, 1)) / 2
    names = [f"x{index}" for index in range(20)]
    input_df = spark.createDataFrame(vectors.tolist(), names)
    centres = fit_kmeans(input_df, names, 2, SETTINGS).model.centres
    assert brute.compute_cluster_means(brute.standardise(vectors), centres) == approx(
        centres, abs=1e-4
    )


def test_fit_and_refine_respect_max_iter(df, points, fits):
    assert (
        fit_kmeans(df, FEATURE_COLUMNS, 8, replace(SETTINGS, max_iter=2)).iterations
        == 2
    )
    initial_model = replace(
        fits[1].model, centres=np.array([[0.0, 0], [0, 0.1], [0.1, 0]])
    )
    refined = refine_model(df, initial_model, replace(SETTINGS, max_iter=1))
    assert refined.iterations == 1
    expected = brute.compute_cluster_means(
        brute.standardise(points), initial_model.centres
    )
    assert refined.model.centres == approx(expected)


def test_refine_matches_brute_force_lloyd(df, points, fits):
    centres = np.array([[-1.0, -1], [-0.5, -0.5], [1, 0], [0, 1.5], [2, 2], [9, 9]])
    initial_model = replace(fits[0].model, centres=centres)
    expected, iterations = brute.run_lloyd(
        brute.standardise(points), initial_model.centres
    )
    refined = refine_model(df, initial_model, SETTINGS)
    assert refined.model.centres == approx(expected, abs=1e-12)
    assert refined.iterations == iterations


def test_refine_on_empty_input_leaves_model_unchanged(df, fits):
    refined = refine_model(df.where("false"), fits[0].model, SETTINGS)
    assert (refined.sizes, refined.costs, refined.iterations) == ([0, 0], [0, 0], 1)
    assert refined.model.to_dict() == fits[0].model.to_dict()


def test_initialisation_weights_duplicate_points_by_count(spark):
    # Leaving the duplicates without a centre costs more than merging the two nearby clusters.
    blobs = np.random.default_rng(6).normal([(0, 0), (1, 1)] * 10_000, 0.1)
    input_df = create_points_df(
        spark, [*blobs, *[(6, 6)] * 10_000, *blobs[:6_000] / 10 + 20]
    )
    fit = fit_kmeans(
        input_df, FEATURE_COLUMNS, 3, replace(SETTINGS, max_iter=1), key="id"
    )
    assert fit.sizes == [20_000, 10_000, 6_000]


@pytest.mark.parametrize("key", ["id", None])
def test_rare_points_get_centres_and_k_is_capped_at_distinct_count(spark, key):
    fit = fit_kmeans(
        create_points_df(spark, [(0, 5)] * 20_000 + [(1, 5), (3, 5)]),
        FEATURE_COLUMNS,
        5,
        SETTINGS,
        key,
    )
    assert fit.sizes == [20_000, 1, 1]
    assert fit.model.unscaled_centres == approx(np.array([(0, 5), (1, 5), (3, 5)]))


def test_distance_tie_at_large_coordinates_resolves_to_first_centre():
    for midpoint in 1e6 + np.arange(50) / 7:
        block = kernels.as_block(np.array([[midpoint]]))
        centres = midpoint + np.array([[0.25], [-0.25]])
        assert kernels.sizes(kernels.totals(block, centres)) == [1, 0]


@pytest.mark.parametrize(
    "rows",
    [[], [(1.0, 2.0)], [(0.1, 0.0), (0.1, -0.0)]]
    + [
        [(1.0, 2.0), (3.0, 4.0), (5.0, invalid_value)]
        for invalid_value in (None, NAN, INF)
    ],
)
def test_sweep_requires_two_distinct_points_and_finite_values(spark, rows):
    with pytest.raises(ModelError):
        sweep_k(
            spark.createDataFrame(rows, "x double, y double"), FEATURE_COLUMNS, SETTINGS
        )


def test_model_selection_ignores_nan_and_breaks_ties_by_lowest_k_or_seed(fits):
    scored_fits = [
        replace(fit, silhouette=score) for fit, score in zip(fits, [NAN, 0.5, 0.7, 0.7])
    ]
    assert select_best_k(scored_fits[::-1]).k == 4
    assert [record["k"] for record in sweep_metrics(scored_fits[::-1])] == [2, 3, 4, 5]
    assert (
        select_lowest_cost([replace(fits[0], seed=seed) for seed in (9, 7, 8)]).seed
        == 7
    )
    with pytest.raises(ModelError):
        select_best_k(scored_fits[:1])


@pytest.mark.parametrize("values_in_task", [0, 10_000, grouped.MAX_VALUES_IN_TASK])
def test_per_group_models_converge_for_any_group_size(
    spark, df, monkeypatch, values_in_task
):
    monkeypatch.setattr(grouped, "MAX_VALUES_IN_TASK", values_in_task)
    monkeypatch.setattr(grouped, "GROUPS_PER_WAVE", 3)
    edge_cases = [(-1, 1.0, 1.0, "alone"), (-2, 1.0, 1.0, None)]
    edge_cases += [(-3, 0.1, 0.0, "equal"), (-4, 0.1, -0.0, "equal")]
    edge_cases += [(-5, 1.0, 7.0, "close"), (-6, 1.0 + 2**-52, 7.0, "close")]
    input_df = df.withColumn(
        "kind", F.when(F.col("id") < 300, "small").otherwise("hot")
    )
    input_df = input_df.union(
        spark.createDataFrame(edge_cases, "id int, x double, y double, kind string")
    )

    with session_settings(spark, NO_BROADCAST_CONF):
        models_df = grouped.fit_group_models(
            input_df, "id", "kind", FEATURE_COLUMNS, 2, SETTINGS
        )
        result = grouped.assign_within_groups(
            input_df, models_df, "id", "kind", FEATURE_COLUMNS
        ).toPandas()

    assert len(result) == result["id"].nunique() == input_df.count() - 1
    labels_by_group = result.groupby("kind")["prediction"].apply(set).to_dict()
    assert labels_by_group == {
        "alone": {0},
        "equal": {0},
        "close": {0, 1},
        "small": {0, 1},
        "hot": {0, 1},
    }
    for _, members in result.groupby("kind"):
        scaled = brute.standardise(members[FEATURE_COLUMNS].to_numpy())
        assert (
            brute.compute_assignment_agreement(scaled, members["prediction"].to_numpy())
            > 0.999
        )


def test_single_task_and_distributed_group_fits_give_same_centres(df, monkeypatch):
    def fit_centres(values_in_task):
        monkeypatch.setattr(grouped, "MAX_VALUES_IN_TASK", values_in_task)
        input_df = df.withColumn("kind", F.col("id") < 1_000)
        settings = replace(SETTINGS, max_iter=3)
        models_df = grouped.fit_group_models(
            input_df, "id", "kind", FEATURE_COLUMNS, 6, settings
        )
        return np.array([row["centres"] for row in models_df.orderBy("kind").collect()])

    assert fit_centres(1_000_000) == approx(fit_centres(0), abs=1e-9)
