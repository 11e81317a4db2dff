"""Tests for reports on degenerate inputs and for approximation accuracy on large tables."""

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pytest import approx

from larder import Feature, ProductSpec
from larder.clustering import numbering, plain_silhouette, silhouette
from larder.clustering.plain_silhouette import plain_silhouettes
from larder.clustering.stability import adjusted_rand
from larder.errors import ModelError, TooManyRowsError
from larder.reports import catalogue, clusters, codes, features, runs
from larder.reports.plausibility import find_implausible_products, unit_corrections
from tests import brute_force as brute
from tests.support import assert_rows_equal

FEATURE_COLUMNS = ["x", "y"]
SPEC = ProductSpec((Feature("x", "x", 0, 100), Feature("y", "y", 0, 100)))


@pytest.fixture
def run_of(spark):
    """Return a factory that builds predictions from each cluster's `x` values; `y` is constant."""

    def create_predictions(values_by_cluster):
        pairs = [
            (float(x), label)
            for label, values in values_by_cluster.items()
            for x in values
        ]
        rows = [(f"{i:04d}", x, 0.1, label) for i, (x, label) in enumerate(pairs)]
        return spark.createDataFrame(rows, SPEC.result_schema)

    return create_predictions


@pytest.fixture
def numbered(spark):
    return lambda labels: spark.createDataFrame(
        list(enumerate(labels)), "code int, prediction int"
    )


@pytest.mark.parametrize(
    ("members", "expected"),
    [
        ({0: [0, 1], 1: [4, 5]}, 0.935610),
        ({7: [0, 1], 3: [4]}, 0.608796),
        ({0: [2, 2], 1: [2, 2]}, 0.0),
        ({0: [0.1] * 3, 1: [0.1] * 3, 2: [9, 9]}, 0.25),
    ],
)
def test_silhouette_handles_singleton_clusters_and_identical_points(
    run_of, members, expected
):
    score = silhouette.silhouette_score(run_of(members), FEATURE_COLUMNS).first()
    assert score["silhouette"] == approx(expected, abs=1e-6)


@pytest.mark.parametrize("members", [{}, {0: [1, 2]}])
def test_silhouette_requires_at_least_two_clusters(run_of, members):
    with pytest.raises(ModelError):
        silhouette.row_silhouettes(run_of(members), FEATURE_COLUMNS)
    assert clusters.separation(run_of(members), FEATURE_COLUMNS).isEmpty()


def test_sampled_plain_silhouettes_approximate_exact_scores(run_of):
    rng = np.random.default_rng(5)
    df = run_of({0: rng.normal(0, 1, 2_000), 4: rng.exponential(2, 1_500) + 1, 5: [-6]})
    points = brute.collect_matrix(df, FEATURE_COLUMNS)
    labels = brute.collect_matrix(df, ["prediction"])[:, 0]
    exact = brute.silhouettes(brute.standardise(points), labels, squared=False)
    for label, size, estimate in plain_silhouettes(
        df, "code", FEATURE_COLUMNS, 42, 1_000
    ).collect():
        assert size == sum(labels == label)
        assert estimate == approx(exact[labels == label].mean(), abs=0.03)


def test_plain_silhouettes_of_large_clusters_are_independent_of_partitioning(spark):
    x = np.append(
        np.random.default_rng(7).normal(0, 1, 17_000), np.linspace(1, 5, 3_000)
    )
    labels = np.repeat(np.int32([0, 1]), [17_000, 3_000])
    df = spark.createDataFrame(
        pa.table({"code": range(len(x)), "x": x, "prediction": labels})
    )
    large, small = x[labels == 0], x[labels == 1]
    a = np.array([np.abs(large - value).sum() for value in large]) / (len(large) - 1)
    b = np.array([np.abs(small - value).mean() for value in large])

    one_partition_df, seven_partitions_df = (
        plain_silhouettes(df.repartition(n), "code", ["x"], 42) for n in (1, 7)
    )
    estimate = one_partition_df.filter("prediction = 0").first()["silhouette"]
    assert estimate == approx(
        seven_partitions_df.filter("prediction = 0").first()["silhouette"], abs=1e-7
    )
    assert estimate == approx(((b - a) / np.maximum(a, b)).mean(), abs=0.03)


def test_plain_silhouettes_raise_when_landmarks_exceed_size_limit(run_of, monkeypatch):
    monkeypatch.setattr(plain_silhouette, "MAX_LANDMARK_BYTES", 100)
    with pytest.raises(TooManyRowsError):
        plain_silhouettes(run_of({0: [1, 2], 1: [5, 6]}), "code", FEATURE_COLUMNS, 42)


def test_plain_silhouettes_account_for_rare_outliers(spark):
    # Each cluster has 50,000 points, all at 0 or 1 except for five extreme outliers.
    x_expr = (
        "double(CASE WHEN id < 10 THEN (id % 2 - 0.5) * 20000 ELSE id % 2 END) AS x"
    )
    df = spark.range(100_000).selectExpr(
        "id AS code", x_expr, "int(id % 2) AS prediction"
    )
    for row in plain_silhouettes(df, "code", ["x"], 42).collect():
        assert row["silhouette"] == approx((2 - 1) / 2, abs=0.03)


def test_constant_feature_has_null_correlation_and_variance_explained(run_of):
    df = run_of({0: [0, 2], 1: [4, 6, 8]})
    assert_rows_equal(features.correlations(df, FEATURE_COLUMNS), [("x", "y", 5, None)])
    expected = [("x", 40.0, 10.0, 0.75), ("y", 0.0, 0.0, None)]
    assert_rows_equal(
        clusters.compute_variance_explained(df, FEATURE_COLUMNS), expected
    )


def test_overlap_ratio_is_null_for_identical_centres(run_of):
    separation_df = clusters.separation(run_of({0: [1, 3], 1: [2]}), FEATURE_COLUMNS)
    assert_rows_equal(separation_df, [(0, 1, 1.0, 0.0, 0.0, None)])


def test_outliers_round_count_up_and_break_ties_by_lowest_code(run_of):
    outliers_df = clusters.outliers(
        run_of({0: [5] * 201, 1: [1, 2, 3]}), "code", FEATURE_COLUMNS
    )
    assert sorted(row["code"] for row in outliers_df.collect()) == [
        "0000",
        "0001",
        "0002",
        "0201",
    ]


def test_histogram_bins_include_lower_edge_and_last_bin_includes_both_edges(run_of):
    df = run_of({0: [-0.0, np.nextafter(5, 0), 5, np.nextafter(35, 0), 95, 100, 101]})
    nonempty_bins_df = features.histograms(df, SPEC).filter(
        "feature = 'x' AND n_products > 0"
    )
    assert_rows_equal(
        nonempty_bins_df.select("bin_no", "n_products"),
        [(0, 2), (1, 1), (6, 1), (19, 2)],
    )


def test_drift_reports_kolmogorov_smirnov_statistic(run_of):
    old_df = run_of({0: [-0.0]})
    new_df = run_of({0: [0, 1, 2]})
    expected = [("x", 0.0, 1.0, 0.0, 1.0, 2 / 3), ("y", 0.1, 0.1, 0.0, 0.0, 0.0)]
    assert_rows_equal(features.drift(old_df, new_df, FEATURE_COLUMNS), expected)
    assert features.drift(old_df, run_of({}), FEATURE_COLUMNS).isEmpty()


def test_approximate_quantiles_have_small_rank_error(spark):
    df = spark.range(100_000).selectExpr(
        "double(id * 7919 % 100000) AS x", "0 AS prediction"
    )
    for row in clusters.quantiles(df, ["x"]).collect():
        assert row["estimate"] == approx(1_000 * row["pct"], abs=200)


def test_country_reach_approximates_large_distinct_counts(spark):
    records_df = spark.range(300_000).selectExpr(
        "id AS row_id",
        "string(id % 100000) AS code",
        "string(id % 20000) AS brand",
        "array('fr', 'fr') AS countries",
    )
    published_df = records_df.select("code", F.lit(0).alias("prediction")).distinct()
    reach = catalogue.country_reach(records_df, published_df, SPEC).first()
    assert (reach["n_products"], reach["n_brands"]) == approx(
        (100_000, 20_000), rel=0.03
    )


def test_label_mapping_orders_by_centre_then_original_label(run_of):
    df = run_of({9: [0.1, 0.2, 0.3], 2: [5], 4: [0.3, 0.2, 0.1]})
    assert numbering.label_mapping_by_centre(df, FEATURE_COLUMNS) == {4: 0, 9: 1, 2: 2}


@pytest.mark.parametrize(
    ("published", "batch", "expected"),
    [
        ([5, 5, 5, 3], [0, 1, 1, 0], {1: 5, 0: 3}),
        ([5, 3, 5, 3], [0, 0, 1, 1], {0: 3, 1: 5}),
        ([2, 2, None, 7], [1, 4, 0], {1: 2, 0: 8, 4: 9}),
        ([], [6, 3], {3: 0, 6: 1}),
    ],
)
def test_label_mapping_matches_largest_overlaps_first(
    numbered, published, batch, expected
):
    assert (
        numbering.label_mapping_by_overlap(numbered(published), numbered(batch), "code")
        == expected
    )


def test_paginated_label_mapping_equals_unpaginated_greedy_matching(
    numbered, monkeypatch
):
    published, batch = np.random.default_rng(3).integers(12, size=(2, 300)).tolist()
    overlap_counts, expected = Counter(zip(batch, published)), {}
    for new, old in sorted(
        overlap_counts, key=lambda pair: (-overlap_counts[pair], pair)
    ):
        if new not in expected and old not in expected.values():
            expected[new] = old
    expected |= {new: n for n, new in enumerate(sorted(set(batch) - set(expected)), 12)}
    monkeypatch.setattr(numbering, "OVERLAPS_PER_PAGE", 5)
    assert (
        numbering.label_mapping_by_overlap(numbered(published), numbered(batch), "code")
        == expected
    )


def test_separation_reports_each_pair_once_for_many_clusters(run_of):
    labels = range(-5, 115, 3)
    pairs_df = clusters.separation(
        run_of({label: [label] for label in labels}), FEATURE_COLUMNS
    )
    std = np.std(labels, ddof=1)
    expected = [
        (a, b, 0.0, 0.0, (b - a) / std, 0.0) for a, b in combinations(labels, 2)
    ]
    assert_rows_equal(pairs_df, expected)


def test_transitions_group_stored_minus_one_with_unlabelled_products(numbered):
    transitions_df = runs.transitions(numbered([-1, None]), numbered([0, 0, 0]), "code")
    assert_rows_equal(transitions_df, [(-1, 0, 3)])


def test_agreement_matches_brute_force_adjusted_rand_index(numbered):
    old, noise = np.random.default_rng(2).integers(0, 4, (2, 200))
    new = np.where(noise == 0, 0, 3 - old)
    published_df = numbered([*old.tolist(), None])
    batch_df = numbered([*new.tolist(), 1, 1])
    result_df = runs.agreement(published_df, batch_df, "code")
    assert_rows_equal(
        result_df, [(200, sum(old == new), brute.adjusted_rand(old, new))]
    )
    assert_rows_equal(
        runs.agreement(numbered([1, 1]), numbered([2, 2]), "code"), [(2, 0, None)]
    )


def test_adjusted_rand_index_is_exact_for_trillions_of_rows():
    n_pairs = 2 * 10**12 * (10**12 - 1)
    assert adjusted_rand(2 * 10**12, n_pairs, n_pairs, n_pairs) == 1


def test_validates_barcode_format_and_check_digit(spark):
    # All of these barcodes are synthetic test data.
    valid = ["12345670", "123456789012", "1234567890128", "01234567890128"]
    invalid = {"1234567890127": "wrong_check_digit", "123": "wrong_length"}
    invalid |= {
        "00000000": "placeholder",
        "12345670\n": "not_digits",
        "１２３４５６７０": "not_digits",
    }
    products_df = spark.createDataFrame(
        [(code,) for code in [*valid, *invalid]], "code string"
    )
    assert_rows_equal(codes.invalid_barcodes(products_df, "code"), invalid.items())


def test_detects_inconsistent_nutrient_values(spark):
    rows = [
        ("sound", 170.0, 10.0, 10.0, 10.0, 10.5),
        ("sweet", 170.0, 10.0, 10.0, 10.0, 20.0),
        ("heavy", 680.0, 40.0, 40.0, 40.0, 0.0),
        ("joules", 711.0, 10.0, 10.0, 10.0, 0.0),
        ("typo", 17.0, 10.0, 10.0, 10.0, 0.0),
    ]
    implausible_df = find_implausible_products(
        spark.createDataFrame(rows, ProductSpec().raw_schema), "code"
    )
    expected = [
        ("sweet", "sugars_exceed_carbohydrates", 20.0, 10.0),
        ("heavy", "more_than_100_grams", 120.0, 100.0),
        ("joules", "energy_in_kilojoules", 711.0, 170.0),
        ("typo", "energy_mismatch", 17.0, 170.0),
    ]
    assert_rows_equal(implausible_df, expected)


def test_corrects_unit_only_if_product_becomes_valid_and_consistent(spark):
    rows = [
        ("joules", 2092.0, 20.0, 60.0, 20.0, 0.0),
        ("milligrams", 500.0, 20_000.0, 60.0, 20.0, 0.0),
        ("inconsistent", 500.0, 200.0, 60.0, 20.0, 0.0),
        ("still too large", 500.0, 20.0, 60.0, 20.0, 1e30),
        ("just past the bound", 500.0, 20.0, 60.0, 20.0, 100.01),
        ("sweeter than its carbohydrates", 500.0, 20.0, 60.0, 20.0, 90_000.0),
        ("two faults", 2092.0, 20.0, 60.0, 20.0, None),
    ]
    corrections_df = unit_corrections(
        spark.createDataFrame(rows, ProductSpec().raw_schema), ProductSpec()
    )
    expected = [
        ("joules", "energy_kcal", 2092.0, "kJ", 500.0),
        ("milligrams", "fat", 20_000.0, "mg", 20.0),
    ]
    assert_rows_equal(corrections_df, expected)
