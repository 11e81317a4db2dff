"""Check queries with no SQL equivalent against NumPy reference results on the edge-case tables."""

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from larder import FitSettings
from larder.clustering import kernels, stability
from larder.clustering.kmeans import fit_candidates
from larder.clustering.selection import sweep_k
from larder.config import MAX_TRIAL_ROWS, StreamSettings
from larder.queries import (
    catalogue,
    cluster_quality,
    inputs,
    loading,
    publishing,
    scoring,
    steps,
    streams,
    training,
)
from larder.queries import sql_parts as sql
from tests import brute_force as brute
from tests.support import assert_matches_sql, assert_rows_equal, connect_duckdb

FEATURES = list(sql.FEATURE_NAMES)
SCALED_FEATURES = [f"z_{feature}" for feature in FEATURES]


@pytest.fixture
def run(spark, awkward_dir):
    return lambda query: query(spark, awkward_dir).toArrow().to_pandas()


@pytest.fixture
def select(awkward_dir):
    connection = connect_duckdb(awkward_dir)
    return lambda statement: connection.sql(statement).df()


@pytest.fixture
def valid(select):
    return select(f"FROM {sql.VALID_PRODUCTS}")


@pytest.fixture
def batch(select):
    return select("FROM prediction_batch")


@pytest.fixture
def saved(spark, awkward_dir):
    return inputs.load_saved_model(spark, awkward_dir)


def scaled(df: pd.DataFrame, reference_df: pd.DataFrame | None = None) -> np.ndarray:
    reference_df = df if reference_df is None else reference_df
    return brute.standardise(df[FEATURES].to_numpy(), reference_df[FEATURES].to_numpy())


def apply_model_scaler(df: pd.DataFrame, model) -> np.ndarray:
    std = np.where(model.scaler.std > 0, model.scaler.std, np.inf)
    return (df[FEATURES].to_numpy() - model.scaler.mean) / std


def assert_converged(centres: np.ndarray, sizes: pd.Series, points: np.ndarray) -> None:
    """Assert that cluster sizes match `sizes` and each centre is the mean of its cluster."""
    assert (
        list(sizes)
        == np.bincount(brute.assign_nearest_centre(points, centres)).tolist()
    )
    assert centres == approx(brute.compute_cluster_means(points, centres), abs=1e-4)


def assert_clusters(result: pd.DataFrame, products: pd.DataFrame) -> None:
    """Assert that product rows are unchanged and the clusters are converged and well separated."""
    assert_rows_equal(
        result[products.columns].to_numpy().tolist(), products.to_numpy().tolist()
    )
    features = list(products.columns[1:])
    labels = result["prediction"].to_numpy()
    points = brute.standardise(result[features].to_numpy())
    assert set(labels) == set(range(int(labels.max()) + 1)) and 1 <= labels.max() < 8
    assert brute.compute_assignment_agreement(points, labels) == 1
    assert brute.silhouettes(points, labels).mean() > 0.55


def test_fit_kmeans_centres(run, valid):
    result = run(training.fit_kmeans_centres).sort_values("cluster_no")
    points = scaled(valid)
    assert list(result["cluster_no"]) == [0, 1, 2, 3]
    assert_converged(scaled(result, valid), result["n_products"], points)
    sq_distances = brute.compute_squared_distances(points, scaled(result, valid))
    assert list(result["cost"]) == approx(
        np.bincount(sq_distances.argmin(1), sq_distances.min(1))
    )


def test_fit_kmeans(run, valid, saved):
    result = run(steps.fit_kmeans).sort_values("cluster_no")
    assert len(result) == len(saved.centres)
    assert_converged(
        result[SCALED_FEATURES].to_numpy(), result["n_products"], scaled(valid)
    )


def test_sweep_cluster_counts_and_derived_queries(run, valid):
    result = run(training.sweep_cluster_counts).sort_values("cluster_no")
    points = scaled(valid)
    scores, costs = {}, {}
    for k, fit in result.groupby("k"):
        centres = scaled(fit, valid)
        assert len(fit) == k and fit["iterations"].between(1, 50).all()
        assert_converged(centres, fit["n_products"], points)
        scores[k] = brute.silhouettes(
            points, brute.assign_nearest_centre(points, centres)
        ).mean()
        costs[k] = brute.compute_squared_distances(points, centres).min(axis=1).sum()
        assert list(fit["silhouette"]) == approx([scores[k]] * k)
    assert list(scores) == list(range(2, 9))
    assert (result["is_best"] == (result["k"] == max(scores, key=scores.get))).all()

    metrics_by_k = run(steps.sweep_k).set_index("k")
    assert dict(metrics_by_k["silhouette"]) == approx(scores)
    assert dict(metrics_by_k["total_cost"]) == approx(costs)
    best_fit = run(steps.select_best_k).sort_values("cluster_no")
    assert best_fit.to_numpy() == approx(
        result[result["is_best"]][best_fit.columns].to_numpy()
    )


def test_write_metrics_json(spark, awkward_dir, run):
    fits = sweep_k(
        inputs.predictions(spark, awkward_dir), FEATURES, FitSettings(), "code"
    )
    expected = [(fit.k, fit.silhouette, fit.iterations) for fit in fits]
    assert run(steps.write_metrics_json).to_numpy() == approx(np.array(expected))


def test_best_of_restarts(run, valid):
    result = run(training.best_of_restarts).sort_values("cluster_no")
    points = scaled(valid)
    assert sorted(set(result["seed"])) == [42, 43, 44, 45, 46]
    for _, fit in result.groupby("seed"):
        assert_converged(scaled(fit, valid), fit["n_products"], points)
        cost = (
            brute.compute_squared_distances(points, scaled(fit, valid))
            .min(axis=1)
            .sum()
        )
        assert list(fit["total_cost"]) == approx([cost] * 4)
    best_seed = result.sort_values(["total_cost", "seed"])["seed"].iloc[0]
    assert (result["is_best"] == (result["seed"] == best_seed)).all()


def test_cluster_count_stability(run, valid, monkeypatch):
    fitted_candidates = []

    def fit_and_capture(*args):
        fitted_candidates.extend(fit_candidates(*args))
        return fitted_candidates

    monkeypatch.setattr(stability, "fit_candidates", fit_and_capture)
    result = run(training.cluster_count_stability).set_index("k")
    assert list(result.index) == list(range(2, 9)) and set(result["n_products"]) == {
        len(valid)
    }
    assert result["adjusted_rand"][4] > 0.95
    for k, adjusted_rand in result["adjusted_rand"].items():
        split_fits = [candidate for candidate in fitted_candidates if candidate.k == k]
        sizes = [sum(kernels.sizes(fit.totals)) for fit in split_fits]
        assert sum(sizes) == len(valid) and sizes[0] == approx(sizes[1], rel=0.3)
        labels = (
            brute.assign_nearest_centre(scaled(valid), fit.centres)
            for fit in split_fits
        )
        assert adjusted_rand == approx(brute.adjusted_rand(*labels))


def test_train_cluster_model(run, valid):
    assert_clusters(run(training.train_cluster_model), valid)


def test_retrain_for_outside_readers(run, valid):
    result = run(training.retrain_for_outside_readers)
    assert_clusters(result, valid)
    assert result["prediction"].equals(result["model_prediction"])
    expected = brute.silhouettes(scaled(result), result["prediction"].to_numpy()).mean()
    assert result["silhouette"].to_numpy() == approx(expected)
    assert set(result["k"]) == {result["prediction"].nunique()}


def test_promote_model_if_better(run, valid, saved):
    result = valid.merge(run(training.promote_model_if_better), how="outer")
    saved_labels = brute.assign_nearest_centre(
        apply_model_scaler(result, saved), saved.centres
    )
    assert (
        len(result) == len(valid) and (result["saved_prediction"] == saved_labels).all()
    )
    for model in ("saved", "new"):
        expected = brute.silhouettes(
            scaled(result), result[f"{model}_prediction"].to_numpy()
        ).mean()
        assert result[f"{model}_silhouette"].to_numpy() == approx(expected)
    assert result["promoted"].all() and result["prediction"].equals(
        result["new_prediction"]
    )


def test_cluster_products_end_to_end(run, select):
    products = select(f"FROM {sql.EXPORTED_PRODUCTS} WHERE {sql.ALL_IN_RANGE}")
    assert_clusters(run(training.cluster_products_end_to_end), products)


def test_cluster_on_configured_features(run, select):
    first_value_exprs = ", ".join(
        f"first(value::DOUBLE ORDER BY row_id, pos) FILTER (name = '{name}') AS {column}"
        for name in ("fat", "saturated-fat", "sugars", "salt")
        for column in [name.replace("-", "_")]
    )
    entries = f"{sql.entries('product_dump')} WHERE {sql.HAS_VALID_CODE}"
    in_range = "COLUMNS(* EXCLUDE code) BETWEEN 0 AND 100"
    products = select(
        f"FROM (SELECT code, {first_value_exprs} FROM {entries} GROUP BY code) WHERE {in_range}"
    )
    assert_clusters(run(training.cluster_on_configured_features), products)


def test_resume_retrain_and_republish(spark, awkward_dir, valid):
    published_df = training.resume_retrain_and_republish(spark, awkward_dir)
    is_valid = published_df["code"].isin(list(valid["code"]))
    assert_clusters(published_df.where(is_valid).toPandas(), valid)
    unchanged_sql = f"FROM product_clusters ANTI JOIN {sql.VALID_PRODUCTS} USING (code)"
    assert_matches_sql(published_df.where(~is_valid), unchanged_sql, awkward_dir)


def test_train_on_sample_score_all_uses_all_rows_of_small_table(run, valid):
    result = run(training.train_on_sample_score_all)
    assert result["in_sample"].all()
    assert_clusters(result, valid)


def test_train_on_sample_score_all_scores_held_out_products(spark, data_root):
    result = training.train_on_sample_score_all(
        spark, str(data_root / "sf0.1")
    ).toArrow()
    result = result.to_pandas()
    connection = connect_duckdb(data_root / "sf0.1")
    assert set(result["code"]) == set(
        connection.sql(f"FROM {sql.VALID_PRODUCTS}").df()["code"]
    )
    assert (
        0.99 * MAX_TRIAL_ROWS
        <= result["in_sample"].sum()
        <= MAX_TRIAL_ROWS
        < len(result)
    )
    sample = result[result["in_sample"]]
    held_out = result[~result["in_sample"]]
    labels = held_out["prediction"].to_numpy()
    assert brute.compute_assignment_agreement(scaled(held_out, sample), labels) > 0.99
    assert np.abs(scaled(sample, result).mean(axis=0)).max() < 5 / len(sample) ** 0.5


def test_reload_model_and_score(run, valid, batch):
    result = batch.drop(columns="prediction").merge(run(scoring.reload_model_and_score))
    assigned_centres = result[[f"centre_{feature}" for feature in FEATURES]].set_axis(
        FEATURES, axis=1
    )
    centres = scaled(
        assigned_centres.set_index(result["prediction"]).drop_duplicates().sort_index(),
        valid,
    )
    sq_distances = brute.compute_squared_distances(scaled(result, valid), centres)
    assert len(result) == len(batch) and len(centres) == 4
    assert list(result["prediction"]) == list(sq_distances.argmin(axis=1))
    assert list(result["distance"] ** 2) == approx(sq_distances.min(axis=1))
    assert centres == approx(
        brute.compute_cluster_means(scaled(valid), centres), abs=1e-4
    )


def test_refine_saved_centres(run, valid, saved):
    points = apply_model_scaler(valid, saved)
    centres, iterations = brute.run_lloyd(points, saved.centres)
    sq_distances = brute.compute_squared_distances(points, centres)
    expected = [
        (cluster_id, *centre, len(member_costs), member_costs.sum(), iterations)
        for cluster_id, centre in enumerate(centres)
        for member_costs in [
            sq_distances[sq_distances.argmin(axis=1) == cluster_id, cluster_id]
        ]
    ]
    assert iterations > 1
    assert_rows_equal(
        run(training.refine_saved_centres).itertuples(index=False), expected
    )


def test_update_centres_daily(run, select, saved):
    edits = select(f"FROM {sql.VALID_EDITS}")
    clusters = [[c] for c in saved.centres]
    expected = []
    for day, daily_batch in edits.groupby(edits["received_at"].dt.date):
        points = apply_model_scaler(daily_batch, saved)
        labels = brute.assign_nearest_centre(
            points, np.array([np.mean(members, axis=0) for members in clusters])
        )
        for cluster_id, members in enumerate(clusters):
            members.extend(points[labels == cluster_id])
            expected.append(
                (day, cluster_id, *np.mean(members, axis=0), sum(labels == cluster_id))
            )
    assert_rows_equal(
        run(training.update_centres_daily).itertuples(index=False), expected
    )


def test_stream_adapt_centres(run, select, saved):
    edits = select(f"FROM {sql.VALID_EDITS}")
    settings = StreamSettings()
    hours = edits["received_at"].dt.floor("h")
    decay = (
        0.5
        ** (
            (hours.max() - hours) / pd.Timedelta(days=settings.half_life_days)
        ).to_numpy()
    )
    points = apply_model_scaler(edits, saved)
    prior_weight = settings.prior_weight * decay.min()
    labels = brute.assign_nearest_centre(points, saved.centres)
    expected = []
    for cluster_id, initial_centre in enumerate(saved.centres):
        weights = [prior_weight, *decay[labels == cluster_id]]
        centre = np.average(
            [initial_centre, *points[labels == cluster_id]], axis=0, weights=weights
        )
        shift = np.linalg.norm(centre - initial_centre)
        expected.append((cluster_id, *centre, sum(weights), shift, len(edits), 1))
    assert_rows_equal(
        run(streams.stream_adapt_centres).itertuples(index=False), expected
    )


def test_category_clusters_and_centres(run, select):
    products = select(
        f"FROM {sql.VALID_PRODUCTS} JOIN {sql.select_first_non_empty('category')} USING (code)"
    )
    result = run(catalogue.cluster_within_categories)
    centres = run(catalogue.category_cluster_centres).sort_values("cluster_no")
    assert len(result) == len(result.merge(products)) == len(products)
    for category, members in result.merge(products).groupby("category"):
        category_centres = centres[centres["category"] == category]
        assert len(category_centres) == 2
        assert_converged(
            scaled(category_centres, members),
            category_centres["n_products"],
            scaled(members),
        )
        assert (
            brute.assign_nearest_centre(
                scaled(members), scaled(category_centres, members)
            )
            == members["prediction"]
        ).all()


def test_split_largest_cluster(run, batch):
    result = batch.merge(run(training.split_largest_cluster))
    is_member = result["prediction"] == batch["prediction"].mode().min()
    assert (
        len(result) == len(batch) and (result["subcluster"].notna() == is_member).all()
    )
    members = result[is_member]
    assert 2 <= members["subcluster"].nunique() <= 8
    assert (
        brute.compute_assignment_agreement(
            scaled(members), members["subcluster"].to_numpy()
        )
        == 1
    )


def test_cluster_embeddings(run, select):
    n_finite = "len([x FOR x IN embedding IF isfinite(x)])"
    valid_embeddings = select(
        f"FROM embeddings WHERE len(embedding) = 64 AND {n_finite} = 64"
    )
    result = run(training.cluster_embeddings)
    assert sorted(result["vec_id"]) == sorted(valid_embeddings["vec_id"])
    result = result.merge(valid_embeddings)
    points = brute.standardise(np.array(result["embedding"].tolist(), float))
    labels = result["prediction"].to_numpy()
    assert set(result["k"]) == {len(set(labels))}
    assert brute.compute_assignment_agreement(points, labels) == 1
    assert result["silhouette"].to_numpy() == approx(
        brute.silhouettes(points, labels).mean()
    )


def test_silhouette_score(run, valid, saved):
    labels = brute.assign_nearest_centre(
        apply_model_scaler(valid, saved), saved.centres
    )
    expected = (
        len(valid),
        len(set(labels)),
        brute.silhouettes(scaled(valid), labels).mean(),
    )
    assert_rows_equal(run(steps.silhouette_score).itertuples(index=False), [expected])


def test_product_silhouettes_match_pairwise_computation(run, batch):
    result = batch.merge(run(cluster_quality.product_silhouettes))
    expected = brute.silhouettes(scaled(result), result["prediction"].to_numpy())
    assert result["silhouette"].to_numpy() == approx(expected)


def test_estimate_plain_silhouette(run, batch):
    scores = brute.silhouettes(
        scaled(batch), batch["prediction"].to_numpy(), squared=False
    )
    expected = pd.Series(scores).groupby(batch["prediction"])
    result = run(cluster_quality.estimate_plain_silhouette).set_index("prediction")
    assert dict(result["n_products"]) == dict(expected.size())
    assert dict(result["silhouette"]) == approx(dict(expected.mean()), abs=1e-3)


def test_approx_cluster_quantiles(run, batch):
    result = run(cluster_quality.approx_cluster_quantiles)
    assert len(result) == batch["prediction"].nunique() * 25
    for prediction, feature, pct, n_products, estimate in result.itertuples(
        index=False
    ):
        values = batch[batch["prediction"] == prediction][feature]
        assert n_products == len(values) and estimate in set(values)
        assert sum(values < estimate) <= (pct / 100 + 0.005) * n_products + 1
        assert sum(values <= estimate) >= (pct / 100 - 0.005) * n_products - 1


def test_cluster_map_coordinates(run, batch):
    result = batch.merge(run(cluster_quality.cluster_map_coordinates))
    components = np.linalg.svd(scaled(result)).Vh[:2]
    components *= np.sign(components[[0, 1], np.abs(components).argmax(axis=1)])[
        :, None
    ]
    assert len(result) == len(batch)
    assert result[["axis_1", "axis_2"]].to_numpy() == approx(
        scaled(result) @ components.T
    )


def test_approx_cluster_reach_by_country(spark, awkward_dir):
    exact_counts_sql = """
        SELECT country, prediction, count(DISTINCT code) AS n_products,
               count(DISTINCT nullif(brand, '')) AS n_brands
        FROM (SELECT *, unnest(countries) AS country FROM product_dump)
        JOIN product_clusters USING (code)
        WHERE country IS NOT NULL AND prediction IS NOT NULL GROUP BY country, prediction"""
    estimates_df = catalogue.approx_cluster_reach_by_country(spark, awkward_dir)
    assert_matches_sql(estimates_df, exact_counts_sql, awkward_dir)


def test_publish_with_aligned_numbers(spark, awkward_dir, select, batch):
    existing = select(
        "SELECT code, prediction AS old FROM product_clusters WHERE old IS NOT NULL"
    )
    overlap, id_mapping = batch.merge(existing), {}
    while len(overlap):
        new_id, old_id = overlap.groupby(["prediction", "old"]).size().idxmax()
        id_mapping[new_id], overlap = (
            old_id,
            overlap[(overlap["prediction"] != new_id) & (overlap["old"] != old_id)],
        )
    for new_id in sorted(set(batch["prediction"]) - set(id_mapping)):
        id_mapping[new_id] = max(existing["old"].max(), *id_mapping.values()) + 1
    when_clauses = " ".join(
        f"WHEN {new_id} THEN {old_id}" for new_id, old_id in id_mapping.items()
    )
    aligned_id_expr = f"CASE prediction {when_clauses} END"
    aligned_sql = (
        f"(SELECT * REPLACE ({aligned_id_expr} AS prediction) FROM prediction_batch)"
    )
    published_df = publishing.publish_with_aligned_numbers(spark, awkward_dir)
    assert_matches_sql(
        published_df, f"FROM {sql.upsert('product_clusters', aligned_sql)}", awkward_dir
    )


@pytest.mark.parametrize(
    ("query", "source"),
    [
        (loading.sample_products, "FROM product_raw"),
        (steps.sample_bernoulli, "SELECT row_id, code FROM product_dump"),
    ],
)
def test_sample_returns_about_ten_percent_of_rows_unchanged(
    spark, awkward_dir, query, source
):
    rows_by_key = {
        row[0]: row for row in connect_duckdb(awkward_dir).sql(source).fetchall()
    }
    sample = query(spark, awkward_dir).collect()
    assert abs(len(sample) - len(rows_by_key) / 10) <= len(rows_by_key) ** 0.5
    assert_rows_equal(sample, [rows_by_key[key] for key in {row[0] for row in sample}])


@pytest.mark.parametrize(
    ("query", "source"),
    [
        (loading.prepare_capped_sample, sql.VALID_PRODUCTS),
        (steps.sample_capped, "product_raw"),
    ],
    ids=["valid", "all"],
)
def test_capped_sample_returns_all_rows_when_under_cap(
    spark, awkward_dir, query, source
):
    assert_matches_sql(query(spark, awkward_dir), f"FROM {source}", awkward_dir)
