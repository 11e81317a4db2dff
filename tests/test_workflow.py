"""Tests for the batch jobs on an isolated warehouse, including interrupted and resumed runs."""

from contextlib import nullcontext
from dataclasses import replace
from datetime import date, datetime

import numpy as np
import pytest
from pytest import approx

from larder import run_stages
from larder.clustering.scoring import assign_clusters
from larder.errors import ConfigError, MissingDataError, ModelError, RejectedBatchError
from larder.plans import score, train
from larder.plans.ingest import ingest, ingest_deliveries
from larder.plans.prepare import prepare
from larder.plans.promote import promote_if_better
from larder.plans.publish import publish
from larder.queries import inputs, loading
from larder.queries import sql_parts as sql
from larder.sources.keyed_table import KeyedTable
from larder.sources.outputs import ParquetOutput
from tests import brute_force as brute
from tests.awkward_tables import (
    FEED_FIELDS,
    RAW_FIELDS,
    RESULT_FIELDS,
    SPEC,
    write_table,
)
from tests.support import (
    NAN,
    assert_matches_sql,
    assert_rows_equal,
    connect_duckdb,
    stopping_before,
)

SHORT_SWEEP = {"min_k": 3, "max_k": 4}
VALID_FEATURE_VALUES = (100.0, 1.0, 2.0, 3.0, 4.0)


@pytest.fixture
def export(awkward_dir):
    return {"export": f"{awkward_dir}/product_dump.parquet"}


def test_pipeline_reports_counts_and_writes_consistent_outputs(
    make_warehouse, export, awkward_dir
):
    counts = run_stages(make_warehouse(export, fit=SHORT_SWEEP))
    count_sql = f"SELECT count(*), count(*) FILTER ({sql.ALL_IN_RANGE}) FROM {sql.EXPORTED_PRODUCTS}"
    ((n_raw, n_valid),) = connect_duckdb(awkward_dir).sql(count_sql).fetchall()
    assert counts["ingested"] == counts["raw"] == n_raw
    assert counts["prepared"] == counts["predicted"] == counts["published"] == n_valid

    reopened = make_warehouse()
    metrics = reopened.metrics.read()
    published_df = reopened.result_table.read()
    assert [list(record) for record in metrics] == [
        ["k", "silhouette", "iterations"]
    ] * 2
    values = brute.collect_matrix(published_df, [*SPEC.columns, "prediction"])
    exact_silhouette = brute.silhouettes(
        brute.standardise(values[:, :-1]), values[:, -1]
    ).mean()
    assert max(record["silhouette"] for record in metrics) == approx(exact_silhouette)
    rescored_df = assign_clusters(published_df, reopened.load_model(), output="again")
    assert rescored_df.filter("again <> prediction").isEmpty()


def test_resume_runs_only_incomplete_or_stale_stages(make_warehouse, export):
    def resume_pipeline(last="publish", fit=SHORT_SWEEP):
        return set(run_stages(make_warehouse(export, fit=fit), last=last, resume=True))

    with stopping_before(ParquetOutput, "_commit", after_calls=1):
        resume_pipeline()
    assert resume_pipeline(last="train") == {"clusters", "predicted"}
    with pytest.raises(MissingDataError):
        make_warehouse().result_table.read()
    assert resume_pipeline() == {"published"}

    version = make_warehouse().result_table.current()
    assert (
        resume_pipeline() == set()
        and make_warehouse().result_table.current() == version
    )
    assert resume_pipeline(fit={"max_k": 2}) == {"clusters", "predicted", "published"}
    assert [record["k"] for record in make_warehouse().metrics.read()] == [2]
    assert len(make_warehouse().load_model().centres) == 2


@pytest.mark.parametrize("finished", [True, False])
def test_resume_after_full_scoring_publishes_all_valid_products(
    make_warehouse, export, finished
):
    warehouse = make_warehouse(export, fit={"max_k": 2}, sample_cap=20)
    run_stages(warehouse, last="prepare")
    with nullcontext() if finished else stopping_before(ParquetOutput, "replace"):
        train.train_and_score_all(warehouse)
    counts = run_stages(warehouse, resume=True)
    assert counts["published"] == warehouse.valid_products().count() > 20
    assert ("clusters" not in counts) == finished


def test_resume_detects_partition_file_rewritten_with_same_size(
    make_warehouse, tmp_path
):
    file = tmp_path / "export" / "day=1" / "part.parquet"
    file.parent.mkdir(parents=True)
    warehouse = make_warehouse({"export": str(tmp_path / "export")})
    file_sizes = set()
    for fat in (1.0, 2.0):
        write_table(
            file,
            [FEED_FIELDS[1], FEED_FIELDS[4]],
            [("a", [{"name": "fat", "100g": fat}])],
        )
        file_sizes.add(file.stat().st_size)
        assert run_stages(warehouse, last="ingest", resume=True) == {"ingested": 1}
        assert warehouse.raw_table.read().first()["fat"] == fat
    assert (
        len(file_sizes) == 1 and run_stages(warehouse, last="ingest", resume=True) == {}
    )


def test_promotes_model_only_if_better_than_saved_model(
    spark, make_warehouse, awkward_dir
):
    warehouse = make_warehouse(fit={"max_k": 2})
    saved_model = inputs.load_saved_model(spark, awkward_dir)
    warehouse.save_model(replace(saved_model, centres=saved_model.centres[:1]))
    warehouse.raw_table.create_if_absent()
    with pytest.raises(ModelError):
        promote_if_better(warehouse)
    assert (
        warehouse.model.current().number == 1
        and not warehouse.result_table.current().number
    )

    warehouse.raw_table.adopt(f"{awkward_dir}/product_raw.parquet")
    promotion = promote_if_better(make_warehouse(fit={"min_k": 4, "max_k": 4}))
    assert promotion.promoted and promotion.saved_silhouette is None
    stamp = warehouse.model.stamp()
    assert (
        not promote_if_better(warehouse).promoted and warehouse.model.stamp() == stamp
    )
    assert warehouse.result_table.read().select("prediction").distinct().count() == 4


def test_stages_raise_on_missing_input_or_invalid_config(make_warehouse, tmp_path):
    with pytest.raises(ConfigError, match="paths.export"):
        ingest(make_warehouse())
    for stage in (ingest, prepare, train.train, publish):
        with pytest.raises(MissingDataError):
            stage(make_warehouse({"export": str(tmp_path / "absent")}))
    with pytest.raises(ConfigError):
        run_stages(make_warehouse(), first="train", last="prepare")


def test_invalid_products_count_towards_ingest_cap_but_not_sample_cap(
    make_warehouse, export, awkward_dir
):
    warehouse = make_warehouse(export, ingest_cap=60)
    capped_sql = f"(FROM {sql.EXPORTED_PRODUCTS} ORDER BY code LIMIT 60)"
    counts = run_stages(warehouse, last="prepare")
    valid_df = warehouse.model_input.read().checkpoint()
    assert_matches_sql(
        valid_df, f"FROM {capped_sql} WHERE {sql.ALL_IN_RANGE}", awkward_dir
    )
    assert counts["prepared"] < counts["raw"] == 60

    cap = counts["prepared"] - 1
    assert prepare(make_warehouse(sample_cap=cap)) == {"raw": 60, "prepared": cap}
    assert warehouse.model_input.read().exceptAll(valid_df).isEmpty()


def test_deduplicates_by_code_before_validation(make_warehouse, tmp_path):
    rows = [
        ("a", *VALID_FEATURE_VALUES),
        ("a", 2000.0, *VALID_FEATURE_VALUES[1:]),
        ("b", *VALID_FEATURE_VALUES),
        ("b", *VALID_FEATURE_VALUES),
    ]
    write_table(tmp_path / "raw.parquet", RAW_FIELDS, rows)
    warehouse = make_warehouse()
    warehouse.raw_table.adopt(str(tmp_path / "raw.parquet"))
    assert prepare(warehouse) == {"raw": 2, "prepared": 1}
    assert_rows_equal(warehouse.model_input.read(), [("b", *VALID_FEATURE_VALUES)])


@pytest.mark.parametrize("cap", [None, 5])
def test_empty_table_can_be_prepared_but_training_raises(make_warehouse, cap):
    warehouse = make_warehouse(sample_cap=cap)
    warehouse.raw_table.create_if_absent()
    assert prepare(warehouse) == {"raw": 0, "prepared": 0}
    with pytest.raises(ModelError):
        train.train(warehouse)


@pytest.mark.parametrize("missing", [None, NAN])
def test_training_raises_on_missing_feature_value(make_warehouse, tmp_path, missing):
    rows = [
        ("a", *VALID_FEATURE_VALUES),
        ("b", *VALID_FEATURE_VALUES[::-1]),
        ("c", missing, *VALID_FEATURE_VALUES[1:]),
    ]
    write_table(tmp_path / "input.parquet", RAW_FIELDS, rows)
    warehouse = make_warehouse({"model_input": str(tmp_path / "input.parquet")})
    with pytest.raises(ModelError, match="energy_kcal"):
        train.train(warehouse)
    assert not warehouse.model.current().parts


def test_publish_rejects_invalid_predictions_and_accepts_empty_batch(
    make_warehouse, tmp_path
):
    path = tmp_path / "predictions.parquet"
    warehouse = make_warehouse({"predictions": str(path)})

    def publish_rows(fields, rows):
        write_table(path, fields, rows)
        return run_stages(warehouse, first="publish", resume=True)

    assert publish_rows(RESULT_FIELDS, [("a", *VALID_FEATURE_VALUES, 1)]) == {
        "published": 1
    }
    assert publish_rows(RESULT_FIELDS, []) == {"published": 0}
    for fields, row in [
        (RESULT_FIELDS, (None, *VALID_FEATURE_VALUES, 2)),
        (RAW_FIELDS, ("a", *VALID_FEATURE_VALUES)),
    ]:
        with pytest.raises(RejectedBatchError):
            publish_rows(fields, [row])
    assert_rows_equal(warehouse.result_table.read(), [("a", *VALID_FEATURE_VALUES, 1)])


def test_daily_ingestion_is_resumable_and_idempotent(make_warehouse, awkward_dir):
    warehouse = make_warehouse({"feed": f"{awkward_dir}/product_updates.parquet"})
    warehouse.raw_table.adopt(f"{awkward_dir}/product_raw.parquet", unique_keys=True)
    assert ingest_deliveries(warehouse, through=date(2025, 3, 7)) == {"deliveries": 0}
    assert ingest_deliveries(warehouse, through=date(2025, 3, 8)) == {"deliveries": 1}
    with stopping_before(KeyedTable, "_commit", after_calls=2):
        ingest_deliveries(warehouse)
    for n_deliveries in (2, 1):
        assert ingest_deliveries(warehouse) == {"deliveries": n_deliveries}
        raw_df = warehouse.raw_table.read()
        assert_matches_sql(raw_df, loading.INGEST_DAILY_DELIVERIES_SQL, awkward_dir)


def test_deliveries_with_extreme_dates_are_ingested_in_order(make_warehouse, tmp_path):
    days = [datetime(1, 1, 1), datetime(1582, 10, 10), datetime(9999, 12, 31)]
    rows = [
        (
            -10 * day.year - code,
            str(code),
            None,
            day,
            [{"name": "fat", "100g": float(day.year)}],
        )
        for day_index, day in enumerate(days)
        for code in range(day_index, 3)
    ]
    write_table(tmp_path / "feed.parquet", FEED_FIELDS, rows)
    warehouse = make_warehouse({"feed": str(tmp_path / "feed.parquet")})
    assert ingest_deliveries(warehouse) == {"deliveries": 3}
    stored_df = warehouse.raw_table.read().select("code", "fat")
    assert_rows_equal(stored_df, [("0", 1.0), ("1", 1582.0), ("2", 9999.0)])


def test_resync_matches_target_and_is_idempotent(spark, make_warehouse, awkward_dir):
    warehouse = make_warehouse()
    model = inputs.load_saved_model(spark, awkward_dir)
    warehouse.raw_table.adopt(f"{awkward_dir}/product_raw.parquet", unique_keys=True)
    warehouse.result_table.adopt(
        f"{awkward_dir}/product_clusters.parquet", unique_keys=True
    )
    with stopping_before(KeyedTable, "_commit"):
        score.resync(warehouse, model)
    assert_matches_sql(
        warehouse.result_table.read(), "FROM product_clusters", awkward_dir
    )

    assert score.resync(warehouse, model)["changed"] > 0
    target_sql = (
        f"SELECT * EXCLUDE (distance) FROM {sql.score_rows(sql.VALID_PRODUCTS)}"
    )
    assert_matches_sql(warehouse.result_table.read(), target_sql, awkward_dir)
    assert score.resync(warehouse, model) == {"changed": 0}


def test_refine_saves_new_centres_and_preserves_scaler(
    spark, make_warehouse, awkward_dir
):
    warehouse = make_warehouse()
    model = inputs.load_saved_model(spark, awkward_dir)
    warehouse.raw_table.adopt(f"{awkward_dir}/product_raw.parquet", unique_keys=True)
    fit_result = train.refine(warehouse, model)
    assert not np.allclose(fit_result.model.centres, model.centres)
    expected = model.to_dict() | {"centres": fit_result.model.centres.tolist()}
    assert make_warehouse().load_model().to_dict() == expected

    salt_feature = {"column": "salt", "nutrient": "salt", "low": 0, "high": 100}
    with pytest.raises(ModelError):
        make_warehouse(products={"features": [salt_feature]}).load_model()
