"""Test the physical plan properties that the jobs rely on at scale."""

import pytest

from larder.clustering.online import aggregate_by_centre
from larder.clustering.scoring import assign_clusters
from larder.operators.moments import feature_moments
from larder.operators.ordering import top_n_per_group
from larder.operators.reshape import merge_records
from larder.plans.prepare import prepare
from larder.queries import cluster_quality, inputs, loading, publishing, steps
from larder.queries.inputs import SPEC
from tests.support import NO_BROADCAST_CONF, physical_plan, session_settings


@pytest.fixture(autouse=True)
def whole_plans(spark):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        yield


def count_shuffles(plan: str) -> int:
    return plan.count("Exchange") - plan.count("BroadcastExchange")


def test_ingest_prunes_nested_fields_and_aggregates_before_single_shuffle(
    spark, sample_dir
):
    plan = physical_plan(merge_records(inputs.export(spark, sample_dir), SPEC))
    assert count_shuffles(plan) == 1 and "partial_min_by" in plan
    assert "nutriments:array<struct<name:string,100g:float>>" in plan
    assert not any(
        token in plan for token in ("Generate", "Sort", "Python", "ingredients_text")
    )


def test_scoring_pushes_down_range_filters_and_runs_in_jvm_without_shuffle(
    spark, sample_dir
):
    model = inputs.load_saved_model(spark, sample_dir)
    plan = physical_plan(
        assign_clusters(inputs.valid_products(spark, sample_dir), model)
    )
    assert "LessThanOrEqual(energy_kcal,1000.0)" in plan
    assert not any(token in plan for token in ("Exchange", "Join", "Python"))


@pytest.mark.parametrize(
    "query",
    [
        loading.sample_products,
        publishing.preview_published_clusters,
        publishing.renumber_clusters,
        cluster_quality.product_silhouettes,
        cluster_quality.cluster_map_coordinates,
    ],
)
def test_row_level_queries_do_not_shuffle(spark, sample_dir, query):
    with session_settings(spark, NO_BROADCAST_CONF):
        assert count_shuffles(physical_plan(query(spark, sample_dir))) == 0


def test_deduplication_uses_partial_aggregation_before_shuffle(spark, sample_dir):
    plan = physical_plan(loading.dedup_dump_by_code(spark, sample_dir))
    assert (
        count_shuffles(plan) == 1 and "partial_max_by" in plan and "Window" not in plan
    )


def test_top_n_applies_window_group_limit_before_shuffle(spark, sample_dir):
    top_n_df = top_n_per_group(
        inputs.predictions(spark, sample_dir), "prediction", ["code"], 10
    )
    assert "WindowGroupLimit" in physical_plan(top_n_df).partition("Exchange")[2]


def test_small_upsert_does_not_rewrite_or_shuffle_table(
    spark, sample_dir, make_warehouse
):
    table = make_warehouse().raw_table
    table.adopt(inputs.get_table_path(sample_dir, "product_raw"), unique_keys=True)
    (base_part,) = table.current().parts
    table.upsert(inputs.read_raw_products(spark, sample_dir).limit(5))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        assert count_shuffles(physical_plan(table.read())) == 0
    assert table.current().parts[0] == base_part


def test_read_after_large_upsert_has_no_shuffle_or_join(
    spark, sample_dir, make_warehouse
):
    table = make_warehouse().raw_table
    table.adopt(inputs.get_table_path(sample_dir, "product_raw"))
    with session_settings(spark, NO_BROADCAST_CONF):
        table.upsert(inputs.read_raw_products(spark, sample_dir).limit(500))
        assert not any(
            token in physical_plan(table.read()) for token in ("Exchange", "Join")
        )


def test_prepare_pushes_down_range_filters(sample_dir, make_warehouse, monkeypatch):
    warehouse, written_dfs = make_warehouse(), []
    warehouse.raw_table.adopt(inputs.get_table_path(sample_dir, "product_raw"))
    monkeypatch.setattr(
        warehouse.model_input, "replace", lambda df, _: written_dfs.append(df) or 0
    )
    prepare(warehouse)
    plan = physical_plan(*written_dfs)
    assert "LessThanOrEqual(energy_kcal,1000.0)" in plan
    assert "Exchange" not in plan and "Sort" not in plan


def test_moments_and_centre_sums_use_single_jvm_aggregation(spark, sample_dir):
    valid_df = inputs.valid_products(spark, sample_dir)
    model = inputs.load_saved_model(spark, sample_dir)
    for result_df in feature_moments(valid_df, SPEC.columns), aggregate_by_centre(
        valid_df, model
    ):
        _, before_shuffle = physical_plan(result_df).split("Exchange")
        assert not any(
            token in before_shuffle for token in ("Generate", "Python", "Arrow")
        )


def test_pivot_on_integers_does_not_sort(spark, sample_dir):
    plan = physical_plan(steps.pivot_first(spark, sample_dir))
    assert count_shuffles(plan) == 1 and "Sort" not in plan
