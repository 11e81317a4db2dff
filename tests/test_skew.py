"""Tests that skew-aware operators match standard Spark results and spread hot keys across tasks."""

from itertools import groupby

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from larder.operators import ordering
from larder.operators.joins import lookup_join, materialize_for_size_estimate
from tests.support import (
    LARGE_DATA_CONF,
    NO_BROADCAST_CONF,
    assert_rows_equal,
    largest_task_share,
    physical_plan,
    session_settings,
)


@pytest.fixture
def skewed(spark):
    """Use 16 shuffle partitions and yield rows where half have key 0, with long runs of one value."""
    is_hot = F.col("id") % 2 == 0
    key = F.when(is_hot, 0).otherwise(F.col("id") % 97 - 40)
    value = F.when(is_hot & (F.col("id") < 4_000), 0).otherwise(
        F.pmod(F.hash("id"), F.lit(2))
    )
    with session_settings(
        spark, {**LARGE_DATA_CONF, "spark.sql.shuffle.partitions": "16"}
    ):
        yield spark.range(6_000).select("id", key.alias("key"), value.alias("value"))


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_join_distributes_hot_and_null_keys_across_partitions(
    spark, skewed, how
):
    facts_df = skewed.withColumn("key", F.when(F.col("id") % 3 > 0, F.col("key")))
    lookup_df = spark.range(-5, 5).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("label")
    )
    joined_df = lookup_join(facts_df, lookup_df, "key", spread_by="id", how=how)
    assert "Broadcast" not in physical_plan(joined_df)
    assert largest_task_share(joined_df) < 0.2
    assert_rows_equal(joined_df, facts_df.join(lookup_df, "key", how).collect())


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize("key", ["id", "nullif(id, 0)", "least(id, 9)"])
def test_lookup_join_can_preserve_partition_count_without_extra_shuffle(
    spark, key, how
):
    facts_df = (
        spark.range(2_000).selectExpr("id", f"{key} AS key").filter("key IS NOT NULL")
    )
    lookup_df = spark.range(50).toDF("key")
    with session_settings(
        spark, {**NO_BROADCAST_CONF, "spark.sql.shuffle.partitions": "7"}
    ):
        joined_df = lookup_join(
            facts_df, lookup_df, "key", spread_by="id", how=how, merge_tasks=False
        )
        assert physical_plan(joined_df).count("Exchange") == 2
        assert joined_df.rdd.getNumPartitions() == 7
        assert_rows_equal(joined_df, facts_df.join(lookup_df, "key", how).collect())


def test_aggregate_is_broadcast_only_when_materialized_and_below_threshold(spark):
    facts_df = spark.range(50_000).select("id", F.xxhash64("id").alias("key"))
    counts_df = facts_df.groupBy("key").count()

    def is_broadcast(lookup_df):
        return "Broadcast" in physical_plan(
            lookup_join(facts_df, lookup_df, "key", spread_by="id")
        )

    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        assert not is_broadcast(counts_df.filter("count > 1"))
        assert is_broadcast(
            materialize_for_size_estimate(counts_df.filter("count > 1"))
        )
        assert not is_broadcast(materialize_for_size_estimate(counts_df))


def test_assign_range_ids_splits_hot_key(skewed):
    range_sizes_df = (
        ordering.assign_range_ids(skewed, ["key", "id"])
        .groupBy(ordering.RANGE_ID)
        .count()
    )
    assert range_sizes_df.agg(F.max("count")).first()[0] < 0.1 * skewed.count()


def test_running_totals_match_window_sum(skewed):
    totals_df = ordering.with_running_totals(
        skewed, "key", [F.desc("id")], {"total": F.col("value")}
    )
    window_sum = F.sum("value").over(Window.partitionBy("key").orderBy(F.desc("id")))
    assert_rows_equal(totals_df, skewed.withColumn("total", window_sum).collect())
    assert largest_task_share(totals_df) < 0.3


def test_collapses_consecutive_values_across_range_boundaries(skewed):
    df = skewed.selectExpr("key", "id DIV 10 AS time", "id", "value")
    expected = []
    for key, key_rows in groupby(sorted(df.collect()), lambda row: row["key"]):
        runs = [list(run) for _, run in groupby(key_rows, lambda row: row["value"])]
        end_times = [run[0]["time"] for run in runs[1:]] + [None]
        for run_number, (run, end_time) in enumerate(zip(runs, end_times), 1):
            expected.append(
                (key, run_number, run[0]["value"], len(run), run[0]["time"], end_time)
            )
    assert_rows_equal(
        ordering.collapse_consecutive_values(df, "key", "time", "id", "value"), expected
    )


@pytest.mark.parametrize("n", [1, 3_001, 7_000])
def test_take_first_rows_matches_order_by_limit(skewed, n):
    expected = skewed.orderBy("key", "id").limit(n).collect()
    assert_rows_equal(ordering.take_first_rows(skewed, n, ["key", "id"]), expected)
