from larder.operators import changes, quality
from tests.support import INF, NAN, assert_rows_equal

EDGE_CASE_VALUES = [0.0, -0.0, 100.0, -0.01, 100.01, INF, -INF, None, NAN]


def test_only_null_empty_and_space_keys_are_dropped(spark):
    keys = [(key,) for key in (None, "", "  ", "\t", "\N{NO-BREAK SPACE}", " 1", "1")]
    assert_rows_equal(
        quality.filter_valid_key(spark.createDataFrame(keys, "k string"), "k"), keys[3:]
    )


def test_range_filter_is_inclusive_and_drop_incomplete_ignores_ranges(spark):
    rows = list(enumerate(EDGE_CASE_VALUES))
    df = spark.createDataFrame(rows, "id int, fat double")
    assert_rows_equal(quality.filter_ranges(df, {"fat": (0, 100)}), rows[:3])
    assert_rows_equal(quality.drop_incomplete(df, ["fat"]), rows[:7])


def test_range_filter_does_not_skip_parquet_file_of_negative_zeros(spark, tmp_path):
    path = str(tmp_path / "zeros")
    spark.createDataFrame([(-0.0,)] * 50, "fat double").coalesce(1).write.parquet(path)
    assert (
        quality.filter_ranges(spark.read.parquet(path), {"fat": (0, 100)}).count() == 50
    )


def test_deduplication_keeps_latest_row_intact_and_counts_rows_per_key(spark):
    rows = [("a", None, "old"), ("a", 2, None), ("a", 1, "mid"), ("b", None, "only")]
    df = spark.createDataFrame(rows, "key string, time int, text string")
    deduped_df = quality.dedup_by_key(df, ["key"], greatest=["time"], count_as="n")
    assert_rows_equal(deduped_df, [("a", 2, None, 3), ("b", None, "only", 1)])


def test_deduplication_is_deterministic_without_ordering_columns(spark):
    rows = [("a", 1, 9), ("a", 2, None), ("a", 2, 3)]
    for ordered_rows in (rows, rows[::-1]):
        df = spark.createDataFrame(ordered_rows, "key string, x int, y int")
        assert_rows_equal(quality.dedup_by_key(df, ["key"]), [("a", 2, 3)])


def test_count_rows_includes_empty_stages(spark):
    counts_df = quality.count_rows({"some": spark.range(3), "none": spark.range(0)})
    assert_rows_equal(counts_df, [("some", 3), ("none", 0)])


def test_change_detection_treats_matching_nulls_nans_and_signed_zeros_as_unchanged(
    spark,
):
    schema = "key string, x double, y double"
    existing = [
        ("same", NAN, -0.0),
        ("void", None, None),
        ("edit", 1.0, 2.0),
        ("gone", 1.0, 1.0),
    ]
    batch = [
        ("same", NAN, 0.0),
        ("void", None, None),
        ("edit", 3.0, None),
        ("new", None, None),
    ]
    old_df = spark.createDataFrame(existing, schema)
    new_df = spark.createDataFrame(batch, schema)
    unchanged = [(key, "unchanged", 0, 0) for key in ("same", "void")]
    assert_rows_equal(
        changes.preview_upsert(old_df, new_df, "key"),
        [*unchanged, ("edit", "updated", 2, 1), ("new", "inserted", 0, 0)],
    )
    assert_rows_equal(
        changes.compute_changeset(old_df, new_df, "key").drop("y"),
        [("edit", "update", 3.0), ("new", "insert", None), ("gone", "delete", None)],
    )
