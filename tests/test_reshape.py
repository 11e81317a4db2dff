import pytest
from pyspark.sql import functions as F

from larder import Feature, ProductSpec
from larder.operators import reshape
from tests.support import INF, NAN, assert_rows_equal

SPEC = ProductSpec(
    (Feature("energy", "energy-kcal", 0, 1000), Feature("fat", "fat", 0, 100))
)


def records(spark, rows, amount_type="double"):
    entries_type = f"array<struct<name: string, `100g`: {amount_type}>>"
    return spark.createDataFrame(
        rows, f"row_id bigint, code string, nutriments {entries_type}"
    )


def test_explode_preserves_positions_and_records_without_entries(spark):
    df = records(spark, [(1, "a", None), (2, "b", []), (3, "c", [None, ("fat", 1.0)])])
    assert_rows_equal(
        reshape.measurements(df, SPEC).drop("code"),
        [
            (1, None, None, None),
            (2, None, None, None),
            (3, 0, None, None),
            (3, 1, "fat", 1.0),
        ],
    )


def test_merge_requires_exact_nutrient_name_but_allows_null_amount(spark):
    entry_lists = [
        None,
        [],
        [None],
        [("salt", 1.0)],
        [("Fat", 1.0), ("fat ", 1.0)],
        [("fat", None)],
    ]
    df = records(spark, [(i, str(i), entries) for i, entries in enumerate(entry_lists)])
    assert_rows_equal(reshape.merge_records(df, SPEC), [("5", None, None)])


@pytest.mark.parametrize("tasks", [1, 5])
def test_merge_keeps_first_entry_per_nutrient_even_if_null(spark, tasks):
    rows = [
        (1, "twice", [("fat", 3.0), ("fat", 4.0)]),
        (2, "null first", [("fat", None), ("fat", 2.0)]),
        (2**40, "merged", [("fat", 9.0), ("energy-kcal", 2.0)]),
        (-3, "merged", [("salt", 5.0), ("fat", 1.0)]),
    ]
    assert_rows_equal(
        reshape.merge_records(records(spark, rows).repartition(tasks), SPEC),
        [("twice", None, 3.0), ("null first", None, None), ("merged", 2.0, 1.0)],
    )


def test_merge_without_order_column_orders_by_position_then_value(spark):
    amounts = {"a": ["7", "2", "NaN", None], "b": ["x", "NaN"], "c": ["x"]}
    rows = [
        (0, code, [("fat", text)]) for code, texts in amounts.items() for text in texts
    ]
    rows += [(0, code, [("salt", "0"), ("fat", "1")]) for code in amounts]
    merged_df = reshape.merge_records(
        records(spark, rows, "string"), SPEC.ordered_by(None)
    )
    assert_rows_equal(merged_df.drop("energy"), [("a", 2.0), ("b", NAN), ("c", None)])


def test_cast_to_double_parses_numbers_and_returns_null_for_malformed_strings(spark):
    # These strings, including the malformed ones, are synthetic test data.
    numbers = {
        " 1.5\t": 1.5,
        "+3": 3.0,
        ".5": 0.5,
        "5.": 5.0,
        "2.5E-1": 0.25,
        "1e999": INF,
    }
    special = {"nAn": NAN, "-inf\n": -INF, "+Infinity": INF}
    invalid = dict.fromkeys(
        ["", ".", "1,5", "<0.5", "12 g", "1e", "-nan", "\uff15", "1\xa0", None]
    )
    expected = {**numbers, **special, **invalid}
    df = spark.createDataFrame(
        [(text, text) for text in expected], "text string, value string"
    )
    assert_rows_equal(reshape.cast_to_double(df, ["value"]), expected.items())


def test_cast_to_double_widens_floats_without_rounding(spark):
    df = spark.range(1).select(F.lit(0.1).cast("float").alias("value"))
    assert reshape.cast_to_double(df, ["value"]).first()[0] == 0.10000000149011612


def test_pivot_orders_nulls_last_and_returns_null_for_missing_names(spark):
    rows = [(1, "x", None, 5.0), (1, "x", 2, 6.0), (1, "y", 1, None), (1, "y", 2, 7.0)]
    rows += [(2, "x", None, 8.0), (3, "X", 1, 9.0)]
    df = spark.createDataFrame(rows, "key int, name string, time int, value double")
    pivoted_df = reshape.pivot_first(df, "key", "name", "value", ["x", "y"], ["time"])
    assert_rows_equal(pivoted_df, [(1, 6.0, None), (2, 8.0, None)])


def test_rename_columns_raises_on_missing_column(spark):
    assert reshape.rename_columns(spark.range(1), {"id": "key"}).columns == ["key"]
    with pytest.raises(ValueError, match="cannot rename"):
        reshape.rename_columns(spark.range(1), {"key": "id"})
