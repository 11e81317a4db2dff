"""Tests that export reports limit shuffled data and agree across broadcast and shuffle joins."""

import pytest

from larder import Feature, ProductSpec
from larder.reports import export
from tests.awkward_tables import SPEC
from tests.support import (
    LARGE_DATA_CONF,
    INF,
    NAN,
    assert_rows_equal,
    session_settings,
    shuffled_columns,
)

# Synthetic records: (row_id, code, nutriments).
EDGE_CASE_RECORDS = [
    (1, None, [("fat", 1.0), ("fat", 2.0)]),
    (2, " ", [("fat", 1.0), ("fat", 2.0)]),
    (3, "a", None),
    (4, "a", []),
    (
        5,
        "a",
        [
            None,
            (None, 9.0),
            ("salt", 1.0),
            ("fat", None),
            ("fat", 3.0),
            ("sugars", -0.0),
        ],
    ),
    *[(6, "a", [("sugars", 0.0), ("salt", 2.0), ("fat", 2.0), ("Fat", NAN)])] * 2,
    (7, "b", [("", 1.0), ("fat", 5.0), ("fat", INF), ("fat", 4.0), ("salt", -INF)]),
    (None, "c", [("fat", 1.0), ("fat", 2.0)]),
    (8, "d", [("fat", NAN), ("salt", 1.0)]),
]


@pytest.fixture(params=[{}, LARGE_DATA_CONF], ids=["broadcast", "shuffled"])
def either_join(spark, request):
    with session_settings(spark, request.param):
        yield


def create_export_df(spark, rows, amount_type="float"):
    format_array_type = "array<struct<name: string, `100g`: {}>>".format
    df = spark.createDataFrame(
        rows, f"row_id long, code string, nutriments {format_array_type('double')}"
    )
    return df.withColumn(
        "nutriments", df.nutriments.cast(format_array_type(amount_type))
    )


@pytest.mark.parametrize("report", [export.conflicts, export.name_coverage])
def test_nutrient_arrays_are_not_shuffled(spark, report):
    with session_settings(spark, LARGE_DATA_CONF):
        columns = shuffled_columns(
            report(create_export_df(spark, EDGE_CASE_RECORDS), SPEC)
        )
    assert "code" in columns and "nutriments" not in columns


@pytest.mark.parametrize("amount_type", ["float", "string"])
def test_conflicts_handles_edge_case_records(spark, either_join, amount_type):
    expected = [
        ("a", "fat", 4, 2, 2.0, 3.0, None),
        ("b", "fat", 3, 2, 4.0, 5.0, 5.0),
        ("c", "fat", 2, 2, 1.0, 2.0, None),
    ]
    assert_rows_equal(
        export.conflicts(create_export_df(spark, EDGE_CASE_RECORDS, amount_type), SPEC),
        expected,
    )


@pytest.mark.parametrize("amount_type", ["float", "string"])
@pytest.mark.parametrize("absent", [[], ["row_id"]], ids=["ordered", "bare"])
def test_name_coverage_handles_edge_case_records(
    spark, either_join, amount_type, absent
):
    expected = [
        *[("fat", 10, 4, 3, True), ("sugars", 3, 1, 1, True), ("salt", 5, 3, 2, False)],
        *[("Fat", 2, 1, 0, False), ("", 1, 1, 1, False)],
    ]
    export_df = create_export_df(spark, EDGE_CASE_RECORDS, amount_type).drop(*absent)
    assert_rows_equal(export.name_coverage(export_df, SPEC), expected)


def test_name_coverage_counts_rare_names_and_names_late_in_input(spark, either_join):
    names = [f"trace-{n}" for n in range(300)]
    leading_entries = [(name, 1.0) for name in names] * 100
    rows = [
        (1, "a", leading_entries),
        (2, "b", [("late", 1.0), ("late", None)]),
        (3, "a", [("late", NAN)]),
    ]
    expected = [*((name, 100, 1, 1, False) for name in names), ("late", 3, 2, 1, False)]
    assert_rows_equal(
        export.name_coverage(create_export_df(spark, rows), SPEC), expected
    )


def test_invalid_numeric_strings_do_not_count_as_populated(spark, either_join):
    # Synthetic values. A plain cast would accept "1d" as a number.
    rows = [(text, [("fat", text)]) for text in ("1d", "1,5", "", "1e999", " 2 ")]
    schema = "code string, nutriments array<struct<name: string, `100g`: string>>"
    export_df = spark.createDataFrame(rows, schema)
    assert_rows_equal(export.name_coverage(export_df, SPEC), [("fat", 4, 4, 1, True)])


def test_reports_support_custom_column_names_and_extra_fields(spark, either_join):
    spec = ProductSpec(
        (Feature("salt", "salt", 0, 100),), "ean", "line", "facts", "what", "g"
    )
    schema = (
        "line int, ean string, facts array<struct<unit: string, g: int, what: string>>"
    )
    rows = [(2, "a", [("g", 1, "salt")]), (1, "a", [("g", 7, "fat"), ("g", 2, "salt")])]
    export_df = spark.createDataFrame(rows, schema)
    assert_rows_equal(
        export.conflicts(export_df, spec), [("a", "salt", 2, 2, 1.0, 2.0, 2.0)]
    )
    expected_coverage = [("salt", 2, 1, 1, True), ("fat", 1, 1, 1, False)]
    assert_rows_equal(export.name_coverage(export_df, spec), expected_coverage)


@pytest.mark.parametrize("report", [export.conflicts, export.name_coverage])
@pytest.mark.parametrize(
    "rows", [[], EDGE_CASE_RECORDS[:4]], ids=["no_records", "no_entries"]
)
def test_reports_are_empty_when_no_valid_code_has_entries(
    spark, either_join, report, rows
):
    assert_rows_equal(report(create_export_df(spark, rows), SPEC), [])
