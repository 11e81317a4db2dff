"""Check report queries against hand-computed results on a small synthetic dataset."""

import math

import pyarrow as pa
import pytest

from larder.queries import (
    catalogue,
    export_quality,
    loading,
    product_quality,
    publishing,
)
from tests.awkward_tables import (
    RAW_FIELDS,
    RESULT_FIELDS,
    make_entries_field,
    write_table,
)
from tests.support import NAN, assert_rows_equal

VALID_FEATURE_VALUES = (100.0, 1.0, 2.0, 3.0, 4.0)
OTHER_NUTRIENTS = [
    ("energy-kcal", 100),
    ("carbohydrates", 2),
    ("proteins", 3),
    ("sugars", 4),
]

# row_id, code, product_name, brand, category, entries
EXPORT_ROWS = [
    (1, "a", "", "Acme", "Tea", [*OTHER_NUTRIENTS, ("fat", 1)]),
    (2, "a", "Apple", "Acme", "Jam", [("fat", 5), ("sugar", 1)]),
    (
        3,
        "b",
        "Bun",
        "Acme",
        "Tea",
        [("fat", None), ("sugar", 2), ("protein", 2), ("salt", 1)],
    ),
    (4, "c", None, "Bolt", "Jam", [("fat", 200), *OTHER_NUTRIENTS]),
    (5, " ", None, None, None, [("fat", 1)]),
    (6, "d", None, "", None, []),
    (
        7,
        "e",
        None,
        None,
        "",
        [("carbohydrate", 1), ("saturated-fat", 1), ("Fat ", NAN)],
    ),
]
PARTNER_ROWS = [
    ("a", [("fat", "1,5"), ("fat", "1,5"), ("sugars", " 2 ")]),
    ("b", [("fat", "1,5")]),
]
RAW_ROWS = [
    ("a", *VALID_FEATURE_VALUES),
    ("b", None, NAN, 2.0, 3.0, 4.0),
    ("c", 100.0, 200.0, 2.0, 3.0, 4.0),
    ("d", 100.0, 1.0, 2.0, 3.0, -1.0),
    ("e", *VALID_FEATURE_VALUES),
    ("f", *VALID_FEATURE_VALUES),
]
# Only energy_kcal varies; its sample standard deviation is sqrt(7).
BATCH_ROWS = [
    ("a", 0.0, *VALID_FEATURE_VALUES[1:], 0),
    ("b", 1.0, *VALID_FEATURE_VALUES[1:], 0),
    ("c", 5.0, *VALID_FEATURE_VALUES[1:], 1),
]
PUBLISHED_ROWS = [
    *(
        (code, *VALID_FEATURE_VALUES, cluster_id)
        for code, cluster_id in zip("abcdfg", [0, 1, 1, 2, 3, None])
    ),
    ("e", 99.0, *VALID_FEATURE_VALUES[1:], 2),
]

EXPECTED = {
    loading.bare_export_to_model_input: [("a", 100.0, 5.0, 2.0, 3.0, 4.0)],
    export_quality.stage_row_counts: [
        *[("source", 7), ("keyed", 6), ("measurements", 12)],
        *[("products", 3), ("complete", 2), ("valid", 1)],
    ],
    export_quality.quarantine_dump_records: [
        *[(2, "a", "superseded"), (5, " ", "no_code")],
        *[(6, "d", "no_entries"), (7, "e", "no_wanted_entry")],
    ],
    export_quality.misspelt_nutrient_names: [
        *[("sugar", "sugars", 2, 1), ("protein", "proteins", 1, 1)],
        *[("carbohydrate", "carbohydrates", 1, 1), ("Fat ", "fat", 1, 1)],
    ],
    export_quality.conflicting_measurements: [("a", "fat", 2, 2, 1.0, 5.0, 1.0)],
    export_quality.nutrient_name_coverage: [
        *((name, 2, 2, 2, True) for name, _ in OTHER_NUTRIENTS),
        *[("fat", 4, 3, 2, True), ("sugar", 2, 2, 2, False), ("Fat ", 1, 1, 0, False)],
        *(
            (name, 1, 1, 1, False)
            for name in ("protein", "salt", "carbohydrate", "saturated-fat")
        ),
    ],
    export_quality.unparsed_value_report: [("fat", "1,5", 3, 2)],
    product_quality.feature_quality_profile: [
        ("energy_kcal", 1, 0, 0, 0, 5, 0),
        ("fat", 0, 1, 0, 1, 4, 1),
        ("carbohydrates", 0, 0, 0, 0, 6, 0),
        ("proteins", 0, 0, 0, 0, 6, 0),
        ("sugars", 0, 0, 1, 0, 5, 1),
    ],
    product_quality.validation_losses_by_category: [
        ("Tea", 2, 1, 0, 0.5),
        ("Jam", 1, 0, 1, 0.0),
        (None, 3, 0, 1, 2 / 3),
    ],
    publishing.stale_published_rows: [
        *[("d", 2, "invalid"), ("e", 2, "changed")],
        *[("f", 3, "not_scored"), ("g", None, "gone")],
    ],
    catalogue.cluster_exemplars: [
        (0, 1, "a", "Apple", 0.5 / math.sqrt(7)),
        (0, 2, "b", "Bun", 0.5 / math.sqrt(7)),
        (1, 1, "c", None, 0.0),
    ],
    catalogue.cluster_top_categories: [
        (0, 1, "Tea", 2, 1.0, 1.5),
        (1, 1, "Jam", 1, 1.0, 3.0),
    ],
    catalogue.cluster_mix_by_brand: [
        ("Acme", 0, 1, 0.5),
        ("Acme", 1, 1, 0.5),
        ("Bolt", 1, 1, 1.0),
    ],
}


def to_nested_rows(records):
    return [
        (*row, [{"name": name, "100g": value} for name, value in entries])
        for *row, entries in records
    ]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("by_hand")
    string_fields = [
        (name, pa.string()) for name in ("code", "product_name", "brand", "category")
    ]
    export_fields = [
        ("row_id", pa.int64()),
        *string_fields,
        make_entries_field(pa.float32()),
    ]
    partner_fields = [string_fields[0], make_entries_field(pa.string())]
    write_table(
        data_dir / "product_dump.parquet", export_fields, to_nested_rows(EXPORT_ROWS)
    )
    write_table(
        data_dir / "partner_dump.parquet", partner_fields, to_nested_rows(PARTNER_ROWS)
    )
    write_table(data_dir / "product_raw.parquet", RAW_FIELDS, RAW_ROWS)
    write_table(data_dir / "prediction_batch.parquet", RESULT_FIELDS, BATCH_ROWS)
    write_table(data_dir / "product_clusters.parquet", RESULT_FIELDS, PUBLISHED_ROWS)
    return str(data_dir)


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_query_returns_expected_rows(spark, folder, query):
    assert_rows_equal(query(spark, folder), EXPECTED[query])
