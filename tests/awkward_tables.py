"""Small synthetic test tables covering the edge cases that the jobs must handle.

A third of the nested records use the placeholder code. The saved model has a zero-variance
feature, two identical centres and one centre far from every product.
"""

from collections.abc import Callable
from datetime import datetime, timedelta
from pathlib import Path
from random import Random
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq

from larder import ProductSpec
from tests.support import INF, NAN

SPEC = ProductSpec()
PLACEHOLDER_CODE = "0" * 13

# Typical feature values for a drink, a sweet, a meat and an oil.
NUTRIENT_PROFILES = [
    (60, 3, 12, 3, 10),
    (480, 24, 60, 6, 40),
    (230, 15, 4, 24, 3),
    (820, 88, 3, 3, 3),
]

EDGE_CASE_CODES = ["", "  ", "\t", "\xa0", " 1", "1", "01", "1 ", "a", "A", "9" * 200]
# Two codes that sort differently by code point than by UTF-16 code unit.
EDGE_CASE_CODES += ["\uffff", "\U0001f600"]
CODES = [f"{4_000_000_000_000 + 7 * n:013d}" for n in range(400)] + EDGE_CASE_CODES
EDGE_CASE_AMOUNTS = [
    None,
    NAN,
    INF,
    -INF,
    -0.0,
    0.0,
    -0.25,
    100.0,
    100.25,
    1000.0,
    1e30,
]
EDGE_CASE_NAMES = [
    None,
    "",
    "Fat",
    "fat ",
    "energy_kcal",
    "energy\N{HYPHEN}kcal",
    "fibre",
]
EDGE_CASE_TEXT_AMOUNTS = [
    None,
    "",
    "1,5",
    " 2.5\t",
    "+3",
    ".5",
    "5.",
    "2.5E-1",
    "nan",
    "-Inf",
    "12 g",
    "\uff15",
]
LABELS = [None, "", "Acme", "acme", "Acme ", "Ünï", "Daily"]

FEATURE_FIELDS = [(column, pa.float64()) for column in SPEC.columns]
RAW_FIELDS = [("code", pa.string()), *FEATURE_FIELDS]
RESULT_FIELDS = [*RAW_FIELDS, ("prediction", pa.int32())]
TIMESTAMP_TYPE = pa.timestamp("us")


def make_entries_field(amount_type: pa.DataType) -> tuple[str, pa.DataType]:
    entry = pa.struct(
        [("name", pa.string()), ("100g", amount_type), ("unit", pa.string())]
    )
    return "nutriments", pa.list_(entry)


FEED_FIELDS = [
    ("update_id", pa.int64()),
    ("code", pa.string()),
    ("modified_at", TIMESTAMP_TYPE),
    ("received_at", TIMESTAMP_TYPE),
    make_entries_field(pa.float64()),
]


def write_table(
    path: Path, fields: list[tuple[str, pa.DataType]], rows: list[tuple]
) -> None:
    schema = pa.schema(fields)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


class EdgeCaseGenerator(Random):
    """Generates random rows with far more edge-case values than real data has."""

    def sometimes(self, probability: float, edge_cases: list[Any], default: Any) -> Any:
        return self.choice(edge_cases) if self.random() < probability else default

    def code(self) -> str | None:
        code = self.sometimes(0.15, [None, *EDGE_CASE_CODES], self.choice(CODES))
        return self.sometimes(1 / 3, [PLACEHOLDER_CODE], code)

    def features(
        self, profile_index: int, odd_share: float = 0.0
    ) -> list[float | None]:
        values = [
            typical + self.randint(-6, 6) / 2
            for typical in NUTRIENT_PROFILES[profile_index]
        ]
        values = self.sometimes(
            0.1, [list(map(float, NUTRIENT_PROFILES[profile_index]))], values
        )
        return [self.sometimes(odd_share, EDGE_CASE_AMOUNTS, value) for value in values]

    def entries(
        self, format_amount: Callable[[Any], Any] = lambda amount: amount
    ) -> list | None:
        amounts = self.features(self.randrange(len(NUTRIENT_PROFILES)), odd_share=0.05)
        pairs = [
            *zip(SPEC.nutrients, amounts),
            ("saturated-fat", amounts[1]),
            ("salt", amounts[3]),
        ]
        pairs += self.sometimes(
            0.15, [[("fat", value)] for value in EDGE_CASE_AMOUNTS], []
        )
        self.shuffle(pairs)
        entries = [
            {
                "name": self.sometimes(0.03, EDGE_CASE_NAMES, name),
                "100g": format_amount(amount),
                "unit": "g",
            }
            for name, amount in pairs
        ]
        return self.sometimes(
            0.1, [None, [], [None], [None, *entries], entries[:1]], entries
        )

    def export_record(self, row_id: int) -> tuple:
        names = [self.choice(LABELS) for _ in range(3)]
        countries = self.choices([None, "fr", "FR", "de", ""], k=self.randrange(4))
        last_modified = self.sometimes(
            0.2, [None], datetime(2024, 1, self.randint(1, 3))
        )
        countries = self.sometimes(0.1, [None], countries)
        return row_id, self.code(), *names, countries, last_modified, self.entries()

    def partner_record(self) -> tuple:
        return self.code(), self.entries(
            lambda x: self.sometimes(0.25, EDGE_CASE_TEXT_AMOUNTS, str(x))
        )

    def edit(self, update_id: int) -> tuple:
        received_at = datetime(2025, 3, 8) + timedelta(
            minutes=30 * self.randrange(3 * 48)
        )
        delay = timedelta(minutes=self.choice([0, 0, 60, 61, 30_000, -500]))
        modified_at = self.sometimes(
            0.2, [None, datetime(2025, 3, 9)], received_at - delay
        )
        return update_id, self.code(), modified_at, received_at, self.entries()

    def stored_product(self, code: str) -> tuple:
        return code, *self.features(
            CODES.index(code) % len(NUTRIENT_PROFILES), odd_share=0.08
        )

    def prediction(self, code: str) -> tuple:
        profile_index = CODES.index(code) % len(NUTRIENT_PROFILES)
        return (
            code,
            *self.features(profile_index),
            self.sometimes(0.05, [0, 2], (2, 0, 5, 3)[profile_index]),
        )

    def event(self) -> tuple:
        timestamp = self.sometimes(0.2, [None], datetime(2024, 1, self.randint(1, 2)))
        event_type = self.choice(
            [None, "click", "Click", "view", "purchase", "signup", "error"]
        )
        user_id = self.choice([None, *range(12)])
        value = self.choice([None, NAN, 1.0, 2.0])
        return self.randrange(5), timestamp, user_id, event_type, value

    def embedding(self) -> list | None:
        centre = self.randrange(3)
        vector = [1.0] + [self.gauss(index % 3 == centre, 1) for index in range(63)]
        invalid = [[*vector[1:], value] for value in (None, NAN, INF, -INF)]
        return self.sometimes(
            0.15, [None, [], vector[1:], [*vector, 0.0], *invalid], vector
        )


def write_edge_case_tables(folder: Path) -> None:
    generator = EdgeCaseGenerator(7)

    def write(
        name: str, fields: list[tuple[str, pa.DataType]], rows: list[tuple]
    ) -> None:
        generator.shuffle(rows)
        write_table(folder / f"{name}.parquet", fields, rows)

    text_fields = [
        (name, pa.string()) for name in ("code", "product_name", "brand", "category")
    ]
    extra_fields = [
        ("countries", pa.list_(pa.string())),
        ("last_modified", TIMESTAMP_TYPE),
    ]
    export_fields = [
        ("row_id", pa.int64()),
        *text_fields,
        *extra_fields,
        make_entries_field(pa.float32()),
    ]
    write(
        "product_dump",
        export_fields,
        [generator.export_record(n << 30) for n in range(-9, 900)],
    )

    partner_rows = [generator.partner_record() for _ in range(300)]
    write(
        "partner_dump",
        [text_fields[0], make_entries_field(pa.string())],
        partner_rows + partner_rows[:20],
    )

    edits = [generator.edit(n << 30) for n in range(500)]
    write("product_updates", FEED_FIELDS, edits + edits[:60] + edits[:10])

    placeholder = (PLACEHOLDER_CODE, *generator.features(0))
    raw_rows = [
        placeholder,
        ("empty", *[None] * 5),
        *map(generator.stored_product, CODES[30:]),
    ]
    result_rows = [
        (*row, generator.choice([None, 0, 1, 1, 4])) for row in raw_rows[::4]
    ]
    result_rows += [generator.prediction(code) for code in CODES[:30] + CODES[31::4]]
    write("product_raw", RAW_FIELDS, raw_rows)
    write("product_clusters", RESULT_FIELDS, result_rows)

    singleton_row = (PLACEHOLDER_CODE, 1000.0, -0.0, 100.0, 0.0, 100.0, 9)
    write(
        "prediction_batch",
        RESULT_FIELDS,
        [singleton_row, *map(generator.prediction, CODES[::3])],
    )

    scaler_fields = [
        ("feature", pa.string()),
        ("mean", pa.float64()),
        ("std", pa.float64()),
    ]
    scaler = zip(SPEC.columns, (400, 32, 20, 9, 14), (290, 33, 24, 9, 0))
    centres = [
        (-1, -1, 0, -1, 0),
        (0, 0, 1, 0, 1),
        (0, 0, 1, 0, 1),
        (1, 1, 0, 0, 0),
        (50,) * 5,
    ]
    write("saved_scaler", scaler_fields, list(scaler))
    centre_rows = [(cluster, *centre) for cluster, centre in enumerate(centres)]
    write("saved_centres", [("cluster_no", pa.int64()), *FEATURE_FIELDS], centre_rows)

    event_fields = [
        ("event_id", pa.int64()),
        ("ts", TIMESTAMP_TYPE),
        ("user_id", pa.int64()),
    ]
    event_fields += [("event_type", pa.string()), ("value", pa.float64())]
    write("events", event_fields, [generator.event() for _ in range(400)])

    vectors = [generator.embedding() for _ in range(150)]
    vector_fields = [("vec_id", pa.int64()), ("embedding", pa.list_(pa.float32()))]
    write("embeddings", vector_fields, list(enumerate(vectors + vectors[:20])))
