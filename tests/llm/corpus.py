"""Small synthetic corpora for the tests."""

import random
import re
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators.small import create_local_dataframe

Document = tuple[int | None, str | None]

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "words",
    "size",
    "part",
    "block",
    "spans",
    "weight",
    "suffix",
    "a.b",
)


def words_in(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: object, n_words: int, vocabulary: int = 5_000) -> str:
    rng = random.Random(str(seed))
    digits_to_letters = str.maketrans("0123456789", "aeioubdkmt")
    return " ".join(
        f"w{rng.randrange(vocabulary)}".translate(digits_to_letters)
        for _ in range(n_words)
    )


def edited(text: str, seed: int, n_edits: int, n_choices: int = 3) -> str:
    """Return the text with random word substitutions, insertions and deletions."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randrange(2)] = [f"e{rng.randrange(n_choices)}"][
            : rng.randrange(3)
        ]
    return " ".join(words)


def make_edge_case_documents() -> list[Document]:
    """Return documents with nulls, blanks, unusual whitespace, long text and duplicate rows/ids."""
    duplicate_text = generate_text("twice", 40)
    long_text = generate_text("long", 30_000)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c"),
        (9004, "one"),
        (9005, "ONE"),
        (9006, " one\ttwo\n"),
        (9007, "one two"),
        (9008, "Één\u00a0twee \u2003 \x1c 漢字 😀 \x00 it's"),
        (9009, "één\u00a0twee \u2003 \x1c 漢字 😀 \x00 it's"),
        (9010, long_text),
        (9011, long_text[50_000:] + " and more"),
        (9012, "echo " * 400),
        (9013, duplicate_text),
        (9013, duplicate_text),
        (9013, generate_text("same id", 40)),
        (None, duplicate_text),
        (None, generate_text("no id", 40)),
        (None, None),
        (-(2**62), generate_text("lowest", 30)),
        (2**62, "\n" + generate_text("lowest", 30).replace(" ", " \n")),
    ]


def create_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a multi-partition DataFrame with each of `CONFLICTING_COLUMNS` set to its own name."""
    extra_columns = (F.lit(name).alias(name) for name in CONFLICTING_COLUMNS)
    return (
        create_local_dataframe(spark, rows, schema)
        .select("*", *extra_columns)
        .repartition(3)
    )


def documents(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    return create_dataframe(spark, rows, "doc_id long, text string")


def has_passthrough_columns(rows: Iterable) -> bool:
    return all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)


def brute_force_connected_components(
    ids: Sequence[int | None], has_edge: Callable[[int, int], bool]
) -> list[tuple[int | None, int]]:
    """Return each row's smallest reachable id and its degree, checking all pairs of row indices."""
    nodes = range(len(ids))
    adjacency = [{b for b in nodes if a != b and has_edge(a, b)} for a in nodes]
    results = []
    for start in nodes:
        visited = frontier = {start}
        while (
            frontier := set().union(*(adjacency[node] for node in frontier)) - visited
        ):
            visited = visited | frontier
        min_id = min(
            (ids[node] for node in visited if ids[node] is not None), default=None
        )
        results.append((min_id, len(adjacency[start])))
    return results
