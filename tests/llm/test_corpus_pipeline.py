from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from larder.llm import bpe, queries
from larder.operators.small import create_local_dataframe
from larder.sources.scratch import store
from tests.llm.corpus import (
    create_dataframe,
    has_passthrough_columns,
    make_edge_case_documents,
    generate_text,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Extra input columns whose names collide with the operators' output columns.
RESULT_COLUMNS = ("position", "n_removed", "kept")


def corpus(spark, rows):
    full_rows = [
        (i, text, None, ("a", "b", None)[n % 3], None)
        for n, (i, text) in enumerate(rows)
    ]
    return store(
        create_dataframe(spark, full_rows, SCHEMA).withColumns(
            {n: F.lit(n) for n in RESULT_COLUMNS}
        )
    )


@pytest.fixture
def folder(spark, tmp_path):
    create_local_dataframe(spark, [], "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    return str(tmp_path)


def test_pipeline_applies_every_stage(spark, folder):
    passage = generate_text("passage", 60)
    clean_rows = [(n, generate_text(n, 120)) for n in range(1, 23)]
    rows = [
        (0, f"{passage} {generate_text(0, 120)}"),
        *clean_rows,
        (23, f"{generate_text(23, 120)}\n{passage}"),
        *[
            (30, generate_text(1, 120)),
            (31, generate_text(2, 120) + " edited"),
            (32, passage),
        ],
        *[(33, "too short"), (34, None), (35, generate_text(35, 120).upper())],
    ]
    corpus(spark, rows).write.parquet(f"{folder}/documents.parquet")
    tokenised = corpus_pipeline.run(spark, folder)
    actual = (
        bpe.decode(tokenised, queries.load_tokenizer_model())
        .orderBy("doc_id")
        .collect()
    )

    texts = [(row.doc_id, row.decoded.decode()) for row in actual]
    assert texts == [
        *rows[:23],
        (23, generate_text(23, 120) + "\n"),
    ] and has_passthrough_columns(actual)
    assert all(
        (r.n_chars, r.n_tokens) == (len(r.decoded), len(r.token_ids)) for r in actual
    )


@pytest.mark.parametrize(
    ("stage", "dropped"),
    [
        ("quality_rules", [*range(9001, 9010), 9012, None]),
        ("jaccard_join", [9005, 9007, 9013, None, 2**62]),
        ("substring_dedup", [None, 2**62]),
    ],
)
def test_cleaning_stage_handles_edge_cases(spark, folder, stage, dropped):
    docs = corpus(spark, make_edge_case_documents())
    result = dict(corpus_pipeline.STAGES)[stage](spark, docs, folder)
    rows = result.collect()
    assert result.dtypes == docs.dtypes and has_passthrough_columns(rows)
    assert all(row[name] == name for row in rows for name in RESULT_COLUMNS)
    assert Counter([row.doc_id for row in rows] + dropped) == Counter(
        i for i, _ in make_edge_case_documents()
    )


def test_mixing_and_tokenising_handle_edge_cases(spark, folder):
    docs = corpus(spark, make_edge_case_documents())
    mixed = corpus_pipeline.mix_to_weights(spark, docs, folder)
    rows = corpus_pipeline.tokenise(spark, mixed, folder).collect()
    assert mixed.dtypes == docs.dtypes and len(rows) == len(make_edge_case_documents())
    assert all(row.position == "position" for row in rows) and has_passthrough_columns(
        rows
    )


def test_pipeline_handles_empty_corpus(spark, folder):
    corpus(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []
