"""Tests for operator resource usage: shared checkpoint storage and task counts."""

import math

import numpy as np
import pytest

from larder.llm import word_blocks
from larder.llm.embedding_dedup import embedding_groups
from larder.llm.frames import stage, staged
from larder.llm.jaccard_join import jaccard_groups
from larder.llm.lm_scoring import score_documents
from larder.llm.word_blocks import WordBlocks
from larder.sources.files import HadoopPath
from larder.sources.scratch import get_checkpoint_dir
from tests.llm.corpus import documents, create_dataframe, generate_text
from tests.support import assert_rows_equal


def list_stored_tables(spark):
    return set(HadoopPath(spark, get_checkpoint_dir(spark)).names())


@pytest.mark.parametrize(
    "operator", [score_documents, jaccard_groups, embedding_groups]
)
def test_operator_cleans_up_all_tables_except_input_and_result(spark, operator):
    rows = [(n, generate_text(n % 3, 30), [1.0, n % 3]) for n in range(6)]
    source_df = stage(
        create_dataframe(
            spark, rows, "doc_id long, text string, embedding array<double>"
        )
    )
    tables_before = list_stored_tables(spark)
    result_df = operator(source_df.withColumn("vec_id", source_df.doc_id))
    tables_after = list_stored_tables(spark)
    assert tables_before < tables_after and len(tables_after - tables_before) == 1
    assert len(result_df.collect()) == len(source_df.collect()) == len(rows)


def test_staged_tables_are_cleaned_up_on_failure(spark):
    @staged
    def stage_then_fail():
        stage(spark.range(3))
        raise RuntimeError("stopped")

    tables_before = list_stored_tables(spark)
    with pytest.raises(RuntimeError, match="stopped"):
        stage_then_fail()
    assert list_stored_tables(spark) == tables_before


def test_partition_count_scales_with_corpus_without_changing_scores(spark, monkeypatch):
    docs_df = documents(
        spark, [(n, generate_text(n, 50, vocabulary=20)) for n in range(40)]
    )
    expected = score_documents(docs_df).collect()
    monkeypatch.setattr(word_blocks, "WORDS_PER_TASK", 300)
    assert_rows_equal(score_documents(docs_df), expected)

    blocks = WordBlocks.of(docs_df.select("doc_id", "text"))
    unigram_counts = blocks.reduce_by_key(
        lambda block: np.unique(block.words.ngram_hashes(1), return_counts=True), np.add
    )
    lengths_df = blocks.map_with(
        [unigram_counts], lambda block, _: {"n": block.words.lengths}, "n long"
    )
    assert lengths_df.rdd.getNumPartitions() == math.ceil(40 * 50 / 300)
