import math
from collections import Counter

from larder.llm import queries
from larder.llm.lm_scoring import score_documents
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    generate_text,
    words_in,
)
from tests.support import assert_rows_equal, connect_duckdb


def count_ngrams(texts, order):
    """Count n-grams up to `order`, keyed by word tuple. The empty tuple holds the total word count."""
    counts = Counter()
    for words in map(words_in, texts):
        for end in range(1, len(words) + 1):
            counts.update(
                tuple(words[end - n : end]) for n in range(min(order, end) + 1)
            )
    return counts


def brute_force_scores(rows, order=3, reference=None):
    corpus_counts = count_ngrams(reference or [text for _, text in rows], order)
    for doc_id, text in rows:
        words, doc_counts = words_in(text), count_ngrams(
            [] if reference else [text], order
        )
        score, n_backoffs, n_unseen = 0.0, 0, 0
        for end in range(1, len(words) + 1):
            ngram = tuple(words[max(0, end - order) : end])
            while ngram and corpus_counts[ngram] == doc_counts[ngram]:
                ngram, n_backoffs = ngram[1:], n_backoffs + 1
            count, context_count = (
                corpus_counts[key] - doc_counts[key] for key in (ngram, ngram[:-1])
            )
            score += math.log10(
                count / context_count if ngram else 1 / (context_count + 1)
            )
            n_unseen += not ngram
        score += n_backoffs * math.log10(0.4)
        perplexity = 10 ** (-score / len(words)) if words else None
        yield doc_id, len(words), n_unseen, n_backoffs, score, perplexity


def test_leave_one_out_scores_match_brute_force(spark, as_if_large):
    rows = [
        (n, generate_text(n, n % 70, vocabulary=5 + n)) for n in range(300)
    ] + make_edge_case_documents()
    assert_rows_equal(
        score_documents(documents(spark, rows), order=4),
        brute_force_scores(rows, order=4),
    )


def test_reference_corpus_scores_match_stupid_backoff_formula(spark):
    reference_df = documents(spark, [(0, "a b c"), (1, "a b d"), (2, "x b c")]).select(
        "text"
    )
    scores_df = score_documents(
        documents(spark, [(7, "a b c"), (8, "x b d new")]), reference_df
    )
    seen_score = 2 / 9 * 2 / 2 * 1 / 2
    backoff_score = 1 / 9 * 1 / 1 * (0.4 * 1 / 3) * (0.4**3 / 10)
    expected = [(7, math.log10(seen_score)), (8, math.log10(backoff_score))]
    assert_rows_equal(scores_df.select("doc_id", "log10_score"), expected)


def test_empty_input_returns_no_rows_and_null_text_scores_zero(spark):
    assert score_documents(documents(spark, []), order=1).collect() == []
    scores_df = score_documents(documents(spark, [(1, None)]), order=1)
    assert_rows_equal(scores_df, [(1, 0, 0, 0, 0.0, None)])


def test_language_model_scores_query_matches_brute_force(spark, sample_dir):
    rows = (
        connect_duckdb(sample_dir).sql("SELECT doc_id, text FROM documents").fetchall()
    )
    assert_rows_equal(
        queries.language_model_scores(spark, sample_dir), brute_force_scores(rows)
    )
