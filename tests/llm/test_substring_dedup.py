import math
import random

import numpy as np
import pyarrow as pa
import pytest

from larder.llm import queries, query_sql, substring_dedup
from larder.llm.substring_dedup import remove_repeated_spans
from larder.llm.suffix_automaton import SuffixAutomaton, build_automaton
from larder.llm.words import Words
from tests.llm.corpus import (
    documents,
    edited,
    has_passthrough_columns,
    make_edge_case_documents,
    generate_text,
    words_in,
)
from tests.support import assert_matches_sql, assert_rows_equal


def brute_force_dedup(rows, n):
    docs = [(i, math.inf if i is None else i, words_in(text)) for i, text in rows]
    min_rank_by_ngram = {}
    for _, rank, words in sorted(docs, key=lambda doc: doc[1]):
        for start in range(len(words) - n + 1):
            min_rank_by_ngram.setdefault(tuple(words[start : start + n]), rank)
    for doc_id, rank, words in docs:
        match_starts = (
            s
            for s in range(len(words) - n + 1)
            if min_rank_by_ngram[tuple(words[s : s + n])] < rank
        )
        removed = {pos for start in match_starts for pos in range(start, start + n)}
        span_starts, span_ends = (
            [p for p in sorted(removed) if p + step not in removed] for step in (-1, 1)
        )
        remaining_words = [word for pos, word in enumerate(words) if pos not in removed]
        yield doc_id, remaining_words, [
            (a, b + 1) for a, b in zip(span_starts, span_ends)
        ], len(removed)


@pytest.mark.parametrize("max_broadcast_bytes", [0, 1 << 25])
def test_removed_spans_match_brute_force(
    spark, as_if_large, monkeypatch, max_broadcast_bytes
):
    monkeypatch.setattr(substring_dedup, "SHARD_WORDS", 3_000)
    monkeypatch.setattr(substring_dedup, "STREAM_WORDS", 2_000)
    texts = [
        f"{generate_text(n, n * 3)} {generate_text('common', 60)} {generate_text(-n, 9)}"
        for n in range(60)
    ]
    texts += [edited(generate_text("near", 400), seed, 6) for seed in range(20)]
    texts += [generate_text(seed, 150, vocabulary=2) for seed in range(40)]
    texts += [f"own{n} {generate_text('short', n)} end{n}" for n in (11, 12, 13, 14)]
    random.Random(0).shuffle(texts)
    mixed_whitespace_row = (
        500,
        f" Before\tit.\n\n{generate_text('common', 60)}\nAfter  it.\n",
    )
    rows = [*enumerate(texts), mixed_whitespace_row, *make_edge_case_documents()]

    deduplicated_rows = remove_repeated_spans(
        documents(spark, rows), 13, max_broadcast_bytes
    ).collect()
    actual = [
        (
            row.doc_id,
            words_in(row.text),
            list(map(tuple, row.removed_spans)),
            row.n_removed,
        )
        for row in deduplicated_rows
    ]
    assert_rows_equal(actual, brute_force_dedup(rows, 13))
    assert has_passthrough_columns(deduplicated_rows)
    assert all(
        (row.doc_id, row.text) in rows for row in deduplicated_rows if not row.n_removed
    )
    assert [row.text for row in deduplicated_rows if row.doc_id == 500] == [
        " Before\tit.\n\nAfter  it.\n"
    ]


def test_downstream_filter_does_not_retokenize_long_text_per_word(spark):
    passage = generate_text("passage", 13)
    suffix = generate_text("rest", 200_000)
    docs_df = documents(spark, [(1, passage), (2, f"{passage} {suffix}")])
    deduplicated_df = remove_repeated_spans(docs_df).filter("length(text) > 1000")
    assert_rows_equal(deduplicated_df.select("doc_id", "text"), [(2, suffix)])


@pytest.mark.parametrize("seed", range(20))
def test_matching_statistics_use_only_passages_of_lower_rank(seed):
    passages = [generate_text((seed, n), 30, vocabulary=3) for n in range(6)]
    ranks = [1, 2, 2, 4, 5, 7]
    automaton = SuffixAutomaton(build_automaton(pa.array(passages), np.array(ranks)))
    text = generate_text(seed, 60, vocabulary=4)
    rank = seed % 9
    lower_rank_text = " | ".join(
        [
            "",
            *(p for p, passage_rank in zip(passages, ranks) if passage_rank < rank),
            "",
        ]
    )
    words = text.split()
    expected = [
        sum(
            f" {' '.join(words[start:end])} " in lower_rank_text for start in range(end)
        )
        for end in range(1, len(words) + 1)
    ]
    assert (
        automaton.matching_statistics(Words.split(pa.array([text])), [rank]).tolist()
        == expected
    )


def test_deduplicated_passages_query_matches_reference_sql(spark, sample_dir):
    result_df = queries.deduplicated_passages(spark, sample_dir)
    assert_matches_sql(result_df, query_sql.DEDUPLICATED_PASSAGES_SQL, sample_dir)
