import random

import numpy as np
import pytest

from larder.errors import ConfigError
from larder.llm import prefix_index, queries, query_sql, set_families
from larder.llm.components import find_component_roots
from larder.llm.jaccard_join import jaccard_groups
from larder.operators.small import create_local_dataframe
from tests.llm.corpus import (
    documents,
    edited,
    brute_force_connected_components,
    make_edge_case_documents,
    generate_text,
    words_in,
)
from tests.support import assert_matches_sql, assert_rows_equal


def shingles(text, n):
    words = [word.encode().lower() for word in words_in(text)]
    return {tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, 1)) if words}


def make_similar_texts():
    texts = [edited(generate_text("crowd", 120), seed, seed % 5) for seed in range(150)]
    texts += [generate_text("stamped", 100) + f" stamp{n}" for n in range(20)]
    texts += [generate_text("loose", 30) + f" mark{n} sign{n}" for n in range(5)]
    texts += [generate_text("copy", 50)] * 30 + [
        generate_text(seed, 25, vocabulary=2) for seed in range(40)
    ]
    chain_words = generate_text("chain", 300).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 60, 4)]
    # With 3-word shingles, an overlap of 9/10 is exactly at the 0.9 threshold and 8/9 just below.
    return texts + [
        generate_text("edge", 10),
        generate_text("edge", 11),
        generate_text("edge", 12),
    ]


@pytest.mark.parametrize(("n", "percent"), [(3, 90), (5, 80)])
def test_groups_and_degrees_match_brute_force(
    spark, as_if_large, monkeypatch, n, percent
):
    monkeypatch.setattr(set_families, "FAMILY_MEMBERS", 16)
    monkeypatch.setattr(prefix_index, "LIST_ENTRIES", 6)
    texts = make_similar_texts()
    random.Random(0).shuffle(texts)
    rows = [*enumerate(texts), *make_edge_case_documents()]
    ids = [doc_id for doc_id, _ in rows]
    shingle_sets = [shingles(text, n) for _, text in rows]

    def meets_threshold(a, b):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        return overlap and 100 * overlap >= percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        )

    groups = brute_force_connected_components(ids, meets_threshold)
    expected = [
        (doc_id, len(shingle_set), *group)
        for doc_id, shingle_set, group in zip(ids, shingle_sets, groups)
    ]
    assert_rows_equal(
        jaccard_groups(documents(spark, rows), n, percent).drop("kept", "key"), expected
    )


def test_probe_postings_returns_exactly_the_pairs_within_size_bounds():
    rng = np.random.default_rng(0)
    list_ids, sizes, max_sizes = rng.integers(0, 9, 3000), *rng.integers(
        50, 70, (2, 3000)
    )
    actual = [
        pair
        for a, b in prefix_index.probe_postings(list_ids, sizes, max_sizes)
        for pair in zip(a, b)
    ]
    in_bounds = (sizes <= np.minimum(sizes, max_sizes)[:, None]) & (
        sizes[:, None] <= max_sizes
    )
    assert sorted(actual) == list(
        zip(*np.nonzero(in_bounds & (list_ids[:, None] == list_ids)))
    )


def test_connected_components_handle_long_chains_in_any_order(spark):
    chain = random.Random(1).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 600)),
        (700, 700),
    ]
    roots = find_component_roots(
        create_local_dataframe(spark, edges, "node long, other long")
    )
    star_roots = [(node, 500) for node in [*range(501, 600), 999]]
    assert_rows_equal(roots, [(node, 0) for node in range(1, 200)] + star_roots)


def test_rejects_zero_threshold(spark):
    with pytest.raises(ConfigError):
        jaccard_groups(documents(spark, []), percent=0)


def test_query_matches_reference_sql(spark, sample_dir):
    result = queries.near_duplicate_documents(spark, sample_dir)
    assert_matches_sql(result, query_sql.NEAR_DUPLICATE_DOCUMENTS_SQL, sample_dir)
