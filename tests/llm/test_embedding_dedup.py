import math

import numpy as np

from larder.llm import queries
from larder.llm.embedding_dedup import count_collisions, embedding_groups
from tests.llm.corpus import create_dataframe, brute_force_connected_components
from tests.support import INF, NAN, assert_rows_equal, connect_duckdb

SCHEMA = "vec_id long, embedding array<double>"


def make_vector_at_cosine(rng, vector, cosine):
    """Return a vector of random magnitude with exactly the given cosine similarity to `vector`."""
    unit = vector / np.linalg.norm(vector)
    orthogonal = rng.normal(size=len(vector))
    orthogonal -= orthogonal @ unit * unit
    direction = cosine * unit + math.sqrt(
        1 - cosine**2
    ) * orthogonal / np.linalg.norm(orthogonal)
    return direction * rng.uniform(0.1, 10)


def brute_force_dedup(ids, vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    is_similar = (unit_vectors @ unit_vectors.T >= 0.95).tolist()
    groups = brute_force_connected_components(ids, lambda a, b: is_similar[a][b])
    return [
        (i, degree, min_id, i == min_id) for i, (min_id, degree) in zip(ids, groups)
    ]


def test_dense_clusters_duplicates_and_chains_match_brute_force(spark, as_if_large):
    rng = np.random.default_rng(0)
    vectors = list(rng.normal(size=(200, 32)))
    vectors += [make_vector_at_cosine(rng, vectors[0], 0.976) for _ in range(200)] + [
        vectors[1]
    ] * 50
    for _ in range(12):
        vectors.append(make_vector_at_cosine(rng, vectors[-1], 0.96))
    ids = rng.permutation(len(vectors)).tolist()
    df = create_dataframe(spark, zip(ids, map(list, vectors)), SCHEMA)
    actual = embedding_groups(df, recall=1 - 1e-6, cell_size=60)
    assert_rows_equal(actual, brute_force_dedup(ids, np.array(vectors)))


def test_meets_target_recall_at_threshold_without_false_positives(spark):
    rng = np.random.default_rng(1)
    originals = rng.normal(size=(2000, 64))
    variants = [
        make_vector_at_cosine(rng, v, 0.950001 if n < 1500 else 0.949999)
        for n, v in enumerate(originals)
    ]
    df = create_dataframe(spark, enumerate(map(list, [*originals, *variants])), SCHEMA)
    dropped = embedding_groups(df, recall=0.98).filter("NOT kept").collect()
    assert all(row.component_id == row.vec_id - 2000 < 1500 for row in dropped)
    assert len(dropped) / 1500 >= 0.97


def test_invalid_vectors_never_match_and_null_or_duplicate_ids_stay_separate(spark):
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, NAN], [1.0, INF]] * 2
    rows = [
        *enumerate(invalid_vectors),
        *[(20, [1e300, 1e300]), (21, [1e-300, 1e-300]), (22, [1.0, 1.0, 0.0])],
        *[(30, [1.0, -1.0]), (30, [1.0, -1.0]), (None, [2.0, -2.0]), (30, [-1.0, 0.0])],
    ]
    expected = [
        *((n, 0, n, True) for n in range(len(invalid_vectors))),
        *[(20, 1, 20, True), (21, 1, 20, False), (22, 0, 22, True)],
        *[
            (30, 2, 30, True),
            (30, 2, 30, True),
            (None, 2, 30, False),
            (30, 0, 30, True),
        ],
    ]
    assert_rows_equal(embedding_groups(create_dataframe(spark, rows, SCHEMA)), expected)


def test_empty_input_returns_no_groups(spark):
    assert embedding_groups(create_dataframe(spark, [], SCHEMA)).collect() == []


def test_counts_collisions_in_query_centred_windows():
    centres, points = np.split(np.random.default_rng(2).normal(size=(400, 6)), [100])
    expected = (np.abs(centres[:, None] - points) <= 0.4).sum(axis=2)
    assert np.array_equal(count_collisions(centres, points, 0.4), expected)


def test_query_matches_brute_force(spark, sample_dir):
    rows = (
        connect_duckdb(sample_dir)
        .sql("SELECT vec_id, embedding FROM embeddings")
        .fetchall()
    )
    ids, vectors = zip(*rows)
    expected = brute_force_dedup(ids, np.array(vectors))
    assert_rows_equal(queries.near_duplicate_embeddings(spark, sample_dir), expected)
