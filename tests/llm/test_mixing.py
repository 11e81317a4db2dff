import random
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from larder.errors import ConfigError
from larder.llm import queries
from larder.llm.mixing import mix_sources, temperature_weights, to_integer_weights
from larder.llm.pfair import pfair_schedule, pfair_slots
from tests.llm.corpus import create_dataframe, has_passthrough_columns
from tests.support import largest_task_share, session_settings

SCHEMA = "doc_id long, source string, tokens long"


def assert_proportional_mix(sequence, weights, block_size=1):
    """Assert that in every prefix, each source is less than one block from its target share."""
    counts = Counter()
    total_weight = sum(weights.values())
    for length, source in enumerate(sequence, start=1):
        counts[source] += 1
        lags = (
            abs(counts[name] * total_weight - length * weight)
            for name, weight in weights.items()
        )
        assert max(lags) < block_size * total_weight


@pytest.mark.parametrize("seed", range(25))
def test_pfair_slots_keep_lag_below_one_block(seed):
    rng = random.Random(seed)
    weights = [rng.choice([1, 2, 7, 30, 211]) for _ in range(rng.randint(1, 12))]
    two_periods = pfair_slots(weights, 0, 2 * sum(weights))
    assert_proportional_mix(
        [source for source, *_ in two_periods], dict(enumerate(weights))
    )


@pytest.mark.parametrize("seed", range(4))
def test_partitioned_schedule_matches_sequential_earliest_deadline_first(spark, seed):
    rng = random.Random(seed)
    weights = [
        rng.randrange(1, 10 ** (7 * seed + rng.randint(1, 4)))
        for _ in range(4 + 8 * seed)
    ]
    total_weight = sum(weights)
    block_counts = [0] * len(weights)
    expected = []
    for slot in range(3_001):
        deadline, source, release = min(
            (
                -(-(block + 1) * total_weight // weight),
                source,
                block * total_weight // weight,
            )
            for source, (weight, block) in enumerate(zip(weights, block_counts))
            if block * total_weight // weight <= slot
        )
        expected.append((source, block_counts[source], release, deadline, slot))
        block_counts[source] += 1
    schedule = pfair_schedule(spark, weights, len(expected), range_slots=7).collect()
    assert sorted(schedule, key=lambda row: row.slot) == expected


def test_integer_weights_preserve_exact_ratios_and_reject_negatives():
    assert to_integer_weights({"a": 0.7, "b": 0.2, None: 0.1, "c": 0}) == {
        "a": 7,
        "b": 2,
        None: 1,
    }
    expected = {"a": 14142135623730951, "b": 10**16, "c": 10**7}
    assert to_integer_weights({"a": 2**0.5, "b": 1, "c": 1e-9}) == expected
    with pytest.raises(ConfigError):
        to_integer_weights({"a": -1})


def test_mix_is_proportional_contiguous_and_repeats_only_after_full_epoch(
    spark, as_if_large
):
    rows = [(n, "hot", 1) for n in range(900)] + [
        (n, "rare", 1) for n in range(900, 950)
    ]
    rows += (
        [(None, None, n) for n in range(30)]
        + [(7, None, None)] * 2
        + [(990, "unweighted", 1)]
    )
    weights = {"hot": 6, "rare": 3, None: 1}
    samples = (
        mix_sources(create_dataframe(spark, rows, SCHEMA), weights, 5)
        .orderBy("position")
        .collect()
    )

    assert [row.position for row in samples] == list(
        range(982)
    ) and has_passthrough_columns(samples)
    assert_proportional_mix([row.source for row in samples], weights, block_size=5)
    assert all(row.release <= row.slot < row.deadline for row in samples)
    for source in weights:
        sampled_rows = [row[:3] for row in samples if row.source == source]
        input_rows = [row for row in rows if row[1] == source]
        assert Counter(sampled_rows[: len(input_rows)]) <= Counter(input_rows)
        assert (
            sampled_rows[len(input_rows) :]
            == sampled_rows[: max(0, len(sampled_rows) - len(input_rows))]
        )


def test_long_mix_samples_low_weight_source_without_drift(spark):
    source_expr = "CASE WHEN id < 20 THEN 'tiny' WHEN id % 3 = 0 THEN 'books' ELSE 'web' END AS source"
    docs_df = spark.range(400_000).selectExpr("id AS doc_id", source_expr)
    mixed_df = mix_sources(docs_df, {"web": 0.66664, "books": 0.33335, "tiny": 1e-5})
    samples = (
        mixed_df.select("position", "source").toArrow().sort_by("position").to_pydict()
    )
    assert (
        samples["position"] == list(range(400_000))
        and samples["source"].count("tiny") == 4
    )
    assert_proportional_mix(
        samples["source"], {"web": 66_664, "books": 33_335, "tiny": 1}, block_size=4
    )


def test_high_cardinality_mix_samples_every_source(spark):
    docs_df = spark.range(48_000).selectExpr(
        "id AS doc_id", "string(id % 12000) AS source"
    )
    mixed_df = mix_sources(docs_df, temperature_weights(docs_df))
    assert sorted(row.doc_id for row in mixed_df.select("doc_id").collect()) == list(
        range(48_000)
    )


def test_mix_avoids_skew_and_is_independent_of_partitioning(spark, as_if_large):
    docs_df = create_dataframe(spark, [(n, "hot", 1) for n in range(2000)], SCHEMA)
    expected = mix_sources(docs_df, {"hot": 1}).select("doc_id", "position").collect()
    with session_settings(spark, {"spark.sql.shuffle.partitions": 9}):
        mixed_df = mix_sources(docs_df.repartition(5), {"hot": 1}).select(
            "doc_id", "position"
        )
        assert (
            sorted(expected) == sorted(mixed_df.collect())
            and largest_task_share(mixed_df) < 0.3
        )


def test_weights_can_apply_to_token_counts(spark):
    rows = [(n, "long", 40 + n % 20) for n in range(100)]
    rows += [(n, "short", n % 5) for n in range(400)]
    docs_df = create_dataframe(spark, rows, SCHEMA)
    mixed_df = mix_sources(
        docs_df, {"long": 1, "short": 1}, 100, length=6000, size=F.col("tokens")
    )
    samples = mixed_df.orderBy("position").collect()
    token_counts = Counter()
    assert all(a.position < b.position for a, b in pairwise(samples))
    for row in samples:
        token_counts[row.source] += max(row.tokens, 1)
        assert abs(token_counts["long"] - token_counts["short"]) <= 100 + 60
    assert 6000 <= token_counts.total() < 6000 + 65


def test_empty_input_returns_no_rows(spark):
    docs_df = create_dataframe(spark, [], SCHEMA)
    assert mix_sources(docs_df, temperature_weights(docs_df)).collect() == []


def test_temperature_weights_upsample_small_sources_up_to_max_epochs(spark):
    sizes = {"large": 900, "small": 100, None: 1}
    docs_df = create_dataframe(
        spark, [(0, name, 1) for name, n in sizes.items() for _ in range(n)], SCHEMA
    )
    weights = temperature_weights(docs_df, max_epochs=3)
    assert weights[None] == pytest.approx(3 / 1001) and sum(
        weights.values()
    ) == pytest.approx(1)
    assert weights["large"] / weights["small"] == pytest.approx(3)


def test_source_mix_query_preserves_row_count(spark, sample_dir):
    n_rows = spark.read.parquet(f"{sample_dir}/documents.parquet").count()
    samples = queries.source_mix(spark, sample_dir).collect()
    assert sorted(row.position for row in samples) == list(range(n_rows))
