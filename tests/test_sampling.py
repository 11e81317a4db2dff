import pytest
from pyspark.sql import functions as F

from larder.operators import sampling
from tests.support import NO_BROADCAST_CONF, session_settings


@pytest.fixture(autouse=True)
def no_table_counts_as_small(spark):
    with session_settings(spark, NO_BROADCAST_CONF):
        yield


def create_codes_df(spark, n_rows, n_partitions=4):
    return spark.range(0, n_rows, 1, n_partitions).select(
        F.format_string("%06d", "id").alias("code")
    )


def kept(df):
    return sorted(int(row["code"]) for row in df.collect())


def test_bernoulli_sample_depends_on_seed_but_not_partitioning(spark):
    def sample_codes(seed, n_partitions):
        return kept(
            sampling.sample_bernoulli(
                create_codes_df(spark, 10_000, n_partitions), 0.1, seed, ["code"]
            )
        )

    assert sample_codes(42, 1) == sample_codes(42, 7) != sample_codes(43, 1)
    assert len(sample_codes(42, 1)) == pytest.approx(1_000, abs=120)


def test_bernoulli_sample_requires_fraction_between_zero_and_one_inclusive(spark):
    sizes = [
        sampling.sample_bernoulli(create_codes_df(spark, 50), f, 1, ["code"]).count()
        for f in (0, 1)
    ]
    assert sizes == [0, 50]
    with pytest.raises(ValueError):
        sampling.sample_bernoulli(create_codes_df(spark, 50), 1.1, 1, ["code"])


@pytest.mark.parametrize(("n_rows", "expected"), [(0, 0), (100, 100), (110, 100)])
def test_capped_sample_has_exact_row_count_near_cap(spark, n_rows, expected):
    assert (
        sampling.sample_capped(create_codes_df(spark, n_rows), 100, 42, "code").count()
        == expected
    )


def test_capped_sample_is_unbiased_and_independent_of_limit_strategy(
    spark, monkeypatch
):
    sample = kept(
        sampling.sample_capped(create_codes_df(spark, 50_000), 2_000, 42, "code")
    )
    standard_error = 50_000 / (12 * 2_000) ** 0.5
    assert len(set(sample)) == 2_000
    assert sum(sample) / 2_000 == pytest.approx(25_000, abs=4 * standard_error)
    monkeypatch.setattr(sampling, "ONE_TASK_LIMIT", 0)
    assert (
        kept(
            sampling.sample_capped(create_codes_df(spark, 50_000, 7), 2_000, 42, "code")
        )
        == sample
    )


@pytest.mark.parametrize("n", [10, 2_000, 19_999, 30_000])
def test_limit_rows_returns_lowest_keys(spark, n):
    assert (
        kept(sampling.limit_rows(create_codes_df(spark, 20_000), n, "code"))
        == list(range(20_000))[:n]
    )


def test_limit_rows_is_exact_when_cutoff_is_underestimated(spark, monkeypatch):
    monkeypatch.setattr(sampling, "_PROBES_WITHIN_LIMIT", 2 * sampling.SMALL_LIMIT)
    assert kept(
        sampling.limit_rows(create_codes_df(spark, 20_000), 5_000, "code")
    ) == list(range(5_000))


def test_large_capped_result_is_evenly_partitioned(spark):
    df = create_codes_df(spark, 100_000)
    cap = 3 * sampling.ROWS_PER_TASK
    limited_df = sampling.limit_rows(df, cap, "code")
    for capped_df in (limited_df, sampling.sample_capped(df, cap, 42, "code")):
        partition_sizes = [
            row["count"]
            for row in capped_df.groupBy(F.spark_partition_id()).count().collect()
        ]
        assert sum(partition_sizes) == cap
        assert partition_sizes == pytest.approx([sampling.ROWS_PER_TASK] * 3, rel=0.05)
