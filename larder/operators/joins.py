"""Skew-aware joins between a fact table and a lookup table with one row per key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.operators.small import fits_broadcast
from larder.sources.scratch import store

# Number of most frequent keys to salt. Any other key accounts for under 1/HOT_KEYS of the rows.
HOT_KEYS = 256
HOT_KEY_SAMPLE_FRACTION = 0.01
MAX_SALTS = 2_000


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    spread_by: str,
    how: str = "left",
    merge_tasks: bool = True,
) -> DataFrame:
    """Left- or inner-join `facts` to `lookup`, avoiding skew from hot keys.

    `lookup` is broadcast if it is within the session's broadcast threshold. Otherwise, rows with
    hot or null join keys are salted with a hash of the `spread_by` column, and only the `lookup`
    rows for those keys are replicated.

    AQE coalesces shuffle partitions by compressed size, which packs many narrow rows into each
    task. `merge_tasks=False` preserves the session's initial shuffle partition count.
    """
    if how not in ("left", "inner"):
        raise ValueError(f"a lookup is a left or inner join, not {how!r}")
    if fits_broadcast(lookup):
        return facts.join(F.broadcast(lookup), key, how)

    key_counts = (
        facts.select(key)
        .sample(HOT_KEY_SAMPLE_FRACTION, seed=0)
        .dropna()
        .groupBy(key)
        .count()
    )
    hot_keys = (
        key_counts.filter(F.col("count") > 1)
        .orderBy(F.desc("count"))
        .limit(HOT_KEYS)
        .collect()
    )
    is_hot = F.col(key).isin([row[key] for row in hot_keys]) | F.isnull(key)
    conf = facts.sparkSession.conf
    n_partitions = int(conf.get("spark.sql.shuffle.partitions"))
    n_salts = min(MAX_SALTS, 4 * n_partitions)

    salt = F.when(is_hot, F.pmod(F.hash(spread_by), F.lit(n_salts))).otherwise(0)
    salt_values = F.sequence(F.lit(0), F.when(is_hot, n_salts - 1).otherwise(0))
    replicated = lookup.withColumn("_salt", F.explode(salt_values))
    salted = facts.withColumn("_salt", salt)
    if not merge_tasks:
        initial_partitions = conf.get(
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
        )
        # Without hot or null keys the salt is constant, so Spark joins on the key alone.
        partition_columns = (
            [key, "_salt"]
            if hot_keys or facts.select(key).schema[0].nullable
            else [key]
        )
        salted = salted.repartition(
            int(initial_partitions or n_partitions), *partition_columns
        )
    return salted.join(replicated, [key, "_salt"], how).drop("_salt")


def materialize_for_size_estimate(df: DataFrame) -> DataFrame:
    """Materialize an aggregate unless its estimated size is already small enough to broadcast.

    Spark estimates an aggregate to be as large as its input, which would prevent a broadcast.
    """
    return df if fits_broadcast(df) else store(df)
