"""Order-dependent operations on groups too large for a single task.

A plain window sends each group to one task. These operators range-partition the rows into roughly
equal ranges regardless of group boundaries and process each range independently. The few groups
that span a range boundary are then corrected using a table with about one row per range.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.sources.scratch import pin

RANGE_ID = "_slice"


def assign_range_ids(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add `RANGE_ID` in sort order, pinning the result so all readers see the same boundaries."""
    return pin(
        df.repartitionByRange(*order_by).withColumn(RANGE_ID, F.spark_partition_id())
    )


def take_first_rows(
    df: DataFrame, n: int, order_by: Sequence[Column | str]
) -> DataFrame:
    """Return exactly the first `n` rows, or all if there are fewer, keeping them distributed."""
    partitioned = assign_range_ids(df, order_by)
    remaining = n
    for range_id, n_rows in sorted(partitioned.groupBy(RANGE_ID).count().collect()):
        if n_rows >= remaining:
            row_number = F.row_number().over(
                Window.partitionBy(RANGE_ID).orderBy(*order_by)
            )
            last_range = partitioned.filter(F.col(RANGE_ID) == range_id).withColumn(
                "_place", row_number
            )
            head = last_range.filter(F.col("_place") <= remaining).drop("_place")
            return (
                partitioned.filter(F.col(RANGE_ID) < range_id)
                .union(head)
                .drop(RANGE_ID)
            )
        remaining -= n_rows
    return partitioned.drop(RANGE_ID)


def with_running_totals(
    df: DataFrame,
    key: str,
    order_by: Sequence[Column | str],
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add a per-key running total, including the current row, for each name in `amounts`.

    The ordering must have no ties within a key, and keys and amounts must be non-null.
    """
    partitioned = assign_range_ids(df, [key, *order_by])

    preceding_window = Window.partitionBy(key).orderBy(RANGE_ID)
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    subtotals = partitioned.groupBy(RANGE_ID, key).agg(
        *(F.sum(a).alias(name) for name, a in amounts.items())
    )
    prefix_sums = (
        F.sum(name).over(preceding_window).alias(f"_before_{name}") for name in amounts
    )
    # Only a range's first key can appear in earlier ranges, so at most one row per range remains.
    offsets = subtotals.select(RANGE_ID, key, *prefix_sums).dropna()

    running_window = Window.partitionBy(RANGE_ID, key).orderBy(*order_by)
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    totals = (
        (
            F.sum(amount).over(running_window) + F.coalesce(f"_before_{name}", F.lit(0))
        ).alias(name)
        for name, amount in amounts.items()
    )
    return partitioned.join(F.broadcast(offsets), [RANGE_ID, key], "left").select(
        *df.columns, *totals
    )


def collapse_consecutive_values(
    df: DataFrame, key: str, time: str, tie_break: str, value: str
) -> DataFrame:
    """Collapse each run of consecutive equal values within a key into one row (gaps and islands).

    Returns the key, a 1-based `period_no`, the value, `n_rows`, `valid_from` and `valid_to`, which
    is the next run's start or null. All four input columns must be non-null.
    """
    partitioned = assign_range_ids(
        df.select(key, time, tie_break, value), [key, time, tie_break]
    )

    row_window = Window.partitionBy(RANGE_ID, key).orderBy(time, tie_break)
    is_run_start = ~F.col(value).eqNullSafe(F.lag(value).over(row_window))
    run_window = Window.partitionBy(RANGE_ID, key).orderBy("_run")
    runs = (
        partitioned.withColumn("_run", F.count_if(is_run_start).over(row_window))
        .groupBy(RANGE_ID, key, "_run", value)
        .agg(F.count("*").alias("n_rows"), F.min(time).alias("valid_from"))
        .withColumn("valid_to", F.lead("valid_from").over(run_window))
    )

    range_summaries = runs.groupBy(RANGE_ID, key).agg(
        F.max("_run").alias("_runs"),
        F.min_by(value, "_run").alias("_first"),
        F.max_by(value, "_run").alias("_last"),
        F.min("valid_from").alias("_start"),
    )
    range_window = Window.partitionBy(key).orderBy(RANGE_ID)
    continues_run = (
        F.col("_first").eqNullSafe(F.lag("_last").over(range_window)).cast("long")
    )
    # Only a range's first and last keys can span a boundary, so at most two rows per range remain.
    boundary_corrections = range_summaries.select(
        RANGE_ID,
        key,
        (
            F.sum(F.col("_runs") - continues_run).over(range_window) - F.col("_runs")
        ).alias("_offset"),
        F.lead("_start").over(range_window).alias("_next_start"),
    ).filter((F.col("_offset") > 0) | F.col("_next_start").isNotNull())

    period_no = (F.col("_run") + F.coalesce("_offset", F.lit(0))).alias("period_no")
    return (
        runs.join(F.broadcast(boundary_corrections), [RANGE_ID, key], "left")
        .groupBy(key, period_no, value)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.min("valid_from").alias("valid_from"),
            F.max_by(F.coalesce("valid_to", "_next_start"), RANGE_ID).alias("valid_to"),
        )
    )


def top_n_per_group(
    df: DataFrame, group: str, order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top `n` rows per group with a 1-based rank in `place`. Intended for small `n`.

    Spark applies the limit in every task before the shuffle, so large groups do not cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(group).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)
