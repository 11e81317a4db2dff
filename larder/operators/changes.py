"""Change detection between two tables that each have one row per key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.values import count_true

INSERT = "insert"
UPDATE = "update"
DELETE = "delete"


def _join_old_and_new(
    existing: DataFrame, incoming: DataFrame, key: str, how: str
) -> DataFrame:
    """Join on `key`, packing values into `old` and `new` structs (null for a missing side)."""
    values = F.struct(*_value_columns(incoming, key))
    old = existing.select(key, values.alias("old"))
    new = incoming.select(key, values.alias("new"))
    return new.join(old, key, how)


def _value_columns(df: DataFrame, key: str) -> list[str]:
    return [name for name in df.columns if name != key]


def _old_new_column_pairs(df: DataFrame, key: str) -> list[tuple[Column, Column]]:
    return [
        (F.col("old")[name], F.col("new")[name]) for name in _value_columns(df, key)
    ]


def preview_upsert(existing: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Report the effect of an upsert on each key in the batch without applying it.

    `outcome` is inserted, updated or unchanged. For existing rows, `n_changed` counts changed
    values and `n_erased` counts values set to null. Null equals null and NaN equals NaN.
    """
    pairs = _old_new_column_pairs(batch, key)
    key_exists = F.col("old").isNotNull()
    n_changed = count_true(key_exists & ~old.eqNullSafe(new) for old, new in pairs)
    n_erased = count_true(old.isNotNull() & new.isNull() for old, new in pairs)
    outcome = (
        F.when(~key_exists, "inserted")
        .when(n_changed > 0, "updated")
        .otherwise("unchanged")
    )
    return _join_old_and_new(existing, batch, key, "left").select(
        key,
        outcome.alias("outcome"),
        n_changed.alias("n_changed"),
        n_erased.alias("n_erased"),
    )


def compute_changeset(existing: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Return the inserts, updates and deletes from `existing` to `target`, with the new values."""
    change_type = (
        F.when(F.isnull("old"), INSERT)
        .when(F.isnull("new"), DELETE)
        .when(
            count_true(
                ~old.eqNullSafe(new) for old, new in _old_new_column_pairs(target, key)
            )
            > 0,
            UPDATE,
        )
    )
    joined = _join_old_and_new(existing, target, key, "full")
    return joined.select(key, change_type.alias("change_type"), "new.*").dropna(
        subset="change_type"
    )
