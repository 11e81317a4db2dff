"""Column expressions for vector arithmetic on features and model parameters."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from larder.functions.sql_text import double, quoted

MISSING_FEATURE_MESSAGE = "a feature is null or NaN"


def as_vector(columns: Sequence[str]) -> Column:
    return F.expr(f"CAST(array({', '.join(map(quoted, columns))}) AS ARRAY<DOUBLE>)")


def z_score(
    column: str, mean: float, std: float, allow_missing: bool = False
) -> Column:
    """Return `(x - mean) / std` (0 if `std` is 0). Null or NaN fails, or yields null if allowed."""
    value = quoted(column)
    formula = f"({value} - {double(mean)}) / {double(std)}" if std else "0D"
    is_missing = f"isnull({value}) OR isnan({value})"
    if allow_missing:
        return F.expr(f"if({is_missing}, NULL, {formula})")
    # `coalesce` marks the result as non-nullable, so downstream expressions skip the null check.
    return F.expr(
        f"coalesce(if({is_missing}, raise_error('{MISSING_FEATURE_MESSAGE}'), {formula}), 0D)"
    )


def array_argmin(column: str) -> Column:
    """Return the zero-based index of an array's minimum. Ties go to the lowest index."""
    return F.expr(
        f"int(array_position({quoted(column)}, array_min({quoted(column)}))) - 1"
    )


def dot_product(columns: Sequence[str], weights: Iterable[float]) -> Column:
    terms = (
        f"{quoted(name)} * {double(w)}"
        for name, w in zip(columns, weights, strict=True)
    )
    return F.expr(" + ".join(terms))


def squared_distances(
    columns: Sequence[str], centres: Iterable[Iterable[float]]
) -> Column:
    """Return an array of squared Euclidean distances to each centre, skipping null features."""

    def build_distance_sql(centre: Iterable[float]) -> str:
        diffs = (
            f"({quoted(name)} - {double(x)})"
            for name, x in zip(columns, centre, strict=True)
        )
        return " + ".join(f"coalesce({diff} * {diff}, 0D)" for diff in diffs)

    return F.expr(f"array({', '.join(map(build_distance_sql, centres))})")
