"""Format identifiers and numeric literals as Spark SQL.

Long expressions are built as SQL strings, because building hundreds of terms one `Column` call
at a time takes longer than evaluating them on a small table.
"""

from collections.abc import Iterable


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def double(value: float) -> str:
    """Format a finite number as a full-precision SQL double literal."""
    return f"({float(value)!r}D)"


def double_array(values: Iterable[float]) -> str:
    return f"CAST(array({', '.join(map(double, values))}) AS ARRAY<DOUBLE>)"


def int_array(values: Iterable[int]) -> str:
    return (
        f"CAST(array({', '.join(str(int(value)) for value in values)}) AS ARRAY<INT>)"
    )


def double_fields(names: Iterable[str]) -> str:
    """Return a DDL schema fragment that declares each name as a double column."""
    return ", ".join(f"{quoted(name)} double" for name in names)
