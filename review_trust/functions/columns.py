"""Small helpers for writing projections and aggregates as SQL expressions."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def named(**expressions: str) -> list[Column]:
    """Convert `name="SQL expression"` pairs to aliased columns for `select`, `groupBy` or `agg`."""
    return [F.expr(f"{sql} AS {name}") for name, sql in expressions.items()]


def double(value: float | None) -> str:
    """Return a SQL DOUBLE literal. A bare `0.7` would be parsed as a DECIMAL."""
    return "CAST(NULL AS DOUBLE)" if value is None else f"{float(value)!r}D"


def fingerprint(columns: Sequence[str]) -> str:
    """Compute a SHA-256 digest of the exact values of `columns`.

    Values are length-prefixed, so the encoding is unambiguous and distinguishes null from the
    empty string.
    """
    string_exprs = [f"string({name})" for name in columns]
    parts = ", ".join(
        f"string(coalesce(octet_length({expr}), -1)), {expr}" for expr in string_exprs
    )
    return f"unhex(sha2(concat_ws(':', {parts}), 256))"
