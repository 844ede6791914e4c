"""Helpers for building Spark SQL literals, expressions and filters."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def literal(value) -> str:
    """Render a Python value as a SQL literal. Floats become doubles and datetimes become ``TIMESTAMP_NTZ`` in UTC."""
    if value is None:
        return "NULL"
    if isinstance(value, int):
        return str(value)
    if isinstance(value, float):
        return f"double('{float(value)!r}')"
    if isinstance(value, str):
        # Escape the dollar sign, or Spark's variable substitution would replace ${...} with a config value.
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
            + "'"
        )
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ '{to_naive_utc(value).isoformat(' ')}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, (list, tuple)):
        return f"array({', '.join(map(literal, value))})"
    raise TypeError(f"no SQL literal for {type(value).__name__}")


def to_naive_utc(dt: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive input is assumed to be UTC already."""
    return dt.astimezone(timezone.utc).replace(tzinfo=None) if dt.tzinfo else dt


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expression strings to columns, for use in ``agg``."""
    return [expr(expression) for expression in expressions]


def filter_without_pushdown(df: DataFrame, condition: str) -> DataFrame:
    """Filter on expensive derived columns without triggering predicate pushdown.

    Spark pushes a plain filter below the projection and recomputes the columns for every reference, which can also
    make the generated code too large to compile. A generator is not pushed down, so this filters with ``explode``.
    """
    return df.selectExpr(
        "*", f"explode(if({condition}, array(true), NULL)) AS kept"
    ).drop("kept")


def indicator(condition: str) -> str:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return f"if({condition}, 1, 0)"


def index_range(first: str, last: str) -> str:
    """Return the integers from ``first`` to ``last`` inclusive, or null (not a descending sequence) if empty."""
    return f"CASE WHEN {first} <= {last} THEN sequence({first}, {last}) END"
