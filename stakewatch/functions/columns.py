"""Helpers for building columns from SQL expression strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def named_columns(**expressions: str) -> list[Column]:
    """Build aliased columns for ``select`` or ``agg`` from ``name="SQL expression"`` pairs."""
    return [F.expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def filtered_aggregates(condition: str, **aggregates: str) -> dict[str, str]:
    """Add a ``FILTER (WHERE condition)`` clause to each named aggregate expression."""
    return {
        name: f"{sql} FILTER (WHERE {condition})" for name, sql in aggregates.items()
    }
