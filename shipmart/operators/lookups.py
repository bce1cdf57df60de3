"""Joins against small lookup tables.

A lookup is broadcast only after its row count has been checked against a
bound; above the bound the join is left to the planner, which then shuffles
both sides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest lookup (in rows) that is shipped whole to every executor.
MAX_BROADCAST_ROWS = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``F.broadcast(df)`` when it holds at most ``max_rows`` rows, else ``df`` unchanged."""
    return F.broadcast(df) if df.count() <= max_rows else df


def lookup_join(df: DataFrame, lookup: DataFrame, condition: Column, how: str = "left",
                max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    return df.join(bounded_broadcast(lookup, max_rows), condition, how)
