"""Joins against dimensions whose size is checked before broadcasting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest dimension (in rows) shipped whole to every task.  Dimension rows
# here are well under 200 bytes, so this bounds a broadcast to ~100 MB.
MAX_BROADCAST_ROWS = 500_000


def fits_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows."""
    return df.count() <= max_rows


def join_dimension(facts: DataFrame, dim: DataFrame, on: Column, how: str = "left",
                   max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Join ``facts`` to a dimension, broadcasting it only when its checked
    size allows; otherwise a shuffle join (AQE still splits skewed keys and
    may broadcast at run time if the shuffled side turns out small)."""
    side = F.broadcast(dim) if fits_broadcast(dim, max_rows) else dim
    return facts.join(side, on, how)
