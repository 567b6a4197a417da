"""Joins against dimensions whose size is checked before they are broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A station dimension holds one row per station of one listing (tens of
# thousands of rows); anything up to this many rows is broadcast.
MAX_BROADCAST_ROWS = 1_000_000


def fits_broadcast(dim: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """True when the dimension has at most ``max_rows`` rows (counted, never assumed)."""
    return dim.limit(max_rows + 1).count() <= max_rows


def join_dimension(facts: DataFrame, dim: DataFrame, on, how: str = "inner",
                   max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Join facts to a dimension, broadcasting it only when its row count is within bounds.

    Past the bound the join falls back to a shuffled join, which stays correct
    for any size; adaptive execution then handles skewed keys.
    """
    if fits_broadcast(dim, max_rows):
        return facts.join(F.broadcast(dim), on, how)
    return facts.join(dim, on, how)
