"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Reference lists (areas, commodities) are broadcast to every task only
# while they stay below this many rows; above it the join shuffles.
MAX_BROADCAST_ROWS = 200_000


def broadcast_reference(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows of the (small) list, so a
    list that grows past the bound falls back to a shuffled join instead
    of overflowing executor memory.
    """
    rows = df.limit(max_rows + 1).count()
    return F.broadcast(df) if rows <= max_rows else df
