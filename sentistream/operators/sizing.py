"""Size-checked broadcast joins.

A side is broadcast only when an upper bound on its row count, derived from
cheap counts of its inputs or from a model's fixed width, is under a limit.
Beyond it the join falls back to a shuffle join, where adaptive execution can
still split skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows we are willing to ship to every executor: a 2^21-row table of a few
# numeric columns is tens of MB.
BROADCAST_ROW_LIMIT = 1 << 21


def broadcast_if_bounded(df: DataFrame, row_bound: int, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint a broadcast when ``row_bound`` (a proven upper bound) is small enough."""
    return F.broadcast(df) if row_bound <= limit else df
