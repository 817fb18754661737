"""Size-checked broadcast.

A side is broadcast only after counting that it holds at most ``max_rows``
rows; beyond that it is left to a shuffle join, which AQE may still turn into
a broadcast or split for skew from runtime statistics. The count reads at most
``max_rows + 1`` rows of a small dimension or config table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Row bound under which a dimension or config table is broadcast to every task.
DEFAULT_MAX_BROADCAST_ROWS = 200_000


def is_small(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """``F.broadcast(df)`` when it has at most ``max_rows`` rows, else ``df``."""
    return F.broadcast(df) if is_small(df, max_rows) else df
