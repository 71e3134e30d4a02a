"""Broadcasting of dimension tables behind a size check.

A broadcast hint forces a table onto every executor whatever its size, so
the hint is given only after counting the table (up to the bound); above
the bound the join is left to the planner, which shuffles both sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Row bound for hinting a broadcast: station-sized tables are far below it.
MAX_BROADCAST_ROWS = 2_000_000


def row_count_at_most(df: DataFrame, max_rows: int) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows; reads no more than ``max_rows + 1``."""
    return df.limit(max_rows + 1).count() <= max_rows


def checked_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` hinted for broadcast if it has at most ``max_rows`` rows, else ``df`` as is."""
    return F.broadcast(df) if row_count_at_most(df, max_rows) else df
