"""Joining small lookup tables (such as the species/organism map)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup table shipped whole to every task.
BROADCAST_ROWS = 100_000


def sized_broadcast(table: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``table`` with a broadcast hint, only after checking it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows.  A larger table is
    returned unhinted and joins by shuffle (or by AQE's own runtime choice).
    """
    if table.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(table)
    return table
