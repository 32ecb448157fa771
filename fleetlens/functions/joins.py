"""Joins to dimension tables whose size is checked before broadcasting.

Base dimension tables (cluster prices, declared nodes) are counted and
broadcast only under the bound. Small sides derived inside a job (validity
intervals, outage spans) get no hint at all: adaptive execution measures
them after their shuffle and turns the join into a broadcast join when they
are below its threshold, so they are never computed twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A dimension side is broadcast only when it has at most this many rows; one
# row per cluster or model stays far below it. Beyond it the join is planned
# as a shuffle join, which adaptive execution may still turn into a broadcast
# once the real size is known.
BROADCAST_MAX_ROWS = 200_000


def sized_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` when ``df`` holds at most ``max_rows`` rows, else ``df``."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df
