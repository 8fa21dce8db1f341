"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROW_LIMIT = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df``
    (which then joins by shuffle).  The check reads at most ``max_rows + 1``
    rows, so it costs little even on a large frame."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
