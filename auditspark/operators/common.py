"""Small shared building blocks: shares of a total and size-checked broadcasts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a lookup table may have to be broadcast.
BROADCAST_MAX_ROWS = 1_000_000


def with_share(grouped: DataFrame, count_col: str, share_col: str = "share_pct") -> DataFrame:
    """Add ``count ÷ total × 100`` where the total is the sum over all groups.

    The total comes from the grouped rows themselves (one-row aggregate,
    broadcast), so the raw table is not scanned a second time.
    """
    total = grouped.agg(F.sum(count_col).alias("_total"))
    return grouped.crossJoin(F.broadcast(total)).withColumn(
        share_col, F.col(count_col) / F.col("_total") * F.lit(100.0)
    ).drop("_total")


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast-hint ``df`` only after checking it has at most ``max_rows`` rows.

    Above the bound the table is joined with a regular shuffle join instead.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
