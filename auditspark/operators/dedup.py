"""Re-delivered events: keep the first arrival of each event id.

The kept row of an eventID is the one with the smallest ``ingest_seq``; all
null eventIDs form one group. The plan is a grouped ``min`` over a struct led
by ``ingest_seq``: Spark combines each group inside every map task before the
shuffle, so a hot id (or the null group) never sends more than one row per
task across the network, and no sort of the whole table by arrival is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ORDER_COL = "ingest_seq"
KEY_COL = "eventID"


def dedup_events(events: DataFrame, columns: Sequence[str] | None = None, order_col: str = ORDER_COL, key_col: str = KEY_COL,
                 copies: str | None = None) -> DataFrame:
    """One row per eventID: the earliest arrival, with ``columns`` (default all) and, named ``copies``, the number of arrivals."""
    cols = list(columns) if columns is not None else [c for c in events.columns]
    carried = [c for c in cols if c not in (order_col, key_col)]
    first = F.min(F.struct(F.col(order_col), *[F.col(c) for c in carried])).alias("_first")
    counts = [F.count(F.lit(1)).alias(copies)] if copies else []
    out = events.groupBy(key_col).agg(first, *counts)
    return out.select(
        *[
            F.col(key_col) if c == key_col else F.col(f"_first.{c}").alias(c)
            for c in cols
        ],
        *([copies] if copies else []),
    )


def event_copies(events: DataFrame, order_col: str = ORDER_COL, key_col: str = KEY_COL) -> DataFrame:
    """Per eventID: the kept arrival (smallest ``ingest_seq``) and the number of copies."""
    return events.groupBy(key_col).agg(
        F.min(order_col).alias(order_col), F.count(F.lit(1)).alias("copies")
    )
