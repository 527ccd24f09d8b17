"""A lasting store of events: each event once, laid out by day and account.

Batches of newly delivered events are merged one after the other. Of each event
id the store keeps the row with the smallest ``ingest_seq``; null ids count as
one id. A merge compares the batch with an index of stored ids (three narrow
columns), not with the events. Rows lie in folders by UTC day and, within a day, by a
hash of the account, so reads of a day or an account skip the other folders.

A batch that brings an earlier row of a stored id replaces the stored one: the
store notes the replaced row, and reads leave it out.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import date

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auditspark.functions.timeparse import parse_event_time
from auditspark.operators.dedup import dedup_events
from auditspark.sources.batch_table import BatchTable
from auditspark.sources.events import EVENT_SCHEMA

ACCOUNT_PARTS = 8
EVENTS = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in EVENT_SCHEMA.fields) + ", event_day date, account_part int"
IDS = "eventID string, ingest_seq long, event_day date, copies long"
REPLACED = "eventID string, ingest_seq long, event_day date"
REPEATS = "event_day date, repeats long"


def utc_day(ts: Column) -> Column:
    days = F.floor(F.unix_micros(ts) / 86_400_000_000).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days)


def account_part(account: Column) -> Column:
    return F.pmod(F.hash(account), F.lit(ACCOUNT_PARTS))


class EventStore:
    """The store in folder ``path``; one job at a time may merge."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = BatchTable(spark, path)

    def merge(self, batch: str, events: DataFrame, summaries: Mapping[str, Callable[[DataFrame], DataFrame]] | None = None) -> bool:
        """Add a batch's events; a batch merged before changes nothing.

        ``summaries`` computes more tables from the events that the batch adds to the
        store; they are saved with it, so they count each event once as well.
        """
        # Wrapped in a struct, null ids are equal, so the join finds the events where the grouping left them.
        wrapped = F.struct("eventID").alias("id")
        others = [name for name in EVENT_SCHEMA.names if name != "eventID"]
        first = dedup_events(events.select(wrapped, *others), key_col="id", copies="copies")
        known = self.table.read("ids", IDS).groupBy(wrapped).agg(
            F.min(F.struct("ingest_seq", "event_day")).alias("stored"), F.sum("copies").alias("earlier")
        )
        met = first.join(known, "id", "left").select(
            "id.eventID", *others, "copies", "stored", "earlier", utc_day(parse_event_time("eventTime")).alias("event_day")
        ).persist(StorageLevel.DISK_ONLY)
        is_new = F.col("stored").isNull()
        replaces = ~is_new & (F.col("ingest_seq") < F.col("stored.ingest_seq"))
        added = met.where(is_new | replaces).select(
            *EVENT_SCHEMA.names, "event_day", account_part(F.col("userIdentityaccountId")).alias("account_part")
        )
        old_day = F.col("stored.event_day")
        # Copies that aren't stored count on the stored row's day, so a replacement moves the earlier ones.
        moves = F.when(is_new, F.array(F.struct(F.col("event_day").alias("day"), (F.col("copies") - 1).alias("n")))).when(
            replaces,
            F.array(
                F.struct(F.col("event_day").alias("day"), (F.col("earlier") + F.col("copies") - 1).alias("n")),
                F.struct(old_day.alias("day"), (1 - F.col("earlier")).alias("n")),
            ),
        ).otherwise(F.array(F.struct(old_day.alias("day"), F.col("copies").alias("n"))))
        repeats = met.select(F.explode(moves).alias("m")).groupBy(F.col("m.day").alias("event_day")).agg(F.sum("m.n").alias("repeats"))
        tables = {
            # Ranges split the rows of a busy account and day over several files.
            "events": added.repartitionByRange("event_day", "account_part", "ingest_seq"),
            "ids": met.select("eventID", "ingest_seq", "event_day", "copies"),
            "replaced": met.where(replaces).select("eventID", "stored.ingest_seq", "stored.event_day"),
            "repeats": repeats,
        }
        tables |= {name: compute(added) for name, compute in (summaries or {}).items()}
        try:
            return self.table.add(batch, tables, {"events": ["event_day", "account_part"]})
        finally:
            met.unpersist()

    def events(self, day: date | None = None, account: str | None = None) -> DataFrame:
        """Stored events, of one UTC day or account if given; only their folders are read."""
        found, replaced = self.table.read("events", EVENTS), self.table.read("replaced", REPLACED)
        if day is not None:
            found, replaced = found.where(F.col("event_day") == F.lit(day)), replaced.where(F.col("event_day") == F.lit(day))
        if account is not None:
            same = F.col("userIdentityaccountId") == account
            found = found.where((F.col("account_part") == account_part(F.lit(account))) & same)
        gone = replaced.select(F.col("eventID").alias("_id"), F.col("ingest_seq").alias("_seq"))
        return found.join(gone, F.col("eventID").eqNullSafe(F.col("_id")) & (F.col("ingest_seq") == F.col("_seq")), "left_anti")

    def content_by_day(self) -> DataFrame:
        """Per UTC day of stored events (null where the time is unreadable): events, accounts, and repeats left out."""
        stored = self.events().groupBy("event_day").agg(
            F.count(F.lit(1)).alias("events"), F.countDistinct("userIdentityaccountId").alias("accounts")
        )
        dropped = self.table.read("repeats", REPEATS).groupBy(F.col("event_day").alias("_day")).agg(F.sum("repeats").alias("dropped_repeats"))
        return stored.join(dropped, F.col("event_day").eqNullSafe(F.col("_day")), "left").select(
            "event_day", "events", "accounts", F.coalesce("dropped_repeats", F.lit(0)).alias("dropped_repeats")
        )
