"""Ordered patterns in each account's events: attack sequences and periods without logging.

An account's events are ordered by time, then by arrival. No step needs all
events of an account in one task: a sequence must end within a time limit, so
events are cut into stretches of that limit and each stretch is read with the
next one; periods meet the events of the days they cover.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from auditspark.constants import ATTACK_SEQUENCES, LOGGING_OFF, LOGGING_ON
from auditspark.functions.nulls import is_error
from auditspark.functions.timeparse import parse_event_time
from auditspark.operators.dedup import dedup_events

Steps = Sequence[tuple[str, bool | None]]
SPAN_MINUTES = 45


def account_timeline(events: DataFrame) -> DataFrame:
    """First arrivals with an account and a valid time: account_id, ingest_seq, ts, eventName, failed, sourceIPAddress."""
    needed = ["ingest_seq", "eventID", "eventTime", "eventName", "userIdentityaccountId", "errorCode", "sourceIPAddress"]
    return dedup_events(events, needed).select(
        F.col("userIdentityaccountId").alias("account_id"), "ingest_seq", parse_event_time("eventTime").alias("ts"),
        "eventName", is_error("errorCode").alias("failed"), "sourceIPAddress",
    ).where("account_id is not null and ts is not null")


class SequenceSearch:
    """Search one pattern in events that come in order.

    For every number of leading steps it keeps the latest start of a match of
    that length, so a match within the time limit is never overlooked.
    """

    def __init__(self, steps: Steps, span: int):
        self.steps, self.span = steps, span
        self.names = {name for name, _ in steps}
        self.starts: list[int | None] = [None] * len(steps)
        self.firsts: list[int] = []
        self.matched, self.started_at = 0, 0

    def add(self, time: int, name: str, failed: bool, may_start: bool) -> None:
        for k in range(len(self.steps) - 1, -1, -1):
            wanted, fails = self.steps[k]
            if name != wanted or fails not in (None, failed):
                continue
            if k:
                start = self.starts[k - 1]
            elif may_start:
                start = time
                self.firsts.append(time)
            else:
                start = None
            if start is None or time - start > self.span:
                continue
            self.starts[k] = start
            if k + 1 > self.matched:
                # The first match of this length to end; no match of it starts before the limit.
                self.matched, self.started_at = k + 1, self.firsts[bisect_left(self.firsts, time - self.span)]


def match_sequences(
    timeline: DataFrame, patterns: Mapping[str, Sequence[tuple[str, bool | None, int]]] = ATTACK_SEQUENCES, minutes: int = SPAN_MINUTES
) -> DataFrame:
    """Per account and pattern, the most leading steps found in order within ``minutes``, gaps allowed.

    ``started_at`` is the earliest start of such a match. Accounts without a first
    step get no row.
    """
    steps = {pattern: [(name, fails) for name, fails, times in parts for _ in range(times)] for pattern, parts in patterns.items()}
    span = minutes * 60_000_000
    names = sorted({name for parts in steps.values() for name, _ in parts})
    micros = F.unix_micros("ts")
    stretch = F.floor(micros / span).cast("long")
    # A match that starts in one stretch ends in it or in the next.
    read_in = timeline.where(F.col("eventName").isin(names)).select(
        "account_id", F.explode(F.array(stretch, stretch - 1)).alias("stretch"), micros.alias("time"), "ingest_seq", "eventName", "failed"
    )
    order = ["account_id", "stretch", "time", "ingest_seq"]
    shape = pa.schema([("account_id", pa.string()), ("pattern", pa.string()), ("matched", pa.int32()), ("started", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, searches, found = None, {}, []

        def finish() -> None:
            found.extend((now[0], pattern, s.matched, s.started_at) for pattern, s in searches.items() if s.matched)

        for batch in batches:
            for account, part, time, name, failed in zip(*(column.to_pylist() for column in batch.columns)):
                if (account, part) != now:
                    finish()
                    now, searches = (account, part), {pattern: SequenceSearch(parts, span) for pattern, parts in steps.items()}
                for search in searches.values():
                    if name in search.names:
                        search.add(time, name, failed, time // span == part)
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found), shape)], schema=shape)
                found.clear()
        finish()
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found), shape)], schema=shape)

    ordered = read_in.repartition("account_id", "stretch").sortWithinPartitions(*order)
    matches = ordered.select("account_id", "stretch", "time", "eventName", "failed").mapInArrow(
        run, "account_id string, pattern string, matched int, started long"
    )
    # The longest match first, then the earliest.
    best = matches.groupBy("account_id", "pattern").agg(F.max(F.struct("matched", (-F.col("started")).alias("before"))).alias("best"))
    lengths = F.create_map(*(F.lit(x) for pattern, parts in steps.items() for x in (pattern, len(parts))))
    return best.select(
        "account_id", "pattern", F.col("best.matched").alias("matched_steps"),
        (F.col("best.matched") == lengths[F.col("pattern")]).alias("complete"),
        F.timestamp_micros(-F.col("best.before")).alias("started_at"),
    )


def logging_gaps(timeline: DataFrame) -> DataFrame:
    """Periods in which an account had its audit logging switched off, and its calls meanwhile.

    A successful off-switch opens a period unless one is open; the next successful
    on-switch closes it. Failed switches change nothing.
    """
    off = F.col("eventName").isin(*LOGGING_OFF)
    order = Window.partitionBy("account_id").orderBy("ts", "ingest_seq")
    switches = timeline.where(~F.col("failed") & F.col("eventName").isin(*LOGGING_OFF, *LOGGING_ON)).select(
        "account_id", "ts", "ingest_seq", off.alias("off")
    )
    # Only changes count: each one's successor is of the other kind.
    changes = switches.withColumn("was_off", F.coalesce(F.lag("off").over(order), F.lit(False))).where("off != was_off")
    gaps = changes.select(
        "account_id", "off", F.col("ingest_seq").alias("opened_seq"), F.col("ts").alias("started_at"),
        F.lead("ts").over(order).alias("ended_at"), F.lead("ingest_seq").over(order).alias("closed_seq"),
    ).where("off").drop("off")

    last = timeline.agg(F.max("ts").alias("last"))
    day = F.floor(F.unix_micros("ts") / 86_400_000_000)
    started, ended = (F.floor(F.unix_micros(c) / 86_400_000_000) for c in (F.col("started_at"), F.coalesce("ended_at", "last")))
    covered = gaps.crossJoin(F.broadcast(last)).withColumn("day", F.explode(F.sequence(started, ended))).drop("last")
    calls = timeline.select(
        F.col("account_id").alias("_account"), day.alias("_day"), F.struct("ts", "ingest_seq").alias("at"), "failed", "sourceIPAddress"
    )
    opened = F.struct(F.col("started_at").alias("ts"), F.col("opened_seq").alias("ingest_seq"))
    closed = F.struct(F.col("ended_at").alias("ts"), F.col("closed_seq").alias("ingest_seq"))
    inside = (F.col("at") > opened) & (F.col("ended_at").isNull() | (F.col("at") < closed))
    met = covered.join(calls, (F.col("account_id") == F.col("_account")) & (F.col("day") == F.col("_day")) & inside)
    # Sums per source first, so a long period sends one row per source and task.
    counts = met.groupBy("opened_seq", "sourceIPAddress").agg(F.count(F.lit(1)).alias("n"), F.count_if("failed").alias("failures"))
    totals = counts.groupBy("opened_seq").agg(
        F.sum("n").alias("events"), F.sum("failures").alias("failed_events"), F.count("sourceIPAddress").alias("source_ips")
    )
    return gaps.drop("closed_seq").join(totals, "opened_seq", "left").na.fill(0, ["events", "failed_events", "source_ips"]).select(
        "account_id", "opened_seq", "started_at", "ended_at", "events", "failed_events", "source_ips"
    )
