"""Each account's whole activity per service, kept up to date as events arrive.

Every batch of the stream is merged into an event store, which leaves out events
that came before. What the batch adds is saved with it as counters, hour counts and
sketches of distinct values; all of them can be merged, so the history of an
account is the sum of its batches and never needs the events again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditspark.constants import SERVICES
from auditspark.functions.actions import is_root
from auditspark.functions.service import service_category
from auditspark.functions.timeparse import parse_event_time, utc_hour
from auditspark.operators.event_store import EventStore
from auditspark.sources.events import EVENT_SCHEMA

# 2 ** 12 registers: a standard error of 1.6 %, and exact for small sets.
SKETCH = 12
ACTIVITY = "service string, account_id string, hour int, events long, roots long, ips binary, actions binary"


def activity(events: DataFrame) -> DataFrame:
    """Counts and sketches per service, account and UTC hour of day (null where the time is unreadable)."""
    rows = events.where("userIdentityaccountId is not null").select(
        service_category("eventSource", "eventName").alias("service"), F.col("userIdentityaccountId").alias("account_id"),
        utc_hour(parse_event_time("eventTime")).alias("hour"), is_root("userIdentitytype").alias("root"), "sourceIPAddress", "eventName",
    )
    return rows.where(F.col("service").isin(*SERVICES)).groupBy("service", "account_id", "hour").agg(
        F.count(F.lit(1)).alias("events"), F.count_if("root").alias("roots"),
        F.hll_sketch_agg("sourceIPAddress", SKETCH).alias("ips"), F.hll_sketch_agg("eventName", SKETCH).alias("actions"),
    )


def run_account_history(spark: SparkSession, source_dir: str, store_dir: str, checkpoint_dir: str, max_files_per_trigger: int | None = None) -> None:
    """Merge every flat-event file now in ``source_dir`` into the store and its history, then stop.

    A store belongs to one checkpoint, since batches are told apart by their numbers.
    """
    store = EventStore(spark, store_dir)

    def merge(batch: DataFrame, number: int) -> None:
        store.merge(f"stream-{number}", batch, {"activity": activity})

    reader = spark.readStream.schema(EVENT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    query = reader.parquet(source_dir).writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_dir)
    query.trigger(availableNow=True).start().awaitTermination()


def account_history(spark: SparkSession, store_dir: str) -> DataFrame:
    """Per service and account: events, Root calls, counts for hours 0 to 23, and about how many distinct IPs and actions."""
    saved = EventStore(spark, store_dir).table.read("activity", ACTIVITY)
    hours = [F.coalesce(F.sum(F.when(F.col("hour") == h, F.col("events"))), F.lit(0)) for h in range(24)]
    return saved.groupBy("service", "account_id").agg(
        F.sum("events").alias("total_events"), F.sum("roots").alias("root_activity"), F.array(*hours).alias("hour_counts"),
        F.hll_sketch_estimate(F.hll_union_agg("ips")).alias("unique_ips"),
        F.hll_sketch_estimate(F.hll_union_agg("actions")).alias("unique_actions"),
    )
