"""Event counts per hour of event time and source host, from a stream of flat events.

The stream parses the event time and appends one narrow row per delivered event
to an exactly-once file sink; it keeps no state. No watermark drops late rows,
so an event that arrives days late still counts in its own hour. The per-hour
counts are an aggregate over that sink, which counts the first arrival of each
event id, in whatever file or batch its copies came, and every row without one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditspark.functions.service import source_host
from auditspark.functions.timeparse import parse_event_time, utc_hour_start
from auditspark.operators.dedup import dedup_events
from auditspark.sources.events import EVENT_SCHEMA


def counted_rows(events: DataFrame) -> DataFrame:
    """Timed rows (event id, arrival, hour_start, host, account) of a stream of flat events."""
    ts = parse_event_time("eventTime")
    return events.select(
        "eventID",
        utc_hour_start(ts).alias("hour_start"),
        source_host("eventSource").alias("host"),
        F.col("userIdentityaccountId").alias("account_id"),
        "ingest_seq",
    )


def run_hourly_counts(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str, max_files_per_trigger: int | None = None) -> None:
    """Process every flat-event file now in ``source_dir`` and stop (available-now trigger)."""
    reader = spark.readStream.schema(EVENT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    q = (
        counted_rows(reader.parquet(source_dir))
        .writeStream.format("parquet")
        .option("path", f"{table_dir}/counted")
        .option("checkpointLocation", f"{checkpoint_dir}/counted")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def hourly_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per (hour_start, host): counted events and distinct non-null accounts."""
    arrived = spark.read.parquet(f"{table_dir}/counted")
    rows = dedup_events(arrived.where("eventID is not null")).unionByName(arrived.where("eventID is null"))
    return rows.where("hour_start is not null").groupBy("hour_start", "host").agg(
        F.count(F.lit(1)).alias("events"), F.countDistinct("account_id").alias("accounts")
    )
