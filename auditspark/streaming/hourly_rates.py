"""The share of anomalous events per hour of event time and service, from a stream of labelled events.

Spark keeps one counter per open hour and service. A watermark follows the newest
event time; once it has passed an hour, the hour is closed and its state freed.
Each batch saves the counts that it changed, so hours still open can be read too:
the latest count of an hour stands. A repeated batch is saved once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditspark.functions.service import service_category
from auditspark.functions.timeparse import parse_event_time
from auditspark.sources.batch_table import BatchTable
from auditspark.sources.events import EVENT_SCHEMA

COUNTS = "hour_start timestamp, service string, events long, anomalous_events long, batch long"


def run_hourly_rates(
    spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str, late: str = "7 days", max_files_per_trigger: int | None = None
) -> None:
    """Count every flat-event file now in ``source_dir``, then stop; events may come ``late`` after newer ones."""
    table = BatchTable(spark, table_dir)
    reader = spark.readStream.schema(EVENT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    timed = reader.parquet(source_dir).select(
        parse_event_time("eventTime").alias("ts"), service_category("eventSource", "eventName").alias("service"), "_is_anomaly"
    ).where("ts is not null")
    counts = timed.withWatermark("ts", late).groupBy(F.window("ts", "1 hour").alias("hour"), "service").agg(
        F.count(F.lit(1)).alias("events"), F.count_if(F.coalesce("_is_anomaly", F.lit(False))).alias("anomalous_events")
    )

    def save(changed: DataFrame, number: int) -> None:
        rows = changed.select(F.col("hour.start").alias("hour_start"), "service", "events", "anomalous_events", F.lit(number).cast("long").alias("batch"))
        if not table.add(str(number), {"counts": rows}):
            # The counters must still see a batch that was saved before the job stopped.
            changed.write.format("noop").mode("overwrite").save()

    query = counts.writeStream.outputMode("update").foreachBatch(save).option("checkpointLocation", checkpoint_dir)
    query.trigger(availableNow=True).start().awaitTermination()


def hourly_rates(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per hour and service, open hours included: events, anomalous events and their share in per cent."""
    saved = BatchTable(spark, table_dir).read("counts", COUNTS)
    latest = saved.groupBy("hour_start", "service").agg(F.max(F.struct("batch", "events", "anomalous_events")).alias("c"))
    return latest.select(
        "hour_start", "service", "c.events", "c.anomalous_events", (F.col("c.anomalous_events") / F.col("c.events") * 100).alias("anomaly_pct")
    )
