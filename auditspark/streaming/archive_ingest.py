"""Ingest newly delivered log files into the flat event table as a stream.

Delivered files (rows of ``file_key``, ``delivered_at``, ``body``) arrive as
Parquet files in a source folder. Two checkpointed queries run over the same
source: one appends flat events, one appends quarantined files. Neither keeps
state: ``ingested_events`` takes each eventID from the earliest delivered file
that holds it, in whatever order files came, and all records without one. Both sinks are Spark's exactly-once file sinks, so a stop and restart
at any point gives the same final table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from auditspark.operators.dedup import dedup_events
from auditspark.sources import archive as arc

LOG_BATCH_SCHEMA = StructType(
    [
        StructField("file_key", StringType(), True),
        StructField("delivered_at", TimestampType(), True),
        StructField("body", StringType(), True),
    ]
)

EVENT_COLUMNS = ("eventID", "file_key", "eventTime", "eventName", "eventSource", "userIdentityaccountId")


def _source(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(LOG_BATCH_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source_dir)


def new_events(files: DataFrame) -> DataFrame:
    """Flat records of a stream of delivered files, with their delivery time and place in the file."""
    return arc.archive_records(files).select(
        "delivered_at", "record_pos", "file_key", *arc.flat_columns()
    )


def run_archive_ingest(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Process every file now in ``source_dir`` (available-now trigger) and stop.

    ``table_dir/events`` receives new flat events, ``table_dir/quarantine`` the
    unreadable files; progress is kept under ``checkpoint_dir``.
    """
    files = _source(spark, source_dir, max_files_per_trigger)
    events = (
        new_events(files)
        .writeStream.format("parquet")
        .option("path", f"{table_dir}/events")
        .option("checkpointLocation", f"{checkpoint_dir}/events")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    quarantine = (
        arc.quarantined_files(files)
        .writeStream.format("parquet")
        .option("path", f"{table_dir}/quarantine")
        .option("checkpointLocation", f"{checkpoint_dir}/quarantine")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    events.awaitTermination()
    quarantine.awaitTermination()


def ingested_events(spark: SparkSession, table_dir: str) -> DataFrame:
    """The flat events written by the stream, each eventID from the earliest delivered file holding it."""
    arrived = spark.read.parquet(f"{table_dir}/events").withColumn("arrival", F.struct("delivered_at", "file_key", "record_pos"))
    first = dedup_events(arrived.where("eventID is not null"), ["arrival", *EVENT_COLUMNS], order_col="arrival")
    return first.select(*EVENT_COLUMNS).unionByName(arrived.where("eventID is null").select(*EVENT_COLUMNS))


def quarantine_table(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.parquet(f"{table_dir}/quarantine")
