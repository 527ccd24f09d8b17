"""Incremental alert job: each batch of newly delivered log files is scored on its own accounts.

For every micro-batch the records are flattened, deduplicated inside the
batch, turned into per-(service, account) features, scaled with the saved
scaler and scored with the saved forests; flagged accounts are appended to
the alert table with their batch id. The table takes each batch once, so a batch
that is repeated after a restart leaves it unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditspark.operators.dedup import dedup_events
from auditspark.operators.features import account_features, silver_events
from auditspark.operators.iforest import load_model, score_vectors
from auditspark.operators.scaling import load_scaler
from auditspark.sources import archive as arc
from auditspark.sources.batch_table import BatchTable
from auditspark.streaming.archive_ingest import LOG_BATCH_SCHEMA

ALERT_SCHEMA = "account_id string, service string, anomaly_score double, score double, batch_id long"


BATCH_COLUMNS = ["eventID", "eventTime", "eventName", "eventSource", "sourceIPAddress", "userIdentitytype",
                 "userIdentityaccountId", "errorCode"]


def batch_events(batch: DataFrame) -> DataFrame:
    """Flat events of one batch of delivered files, each eventID once (earliest delivery first)."""
    recs = arc.archive_records(batch)
    flat = recs.select(
        F.struct("delivered_at", "file_key", "record_pos").alias("arrival"),
        *arc.flat_columns(),
    )
    first = dedup_events(flat, ["arrival", *BATCH_COLUMNS], order_col="arrival")
    return first.withColumn("ingest_seq", F.lit(0).cast("long")).drop("arrival")


def run_incremental_alerts(
    spark: SparkSession,
    source_dir: str,
    alert_dir: str,
    checkpoint_dir: str,
    scalers: DataFrame,
    nodes: DataFrame,
    detectors: DataFrame,
    max_files_per_trigger: int | None = None,
) -> None:
    """Score every batch of files now in ``source_dir`` and stop (available-now trigger)."""
    from auditspark.plans.forest import scaled_vectors

    scaler = load_scaler(scalers)
    model = load_model(nodes, detectors)
    table = BatchTable(spark, alert_dir)

    def score_batch(batch: DataFrame, batch_id: int) -> None:
        silver = silver_events(batch_events(batch), dedup=False)
        vectors = scaled_vectors(account_features(silver), scaler)
        scores = score_vectors(spark, vectors, model)
        alerts = scores.where(F.col("flagged")).select(
            "account_id", "service", F.col("decision").alias("anomaly_score"), "score", F.lit(batch_id).cast("long").alias("batch_id")
        )
        table.add(str(batch_id), {"alerts": alerts})

    reader = spark.readStream.schema(LOG_BATCH_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    q = (
        reader.parquet(source_dir)
        .writeStream.foreachBatch(score_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def alerts(spark: SparkSession, alert_dir: str) -> DataFrame:
    """Alerts of all processed batches (one row per batch, service and account)."""
    return BatchTable(spark, alert_dir).read("alerts", ALERT_SCHEMA)
