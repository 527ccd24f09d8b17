"""Parquet tables of an audit-log data set, read by name from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of the data set (``trail_events``, ``log_batches``, ``detectors``...)."""
    return spark.read.parquet(table_path(data_dir, name))


def trail_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat audit events, one row per delivered event."""
    return read_table(spark, data_dir, "trail_events")
