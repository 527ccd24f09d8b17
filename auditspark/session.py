"""Spark session settings the jobs rely on."""

from __future__ import annotations

import os
import re
import tempfile

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "auditspark") -> SparkSession:
    """A session with UTC time, adaptive execution and the UI off.

    On a cluster the caller's own session is used instead; the jobs read only
    ``spark.checkpoint.dir`` from it (see ``checkpoint_root``).
    """
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", os.environ.get("AUDITSPARK_DRIVER_MEMORY", "8g"))
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep stream progress write below it. Where it is
    unset, a session that runs on one machine gets a temporary folder; on a
    cluster the setting is required, since executors don't share such a folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        return ensure_checkpoint_dir(spark, tempfile.mkdtemp(prefix="auditspark-"))
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's ``spark.checkpoint.dir``; set ``fallback`` only where it is unset."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        spark.conf.set("spark.checkpoint.dir", fallback)
        root = fallback
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")
