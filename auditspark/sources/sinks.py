"""Where jobs write their tables.

Job outputs go below an output root: the session setting
``spark.auditspark.output.dir`` when present, else ``<spark.checkpoint.dir>/
auditspark-output``. Each run writes into a fresh ``run-<stamp>-<id>`` folder, so
a job never deletes or overwrites a table that another run wrote.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from auditspark.session import checkpoint_root

OUTPUT_DIR_CONF = "spark.auditspark.output.dir"


def output_root(spark: SparkSession) -> str:
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if root:
        return root.rstrip("/")
    return f"{checkpoint_root(spark)}/auditspark-output"


def new_run_dir(spark: SparkSession, job: str, root: str | None = None) -> str:
    """A folder for one run of ``job`` that no other run uses."""
    base = (root or output_root(spark)).rstrip("/")
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{base}/{job}/run-{stamp}-{uuid.uuid4().hex[:8]}"


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` as Parquet to a new path (fails if it exists)."""
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def write_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as CSV with a header; an empty result still gets its header."""
    df.write.mode("errorifexists").option("header", True).option("escape", '"').csv(path)
    return path


def write_and_read(spark: SparkSession, df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialise ``df`` at ``path`` and return the written table (lineage cut)."""
    write_parquet(df, path, partition_by)
    return spark.read.parquet(path)
