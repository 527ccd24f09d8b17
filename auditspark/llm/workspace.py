"""Intermediate tables of one run, written below the session's shared checkpoint folder."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from auditspark.session import checkpoint_root


def extended(df: DataFrame, fields: str) -> StructType:
    """The schema of ``df`` with more fields, given as DDL."""
    return StructType([*df.schema.fields, *StructType.fromDDL(fields).fields])


class Workspace:
    """A fresh folder for the tables of one run.

    Writing a table cuts lineage in a way that survives lost executors: every
    executor can read the files. ``drop`` removes only tables that this object
    wrote itself.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = f"{checkpoint_root(spark)}/{name}-{uuid4().hex}"
        self._written: set[str] = set()

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as Parquet and return the written table."""
        path = f"{self.root}/{name}"
        df.write.parquet(path)
        self._written.add(name)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Remove tables of this run that are no longer read."""
        jvm = self.spark._jvm
        for name in names:
            if name in self._written:
                path = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
                path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
                self._written.discard(name)
