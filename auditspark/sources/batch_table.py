"""Tables that take each batch of rows once, however often it is written.

A batch goes to a new folder first. Then one row in the table's list of commits
names that folder, and only listed folders are read. A batch that is listed
already is left out, so a job that was stopped can repeat its last batch; what a
stopped job left unlisted is never read. Nothing is deleted or overwritten.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

COMMIT = "batch string, folder string"


class BatchTable:
    """One or more named tables below ``path``, written batch by batch by one job at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def commits(self) -> dict[str, str]:
        """The folder of every batch, by the batch's name."""
        try:
            rows = self.spark.read.schema(COMMIT).parquet(f"{self.path}/commits").collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return {}
        return dict(map(tuple, rows))

    def add(self, batch: str, tables: Mapping[str, DataFrame], partition_by: Mapping[str, Sequence[str]] | None = None) -> bool:
        """Write a batch's rows of each table, unless the batch is there; tells whether it was new."""
        if batch in self.commits():
            return False
        folder = f"batch-{uuid4().hex}"
        for name, rows in tables.items():
            rows.write.partitionBy(*(partition_by or {}).get(name, ())).parquet(f"{self.path}/{name}/{folder}")
        self.spark.createDataFrame([(batch, folder)], COMMIT).coalesce(1).write.mode("append").parquet(f"{self.path}/commits")
        return True

    def read(self, name: str, schema: str) -> DataFrame:
        """All rows of one table."""
        folders = [f"{self.path}/{name}/{folder}" for folder in self.commits().values()]
        if not folders:
            return self.spark.createDataFrame([], schema)
        # Partition columns are named below each batch's folder.
        found = [self.spark.read.schema(schema).option("basePath", folder).parquet(folder) for folder in folders]
        out = found[0]
        for rows in found[1:]:
            out = out.unionByName(rows)
        return out
