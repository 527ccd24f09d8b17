"""Flat audit-event schema and the CSV reader of exported event files."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from auditspark.functions.nulls import normalize_null_tokens

EVENT_TEXT_COLUMNS = (
    "eventID", "eventTime", "sourceIPAddress", "userAgent", "eventName",
    "eventSource", "awsRegion", "eventVersion", "userIdentitytype", "eventType",
    "userIdentityaccountId", "userIdentityprincipalId", "userIdentityarn",
    "userIdentityaccessKeyId", "userIdentityuserName", "errorCode",
    "errorMessage", "requestParametersinstanceType",
)

# Flat events: the export's text columns, the two labels of training data and
# the arrival order.
EVENT_SCHEMA = StructType(
    [StructField(c, StringType(), True) for c in EVENT_TEXT_COLUMNS]
    + [
        StructField("_is_anomaly", BooleanType(), True),
        StructField("_account_type", StringType(), True),
        StructField("ingest_seq", LongType(), True),
    ]
)


# Columns of an exported event file. Production exports lack the labels.
EXPORT_COLUMNS = (*EVENT_TEXT_COLUMNS, "_is_anomaly", "_account_type", "_anomaly_type")
CSV_FORMAT = {
    "header": True, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}


def _header(spark: SparkSession, file: str) -> tuple[str, ...]:
    """The column names of one file; only its first line is read."""
    return tuple(spark.read.options(**CSV_FORMAT, lineSep="\n").csv(file).columns)


def read_events_csv(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Load event exports: CSV files, or folders of them, with a header line each.

    Columns are matched by name, file by file, so files may order them differently
    and lack some, whose values are then null; other columns are ignored. Values stay
    text as written, line breaks included; only missing-value tokens become nulls.
    """
    listed = spark.read.format("binaryFile").load(path).select("path").toLocalIterator()
    files = [row.path for row in listed]
    by_header: dict[tuple[str, ...], list[str]] = {}
    with ThreadPoolExecutor(16) as pool:
        for file, header in zip(files, pool.map(lambda file: _header(spark, file), files)):
            by_header.setdefault(header, []).append(file)
    parts = [spark.createDataFrame([], ", ".join(f"`{c}` string" for c in EXPORT_COLUMNS))]
    for header, same in by_header.items():
        # A file from another system may end its lines with a carriage return as well.
        line_end = "\r\n" if header[-1].endswith("\r") else "\n"
        schema = StructType([StructField(name.rstrip("\r"), StringType()) for name in header])
        rows = spark.read.schema(schema).options(**CSV_FORMAT, multiLine=True, lineSep=line_end).csv(same)
        parts.append(rows.select(*(F.col(c) if c in rows.columns else F.lit(None).cast("string").alias(c) for c in EXPORT_COLUMNS)))
    events = normalize_null_tokens(reduce(DataFrame.unionByName, parts))
    return events.withColumn("_is_anomaly", F.lower("_is_anomaly").try_cast("boolean"))


def write_events_csv(events: DataFrame, path: str) -> None:
    """Export events to a new folder of CSV files with a header line each; nulls become empty fields."""
    events.write.options(**CSV_FORMAT, quoteAll=True, nullValue="", emptyValue="").csv(path)
