"""Raw log archive: delivered files whose body is ``{"Records": [...]}``.

Each body is parsed once with an explicit nested schema (``from_json``). The
parser itself stops after the first value, so a body is read as the first entry
of an array that ends with the body's length: text after the body breaks that
array. A body that is not valid JSON, or has no array-valued ``Records`` field,
yields a null record array: the file gives no records and is quarantined so it
can be fetched again. Only bodies with entries that aren't objects are parsed
again, entry by entry, so that an odd entry costs no other.

Values are kept as the record's text: no trimming, case change or time parsing
happens here. The parser would rewrite fractions (``1.50`` as ``1.5``), so in
bodies that hold some, numbers are read as marked strings and unmarked again.
Request parameters are read as ``map<string,string>``: string values as they
are, nested objects and numbers as their compact JSON text in original key order.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Explicit schema of one archived record (fields the jobs use).
RECORD_SCHEMA = (
    "struct<"
    "eventVersion:string,"
    "userIdentity:struct<type:string,principalId:string,arn:string,accountId:string,"
    "accessKeyId:string,userName:string,invokedBy:string>,"
    "eventTime:string,eventSource:string,eventName:string,awsRegion:string,"
    "sourceIPAddress:string,userAgent:string,errorCode:string,errorMessage:string,"
    "requestParameters:map<string,string>,"
    "requestID:string,eventID:string,readOnly:string,eventType:string,"
    "managementEvent:string,recipientAccountId:string"
    ">"
)

# The body as the first of two entries; the second one holds the body's length.
BATCH_SCHEMA = "array<struct<Records:array<%s>,_length:string>>"
STRICT = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Two characters that Unicode reserves for such use inside a program.
MARK = "\ufdd0\ufdd1"
FRACTION = r"[:,\[]\s*-?[0-9]+[.eE]"
# From the end of the number before: all that isn't a number, strings whole, then a number that is no key.
NUMBER = (
    r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?![0-9.eE+-]|\s*:)"
)

# Flat event columns produced from a record, in output order, with the
# record field each comes from.
FLAT_FIELDS = (
    ("eventID", "eventID"),
    ("eventTime", "eventTime"),
    ("eventName", "eventName"),
    ("eventSource", "eventSource"),
    ("sourceIPAddress", "sourceIPAddress"),
    ("userAgent", "userAgent"),
    ("awsRegion", "awsRegion"),
    ("eventType", "eventType"),
    ("errorCode", "errorCode"),
    ("errorMessage", "errorMessage"),
    ("userIdentitytype", "userIdentity.type"),
    ("userIdentityaccountId", "userIdentity.accountId"),
    ("userIdentityprincipalId", "userIdentity.principalId"),
    ("userIdentityarn", "userIdentity.arn"),
    ("userIdentityaccessKeyId", "userIdentity.accessKeyId"),
    ("userIdentityuserName", "userIdentity.userName"),
)

FLAT_COLUMNS = ("file_key", *[d for d, _ in FLAT_FIELDS], "requestParametersinstanceType")


def as_written(value: Column | str) -> Column:
    """A parsed text value with the numbers in it as the body has them."""
    v = F.col(value) if isinstance(value, str) else value
    return F.when(v.contains(MARK), F.regexp_replace(v, f'"?{MARK}([0-9.eE+-]+)"?', "$1")).otherwise(v)


def records_array(body: Column | str = "body") -> Column:
    """The body's Records as an array of record structs; null when the body is unreadable.

    Entries that aren't objects are left out.
    """
    b = F.col(body) if isinstance(body, str) else body
    length = F.length(b).cast("string")
    marked = F.when(b.rlike(FRACTION), F.regexp_replace(b, NUMBER, f'$1"{MARK}$2"')).otherwise(b)
    framed = F.concat(F.lit("["), marked, F.lit(',{"_length":"'), length, F.lit('"}]'))

    def read(record: str, use: Callable[[Column], Column]) -> Column:
        parsed = F.array(F.from_json(framed, BATCH_SCHEMA % record, STRICT))

        def checked(entries: Column) -> Column:
            whole = (F.size(entries) == 2) & (F.try_element_at(entries, F.lit(2))["_length"] == length)
            return F.when(whole, use(F.try_element_at(entries, F.lit(1))["Records"]))

        return F.transform(parsed, checked)[0]

    def objects(texts: Column) -> Column:
        return F.transform(F.filter(texts, lambda t: t.startswith("{")), lambda t: F.from_json(t, RECORD_SCHEMA, STRICT))

    return F.coalesce(read(RECORD_SCHEMA, lambda records: F.filter(records, lambda r: r.isNotNull())), read("string", objects))


def with_records(batches: DataFrame) -> DataFrame:
    """Add ``records`` (null for a quarantined file) to delivered-file rows."""
    return batches.withColumn("records", records_array("body"))


def quarantined(parsed: DataFrame) -> DataFrame:
    """Quarantine rows of parsed batches (``with_records`` output)."""
    return parsed.where(F.col("records").isNull()).select(
        "file_key", "delivered_at", F.length("body").cast("bigint").alias("body_chars")
    )


def quarantined_files(batches: DataFrame) -> DataFrame:
    """Delivered files whose body cannot be read as a record batch.

    An empty Records array is a readable (empty) batch and is not listed.
    """
    return quarantined(with_records(batches))


def archive_records(batches: DataFrame) -> DataFrame:
    """One row per record of every readable file: file_key, delivered_at, record_pos, rec.

    Every delivered row counts, so a file delivered twice gives its records twice.
    Bodies are parsed inside the explode: as a column, Spark would parse them again to
    filter out unreadable files, which give no rows anyway.
    """
    return batches.select("file_key", "delivered_at", F.posexplode(records_array("body")).alias("record_pos", "rec"))


def flat_columns() -> list[Column]:
    """The flat event columns of a parsed record ``rec``."""
    return [
        *[as_written(f"rec.{src}").alias(dst) for dst, src in FLAT_FIELDS],
        as_written(F.col("rec.requestParameters").getItem("instanceType")).alias("requestParametersinstanceType"),
    ]


def flatten_records(records: DataFrame) -> DataFrame:
    """Flat event columns from parsed records (``archive_records`` output)."""
    return records.select("file_key", *flat_columns())


def archive_to_events(batches: DataFrame) -> DataFrame:
    """Unwrap and flatten every record of the archive into the flat event columns."""
    return flatten_records(archive_records(batches))


def request_parameter_pairs(batches: DataFrame) -> DataFrame:
    """One (key, value) row per top-level request parameter of every archived record."""
    recs = archive_records(batches)
    return recs.select(
        "file_key",
        as_written("rec.eventID").alias("eventID"),
        F.explode(F.col("rec.requestParameters")).alias("param_key", "param_value"),
    ).withColumn("param_value", as_written("param_value"))


def refetch_report(batches: DataFrame) -> DataFrame:
    """Per UTC day of delivery, the quarantined files with the accounts and regions their keys name.

    Keys read ``logs/<account>/trail/<region>/...``; missing or empty parts are left out.
    Lists are distinct and ascending.
    """
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros("delivered_at") / 86_400_000_000).cast("int"))
    parts = F.split("file_key", "/")

    def part(k: int) -> Column:
        return F.nullif(F.try_element_at(parts, F.lit(k)), F.lit(""))

    damaged = quarantined_files(batches).select(day.alias("delivery_day"), "file_key").distinct()
    return damaged.groupBy("delivery_day").agg(
        F.count("file_key").alias("files"),
        F.array_sort(F.collect_set(part(2))).alias("accounts"),
        F.array_sort(F.collect_set(part(4))).alias("regions"),
        F.array_sort(F.collect_list("file_key")).alias("file_keys"),
    )
