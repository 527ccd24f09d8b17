"""Event-level jobs: cleaning, parsing, service assignment and capped scans.

Each job is a function ``(spark, data_dir) -> DataFrame`` that reads the
tables of ``data_dir`` and returns its result lazily (jobs whose purpose is a
written table write it first and return what they wrote).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from auditspark.constants import EVENT_CLASSES, VPC_KEYWORDS_SIX
from auditspark.functions.actions import contains_any_word, is_root
from auditspark.functions.nulls import is_error, normalize_null_tokens
from auditspark.functions.service import service_category, service_prefix
from auditspark.functions.timeparse import day_period, is_night, is_weekend, parse_event_time, utc_hour, utc_weekday
from auditspark.operators.dedup import dedup_events, event_copies
from auditspark.operators.features import SILVER_COLUMNS, silver_events
from auditspark.plans import sql_text as q
from auditspark.sources.events import EVENT_SCHEMA
from auditspark.sources.sinks import new_run_dir, write_and_read
from auditspark.sources.tables import trail_events

EVENT_COLUMNS = [f.name for f in EVENT_SCHEMA.fields]


def null_token_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every text column with missing-value tokens turned into nulls."""
    ev = trail_events(spark, data_dir)
    text = [c for c in EVENT_COLUMNS if c not in ("_is_anomaly", "ingest_seq")]
    return normalize_null_tokens(ev).select(*text, "_is_anomaly", "ingest_seq")


NULL_TOKEN_NORMALIZE_SQL = (
    "SELECT "
    + ", ".join(
        f"CASE WHEN {c} IN {q.NA_LIST} THEN NULL ELSE {c} END AS {c}"
        for c in EVENT_COLUMNS
        if c not in ("_is_anomaly", "ingest_seq")
    )
    + ", _is_anomaly, ingest_seq FROM trail_events"
)


def event_time_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed event time with UTC hour, weekday, weekend and night flags."""
    ev = trail_events(spark, data_dir).select("ingest_seq", parse_event_time("eventTime").alias("event_ts"))
    return ev.select(
        "ingest_seq",
        "event_ts",
        utc_hour("event_ts").alias("hour"),
        utc_weekday("event_ts").alias("weekday"),
    ).select(
        "*",
        is_weekend("weekday").alias("is_weekend"),
        is_night("hour").alias("is_night"),
    )


EVENT_TIME_PARSE_SQL = f"""
WITH t AS (SELECT ingest_seq, {q.ts()} AS tsz FROM trail_events),
f AS (SELECT ingest_seq, tsz, {q.hour('tsz')} AS hour, {q.weekday('tsz')} AS weekday FROM t)
SELECT ingest_seq, {q.utc('tsz')} AS event_ts, hour, weekday,
       coalesce(weekday >= 5, false) AS is_weekend,
       coalesce(hour >= 22 OR hour <= 6, false) AS is_night
FROM f
"""


def service_category_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Service of each event (iam, s3, vpc, ec2_other, cloudtrail, other)."""
    ev = trail_events(spark, data_dir)
    return ev.select("ingest_seq", service_category("eventSource", "eventName").alias("service"))


SERVICE_CATEGORY_SQL = f"SELECT ingest_seq, {q.service()} AS service FROM trail_events"


def service_category_six_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The evaluation variant whose network test knows six name keywords."""
    ev = trail_events(spark, data_dir)
    return ev.select(
        "ingest_seq", service_category("eventSource", "eventName", keywords=VPC_KEYWORDS_SIX).alias("service")
    )


SERVICE_CATEGORY_SIX_KEYWORDS_SQL = (
    f"SELECT ingest_seq, {q.service(keywords=VPC_KEYWORDS_SIX)} AS service FROM trail_events"
)


def service_category_ec2_as_vpc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Service assignment that also treats the ec2 host's network calls as vpc."""
    ev = trail_events(spark, data_dir)
    return ev.select("ingest_seq", service_category("eventSource", "eventName", ec2_as_vpc=True).alias("service"))


SERVICE_CATEGORY_EC2_AS_VPC_SQL = f"SELECT ingest_seq, {q.service(ec2_as_vpc=True)} AS service FROM trail_events"


def event_class_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eleven action-class flags of every event."""
    ev = trail_events(spark, data_dir)
    return ev.select("ingest_seq", *[contains_any_word("eventName", w).alias(k) for k, w in EVENT_CLASSES.items()])


EVENT_CLASS_FLAGS_SQL = (
    "SELECT ingest_seq, "
    + ", ".join(f"{q.contains_any('eventName', w)} AS {k}" for k, w in EVENT_CLASSES.items())
    + " FROM trail_events"
)


def sensitive_action_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event: its service and whether its action is on that service's sensitive list."""
    from auditspark.functions.actions import is_sensitive_action

    ev = trail_events(spark, data_dir).select(
        "ingest_seq", "eventName", service_category("eventSource", "eventName").alias("service")
    )
    return ev.select("ingest_seq", "service", "eventName", is_sensitive_action("service", "eventName").alias("is_sensitive"))


def event_profile_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Service prefix, office-hours period, Root and error flags per event."""
    ev = trail_events(spark, data_dir)
    return ev.select(
        "ingest_seq",
        service_prefix("eventSource").alias("service_prefix"),
        day_period(utc_hour(parse_event_time("eventTime"))).alias("day_period"),
        is_root("userIdentitytype").alias("is_root"),
        is_error("errorCode").alias("is_error"),
    )


EVENT_PROFILE_FIELDS_SQL = f"""
SELECT ingest_seq, split_part(eventSource, '.', 1) AS service_prefix,
  CASE WHEN {q.hour(q.ts())} BETWEEN 8 AND 18 THEN 'day'
       WHEN {q.ts()} IS NOT NULL THEN 'night' END AS day_period,
  coalesce(userIdentitytype = 'Root', false) AS is_root,
  {q.is_error()} AS is_error
FROM trail_events
"""


def event_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per eventID: the kept first arrival and the number of copies.

    Also writes the deduplicated events with all their columns.
    """
    ev = trail_events(spark, data_dir)
    write_and_read(spark, dedup_events(ev), new_run_dir(spark, "deduplicated_events"))
    return event_copies(ev)


EVENT_DEDUP_SQL = "SELECT eventID, min(ingest_seq) AS ingest_seq, count(*) AS copies FROM trail_events GROUP BY eventID"


def event_silver_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned events (first arrival, parsed time, null error tokens, service), written by service."""
    silver = silver_events(trail_events(spark, data_dir)).select(*SILVER_COLUMNS)
    return write_and_read(spark, silver, new_run_dir(spark, "silver_events"), partition_by=["service"]).select(*SILVER_COLUMNS)


EVENT_SILVER_BUILD_SQL = f"""
WITH {q.DEDUP_CTE}
SELECT ingest_seq, eventID, {q.utc(q.ts())} AS event_ts, eventName, sourceIPAddress, userIdentitytype,
  userIdentityaccountId, CASE WHEN errorCode IN {q.NA_LIST} THEN NULL ELSE errorCode END AS error_code,
  {q.service()} AS service
FROM dedup
"""


def first_rows_sample(spark: SparkSession, data_dir: str, n: int = 100000) -> DataFrame:
    """The first ``n`` events in arrival order (a capped scan for quick training runs).

    Plans as a top-k (TakeOrderedAndProject): each task keeps its own ``n``
    smallest rows, so no full sort happens.
    """
    ev = trail_events(spark, data_dir)
    cols = ["ingest_seq", "eventID", "eventTime", "eventName", "eventSource", "userIdentityaccountId", "errorCode"]
    return ev.select(*cols).orderBy("ingest_seq").limit(n)


FIRST_ROWS_SAMPLE_SQL = """
SELECT ingest_seq, eventID, eventTime, eventName, eventSource, userIdentityaccountId, errorCode
FROM trail_events ORDER BY ingest_seq LIMIT 100000
"""


def newest_events_pull(spark: SparkSession, data_dir: str, days: int = 30, max_events: int = 10000) -> DataFrame:
    """The newest ``max_events`` events of the last ``days`` days before the latest event time.

    Ranks 1, 2, ... newest first, ties by smaller ingest_seq. The time range is
    a filter; the cap is a top-k, so only ``max_events`` rows per task move.
    """
    ev = trail_events(spark, data_dir).select("ingest_seq", "eventID", parse_event_time("eventTime").alias("event_ts"))
    end = ev.agg(F.max("event_ts").alias("end"))
    ranged = ev.crossJoin(F.broadcast(end)).where(
        F.col("event_ts").between(F.col("end") - F.expr(f"INTERVAL {int(days)} DAYS"), F.col("end"))
    )
    top = ranged.orderBy(F.col("event_ts").desc(), F.col("ingest_seq")).limit(max_events)
    w = Window.orderBy(F.col("event_ts").desc(), F.col("ingest_seq"))
    return top.select("ingest_seq", "eventID", "event_ts", F.row_number().over(w).cast("int").alias("rank"))


NEWEST_EVENTS_PULL_SQL = f"""
WITH t AS (SELECT ingest_seq, eventID, {q.ts()} AS tsz FROM trail_events),
e AS (SELECT max(tsz) AS hi FROM t)
SELECT ingest_seq, eventID, {q.utc('tsz')} AS event_ts,
  CAST(row_number() OVER (ORDER BY tsz DESC, ingest_seq) AS INTEGER) AS rank
FROM t, e WHERE tsz BETWEEN hi - INTERVAL 30 DAY AND hi
ORDER BY tsz DESC, ingest_seq LIMIT 10000
"""


def account_event_drilldown(spark: SparkSession, data_dir: str, account: str = "731904258816", n: int = 100) -> DataFrame:
    """One account's first ``n`` events in arrival order, with its total event count."""
    ev = trail_events(spark, data_dir).where(F.col("userIdentityaccountId") == account)
    total = ev.agg(F.count(F.lit(1)).alias("account_events"))
    first = ev.select(
        "ingest_seq", "eventTime", "eventName", "eventSource", "sourceIPAddress", "errorCode"
    ).orderBy("ingest_seq").limit(n)
    return first.crossJoin(F.broadcast(total))


ACCOUNT_EVENT_DRILLDOWN_SQL = """
WITH a AS (SELECT * FROM trail_events WHERE userIdentityaccountId = '731904258816')
SELECT ingest_seq, eventTime, eventName, eventSource, sourceIPAddress, errorCode,
  (SELECT count(*) FROM a) AS account_events
FROM a ORDER BY ingest_seq LIMIT 100
"""


def account_picker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct account id with its event count."""
    ev = trail_events(spark, data_dir)
    return (
        ev.where(F.col("userIdentityaccountId").isNotNull())
        .groupBy(F.col("userIdentityaccountId").alias("account_id"))
        .agg(F.count(F.lit(1)).alias("events"))
    )


ACCOUNT_PICKER_SQL = """
SELECT userIdentityaccountId AS account_id, count(*) AS events FROM trail_events
WHERE userIdentityaccountId IS NOT NULL GROUP BY 1
"""


def account_type_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (account, account type label) pairs; nulls are kept as values."""
    ev = trail_events(spark, data_dir)
    return ev.select(
        F.col("userIdentityaccountId").alias("account_id"), F.col("_account_type").alias("account_type")
    ).distinct()


ACCOUNT_TYPE_CATALOG_SQL = """
SELECT DISTINCT userIdentityaccountId AS account_id, _account_type AS account_type FROM trail_events
"""


def dataset_split_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all events, the account catalogue and the anomalous events; return the anomalous ones."""
    ev = trail_events(spark, data_dir).select(*EVENT_COLUMNS)
    root = new_run_dir(spark, "dataset_split")
    ev.write.mode("errorifexists").parquet(f"{root}/events")
    ev.select("userIdentityaccountId", "_account_type").distinct().write.mode("errorifexists").parquet(f"{root}/accounts")
    anomalies = write_and_read(spark, ev.where(F.col("_is_anomaly")), f"{root}/anomalies")
    return anomalies.select(*EVENT_COLUMNS)


DATASET_SPLIT_WRITE_SQL = "SELECT * FROM trail_events WHERE _is_anomaly"
