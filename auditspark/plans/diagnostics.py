"""Raw-data diagnostics and the labelled data-set profile.

These jobs read all event rows as delivered (no dedup) unless said otherwise.
Value counts are grouped aggregates whose shares divide by the sum of their
own group counts, so the raw table is scanned once per result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auditspark.constants import DEFAULT_SUSPICIOUS_IPS, PROFILE_SENSITIVE_ACTIONS, RULE_ACTIONS
from auditspark.functions.actions import is_root
from auditspark.functions.nulls import is_error, null_if_token
from auditspark.functions.service import service_category, service_prefix, source_host
from auditspark.functions.timeparse import parse_event_time, utc_hour
from auditspark.operators.common import broadcast_if_small, with_share
from auditspark.plans import sql_text as q
from auditspark.sources.tables import read_table, trail_events


def error_code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value counts of error codes (missing-value tokens mean no error) with shares and accounts."""
    ev = trail_events(spark, data_dir)
    grouped = ev.groupBy(null_if_token("errorCode").alias("error_code")).agg(
        F.count(F.lit(1)).alias("events"), F.countDistinct("userIdentityaccountId").alias("accounts")
    )
    return with_share(grouped, "events").select("error_code", "events", "share_pct", "accounts")


ERROR_CODE_COUNTS_SQL = f"""
WITH g AS (SELECT CASE WHEN errorCode IN {q.NA_LIST} THEN NULL ELSE errorCode END AS error_code,
  count(*) AS events, count(DISTINCT userIdentityaccountId) AS accounts FROM trail_events GROUP BY 1)
SELECT error_code, events, events * 100.0 / sum(events) OVER () AS share_pct, accounts FROM g
"""


def service_event_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and distinct accounts per service category, with each category's share."""
    ev = trail_events(spark, data_dir)
    grouped = ev.groupBy(service_category("eventSource", "eventName").alias("service")).agg(
        F.count(F.lit(1)).alias("events"), F.countDistinct("userIdentityaccountId").alias("accounts")
    )
    return with_share(grouped, "events").select("service", "events", "share_pct", "accounts")


SERVICE_EVENT_SHARES_SQL = f"""
WITH g AS (SELECT {q.service()} AS service, count(*) AS events, count(DISTINCT userIdentityaccountId) AS accounts
  FROM trail_events GROUP BY 1)
SELECT service, events, events * 100.0 / sum(events) OVER () AS share_pct, accounts FROM g
"""


def raw_data_diagnostic(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row overview: rows, distinct ids and accounts, time range, untimed and anomalous rows."""
    ev = trail_events(spark, data_dir).select(
        "eventID", "userIdentityaccountId", "_is_anomaly", parse_event_time("eventTime").alias("ts")
    )
    return ev.agg(
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("eventID").alias("distinct_event_ids"),
        F.countDistinct("userIdentityaccountId").alias("accounts"),
        F.min("ts").alias("first_event"),
        F.max("ts").alias("last_event"),
        F.count_if(F.col("ts").isNull()).alias("untimed_events"),
        F.count_if(F.coalesce(F.col("_is_anomaly"), F.lit(False))).alias("anomalous_events"),
    )


RAW_DATA_DIAGNOSTIC_SQL = f"""
WITH t AS (SELECT *, {q.ts()} AS tsz FROM trail_events)
SELECT count(*) AS events, count(DISTINCT eventID) AS distinct_event_ids,
  count(DISTINCT userIdentityaccountId) AS accounts, {q.utc('min(tsz)')} AS first_event,
  {q.utc('max(tsz)')} AS last_event, count(*) FILTER (WHERE tsz IS NULL) AS untimed_events,
  count(*) FILTER (WHERE _is_anomaly) AS anomalous_events
FROM t
"""


def account_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account-type label: accounts, events, anomalous events and share of all rows."""
    ev = trail_events(spark, data_dir)
    grouped = ev.groupBy(F.col("_account_type").alias("account_type")).agg(
        F.countDistinct("userIdentityaccountId").alias("accounts"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.coalesce(F.col("_is_anomaly"), F.lit(False))).alias("anomalous_events"),
    )
    return with_share(grouped, "events").select("account_type", "accounts", "events", "anomalous_events", "share_pct")


ACCOUNT_TYPE_SUMMARY_SQL = """
WITH g AS (SELECT _account_type AS account_type, count(DISTINCT userIdentityaccountId) AS accounts,
  count(*) AS events, count(*) FILTER (WHERE _is_anomaly) AS anomalous_events FROM trail_events GROUP BY 1)
SELECT account_type, accounts, events, anomalous_events, events * 100.0 / sum(events) OVER () AS share_pct FROM g
"""


def anomaly_peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled anomalous events per UTC hour; the peak hour (ties to the smallest) is marked."""
    ev = trail_events(spark, data_dir).where(F.col("_is_anomaly"))
    hours = (
        ev.select(utc_hour(parse_event_time("eventTime")).alias("hour"))
        .where(F.col("hour").isNotNull())
        .groupBy("hour")
        .agg(F.count(F.lit(1)).alias("anomalies"))
    )
    peak = hours.agg(F.max(F.struct("anomalies", (-F.col("hour")).alias("neg"))).alias("p")).select(
        (-F.col("p.neg")).alias("peak_hour")
    )
    return hours.crossJoin(F.broadcast(peak)).select(
        "hour", "anomalies", (F.col("hour") == F.col("peak_hour")).alias("is_peak")
    )


ANOMALY_PEAK_HOUR_SQL = f"""
WITH h AS (SELECT {q.hour(q.ts())} AS hour, count(*) AS anomalies FROM trail_events
  WHERE _is_anomaly AND {q.ts()} IS NOT NULL GROUP BY 1),
p AS (SELECT hour AS peak FROM h ORDER BY anomalies DESC, hour LIMIT 1)
SELECT hour, anomalies, hour = peak AS is_peak FROM h, p
"""


def label_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent of all rows that are off-hours, sensitive (profile list), errors and anomalies."""
    ev = trail_events(spark, data_dir).select(
        utc_hour(parse_event_time("eventTime")).alias("hour"), "eventName", "errorCode", "_is_anomaly"
    )
    n = F.count(F.lit(1))
    return ev.agg(
        (F.count_if(F.col("hour").isNotNull() & ~F.col("hour").between(8, 18)) * 100.0 / n).alias("off_hours_pct"),
        (F.count_if(F.col("eventName").isin(*PROFILE_SENSITIVE_ACTIONS)) * 100.0 / n).alias("sensitive_pct"),
        (F.count_if(is_error("errorCode")) * 100.0 / n).alias("error_pct"),
        (F.count_if(F.coalesce(F.col("_is_anomaly"), F.lit(False))) * 100.0 / n).alias("anomaly_pct"),
    )


LABEL_SHARES_SQL = f"""
WITH t AS (SELECT *, {q.hour(q.ts())} AS hour FROM trail_events)
SELECT count(*) FILTER (WHERE hour IS NOT NULL AND hour NOT BETWEEN 8 AND 18) * 100.0 / count(*) AS off_hours_pct,
  count(*) FILTER (WHERE eventName IN {q.sql_list(PROFILE_SENSITIVE_ACTIONS)}) * 100.0 / count(*) AS sensitive_pct,
  count(*) FILTER (WHERE {q.is_error()}) * 100.0 / count(*) AS error_pct,
  count(*) FILTER (WHERE _is_anomaly) * 100.0 / count(*) AS anomaly_pct
FROM t
"""

# Estimates at or below this bound are recounted exactly, so small counts are exact.
EXACT_BELOW = 1000
# log2 of the HLL sketch's register count: 2^14 registers, relative standard
# error about 0.8 %, so the 5 % bound holds with a margin of six standard errors.
HLL_LG_K = 14


def approx_unique_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source host: exact events, approximate distinct accounts, IPs and actions.

    One scan builds HLL sketches (``hll_sketch_agg``, 2^14 registers, about
    0.8 % relative error) per host. A sketch is one object per group, merged
    map-side, so a hot host costs no more than a small one and no values are
    shuffled. Hosts whose estimate is small are recounted exactly in a second
    scan that keeps only their rows, and a partial-aggregated distinct count of
    at most ``EXACT_BELOW``-ish values per host; large counts stay approximate.
    """
    ev = trail_events(spark, data_dir).select(
        source_host("eventSource").alias("host"), "userIdentityaccountId", "sourceIPAddress", "eventName"
    )
    measures = {"accounts": "userIdentityaccountId", "ips": "sourceIPAddress", "actions": "eventName"}
    approx = ev.groupBy("host").agg(
        F.count(F.lit(1)).alias("events"),
        *[F.hll_sketch_estimate(F.hll_sketch_agg(c, HLL_LG_K)).alias(m) for m, c in measures.items()],
    )
    small = approx.select(
        F.col("host").alias("small_host"),
        *[(F.col(m) <= EXACT_BELOW).alias(f"small_{m}") for m in measures],
    ).where(F.greatest(*[F.col(f"small_{m}") for m in measures]))
    small = broadcast_if_small(small)
    exact = (
        ev.join(small, ev["host"].eqNullSafe(small["small_host"]))
        .groupBy("host")
        .agg(*[F.countDistinct(F.when(F.col(f"small_{m}"), F.col(c))).alias(f"exact_{m}") for m, c in measures.items()])
    )
    joined = approx.join(exact, approx["host"].eqNullSafe(exact["host"]), "left").drop(exact["host"])
    return joined.select(
        "host",
        "events",
        *[
            F.when(F.col(m) <= EXACT_BELOW, F.col(f"exact_{m}")).otherwise(F.col(m)).cast("bigint").alias(m)
            for m in measures
        ],
    )


def _is_anomalous() -> Column:
    return F.coalesce(F.col("_is_anomaly"), F.lit(False))


def tag_anomaly_types(events: DataFrame, watch_ips: DataFrame | None = None) -> DataFrame:
    """Add ``anomaly_type`` to events by ordered rules; the last rule that holds wins.

    Only anomalous events get a type: temporal (a normal account at night,
    22..6 UTC), geographic (source IP on the watch list), behavioral (a
    sensitive or anomalous action of the event's service), permission (Root
    calling a normal action), error (a compromised account's failed call).
    Others are 'none'. The watch list is a size-checked broadcast join.
    """
    svc = F.lower(F.trim(service_prefix("eventSource")))
    def in_list(kind: str) -> Column:
        cond = F.lit(False)
        for s, kinds in RULE_ACTIONS.items():
            cond = cond | ((svc == s) & F.col("eventName").isin(*kinds[kind]))
        return F.coalesce(cond, F.lit(False))

    if watch_ips is None:
        watch_ips = events.sparkSession.createDataFrame([(ip,) for ip in DEFAULT_SUSPICIOUS_IPS], "ip string")
    listed = broadcast_if_small(watch_ips.select(F.col("ip").alias("_listed_ip")).distinct())
    ev = events.join(listed, F.col("sourceIPAddress") == F.col("_listed_ip"), "left")
    hour = utc_hour(parse_event_time("eventTime"))
    temporal = F.coalesce((hour >= 22) | (hour <= 6), F.lit(False)) & (F.col("_account_type") == "normal")
    rules = [
        ("error_anomaly", is_error("errorCode") & F.coalesce(F.col("_account_type") == "compromised", F.lit(False))),
        ("permission_anomaly", is_root("userIdentitytype") & in_list("normal")),
        ("behavioral_anomaly", in_list("sensitive") | in_list("anomalous")),
        ("geographic_anomaly", F.col("_listed_ip").isNotNull()),
        ("temporal_anomaly", F.coalesce(temporal, F.lit(False))),
    ]
    expr = None
    for name, cond in rules:
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    tagged = F.when(_is_anomalous(), expr.otherwise(F.lit("none"))).otherwise(F.lit("none"))
    return ev.withColumn("anomaly_type", tagged).drop("_listed_ip")


def anomaly_type_tagger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anomaly type of every event (watch-listed IPs drive the geographic rule)."""
    ev = trail_events(spark, data_dir)
    watch = read_table(spark, data_dir, "watch_ips")
    return tag_anomaly_types(ev, watch).select("ingest_seq", "eventID", "userIdentityaccountId", "_is_anomaly", "anomaly_type")


def anomaly_type_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anomalous events per anomaly type, with the share of all anomalous events."""
    tagged = anomaly_type_tagger(spark, data_dir).where(F.col("_is_anomaly"))
    grouped = tagged.groupBy("anomaly_type").agg(F.count(F.lit(1)).alias("events"))
    return with_share(grouped, "events").where(F.col("anomaly_type") != "none").select("anomaly_type", "events", "share_pct")


def dataset_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight-section profile of a labelled event set as (section, item, value, share_pct, text) rows.

    Sections: 1 volume, 2 services (host prefix), 3 account types (accounts),
    4 anomalies, 5 anomaly types, 6 hours (day 8..18 vs night, peak anomaly
    hour), 7 sensitive actions, 8 errors. All counts come from one grouping-
    sets aggregate over the tagged events, plus one distinct-account count per
    account type and overall.
    """
    ev = tag_anomaly_types(trail_events(spark, data_dir), read_table(spark, data_dir, "watch_ips"))
    hour = utc_hour(parse_event_time("eventTime"))
    base = ev.select(
        service_prefix("eventSource").alias("service_prefix"),
        F.col("_account_type").alias("account_type"),
        "anomaly_type",
        hour.alias("hour"),
        F.when(hour.between(8, 18), F.lit("day")).when(hour.isNotNull(), F.lit("night")).alias("period"),
        _is_anomalous().alias("anom"),
        F.col("eventName").isin(*PROFILE_SENSITIVE_ACTIONS).alias("sensitive"),
        is_error("errorCode").alias("error"),
        parse_event_time("eventTime").alias("ts"),
        "userIdentityaccountId",
    )
    dims = ["service_prefix", "anomaly_type", "period", "hour"]
    sets = base.groupingSets([[], ["service_prefix"], ["anomaly_type"], ["period"], ["hour"]], *dims).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("anom")).alias("anom_n"),
        F.count_if(F.coalesce(F.col("sensitive"), F.lit(False))).alias("sens_n"),
        F.count_if(F.col("error")).alias("err_n"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.grouping_id().alias("gid"),
    )
    totals = sets.where(F.col("gid") == 15).select(
        F.col("n").alias("total"), F.col("anom_n").alias("anom_total"), "sens_n", "err_n", "first_ts", "last_ts"
    )
    accounts = base.agg(F.countDistinct("userIdentityaccountId").alias("accounts"))
    by_type = base.groupBy("account_type").agg(F.countDistinct("userIdentityaccountId").alias("accounts"))
    peak = sets.where((F.col("gid") == 14) & F.col("hour").isNotNull() & (F.col("anom_n") > 0)).agg(
        F.max(F.struct("anom_n", (-F.col("hour")).alias("neg"))).alias("p")
    ).select((-F.col("p.neg")).alias("peak_hour"))
    t = F.broadcast(totals)

    def pct(c: str, d: str = "total") -> Column:
        return F.col(c) * 100.0 / F.col(d)

    schema_cols = ["section", "item", "value", "share_pct", "text"]

    def rows(df: DataFrame, section: int, item: Column, value: Column, share: Column, text: Column | None = None) -> DataFrame:
        return df.select(
            F.lit(section).alias("section"), item.cast("string").alias("item"), value.cast("double").alias("value"),
            share.cast("double").alias("share_pct"), (text if text is not None else F.lit(None)).cast("string").alias("text"),
        )

    parts = [
        rows(totals, 1, F.lit("events"), F.col("total"), F.lit(None), F.concat_ws(" to ", F.col("first_ts").cast("string"), F.col("last_ts").cast("string"))),
        rows(accounts, 1, F.lit("accounts"), F.col("accounts"), F.lit(None)),
        rows(sets.where(F.col("gid") == 7).crossJoin(t), 2, F.col("service_prefix"), F.col("n"), pct("n")),
        rows(by_type, 3, F.col("account_type"), F.col("accounts"), F.lit(None)),
        rows(totals, 4, F.lit("anomalies"), F.col("anom_total"), pct("anom_total")),
        rows(sets.where((F.col("gid") == 11) & (F.col("anomaly_type") != "none")).crossJoin(t), 5, F.col("anomaly_type"), F.col("n"), pct("n", "anom_total")),
        rows(sets.where((F.col("gid") == 13) & F.col("period").isNotNull()).crossJoin(t), 6, F.col("period"), F.col("n"), pct("n")),
        rows(peak, 6, F.lit("peak_anomaly_hour"), F.col("peak_hour"), F.lit(None)),
        rows(totals, 7, F.lit("sensitive_actions"), F.col("sens_n"), pct("sens_n")),
        rows(totals, 8, F.lit("errors"), F.col("err_n"), pct("err_n")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*schema_cols)


def approx_hosts_exact_sql() -> str:
    """Exact per-host counts (the values the approximate job must be close to)."""
    return f"""
SELECT lower(trim(eventSource)) AS host, count(*) AS events, count(DISTINCT userIdentityaccountId) AS accounts,
  count(DISTINCT sourceIPAddress) AS ips, count(DISTINCT eventName) AS actions
FROM trail_events GROUP BY 1
"""


APPROX_UNIQUE_COUNTS_EXACT_SQL = approx_hosts_exact_sql()

