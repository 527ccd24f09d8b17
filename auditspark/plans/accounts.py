"""Per-(service, account) feature jobs: activity, time profile, entropy, counters, risk.

All of them share one plan shape (see ``operators.features``): first-arrival
dedup, then a partial-aggregated (service, account, hour) reduction.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from auditspark.constants import EVENT_CLASSES, SENSITIVE_ACTIONS, SERVICES
from auditspark.operators.common import broadcast_if_small
from auditspark.operators.features import (
    SERVICE_COUNTERS,
    account_counts,
    account_features,
    account_hour_counts,
    silver_events,
    time_profile,
)
from auditspark.operators.risk import with_risk
from auditspark.operators.scaling import fit_standard_scaler
from auditspark.operators.dedup import dedup_events
from auditspark.plans import sql_text as q
from auditspark.sources.sinks import new_run_dir, write_and_read
from auditspark.sources.tables import read_table, trail_events

# Services of the activity, time and counter jobs.
ACTIVITY_SERVICES = ("iam", "s3", "cloudtrail")


def _silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver_events(trail_events(spark, data_dir))


def account_activity_counts(spark: SparkSession, data_dir: str, services: Sequence[str] = ACTIVITY_SERVICES) -> DataFrame:
    """Events, distinct actions and IPs, errors and Root calls per (service, account)."""
    counts = account_counts(_silver(spark, data_dir), services)
    return time_profile(counts, with_distinct=True).select(
        "service", "account_id", "total_events", "unique_actions", "unique_ips", "has_errors", "root_activity"
    )


def _activity_service_sql() -> str:
    s = "lower(eventSource)"
    return (
        f"CASE WHEN contains({s}, 'iam.amazonaws.com') THEN 'iam' "
        f"WHEN contains({s}, 's3.amazonaws.com') THEN 's3' "
        f"WHEN contains({s}, 'cloudtrail.amazonaws.com') AND NOT contains({s}, 'vpc.amazonaws.com') THEN 'cloudtrail' END"
    )


_ACTIVITY_BASE = f"""
WITH {q.DEDUP_CTE},
ev AS (SELECT *, {_activity_service_sql()} AS service, userIdentityaccountId AS account_id,
  {q.ts()} AS tsz FROM dedup),
e AS (SELECT *, {q.hour('tsz')} AS hour, {q.weekday('tsz')} AS weekday FROM ev
  WHERE service IS NOT NULL AND account_id IS NOT NULL)
"""

ACCOUNT_ACTIVITY_COUNTS_SQL = _ACTIVITY_BASE + f"""
SELECT service, account_id, count(*) AS total_events, count(DISTINCT eventName) AS unique_actions,
  count(DISTINCT sourceIPAddress) AS unique_ips,
  CAST(sum(CASE WHEN {q.is_error()} THEN 1 ELSE 0 END) AS BIGINT) AS has_errors,
  CAST(sum(CASE WHEN userIdentitytype = 'Root' THEN 1 ELSE 0 END) AS BIGINT) AS root_activity
FROM e GROUP BY service, account_id
"""


def account_hour_profile(spark: SparkSession, data_dir: str, services: Sequence[str] = ACTIVITY_SERVICES) -> DataFrame:
    """Mean and modal hour, night and weekend counts and ratios per (service, account)."""
    prof = time_profile(account_hour_counts(_silver(spark, data_dir), services))
    return prof.select(
        "service", "account_id", "avg_hour", "peak_hour", "night_activity", "weekend_activity",
        "daytime_ratio", "weekday_ratio",
    )


ACCOUNT_HOUR_PROFILE_SQL = _ACTIVITY_BASE + """,
h AS (SELECT service, account_id, hour, count(*) AS n FROM e WHERE hour IS NOT NULL GROUP BY 1, 2, 3),
m AS (SELECT service, account_id, hour AS peak_hour FROM h
  QUALIFY row_number() OVER (PARTITION BY service, account_id ORDER BY n DESC, hour) = 1),
a AS (SELECT service, account_id, count(*) AS n, avg(hour) AS avg_hour,
  CAST(sum(CASE WHEN hour >= 22 OR hour <= 6 THEN 1 ELSE 0 END) AS BIGINT) AS night_activity,
  CAST(sum(CASE WHEN weekday >= 5 THEN 1 ELSE 0 END) AS BIGINT) AS weekend_activity
  FROM e GROUP BY 1, 2)
SELECT a.service, a.account_id, coalesce(avg_hour, 0.0) AS avg_hour, CAST(coalesce(peak_hour, 0) AS INTEGER) AS peak_hour,
  night_activity, weekend_activity, 1 - night_activity / n AS daytime_ratio, 1 - weekend_activity / n AS weekday_ratio
FROM a LEFT JOIN m USING (service, account_id)
"""


def account_time_entropy(spark: SparkSession, data_dir: str, services: Sequence[str] = ACTIVITY_SERVICES) -> DataFrame:
    """Normalised entropy (0..1) of the UTC call hours per (service, account)."""
    prof = time_profile(account_hour_counts(_silver(spark, data_dir), services))
    return prof.select("service", "account_id", "time_entropy")


ACCOUNT_TIME_ENTROPY_SQL = _ACTIVITY_BASE + """,
h AS (SELECT service, account_id, hour, count(*) AS n FROM e WHERE hour IS NOT NULL GROUP BY 1, 2, 3),
p AS (SELECT *, n / sum(n) OVER (PARTITION BY service, account_id) AS p,
  count(*) OVER (PARTITION BY service, account_id) AS k FROM h),
ent AS (SELECT service, account_id, CASE WHEN max(k) >= 2 THEN -sum(p * log2(p + 1e-10)) / log2(24) ELSE 0.0 END AS time_entropy
  FROM p GROUP BY 1, 2)
SELECT a.service, a.account_id, coalesce(time_entropy, 0.0) AS time_entropy
FROM (SELECT DISTINCT service, account_id FROM e) a LEFT JOIN ent USING (service, account_id)
"""


def account_event_class_counts(spark: SparkSession, data_dir: str, services: Sequence[str] = ACTIVITY_SERVICES) -> DataFrame:
    """One row per (service, account, counter) of the service's own action classes, zeros included."""
    prof = time_profile(account_hour_counts(_silver(spark, data_dir), services))
    per_service = F.lit(None)
    for s in SERVICES:
        entries = [F.struct(F.lit(k[len(s) + 1:]).alias("counter"), F.col(k).alias("events")) for k in SERVICE_COUNTERS[s]]
        per_service = F.when(F.col("service") == s, F.array(*entries)).otherwise(per_service)
    return prof.select("service", "account_id", F.explode(per_service).alias("c")).select(
        "service", "account_id", "c.counter", "c.events"
    )


def _class_counts_sql() -> str:
    parts = []
    for k, words in EVENT_CLASSES.items():
        s, counter = k.split("_", 1)
        parts.append(
            f"SELECT service, account_id, '{counter}' AS counter, "
            f"CAST(sum(CASE WHEN {q.contains_any('eventName', words)} THEN 1 ELSE 0 END) AS BIGINT) AS events "
            f"FROM e WHERE service = '{s}' GROUP BY 1, 2"
        )
    return _ACTIVITY_BASE + "\n" + "\nUNION ALL\n".join(parts)


ACCOUNT_EVENT_CLASS_COUNTS_SQL = _class_counts_sql()


def account_ground_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account: 1 when any of its events carries the compromised label, and its event count."""
    ev = trail_events(spark, data_dir)
    return ground_truth(ev).select("account_id", "ground_truth", "events")


def ground_truth(events: DataFrame) -> DataFrame:
    """Account truth over all services: any event labelled compromised (null label: not)."""
    return (
        events.where(F.col("userIdentityaccountId").isNotNull())
        .groupBy(F.col("userIdentityaccountId").alias("account_id"))
        .agg(
            F.max(F.coalesce(F.col("_account_type") == "compromised", F.lit(False)).cast("int")).alias("ground_truth"),
            F.count(F.lit(1)).alias("events"),
        )
    )


ACCOUNT_GROUND_TRUTH_SQL = """
SELECT userIdentityaccountId AS account_id,
  CAST(max(CASE WHEN _account_type = 'compromised' THEN 1 ELSE 0 END) AS INTEGER) AS ground_truth,
  count(*) AS events
FROM trail_events WHERE userIdentityaccountId IS NOT NULL GROUP BY 1
"""


def watch_ip_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account: events from watch-listed source IPs, distinct listed IPs and their share."""
    ev = dedup_events(trail_events(spark, data_dir), ["ingest_seq", "eventID", "sourceIPAddress", "userIdentityaccountId"])
    watch = broadcast_if_small(read_table(spark, data_dir, "watch_ips").select(F.col("ip").alias("listed_ip")).distinct())
    joined = ev.where(F.col("userIdentityaccountId").isNotNull()).join(
        watch, F.col("sourceIPAddress") == F.col("listed_ip"), "left"
    )
    agg = joined.groupBy(F.col("userIdentityaccountId").alias("account_id")).agg(
        F.count("listed_ip").alias("hits"),
        F.countDistinct("listed_ip").alias("listed_ips"),
        F.count(F.lit(1)).alias("kept"),
    )
    return agg.where(F.col("hits") > 0).select(
        "account_id", "hits", "listed_ips", (F.col("hits") / F.col("kept")).alias("hit_share")
    )


WATCH_IP_HITS_SQL = f"""
WITH {q.DEDUP_CTE},
j AS (SELECT d.userIdentityaccountId AS account_id, w.ip FROM dedup d
  LEFT JOIN (SELECT DISTINCT ip FROM watch_ips) w ON d.sourceIPAddress = w.ip
  WHERE d.userIdentityaccountId IS NOT NULL)
SELECT account_id, count(ip) AS hits, count(DISTINCT ip) AS listed_ips, count(ip) / count(*) AS hit_share
FROM j GROUP BY 1 HAVING count(ip) > 0
"""


def standard_scale_fit(spark: SparkSession, data_dir: str, services: Sequence[str] = ACTIVITY_SERVICES) -> DataFrame:
    """Per-service mean and population spread of total_events and unique_ips; saved as a table."""
    counts = account_counts(_silver(spark, data_dir), services)
    feats = time_profile(counts, with_distinct=True).select("service", "account_id", "total_events", "unique_ips")
    stats = fit_standard_scaler(feats, ["total_events", "unique_ips"])
    return write_and_read(spark, stats, new_run_dir(spark, "scaler_stats")).select("service", "feature", "mean", "scale")


STANDARD_SCALE_FIT_SQL = _ACTIVITY_BASE + """,
f AS (SELECT service, account_id, count(*) AS total_events, count(DISTINCT sourceIPAddress) AS unique_ips FROM e GROUP BY 1, 2)
SELECT service, 'total_events' AS feature, avg(total_events) AS mean,
  CASE WHEN stddev_pop(total_events) = 0 THEN 1.0 ELSE stddev_pop(total_events) END AS scale FROM f GROUP BY 1
UNION ALL
SELECT service, 'unique_ips', avg(unique_ips),
  CASE WHEN stddev_pop(unique_ips) = 0 THEN 1.0 ELSE stddev_pop(unique_ips) END FROM f GROUP BY 1
"""


def service_risk_scores(spark: SparkSession, data_dir: str, service: str) -> DataFrame:
    """Rule risk score, category and target of every account of one service."""
    feats = account_features(_silver(spark, data_dir), [service])
    return with_risk(feats).select("account_id", "raw_score", "risk_score", "risk_category", "high_risk")


def iam_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identity-management risk per account."""
    return service_risk_scores(spark, data_dir, "iam")


def s3_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Storage risk per account."""
    return service_risk_scores(spark, data_dir, "s3")


def vpc_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Network risk per account."""
    return service_risk_scores(spark, data_dir, "vpc")


def cloudtrail_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit-trail configuration risk per account."""
    return service_risk_scores(spark, data_dir, "cloudtrail")


def _risk_sql(service: str) -> str:
    sens = q.sql_list(SENSITIVE_ACTIONS[service])
    base = f"""
WITH {q.DEDUP_CTE},
e AS (SELECT userIdentityaccountId AS account_id, eventName, errorCode, userIdentitytype FROM dedup
  WHERE {q.service()} = '{service}' AND userIdentityaccountId IS NOT NULL),
f AS (SELECT account_id, count(*) AS n,
  sum(CASE WHEN eventName IN {sens} THEN 1 ELSE 0 END) AS sensitive,
  sum(CASE WHEN {q.is_error()} THEN 1 ELSE 0 END) AS errors,
  sum(CASE WHEN userIdentitytype = 'Root' THEN 1 ELSE 0 END) AS roots,
  sum(CASE WHEN {q.contains_any('eventName', EVENT_CLASSES['iam_user_management'])} THEN 1 ELSE 0 END) AS user_mgmt,
  sum(CASE WHEN {q.contains_any('eventName', EVENT_CLASSES['cloudtrail_logging_changes'])} THEN 1 ELSE 0 END) AS logging
  FROM e GROUP BY 1),
r AS (SELECT account_id, CAST({{raw}} AS DOUBLE) AS raw_score FROM f),
m AS (SELECT max(raw_score) AS mx FROM r),
s AS (SELECT account_id, raw_score, CASE WHEN mx > 0 THEN least(greatest(raw_score / mx * 100, 0), 100) ELSE 0.0 END AS risk_score FROM r, m)
SELECT account_id, raw_score, risk_score,
  CASE WHEN risk_score <= 30 THEN 'LOW' WHEN risk_score <= 70 THEN 'MEDIUM' ELSE 'HIGH' END AS risk_category,
  CAST(CASE WHEN risk_score > 70 THEN 1 ELSE 0 END AS INTEGER) AS high_risk
FROM s
"""
    raws = {
        "iam": "(50.0 * sensitive + 25.0 * errors + 15.0 * roots) / n + CASE WHEN user_mgmt > 0 THEN 10.0 ELSE 0.0 END",
        "cloudtrail": "(40.0 * sensitive + 30.0 * errors + 20.0 * roots) / n + 10.0 * logging",
    }
    return base.replace("{raw}", raws[service])


IAM_RISK_SCORES_SQL = _risk_sql("iam")
CLOUDTRAIL_RISK_SCORES_SQL = _risk_sql("cloudtrail")


def service_feature_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offline job: long feature table with risk score, category and target, written per service."""
    scored = with_risk(account_features(_silver(spark, data_dir)))
    return write_and_read(spark, scored, new_run_dir(spark, "service_features"), partition_by=["service"])


def top_high_risk_accounts(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Per service, the ``k`` HIGH accounts with the largest risk score (ties by account id).

    The rank filter plans as a WindowGroupLimit, which keeps only ``k`` rows per
    service inside each task before the shuffle.
    """
    scored = with_risk(account_features(_silver(spark, data_dir)))
    w = Window.partitionBy("service").orderBy(F.col("risk_score").desc(), F.col("account_id"))
    return (
        scored.where(F.col("risk_category") == "HIGH")
        .select("service", "account_id", "risk_score", F.row_number().over(w).alias("rank"))
        .where(F.col("rank") <= k)
        .select("service", "rank", "account_id", "risk_score")
    )


def risk_report_per_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per service: accounts, mean risk, category counts and shares, and the top three HIGH accounts."""
    scored = with_risk(account_features(_silver(spark, data_dir)))
    report = scored.groupBy("service").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.avg("risk_score").alias("mean_risk_score"),
        *[F.count_if(F.col("risk_category") == c).alias(f"{c.lower()}_accounts") for c in ("LOW", "MEDIUM", "HIGH")],
    )
    for c in ("low", "medium", "high"):
        report = report.withColumn(f"{c}_pct", F.col(f"{c}_accounts") / F.col("accounts") * 100.0)
    w = Window.partitionBy("service").orderBy(F.col("risk_score").desc(), F.col("account_id"))
    top = (
        scored.where(F.col("risk_category") == "HIGH")
        .select("service", "account_id", "risk_score", F.row_number().over(w).alias("rank"))
        .where(F.col("rank") <= 3)
        .groupBy("service")
        .agg(F.sort_array(F.collect_list(F.struct("rank", "account_id"))).alias("top"))
        .select("service", F.transform("top", lambda x: x["account_id"]).alias("top_accounts"))
    )
    return report.join(top, "service", "left")
