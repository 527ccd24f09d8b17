"""Silver events and the per-(service, account) behavioural feature table.

The feature table is *long*: one row per (service, account_id) for all
services at once, with unprefixed column names. ``wide_features`` restores the
per-service layout whose columns carry the service as a prefix.

Plan shape. Events are deduplicated (one shuffle by eventID), then reduced in
one grouping-sets aggregation to three kinds of rows per (service, account):
one per hour of day (with all counters), one per distinct action name and one
per distinct source IP. That level is partial-aggregated inside each map task,
so a hot account sends at most 25 hour rows plus its distinct values per task
through the shuffle. A second aggregation by (service, account) sums the hour
rows, derives the time statistics (mean and modal hour, entropy) from at most
25 of them, and counts the action and IP rows as exact distinct counts. The
deduplicated events are read once; no join is needed.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditspark.constants import EVENT_CLASSES, SERVICES, VPC_KEYWORDS
from auditspark.functions.actions import contains_any_word, is_root, is_sensitive_action
from auditspark.functions.nulls import is_error, null_if_token
from auditspark.functions.service import service_category
from auditspark.functions.timeparse import is_night, is_weekend, parse_event_time, utc_hour, utc_weekday
from auditspark.operators.dedup import dedup_events

# Service counters (keys of EVENT_CLASSES) by service, in feature order.
SERVICE_COUNTERS = {
    s: tuple(k for k in EVENT_CLASSES if k.startswith(s + "_")) for s in SERVICES
}

BASE_COUNT_FEATURES = (
    "total_events", "unique_actions", "unique_ips", "has_errors", "root_activity",
    "night_activity", "weekend_activity", "sensitive_actions",
)
TIME_FEATURES = ("avg_hour", "peak_hour", "daytime_ratio", "weekday_ratio")
RATIO_FEATURES = ("error_ratio", "night_ratio", "weekend_ratio", "sensitive_ratio", "root_ratio")

SILVER_COLUMNS = (
    "ingest_seq", "eventID", "event_ts", "eventName", "sourceIPAddress",
    "userIdentitytype", "userIdentityaccountId", "error_code", "service",
)

_LOG2_24 = math.log2(24.0)


def service_feature_names(service: str) -> list[str]:
    """Unprefixed feature columns of one service, in the per-service order."""
    counters = [c[len(service) + 1:] for c in SERVICE_COUNTERS[service]]
    return [*BASE_COUNT_FEATURES, *TIME_FEATURES, *counters, *RATIO_FEATURES, "time_entropy"]


def silver_events(
    events: DataFrame,
    dedup: bool = True,
    keywords: Sequence[str] = VPC_KEYWORDS,
    ec2_as_vpc: bool = False,
) -> DataFrame:
    """Clean flat events: first arrival per eventID, parsed time, error code, service.

    ``error_code`` is the error code with missing-value tokens turned into null;
    ``event_ts`` is null for unparsable text.
    """
    needed = [
        "ingest_seq", "eventID", "eventTime", "eventName", "eventSource",
        "sourceIPAddress", "userIdentitytype", "userIdentityaccountId", "errorCode",
    ]
    base = dedup_events(events, needed) if dedup else events.select(*needed)
    return base.select(
        "ingest_seq",
        "eventID",
        parse_event_time("eventTime").alias("event_ts"),
        "eventName",
        "sourceIPAddress",
        "userIdentitytype",
        "userIdentityaccountId",
        null_if_token("errorCode").alias("error_code"),
        service_category("eventSource", "eventName", keywords=keywords, ec2_as_vpc=ec2_as_vpc).alias("service"),
    )


def _sum_flag(c: Column) -> Column:
    return F.sum(c.cast("long"))


# grouping_id of each grouping set of ``account_counts``: one bit per grouping
# column (service, account_id, hour, eventName, sourceIPAddress), set when the
# column is not grouped.
HOUR_SET, ACTION_SET, IP_SET = 3, 5, 6


def _event_rows(silver: DataFrame, services: Sequence[str]) -> DataFrame:
    """Events of ``services`` with an account, reduced to the flags the counters sum."""
    return silver.where(F.col("service").isin(*services) & F.col("userIdentityaccountId").isNotNull()).select(
        "service",
        F.col("userIdentityaccountId").alias("account_id"),
        utc_hour("event_ts").alias("hour"),
        utc_weekday("event_ts").alias("weekday"),
        F.col("error_code").isNotNull().alias("err"),
        is_root("userIdentitytype").alias("root"),
        is_sensitive_action("service", "eventName").alias("sensitive"),
        *[contains_any_word("eventName", words).alias(k) for k, words in EVENT_CLASSES.items()],
        "eventName",
        "sourceIPAddress",
    )


def _counter_sums() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("n"),
        _sum_flag(is_night("hour")).alias("night"),
        _sum_flag(is_weekend("weekday")).alias("weekend"),
        _sum_flag(F.col("err")).alias("errors"),
        _sum_flag(F.col("root")).alias("roots"),
        _sum_flag(F.col("sensitive")).alias("sensitive"),
        *[_sum_flag(F.col(k)).alias(k) for k in EVENT_CLASSES],
    ]


def account_hour_counts(silver: DataFrame, services: Sequence[str] = SERVICES) -> DataFrame:
    """Counts per (service, account_id, hour); hour is null for untimed events."""
    return _event_rows(silver, services).groupBy("service", "account_id", "hour").agg(*_counter_sums())


def account_counts(silver: DataFrame, services: Sequence[str] = SERVICES) -> DataFrame:
    """Hour rows, distinct-action rows and distinct-IP rows per (service, account_id).

    One grouping-sets aggregation; ``gid`` tells the kinds apart (``HOUR_SET``,
    ``ACTION_SET``, ``IP_SET``). Feed it to ``time_profile(..., with_distinct=True)``.
    """
    keys = ["service", "account_id"]
    return _event_rows(silver, services).groupingSets(
        [[*keys, "hour"], [*keys, "eventName"], [*keys, "sourceIPAddress"]],
        *keys, "hour", "eventName", "sourceIPAddress",
    ).agg(F.grouping_id().alias("gid"), *_counter_sums())


def account_distinct_counts(silver: DataFrame, services: Sequence[str] = SERVICES) -> DataFrame:
    """Exact distinct non-null actions and source IPs per (service, account_id)."""
    return (
        silver.where(F.col("service").isin(*services) & F.col("userIdentityaccountId").isNotNull())
        .groupBy("service", F.col("userIdentityaccountId").alias("account_id"))
        .agg(
            F.countDistinct("eventName").alias("unique_actions"),
            F.countDistinct("sourceIPAddress").alias("unique_ips"),
        )
    )


def entropy_of_hours(hist: Column, timed: Column) -> Column:
    """Normalised entropy of an hour histogram ``array<struct<hour,n>>``; 0 below two hours."""
    def term(acc: Column, x: Column) -> Column:
        p = x["n"] / timed
        return acc - p * F.log2(p + F.lit(1e-10))

    ent = F.aggregate(hist, F.lit(0.0).cast("double"), term) / F.lit(_LOG2_24)
    return F.when(F.size(hist) >= 2, ent).otherwise(F.lit(0.0))


def time_profile(hourly: DataFrame, with_distinct: bool = False) -> DataFrame:
    """Per (service, account_id): totals and time statistics from hour counts.

    ``hourly`` is ``account_hour_counts`` or, with ``with_distinct``, the rows
    of ``account_counts``, whose action and IP rows add ``unique_actions`` and
    ``unique_ips``. ``hist`` holds at most 25 (hour, n) entries per account, so
    the collect is bounded.
    """
    is_hour_row = (F.col("gid") == HOUR_SET) if with_distinct else F.lit(True)
    hour_row = is_hour_row & F.col("hour").isNotNull()

    def h(c: str) -> Column:
        return F.sum(F.when(is_hour_row, F.col(c)))

    timed_n = F.when(hour_row, F.col("n"))
    distinct = (
        [
            F.count_if((F.col("gid") == ACTION_SET) & F.col("eventName").isNotNull()).alias("unique_actions"),
            F.count_if((F.col("gid") == IP_SET) & F.col("sourceIPAddress").isNotNull()).alias("unique_ips"),
        ]
        if with_distinct
        else []
    )
    agg = hourly.groupBy("service", "account_id").agg(
        h("n").alias("total_events"),
        h("errors").alias("has_errors"),
        h("roots").alias("root_activity"),
        h("night").alias("night_activity"),
        h("weekend").alias("weekend_activity"),
        h("sensitive").alias("sensitive_actions"),
        *[h(k).alias(k) for k in EVENT_CLASSES],
        F.sum(timed_n).alias("timed"),
        F.sum(F.col("hour") * timed_n).alias("hour_sum"),
        F.max(F.when(hour_row, F.struct(F.col("n"), (-F.col("hour")).alias("neg_hour")))).alias("mode"),
        F.collect_list(F.when(hour_row, F.struct("hour", "n"))).alias("hist"),
        *distinct,
    )
    total = F.col("total_events")
    return agg.select(
        "service",
        "account_id",
        "total_events",
        "has_errors",
        "root_activity",
        "night_activity",
        "weekend_activity",
        "sensitive_actions",
        F.coalesce(F.col("hour_sum") / F.col("timed"), F.lit(0.0)).cast("double").alias("avg_hour"),
        F.coalesce(-F.col("mode.neg_hour"), F.lit(0)).cast("int").alias("peak_hour"),
        (F.lit(1.0) - F.col("night_activity") / total).alias("daytime_ratio"),
        (F.lit(1.0) - F.col("weekend_activity") / total).alias("weekday_ratio"),
        *[F.col(k) for k in EVENT_CLASSES],
        (F.col("has_errors") / total).alias("error_ratio"),
        (F.col("night_activity") / total).alias("night_ratio"),
        (F.col("weekend_activity") / total).alias("weekend_ratio"),
        (F.col("sensitive_actions") / total).alias("sensitive_ratio"),
        (F.col("root_activity") / total).alias("root_ratio"),
        entropy_of_hours(F.col("hist"), F.col("timed")).alias("time_entropy"),
        *(["unique_actions", "unique_ips"] if with_distinct else []),
    )


def account_features(silver: DataFrame, services: Sequence[str] = SERVICES) -> DataFrame:
    """Long feature table: one row per (service, account_id) with at least one event.

    Every service counter is computed for every row; ``wide_features``
    projects the ones that belong to a service.
    """
    joined = time_profile(account_counts(silver, services), with_distinct=True)
    ordered = [
        "service", "account_id", "total_events", "unique_actions", "unique_ips",
        "has_errors", "root_activity", "night_activity", "weekend_activity",
        "sensitive_actions", *TIME_FEATURES, *EVENT_CLASSES.keys(), *RATIO_FEATURES,
        "time_entropy",
    ]
    return joined.select(*ordered)


def wide_features(long_features: DataFrame, service: str, extra: Sequence[str] = ()) -> DataFrame:
    """Per-service layout: ``account_id`` then ``<service>_<feature>`` columns."""
    cols = []
    for name in service_feature_names(service):
        src = f"{service}_{name}" if f"{service}_{name}" in EVENT_CLASSES else name
        cols.append(F.col(src).alias(f"{service}_{name}"))
    return long_features.where(F.col("service") == service).select(
        "account_id", *cols, *[F.col(c).alias(f"{service}_{c}") for c in extra]
    )
