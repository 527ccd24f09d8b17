"""Event store, account history, hourly rates and CSV exports against plain versions, with repeated batches and restarts."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

import pytest

from auditspark.operators.event_store import EventStore
from auditspark.session import checkpoint_root
from auditspark.sources.events import EVENT_SCHEMA, EXPORT_COLUMNS, read_events_csv, write_events_csv
from auditspark.streaming import account_history, hourly_rates

NAMES = EVENT_SCHEMA.names


@pytest.fixture
def folder(spark, request):
    return f"{checkpoint_root(spark)}/{request.node.name}"


def made_up_events(n: int, seed: int) -> list[dict]:
    draw, day = random.Random(seed), datetime(2026, 3, 1)
    rows = []
    for seq in range(n):
        at = day + timedelta(minutes=20 * seq - draw.choice((0, 0, 0, 60 * 24 * 6)))
        rows.append(dict.fromkeys(NAMES) | {
            "eventID": draw.choice((None, f"e{draw.randrange(n)}", f"e{draw.randrange(n)}", f"e{draw.randrange(n)}")),
            "eventTime": draw.choice((at.isoformat(), at.isoformat() + "Z", "no time", None) if seq % 5 == 0 else (at.isoformat(),)),
            "eventName": draw.choice(("GetUser", "CreateVpc", "Ünknown")), "sourceIPAddress": f"10.0.0.{draw.randrange(60)}",
            "eventSource": draw.choice(("iam.amazonaws.com", " S3.amazonaws.com", "vpc.amazonaws.com", "sts.amazonaws.com")),
            "userIdentityaccountId": draw.choice((None, "0001", "0002", "0003")), "userIdentitytype": draw.choice(("Root", "IAMUser")),
            "_is_anomaly": draw.random() < 0.3, "ingest_seq": seq,
        })
    return rows


def table(spark, rows: list[dict]):
    return spark.createDataFrame([tuple(row[c] for c in NAMES) for row in rows], EVENT_SCHEMA)


def time_of(row: dict) -> datetime | None:
    text = row["eventTime"] or ""
    return datetime.fromisoformat(text.rstrip("Z")) if text.startswith("2026") else None


def first_arrivals(rows: list[dict]) -> dict:
    kept: dict = {}
    for row in sorted(rows, key=lambda r: r["ingest_seq"]):
        kept.setdefault(row["eventID"], row)
    return kept


def test_event_store_in_any_order_of_batches(spark, folder):
    rows = made_up_events(300, 1)
    parts = [rows[200:], rows[:100], rows[:100], rows[100:200]]
    store = EventStore(spark, folder)
    assert [store.merge(name, table(spark, part)) for name, part in zip("abbc", parts)] == [True, True, False, True]

    kept = first_arrivals(rows)
    assert sorted(r.ingest_seq for r in store.events().collect()) == sorted(r["ingest_seq"] for r in kept.values())
    want: dict = {}
    for event_id, row in kept.items():
        day = time_of(row) and time_of(row).date()
        events, accounts, dropped = want.get(day, (0, set(), 0))
        copies = sum(r["eventID"] == event_id for r in rows)
        want[day] = (events + 1, accounts | {row["userIdentityaccountId"]} - {None}, dropped + copies - 1)
    found = {r.event_day: (r.events, r.accounts, r.dropped_repeats) for r in store.content_by_day().collect()}
    assert found == {day: (events, len(accounts), dropped) for day, (events, accounts, dropped) in want.items()}

    day = date(2026, 3, 2)
    one = store.events(day=day, account="0002")
    expected = [r["ingest_seq"] for r in kept.values() if time_of(r) and time_of(r).date() == day and r["userIdentityaccountId"] == "0002"]
    assert sorted(r.ingest_seq for r in one.collect()) == sorted(expected)
    plan = one._jdf.queryExecution().toString()
    filters = [line for line in plan.split("PartitionFilters: ")[1:] if line.startswith("[isnotnull(event_day")]
    assert filters and all("account_part" in line[:300] for line in filters if "eventName" in line)


def test_merge_groups_and_joins_events_in_one_shuffle(spark, folder, monkeypatch):
    store, plans = EventStore(spark, folder), []
    monkeypatch.setattr(store.table, "add", lambda _, tables, __: plans.append(tables["ids"]._jdf.queryExecution().executedPlan().toString()))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        store.merge("a", table(spark, made_up_events(20, 3)))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    # One for the events, one for the ids stored before.
    assert 1 <= plans[0].count("Exchange hashpartitioning") <= 2


def deliver(spark, rows: list[dict], folder: str, files: int, first: int) -> None:
    step = -(-len(rows) // files)
    for i in range(files):
        table(spark, rows[i * step : (i + 1) * step]).coalesce(1).write.parquet(f"{folder}/source/part-{first + i}")


def test_account_history_over_restarts(spark, folder):
    rows = made_up_events(300, 2)
    for i, part in enumerate((rows[:150], rows[150:])):
        deliver(spark, part, folder, 2, 2 * i)
        account_history.run_account_history(spark, f"{folder}/source/*", f"{folder}/store", f"{folder}/checkpoint", 1)
    found = {(r.service, r.account_id): r for r in account_history.account_history(spark, f"{folder}/store").collect()}
    services = {"iam.amazonaws.com": "iam", " S3.amazonaws.com": "s3", "vpc.amazonaws.com": "vpc"}
    groups: dict = {}
    for row in first_arrivals(rows).values():
        service = services.get(row["eventSource"])
        if service == "vpc" and row["eventName"] != "CreateVpc" or service is None or row["userIdentityaccountId"] is None:
            continue
        groups.setdefault((service, row["userIdentityaccountId"]), []).append(row)
    assert found.keys() == groups.keys()
    for key, some in groups.items():
        hours = [sum(time_of(r) is not None and time_of(r).hour == h for r in some) for h in range(24)]
        got = found[key]
        assert (got.total_events, got.root_activity) == (len(some), sum(r["userIdentitytype"] == "Root" for r in some))
        assert got.hour_counts == hours
        assert (got.unique_ips, got.unique_actions) == tuple(len({r[c] for r in some}) for c in ("sourceIPAddress", "eventName"))


def test_hourly_rates_count_late_events_over_restarts(spark, folder):
    # Every fourth event comes six days late.
    rows = made_up_events(1200, 3)
    for i, part in enumerate((rows[:600], rows[600:])):
        deliver(spark, part, folder, 2, 2 * i)
        hourly_rates.run_hourly_rates(spark, f"{folder}/source/*", f"{folder}/table", f"{folder}/checkpoint", max_files_per_trigger=1)
    found = hourly_rates.hourly_rates(spark, f"{folder}/table").collect()
    totals: dict = {}
    for row in rows:
        if time_of(row):
            hour = time_of(row).replace(minute=0)
            events, anomalous = totals.get(hour, (0, 0))
            totals[hour] = (events + 1, anomalous + row["_is_anomaly"])
    assert sum(r.events for r in found) == sum(events for events, _ in totals.values())
    for hour, (events, anomalous) in totals.items():
        same = [r for r in found if r.hour_start == hour]
        assert (sum(r.events for r in same), sum(r.anomalous_events for r in same)) == (events, anomalous)
        assert all(r.anomaly_pct == pytest.approx(100 * r.anomalous_events / r.events) for r in same)


def test_csv_exports_keep_every_value(spark, folder):
    # Made-up values that CSV files often lose.
    values = [" a ", "a,b", 'say "x"', '"', "back\\slash", "\\", "two\nlines", "cr\r\nlf", "\r", "007", "1.10", "None", "", None, "none", "é漢🙂", "#x", "' '"]
    rows = [tuple(values[(i + k) % len(values)] for k in range(18)) + (i % 2 == 0, "normal", "none") for i in range(len(values))]
    schema = ", ".join(f"`{c}` {'boolean' if c == '_is_anomaly' else 'string'}" for c in EXPORT_COLUMNS)
    events = spark.createDataFrame(rows * 2, schema)
    write_events_csv(events.limit(20), f"{folder}/one")
    write_events_csv(events.offset(20).select(*EXPORT_COLUMNS[::-1]), f"{folder}/two")
    want = sorted(str(tuple(None if v in ("", "None") else v for v in row)) for row in rows * 2)
    assert sorted(str(tuple(r)) for r in read_events_csv(spark, [f"{folder}/one", f"{folder}/two"]).collect()) == want

    write_events_csv(events.select("eventName", "eventID"), f"{folder}/production")
    found = read_events_csv(spark, f"{folder}/production")
    assert found.columns == list(EXPORT_COLUMNS) and found.where("_is_anomaly is null and awsRegion is null").count() == len(rows) * 2
