"""Attack sequences equal a plain search from every start; periods without logging equal their SQL."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

import pytest

from auditspark.constants import ATTACK_SEQUENCES
from auditspark.operators.sequences import account_timeline, match_sequences
from auditspark.plans import investigation
from auditspark.sources.tables import trail_events
from tests.conftest import assert_same_rows, duck

LIMIT = timedelta(minutes=45)


def plain_matches(rows: list[tuple]) -> set[tuple]:
    """Try every event as a start and take each next step as early as possible."""
    accounts: dict[str, list[tuple]] = {}
    for account, seq, ts, name, failed in rows:
        accounts.setdefault(account, []).append((ts, seq, name, failed))
    found = set()
    for account, events in accounts.items():
        events.sort()
        for pattern, parts in ATTACK_SEQUENCES.items():
            steps = [(name, fails) for name, fails, times in parts for _ in range(times)]
            best = (0, None)
            for i, (start, *_) in enumerate(events):
                done = 0
                for ts, _, name, failed in events[i:]:
                    if done == len(steps) or ts - start > LIMIT or (not done and ts != start):
                        break
                    if steps[done][0] == name and steps[done][1] in (None, failed):
                        done += 1
                    elif not done:
                        break
                if done > best[0]:
                    best = (done, start)
            if best[0]:
                found.add((account, pattern, best[0], best[0] == len(steps), best[1].replace(tzinfo=None)))
    return found


def test_made_up_attacks(spark):
    draw = random.Random(4)
    names = sorted({name for parts in ATTACK_SEQUENCES.values() for name, *_ in parts})
    day, rows = datetime(2026, 3, 1, tzinfo=timezone.utc), []
    for account in range(30):
        at = day
        for _ in range(200):
            # Made-up calls, many at the same time and some exactly at the limit.
            at += timedelta(minutes=draw.choice((0, 0, 1, 5, 15, 45 if account % 2 else 3)))
            some = names if account % 3 else ["GetUser", "RunInstances"]
            rows.append((str(account), len(rows), at, draw.choice(some), draw.random() < 0.7))
    table = spark.createDataFrame(rows, "account_id string, ingest_seq long, ts timestamp, eventName string, failed boolean")
    assert set(map(tuple, match_sequences(table.repartition(4)).collect())) == plain_matches(rows)


@pytest.mark.parametrize("folder", ["sf_tiny", "odd_dir"])
def test_real_tables(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    timeline = account_timeline(trail_events(spark, data_dir)).drop("sourceIPAddress").collect()
    want = plain_matches([tuple(row) for row in timeline])
    assert set(map(tuple, investigation.attack_sequence_matches(spark, data_dir).collect())) == want
    assert_same_rows(investigation.logging_blackouts(spark, data_dir), duck(data_dir, investigation.LOGGING_BLACKOUTS_SQL))
