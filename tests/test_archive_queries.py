"""Archive jobs against their reference SQL."""

from __future__ import annotations

import pytest

from auditspark.plans import archive
from auditspark.sources.archive import archive_records, quarantined_files, request_parameter_pairs
from tests.conftest import assert_same_rows, duck

CASES = [
    (archive.archive_to_events, archive.ARCHIVE_TO_EVENTS_SQL),
    (archive.quarantined_files, archive.QUARANTINED_FILES_SQL),
    (archive.request_parameter_pairs, archive.REQUEST_PARAMETER_PAIRS_SQL),
    (archive.quarantine_refetch_report, archive.QUARANTINE_REFETCH_REPORT_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, sf_small, odd_dir, fn, sql, which):
    d = sf_small if which == "small" else odd_dir
    assert_same_rows(fn(spark, d), duck(d, sql))


# Deliberately damaged bodies, made up for the test, with the event ids that each gives (None: quarantined).
BODY = '{"Records":[{"eventID":"a","requestParameters":{"n":1.50,"e":1e3,"deep":{"x":[1.50,"say: 1.50, \\"2.50\\""]}}}]}'
BODIES = [
    (BODY, ["a"]), (f" {BODY}\n", ["a"]), (f"{BODY} trailing", None), (f"{BODY}]", None), (f"{BODY}] {{}}", None), (f"{BODY},{{}}", None),
    (BODY[:-1], None), ("", None), ("[]", None), ('{"Records":{}}', None), ('{"Records":null}', None), ('{"Records":[]}', []),
    ('{"Records":[{"eventID":01}]}', None), ('{"Records":[1.5,"x",null,{"eventID":"b"},{"eventID":"c","userIdentity":7}]}', ["b", "c"]),
]


def test_damaged_bodies_and_numbers(spark):
    files = spark.createDataFrame([(str(i), None, body) for i, (body, _) in enumerate(BODIES)], "file_key string, delivered_at timestamp, body string")
    assert {int(r.file_key) for r in quarantined_files(files).collect()} == {i for i, (_, ids) in enumerate(BODIES) if ids is None}
    found = sorted((int(r.file_key), r.rec.eventID) for r in archive_records(files).collect())
    assert found == [(i, event_id) for i, (_, ids) in enumerate(BODIES) for event_id in ids or []]
    pairs = {r.param_key: r.param_value for r in request_parameter_pairs(files.where("file_key = '0'")).collect()}
    assert pairs == {"n": "1.50", "e": "1e3", "deep": '{"x":[1.50,"say: 1.50, \\"2.50\\""]}'}


def test_bodies_are_parsed_once(spark):
    files = spark.createDataFrame([("0", None, BODY)], "file_key string, delivered_at timestamp, body string")
    plan = archive_records(files)._jdf.queryExecution().optimizedPlan().toString()
    assert sum("from_json" in step for step in plan.splitlines()) == 1
