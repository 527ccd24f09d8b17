"""Table sinks: CSV round trips, header-only files for empty results, fresh run folders."""

from __future__ import annotations

import glob
import os

from auditspark.sources.sinks import new_run_dir, write_csv


def _out(spark, name: str) -> str:
    return new_run_dir(spark, name)


def test_csv_round_trip_over_many_partitions(spark):
    df = spark.range(0, 1000, numPartitions=8).selectExpr(
        "cast(id as string) AS account_id", "'iam' AS service", "cast(id AS double) / 7 AS anomaly_score"
    )
    path = write_csv(df, _out(spark, "csv_round_trip"))
    back = spark.read.option("header", True).schema("account_id string, service string, anomaly_score double").csv(path)
    got = sorted((r["account_id"], round(r["anomaly_score"], 9)) for r in back.collect())
    want = sorted((str(i), round(i / 7.0, 9)) for i in range(1000))
    assert got == want
    assert len(glob.glob(os.path.join(path, "part-*"))) > 1


def test_empty_csv_keeps_its_header(spark):
    df = spark.range(0, 50, numPartitions=8).selectExpr(
        "cast(id as string) AS account_id", "'s3' AS service", "0.5 AS anomaly_score"
    ).where("account_id = 'none of them'")
    path = write_csv(df, _out(spark, "csv_empty"))
    parts = sorted(glob.glob(os.path.join(path, "part-*")))
    texts = [open(p).read() for p in parts]
    assert texts and all(t in ("", "account_id,service,anomaly_score\n") for t in texts)
    assert "account_id,service,anomaly_score\n" in texts


def test_run_folders_are_fresh(spark):
    a, b = _out(spark, "same_job"), _out(spark, "same_job")
    assert a != b
    assert os.path.dirname(a) == os.path.dirname(b)
