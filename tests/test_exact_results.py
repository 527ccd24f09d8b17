"""Exact ranks and areas over many distinct values, odd archive bodies, and first arrivals across files."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from auditspark.operators.ranking import prefix_sums, rank_within_group
from auditspark.sources.archive import archive_to_events, quarantined_files
from auditspark.streaming.hourly_counts import hourly_counts, run_hourly_counts


def test_prefix_sums_over_many_values(spark):
    rng = np.random.default_rng(4)
    values, weights = rng.permutation(100_000), rng.integers(0, 3, 100_000)
    rows = spark.createDataFrame(list(zip(values.tolist(), weights.tolist(), ["extra"] * len(values))), "v long, w long, x string")
    expected = np.zeros(100_000, dtype=np.int64)
    expected[1:] = np.cumsum(weights[np.argsort(values)])[:-1]
    for _ in range(2):
        # Only two columns are read back, while the sums need a third.
        found = prefix_sums(rows, ["v"], ["w"]).select("v", "w_before").toPandas().sort_values("v")
        assert (found.w_before.to_numpy() == expected).all()


def test_ranks_are_unique_with_null_groups(spark):
    rows = spark.range(20_000).select("id", F.when(F.col("id") % 3 > 0, F.col("id") % 3).alias("g"), F.lit("x").alias("x"))
    ranks = rank_within_group(rows, ["id"], ["g"]).groupBy("g").agg(F.countDistinct("rank0").alias("d"), F.count("*").alias("n"), F.max("rank0").alias("m"))
    assert all(r.d == r.n == r.m + 1 for r in ranks.collect())


def test_odd_records_cost_no_others(spark):
    # Made-up bodies: one entry that isn't a record, cut-off text, no records.
    bodies = [("a", '{"Records":[{"eventID":"1"},5,{"eventID":"2"}]}'), ("b", '{"Records":[{"eventID":'), ("c", '{"Records":[]}'), ("d", "{}")]
    files = spark.createDataFrame(bodies, "file_key string, body string").withColumn("delivered_at", F.current_timestamp())
    assert sorted(r.eventID for r in archive_to_events(files).collect()) == ["1", "2"]
    assert sorted(r.file_key for r in quarantined_files(files).collect()) == ["b", "d"]


def test_first_arrival_counts_across_files_and_restarts(spark, tmp_path):
    from auditspark.sources.events import EVENT_SCHEMA

    def rows(first: int, hour: int):
        df = spark.range(first, first + 200)
        known = {
            "eventID": (F.col("id") % 200).cast("string"),
            "eventTime": F.lit(f"2026-03-01T{hour:02}:00:00Z"),
            "eventSource": F.lit("iam.amazonaws.com"),
            "ingest_seq": F.col("id"),
        }
        return df.select(*[known.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in EVENT_SCHEMA.fields])

    source, table, progress = (str(tmp_path / x) for x in ("source", "table", "progress"))
    rows(200, 7).repartition(4).write.parquet(source)
    run_hourly_counts(spark, source, table, progress)
    rows(0, 5).unionByName(rows(400, 9)).repartition(8).write.mode("append").parquet(source)
    run_hourly_counts(spark, source, table, progress)
    assert [(r.hour_start.hour, r.events) for r in hourly_counts(spark, table).collect()] == [(5, 200)]
