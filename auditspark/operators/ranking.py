"""Distributed prefix sums, exact order statistics and exact percentiles.

A global running sum over an ordering is the core of exact percentiles, ROC-AUC
and rank-based splits. Computing it with a window that has no partition key
moves every row into one task. Instead rows are range-partitioned on the
ordering and written with their range number, so that totals and rows agree on
the ranges whatever columns each needs; each range's totals (one row per partition and group) are
turned into offsets by a window over that tiny table and broadcast back;
inside each partition a partitioned window adds the local running sum. No
task ever holds more than one range partition.
"""

from __future__ import annotations

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from auditspark.session import checkpoint_root


def _num_ranges(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def prefix_sums(
    df: DataFrame,
    order_cols: Sequence[str],
    sum_cols: Sequence[str],
    group_cols: Sequence[str] = (),
    num_ranges: int | None = None,
) -> DataFrame:
    """Add ``<c>_before``: the sum of ``c`` over rows of the same group that come earlier.

    ``order_cols`` must order rows uniquely within a group (aggregate ties
    first). Groups are few (labels, services); the offsets table has at most
    one row per (range partition, group).
    """
    n = num_ranges or _num_ranges(df)
    keys = [*group_cols, *order_cols]
    path = f"{checkpoint_root(df.sparkSession)}/ranges-{uuid4().hex}"
    df.repartitionByRange(n, *keys).withColumn("_pid", F.spark_partition_id()).write.parquet(path)
    ranged = df.sparkSession.read.parquet(path)
    totals = ranged.groupBy("_pid", *group_cols).agg(*[F.sum(c).alias(f"_t_{c}") for c in sum_cols])
    w_off = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_pid",
        *group_cols,
        *[F.coalesce(F.sum(f"_t_{c}").over(w_off), F.lit(0)).alias(f"_off_{c}") for c in sum_cols],
    )
    same = [ranged[c].eqNullSafe(offsets[c]) for c in ("_pid", *group_cols)]
    joined = ranged.join(F.broadcast(offsets), same).drop(*[offsets[c] for c in ("_pid", *group_cols)])
    w_loc = Window.partitionBy("_pid", *group_cols).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    return joined.select(
        *df.columns,
        *[(F.col(f"_off_{c}") + F.coalesce(F.sum(c).over(w_loc), F.lit(0))).alias(f"{c}_before") for c in sum_cols],
    )


def value_counts_with_rank(values: DataFrame, value_col: str, group_cols: Sequence[str] = ()) -> DataFrame:
    """Distinct (group, value) with ``cnt`` and ``cnt_before`` (rows with a smaller value).

    Duplicates are aggregated first, so a value shared by many rows is one row
    and range partitioning stays balanced.
    """
    vc = values.where(F.col(value_col).isNotNull()).groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("cnt"))
    return prefix_sums(vc, [value_col], ["cnt"], group_cols)


def exact_percentiles(
    values: DataFrame, value_col: str, probs: Sequence[float], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Exact percentiles, linear between order statistics at position (n − 1)·p.

    Returns one row per group with ``n`` and a column ``p<i>`` per entry of
    ``probs``. The distinct values are ranked once; one aggregate picks the
    order statistics of every requested position.
    """
    ranked = value_counts_with_rank(values, value_col, group_cols)
    sizes = ranked.groupBy(*group_cols).agg(F.sum("cnt").alias("n"))
    pos_cols = []
    for i, p in enumerate(probs):
        pos = (F.col("n") - 1) * F.lit(float(p))
        pos_cols += [F.floor(pos).alias(f"k{i}"), (pos - F.floor(pos)).alias(f"f{i}")]
    targets = F.broadcast(sizes.select(*group_cols, "n", *pos_cols))
    t = ranked.join(targets, list(group_cols)) if group_cols else ranked.crossJoin(targets)

    def holds(rank: Column) -> Column:
        return (F.col("cnt_before") <= rank) & (rank < F.col("cnt_before") + F.col("cnt"))

    aggs = [F.first("n").alias("n")]
    for i in range(len(probs)):
        k = F.col(f"k{i}")
        aggs += [
            F.max(F.when(holds(k), F.col(value_col))).alias(f"lo{i}"),
            F.max(F.when(holds(k + 1), F.col(value_col))).alias(f"hi{i}"),
            F.first(f"f{i}").alias(f"f{i}"),
        ]
    picked = t.groupBy(*group_cols).agg(*aggs)
    outs = []
    for i in range(len(probs)):
        lo, hi, fr = F.col(f"lo{i}"), F.col(f"hi{i}"), F.col(f"f{i}")
        outs.append((lo + fr * (F.coalesce(hi, lo) - lo)).alias(f"p{i}"))
    return picked.select(*group_cols, "n", *outs)


def rank_within_group(df: DataFrame, order_cols: Sequence[str], group_cols: Sequence[str]) -> DataFrame:
    """Add ``rank0``: 0-based position of each row inside its group by ``order_cols`` (unique)."""
    with_one = df.withColumn("_one", F.lit(1).cast("long"))
    return prefix_sums(with_one, order_cols, ["_one"], group_cols).withColumnRenamed("_one_before", "rank0").drop("_one")

