"""Mix the documents of several sources in given proportions by systematic sampling.

Each source gets a target number of words. Its documents stand in one order, by
size and then by a hash of their id; every document adds the same expected
number of copies, and a document is taken once for each whole number that the
running sum, moved by one offset drawn for the source, passes. Neighbours in
the order are about equally long, so the words taken stay within about one long
document of the target, and no document is taken more than ``max_copies`` times.

Defined results: null texts have size 0; a null source is a source of its own,
after all others; repeated rows count as separate documents; sources without
words have target 0 and are not taken; an empty table gives an empty table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditspark.operators.ranking import rank_within_group

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str | Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: Sequence[float], share: float, max_copies: int) -> DataFrame:
    """Add ``target`` to one row per source with its ``source_size``.

    Sources, in the order of their names with null last, take ``weights`` in
    turn and divide ``share`` of all words by them. A target stops at
    ``max_copies`` times the source's size, and what is over goes to the others
    by weight: so all open sources get one rate of words per weight, and those
    whose limit lies below the rate are full. The rate follows from sums over
    the sources in the order of their limits per weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy("_limit_rate", F.col("source").asc_nulls_last())
    so_far = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    limit = F.col("source_size") * max_copies
    rates = (
        sources.withColumn("_weight", F.element_at(F.array(*map(F.lit, map(float, weights))), turn + 1))
        .withColumn("_limit_rate", limit / F.col("_weight"))
        .withColumn("_all", F.sum("source_size").over(everything) * F.lit(float(share)))
        .withColumn("_full", F.coalesce(F.sum(limit).over(so_far), F.lit(0)))
        .withColumn("_open", F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(so_far), F.lit(0.0)))
        .withColumn("_rate", (F.col("_all") - F.col("_full")) / F.col("_open"))
        # The first source, in this order, whose limit isn't below the rate fixes it for all that follow.
        .withColumn("_at", F.when(F.col("_rate") <= F.col("_limit_rate"), F.struct("_limit_rate", -F.col("_open"), "_rate")))
        .withColumn("_rate", F.min("_at").over(everything)["_rate"])
    )
    target = F.least(limit.cast("double"), F.coalesce(F.col("_rate") * F.col("_weight"), limit.cast("double")))
    return rates.select("source", "source_size", target.alias("target"))


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    max_copies: int = 2,
    seed: int = 42,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """One row per document: id, ``source``, ``size``, ``source_size``, ``target`` and ``copies`` to take."""
    sized = docs.select(
        F.col(id_col).alias("id"),
        F.col(source_col).alias("source"),
        word_count(F.col(text_col)).alias("size"),
        F.xxhash64(F.lit(seed), F.col(id_col)).alias("order"),
    )
    ranked = rank_within_group(sized, ["size", "order", "id"], ["source"])
    sizes = ranked.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, share, max_copies).withColumnRenamed("source", "of")
    offset = F.pmod(F.xxhash64(F.lit(seed), F.coalesce("source", F.lit(""))), F.lit(1 << 30)) / F.lit(float(1 << 30))
    each = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    passed = F.floor(offset + (F.col("rank0") + 1) * each) - F.floor(offset + F.col("rank0") * each)
    return ranked.join(targets, ranked["source"].eqNullSafe(targets["of"])).select(
        F.col("id").alias(id_col), "source", "size", "source_size", "target", passed.alias("copies")
    )
