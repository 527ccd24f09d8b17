"""Turn a raw document table into a training mixture: a fixed sequence of cleaning stages.

``run`` applies the stages to the ``documents`` table of a data folder, writes
what each one keeps as Parquet below the shared checkpoint folder, and returns
the last stage's table. Each stage takes (spark, docs, data_dir) and works on
everything its predecessor kept; all but the last keep the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditspark.llm.jaccard_join import join_similar
from auditspark.llm.jobs import piece_model, pseudonym_key
from auditspark.llm.mixing import mix_sources
from auditspark.llm.pseudonyms import pseudonymise
from auditspark.llm.sentencepiece_codec import encode_texts
from auditspark.llm.toxicity import drop_toxic, fit_toxicity
from auditspark.llm.workspace import Workspace
from auditspark.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that a model fitted on the folder's labels scores as toxic."""
    return drop_toxic(docs, fit_toxicity(docs, read_table(spark, data_dir, "labels")))


def remove_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of similar texts, and all without an id."""
    others = join_similar(docs, width=5, percent=80).where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def hide_personal_values(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal values by linked pseudonyms."""
    return pseudonymise(docs, pseudonym_key(spark))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its share of words.

    Rows with equal ids share their mean number of copies, rounded.
    """
    copies = mix_sources(docs).groupBy(F.col("doc_id").alias("_id")).agg(F.round(F.avg("copies")).cast("int").alias("_n"))
    taken = docs.join(copies.where("_n > 0"), docs["doc_id"].eqNullSafe(F.col("_id")))
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_n")))).select(*(docs[c] for c in docs.columns))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The SentencePiece ids of every text in the mixture."""
    return encode_texts(docs, piece_model())


STAGES = [
    ("toxicity", remove_toxic),
    ("near copies", remove_near_copies),
    ("personal values", hide_personal_values),
    ("source mixture", mix),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a data folder."""
    space, docs = Workspace(spark, "corpus-pipeline"), read_table(spark, data_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        docs = space.save(stage(spark, docs, data_dir), f"stage-{i}")
    return docs
