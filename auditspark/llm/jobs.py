"""Jobs over the text and embedding tables of a data folder; each takes (spark, data_dir)."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditspark.llm.ball_tree_search import rank_texts
from auditspark.llm.host_quality import quality_verdicts
from auditspark.llm.jaccard_join import join_similar
from auditspark.llm.mixing import mix_sources
from auditspark.llm.passage_dedup import remove_repeated_passages
from auditspark.llm.pivot_index import link_near_vectors
from auditspark.llm.pseudonyms import pseudonymise
from auditspark.llm.sentencepiece_codec import decode_ids, encode_texts
from auditspark.llm.suffix_repeats import remove_repeated_strings
from auditspark.llm.token_store import read_tokens, write_tokens
from auditspark.llm.toxicity import fit_toxicity, score_texts
from auditspark.llm.url_filter import filter_urls, host_reputation, page_outcomes
from auditspark.llm.workspace import Workspace
from auditspark.sources.tables import read_table

# The id after each document's tokens in the token files.
DOCUMENT_END = 1

# Session setting with the secret that pseudonyms depend on; Spark hides settings of such names in its logs.
PSEUDONYM_SECRET = "spark.auditspark.pseudonym.secret"

URL_RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)


def pseudonym_key(spark: SparkSession) -> str:
    """The session's secret for pseudonyms; where none is set, the session gets a random one.

    Set your own to link pseudonyms between sessions, or to undo them.
    """
    if not spark.conf.get(PSEUDONYM_SECRET, None):
        spark.conf.set(PSEUDONYM_SECRET, secrets.token_hex(32))
    return spark.conf.get(PSEUDONYM_SECRET)


def piece_model(path: str | None = None) -> bytes:
    """A SentencePiece model file, by default ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def word_vocabulary(path: str | None = None) -> str:
    """A tokenizers vocabulary file, by default ``word_bpe_49k.json`` in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document; return the length and digests of ids and decoded text."""
    model = piece_model()
    coded = decode_ids(encode_texts(read_table(spark, data_dir, "documents"), model), model)
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by URL rules, else by the reputation of its host."""
    pages = read_table(spark, data_dir, "pages")
    return filter_urls(pages, host_reputation(page_outcomes(pages)), URL_RULES)


def host_quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure every document, apply the quality rules and drop hosts that mostly fail them."""
    return quality_verdicts(read_table(spark, data_dir, "documents"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents: per document its size, its source's target and the words taken."""
    mixed = mix_sources(read_table(spark, data_dir, "documents"))
    taken = (F.col("copies") * F.col("size")).alias("taken")
    return mixed.select("doc_id", "size", "source_size", "target", taken, "source", "copies")


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its personal values replaced by linked pseudonyms, and their number."""
    return pseudonymise(read_table(spark, data_dir, "documents"), pseudonym_key(spark), count_col="n_replaced")


def unrepeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 13 or more words that documents with smaller ids hold already."""
    found = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def unrepeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove strings of 100 or more bytes that start earlier in the corpus."""
    found = remove_repeated_strings(read_table(spark, data_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, run: n + run["end"] - run["start"])
    return found.select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link embeddings of equal label and a cosine of 0.98 or more; the smallest id of each group is kept."""
    found = link_near_vectors(read_table(spark, data_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose sets of three-word shingles are similar to 90 per cent or more."""
    return join_similar(read_table(spark, data_dir, "documents"), width=3, percent=90)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity; a quarter of the documents, by a hash of their ids, is held out from learning."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    scored = score_texts(docs, fit_toxicity(docs, labels.where(~held_out)))
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of every document to files with direct access, and read them back as lengths and checksums."""
    docs = read_table(spark, data_dir, "documents")
    files = write_tokens(docs, word_vocabulary(), DOCUMENT_END, Workspace(spark, "token-store"))
    return read_tokens(files).select("doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that share most with each benchmark item, rare terms counting more."""
    return rank_texts(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
