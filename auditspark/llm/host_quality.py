"""Quality rules on single documents, and verdicts on hosts whose documents often fail them.

Each text is measured once, in vectorised batches. Rule failures are counted per
host, the failure rate is shrunk towards that of all hosts, and every document
of a host whose rate surely exceeds a threshold goes too.

Defined results: null and empty texts have no words and fail; a null host is a
host of its own; repeated rows count each; an empty table gives an empty table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditspark.llm.shrinkage import lower_bound, posterior_mean, prior_weight
from auditspark.llm.words import SPACE, TextBlock, covered, mix, repeated, span_hashes, text_blocks, windows
from auditspark.llm.workspace import Workspace, extended

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS.encode()))
_IS_WORD_CHAR = ~SPACE & (np.arange(256) & 0xC0 != 0x80)


def _repeated_lines(block: TextBlock) -> np.ndarray:
    """Per text, lines with a word that equal an earlier line."""
    n, data = len(block), block.data
    solid = np.concatenate([[0], np.cumsum(~SPACE[data])])
    feeds = np.flatnonzero(data == 10)
    # A line starts at each text's start and after each line feed; it ends before a line feed or the text's end.
    starts = np.sort(np.concatenate([block.offsets[:-1], feeds + 1]), kind="stable")
    ends = np.sort(np.concatenate([block.offsets[1:], feeds]), kind="stable")
    full = solid[ends] > solid[np.minimum(starts, ends)]
    starts, ends = starts[full], ends[full]
    text = np.searchsorted(block.offsets, starts, side="right") - 1
    key = span_hashes(block.byte_hashes(), starts, ends) ^ mix(text.astype(np.uint64) + np.uint64(1))
    first = np.unique(key, return_index=True)[1]
    return np.bincount(text, minlength=n) - np.bincount(text[first], minlength=n)


def measure(block: TextBlock) -> dict[str, np.ndarray]:
    """The measures of each text of a block."""
    n = len(block)
    starts, ends, text = block.words()
    hashes = span_hashes(block.byte_hashes(), starts, ends)
    at, runs = windows(hashes, text, REPEAT_WINDOW)
    again = repeated(runs ^ mix(text[at].astype(np.uint64) + np.uint64(1)))
    repeats = covered(at[again], REPEAT_WINDOW, len(starts))
    return {
        "n_words": np.bincount(text, minlength=n),
        "word_chars": block.sums(_IS_WORD_CHAR[block.data]),
        "n_symbols": block.sums(_IS_SYMBOL[block.data]),
        "n_dup_lines": _repeated_lines(block),
        "n_repeat_words": np.bincount(text[repeats], minlength=n),
    }


def measure_texts(docs: DataFrame, id_col: str, host_col: str, text_col: str) -> DataFrame:
    """One row per document: id, host and the measures of its whole text."""
    schema = extended(docs.select(id_col, host_col), ", ".join(f"{name} long" for name in MEASURES))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(2)):
                rows, found = batch.slice(block.first, len(block)), measure(block)
                columns = [pa.array(found[name].astype(np.int64)) for name in MEASURES]
                yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1), *columns], names=schema.names)

    return docs.select(id_col, host_col, text_col).mapInArrow(run, schema)


def quality_verdicts(
    docs: DataFrame,
    min_words: int = 20,
    max_repeat_percent: int = 30,
    max_failure_rate: float = 0.5,
    deviations: float = 1.64,
    id_col: str = "doc_id",
    host_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """One row per document: id, measures, ``base_failed``, the host's ``failure_rate`` and ``kept``.

    ``base_failed``: under ``min_words`` words, or more than
    ``max_repeat_percent`` per cent of them in repeated windows.
    """
    space = Workspace(docs.sparkSession, "host-quality")
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    measured = measure_texts(docs, id_col, host_col, text_col).withColumn("base_failed", failed)
    measured = space.save(measured, "measured")
    hosts = measured.groupBy(F.col(host_col).alias("_host")).agg(
        F.sum(F.col("base_failed").cast("long")).alias("_bad"), F.count(F.lit(1)).alias("_n")
    )
    overall = hosts.agg((F.sum("_bad") / F.sum("_n")).alias("_mean"))
    hosts = hosts.crossJoin(F.broadcast(overall))
    hosts = hosts.crossJoin(F.broadcast(prior_weight(hosts, "_bad", "_n", "_mean")))
    rate = posterior_mean(F.col("_bad"), F.col("_n"), F.col("_mean"), F.col("prior_weight"))
    hosts = hosts.withColumn("failure_rate", rate).withColumn(
        "_good_host", lower_bound(F.col("failure_rate"), F.col("_n"), F.col("prior_weight"), deviations) <= max_failure_rate
    )
    joined = measured.join(
        hosts.select("_host", "failure_rate", "_good_host"), measured[host_col].eqNullSafe(F.col("_host"))
    )
    return joined.select(
        id_col, *MEASURES, "base_failed", (~F.col("base_failed") & F.col("_good_host")).alias("kept"), "failure_rate"
    )
