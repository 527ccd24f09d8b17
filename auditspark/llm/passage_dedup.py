"""Remove passages that documents with smaller ids hold already, found by recompression.

Every text is a row of word hashes, compressed in rounds: first each run of
equal words gets one name, then, again and again, each pair whose left symbol
falls in one half of all names and whose right symbol in the other. Names are hashes of what they
stand for, so all tasks name alike without asking each other, and equal word
sequences get equal symbols except near their ends. The symbol of the highest
round whose making depends on a window's words alone marks that window: equal
windows share it. Windows with shared markers are then compared by their words.

Defined results: null and empty texts have no words; a window repeated only in
its own document stays; documents with equal ids don't remove each other's
windows; an empty table gives an empty table.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditspark.llm.repeats import Runs, apply_to_texts, cut_runs, parts_for, repeated_runs, run_windows, with_runs
from auditspark.llm.words import TextBlock, mix, prefix_hashes, span_hashes
from auditspark.llm.workspace import Workspace

ROUNDS = 4
NOWHERE = 1 << 40


def _word_hashes(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, text = block.words()
    return span_hashes(block.byte_hashes(), starts, ends), text


def join_equal(words: np.ndarray, text: np.ndarray) -> dict[str, np.ndarray]:
    """One symbol for each run of equal words, whatever its length.

    ``start``: first word of a symbol. ``low`` and ``high``: bounds of the words
    that its making depends on; that a run starts is known from the word before.
    """
    new = np.ones(len(words), dtype=bool)
    new[1:] = (words[1:] != words[:-1]) | (text[1:] != text[:-1])
    at = np.flatnonzero(new)
    return {"name": mix(words[at]), "start": at, "low": at - 1, "high": at + 1, "text": text[at]}


def join_pairs(symbols: dict[str, np.ndarray], turn: int) -> dict[str, np.ndarray]:
    """Name each pair of a left-half symbol and a right-half symbol after it; such pairs never overlap."""
    name, start, low, high, text = (symbols[k] for k in ("name", "start", "low", "high", "text"))
    left = (mix(name + np.uint64(turn)) & np.uint64(1)).astype(bool)
    inner = text[1:] == text[:-1]
    # What a symbol needs besides its own words: a left-half symbol its follower, the others the one before.
    # Where a text ends there is none, which no window shows: such symbols fit into none.
    other_low, other_high = np.where(left, low, -NOWHERE), np.where(left, NOWHERE, high)
    after, before = np.flatnonzero(left[:-1] & inner), np.flatnonzero(~left[1:] & inner) + 1
    other_low[after], other_high[after] = low[after + 1], high[after + 1]
    other_low[before], other_high[before] = low[before - 1], high[before - 1]
    next_name = np.append(name[1:], name[-1:])
    first = np.zeros(len(name), dtype=bool)
    first[:-1] = left[:-1] & ~left[1:] & inner
    keep = np.ones(len(name), dtype=bool)
    keep[1:] = ~first[:-1]
    return {
        "name": np.where(first, mix(name ^ mix(next_name + np.uint64(turn))), name)[keep],
        "start": start[keep],
        "low": np.minimum(low, other_low)[keep],
        "high": np.maximum(high, other_high)[keep],
        "text": text[keep],
    }


def window_markers(words: np.ndarray, text: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and marker of every window of ``width`` words inside one text."""
    n = len(words)
    if n < width:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    places = np.arange(n)
    symbols = {"name": words, "start": places, "low": places, "high": places + 1, "text": text}
    best = np.zeros(n, dtype=np.uint64)
    for level in range(ROUNDS + 1):
        if level:
            symbols = join_pairs(symbols, level) if level > 1 else join_equal(words, text)
        fits = symbols["high"] - symbols["low"] <= width
        at = symbols["start"][fits]
        value, least, most = np.zeros(n, np.uint64), np.full(n, 127, np.int8), np.full(n, -1, np.int8)
        value[at] = (mix(symbols["name"][fits]) >> np.uint64(3)) | np.uint64(level << 61)
        least[at] = at - symbols["low"][fits]
        most[at] = width - (symbols["high"][fits] - at)
        for back in range(width):
            allowed = (least[back:] <= back) & (back <= most[back:])
            np.maximum(best[: n - back], np.where(allowed, value[back:], np.uint64(0)), out=best[: n - back])
    at = np.flatnonzero(text[: n - width + 1] == text[width - 1 :])
    return at, best[at]


def remove_repeated_passages(
    docs: DataFrame, width: int = 13, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: id, ``n_words``, ``n_removed`` and ``kept``, the other words joined by spaces.

    A word goes if a window of ``width`` words around it also starts in a
    document with a smaller id. Windows are judged on the texts as given.
    """
    space = Workspace(docs.sparkSession, "passages")
    docs = docs.select(id_col, text_col)
    parts = parts_for(docs, text_col)

    def symbols(block: TextBlock, _: pa.RecordBatch) -> Runs:
        words, text = _word_hashes(block)
        at, markers = window_markers(words, text, width)
        first, length = cut_runs(markers, text[at])
        begin = at[first]
        whole = span_hashes(prefix_hashes(words), begin, begin + length + width - 1)
        return Runs(markers[first], whole, text[begin], begin - _first_words(text, len(block))[text[begin]], length)

    def single_windows(block: TextBlock, rows: pa.RecordBatch) -> Runs:
        words, text = _word_hashes(block)
        doc, start = run_windows(rows)
        begin = start + _first_words(text, len(block))[doc]
        key = span_hashes(prefix_hashes(words), begin, begin + width)
        return Runs(key, key, doc, start, np.ones(len(key), np.int32))

    def cut(block: TextBlock, of: np.ndarray, runs: dict[str, np.ndarray]) -> dict[str, list]:
        out: dict[str, list] = {"n_words": [], "n_removed": [], "kept": []}
        cuts = np.searchsorted(of, np.arange(len(block) + 1))
        for i in range(len(block)):
            words = block.text(i).split()
            removed, some = 0, slice(cuts[i], cuts[i + 1])
            if cuts[i] < cuts[i + 1]:
                gone = _in_ranges(runs["start"][some], runs["start"][some] + runs["length"][some] + width - 1, len(words))
                removed = int(gone.sum())
                out["kept"].append(b" ".join(compress(words, ~gone)).decode())
            else:
                out["kept"].append(b" ".join(words).decode())
            out["n_words"].append(len(words))
            out["n_removed"].append(removed)
        return out

    found = space.save(repeated_runs(docs, symbols, parts, inside=False), "runs")
    open_runs = with_runs(docs, found.where(~F.col("settled")), id_col, ("start", "length"))
    single = space.save(repeated_runs(open_runs, single_windows, parts, inside=False, single=True).where("settled"), "windows")
    repeats = found.where("settled").unionByName(single)
    judged = with_runs(docs, repeats, id_col, ("start", "length"), "left")
    return apply_to_texts(judged, cut, id_col, "n_words long, n_removed long, kept string")


def _first_words(text: np.ndarray, n: int) -> np.ndarray:
    return np.searchsorted(text, np.arange(n))


def _in_ranges(starts: np.ndarray, ends: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` places lie in some [start, end)."""
    change = np.bincount(starts, minlength=n + 1)[: n + 1] - np.bincount(ends, minlength=n + 1)[: n + 1]
    return np.cumsum(change)[:n] > 0
