"""Remove byte strings that start earlier in the corpus, found with enhanced suffix arrays.

Texts are cut into runs of windows by the smallest hash among the short strings
in a window, so equal windows meet in one part. Runs that are equal as a whole
are settled there. Of the others, one snippet per variant goes to a suffix
array: its common-prefix intervals are scanned with a stack, and each interval
whose members differ in the byte before them is a maximal repeat, given with all
its occurrences. All but the first of these are removed. A short string that
stands in many surroundings would fill one suffix array with its variants; beyond
``MOST_VARIANTS`` of them, each window is looked up by its own hash instead, which
finds the same repeats and spreads over all tasks.

Defined results: null and empty texts have no bytes; matches never cross
documents; what remains may cut a character in two, so it is binary; an empty
table gives an empty table. Documents with equal ids should not occur; if they
do, their equal strings at equal places don't remove each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditspark.llm.repeats import (
    Runs,
    apply_to_texts,
    cut_runs,
    parts_for,
    repeated_runs,
    run_arrays,
    run_windows,
    with_runs,
)
from auditspark.llm.words import TextBlock, repeated, span_hashes, text_blocks
from auditspark.llm.workspace import Workspace

SEED_BYTES = 20
MOST_VARIANTS = 5000
SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def smallest_ahead(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each value and the ``width`` - 1 after it."""
    out, reach = values, 1
    while reach * 2 <= width:
        out = np.minimum(out[:-reach], out[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(out[: len(out) - rest], out[rest:]) if rest else out


def suffix_array(text: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in the order of their first ``depth`` or more symbols, and each one's common prefix with the one before.

    Symbols are not negative. A few of them are packed into one number to start
    with; then lengths double, and only suffixes that still share their prefix
    with another are sorted again. The names of all lengths give the common
    prefixes from the longest length down.
    """
    n = len(text)
    # Equal names at level k mean equal strings of 2 ** k symbols; 0 stands behind the end.
    names, reach, size = [text + 1], 1, int(text.max()) + 2
    while reach < min(depth, n) and size < 1 << 31:
        ahead = np.zeros(n, dtype=np.int64)
        ahead[: n - reach] = names[-1][reach:]
        names.append(names[-1] * size + ahead)
        reach, size = reach * 2, size * size
    order = np.argsort(names[-1])
    at, ordered, rank = np.arange(n), names[-1][order], np.empty(n, dtype=np.int64)
    while True:
        # A suffix ranks at the first place of those that share its prefix.
        new = np.concatenate([[True], ordered[1:] != ordered[:-1]])
        rank[order[at]] = at[np.flatnonzero(new)[np.cumsum(new) - 1]]
        at = at[~(new & np.append(new[1:], True))]
        if reach >= min(depth, n) or not len(at):
            break
        places = order[at]
        ahead, inside = np.zeros(len(at), dtype=np.int64), places + reach < n
        ahead[inside] = rank[places[inside] + reach] + 1
        pair = rank[places] * (n + 1) + ahead
        again = np.argsort(pair)
        order[at], ordered = places[again], pair[again]
        rank, reach = rank.copy(), reach * 2
        names.append(rank)
    common = np.zeros(n, dtype=np.int64)
    a, b = order[:-1].copy(), order[1:].copy()
    for level in range(len(names) - 1, -1, -1):
        inside = (a < n) & (b < n)
        equal = np.zeros(len(a), dtype=bool)
        equal[inside] = names[level][a[inside]] == names[level][b[inside]]
        step = np.where(equal, 1 << level, 0)
        common[1:] += step
        a += step
        b += step
    return order, common


def maximal_repeats(text: np.ndarray, least: int, depth: int) -> Iterator[tuple[int, np.ndarray]]:
    """Length and all places of every maximal repeat of ``least`` or more symbols.

    Places of an interval share a prefix; it is maximal if what stands before
    them differs (or one of them starts the text), since it can't grow leftwards.
    """
    order, common = suffix_array(text, depth)
    before = np.where(order > 0, text[order - 1], -1)
    deep = np.append(common >= least, False)
    # Between two suffixes with equal counts of changes, all symbols before them are equal.
    changes = np.concatenate([[0], np.cumsum(before[1:] != before[:-1])])
    edges = np.flatnonzero(deep[1:] != deep[:-1]) + 1
    for low, high in zip(edges[::2], edges[1::2]):
        stack: list[tuple[int, int]] = []
        for i in range(low, high + 1):
            value, start = (int(common[i]) if i < high else 0), i - 1
            while stack and stack[-1][0] > value:
                length, start = stack.pop()
                if changes[i - 1] != changes[start] or before[start] < 0:
                    yield length, order[start:i]
            if value and (not stack or stack[-1][0] < value):
                stack.append((value, start))


def repeated_parts(
    doc: np.ndarray, start: np.ndarray, pieces: list[bytes], width: int
) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """The parts of some pieces of text that can hold a repeat: strings of ``width`` bytes whose hash occurs again.

    Variants of one surrounding mostly differ, so this leaves few of their suffixes to sort.
    """
    data = b"".join(pieces)
    offsets = np.concatenate([[0], np.cumsum([len(p) for p in pieces])])
    of = np.repeat(np.arange(len(pieces)), np.diff(offsets))
    at = np.flatnonzero(of[: len(of) - width + 1] == of[width - 1 :])
    prefix = TextBlock(np.frombuffer(data, np.uint8), offsets, 0).byte_hashes()
    at = at[repeated(span_hashes(prefix, at, at + width))]
    first, length = cut_runs(at - np.arange(len(at)), of[at])
    begin = at[first]
    parts = [data[i : i + n + width - 1] for i, n in zip(begin.tolist(), length.tolist())]
    return doc[of[begin]], start[of[begin]] + begin - offsets[of[begin]], parts


def remove_repeated_strings(
    docs: DataFrame, width: int = 100, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: id, ``n_bytes``, ``removed`` (start and end of each removed run) and ``kept``.

    A byte goes if a string of ``width`` bytes around it also starts in a
    document with a smaller id, or earlier in its own. Strings are judged on the
    texts as given, and may overlap.
    """
    space = Workspace(docs.sparkSession, "strings")
    docs = docs.select(id_col, text_col)
    parts = parts_for(docs, text_col)

    def seeds(block: TextBlock, _: pa.RecordBatch) -> Runs:
        n, prefix = len(block.data), block.byte_hashes()
        if n < width:
            none = np.zeros(0, np.int64)
            return Runs(none.astype(np.uint64), none.astype(np.uint64), none, none, none)
        at = np.arange(n - SEED_BYTES + 1)
        hashes = span_hashes(prefix, at, at + SEED_BYTES)
        least = smallest_ahead(hashes, width - SEED_BYTES + 1)
        text = np.repeat(np.arange(len(block)), np.diff(block.offsets))
        whole = np.flatnonzero(text[: n - width + 1] == text[width - 1 :])
        first, length = cut_runs(least[whole], text[whole], hashes[whole] == least[whole])
        begin = whole[first]
        return Runs(
            least[begin],
            span_hashes(prefix, begin, begin + length + width - 1),
            text[begin],
            begin - block.offsets[text[begin]],
            length,
        )

    def single_windows(block: TextBlock, rows: pa.RecordBatch) -> Runs:
        doc, start = run_windows(rows)
        begin = block.offsets[doc] + start
        key = span_hashes(block.byte_hashes(), begin, begin + width)
        return Runs(key, key, doc, start, np.ones(len(key), np.int32))

    def snippets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                rows = batch.slice(block.first, len(block))
                of, runs = run_arrays(rows)
                begin = block.offsets[of] + runs["start"]
                data = block.data.tobytes()
                pieces = [data[i : i + n + width - 1] for i, n in zip(begin.tolist(), runs["length"].tolist())]
                part = (runs["key"].view(np.uint64) >> np.uint64(20)) % np.uint64(parts * 16)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(part.astype(np.int32)),
                        pa.array(np.asarray(rows.column(0).fill_null(-1))[of]),
                        pa.array(runs["start"]),
                        pa.array(pieces, pa.binary()),
                    ],
                    names=["part", "doc", "start", "piece"],
                )

    def compare(table: pa.Table) -> pa.Table:
        doc, start = np.asarray(table.column("doc")), np.asarray(table.column("start"))
        order = np.lexsort((start, doc))
        pieces = table.column("piece").to_pylist()
        doc, start, pieces = repeated_parts(doc[order], start[order], [pieces[i] for i in order], width)
        if not pieces:
            return pa.table({"doc": doc, "start": start, "length": np.zeros(0, np.int32)})
        length = np.array([len(p) for p in pieces])
        begin = np.cumsum(length + 1) - length - 1
        # Each piece ends in a symbol of its own, so no match crosses two.
        text = np.zeros(int((length + 1).sum()), dtype=np.int64)
        text[begin + length] = 256 + np.arange(len(pieces))
        inner = np.ones(len(text), dtype=bool)
        inner[begin + length] = False
        text[inner] = np.frombuffer(b"".join(pieces), np.uint8)
        # Repeats of different lengths overlap; what leaves the task are the places they cover together.
        change = np.zeros(len(text) + 1, dtype=np.int64)
        for size, places in maximal_repeats(text, width, int(length.max())):
            piece = np.searchsorted(begin, places, side="right") - 1
            of, at = doc[piece], start[piece] + places - begin[piece]
            first = np.lexsort((at, of))[0]
            later = places[(of != of[first]) | (at != at[first])]
            change[later] += 1
            change[later + size - width + 1] -= 1
        covered = np.concatenate([[False], np.cumsum(change) > 0])
        edges = np.flatnonzero(covered[1:] != covered[:-1])
        low, high = edges[::2], edges[1::2]
        piece = np.searchsorted(begin, low, side="right") - 1
        return pa.table(
            {"doc": doc[piece], "start": start[piece] + low - begin[piece], "length": (high - low).astype(np.int32)}
        )

    def cut(block: TextBlock, of: np.ndarray, runs: dict[str, np.ndarray]) -> dict[str, list]:
        n = len(block.data)
        begin = block.offsets[of] + runs["start"]
        change = np.bincount(begin, minlength=n + 1) - np.bincount(begin + runs["length"] + width - 1, minlength=n + 1)
        gone = np.cumsum(change)[:n] > 0
        out: dict[str, list] = {"n_bytes": [], "removed": [], "kept": []}
        for i in range(len(block)):
            text, flags = block.data[block.offsets[i] : block.offsets[i + 1]], gone[block.offsets[i] : block.offsets[i + 1]]
            edges = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8)))
            out["n_bytes"].append(len(text))
            out["removed"].append([{"start": int(a), "end": int(b)} for a, b in zip(edges[::2], edges[1::2])])
            out["kept"].append(text[~flags].tobytes())
        return out | {"removed": pa.array(out["removed"], SPANS)}

    found = space.save(repeated_runs(docs, seeds, parts, inside=True), "runs")
    few = F.col("variants") <= MOST_VARIANTS
    varied = with_runs(docs, found.where(~F.col("settled") & few), id_col, ("start", "length", "key"))
    sent = varied.mapInArrow(snippets, "part int, doc long, start long, piece binary")
    maximal = space.save(sent.groupBy("part").applyInArrow(compare, "doc long, start long, length int"), "repeats")
    crowded = with_runs(docs, found.where(~F.col("settled") & ~few), id_col, ("start", "length"))
    single = repeated_runs(crowded, single_windows, parts * 16, inside=True, single=True).where("settled")
    single = space.save(single.select("doc", "start", "length"), "windows")
    repeats = found.where("settled").select("doc", "start", "length").unionByName(maximal).unionByName(single)
    judged = with_runs(docs, repeats, id_col, ("start", "length"), "left")
    return apply_to_texts(judged, cut, id_col, "n_bytes long, removed array<struct<start:long,end:long>>, kept binary")
