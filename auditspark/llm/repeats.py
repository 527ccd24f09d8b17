"""Find repeated windows of a corpus without comparing every window.

Texts are cut into runs of windows: neighbours that contain the same marker, a
piece of content picked by the content alone, so equal windows always carry
equal markers. Only runs travel. Runs that agree as a whole are settled at once:
all but those of the first document repeat it. What is left, the first run of
each variant where one marker has several, is compared in detail by the caller.

A task settles equal runs among its own texts before it sends them, so even
content that every document holds reaches the grouping task once per few
megabytes of input, not once per document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditspark.llm.words import TextBlock, mix, text_blocks
from auditspark.llm.workspace import extended

PART_CHARS = 10_000_000
LONGEST_RUN = 4096


@dataclass
class Runs:
    """Runs of windows: marker, hash of all their content, document, first window and number of windows."""

    key: np.ndarray
    whole: np.ndarray
    doc: np.ndarray
    start: np.ndarray
    length: np.ndarray

    def __getitem__(self, rows: np.ndarray) -> Runs:
        return Runs(*(getattr(self, f.name)[rows] for f in fields(self)))


KINDS = {"key": np.uint64, "whole": np.uint64, "doc": np.int64, "start": np.uint32, "length": np.uint16}
PACKED = "part int, settled boolean, " + ", ".join(f"{name} binary" for name in KINDS)
# The key and how many variants it has are given for runs to compare only.
FOUND = "doc long, start long, length int, key long, variants int, settled boolean"


def join_runs(runs: list[Runs]) -> Runs:
    return Runs(*(np.concatenate([getattr(r, name) for r in runs] or [np.zeros(0, kind)]) for name, kind in KINDS.items()))


def cut_runs(markers: np.ndarray, text: np.ndarray, last: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """First window and length of each run of equal markers inside one text.

    ``last`` flags windows that their marker's place leaves with the next
    window; cutting there keeps a text that repeats itself in separate runs.
    """
    if not len(markers):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    new = np.concatenate([[True], (markers[1:] != markers[:-1]) | (text[1:] != text[:-1])])
    if last is not None:
        new[1:] |= last[:-1]
    first = np.flatnonzero(new)
    length = np.diff(np.append(first, len(markers)))
    pieces = -(-length // LONGEST_RUN)
    at = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    start = np.repeat(first, pieces) + at * LONGEST_RUN
    return start, np.minimum(LONGEST_RUN, np.repeat(first + length, pieces) - start)


def join_windows(runs: Runs) -> Runs:
    """Single windows as runs of neighbours."""
    r = runs[np.lexsort((runs.start, runs.doc))]
    first, length = cut_runs(r.start.astype(np.int64) - np.arange(len(r.start)), r.doc)
    r = r[first]
    r.length = length
    return r


def settle(runs: Runs, inside: bool) -> np.ndarray:
    """Which runs repeat an equal one of a smaller document, or ``inside`` one document an earlier one."""
    n = len(runs.key)
    order = np.lexsort((runs.start, runs.doc, runs.whole, runs.key))
    r = runs[order]
    new = np.ones(n, dtype=bool)
    new[1:] = (r.key[1:] != r.key[:-1]) | (r.whole[1:] != r.whole[:-1])
    first = np.flatnonzero(new)[np.cumsum(new) - 1] if n else np.zeros(0, np.int64)
    later = ~new if inside else r.doc > r.doc[first]
    out = np.zeros(n, dtype=bool)
    out[order[later]] = True
    return out


def parts_for(docs: DataFrame, text_col: str) -> int:
    """How many parts to group in, so that one part's runs fit a task at any input size."""
    chars = docs.agg(F.sum(F.length(text_col).cast("long"))).first()[0] or 0
    return 1 + chars // PART_CHARS


def repeated_runs(
    docs: DataFrame,
    find: Callable[[TextBlock, pa.RecordBatch], Runs],
    parts: int,
    inside: bool,
    single: bool = False,
) -> DataFrame:
    """Runs that repeat earlier ones (``settled``), and runs to compare in detail.

    With ``single``, every run is one window and its key is the hash of its
    content, so neither the length nor a second hash has to travel. Windows
    settled inside a task leave it as runs of neighbours.

    ``docs`` has id and text first; ``find`` gets a block of texts and their
    rows and returns runs whose ``doc`` is the text's number in the block.
    """

    def pack(runs: Runs, settled: bool) -> Iterator[pa.RecordBatch]:
        part = (runs.key >> np.uint64(20)) % np.uint64(parts)
        if settled:
            # These need no grouping. They stay together in some part, so a frequent marker doesn't fill its own.
            part = np.repeat(mix(runs.doc[:1].astype(np.uint64)) % np.uint64(parts), len(part))
        order = np.argsort(part, kind="stable")
        filled, first = np.unique(part[order], return_index=True)
        rows = list(zip(filled.tolist(), np.split(order, first)[1:]))
        unsent = ("whole",) if settled else ("whole", "length")
        columns = [
            pa.array(
                [b"" if single and name in unsent else getattr(runs, name)[at].astype(kind).tobytes() for _, at in rows],
                pa.binary(),
            )
            for name, kind in KINDS.items()
        ]
        yield pa.RecordBatch.from_arrays(
            [pa.array([p for p, _ in rows], pa.int32()), pa.array([settled] * len(rows), pa.bool_()), *columns],
            names=["part", "settled", *KINDS],
        )

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, held = [], 0

        def flush() -> Iterator[pa.RecordBatch]:
            runs = join_runs(waiting)
            repeats = settle(runs, inside)
            yield from pack(join_windows(runs[repeats]) if single else runs[repeats], True)
            yield from pack(runs[~repeats], False)

        for batch in batches:
            for block in text_blocks(batch.column(1)):
                rows = batch.slice(block.first, len(block))
                runs = find(block, rows)
                ids = np.asarray(rows.column(0).fill_null(-1), dtype=np.int64)
                runs.doc = ids[runs.doc]
                waiting.append(runs)
                held += len(runs.key)
                if held > 500_000:
                    yield from flush()
                    waiting, held = [], 0
        if waiting:
            yield from flush()

    def group(table: pa.Table) -> pa.Table:
        def unpack(settled: bool) -> Runs:
            # One column after the other, so that the group's bytes are held twice in one column only.
            rows = table.filter(pc.equal(table.column("settled"), settled))
            found = {name: np.frombuffer(b"".join(rows.column(name).to_pylist()), kind) for name, kind in KINDS.items()}
            if single:
                found["whole"] = found["key"]
                if not settled:
                    found["length"] = np.ones(len(found["key"]), np.uint16)
            return Runs(**found)

        done, runs = unpack(True), unpack(False)
        repeats = settle(runs, inside)
        left = runs[~repeats]
        # A marker needs a closer look only where it has variants.
        order = np.lexsort((left.whole, left.key))
        left = left[order]
        key, whole = left.key, left.whole
        first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else np.zeros(0, np.int64)
        last = np.append(first[1:], len(key)) - 1
        varied = np.repeat(whole[first] != whole[last], last - first + 1) if len(key) else np.zeros(0, bool)
        variants = np.repeat(last - first + 1, last - first + 1)[varied] if len(key) else np.zeros(0, np.int64)
        left = left[varied]
        out = join_runs([done, runs[repeats], left])
        settled = np.arange(len(out.key)) < len(out.key) - len(left.key)
        return pa.table(
            {
                "doc": out.doc,
                "start": out.start.astype(np.int64),
                "length": out.length.astype(np.int32),
                "key": np.where(settled, np.uint64(0), out.key).view(np.int64),
                "variants": np.concatenate([np.zeros(len(out.key) - len(variants), np.int64), variants]).astype(np.int32),
                "settled": settled,
            }
        )

    return docs.mapInArrow(send, PACKED).groupBy("part").applyInArrow(group, FOUND)


def with_runs(docs: DataFrame, runs: DataFrame, id_col: str, columns: tuple[str, ...], how: str = "inner") -> DataFrame:
    """Documents with their runs as one array of structs ``runs``."""
    per_doc = runs.groupBy("doc").agg(F.collect_list(F.struct(*columns)).alias("runs"))
    return docs.join(per_doc, docs[id_col] == per_doc["doc"], how).drop("doc")


def run_arrays(rows: pa.RecordBatch) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """The row of each run of a ``runs`` column, and the runs' fields."""
    column = rows.column(rows.schema.get_field_index("runs"))
    counts = np.asarray(column.value_lengths().fill_null(0), dtype=np.int64)
    flat = column.flatten()
    return np.repeat(np.arange(len(counts)), counts), {
        field.name: np.asarray(flat.field(i)) for i, field in enumerate(flat.type)
    }


def run_windows(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The row and the place of every single window in a ``runs`` column."""
    of, runs = run_arrays(rows)
    length = runs["length"].astype(np.int64)
    first = np.repeat(runs["start"] - np.cumsum(length) + length, length)
    return np.repeat(of, length), first + np.arange(len(first))


def apply_to_texts(
    docs: DataFrame, cut: Callable[[TextBlock, np.ndarray, dict[str, np.ndarray]], dict[str, list]], id_col: str, out: str
) -> DataFrame:
    """One row per document: its id and what ``cut`` makes of its text and runs, with the fields ``out``."""
    schema = extended(docs.select(id_col), out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                rows = batch.slice(block.first, len(block))
                made = cut(block, *run_arrays(rows))
                columns = [x if isinstance(x, pa.Array) else pa.array(x) for x in made.values()]
                yield pa.RecordBatch.from_arrays([rows.column(0), *columns], names=schema.names)

    return docs.mapInArrow(run, schema)
