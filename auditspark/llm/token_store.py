"""Store the token ids of documents in binary files that give direct access to any token.

Ids are held as directly addressable codes. The lowest byte of every id lies in
the first level of chunks; a bitmap tells which ids go on, and their next bytes
lie, close together, in the second level, and so on. A directory of ranks, one
entry per 512 ids, turns a place in one level into its place in the next. So
any token, or any stretch of tokens, is read with one look into each level and
without decoding what lies before it.

Documents are dealt out by ranges of their ids, so files follow each other in
ascending order. Each task writes files of bounded size under names of its own
and lists them in a table; a repeated task lists new files, and those of a lost
one are never read. The number of tokens before each file comes from that table.

Defined results: a null or empty text has the end id alone; documents without an
id come first; documents with equal ids follow each other in order of their text;
an empty table gives no files and an empty table of documents.
"""

from __future__ import annotations

import os
import posixpath
import re
from collections.abc import Iterator
from functools import lru_cache
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditspark.llm.workspace import Workspace
from auditspark.operators.ranking import prefix_sums

MAGIC = b"TOKENS01"
RANKED = 512
FILE_TOKENS = 4_000_000
SLICE_BYTES = 4 << 20
CACHED_WORDS = 1_000_000
CACHED_LENGTH = 64
WORDS_AT_ONCE = 2000


def _padded(array: np.ndarray) -> bytes:
    data = array.tobytes()
    return data + bytes(-len(data) % 8)


def pack_tokens(doc_ids: list[int | None], ends: np.ndarray, ids: np.ndarray) -> bytes:
    """One file: documents, given by where each one's tokens end, and the levels of their ids."""
    levels, counts, rest = [], [], ids.astype(np.uint32, copy=False)
    while len(rest) or not counts:
        more = rest > 255
        bits = np.packbits(more, bitorder="little")
        set_bits = np.add.reduceat(np.bitwise_count(bits), np.arange(0, len(bits), RANKED // 8), dtype="<i8") if len(bits) else []
        levels += [np.cumsum([0, *set_bits], dtype="<i8"), bits, rest.astype(np.uint8)]
        counts.append(len(rest))
        rest = rest[more] >> np.uint32(8)
    known = np.array([i is not None for i in doc_ids], dtype=np.uint8)
    numbers = np.array([i or 0 for i in doc_ids], dtype="<i8")
    head = np.array([len(doc_ids), len(counts), *counts], dtype="<i8")
    return MAGIC + b"".join(map(_padded, [head, known, numbers, np.asarray(ends, dtype="<i8"), *levels]))


class TokenFile:
    """Read access to one file's bytes, which may be memory-mapped."""

    def __init__(self, data: bytes | memoryview):
        if bytes(data[:8]) != MAGIC:
            raise ValueError("not a token file")
        self._data, self._at = data, 8
        n_docs, n_levels = self._take("<i8", 2, pad=False)
        counts = self._take("<i8", int(n_levels))
        self._known = self._take(np.uint8, int(n_docs))
        self._numbers, self.ends = self._take("<i8", int(n_docs)), self._take("<i8", int(n_docs))
        self._levels = []
        for count in counts.tolist():
            ranks = self._take("<i8", -(-count // RANKED) + 1)
            self._levels.append((ranks, self._take(np.uint8, -(-count // 8)), self._take(np.uint8, count)))

    def _take(self, kind: object, count: int, pad: bool = True) -> np.ndarray:
        found = np.frombuffer(self._data, dtype=kind, count=count, offset=self._at)
        self._at += found.nbytes + (-found.nbytes % 8 if pad else 0)
        return found

    def __len__(self) -> int:
        return len(self._levels[0][2])

    @property
    def doc_ids(self) -> list[int | None]:
        return [i if k else None for i, k in zip(self._numbers.tolist(), self._known.tolist())]

    def tokens(self, start: int, end: int) -> np.ndarray:
        """The ids in places ``start`` to ``end`` - 1, wherever those lie."""
        out, at = np.zeros(max(0, end - start), dtype="<u4"), None
        for level, (ranks, more, chunks) in enumerate(self._levels):
            found = chunks[start:end].astype(np.uint32) << np.uint32(8 * level)
            if at is None:
                out[:], at = found, np.arange(len(found))
            else:
                out[at] |= found
            if not len(found):
                break
            # Bits from the last ranked place on; the first ones lead up to ``start``.
            block = start // RANKED
            bits = np.unpackbits(more[block * RANKED // 8 : -(-end // 8)], bitorder="little")
            before, here = bits[: start - block * RANKED], bits[start - block * RANKED : end - block * RANKED]
            at = at[here.astype(bool)]
            start = int(ranks[block]) + int(before.sum())
            end = start + len(at)
        return out

    def token(self, place: int) -> int:
        """The id in one place."""
        return int(self.tokens(place, place + 1)[0])

    def document(self, k: int) -> np.ndarray:
        """The ids of document ``k`` of this file."""
        return self.tokens(int(self.ends[k - 1]) if k else 0, int(self.ends[k]))


class WordEncoder:
    """Encode texts with a vocabulary whose tokens never span white space; words that come again are looked up."""

    def __init__(self, vocabulary: str, end_id: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(vocabulary)
        if self._ids("a b") != self._ids("a") + self._ids("b"):
            raise ValueError("the vocabulary has tokens for white space; texts can't be cut there")
        # Where case or a full stop after a word makes no difference, there are far fewer distinct words.
        self.lower = self._ids("aBc") == self._ids("abc")
        self.apart = all(self._ids(f"ab{sign}") == self._ids("ab") + self._ids(sign) for sign in ".,")
        self.end = np.uint32(end_id).tobytes()
        self.known: dict[str, bytes] = {}

    def _ids(self, text: str) -> list[int]:
        return self.library.encode(text, add_special_tokens=False).ids

    def learn(self, words: list[str]) -> dict[str, bytes]:
        """Encode words many at a time, and tell by its place which word each token is of."""
        found = {}
        for i in range(0, len(words), WORDS_AT_ONCE):
            some = words[i : i + WORDS_AT_ONCE]
            code = self.library.encode(" ".join(some), add_special_tokens=False)
            starts = np.cumsum([0, *(len(word) + 1 for word in some)])
            places = np.array([start for start, _ in code.offsets], dtype=np.int64)
            cuts = (np.searchsorted(places, starts) * 4).tolist()
            ids = np.array(code.ids, dtype="<u4").tobytes()
            found.update((word, ids[a:b]) for word, a, b in zip(some, cuts, cuts[1:]))
        return found

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Each text's ids and the end id, as packed 32-bit integers."""
        texts = pc.fill_null(texts, "")
        if self.lower:
            # Case does count in special tokens, and where a capital and an accent would join.
            texts = pc.if_else(pc.match_substring_regex(texts, r"<\||[A-Z]\pM"), texts, pc.ascii_lower(texts))
        if self.apart:
            for sign in ".,":
                texts = pc.replace_substring_regex(texts, f"([a-z])\\{sign}", f"\\1 {sign}")
        split = pc.ascii_split_whitespace(texts)
        words = split.flatten().dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        found = self.learn([word for word in distinct if word not in self.known])
        parts = [self.known[word] if word in self.known else found[word] for word in distinct]
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        self.known.update((word, ids) for word, ids in found.items() if len(word) <= CACHED_LENGTH)
        order = words.indices.to_numpy(zero_copy_only=False).tolist()
        ends = np.cumsum(pc.list_value_length(split).to_numpy(zero_copy_only=False)).tolist()
        return [b"".join([parts[k] for k in order[i:j]]) + self.end for i, j in zip([0, *ends], ends)]


@lru_cache(maxsize=1)
def worker_encoder(vocabulary: str, end_id: int) -> WordEncoder:
    """One encoder for all tasks of a Python worker, so that they share known words."""
    return WordEncoder(vocabulary, end_id)


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """A file system and a path in it; ``file:/x`` is written ``file:///x`` there."""
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", path))


def _text_slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Cut a batch of (id, text) into slices of about ``SLICE_BYTES`` of text."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False))
    i = 0
    while i < batch.num_rows:
        limit = (sizes[i - 1] if i else 0) + SLICE_BYTES
        j = max(i + 1, int(np.searchsorted(sizes, limit, side="right")))
        yield batch.slice(i, j - i)
        i = j


def write_tokens(
    docs: DataFrame, vocabulary: str, end_id: int, space: Workspace, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode all texts and write their ids in ascending order of ``id_col``.

    Returns the table of files: ``file``, its place (``part``, ``number``), its
    ``n_docs`` and ``n_tokens``, and ``start``, the number of tokens before it.
    """
    folder = f"{space.root}/tokens"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = worker_encoder(vocabulary, end_id), TaskContext.get().partitionId()
        system, base = _open(folder)
        system.create_dir(base, recursive=True)
        number, waiting, doc_ids, ids = 0, 0, [], []

        def write() -> pa.RecordBatch:
            name, tokens = f"{part:08d}-{number:05d}-{uuid4().hex}.tokens", np.frombuffer(b"".join(ids), dtype="<u4")
            with system.open_output_stream(posixpath.join(base, name)) as out:
                out.write(pack_tokens(doc_ids, np.cumsum([len(x) // 4 for x in ids]), tokens))
            row = {"file": f"{folder}/{name}", "part": part, "number": number, "n_docs": len(doc_ids), "n_tokens": len(tokens)}
            return pa.RecordBatch.from_pylist([row])

        for batch in batches:
            for rows in _text_slices(batch):
                found = encoder.encode(rows.column(1))
                doc_ids += rows.column(0).to_pylist()
                ids += found
                waiting += sum(map(len, found)) // 4
                if waiting >= FILE_TOKENS:
                    yield write()
                    number, waiting, doc_ids, ids = number + 1, 0, [], []
        if doc_ids:
            yield write()

    ordered = docs.select(F.col(id_col).cast("long"), text_col).repartitionByRange(id_col).sortWithinPartitions(id_col, text_col)
    files = ordered.mapInArrow(run, "file string, part long, number long, n_docs long, n_tokens long")
    return prefix_sums(space.save(files, "token-files"), ["part", "number"], ["n_tokens"]).withColumnRenamed("n_tokens_before", "start")


def read_tokens(files: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """One row per stored document: its id, ``start`` (tokens of all documents before it), ``n_tokens``, and
    ``tokens``, its ids as little-endian unsigned 32-bit integers."""
    names = [id_col, "start", "n_tokens", "tokens"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                system, path = _open(row["file"])
                with system.open_input_file(path) as source:
                    stored = TokenFile(source.read())
                ends, doc_ids = stored.ends, stored.doc_ids
                starts = np.concatenate([[0], ends[:-1]])
                for i in range(0, len(ends), 1000):
                    j = min(i + 1000, len(ends))
                    tokens = [stored.document(k).tobytes() for k in range(i, j)]
                    columns = [
                        pa.array(doc_ids[i:j], pa.int64()),
                        pa.array(starts[i:j] + row["start"]),
                        pa.array((ends - starts)[i:j]),
                        pa.array(tokens, pa.binary()),
                    ]
                    yield pa.RecordBatch.from_arrays(columns, names=names)

    schema = f"`{id_col}` long, start long, n_tokens long, tokens binary"
    # The table of files is tiny; dealt out anew, every task reads a few files.
    tasks = min(files.count(), 4 * files.sparkSession.sparkContext.defaultParallelism)
    return files.select("file", "start").repartition(max(1, tasks)).mapInArrow(run, schema)
