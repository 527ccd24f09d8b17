"""Encode and decode texts with a merge-type SentencePiece vocabulary.

Each text is cut around line feeds, where a space follows another character, and
between a word and punctuation that no piece joins to a letter: no piece of the
vocabulary spans such a place, so the parts merge independently and a part that
comes again is looked up. A part is merged by an agenda of adjacent symbol
pairs: the pair whose joined piece has the highest score goes first, the
leftmost among equals. Every new part of an Arrow batch is checked against the
sentencepiece library, whose ids stand if the two ever differ.

Defined results: a null or empty text has the end id alone; repeated rows and
ids give one row each; an empty table gives an empty table. Literal U+2581
characters decode to spaces, as in the library.
"""

from __future__ import annotations

import re
import string
from array import array
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from auditspark.llm.workspace import extended

SPACE_MARK = "▁"
LETTER = r"[^\W\d_]"
CACHED_PARTS = 1_000_000
CACHED_LENGTH = 64


class Codec:
    """A SentencePiece model file's vocabulary, given as the file's bytes."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.library = lib = sentencepiece.SentencePieceProcessor(model_proto=model)
        if lib.decode(lib.encode("  a  b ")) != "  a  b ":
            raise ValueError("the model changes white space; only models that keep texts as they are can be used")
        size = range(lib.get_piece_size())
        special = [i for i in size if lib.is_control(i) or lib.is_unknown(i) or lib.is_byte(i)]
        self.pieces = [lib.id_to_piece(i) for i in size]
        self.bytes = {int(self.pieces[i][3:-1], 16): i for i in special if lib.is_byte(i)}
        self.byte_of = {i: b for b, i in self.bytes.items()}
        self.silent = set(special) - set(self.byte_of)
        self.ids = {self.pieces[i]: i for i in set(size) - set(special)}
        self.scores = {piece: lib.get_score(i) for piece, i in self.ids.items()}
        if any(SPACE_MARK in piece.lstrip(SPACE_MARK) or "\n" in piece for piece in self.ids):
            raise ValueError("a piece goes on after a space or has a line feed; texts can't be cut there")
        joined = "".join(re.findall(f"{LETTER}(?=([^\\w\\s]))", " ".join(self.ids)))
        apart = "".join(re.escape(c) for c in string.punctuation if c not in joined and c != "_")
        self.parts = re.compile(
            f"{SPACE_MARK}*{LETTER}+(?=[{SPACE_MARK}\n{apart}]|$)|{SPACE_MARK}+[^{SPACE_MARK}\n]*|\n|[^{SPACE_MARK}\n]+"
        )
        self.end, self.unknown = lib.eos_id(), lib.unk_id()
        self.known: dict[str, bytes] = {}
        self.corrected = 0

    def merge(self, part: str) -> list[int]:
        """Ids of a part by the agenda of adjacent pairs."""
        scores, symbols = self.scores, list(part)
        n = len(symbols)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        agenda = [(-scores[pair], i, pair) for i in range(n - 1) if (pair := symbols[i] + symbols[i + 1]) in scores]
        heapify(agenda)
        while agenda:
            _, i, pair = heappop(agenda)
            j = after[i]
            if not symbols[i] or j >= n or symbols[i] + symbols[j] != pair:
                continue
            symbols[i], symbols[j] = pair, ""
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (right := pair + symbols[k]) in scores:
                    heappush(agenda, (-scores[right], i, right))
            if (h := before[i]) >= 0 and (left := symbols[h] + pair) in scores:
                heappush(agenda, (-scores[left], h, left))
        ids: list[int] = []
        for symbol in filter(None, symbols):
            known = self.ids.get(symbol)
            ids += [known] if known is not None else [self.bytes.get(b, self.unknown) for b in symbol.encode()]
        return ids

    def learn(self, parts: list[str]) -> dict[str, bytes]:
        """Merge parts and check them against the library in one call."""
        mine = [self.merge(part) for part in parts]
        # The library puts a space mark before each text; a line feed keeps it apart from other parts.
        marked = [part[0] == SPACE_MARK for part in parts]
        asked = [part[1:] if m else "\n" + part for part, m in zip(parts, marked)]
        theirs = self.library.encode(asked, num_threads=1) if parts else []
        for k, part in enumerate(parts):
            right = theirs[k] if marked[k] else theirs[k][2:]
            if part != SPACE_MARK and mine[k] != right:
                mine[k] = right
                self.corrected += 1
        return {part: array("i", ids).tobytes() for part, ids in zip(parts, mine)}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Each text's ids and the end id, as packed 32-bit integers."""
        if len(self.known) > CACHED_PARTS:
            self.known.clear()
        split = [self.parts.findall(SPACE_MARK + text.replace(" ", SPACE_MARK)) if text else [] for text in texts]
        new = {part for parts in split for part in parts if part not in self.known}
        found = self.learn(list(new))
        self.known.update((part, ids) for part, ids in found.items() if len(part) <= CACHED_LENGTH)
        end = array("i", [self.end]).tobytes()
        out = []
        for parts in split:
            try:
                out.append(b"".join(map(self.known.__getitem__, parts)) + end)
            except KeyError:
                out.append(b"".join(self.known.get(part) or found[part] for part in parts) + end)
        return out

    def decode(self, ids: list[int]) -> str:
        """The text of some ids: pieces joined, bytes read as UTF-8, the leading space mark removed."""
        out, raw = [], bytearray()
        for i in ids:
            if i in self.byte_of:
                raw.append(self.byte_of[i])
                continue
            if raw:
                out.append(raw.decode(errors="replace"))
                raw.clear()
            if i not in self.silent:
                out.append(self.pieces[i])
        out.append(raw.decode(errors="replace"))
        text = "".join(out)
        return (text[1:] if text.startswith(SPACE_MARK) else text).replace(SPACE_MARK, " ")


def _slices(batch: pa.RecordBatch, texts: int) -> Iterator[pa.RecordBatch]:
    for i in range(0, batch.num_rows, texts):
        yield batch.slice(i, texts)


def encode_texts(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id column and ``ids``, the end id included."""
    schema = extended(docs.select(id_col), "ids array<int>")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(model)
        for batch in batches:
            for rows in _slices(batch, 256):
                packed = codec.encode(rows.column(1).to_pylist())
                offsets = np.cumsum([0, *(len(x) // 4 for x in packed)], dtype=np.int32)
                ids = pa.Array.from_buffers(pa.int32(), int(offsets[-1]), [None, pa.py_buffer(b"".join(packed))])
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.ListArray.from_arrays(pa.array(offsets), ids)], names=[id_col, "ids"]
                )

    return docs.select(id_col, text_col).mapInArrow(run, schema)


def decode_ids(encoded: DataFrame, model: bytes, ids_col: str = "ids", out_col: str = "decoded") -> DataFrame:
    """Add the decoded text of an id column; null ids decode to the empty text."""
    schema = extended(encoded, f"`{out_col}` string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import sentencepiece

        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        for batch in batches:
            for rows in _slices(batch, 256):
                column = rows.column(rows.schema.get_field_index(ids_col))
                ids = column.flatten().to_numpy(zero_copy_only=False).tolist()
                ends = np.cumsum(pc.list_value_length(column).fill_null(0)).tolist()
                texts = library.decode([ids[i:j] for i, j in zip([0, *ends], ends)], num_threads=1)
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(texts, pa.string())], names=schema.names)

    return encoded.mapInArrow(run, schema)
