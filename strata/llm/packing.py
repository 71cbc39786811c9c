"""Packs tokenised documents into fixed-length training sequences.

Every partition packs its own documents online: it keeps a fixed number of
open windows, puts each piece where it fits best, and emits the fullest window
when none has room. What is still open at the end is merged into full
sequences. Nothing is shuffled, and memory is bounded by the open windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from strata.llm.tokens import document_ids, load_encoding

#: Sequence ids of one partition start at a multiple of this.
IDS_PER_PARTITION = 1 << 33


@dataclass
class Piece:
    doc_id: object
    start: int
    ids: np.ndarray
    doc_tokens: int

    def cut(self, size: int) -> tuple[Piece, Piece]:
        return (
            Piece(self.doc_id, self.start, self.ids[:size], self.doc_tokens),
            Piece(self.doc_id, self.start + size, self.ids[size:], self.doc_tokens),
        )


@dataclass
class Window:
    free: int
    pieces: list[Piece] = field(default_factory=list)

    def put(self, piece: Piece) -> None:
        self.pieces.append(piece)
        self.free -= len(piece.ids)


class Packer:
    """Bounded-space best-fit packing of one partition; finished sequences gather in ``done``."""

    def __init__(self, length: int, open_windows: int, min_piece: int):
        self.length, self.open_windows, self.min_piece = length, open_windows, min_piece
        self.open: list[Window] = []
        self.done: list[list[Piece]] = []

    def add(self, piece: Piece) -> None:
        while len(piece.ids) >= self.length:
            full, piece = piece.cut(self.length)
            self.done.append([full])
        while len(piece.ids):
            fitting = [w for w in self.open if w.free >= len(piece.ids)]
            if fitting:
                best = min(fitting, key=lambda w: w.free)
                best.put(piece)
                if not best.free:
                    self._emit(best)
                return
            if len(self.open) == self.open_windows:
                fullest = min(self.open, key=lambda w: w.free)
                if fullest.free >= self.min_piece:  # worth a cut rather than padding
                    head, piece = piece.cut(fullest.free)
                    fullest.put(head)
                self._emit(fullest)
            else:
                self.open.append(Window(self.length))

    def _emit(self, window: Window) -> None:
        self.open.remove(window)
        self.done.append(window.pieces)

    def finish(self) -> None:
        """Merges the open windows: full sequences, then one per binary digit of the rest."""
        left = [p for w in sorted(self.open, key=lambda w: w.free) for p in w.pieces]
        self.open = []
        total = sum(len(p.ids) for p in left)
        sizes = [self.length] * (total // self.length)
        rest = total % self.length
        sizes += [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]
        left.reverse()
        for size in sizes:
            window = Window(size)
            while window.free:
                piece = left.pop()
                if len(piece.ids) > window.free:
                    piece, later = piece.cut(window.free)
                    left.append(later)
                window.put(piece)
            self.done.append(window.pieces)


def pack(
    docs: DataFrame, tokenizer_file: str, length: int = 1024, end_id: int = 0, open_windows: int = 32, min_piece: int = 32
) -> DataFrame:
    """One row per piece of a document: where it starts, its sequence, its offset there, its token ids.

    docs needs ``doc_id`` and ``text``; other columns are ignored. Each document
    is its token ids followed by ``end_id``, so a null or empty text is one
    token. Repeated rows are packed like any others. Every id lies in exactly
    one piece and the pieces of a sequence leave no gap. A sequence holds
    ``length`` tokens, or up to ``min_piece`` - 1 fewer where a cut would leave
    a scrap; a partition's last ones may be shorter, each a power of two.
    ``tokens`` holds the ids as little-endian unsigned 32-bit integers.
    """
    schema = T.StructType(
        [
            T.StructField("doc_id", docs.schema["doc_id"].dataType),
            T.StructField("start", T.LongType()),
            T.StructField("length", T.LongType()),
            T.StructField("doc_tokens", T.LongType()),
            T.StructField("sequence_id", T.LongType()),
            T.StructField("offset", T.LongType()),
            T.StructField("tokens", T.BinaryType()),
        ]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(tokenizer_file)
        packer = Packer(length, open_windows, min_piece)
        next_id = TaskContext.get().partitionId() * IDS_PER_PARTITION
        id_type = pa.null()

        def flush() -> pa.RecordBatch:
            nonlocal next_id
            rows: list[tuple] = []
            for pieces in packer.done:
                offset = 0
                for p in pieces:
                    rows.append((p.doc_id, p.start, len(p.ids), p.doc_tokens, next_id, offset, p.ids.tobytes()))
                    offset += len(p.ids)
                next_id += 1
            packer.done = []
            columns = list(zip(*rows)) or [[]] * 7
            kinds = [id_type, *[pa.int64()] * 5, pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=schema.names)

        for batch in batches:
            id_type = batch.schema.field(0).type
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = document_ids(encoding, text.as_py(), end_id)
                packer.add(Piece(doc_id, 0, ids, len(ids)))
                if len(packer.done) >= 4096:
                    yield flush()
            yield flush()
        packer.finish()
        if packer.done:
            yield flush()

    return docs.select("doc_id", "text").mapInArrow(run, schema)
