"""Packing of tokenised documents into training sequences of a fixed length.

Each partition packs its own documents online. A document's rest, after its full
sequences, goes to the fill level that keeps the sum of squared counts of partly filled
sequences smallest; a level array holds those counts. What is partly filled at the end, or
once ``OPEN_IDS`` ids are held, is poured together, so only one sequence is padded each time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from orchard.llm.text_hashing import slices
from orchard.llm.token_ids import append_end, binary_runs, word_encoder

#: Bytes of text whose ids are held at once.
SLICE_BYTES = 4_000_000
#: Ids in open sequences beyond which they are poured together.
OPEN_IDS = 4_000_000

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


@dataclass
class Piece:
    """Consecutive ids of one document: its id and length, the first id's place in it, the ids."""

    doc_id: int | None
    total: int
    start: int
    ids: np.ndarray


class LevelPacker:
    """Open sequences by fill level, and the choice of level for each new piece."""

    def __init__(self, length: int):
        self.length = length
        self.counts = np.zeros(length + 1, np.int64)
        self.open: list[list[list[Piece]]] = [[] for _ in range(length)]

    def place(self, piece: Piece) -> list[Piece] | None:
        """Put a piece of 1 to ``length - 1`` ids into a sequence; the sequence, if that fills it."""
        size, top = len(piece.ids), self.length
        # Moving one sequence from level h to h + size changes the sum of squares by
        # 2 (count[h + size] - count[h]) + 2, and by one less where h is 0 or the sequence fills up.
        change = 2 * (self.counts[size:] - self.counts[: top - size + 1])
        change[0] -= 1
        change[-1] -= 1
        change[1:][self.counts[1 : top - size + 1] == 0] = np.iinfo(np.int64).max
        level = top - size - int(np.argmin(change[::-1]))  # of equal levels the fullest
        sequence = self.open[level].pop() if level else []
        self.counts[level] -= level > 0
        sequence.append(piece)
        if level + size == top:
            return sequence
        self.open[level + size].append(sequence)
        self.counts[level + size] += 1
        return None

    def open_ids(self) -> int:
        """Ids in open sequences."""
        return int(self.counts @ np.arange(self.length + 1))

    def pour(self) -> Iterator[list[Piece]]:
        """Empty all open sequences into full ones, cutting pieces; the last may stay short."""
        sequence: list[Piece] = []
        room = self.length
        for level in range(self.length - 1, 0, -1):
            for piece in (piece for old in self.open[level] for piece in old):
                at = 0
                while at < len(piece.ids):
                    ids = piece.ids[at : at + room]
                    sequence.append(Piece(piece.doc_id, piece.total, piece.start + at, ids))
                    at, room = at + len(ids), room - len(ids)
                    if not room:
                        yield sequence
                        sequence, room = [], self.length
            self.open[level] = []
        self.counts[:] = 0
        if sequence:
            yield sequence


def pack_documents(documents: DataFrame, tokenizer_path: str, end_id: int, length: int = 2048) -> DataFrame:
    """Pieces of ``documents`` (doc_id, text) in sequences of at most ``length`` ids.

    Every id of every document, its closing ``end_id`` included, lies in exactly one piece.
    A null or empty text is one ``end_id``; repeated rows are packed as often as they come;
    a null id stays null; other columns are ignored. ``ids`` holds the piece's ids as
    little-endian unsigned 32-bit integers, ``start`` its place in the document, ``offset``
    its place in the sequence. Sequence ids are unique and come out alike when a task is
    run again.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, next_id = LevelPacker(length), TaskContext.get().partitionId() << 40
        for batch in batches:
            for part in slices(batch, limit=SLICE_BYTES):
                flat, counts = append_end(*word_encoder(tokenizer_path).encode(part.column("text")), end_id)
                full: list[list[Piece]] = []
                begin = 0
                for doc_id, total in zip(part.column("doc_id").to_pylist(), counts.tolist(), strict=True):
                    ids = flat[begin : begin + total]
                    rest = total - total % length
                    full += [[Piece(doc_id, total, at, ids[at : at + length])] for at in range(0, rest, length)]
                    if rest < total and (done := packer.place(Piece(doc_id, total, rest, ids[rest:].copy()))):
                        full.append(done)
                    begin += total
                if packer.open_ids() > OPEN_IDS:
                    full += packer.pour()
                yield _table(full, next_id)
                next_id += len(full)
        yield _table(list(packer.pour()), next_id)

    return documents.select("doc_id", "text").mapInArrow(pack, PIECES)


def _table(sequences: list[list[Piece]], first_id: int) -> pa.RecordBatch:
    pieces = [piece for sequence in sequences for piece in sequence]
    sizes = np.fromiter((len(p.ids) for p in pieces), np.int64, len(pieces))
    sequence = np.repeat(np.arange(len(sequences)), [len(s) for s in sequences]).astype(np.int64)
    before = np.cumsum(sizes) - sizes
    firsts = np.searchsorted(sequence, sequence)
    return pa.RecordBatch.from_arrays(
        [
            pa.array([p.doc_id for p in pieces], pa.int64()),
            pa.array([p.start for p in pieces], pa.int64()),
            pa.array(sizes),
            binary_runs(np.concatenate([p.ids for p in pieces]) if pieces else np.zeros(0, np.uint32), sizes),
            pa.array([p.total for p in pieces], pa.int64()),
            pa.array(sequence + first_id),
            pa.array(before - before[firsts] if pieces else before),
        ],
        ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
    )
