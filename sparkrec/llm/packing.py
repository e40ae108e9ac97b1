"""Packing of tokenised documents into training sequences of balanced attention cost."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkrec.llm.shingles import values
from sparkrec.llm.tokens import Encoder, read_tokenizer

#: Sequences that are balanced against each other at a time; bounds a task's memory.
POOL = 1024

SCHEMA = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()),
                    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])


class Piece:
    """Ids ``start`` to ``start + length`` of a document that holds ``of`` ids; ``ids`` are this piece's bytes."""

    __slots__ = ("doc", "start", "ids", "of")

    def __init__(self, doc, start: int, ids: bytes, of: int):
        self.doc, self.start, self.ids, self.of = doc, start, ids, of

    def __len__(self) -> int:
        return len(self.ids) // 4

    def cut(self, n: int) -> tuple[Piece, Piece]:
        return Piece(self.doc, self.start, self.ids[:4 * n], self.of), Piece(self.doc, self.start + n, self.ids[4 * n:], self.of)


def cost(tokens: np.ndarray | int, length: int):
    """Estimated cost of a document in a sequence: linear layers, plus attention within the document."""
    return tokens + tokens * tokens / length


def balanced(pieces: list[Piece], length: int) -> tuple[list[list[Piece]], list[Piece]]:
    """Full sequences from pieces shorter than ``length``, and what is left of them, less than one sequence.

    Documents go in order of size, the longest first, each to the sequence of
    the lowest cost that has room for it.  Those that fit nowhere are cut to
    fill the gaps.
    """
    pieces = sorted(pieces, key=len, reverse=True)
    n = sum(map(len, pieces)) // length
    sequences: list[list[Piece]] = [[] for _ in range(n)]
    room, costs, rest = np.full(n, length), np.zeros(n), []
    for piece in pieces:
        size = len(piece)
        at = int(np.where(room >= size, costs, np.inf).argmin()) if n else -1
        if at < 0 or room[at] < size:
            rest.append(piece)
            continue
        sequences[at].append(piece)
        room[at] -= size
        costs[at] += cost(size, length)
    for at in np.argsort(costs, kind="stable"):
        while room[at]:
            piece = rest.pop()
            if len(piece) > room[at]:
                piece, more = piece.cut(int(room[at]))
                rest.append(more)
            sequences[at].append(piece)
            room[at] -= len(piece)
    return sequences, rest


def powers_of_two(pieces: list[Piece]) -> Iterator[list[Piece]]:
    """The last pieces of a task as sequences whose lengths are powers of two, which need no padding."""
    left = sum(map(len, pieces))
    pieces = pieces[::-1]
    while left:
        want, sequence = 1 << (left.bit_length() - 1), []
        left -= want
        while want:
            piece = pieces.pop()
            if len(piece) > want:
                piece, more = piece.cut(want)
                pieces.append(more)
            sequence.append(piece)
            want -= len(piece)
        yield sequence


def sequences_of(documents: Iterator[tuple], length: int) -> Iterator[list[Piece]]:
    """Sequences of documents given as (id, bytes of all ids)."""
    pool, held = [], 0
    for doc, ids in documents:
        rest = Piece(doc, 0, ids, len(ids) // 4)
        while len(rest) >= length:
            whole, rest = rest.cut(length)
            yield [whole]
        if len(rest):
            pool.append(rest)
            held += len(rest)
        if held >= POOL * length:
            full, pool = balanced(pool, length)
            held = sum(map(len, pool))
            yield from full
    full, pool = balanced(pool, length)
    yield from full
    yield from powers_of_two(pool)


def pack(docs: DataFrame, tokenizer_path: str, *, id_col: str = "doc_id", text_col: str = "text",
         length: int = 1024, separator: int = 0) -> DataFrame:
    """Packs every document, followed by the id ``separator``, into sequences of at most ``length`` tokens.

    Returns one row per piece: ``doc_id``; ``start``, ``length`` and
    ``ids_crc32`` of its ids; ``doc_tokens``, the document's ids in all;
    ``sequence_id`` and ``offset``, its place.  A null or empty text is its
    separator alone; rows with repeated or null ids are documents of their own.

    Each task packs the rows it reads, without a shuffle.  Only its last few
    sequences are shorter than ``length``, and those hold a power of two.
    """
    tokenizer = read_tokenizer(tokenizer_path)
    end = np.array([separator], "<u4").tobytes()

    def run(batches):
        encoder = Encoder(tokenizer)

        def documents():
            for batch in batches:
                for doc, ids in zip(values(batch.column(0)), encoder.encode(batch.column(1)), strict=True):
                    yield doc, ids.astype("<u4").tobytes() + end

        sequence, rows = TaskContext.get().partitionId() << 40, []
        for pieces in sequences_of(documents(), length):
            offset = 0
            for p in pieces:
                rows.append((p.doc, p.start, len(p), zlib.crc32(p.ids), p.of, sequence, offset))
                offset += len(p)
            sequence += 1
            if len(rows) > 50_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], schema=SCHEMA)
                rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], schema=SCHEMA)

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        run, ", ".join(f"{f.name} long" for f in SCHEMA))
