"""Packing documents into training windows of several lengths.

Every document is tokenised whole.  What fills complete windows of ``SIZES[0]``
tokens is cut off at once; the rest is routed to the tier of the smallest size
that holds it.  A window opens with the longest rest there is and has the size of
its tier; its gap is filled from the shorter tiers, the last piece cut to fit.  Only the end of a task
can't fill a window: it becomes windows of falling powers of two, so no window
needs padding.  Windows of one size are dealt to step groups so that every group
has about the same attention cost (the sum of squared piece lengths).

Packing happens inside the tasks that read the documents: no row is shuffled, no
task holds more than ``POOL_TOKENS`` ids beyond its current document, and a lost
task is simply run again.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from domainlens.llm.tokens import CACHE_WORDS, encoder

SIZES = (4096, 2048, 1024, 512)
POOL_TOKENS = 1 << 21
STEP_WINDOWS = 8


class Piece(NamedTuple):
    doc_id: int
    start: int
    ids: bytes  # four bytes an id
    doc_tokens: int

    def cut(self, n: int) -> tuple[Piece, Piece]:
        return self._replace(ids=self.ids[:4 * n]), self._replace(start=self.start + n, ids=self.ids[4 * n:])


def _tier(piece: Piece) -> int:
    """The smallest size that holds the piece."""
    n = len(piece.ids) // 4
    return max(k for k, size in enumerate(SIZES) if n <= size)


def fill_windows(pieces: list[Piece]) -> tuple[list[list[Piece]], list[Piece]]:
    """Full windows, each of its longest piece's tier, and the pieces that fill none."""
    windows, tiers = [], [[] for _ in SIZES]
    for piece in pieces:
        while len(piece.ids) >= 4 * SIZES[0]:
            whole, piece = piece.cut(SIZES[0])
            windows.append([whole])
        if piece.ids:
            tiers[_tier(piece)].append(piece)
    while any(tiers):
        window, gap = [], next(size for size, tier in zip(SIZES, tiers) if tier)
        while gap and any(tiers):
            fits = [t for t in tiers if t and len(t[-1].ids) <= 4 * gap]
            piece = (fits or [t for t in tiers[::-1] if t])[0].pop()
            if len(piece.ids) > 4 * gap:
                piece, rest = piece.cut(gap)
                tiers[_tier(rest)].append(rest)
            window.append(piece)
            gap -= len(piece.ids) // 4
        if gap:
            return windows, window
        windows.append(window)
    return windows, []


def by_size(windows: list[list[Piece]]) -> list[list[list[Piece]]]:
    """The full windows, those of each size in a list of their own."""
    sizes = [sum(len(p.ids) for p in w) // 4 for w in windows]
    return [[w for w, n in zip(windows, sizes) if n == size] for size in SIZES]


def split_tail(pieces: list[Piece]) -> list[list[Piece]]:
    """Windows of falling powers of two that hold exactly these pieces."""
    left, windows = sum(len(p.ids) for p in pieces) // 4, []
    pieces = pieces[::-1]
    while left:
        gap = 1 << (left.bit_length() - 1)
        left -= gap
        windows.append([])
        while gap:
            piece = pieces.pop()
            if len(piece.ids) > 4 * gap:
                piece, rest = piece.cut(gap)
                pieces.append(rest)
            windows[-1].append(piece)
            gap -= len(piece.ids) // 4
    return windows


def step_groups(windows: list[list[Piece]]) -> np.ndarray:
    """A group number for each window: as many windows in each group as can
    be, dealt to and fro in order of attention cost."""
    cost = np.array([sum((len(p.ids) // 4) ** 2 for p in w) for w in windows], np.int64)
    groups = max(1, -(-len(windows) // STEP_WINDOWS))
    turn, place = np.divmod(np.arange(len(windows)), groups)
    dealt = np.empty(len(windows), np.int64)
    dealt[np.argsort(-cost, kind="stable")] = np.where(turn % 2, groups - 1 - place, place)
    return dealt


def pack_documents(docs: DataFrame, tokenizer: str, cache_words: int = CACHE_WORDS) -> DataFrame:
    """One row per piece: ``doc_id``, ``start`` (its document's ids before it),
    ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id``, ``offset`` in
    the sequence, ``window`` (the sequence's size) and ``step_group``.

    NULL counts as an empty text, which has one id; rows that repeat a doc_id
    are packed as documents of their own.  ``cache_words`` trades a task's memory
    for its time; the result is the same."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, first = encoder(tokenizer), TaskContext.get().partitionId() << 36
        words.limit = cache_words
        pool, held, sequence, group = [], 0, first, first

        def emit(windows: list[list[Piece]]) -> pa.RecordBatch:
            out = []
            for number, (window, step) in enumerate(zip(windows, step_groups(windows).tolist())):
                offset, size = 0, sum(len(p.ids) for p in window) // 4
                for p in window:
                    n = len(p.ids) // 4
                    out.append((p.doc_id, p.start, n, zlib.crc32(p.ids), p.doc_tokens, sequence + number, offset, size, group + step))
                    offset += n
            return pa.record_batch([pa.array(c, pa.int64()) for c in zip(*out)], names=COLUMNS)

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = words.encode(text.as_py())
                pool.append(Piece(doc_id, 0, ids, len(ids) // 4))
                held += len(ids) // 4
                if held >= POOL_TOKENS:
                    windows, pool = fill_windows(pool)
                    for some in filter(None, by_size(windows)):
                        yield emit(some)
                        sequence, group = sequence + len(some), group + len(some)
                    held = sum(len(p.ids) for p in pool) // 4
        windows, rest = fill_windows(pool)
        for some in (*by_size(windows), split_tail(rest)):
            if some:
                yield emit(some)
                sequence, group = sequence + len(some), group + len(some)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        rows, ", ".join(f"{c} long" for c in COLUMNS))


COLUMNS = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "window", "step_group"]
