"""Whole-array views of Arrow text columns: word positions, word hashes and
span counts for thousands of documents at a time, without a Python loop over
words.

Documents are handled in slices of about a megabyte, so memory follows the
slice (or the longest single text), not the Arrow batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from domainlens.session import job_dir

SLICE_BYTES = 1 << 20
_U64 = np.uint64
_STEP = 0x9E3779B97F4A7C1B  # odd, so it has an inverse modulo 2**64

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every bit depends on all others."""
    x = (x ^ (x >> _U64(30))) * _U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U64(27))) * _U64(0x94D049BB133111EB)
    return x ^ (x >> _U64(31))


_BYTE = mix(np.arange(1, 257, dtype=_U64) * _U64(_STEP))
_tables = [np.ones(1, _U64), np.ones(1, _U64)]


def _powers(n: int) -> list[np.ndarray]:
    if len(_tables[0]) <= n:
        size = max(n + 1, SLICE_BYTES + 1)
        for k, base in enumerate((_STEP, pow(_STEP, -1, 1 << 64))):
            steps = np.full(size, base, _U64)
            steps[0] = 1
            _tables[k] = np.cumprod(steps, dtype=_U64)
    return _tables


def store(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table once, to a new folder of the shared
    checkpoint location, and return a frame that reads it."""
    path = f"{job_dir(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Texts:
    """Consecutive documents of one slice: their UTF-8 bytes and offsets."""

    def __init__(self, first: int, data: np.ndarray, offsets: np.ndarray, lower: bool = False):
        self.first, self.offsets = first, offsets
        self.data = LOWER[data] if lower else data

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @cached_property
    def solid(self) -> np.ndarray:
        return ~SPACE[self.data]

    @cached_property
    def _spans(self) -> tuple[np.ndarray, np.ndarray]:
        edge = np.zeros(len(self.data) + 1, bool)
        edge[self.offsets] = True
        gap = np.ones(len(self.data) + 1, bool)
        gap[:-1] = ~self.solid
        before = np.roll(gap, 1)[:-1]
        return (np.flatnonzero(self.solid & (before | edge[:-1])),
                np.flatnonzero(self.solid & (gap[1:] | edge[1:])) + 1)

    @property
    def starts(self) -> np.ndarray:
        return self._spans[0]

    @property
    def ends(self) -> np.ndarray:
        return self._spans[1]

    @cached_property
    def doc(self) -> np.ndarray:
        """The document of each word."""
        return np.searchsorted(self.offsets, self.starts, "right") - 1

    @cached_property
    def n_words(self) -> np.ndarray:
        return np.bincount(self.doc, minlength=len(self))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hashes of byte spans."""
        up, down = _powers(len(self.data))
        if "_sums" not in self.__dict__:
            self._sums = np.zeros(len(self.data) + 1, _U64)
            np.cumsum(_BYTE[self.data] * up[:len(self.data)], out=self._sums[1:])
        return mix((self._sums[ends] - self._sums[starts]) * down[starts]
                   + (ends - starts).astype(_U64))

    @cached_property
    def words(self) -> np.ndarray:
        return self.hashes(self.starts, self.ends)

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of every run of ``size`` words inside one document, and the
        index of each run's first word."""
        w, n = self.words, len(self.words) - size + 1
        if n <= 0:
            return np.zeros(0, _U64), np.zeros(0, np.int64)
        first = np.flatnonzero(self.doc[:n] == self.doc[size - 1:])
        out = np.zeros(len(first), _U64)
        for k in range(size):
            out = mix(out * _U64(_STEP) + w[first + k])
        return out, first

    def count(self, mask: np.ndarray) -> np.ndarray:
        """How many marked bytes each document has."""
        total = np.zeros(len(mask) + 1, np.int64)
        np.cumsum(mask, out=total[1:])
        return total[self.offsets[1:]] - total[self.offsets[:-1]]


def text_slices(column: pa.Array, lower: bool = False, limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """Cut a text column into slices of whole documents (NULL reads as empty)
    of about ``limit`` bytes; a longer document is a slice of its own."""
    text = column.fill_null("").cast(pa.large_string())
    if not len(text):
        return
    _, where, what = text.buffers()
    offsets = np.frombuffer(where, np.int64)[text.offset:text.offset + len(text) + 1]
    data = np.frombuffer(what, np.uint8) if what else np.zeros(0, np.uint8)
    lo = 0
    while lo < len(text):
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + limit, "right")) - 1)
        hi = min(hi, len(text))
        yield Texts(lo, data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo], lower)
        lo = hi


def empty_frame(spark: SparkSession, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema)
