"""Document quality by a factorisation machine.

Every document is a sparse vector: its hashed words, one indicator per
structure statistic (size, share of symbols, capitals, digits, repeated words
and repeated lines, all in logarithmic bins) and one per metadata column.  The
model scores single features and all their pairwise interactions through
low-rank factors, in time linear in the number of features:

    sum_{i<j} <v_i, v_j> x_i x_j = (|sum_i v_i x_i|^2 - sum_i |v_i x_i|^2) / 2

Training reads at most ``max_rows`` labelled documents (chosen by a hash of
their id), so the driver's memory is bounded; scoring is one pass over the
text without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from domainlens.llm.textbatch import Texts, text_slices

WORD_BUCKETS = 1 << 15
BINS = 24
STATISTICS = 9


@dataclass
class QualityModel:
    """Weights: column 0 is the linear weight, the rest are the factors."""

    table: np.ndarray
    bias: float
    metadata: tuple[str, ...]

    def score(self, rows: np.ndarray, ids: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
        sums, squares = _sums(self.table, rows, ids, values, n)
        return 1 / (1 + np.exp(-_raw(sums, squares, self.bias)))


def _sums(table, rows, ids, values, n):
    """Per document: the weighted sum of its features' rows and of their
    squares.  ``rows`` is sorted and holds every document."""
    first = np.searchsorted(rows, np.arange(n))
    part = table[ids] * values[:, None]
    return np.add.reduceat(part, first), np.add.reduceat(part * part, first)


def _raw(sums, squares, bias):
    pairs = 0.5 * (sums[:, 1:] ** 2 - squares[:, 1:]).sum(1)
    return np.clip(bias + sums[:, 0] + pairs, -30, 30)


def _share_bin(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """Bins of a share: none, then doubling steps from 1/1000 up to all."""
    share = part / np.maximum(whole, 1)
    return np.where(part == 0, 0, 1 + np.clip(np.log2(np.maximum(share, 1e-9) * 1024), 0, 20)).astype(int)


def _size_bin(x: np.ndarray) -> np.ndarray:
    return np.minimum(np.log2(1 + np.maximum(x, 0)), BINS - 2).astype(int)


def structure_bins(t: Texts) -> np.ndarray:
    """One row per document, one binned statistic per column."""
    n, data = len(t), t.data
    size = t.count(t.solid)
    order = np.lexsort((t.words, t.doc))
    doc, word = t.doc[order], t.words[order]
    again = np.bincount(doc[1:][(doc[1:] == doc[:-1]) & (word[1:] == word[:-1])], minlength=n)
    beside = np.bincount(t.doc[1:][(t.doc[1:] == t.doc[:-1]) & (t.words[1:] == t.words[:-1])], minlength=n)
    letter = ((data | 32) >= 97) & ((data | 32) <= 122) | (data >= 128)
    symbol = t.solid & ~letter & ((data < 48) | (data > 57))
    quiet = np.isin(data, np.frombuffer(b".,;:'\"-()?", np.uint8))
    return np.stack([
        _size_bin(t.n_words), _size_bin(4 * size / np.maximum(t.n_words, 1)),
        _share_bin(t.count(symbol & ~quiet), size), _share_bin(t.count(symbol), size),
        _share_bin(t.count((data >= 65) & (data <= 90)), size),
        _share_bin(t.count((data >= 48) & (data <= 57)), size),
        _share_bin(again, t.n_words), _share_bin(beside, t.n_words),
        _share_bin(t.count(data == 10), t.n_words)], 1)


def features(t: Texts, metadata: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sparse features of a slice, sorted by document: row, feature, value.
    A document's words share one unit of weight; every indicator has one."""
    n = len(t)
    bins = np.concatenate([structure_bins(t), *[m[:, None] for m in metadata]], 1)
    fixed = WORD_BUCKETS + np.arange(bins.shape[1]) * BINS + np.clip(bins, 0, BINS - 1)
    rows = np.concatenate([t.doc, np.repeat(np.arange(n), bins.shape[1])])
    ids = np.concatenate([(t.words % np.uint64(WORD_BUCKETS)).astype(np.int64), fixed.ravel()])
    values = np.concatenate([1 / t.n_words[t.doc], np.ones(fixed.size)]).astype(np.float32)
    order = np.argsort(rows, kind="stable")
    return rows[order], ids[order], values[order]


def _metadata_bins(batch: pa.RecordBatch, names: tuple[str, ...], t: Texts) -> list[np.ndarray]:
    """Numbers in logarithmic bins; the last bin holds NULL."""
    out = []
    for name in names:
        column = batch.column(name).slice(t.first, len(t)).cast(pa.float64())
        known = np.nan_to_num(column.fill_null(0.0).to_numpy(zero_copy_only=False))
        out.append(np.where(column.is_null().to_numpy(zero_copy_only=False), BINS - 1, _size_bin(known)))
    return out


def fit_quality_model(labelled: DataFrame, metadata: tuple[str, ...] = (), max_rows: int = 6000,
                      rank: int = 6, epochs: int = 8) -> QualityModel:
    """Learn from ``labelled`` (doc_id, text, label 0/1 and the metadata
    columns).  At most about ``max_rows`` documents are used; rows with a
    NULL label or text are skipped.  Without any label the model gives
    every document 0.5."""
    known = labelled.where(F.col("label").isNotNull() & F.col("text").isNotNull())
    share = max_rows / max(1, known.count())
    if share < 1:
        known = known.where(F.abs(F.xxhash64("doc_id")) < int(share * 2 ** 63))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for t in text_slices(batch.column("text")):
                r, i, v = features(t, _metadata_bins(batch, metadata, t))
                keys, at = np.unique(r * (WORD_BUCKETS * 2) + i, return_inverse=True)
                sums = np.bincount(at, v).astype(np.float32)
                cut = np.searchsorted(keys // (WORD_BUCKETS * 2), np.arange(1, len(t)))
                yield pa.record_batch({
                    "label": batch.column("label").slice(t.first, len(t)).cast(pa.float64()),
                    "ids": [x.astype("<u4").tobytes() for x in np.split(keys % (WORD_BUCKETS * 2), cut)],
                    "vals": [x.astype("<f4").tobytes() for x in np.split(sums, cut)]})

    sample = (known.select("text", "label", *metadata)
              .mapInArrow(rows, "label double, ids binary, vals binary").toArrow())
    labels = sample.column("label").to_numpy()
    ids = [np.frombuffer(x, "<u4") for x in sample.column("ids").to_pylist()]
    vals = [np.frombuffer(x, "<f4") for x in sample.column("vals").to_pylist()]
    width = WORD_BUCKETS + (STATISTICS + len(metadata)) * BINS
    rng = np.random.default_rng(11)
    table = rng.normal(0, 0.02, (width, rank + 1)).astype(np.float32)
    table[:, 0] = 0
    if not len(labels):
        return QualityModel(np.zeros_like(table), 0.0, metadata)
    mean = np.clip(labels.mean(), 0.01, 0.99)
    bias, seen, seen_bias = float(np.log(mean / (1 - mean))), np.full_like(table, 1e-3), 1e-3
    for _ in range(epochs):
        order = rng.permutation(len(labels))
        for lo in range(0, len(order), 64):
            pick = order[lo:lo + 64]
            i, x = np.concatenate([ids[k] for k in pick]), np.concatenate([vals[k] for k in pick])
            r = np.repeat(np.arange(len(pick)), [len(ids[k]) for k in pick])
            sums, squares = _sums(table, r, i, x, len(pick))
            wrong = (1 / (1 + np.exp(-_raw(sums, squares, bias))) - labels[pick]).astype(np.float32)
            slope = np.empty((len(i), rank + 1), np.float32)
            slope[:, 0] = x
            slope[:, 1:] = x[:, None] * (sums[r, 1:] - table[i, 1:] * x[:, None])
            slope *= wrong[r, None]
            used, at = np.unique(i, return_inverse=True)
            total = np.stack([np.bincount(at, slope[:, k]) for k in range(rank + 1)], 1) + 1e-3 * table[used]
            seen[used] += total ** 2
            table[used] -= (0.1 * total / np.sqrt(seen[used])).astype(np.float32)
            seen_bias += wrong.sum() ** 2
            bias -= 0.1 * float(wrong.sum() / np.sqrt(seen_bias))
    return QualityModel(table, bias, metadata)


def score_quality(docs: DataFrame, model: QualityModel, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns of every document and its ``score``, 0 to 1 (the
    probability of label 1).  NULL and empty texts are scored by their
    structure alone; repeated rows are scored alike."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a fixed-size table

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [np.zeros(0)]
            for t in text_slices(batch.column("text")):
                found = features(t, _metadata_bins(batch, shared.value.metadata, t))
                scores.append(shared.value.score(*found, len(t)))
            yield pa.record_batch([*[batch.column(k) for k in keep], pa.array(np.concatenate(scores), pa.float64())],
                                  names=[*keep, "score"])

    schema = StructType([*docs.select(*keep).schema.fields, StructField("score", DoubleType())])
    columns = dict.fromkeys([*keep, "text", *model.metadata])
    return docs.select(*columns).mapInArrow(score, schema)
