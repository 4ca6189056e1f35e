"""Quality rules backed by an isolation forest.

One pass counts simple rule statistics per document.  Documents that break a
base rule are rejected; the rest are judged by an isolation forest over the
statistics: a document that random splits separate after few steps is an
anomaly.  The score above which a document counts as an anomaly is calibrated
on labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from domainlens.llm.textbatch import Texts, store, text_slices

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals",
          "n_marks", "n_distinct_words")
SYMBOLS = np.frombuffer(b"#*$%&|<>", np.uint8)
WINDOW = 8


def _repeated(doc: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of equal (document, key) pairs: marks all that occur twice or more,
    and all but the first."""
    order = np.lexsort((key, doc))
    same = (doc[order][1:] == doc[order][:-1]) & (key[order][1:] == key[order][:-1])
    again, twice = np.zeros(len(doc), bool), np.zeros(len(doc), bool)
    again[order[1:]] = same
    twice[order[1:]] = same
    twice[order[:-1]] |= same
    return twice, again


def count_rules(t: Texts) -> dict[str, np.ndarray]:
    """The rule statistics of every document of a slice."""
    n, data = len(t), t.data
    breaks = np.flatnonzero(data == 10)
    starts = np.unique(np.concatenate([t.offsets[:-1], breaks + 1]))
    starts = starts[starts < len(data)]
    ends = np.append(starts[1:], len(data)) if len(starts) else starts
    ends = ends - ((ends > starts) & (data[ends - 1] == 10)) if len(starts) else ends
    filled = np.searchsorted(t.starts, ends) > np.searchsorted(t.starts, starts)
    starts, ends = starts[filled], ends[filled]
    line_doc = np.searchsorted(t.offsets, starts, "right") - 1
    later = _repeated(line_doc, t.hashes(starts, ends))[1]

    runs, first = t.shingles(WINDOW)
    again = first[_repeated(t.doc[first], runs)[0]]
    cover = np.zeros(len(t.words) + WINDOW + 1, np.int64)
    cover[again] += 1
    cover[again + WINDOW] -= 1
    inside = np.cumsum(cover)[:len(t.words)] > 0
    return {
        "n_words": t.n_words,
        "word_chars": t.count(t.solid & ((data & 0xC0) != 0x80)),
        "n_symbols": t.count(np.isin(data, SYMBOLS)),
        "n_dup_lines": np.bincount(line_doc[later], minlength=n),
        "n_repeat_words": np.bincount(t.doc[inside], minlength=n),
        "n_capitals": t.count((data >= 65) & (data <= 90)),
        "n_marks": t.count(data == 33),
        "n_distinct_words": t.n_words - np.bincount(t.doc[_repeated(t.doc, t.words)[1]], minlength=n),
    }


def rule_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the counts of every document.  NULL and empty texts
    have zeros; repeated rows repeat."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for t in text_slices(batch.column("text")):
                found = count_rules(t)
                yield pa.record_batch([batch.column("doc_id").slice(t.first, len(t)),
                                       *[pa.array(found[k], pa.int64()) for k in COUNTS]], names=["doc_id", *COUNTS])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        rows, f"doc_id {kind}, " + ", ".join(f"{k} long" for k in COUNTS))


def _ratios(c: dict[str, np.ndarray]) -> np.ndarray:
    """The forest's columns: shares that don't depend on a text's size, zero
    as far as ordinary prose goes, so that only what exceeds it can isolate."""
    n, chars = np.maximum(c["n_words"], 1), np.maximum(c["word_chars"], 1)
    expected = 12 / np.sqrt(12 + n)  # how far vocabulary growth alone lowers the distinct share
    return np.stack([c["n_symbols"] / chars, c["n_marks"] / chars,
                     np.maximum(c["n_capitals"] / chars - 0.1, 0), np.maximum(c["n_repeat_words"] / n - 0.2, 0),
                     np.maximum(0.3 * expected - c["n_distinct_words"] / n, 0),
                     np.maximum(c["word_chars"] / n - 12, 0) / 12], 1)


class IsolationForest:
    """Random split trees over bounded samples, stored as flat arrays."""

    def __init__(self, rows: np.ndarray, trees: int = 100, size: int = 256, seed: int = 5):
        rng, self.size = np.random.default_rng(seed), min(size, len(rows))
        self.depth = max(1, int(np.ceil(np.log2(max(self.size, 2)))))
        nodes = 2 ** (self.depth + 1)
        self.column = np.full((trees, nodes), -1)
        self.at = np.zeros((trees, nodes))
        self.length = np.zeros((trees, nodes))
        for tree in range(trees):
            self._grow(tree, 1, rows[rng.permutation(len(rows))[:self.size]], 0, rng)

    def _grow(self, tree: int, node: int, rows: np.ndarray, depth: int, rng) -> None:
        low, high = (rows.min(0), rows.max(0)) if len(rows) else (np.zeros(1), np.zeros(1))
        varied = np.flatnonzero(high > low)
        if depth == self.depth or len(rows) < 2 or not len(varied):
            self.length[tree, node] = depth + _usual_length(len(rows))
            return
        k = rng.choice(varied)
        at = rng.uniform(low[k], high[k])
        self.column[tree, node], self.at[tree, node] = k, at
        left = rows[:, k] <= at
        self._grow(tree, 2 * node, rows[left], depth + 1, rng)
        self._grow(tree, 2 * node + 1, rows[~left], depth + 1, rng)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """0 to 1: the shorter the mean path, the higher."""
        total, every = np.zeros(len(rows)), np.arange(len(rows))
        for column, at, length in zip(self.column, self.at, self.length):
            node = np.ones(len(rows), np.int64)
            for _ in range(self.depth):
                k = column[node]
                node = np.where(k < 0, node, 2 * node + (rows[every, k] > at[node]))
            total += length[node]
        return 2.0 ** (-total / len(self.column) / max(_usual_length(self.size), 1e-9))


def _usual_length(n: int) -> float:
    """Mean path length of an unsuccessful search in a binary tree of n rows."""
    return 0.0 if n < 2 else 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n if n > 2 else 1.0


def judge_documents(docs: DataFrame, labels: DataFrame, min_words: int = 20,
                    max_repeat_percent: int = 30, sample_rows: int = 20_000,
                    good_weight: float = 20) -> DataFrame:
    """``doc_id``, the counts, ``base_failed``, ``anomaly`` and ``kept`` for
    every row of ``docs``.

    The forest grows on at most about ``sample_rows`` documents that pass the
    base rules.  The threshold is the anomaly score that separates labels 0
    and 1 (``doc_id``, ``label``) best: the share of label-0 documents that it
    rejects, less ``good_weight`` times the share of label-1 documents.  Without
    labels of both kinds only the base rules reject."""
    stats = store(rule_statistics(docs), "rule-statistics").withColumn(
        "base_failed", (F.col("n_words") < min_words)
        | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")))
    passed = stats.where("not base_failed")
    share = sample_rows / max(1, passed.count())
    sample = passed.where(F.abs(F.xxhash64("doc_id")) < int(share * 2 ** 63)) if share < 1 else passed
    rows = sample.select(*COUNTS).toArrow()
    forest = IsolationForest(_ratios({k: rows.column(k).to_numpy() for k in COUNTS}))
    shared = docs.sparkSession.sparkContext.broadcast(forest)  # a fixed number of nodes

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = shared.value.score(_ratios({k: batch.column(k).to_numpy() for k in COUNTS}))
            yield pa.record_batch([*batch.columns, pa.array(found)], names=[*batch.schema.names, "anomaly"])

    kind = stats.schema["doc_id"].dataType.simpleString()
    scored = stats.mapInArrow(score, f"doc_id {kind}, " + ", ".join(f"{k} long" for k in COUNTS)
                              + ", base_failed boolean, anomaly double")
    known = labels.where("label is not null").groupBy("doc_id").agg((F.avg("label") >= 0.5).alias("good"))
    steps = (scored.where("not base_failed").join(known, "doc_id")
             .groupBy(F.ceil(F.col("anomaly") * 1000).alias("step"))
             .agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))
             .orderBy("step").collect())  # at most 1001 rows
    threshold = _separate([tuple(r) for r in steps], good_weight)
    return scored.withColumn("kept", ~F.col("base_failed") & (F.col("anomaly") <= threshold))


def _separate(steps: list[tuple[int, int, int]], good_weight: float) -> float:
    good, bad = sum(s[1] for s in steps), sum(s[2] for s in steps)
    best, threshold, lost, caught = 0.0, 1.0, 0, 0
    for k in range(len(steps) - 1, 0, -1):
        lost, caught = lost + steps[k][1], caught + steps[k][2]
        gain = caught / max(bad, 1) - good_weight * lost / max(good, 1)
        if good and bad and gain > best:
            best, threshold = gain, (steps[k - 1][0] + steps[k][0] - 1) / 2000
    return threshold
