"""Document fingerprints from terms of medium rarity.

A term counts if its share of documents lies in a band: neither so common that
every text has it nor so rare that one edit removes it.  The distinct terms of a
document are sorted and hashed once for each of several random subsets of the
lexicon, so an edit changes only the hashes of the subsets it touches.

A few large subsets hold three quarters of the lexicon each: texts that agree in one
of these hashes have nearly the same terms, and nearly any changed term changes the
fingerprint.  Many small subsets say how alike two texts are.  They come in levels,
each half as large as the last; a fingerprint keeps the levels at which its document
has about one term in a subset, which makes short and long texts equally sensitive.

The lower edge of the band also bounds the lexicon: a document has finitely
many terms, so at most ``mean distinct terms / min_share`` terms can reach it,
however many documents there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from domainlens.llm.textbatch import Texts, mix, text_slices

SLOTS = 32
LEVELS = 4
LARGE = 4  # large subsets
_U64 = np.uint64


class Prints(NamedTuple):
    """Fingerprints of some documents, one row each."""
    first: np.ndarray  # first level of the small subsets
    small: np.ndarray  # hashes [document, level, slot]; 0: no term of the document
    large: np.ndarray  # hashes [document, subset]; 0: no term of the document

    def rows(self, some: slice) -> Prints:
        return Prints(*(part[some] for part in self))


def _distinct_terms(t: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (document, term) pairs, sorted."""
    order = np.lexsort((t.words, t.doc))
    doc, term = t.doc[order], t.words[order]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (term[1:] != term[:-1])
    return doc[new], term[new]


def band_lexicon(docs: DataFrame, min_share: float = 0.0002, max_share: float = 0.1) -> np.ndarray:
    """Sorted hashes of the terms that occur in ``min_share`` to ``max_share``
    of all documents with text.  Terms are counted inside each task first."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, counts = np.zeros(0, _U64), np.zeros(0, np.int64)
        parts = []
        for batch in batches:
            for t in text_slices(batch.column("text"), lower=True):
                parts.append(np.unique(_distinct_terms(t)[1], return_counts=True))
                if sum(len(p[0]) for p in parts) > 2_000_000:
                    parts = [_merge(parts)]
                    if len(parts[0][0]) > 1_000_000:  # bounded memory: pass on and start anew
                        yield _counted(*parts.pop())
        if parts:
            yield _counted(*_merge(parts))

    counted = docs.select("text").mapInArrow(count, "term long, n long")
    total = docs.where(F.length("text") > 0).count()
    band = (counted.groupBy("term").agg(F.sum("n").alias("n"))
            .where(F.col("n").between(max(2, min_share * total), max(2, max_share * total))))
    return np.sort(band.select("term").toArrow().column(0).to_numpy().view(_U64))


def _merge(parts):
    terms, at = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
    return terms, np.bincount(at, np.concatenate([p[1] for p in parts])).astype(np.int64)


def _counted(terms, counts):
    return pa.record_batch([pa.array(terms.view(np.int64)), pa.array(counts)], names=["term", "n"])


def _large_hashes(doc: np.ndarray, term: np.ndarray, n: int) -> np.ndarray:
    """One hash for each document and large subset, of terms sorted by document."""
    found = np.zeros((n, LARGE), _U64)
    for k in range(LARGE):
        inside = np.flatnonzero(mix(term ^ mix(np.array([k + 1], _U64))) & _U64(3))
        if len(inside):
            start = np.flatnonzero(np.append(True, np.diff(doc[inside]) != 0))
            found[doc[inside[start]], k] = mix(np.add.reduceat(mix(term[inside]), start))
    return found


def fingerprints(t: Texts, lexicon: np.ndarray) -> Prints:
    """The fingerprints of all documents.  A document without any term in the
    band uses all its terms."""
    doc, term = _distinct_terms(t)
    if len(lexicon):
        known = lexicon[np.minimum(np.searchsorted(lexicon, term), len(lexicon) - 1)] == term
        some = np.bincount(doc[known], minlength=len(t)) > 0
        doc, term = doc[known | ~some[doc]], term[known | ~some[doc]]
    size = np.bincount(doc, minlength=len(t))
    first = np.maximum(np.log2(np.maximum(size, 1)).astype(np.int64) - 1, 0)
    found = np.zeros((len(t), LEVELS, SLOTS), np.uint8)
    for k in range(LEVELS):
        level = (first[doc] + k).astype(_U64)
        place = mix(term + (level + _U64(1)) * _U64(0x9E3779B97F4A7C15)) & ((_U64(1) << level) - _U64(1))
        inside = np.flatnonzero(place < SLOTS)
        slot = doc[inside] * SLOTS + place[inside].astype(np.int64)
        order = np.argsort(slot, kind="stable")  # terms stay sorted inside a slot
        slot, value = slot[order], mix(term[inside][order])
        start = np.flatnonzero(np.append(True, slot[1:] != slot[:-1])) if len(slot) else slot
        if len(start):
            total = mix(np.add.reduceat(value, start))
            found.reshape(len(t), -1)[slot[start] // SLOTS, k * SLOTS + slot[start] % SLOTS] = 1 + total % _U64(255)
    return Prints(first, found, _large_hashes(doc, term, len(t)))


def as_text(first: int, small: np.ndarray, large: np.ndarray) -> str:
    return f"{first:02x}{small.tobytes().hex()}{large.astype('<u8').tobytes().hex()}"


def likeness(a: Prints, b: Prints) -> np.ndarray:
    """0 to 1, row by row: the share of equal hashes among the subsets in which
    either document has a term, the small ones on the levels both fingerprints have.
    Two texts without any word are alike; one without and one with are not."""
    used = (a.large > 0) | (b.large > 0)
    either, same = used.sum(1).astype(float), (used & (a.large == b.large)).sum(1).astype(float)
    for i in range(LEVELS):
        for j in range(LEVELS):
            shared = (a.first + i == b.first + j)[:, None]
            used = shared & ((a.small[:, i] > 0) | (b.small[:, j] > 0))
            either += used.sum(1)
            same += (used & (a.small[:, i] == b.small[:, j])).sum(1)
    blank = ~a.small.any((1, 2)) & ~b.small.any((1, 2))
    return np.where(blank, 1.0, same / np.maximum(either, 1))


def fingerprint_documents(docs: DataFrame, lexicon: np.ndarray) -> DataFrame:
    """``doc_id`` and ``fingerprint`` of every document; equal texts have equal
    fingerprints, NULL counts as an empty text, and repeated rows repeat."""
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)  # bounded by the band's lower edge

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for t in text_slices(batch.column("text"), lower=True):
                yield pa.record_batch([batch.column("doc_id").slice(t.first, len(t)),
                                       pa.array(list(map(as_text, *fingerprints(t, shared.value))), pa.string())],
                                      names=["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(rows, f"doc_id {kind}, fingerprint string")
