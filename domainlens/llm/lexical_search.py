"""Ranked keyword search over all documents.

Every task lays its documents and the searched terms out as a grid: a cell holds the
impact of one term in one document.  The grid is stored as a quadtree without its
empty parts (a k2-treap): each node keeps a bit for each quarter that isn't empty and
the greatest impact below it.  A query walks down the paths of all its terms
together, over ranges of documents: the weighted maxima of the paths bound the score
of every document in a range, the most promising ranges go first, and ranges that
can't reach the results any more are left out.  So each task reports its exact best
documents, and the best of those are the result.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from domainlens.llm.textbatch import LOWER, Texts, store, text_slices

GRID_DOCS = 1 << 14
GRID_CELLS = 1 << 22
RANGES = 512
BLOCK_TERMS = 200_000
_BITS = np.array([bin(x).count("1") for x in range(16)])
# Bytes that belong to a term: ASCII letters and digits, and all of other characters.
_TERM = np.zeros(256, bool)
_TERM[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


class Terms(Texts):
    """A slice of documents cut into search terms in place of words."""

    @cached_property
    def solid(self) -> np.ndarray:
        return _TERM[self.data]


def term_slices(column: pa.Array) -> Iterator[Terms]:
    for t in text_slices(column):
        yield Terms(t.first, LOWER[t.data], t.offsets)


def _spread(x: np.ndarray) -> np.ndarray:
    """The bits of 32-bit numbers with a gap after each."""
    x = x.astype(np.int64)
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F),
                        (2, 0x3333333333333333), (1, 0x5555555555555555)):
        x = (x | x << shift) & mask
    return x


class ImpactTree:
    """The quadtree of one grid, its levels from single cells up to the root."""

    def __init__(self, rows: np.ndarray, columns: np.ndarray, impacts: np.ndarray):
        self.height = int(max(rows.max(initial=0), columns.max(initial=0), 1)).bit_length()
        cells = _spread(rows) << 1 | _spread(columns)
        order = np.argsort(cells)
        cells, top = cells[order], impacts[order]
        self.top, self.quarters, self.first = [top], [], []
        for _ in range(self.height):
            first = np.flatnonzero(np.append(True, cells[1:] >> 2 != cells[:-1] >> 2)) if len(cells) else np.zeros(0, np.int64)
            self.quarters.append(np.bitwise_or.reduceat(1 << (cells & 3), first) if len(first) else first)
            self.first.append(first)
            self.top.append(np.maximum.reduceat(self.top[-1], first) if len(first) else first)
            cells = cells[first] >> 2

    def below(self, level: int, nodes: np.ndarray, quarter: np.ndarray) -> np.ndarray:
        """The nodes one level down in a quarter of each node; -1 is an empty one."""
        known = self.quarters[level - 1][nodes]
        found = self.first[level - 1][nodes] + _BITS[known & (1 << quarter) - 1]
        return np.where((nodes >= 0) & (known >> quarter & 1 > 0), found, -1)

    def search(self, rows: np.ndarray, weights: np.ndarray, doc_ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` columns with the greatest weighted sums of the rows' impacts,
        if above 0, as their ``doc_ids`` and sums; the smaller id wins a tie."""
        ids, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        if not len(self.top[0]) or not len(rows):
            return ids, scores
        least, order = 1, 0
        queue = [(0, 0, self.height, np.zeros(1, np.int64), np.zeros((1, len(rows)), np.int64))]
        while queue and -queue[0][0] >= least or order == 0:
            _, _, level, columns, nodes = heapq.heappop(queue)
            level, row_bit = level - 1, rows >> (level - 1) & 1
            nodes = np.concatenate([self.below(level + 1, nodes, row_bit << 1 | half) for half in (0, 1)])
            columns = np.concatenate([columns << 1, columns << 1 | 1])
            bounds = np.where(nodes >= 0, self.top[level][nodes], 0) @ weights
            fair = np.flatnonzero(bounds >= least)
            fair = fair[np.argsort(-bounds[fair], kind="stable")]
            order += 1
            if level:
                for lo in range(0, len(fair), RANGES):
                    some = fair[lo:lo + RANGES]
                    heapq.heappush(queue, (-int(bounds[some[0]]), order + lo / (1 << 40), level, columns[some], nodes[some]))
            elif len(fair):
                ids, scores = np.append(ids, doc_ids[columns[fair]]), np.append(scores, bounds[fair])
                best = np.lexsort((ids, -scores))[:k]
                ids, scores = ids[best], scores[best]
                if len(ids) == k:
                    least = int(scores[-1])
        return ids, scores


def item_terms(items: DataFrame) -> DataFrame:
    """``item_id`` and the distinct ``terms`` of each item, as hashes."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for t in term_slices(batch.column("text")):
                found = np.split(t.words.view(np.int64), np.cumsum(t.n_words)[:-1])
                yield pa.record_batch([batch.column("item_id").slice(t.first, len(t)),
                                       pa.array([np.unique(x) for x in found], pa.list_(pa.int64()))], names=["item_id", "terms"])

    return (items.select(F.col("item_id").cast("long").alias("item_id"), "text").where("item_id is not null")
            .mapInArrow(rows, "item_id long, terms array<long>")
            .groupBy("item_id").agg(F.array_distinct(F.flatten(F.collect_set("terms"))).alias("terms")))


def _postings(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """``doc_id``, the term count ``n`` and, for the searched terms in a document,
    their places in ``terms`` and how often each occurs."""
    known = docs.sparkSession.sparkContext.broadcast(terms)  # at most about BLOCK_TERMS

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = known.value.view(np.uint64)
        order = np.argsort(wanted)
        for batch in batches:
            for t in term_slices(batch.column("text")):
                at = np.minimum(np.searchsorted(wanted, t.words, sorter=order), len(wanted) - 1)
                hit = np.flatnonzero(wanted[order[at]] == t.words) if len(wanted) else at[:0]
                cells, counts = np.unique(t.doc[hit] * len(wanted) + order[at[hit]], return_counts=True)
                doc, place = np.divmod(cells, max(1, len(wanted)))
                cuts = pa.array(np.searchsorted(doc, np.arange(len(t) + 1)), pa.int32())
                yield pa.record_batch([
                    batch.column("doc_id").slice(t.first, len(t)), pa.array(t.n_words, pa.int64()),
                    pa.ListArray.from_arrays(cuts, pa.array(place, pa.int32())),
                    pa.ListArray.from_arrays(cuts, pa.array(counts, pa.int32()))], names=["doc_id", "n", "places", "counts"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null").mapInArrow(
        rows, "doc_id long, n long, places array<int>, counts array<int>")


def _search_block(docs: DataFrame, items: list, k: int) -> DataFrame:
    terms = np.unique(np.array([t for _, own in items for t in own], np.int64))
    postings = store(_postings(docs, terms), "search-postings")
    totals = postings.agg(F.count_if(F.col("n") > 0).alias("docs"), F.sum("n").alias("terms")).first()
    n_docs, n_terms = totals["docs"], totals["terms"] or 1
    having = np.zeros(len(terms), np.int64)
    for row in postings.select(F.explode("places").alias("p")).groupBy("p").count().collect():  # one row a searched term
        having[row["p"]] = row["count"]
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in having.tolist()], np.int64)
    # Neighbours in the grid are about equally frequent, so that a node's greatest impact is close to all of its own.
    grid_row = np.empty(len(terms), np.int64)
    grid_row[np.argsort(-having, kind="stable")] = np.arange(len(terms))
    queries = []
    for item_id, own in items:
        own = np.searchsorted(terms, np.array(own, np.int64))
        own = own[(having[own] > 0) & (weights[own] > 0)]
        queries.append((item_id, grid_row[own], weights[own]))
    shared = docs.sparkSession.sparkContext.broadcast((grid_row, queries))

    def best(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows_of, asked = shared.value
        table = pa.Table.from_batches(held).combine_chunks()
        doc_ids, n = (table.column(c).to_numpy() for c in ("doc_id", "n"))
        places, counts = (table.column(c).combine_chunks() for c in ("places", "counts"))
        column = np.repeat(np.arange(len(n)), places.value_lengths().to_numpy())
        often = counts.flatten().to_numpy().astype(np.int64)
        length = 10 + (90 * n.astype(object) * n_docs // n_terms).astype(np.int64)  # the product may pass 64 bits
        tree = ImpactTree(rows_of[places.flatten().to_numpy()], column, 1_000_000_000 * often // (1000 * often + 8 * length[column]))
        found = [(item, *tree.search(rows, weight, doc_ids, k)) for item, rows, weight in asked]
        return pa.record_batch([np.repeat(np.array([f[0] for f in found], np.int64), [len(f[1]) for f in found]),
                                *(np.concatenate([np.zeros(0, np.int64), *(f[c] for f in found)]) for c in (1, 2))],
                               names=["item_id", "doc_id", "score"])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, docs_held, cells = [], 0, 0
        for whole in batches:
            for lo in range(0, whole.num_rows, GRID_DOCS // 8):
                batch = whole.slice(lo, GRID_DOCS // 8)
                held.append(batch)
                docs_held, cells = docs_held + len(batch), cells + len(batch.column("places").flatten())
                if docs_held >= GRID_DOCS or cells >= GRID_CELLS:
                    yield best(held)
                    held, docs_held, cells = [], 0, 0
        if held:
            yield best(held)

    return postings.where("size(places) > 0").mapInArrow(rows, "item_id long, doc_id long, score long")


def search_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """``item_id``, ``rank`` (from 1), ``doc_id`` and ``score`` of the ``k`` best
    documents (doc_id, text) for each item (item_id, text); fewer if fewer score.

    A document's score adds up its searched terms, each weighted by its rarity and
    damped by repetition and by the document's length (BM25 in whole numbers).  NULL
    and empty texts have no terms and find nothing.  Rows that share an item_id are
    one item with the terms of all; documents that repeat a doc_id are ranked one by
    one.  Rows without an id are left out of the results, documents also of the counts.

    Items are searched in blocks of about ``BLOCK_TERMS`` terms, each in two passes
    over the documents' postings, so neither the driver nor a task holds them all."""
    spark, asked = docs.sparkSession, store(item_terms(items), "search-items")
    blocks = max(1, -(-(asked.agg(F.sum(F.size("terms"))).first()[0] or 0) // BLOCK_TERMS))
    found = None
    for block in range(blocks):
        some = [(r["item_id"], r["terms"]) for r in asked.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()]
        part = _search_block(docs, some, k)
        found = part if found is None else found.union(part)
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
