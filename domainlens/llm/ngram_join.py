"""Joining documents whose word n-gram sets have a high Jaccard similarity.

The overlaps of all documents are the product of the document by n-gram incidence
matrix with its transpose.  Most of it is never formed:

1.  Equal sets collapse into one row, known by a 64-bit signature.
2.  The matrix is cut into blocks of n-grams.  A block finds the n-grams that two
    or more rows share; a row that shares less than ``min_percent`` of its n-grams
    can't reach the similarity with any other row and leaves.
3.  Of the rows left, a pair must share one of its rarest n-grams (as many as it may
    differ in, and one more).  Rows that do are brought together, through the
    smallest row of each n-gram, never as pairs.
4.  Each such neighbourhood multiplies its part of the matrix, again in blocks, and
    compares the overlap counts with the exact bound.  A large one is cut into
    square tiles, whose sides have about ``TILE_GRAMS`` n-grams and ``TILE_ROWS``
    rows at most: a hundred thousand short notices are many tiles, not one matrix.

Nothing is sampled or capped: every pair that reaches the similarity is found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from domainlens.llm.textbatch import Texts, mix, store, text_slices
from domainlens.operators.components import link_components
from domainlens.session import bounded_broadcast

BLOCK_GRAMS = 1 << 22
FLUSH_GRAMS = 1 << 18
TILE_GRAMS = 1 << 20
TILE_ROWS = 1 << 10
SLICE_BYTES = 1 << 19
DENSE_ROWS = 12  # n-grams of more rows than this are multiplied as a dense block
_U64 = np.uint64


def gram_sets(t: Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (document, n-gram) pairs, sorted.  A document with fewer words
    than ``size`` has its whole word sequence as its only n-gram."""
    grams, first = t.shingles(size)
    doc = t.doc[first]
    short = np.flatnonzero((t.n_words > 0) & (t.n_words < size))
    whole, at = np.zeros(len(short), _U64), np.searchsorted(t.doc, short)
    for k in range(size - 1):
        more = k < t.n_words[short]
        whole[more] = mix(whole[more] * _U64(31) + t.words[at[more] + k] + _U64(1))
    doc, grams = np.concatenate([doc, short]), np.concatenate([grams, whole])
    order = np.lexsort((grams, doc))
    doc, grams = doc[order], grams[order]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (grams[1:] != grams[:-1])
    return doc[new], grams[new]


def _signatures(doc: np.ndarray, grams: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The size of each document's set and a hash of the set."""
    sizes, total = np.bincount(doc, minlength=n), np.zeros(n, _U64)
    some = np.flatnonzero(sizes)
    if len(some):
        total[some] = np.add.reduceat(mix(grams ^ _U64(0x5BD1E995)), np.searchsorted(doc, some))
    return sizes, mix(total + sizes.astype(_U64)).view(np.int64)


def _set_table(docs: DataFrame, size: int) -> DataFrame:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for t in text_slices(batch.column("text"), lower=True, limit=SLICE_BYTES):
                sizes, signs = _signatures(*gram_sets(t, size), len(t))
                yield pa.record_batch([batch.column("doc_id").slice(t.first, len(t)), pa.array(sizes), pa.array(signs)],
                                      names=["doc_id", "n", "row"])

    return docs.select("doc_id", "text").mapInArrow(rows, "doc_id long, n long, row long")


def _halves(x: np.ndarray) -> bytes:
    """32-bit numbers with their low and high halves apart, which compress
    well where the high halves are mostly zero."""
    return np.ascontiguousarray(x.astype("<u4").view("<u2").reshape(-1, 2).T).tobytes()


def _join_halves(data: bytes) -> np.ndarray:
    low, high = np.frombuffer(data, "<u2").reshape(2, -1).astype(np.uint32)
    return low | high << 16


def _incidence(docs: DataFrame, size: int, blocks: int) -> DataFrame:
    """Parts of the incidence matrix: for a block of n-grams, the rows that one
    task has met and, for each entry, the n-gram's place and its row."""
    def cut(rows: list, grams: list, sizes: list) -> Iterator[pa.RecordBatch]:
        signs, counts = np.concatenate([s[0] for s in sizes]), np.concatenate([s[1] for s in sizes])
        row, gram = np.concatenate(rows), np.concatenate(grams)
        order = np.argsort(gram)
        row, gram = row[order], gram[order]
        spread = (gram >> _U64(16)) * _U64(blocks)  # keeps the order; high bits: the block
        block, place = (spread >> _U64(48)).astype(np.int64), (spread >> _U64(16)) & _U64(0xFFFFFFFF)
        edges = np.flatnonzero(np.append(True, block[1:] != block[:-1])) if len(block) else []
        for lo, hi in zip(edges, [*edges[1:], len(block)]):
            used, at = np.unique(row[lo:hi], return_inverse=True)
            yield pa.record_batch({
                "block": pa.array([block[lo]], pa.int32()), "rows": [signs[used].tobytes()],
                "sizes": [counts[used].astype("<u4").tobytes()], "at": [_halves(at)],
                "steps": [_halves(np.diff(place[lo:hi], prepend=_U64(0)))]})

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, grams, sizes, held, known, seen = [], [], [], 0, 0, set()
        for batch in batches:
            for t in text_slices(batch.column("text"), lower=True, limit=SLICE_BYTES):
                doc, gram = gram_sets(t, size)
                counts, signs = _signatures(doc, gram, len(t))
                fresh = np.array([n > 0 and not (s in seen or seen.add(s)) for s, n in zip(signs.tolist(), counts)], bool)
                keep = fresh[doc]
                rows.append(known + doc[keep])
                grams.append(gram[keep])
                sizes.append((signs, counts))
                known, held = known + len(t), held + int(keep.sum())
                if held >= FLUSH_GRAMS:
                    yield from cut(rows, grams, sizes)
                    rows, grams, sizes, held, known, seen = [], [], [], 0, 0, set()
        if held:
            yield from cut(rows, grams, sizes)

    return docs.select("text").mapInArrow(parts, "block int, rows binary, sizes binary, at binary, steps binary")


def _shared(buckets: int):
    """How many n-grams of one block each row shares with other rows, packed
    by the bucket that will sum up the row."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, rows, names, sizes = ([np.zeros(0, np.int64)] for _ in range(4))
        for batch in batches:
            for k in range(batch.num_rows):
                part = batch.slice(k, 1).to_pylist()[0]
                names.append(np.frombuffer(part["rows"], "<i8"))
                sizes.append(np.frombuffer(part["sizes"], "<u4"))
                places.append(np.cumsum(_join_halves(part["steps"]), dtype=np.int64) + (part["block"] << 32))
                rows.append(names[-1][_join_halves(part["at"])])
        place, row = np.concatenate(places), np.concatenate(rows)
        del places, rows  # the entries fill the task's memory: one copy at a time
        order = np.lexsort((row, place))
        place, row = place[order], row[order]
        del order
        new = np.ones(len(place), bool)
        new[1:] = (place[1:] != place[:-1]) | (row[1:] != row[:-1])  # tasks repeat rows they both met
        place, row = place[new], row[new]
        same = place[1:] == place[:-1]
        shared = np.append(False, same) | np.append(same, False) if len(place) else np.zeros(0, bool)
        found, counts = np.unique(row[shared], return_counts=True)
        known, first = np.unique(np.concatenate(names), return_index=True)
        n = np.concatenate(sizes)[first[np.searchsorted(known, found)]]
        bucket = found % buckets
        order = np.argsort(bucket, kind="stable")
        for some in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1):
            if len(some):
                yield pa.record_batch({
                    "bucket": pa.array([bucket[some[0]]], pa.int32()), "rows": [found[some].tobytes()],
                    "sizes": [n[some].astype("<u4").tobytes()], "shared": [counts[some].astype("<u4").tobytes()]})

    return count


def _sharing_rows(min_percent: int):
    """The rows whose shared n-grams, over all blocks, are enough to link."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [p for batch in batches for p in batch.to_pylist()]
        if parts:
            row = np.frombuffer(b"".join(p["rows"] for p in parts), "<i8")
            n, shared = (np.frombuffer(b"".join(p[k] for p in parts), "<u4").astype(np.int64) for k in ("sizes", "shared"))
            found, first, at = np.unique(row, return_index=True, return_inverse=True)
            total = np.bincount(at, shared).astype(np.int64)
            yield pa.record_batch({"row": found[100 * total >= min_percent * n[first]]})

    return add


def _row_grams(docs: DataFrame, size: int) -> DataFrame:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for t in text_slices(batch.column("text"), lower=True, limit=SLICE_BYTES):
                doc, gram = gram_sets(t, size)
                cuts = np.searchsorted(doc, np.arange(len(t) + 1))
                offsets = pa.array(cuts, pa.int32())
                yield pa.record_batch([batch.column("doc_id").slice(t.first, len(t)), pa.array(np.diff(cuts)),
                                       pa.ListArray.from_arrays(offsets, pa.array(gram.view(np.int64)))],
                                      names=["doc_id", "n", "grams"])

    return docs.select("doc_id", "text").mapInArrow(rows, "doc_id long, n long, grams array<long>")


def overlap_counts(starts: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """Shared n-grams of all pairs of rows (row k has ``grams[starts[k]:
    starts[k + 1]]``), accumulated over blocks of n-grams."""
    n = len(starts) - 1
    order = np.argsort(grams, kind="stable")
    row = np.repeat(np.arange(n), np.diff(starts))[order]
    gram = grams[order]
    first = np.flatnonzero(np.append(True, gram[1:] != gram[:-1]))
    count = np.diff(np.append(first, len(gram)))
    total = np.zeros(n * n, np.float32)
    for k in range(2, DENSE_ROWS + 1):  # few rows: add their pairs
        having = row[first[count == k][:, None] + np.arange(k)]
        for i in range(k if len(having) else 0):
            for j in range(i + 1, k):
                total += np.bincount(having[:, i] * n + having[:, j], minlength=n * n).astype(np.float32)
    total = total.reshape(n, n)
    total = total + total.T
    often = np.flatnonzero(count > DENSE_ROWS)
    width = max(1, min(4096, (1 << 24) // n))
    for lo in range(0, len(often), width):
        some = often[lo:lo + width]
        column = np.repeat(np.arange(len(some)), count[some])
        entry = np.repeat(first[some], count[some]) + np.arange(len(column)) - np.repeat(
            np.cumsum(count[some]) - count[some], count[some])
        block = np.zeros((n, len(some)), np.float32)
        block[row[entry], column] = 1
        total += block @ block.T
    return total


def _links(min_percent: int):
    """Compares the rows of one tile: for each, the smallest row that links
    reach inside the tile, and its number of links."""
    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by("doc_id")
        ids, n = table.column("doc_id").to_numpy(), table.column("n").to_numpy()
        lists = table.column("grams").combine_chunks()
        both = overlap_counts(np.append(0, np.cumsum(n)), lists.flatten().to_numpy())
        linked = 100 * both >= min_percent * (n[:, None] + n[None, :] - both)
        np.fill_diagonal(linked, False)
        side, left, right = (table.column(k).to_numpy() for k in ("side", "i", "j"))
        if left[0] != right[0]:  # pairs inside one side belong to its own tile
            linked &= side[:, None] != side[None, :]
        low = np.arange(len(ids))
        while True:
            near = np.minimum(low, np.where(linked, low[None, :], len(ids)).min(1, initial=len(ids)))
            near = near[near]
            if (near == low).all():
                break
            low = near
        return pa.table({"doc_id": ids, "near": ids[low], "links": linked.sum(1)})

    return compare


def join_similar(docs: DataFrame, size: int = 5, min_percent: int = 75) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` (the smallest doc_id that
    links reach) and ``n_links`` (how many different n-gram sets its own links
    with) for every row of ``docs`` (doc_id long, text).

    Two documents link when 100 times the intersection of their sets of
    ``size``-word n-grams is at least ``min_percent`` times the union.  NULL and
    wordless texts have no n-gram and link with nothing, not even each other.
    Equal rows are one document; different texts need different doc_ids."""
    spark, docs = docs.sparkSession, docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sets = store(_set_table(docs, size), "ngram-sets")
    full = sets.where("n > 0")
    blocks = max(int(spark.conf.get("spark.sql.shuffle.partitions")),
                 -(-(sets.agg(F.sum("n")).first()[0] or 0) // BLOCK_GRAMS))
    sharing = (_incidence(docs, size, blocks).repartitionById(blocks, F.col("block"))
               .mapInArrow(_shared(blocks), "bucket int, rows binary, sizes binary, shared binary")
               .repartitionById(blocks, F.col("bucket")).mapInArrow(_sharing_rows(min_percent), "row long"))
    classes = full.groupBy("row").agg(F.min("doc_id").alias("doc_id"))
    left = store(classes.join(sharing, "row", "left_semi").select("doc_id"), "ngram-rows")
    rows = store(_row_grams(docs.join(bounded_broadcast(left, 1_000_000), "doc_id", "left_semi"), size)
                 .dropDuplicates(["doc_id"]), "ngram-row-sets")

    # The rarest n-grams of each row; those of one row only come first in the
    # order and need not move.  The rest are dealt by row before they are gathered:
    # after the join each task holds a few n-grams of nearly every row, so lists
    # made there would be rows times tasks.
    entries = rows.select("doc_id", "n", F.explode("grams").alias("gram"))
    common = entries.groupBy("gram").agg(F.count(F.lit(1)).alias("df")).where("df > 1")
    kept = (entries.join(common, "gram").repartition("doc_id").groupBy("doc_id", "n")
            .agg(F.array_sort(F.collect_list(F.struct("df", "gram"))).alias("order")))
    spare = F.col("n") - F.ceil(F.col("n") * min_percent / 100) + 1 - (F.col("n") - F.size("order"))
    rare = kept.where(spare > 0).select("doc_id", F.explode(F.slice("order", 1, spare.cast("int"))).alias("g"))
    rare = store(rare.select("doc_id", F.col("g.gram").alias("gram")), "ngram-rare")
    near = rare.groupBy("gram").agg(F.min("doc_id").alias("b"), F.count(F.lit(1)).alias("df")).where("df > 1")
    hoods = link_components(rare.join(near, "gram").select(F.col("doc_id").alias("a"), "b").distinct())

    members = rows.join(hoods.withColumnRenamed("node", "doc_id"), "doc_id")
    tiles = members.groupBy("component").agg(
        F.greatest(F.ceil(F.sum("n") / TILE_GRAMS), F.ceil(F.count("n") / TILE_ROWS)).cast("int").alias("tiles"),
        F.count("n").alias("rows")).where("rows > 1")
    side = F.pmod(F.xxhash64("doc_id"), F.col("tiles")).cast("int")
    placed = (members.join(tiles, "component").withColumn("side", side)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
              .select("doc_id", "n", "grams", "component", "side", F.least("side", "other").alias("i"), F.greatest("side", "other").alias("j")))
    found = store(placed.groupBy("component", "i", "j").applyInArrow(
        _links(min_percent), "doc_id long, near long, links long"), "ngram-links")
    links = found.groupBy("doc_id").agg(F.sum("links").alias("n_links"))
    groups = link_components(found.where("near < doc_id").select(F.col("doc_id").alias("a"), F.col("near").alias("b")))
    known = (classes.join(links, "doc_id", "left").join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
             .select("row", F.coalesce("component", "doc_id").alias("component_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")))
    return (full.join(known, "row").select("doc_id", F.col("n").alias("n_shingles"), "component_id", "n_links")
            .union(sets.where("n = 0").select("doc_id", "n", "doc_id", F.lit(0).cast("long"))))
