"""Spreading rows over tasks in the order of an id, with buckets that are known
before the rows move."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def id_bounds(docs: DataFrame, buckets: int) -> list[int]:
    """At most ``buckets - 1`` ids that cut ``doc_id`` into even ranges."""
    cuts = docs.agg(F.percentile_approx("doc_id", [k / buckets for k in range(1, buckets)] or [0.5],
                                        10 * max(buckets, 100)).alias("c")).first()["c"]
    return sorted(set(cuts or []))[:max(0, buckets - 1)]


def bucket_of(column: Column, bounds: list[int]) -> Column:
    """The number of bounds below the id.  Bounds are searched in two steps
    of about the square root of their number."""
    if not bounds:
        return F.lit(0)
    width = max(1, int(len(bounds) ** 0.5))
    groups = [bounds[k:k + width] for k in range(0, len(bounds), width)]
    passed = F.size(F.filter(F.array(*[F.lit(g[-1]) for g in groups]), lambda b: b < column))
    inner = F.array(*[F.array(*map(F.lit, g)) for g in [*groups, [groups[-1][-1]]]])
    rest = F.when(passed == len(groups), F.lit(len(bounds) - len(groups) * width)).otherwise(
        F.size(F.filter(F.element_at(inner, passed + 1), lambda b: b < column)))
    return (passed * width + rest).cast("int")


def beside_next(docs: DataFrame, buckets: int) -> DataFrame:
    """``bucket``, ``doc_id``, ``text`` and ``lent``, in tasks of even size
    and, inside a bucket, in descending order of doc_id (then text).

    The row after the last of a bucket is its successor, lent from the bucket
    below and marked ``lent``; the lowest bucket borrows the very first row.
    So every row's successor is the next row of the same task, and each text
    moves once."""
    ids = docs.select("doc_id").where("doc_id is not null")
    bounds = id_bounds(ids, buckets)
    bucket = bucket_of(F.col("doc_id"), bounds)
    tops = sorted(map(tuple, ids.groupBy(bucket.alias("b")).agg(F.max("doc_id")).collect()))
    lend = [(top, tops[(k + 1) % len(tops)][0]) for k, (_, top) in enumerate(tops)]  # one row a bucket
    to = docs.sparkSession.createDataFrame(lend, "doc_id long, borrower int")
    rows = (docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
            .join(F.broadcast(to), "doc_id", "left")
            .select("doc_id", "text", F.explode(F.array_compact(F.array(
                F.struct(bucket.alias("bucket"), F.lit(False).alias("lent")),
                F.when(F.col("borrower").isNotNull(), F.struct(F.col("borrower").alias("bucket"), F.lit(True).alias("lent")))))).alias("to")))
    return (rows.select("to.bucket", "to.lent", "doc_id", "text")
            .repartitionById(len(bounds) + 1, F.col("bucket"))
            .sortWithinPartitions("bucket", "lent", F.desc("doc_id"), F.desc("text")))


def successors(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[tuple[list[int], list[str]]]:
    """From the rows of ``beside_next``: ids, and their texts with the
    successor of the last one added, in runs of about ``limit`` characters."""
    ids, texts, size, bucket, closed = [], [], 0, None, False
    for batch in batches:
        for b, lent, doc_id, text in zip(*(batch.column(k).to_pylist() for k in ("bucket", "lent", "doc_id", "text"))):
            if b != bucket:
                ids, texts, size, bucket, closed = [], [], 0, b, False
            if closed:
                continue  # another row with the lent id
            if ids and (lent or size > limit):
                yield ids, [*texts, text]
                ids, texts, size = [], [], 0
            closed = lent
            if not lent:
                ids.append(doc_id)
                texts.append(text)
                size += len(text)
