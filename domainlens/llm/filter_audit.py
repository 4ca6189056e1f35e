"""What each quality filter removes, in every order of applying the filters.

Every document becomes one of 32 sets of failed filters, and only the sets are
counted.  From these counts follows how many documents any coalition of filters
removes; what a filter removes at its step of an order is the difference between two
coalitions.  A filter's fair share of all removals is its Shapley value: the
additive model of the coalitions' removals that fits best under the Shapley kernel,
with the removals of all filters together kept exactly.  Its normal equations are
solved once, in fractions.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import permutations
from math import comb, factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from domainlens.llm.textbatch import store

FILTERS = "ABCDE"
SETS = 1 << len(FILTERS)
GROUPS = ("docs", "good", "toxic")
COLUMNS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def text_failures(text: Column) -> Column:
    """The filters that a text fails by itself, as bits: A, too few words; B, too
    few different ones; C, too many capitals; D, symbols of markup and code."""
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    n = F.size(words)
    failed = (n < 50, 100 * F.size(F.array_distinct(words)) < 65 * n, 100 * capitals > 5 * F.length(text), text.rlike(r"[#$%&*|]"))
    return sum((F.when(f, 1 << k).otherwise(0) for k, f in enumerate(failed)), F.lit(0))


def count_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part``, the set of ``failed`` filters and how many documents have it: all,
    good ones and toxic ones.

    Filter E is failed by each document whose text a smaller doc_id has.  All
    copies of a text fail the same of the other filters, so it is enough to find each
    text's first document; no group of copies is gathered."""
    text = F.coalesce("text", F.lit(""))
    marks = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"),
                                         F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    rows = store(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"),
        F.unhex(F.sha2(text, 256)).alias("print"), text_failures(text).alias("failed")), "audit-rows")
    first = rows.where("doc_id is not null").groupBy("print").agg(F.min("doc_id").alias("doc_id")).withColumn("copy", F.lit(0))
    return (rows.join(first, ["print", "doc_id"], "left").join(marks, "doc_id", "left")
            .groupBy("part", (F.col("failed") + F.when(F.col("copy").isNull(), 16).otherwise(0)).alias("failed"))
            .agg(F.count(F.lit(1)).alias("docs"), *[F.sum(F.coalesce(k, F.lit(0))).alias(k) for k in ("good", "toxic")]))


def shapley_shares() -> np.ndarray:
    """One row a filter: how often each coalition's removals count towards its
    Shapley value, times the number of orders (so all entries are whole).

    Minimise the kernel-weighted squares of ``v(S) - sum(x[i] for i in S)`` over the
    coalitions S between none and all, with ``sum(x) = v(all)``: six linear equations,
    the last one of the constraint."""
    n = len(FILTERS)
    members = [[s >> i & 1 for i in range(n)] for s in range(SETS)]
    kernel = [Fraction(n - 1, comb(n, sum(m)) * sum(m) * (n - sum(m))) if 0 < sum(m) < n else Fraction(0) for m in members]
    system = [[sum(kernel[s] * members[s][i] * members[s][j] for s in range(SETS)) for j in range(n)] + [Fraction(1)]
              + [kernel[s] * members[s][i] for s in range(SETS)] for i in range(n)]
    system.append([Fraction(1)] * n + [Fraction(0)] + [Fraction(s == SETS - 1) for s in range(SETS)])
    for i in range(n + 1):  # Gauss and Jordan, with the right sides of all coalitions at once
        pivot = next(r for r in range(i, n + 1) if system[r][i])
        system[i], system[pivot] = system[pivot], system[i]
        system[i] = [x / system[i][i] for x in system[i]]
        for r in range(n + 1):
            if r != i and system[r][i]:
                system[r] = [a - system[r][i] * b for a, b in zip(system[r], system[i])]
    return np.array([[int(x * factorial(n)) for x in row[n + 1:]] for row in system[:n]], np.int64)


def audit_orders(counts: np.ndarray) -> Iterator[tuple]:
    """The audit's rows from ``counts[failed set, group]`` of one part."""
    coalition = np.arange(SETS)
    gone = (coalition[:, None] & coalition[None, :] > 0) @ counts  # removals of each coalition
    shapley = shapley_shares() @ gone[:, 0]
    total, everyone = counts[:, 0].sum(), SETS - 1
    fails = [counts[coalition >> i & 1 > 0, 0].sum() for i in range(len(FILTERS))]
    for order in permutations(range(len(FILTERS))):
        before = 0
        for step, i in enumerate(order, 1):
            after = before | 1 << i
            removed, good, toxic = gone[after] - gone[before]
            yield ("".join(FILTERS[k] for k in order), step, total - gone[after, 0], removed, fails[i] - removed,
                   gone[everyone, 0] - gone[everyone ^ 1 << i, 0], good, toxic, shapley[i])
            before = after


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per ``part`` (a source; NULL is the empty text), ``filter_order`` and
    ``step``: documents kept after the step, removed in it, redundant (failing its
    filter, but gone before), failing only its filter, good and toxic ones lost, and
    the filter's Shapley value times the number of orders.

    ``docs`` has doc_id, text (NULL: empty) and source, ``labels`` doc_id, quality and
    toxic (1 is good, 1 is toxic; a document with several labels has any of them).  Rows
    that repeat the first doc_id of a text all count as first; a row without doc_id is
    a copy.  An empty table gives no rows."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                counts = np.zeros((SETS, len(GROUPS)), np.int64)
                for s in part["sets"]:
                    counts[s["failed"]] = [s[g] for g in GROUPS]
                order, step, *numbers = zip(*audit_orders(counts))
                yield pa.record_batch([pa.array([part["part"]] * len(order)), pa.array(order), pa.array(step, pa.int32()),
                                       *(pa.array(x, pa.int64()) for x in numbers)], names=["part", "filter_order", "step", *COLUMNS])

    sets = count_failures(docs, labels).groupBy("part").agg(F.collect_list(F.struct("failed", *GROUPS)).alias("sets"))  # 32 at most
    return sets.mapInArrow(rows, "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in COLUMNS))
