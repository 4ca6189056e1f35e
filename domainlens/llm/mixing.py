"""Mixing sources to target weights by Poisson replication.

A source whose documents should appear ``r`` times on average gives each of its
documents a Poisson-distributed number of copies with mean ``r``: the hash of the
document is a uniform number, and inverting the distribution turns it into a count.
Each document decides alone, so a hot source needs no counting task, and a second
run repeats the same copies.  All copies are then shuffled by a hash of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from domainlens.session import bounded_broadcast


def poisson_steps(rate: Column) -> Column:
    """The distribution function at 0, 1, 2, ... as an array, long enough for
    all but 1e-16 of the mass.  Terms are built from logarithms, so large rates
    don't vanish."""
    last = F.ceil(rate + 12 * F.sqrt(rate) + 20).cast("int")
    start = F.struct((-rate).alias("log"), F.exp(-rate).alias("sum"), F.array(F.exp(-rate)).alias("steps"))

    def add(acc: Column, k: Column) -> Column:
        log = acc["log"] + F.log(rate) - F.log(k.cast("double"))
        return F.struct(log.alias("log"), (acc["sum"] + F.exp(log)).alias("sum"),
                        F.concat(acc["steps"], F.array(acc["sum"] + F.exp(log))).alias("steps"))

    return F.when(rate > 0, F.aggregate(F.sequence(F.lit(1), last), start, add, lambda acc: acc["steps"])).otherwise(
        F.array(F.lit(1.0)))


def source_rates(docs: DataFrame, weights: dict[str | None, float] | None = None, power: float = 0.7,
                 size: float = 1.0) -> DataFrame:
    """``source``, its documents ``n`` and the mean copies ``rate`` of each.

    ``weights`` are target shares by source (others get none).  Without them a
    source's share is proportional to ``n ** power``, which lifts small sources.
    The mix has about ``size`` times as many rows as the input."""
    counts = docs.groupBy("source").agg(F.count(F.lit(1)).alias("n"))
    if weights is None:
        wanted = counts.withColumn("weight", F.pow("n", F.lit(power)))
    else:
        given = docs.sparkSession.createDataFrame([(k, float(v)) for k, v in weights.items()], "s string, weight double")
        wanted = (counts.join(given, F.col("source").cast("string").eqNullSafe(F.col("s")), "left")
                  .select("source", "n", F.coalesce("weight", F.lit(0.0)).alias("weight")))
    total = wanted.agg(F.sum("n").alias("all"), F.sum("weight").alias("weights")).first()
    scale = size * (total["all"] or 0) / (total["weights"] or 1)
    return wanted.select("source", "n", (F.col("weight") * F.lit(scale) / F.col("n")).alias("rate"))


def mix_sources(docs: DataFrame, weights: dict[str | None, float] | None = None, power: float = 0.7,
                size: float = 1.0, seed: int = 17, copy_column: str | None = None) -> DataFrame:
    """The columns of ``docs``, each row as often as its source's rate has it,
    in random order; ``copy_column`` numbers a document's copies from 1, in place of
    any column of that name.

    A NULL source is a source of its own.  Rows with the same doc_id get the
    same number of copies.  All columns pass through, whatever their names."""
    steps = source_rates(docs, weights, power, size).select(
        F.col("source").alias("of"), poisson_steps(F.col("rate")).alias("steps"))
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    uniform = F.shiftrightunsigned(F.xxhash64("row.doc_id", F.lit(seed)), 11) / float(1 << 53)
    # Sources are few as a rule; a table of over 100,000 joins with a shuffle.
    copies = rows.join(bounded_broadcast(steps, 100_000), F.col("row.source").eqNullSafe(F.col("of"))).select(
        "row", F.size(F.filter("steps", lambda s: s <= uniform)).alias("copies"))
    spread = (copies.where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
              .withColumn("place", F.xxhash64("row.doc_id", "copy", F.lit(seed + 1)))
              .repartition("place").sortWithinPartitions("place"))
    extra = [F.col("copy").alias(copy_column)] if copy_column else []
    return spread.select(*[F.col("row")[c].alias(c) for c in docs.columns if c != copy_column], *extra)
