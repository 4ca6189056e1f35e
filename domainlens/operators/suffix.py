"""Public suffix and registered domain of host names, under a rules table.

Rules come as a table ``(rule, kind, is_private)`` where ``kind`` is
``exact`` (``rule``), ``wildcard`` (``*.rule``) or ``exception``
(``!rule``).  Private rules count like public ones and there is no implicit
``*`` rule, so a host under an unknown suffix gets ``''`` for both parts.

The plan works on the distinct hosts only: each host is exploded into its
label tails, the tails are equi-joined to the rules (broadcast by the
planner when small, as the public list is), and the best match per host is
picked with ``max_by``: an exception beats any other rule, otherwise the
longest suffix wins.  The
distinct, the explode and the per-host aggregate share one hash
partitioning, so the whole step costs one shuffle of distinct hosts plus the
join back to the caller's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from domainlens.operators.joins import hot_key_join
from domainlens.session import materialize


def split_hosts(hosts: DataFrame, host_col: str, rules: DataFrame) -> DataFrame:
    """For the distinct non-empty values of ``host_col`` return
    ``(host, suffix, registered_domain)``; hosts matching no rule are absent
    (callers map them to ``''``)."""
    h = (hosts.select(F.col(host_col).alias("host"))
         .where(F.col("host").isNotNull() & (F.col("host") != ""))
         .distinct())
    labels = F.split("host", r"\.", -1)
    n = F.size(labels)
    tails = h.select(
        "host",
        F.posexplode(F.transform(
            F.sequence(F.lit(1), n),
            lambda i: F.array_join(F.slice(labels, i, n - i + 1), "."))).alias("i0", "tail"),
        n.alias("n"))
    r = rules.select(F.col("rule").alias("tail"), "kind").distinct()
    m = tails.join(r, "tail")
    i = F.col("i0") + 1          # 1-based label index where the tail starts
    n = F.col("n")
    # Label count of the suffix each matching rule yields.
    k = (F.when(F.col("kind") == "exact", n - i + 1)
         .when((F.col("kind") == "wildcard") & (i > 1), n - i + 2)
         .when((F.col("kind") == "exception") & (n - i >= 1), n - i))
    prio = F.when(F.col("kind") == "exception", 1).otherwise(0)
    best = (m.withColumn("k", k).where(F.col("k").isNotNull())
            .groupBy("host", "n")
            .agg(F.max_by("k", F.struct(prio, F.col("k"))).alias("k")))
    labels = F.split("host", r"\.", -1)
    suffix = F.array_join(F.slice(labels, F.col("n") - F.col("k") + 1, F.col("k")), ".")
    regdom = F.when(F.col("n") > F.col("k"),
                    F.array_join(F.slice(labels, F.col("n") - F.col("k"), F.col("k") + 1), "."))
    return best.select("host", suffix.alias("suffix"),
                       F.coalesce(regdom, F.lit("")).alias("registered_domain"))


def add_public_suffix(df: DataFrame, host_col: str, rules: DataFrame,
                      suffix_col: str = "suffix",
                      domain_col: str = "registered_domain") -> DataFrame:
    """Add the public suffix and registered domain of ``host_col`` to every
    row of ``df``.  A NULL host gives NULL for both; a host without a
    matching rule, or an empty one, gives ``''``."""
    parts = split_hosts(df, host_col, rules).select(
        F.col("host").alias("_psl_host"), F.col("suffix").alias("_psl_suffix"),
        F.col("registered_domain").alias("_psl_domain"))
    joined = df.join(parts, df[host_col] == parts["_psl_host"], "left")
    present = F.col(host_col).isNotNull()
    return (joined
            .withColumn(suffix_col, F.when(present, F.coalesce("_psl_suffix", F.lit(""))))
            .withColumn(domain_col, F.when(present, F.coalesce("_psl_domain", F.lit(""))))
            .drop("_psl_host", "_psl_suffix", "_psl_domain"))


def add_public_suffixes(df: DataFrame, key: str, hosts: dict[str, tuple[str, str]],
                        rules: DataFrame) -> DataFrame:
    """Add suffix and registered-domain columns for several host columns of
    ``df`` in one pass.

    ``hosts`` maps a host column to its ``(suffix_col, domain_col)`` output
    names.  The hosts of all columns are split together (one distinct set),
    joined once as ``(key, column, host)`` triples and folded back per
    ``key``, which must identify the host values (e.g. one domain's
    exchangers).  NULL hosts give NULL, unmatched or empty ones ''.  The triples
    are stored, as three steps read them; a host that millions of rows name
    (a large mail provider's exchanger) joins in place."""
    triples = materialize(df.select(key, F.explode(F.array(*[
        F.struct(F.lit(c).alias("kind"), F.col(c).alias("host")) for c in hosts])).alias("t"))
        .select(key, "t.kind", "t.host")
        .where(F.col("host").isNotNull()))
    parts = split_hosts(triples, "host", rules).select(
        "host", F.col("suffix").alias("_psl_suffix"), F.col("registered_domain").alias("_psl_domain"))
    joined = hot_key_join(triples, parts, "host", "left")
    aggs = []
    for c, (sfx, dom) in hosts.items():
        hit = F.col("kind") == c
        aggs += [F.max(F.when(hit, F.coalesce("_psl_suffix", F.lit("")))).alias(sfx),
                 F.max(F.when(hit, F.coalesce("_psl_domain", F.lit("")))).alias(dom)]
    folded = joined.groupBy(key).agg(*aggs)
    return df.join(folded, key, "left")
