"""Connected components of a graph given as a table of edges.

Two steps alternate until nothing changes: every node hands its larger
neighbours to the smallest node it knows (large star), then its smaller ones
(small star).  Paths shrink by a constant factor each round, so a chain of a
thousand nodes needs about ten rounds, not a thousand.  A round is a grouped
minimum with map-side combining and one join; its edges go to the checkpoint
folder, so lineage stays short and a lost executor repeats one round only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from domainlens.operators.joins import hot_key_join
from domainlens.session import checkpoint_root


def link_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component`` for every node of the undirected edges
    ``a``--``b``: the smallest node it can reach.  Nodes are of any ordered
    type; edges with a NULL end are ignored, loops keep their node."""
    checkpoint_root(edges.sparkSession)
    ends = edges.select(F.col(a).alias("u"), F.col(b).alias("v")).where("u is not null and v is not null")
    nodes = ends.select("u").union(ends.select("v")).distinct().checkpoint()
    stars, before = _down(ends).checkpoint(), None
    while True:
        both = stars.union(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = _down(hot_key_join(both.where("v > u"), low, "u", "inner").select(F.col("v").alias("u"), F.col("m").alias("v")))
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = hot_key_join(large, low, "u", "inner").select(F.col("v").alias("u"), F.col("m").alias("v")).union(low)
        stars = _down(small).checkpoint()
        now = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return nodes.join(stars, "u", "left").select(F.col("u").alias("node"), F.coalesce("v", "u").alias("component"))


def _down(edges: DataFrame) -> DataFrame:
    """Distinct edges from the larger node to the smaller, without loops."""
    return edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where("u > v").distinct()


def connected_components(nodes: DataFrame, edges: DataFrame, node: str = "domain",
                         key: str = "key") -> DataFrame:
    """``(node, component, size)`` for every row of ``nodes``: the smallest
    node of its component (binary string order) and the component's node
    count.  ``edges`` links nodes to keys (an address, an exchanger); nodes
    without edges are their own component of size 1.

    A key stands for an edge from each of its nodes to the smallest one, so a
    key shared by millions of nodes gives millions of edges, never pairs."""
    pairs = edges.select(F.col(node).alias("n"), F.col(key).alias("k")).distinct()
    first = pairs.groupBy("k").agg(F.min("n").alias("first"))
    links = hot_key_join(pairs, first, "k", "inner").select(F.col("n").alias("a"), F.col("first").alias("b"))
    found = link_components(links)
    labels = (nodes.select(F.col(node).alias("node")).distinct().join(found, "node", "left")
              .select("node", F.coalesce("component", "node").alias("component")).checkpoint())
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return hot_key_join(labels, sizes, "component", "inner").select(F.col("node").alias(node), "component", "size")
