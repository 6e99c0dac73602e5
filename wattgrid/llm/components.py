"""Connected components of a link table, by repeated star contraction.

Each pass rewires every node's neighbours to the smallest id among them, first
the larger neighbours, then the smaller ones, until nothing changes.  Minima are
plain aggregates, combined before the shuffle, so a node with very many links
does not gather them in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattgrid.llm.common import stored


def _large_star(links: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to the node's smallest neighbour."""
    both = links.select("a", "b").unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    return both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b").distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them (links run from large to small)."""
    low = links.groupBy("a").agg(F.min("b").alias("low"))
    near = links.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b")
    return near.unionAll(low.select("a", F.col("low").alias("b"))).distinct()


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every node that is not the smallest of its component.

    ``component`` is the smallest node reachable over ``links``.  Nodes without links, and links
    with a null end or from a node to itself, have no row.
    """
    pairs = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"), F.col(a).isNotNull().alias("x"), F.col(b).isNotNull().alias("y"))
    now = stored(pairs.where("x and y and a <> b").select("a", "b").distinct(), "components")
    digest = [F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))]
    before = tuple(now.agg(*digest).first())
    while before[0]:
        now = stored(_small_star(_large_star(now)), "components")
        after = tuple(now.agg(*digest).first())
        if after == before:
            break
        before = after
    return now.select(F.col("a").alias("node"), F.col("b").alias("component"))
