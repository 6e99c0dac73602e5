"""Balanced label propagation: linked documents gather in shards of even size.

Every document starts in a shard by its place in a hash order.  In each round it asks for the shard
most of its neighbours are in; the askers of a shard are ranked, its quota stays, and the others fill
the free places elsewhere, group by group.  Sizes are therefore even after every round, whatever the
links.  Neighbours with smaller ids count in odd rounds and those with larger ids in even ones, so two
linked documents do not keep changing places.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattgrid.llm.common import part_offsets, stored


def ranked(rows: DataFrame, order: list[str], name: str = "place") -> DataFrame:
    """Number all rows from 0 in the given order, with one range shuffle and no task that sees them all."""
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    # The low 33 bits number the rows of a partition, in its order.
    numbered = stored(ordered.withColumn("_at", F.monotonically_increasing_id()), "ranked")
    numbered = numbered.withColumn("_part", F.shiftright("_at", 33)).withColumn("_one", F.lit(1))
    starts = part_offsets(numbered, "_part", "_one")
    placed = numbered.join(F.broadcast(starts), "_part")
    return placed.withColumn(name, F.col("part_start") + F.col("_at").bitwiseAND((1 << 33) - 1)).drop("_part", "_at", "_one", "part_start")


def _interval(value: Column, ends: list[int]) -> Column:
    """The number of the interval that holds ``value``, given where each ends."""
    return reduce(lambda found, i: F.when(value < ends[i], F.lit(i)).otherwise(found), range(len(ends) - 2, -1, -1), F.lit(len(ends) - 1))


def balanced_shards(nodes: DataFrame, links: DataFrame, shards: int, rounds: int = 2) -> DataFrame:
    """Deal ``nodes`` (``id``, unique) into ``shards`` so that few ``links`` (``a``, ``b``) run between shards.

    Returns ``id``, ``shard`` and ``slot`` (gapless from 0 within a shard).  Shard sizes differ by one at most.
    Links with unknown or null ends have no effect.
    """
    links = links.select("a", "b").where("a <> b")
    total = nodes.count()
    quota = [total * (s + 1) // shards - total * s // shards for s in range(shards)]
    ends = [total * (s + 1) // shards for s in range(shards)]
    start = ranked(nodes.select("id", F.xxhash64("id").alias("_hash")), ["_hash", "id"])
    now = start.select("id", _interval(F.col("place"), ends).alias("shard"), F.lit(0).cast("long").alias("slot"))
    for turn in range(1, rounds + 1):
        now = stored(now, "shards")
        way = ("a", "b") if turn % 2 else ("b", "a")
        # Each document hears from neighbours on one side only.
        heard = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).select(F.col(way[0]).alias("id"), F.col(way[1]).alias("near"))
        votes = heard.join(now.select(F.col("id").alias("near"), F.col("shard").alias("wish")), "near").groupBy("id", "wish").agg(
            F.count("*").alias("votes"), F.min("near").alias("near")
        )
        best = votes.groupBy("id").agg(F.max_by(F.struct("wish", "near", "votes"), F.struct("votes", -F.col("wish"))).alias("_best"))
        # Documents that others gather around, and those that follow them, come first and side by side.
        hubs = heard.select(F.col("near").alias("id")).distinct().withColumn("_hub", F.lit(True))
        asked = now.join(best, "id", "left").join(hubs, "id", "left").select(
            "id",
            F.coalesce("_best.wish", "shard").alias("wish"),
            F.when(F.col("_best").isNull() & F.col("_hub").isNull(), 1).otherwise(0).alias("loose"),
            F.coalesce("_best.near", "id").alias("group"),
        )
        queue = ranked(asked, ["wish", "loose", "group", "id"])
        asking = {r["wish"]: r["count"] for r in queue.groupBy("wish").count().collect()}
        before = [sum(asking.get(t, 0) for t in range(s)) for s in range(shards + 1)]
        place = F.col("place") - F.element_at(F.array(*map(F.lit, before)), F.col("wish") + 1)
        most = F.element_at(F.array(*map(F.lit, quota)), F.col("wish") + 1)
        # Those beyond a quota are numbered through all shards and take the free places in turn.
        beyond = [max(0, asking.get(s, 0) - quota[s]) for s in range(shards)]
        free = [max(0, quota[s] - asking.get(s, 0)) for s in range(shards)]
        over = F.element_at(F.array(*(F.lit(sum(beyond[:s])) for s in range(shards))), F.col("wish") + 1) + place - most
        target = _interval(over, [sum(free[: s + 1]) for s in range(shards)])
        first = F.element_at(F.array(*(F.lit(min(asking.get(s, 0), quota[s]) - sum(free[:s])) for s in range(shards))), target + 1)
        stays = place < most
        now = queue.select("id", F.when(stays, F.col("wish")).otherwise(target).alias("shard"), F.when(stays, place).otherwise(first + over).cast("long").alias("slot"))
    return now


def equal_text_links(docs: DataFrame) -> DataFrame:
    """Link every document to the smallest ``doc_id`` with the same text; a null text counts as empty."""
    marked = docs.select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest"))
    first = marked.groupBy("digest").agg(F.min("doc_id").alias("a"), F.count("*").alias("n")).where("n > 1").drop("n")
    return marked.join(first, "digest").select("a", F.col("doc_id").alias("b")).where("a <> b")
