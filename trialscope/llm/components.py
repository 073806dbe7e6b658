"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialscope.llm.work import stored


def _linked_to_least(links: DataFrame, upward: bool) -> DataFrame:
    """Link the neighbours of every node to the least of them and the node itself.

    ``upward`` moves a node's larger neighbours, otherwise the smaller ones
    and the node. The least neighbour is a map-side reduced minimum, so a node
    with very many links costs one row per task.
    """
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    sides = both if upward else both.where("a > b")
    least = sides.groupBy("a").agg(F.min("b").alias("least")).select(
        F.col("a").alias("node"), F.least("a", "least").alias("least"))
    moved = sides.where("b > a") if upward else sides
    found = moved.join(least, moved.a == least.node).select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not upward:
        found = found.unionByName(least.select(F.col("node").alias("a"), F.col("least").alias("b")))
    return found.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (``a, b``, no nulls): the least node reachable from it.

    Alternates two steps that keep components as they are while they pull all
    nodes towards the least one, until a pass changes nothing. Each pass is a
    written table, so neither lineage nor driver memory grows.
    """
    mark = lambda t: t.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    now = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before, after = None, mark(now)
    while after != before and after[0]:
        now = stored(_linked_to_least(_linked_to_least(now, upward=True), upward=False), "links")
        before, after = after, mark(now)
    roots = now.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.unionByName(roots.select(F.col("root").alias("node"), "root").distinct())
