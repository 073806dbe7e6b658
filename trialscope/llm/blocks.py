"""Similarity joins over a sorted table cut into blocks of bounded size.

Rows are sorted by group and position and cut into blocks. Only blocks that
share a group and lie within reach of each other meet, two at a time, so a
group of any size is spread over many tasks and none of them holds more than
two blocks. What a task finds leaves it as one row per linked row, never as
a list of pairs.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialscope.llm.work import stored

#: Rows in a block.
BLOCK_ROWS = 2048

_ROW_BITS = 33

#: What a comparison returns for every row that has links: how many, and the least linked row it knows of.
FOUND = "node long, links long, root long"


def in_blocks(rows: DataFrame, order: list[str], name: str) -> DataFrame:
    """``rows`` sorted by ``order`` over all partitions and stored, with ``span`` and ``block``.

    A span is one sorted partition, a block ``BLOCK_ROWS`` rows of it. Both
    numbers follow the order. ``rows`` should be a stored table: it is read
    twice. End ``order`` with a column that tells the rows of a group apart.
    """
    at = F.monotonically_increasing_id()
    laid = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("row", at)
    span = F.shiftright("row", _ROW_BITS)
    block = F.expr(f"row - (row & {(1 << _ROW_BITS) - 1}) % {BLOCK_ROWS}")
    return stored(laid.withColumns({"span": span, "block": block}), name)


def near_blocks(blocks: DataFrame, group: str, places: list[str], reach: float) -> DataFrame:
    """``group, first, second``: different blocks with rows of one group that may lie within ``reach``.

    ``places`` are coordinates in which linked rows differ by ``reach`` at
    most. Distant spans are set aside first, then distant blocks of the rest.
    """
    sides = [f(p).alias(f"{p}_{n}") for p in places for f, n in ((F.min, "low"), (F.max, "high"))]

    def pairs(boxes: DataFrame, key: str, also: list[str]) -> DataFrame:
        left, right = boxes.alias("l"), boxes.alias("r")
        close = [F.col(f"{a}.{p}_low") - F.col(f"{b}.{p}_high") <= reach for p in places for a, b in ("lr", "rl")]
        met = reduce(lambda x, y: x & y, [F.col(f"l.{group}") == F.col(f"r.{group}"), *close])
        return left.join(right, met & (F.col(f"l.{key}") <= F.col(f"r.{key}"))).select(
            F.col(f"l.{group}").alias(group), *[F.col(f"{s}.{c}").alias(f"{s}_{c}") for c in also for s in "lr"])

    boxes = blocks.groupBy(group, "span", "block").agg(*sides)
    spread = boxes.groupBy(group).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(group)
    boxes = stored(boxes.join(spread, group), "block-boxes")
    spans = boxes.groupBy(group, "span").agg(
        *[f(f"{p}_{n}").alias(f"{p}_{n}") for p in places for f, n in ((F.min, "low"), (F.max, "high"))])
    near = pairs(spans, "span", ["span"])
    left = near.join(boxes.withColumnRenamed("span", "l_span"), [group, "l_span"])
    right = boxes.select(group, F.col("span").alias("r_span"), F.col("block").alias("second"),
                         *[F.col(f"{p}_{n}").alias(f"{p}_{n}_2") for p in places for n in ("low", "high")])
    apart = [(F.col(f"{p}_low") - F.col(f"{p}_high_2") > reach) | (F.col(f"{p}_low_2") - F.col(f"{p}_high") > reach)
             for p in places]
    close = reduce(lambda x, y: x & y, [~x for x in apart])
    return left.join(right, [group, "r_span"]).where((F.col("block") < F.col("second")) & close).select(
        group, F.col("block").alias("first"), "second")


def compare_blocks(blocks: DataFrame, near: DataFrame, group: str, columns: list[str],
                   compare: Callable[[dict[str, np.ndarray | pa.ChunkedArray], int], tuple]) -> DataFrame:
    """Run ``compare`` on every block by itself and on every pair of ``near`` blocks.

    ``compare`` gets the arrow columns, sorted by row, and the number of rows of the first
    block; that number is 0 for a block by itself. It returns arrays of
    ``FOUND``. For two blocks only rows of their common group are sent.
    """
    kept = blocks.select(group, "block", "row", *columns)
    alone = kept.select("*", F.col("block").alias("first"), F.col("block").alias("second"))
    sent = [kept.join(near.withColumn("block", F.col(side)), [group, "block"]).select(alone.columns)
            for side in ("first", "second")]

    def run(found: pa.Table) -> pa.Table:
        found = found.sort_by("row")
        first, block = found["first"][0].as_py(), found["block"].to_numpy()
        split = int((block == first).sum()) if first != found["second"][0].as_py() else 0
        return pa.table([pa.array(x, pa.int64()) for x in compare(found, split)], names=["node", "links", "root"])

    return reduce(DataFrame.unionByName, sent, alone).groupBy("first", "second").applyInArrow(run, FOUND)


def merge_roots(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the sets of ``a[k]`` and ``b[k]`` for every k; ``roots`` has each row's least known row."""
    while True:
        x, y = roots[a], roots[b]
        apart = x != y
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(roots, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while (further := roots[roots] != roots).any():
            roots[further] = roots[roots[further]]
