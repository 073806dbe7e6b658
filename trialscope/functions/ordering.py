"""Global row numbering without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Here the rows are sorted with a range-partitioned ``orderBy`` (spread over
all executors), each row gets ``monotonically_increasing_id`` (partition index
in the upper bits, position in the partition below), and a table of one
count per partition, tiny, turns that into a dense position by adding the
rows of all earlier partitions.

The sorted rows are checkpointed first so the counting pass and the
numbering pass see exactly the same partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trialscope.session import checkpointable

_LOW_BITS = (1 << 33) - 1


def number_rows(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """``df`` sorted by ``order`` with a dense 1-based ``name`` column in that order."""
    sorted_rows = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    frozen = checkpointable(sorted_rows).checkpoint(eager=True)
    part = F.shiftright(F.col("_mid"), 33)
    counts = frozen.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))
    # One row per partition of the sorted data: a bounded table, safe to broadcast.
    numbered = frozen.withColumn("_part", part).join(F.broadcast(offsets), "_part")
    pos = F.col("_offset") + F.col("_mid").bitwiseAND(F.lit(_LOW_BITS)) + 1
    return numbered.withColumn(name, pos.cast("bigint")).drop("_mid", "_part", "_offset")
