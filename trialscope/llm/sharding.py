"""Documents laid out in shards of nearly equal size, by sampled splitters.

Records are sorted by a hash of their text, which mixes them well and keeps
equal texts together. Splitters are quantiles of a sample in which a record's
chance grows with its size, so the ranges between them hold about as many
bytes each. Ranges are counted, those that came out overfull (one text with
very many copies) are divided by document, and runs of ranges make up shards.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trialscope.llm.work import broadcast_if_small, stored, table

SHARDS = 16

#: Ranges per shard. A shard's size is off by about one range at most.
RANGES_PER_SHARD = 128

#: Records drawn for the splitters, about.
SAMPLE = 200_000

#: Records that are numbered in one task, about.
NUMBERED_ROWS = 100_000

#: Hashes are cut to so many bits, which a double holds exactly.
BITS = 53


def _hash(*columns: Column | str) -> Column:
    """Hash of ``columns`` as a whole number from 0 to below 2^53."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 64 - BITS)


def _measured(documents: DataFrame, text: str) -> DataFrame:
    whole = F.coalesce(F.col(text).cast("string"), F.lit(""))
    return documents.withColumns({"size": F.octet_length(whole).cast("long") + 1, "_place": _hash(whole), "_second": _hash("doc_id", F.lit(1))})


def splitters(measured: DataFrame, ranges: int, size: int) -> list[int]:
    """Distinct quantiles of ``_place`` in a size-weighted sample; ``size`` is the total.

    Draws by hash, so the same records are drawn each time. At most
    ``ranges - 1`` numbers reach the driver. An empty table is cut in the middle.
    """
    chance = F.col("size") * (SAMPLE / max(size, 1))
    drawn = measured.where(_hash("_place", "_second", F.lit(2)) / 2.0**BITS < chance)
    cuts = drawn.agg(F.percentile_approx("_place", [k / ranges for k in range(1, ranges)], 10 * ranges).alias("at")).first()["at"]
    return sorted(set(cuts or [1 << BITS - 1]))


def with_shards(documents: DataFrame, shards: int = SHARDS, text: str = "text") -> DataFrame:
    """``documents`` with ``size``, ``shard`` and ``slot``.

    ``size`` is the text's UTF-8 length plus 1 (null: 1). Shards go from 0 to
    ``shards - 1`` and hold nearly equal sums of sizes; copies of a text share
    one unless they straddle a border between shards. ``slot`` numbers a
    shard's rows from 0 without gaps. Input columns of these names are
    replaced. An empty table stays empty.
    """
    measured = _measured(documents, text)
    narrow = stored(measured.select("size", "_place", "_second"), "record-sizes")
    total, rows = narrow.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count(F.lit(1))).first()
    cuts = splitters(narrow, shards * RANGES_PER_SHARD, total)
    ranged = Bucketizer(splits=[-math.inf, *[c + 0.5 for c in cuts], math.inf], inputCol="_place", outputCol="_range")

    share = max(total / (shards * RANGES_PER_SHARD), 1)
    counted = ranged.transform(narrow).groupBy("_range").agg(F.sum("size").alias("_bytes"), F.count(F.lit(1)).alias("_rows"))
    # One row per range, of which there is a fixed number.
    before = F.sum("_bytes").over(Window.orderBy("_range")) - F.col("_bytes")
    overfull = F.col("_bytes") > 2 * share
    parts = F.greatest(F.ceil(F.col("_rows") / NUMBERED_ROWS), F.when(overfull, F.ceil(F.col("_bytes") / share)).otherwise(1))
    ranges = F.broadcast(stored(counted.select("_range", before.alias("_before"), "_bytes", overfull.alias("_overfull"), parts.alias("_parts")), "ranges"))

    def placed(records: DataFrame) -> DataFrame:
        part = F.floor(F.col("_second") / 2.0**BITS * F.col("_parts"))
        middle = F.when(F.col("_overfull"), (F.col("_part") + 0.5) / F.col("_parts")).otherwise(0.5) * F.col("_bytes") + F.col("_before")
        return ranged.transform(records).join(ranges, "_range").withColumn("_part", part).withColumn(
            "shard", F.least(F.floor(middle * shards / max(total, 1)), F.lit(shards - 1)).cast("int"))

    own = placed(narrow).groupBy("shard", "_range", "_part").agg(F.count(F.lit(1)).alias("_n"))
    earlier = F.sum("_n").over(Window.partitionBy("shard").orderBy("_range", "_part")) - F.col("_n")
    offsets = broadcast_if_small(stored(own.select("_range", "_part", earlier.alias("_first")), "range-offsets"))
    order = Window.partitionBy("_range", "_part").orderBy("_place", "_second", "doc_id")
    numbered = placed(measured).withColumn("_row", F.row_number().over(order)).join(offsets, ["_range", "_part"])
    extra = ["_place", "_second", "_range", "_part", "_parts", "_before", "_bytes", "_overfull", "_row", "_first"]
    return numbered.withColumn("slot", F.col("_first") + F.col("_row") - 1).drop(*extra)


def write_shards(documents: DataFrame, path: str, shards: int = SHARDS, text: str = "text") -> None:
    """Write ``documents`` as Parquet to one folder per shard under ``path``, which must not exist."""
    with_shards(documents, shards, text).write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of every document, with its size and a checksum of its text."""
    documents = table(spark, root, "documents").select("doc_id", "text")
    checked = documents.withColumn("text_crc32", F.crc32(F.coalesce("text", F.lit(""))))
    return with_shards(checked).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
