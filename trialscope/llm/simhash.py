"""Near-duplicate texts by SimHash fingerprints, compared through pivot distance tables.

A fingerprint has one bit for each of 64 votes over a text's shingles, so
similar texts differ in few bits. Every distinct fingerprint carries its
Hamming distances to a set of reference fingerprints. By the triangle
inequality, two fingerprints within ``k`` bits have distances within ``k`` to
every reference; pairs whose largest difference is greater are discarded
unseen, the others are verified.

Fingerprints within ``k`` bits agree wholly in one of ``k + 1`` segments, so
only those that share a segment are held against each other at all.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope.llm.blocks import compare_blocks, in_blocks, merge_roots, near_blocks
from trialscope.llm.components import connected_components
from trialscope.llm.work import stored, table

#: Words in a shingle, and the bits in which linked fingerprints differ at most.
SHINGLE_WORDS, MOST_BITS = 4, 4

#: Reference fingerprints.
PIVOTS = [int.from_bytes(hashlib.sha256(b"pivot %d" % k).digest()[:8], "little", signed=True) for k in range(16)]

HASH_SEED = 42

#: Shingles, and pairs of fingerprints, handled at once.
CHUNK = 1 << 18


def fingerprint(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit SimHash of UTF-8 ``text``; 0 if it has no words.

    A-Z are lower-cased; words are cut at space and the ASCII controls 9 to
    13. A text with fewer words than a shingle is one shingle.
    """
    parts = text.lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum([len(p) + 1 for p in parts])
    starts = np.append(0, ends[:-1])
    n = max(1, len(parts) - words + 1)
    last = ends[min(words, len(parts)) - 1:] - 1
    votes = np.zeros(64, np.int64)
    for k in range(0, n, CHUNK):
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], HASH_SEED)
                           for a, b in zip(starts[k:min(k + CHUNK, n)].tolist(), last[k:k + CHUNK].tolist())], "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(votes * 2 > n, bitorder="little").view("<i8")[0])


def with_fingerprint(documents: DataFrame, text: str = "text", words: int = SHINGLE_WORDS) -> DataFrame:
    """``documents`` with ``fingerprint`` (signed long; null text: 0). An input column of that name is replaced."""
    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(bytes(t.as_buffer()), words) if t.is_valid else 0 for t in texts], pa.int64())

    return documents.withColumn("fingerprint", simhash(F.col(text).cast("string")))


def _by_segment(prints: DataFrame, bits: int) -> DataFrame:
    """Every fingerprint once per segment, with its distances to the pivots."""
    edges = [round(64 * k / (bits + 1)) for k in range(bits + 2)]
    segments = F.array(*[
        F.struct(F.lit(k).alias("part"), F.expr(f"shiftrightunsigned(shiftleft(fingerprint, {64 - b}), {64 - b + a})").alias("value"))
        for k, (a, b) in enumerate(zip(edges, edges[1:]))])
    distances = [F.bit_count(F.col("fingerprint").bitwiseXOR(F.lit(p))).cast("byte") for p in PIVOTS]
    return prints.select("fingerprint", distances[0].alias("place"), F.array(*distances).alias("distances"),
                         F.explode(segments).alias("segment")).select(
        "fingerprint", "place", "distances", F.expr(f"segment.value * {bits + 1} + segment.part").alias("segment"))


def fingerprint_links(prints: DataFrame, bits: int = MOST_BITS) -> DataFrame:
    """Links ``a, b`` that join all of the distinct ``prints`` within ``bits`` of each other, and no others.

    They are a tree over each set of fingerprints that a task finds
    connected, not all pairs of it.
    """
    blocks = in_blocks(stored(_by_segment(prints, bits), "pivot-table"), ["segment", "place", "fingerprint"], "pivot-blocks")

    def compare(rows: pa.Table, split: int) -> tuple:
        values = rows["fingerprint"].to_numpy()
        table_ = rows["distances"].combine_chunks().flatten().to_numpy().reshape(len(values), -1)
        segment = rows["segment"].to_numpy()
        place = np.cumsum(np.append(0, segment[1:] != segment[:-1])) * 1000 + table_[:, 0]
        low = np.searchsorted(place, place - bits)
        high = np.arange(len(values))
        if split:
            low, high = np.where(high < split, 0, low), np.where(high < split, 0, split)
        room = np.append(0, np.cumsum(np.maximum(high - low, 0)))
        roots = np.arange(len(values))
        begin = 0
        while begin < len(values):
            end = max(begin + 1, int(np.searchsorted(room, room[begin] + CHUNK, "right")) - 1)
            counts = np.diff(room[begin:end + 1])
            b = np.repeat(np.arange(begin, end), counts)
            a = np.arange(len(b)) + np.repeat(low[begin:end] - room[begin:end] + room[begin], counts)
            for k in range(1, table_.shape[1]):
                near = np.abs(table_[a, k] - table_[b, k]) <= bits
                a, b = a[near], b[near]
            near = np.bitwise_count((values[a] ^ values[b]).view(np.uint64)) <= bits
            merge_roots(roots, a[near], b[near])
            begin = end
        linked = np.flatnonzero(roots != np.arange(len(values)))
        return values[linked], np.ones(len(linked)), values[roots[linked]]

    near = near_blocks(blocks, "segment", ["place"], bits)
    found = compare_blocks(blocks, near, "segment", ["fingerprint", "distances"], compare)
    return found.select(F.col("node").alias("a"), F.col("root").alias("b"))


def near_duplicates(documents: DataFrame, words: int = SHINGLE_WORDS, bits: int = MOST_BITS, text: str = "text",
                    key: str = "doc_id") -> DataFrame:
    """``doc_id`` (or another ``key``), ``fingerprint`` and ``component_id``, one row per row of ``documents``.

    ``component_id`` is the least ``doc_id`` of all texts that can be reached
    over links of at most ``bits`` bits, the text itself included. Null ids
    are passed over; it is null only if a whole component has no id. Equal
    texts share one fingerprint and count once in the search, however many
    they are.
    """
    marked = stored(with_fingerprint(documents.select(key, text), text, words).select(key, "fingerprint"), "fingerprints")
    prints = stored(marked.groupBy("fingerprint").agg(F.min(key).alias("least")), "distinct-fingerprints")
    roots = connected_components(fingerprint_links(prints, bits))
    placed = prints.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint"))
    least = placed.groupBy("root").agg(F.min("least").alias("component_id"))
    named = placed.select("fingerprint", "root").join(least, "root").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select(key, "fingerprint", "component_id")


def without_near_duplicates(documents: DataFrame, words: int = SHINGLE_WORDS, bits: int = MOST_BITS, text: str = "text") -> DataFrame:
    """One row of ``documents`` from each group of near-duplicates: that with the least ``doc_id``.

    Null ids come last; rows of equal id are told apart by their texts, and of
    repeated rows one stays.
    """
    marked = documents.withColumn("_mark", F.xxhash64("doc_id", text))
    keyed = marked.withColumn("_key", F.struct(F.col("doc_id").isNull(), "doc_id", "_mark"))
    found = near_duplicates(keyed, words, bits, text, "_key")
    kept = found.where(F.col("_key").eqNullSafe(F.col("component_id"))).select("_key._mark").distinct()
    return marked.join(kept, "_mark", "left_semi").dropDuplicates(["_mark"]).select(documents.columns)


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its fingerprint and near-duplicate group."""
    found = near_duplicates(table(spark, root, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
