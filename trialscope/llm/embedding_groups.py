"""Near-duplicate vectors by an epsilon grid order join.

Vectors are scaled to length one, so a least cosine is a greatest distance,
epsilon. They are projected on the leading principal directions and sorted by
the epsilon-wide grid cells they fall in. Two intervals of that sequence are
skipped if their bounds lie more than epsilon apart in one direction;
otherwise they are halved and joined in turn, until they are small enough to
be compared directly.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope.llm.blocks import compare_blocks, in_blocks, merge_roots, near_blocks
from trialscope.llm.components import connected_components
from trialscope.llm.work import stored, table

#: Vectors whose cosine is at least this are linked.
LEAST_COSINE = 0.98

#: Principal directions that the grid has.
DIRECTIONS = 4

#: The directions are fitted on this many vectors at most; they decide what can be skipped, never what is linked.
SAMPLE = 5_000

#: Vectors in an interval that is compared directly.
LEAF = 256

PLACES = [f"place_{k}" for k in range(DIRECTIONS)]


def principal_directions(vectors: DataFrame, most: int = SAMPLE) -> dict[int, np.ndarray]:
    """Leading principal directions by vector length, fitted on the ``most`` vectors a hash puts first."""
    rows = vectors.select("embedding", F.xxhash64("embedding").alias("_order")).orderBy("_order").limit(most).collect()
    found = {}
    for size in {len(r.embedding) for r in rows}:
        sample = np.array([r.embedding for r in rows if len(r.embedding) == size], np.float64)
        sample /= np.abs(sample).max(1, keepdims=True)
        sample /= np.linalg.norm(sample, axis=1, keepdims=True)
        found[size] = np.linalg.svd(sample - sample.mean(0), full_matrices=False)[2][:DIRECTIONS]
    return found


def unit_rows(lists: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Lists of one length as rows of length one, in double precision."""
    flat = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    rows = flat.flatten().to_numpy().astype(np.float64).reshape(len(lists), -1)
    rows /= np.abs(rows).max(1, keepdims=True)  # keeps squares within range
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _placed(vectors: DataFrame, directions: dict[int, np.ndarray]) -> DataFrame:
    """``vectors`` with their coordinates in the leading directions."""
    @F.arrow_udf("array<double>")
    def project(lists: pa.Array) -> pa.Array:
        sizes = lists.value_lengths().to_numpy()
        found = np.zeros((len(sizes), DIRECTIONS))
        for size in np.unique(sizes):
            at = np.flatnonzero(sizes == size)
            basis = directions.get(int(size), np.eye(DIRECTIONS, int(size)))
            found[at, :len(basis)] = unit_rows(lists.take(pa.array(at))) @ basis.T
        return pa.ListArray.from_arrays(pa.array(np.arange(len(sizes) + 1, dtype=np.int32) * DIRECTIONS), pa.array(found.ravel()))

    return vectors.withColumn("_at", project("embedding")).select(
        "*", *[F.col("_at")[k].alias(p) for k, p in enumerate(PLACES)]).drop("_at")


def _join(places: np.ndarray, reach: float, first: slice, second: slice, compare) -> None:
    """Recursive join of two intervals of the sequence (or of one with itself)."""
    a, b = places[first], places[second]
    if not len(a) or not len(b) or (np.maximum(a.min(0) - b.max(0), b.min(0) - a.max(0)) > reach).any():
        return
    if len(a) <= LEAF and len(b) <= LEAF:
        compare(first, second)
        return
    halves = [[slice(s.start, (s.start + s.stop) // 2), slice((s.start + s.stop) // 2, s.stop)]
              if s.stop - s.start > LEAF else [s] for s in (first, second)]
    for x in halves[0]:
        for y in halves[1]:
            if first != second or x.start <= y.start:
                _join(places, reach, x, y, compare)


def vector_groups(vectors: DataFrame, least_cosine: float = LEAST_COSINE) -> DataFrame:
    """``vec_id, n_links, component_id``, one row per row of ``vectors`` (``vec_id, embedding, label``).

    Two vectors are linked if their labels are equal and not null, they have
    the same length and their cosine in double precision is at least
    ``least_cosine``. ``n_links`` counts other rows, ``component_id`` is the
    least ``vec_id`` reachable over links (null ids are passed over). Vectors
    that are null, empty, all zero or hold null, infinite or NaN components
    link with nothing. Equal vectors are searched for once and counted.
    """
    size = F.size("embedding")
    sound = F.col("label").isNotNull() & (size > 0) & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf)) \
        & F.exists("embedding", lambda x: x != 0)
    keys = {"key_1": F.xxhash64("embedding"), "key_2": F.xxhash64(F.lit(1), "embedding")}
    rows = vectors.select("vec_id", "label", "embedding", F.coalesce(sound, F.lit(False)).alias("sound"))
    known = rows.where("sound").withColumns(keys)
    distinct = stored(known.groupBy("label", "key_1", "key_2").agg(
        F.first("embedding").alias("embedding"), F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("least")), "distinct-vectors")

    reach = math.sqrt(2 - 2 * least_cosine) + 1e-9
    placed = _placed(distinct, principal_directions(distinct)).withColumn("kind", F.concat_ws("/", "label", size))
    cells = {f"cell_{k}": F.floor(F.col(p) / reach) for k, p in enumerate(PLACES)}
    blocks = in_blocks(stored(placed.withColumns(cells), "vector-grid"), ["kind", *cells, "key_1", "key_2"], "vector-blocks")

    def compare(found: pa.Table, split: int) -> tuple:
        rows_, copies = found["row"].to_numpy(), found["copies"].to_numpy()
        places = np.column_stack([found[p].to_numpy() for p in PLACES])
        kinds = found["kind"].to_numpy()
        links, roots = np.zeros(len(rows_), np.int64), np.arange(len(rows_))
        edges = np.append(np.flatnonzero(np.append(True, kinds[1:] != kinds[:-1])), len(rows_))
        for start, stop in zip(edges[:-1].tolist(), edges[1:].tolist()):
            units = unit_rows(found["embedding"].slice(start, stop - start))

            def link(a: slice, b: slice) -> None:
                near = units[a.start - start:a.stop - start] @ units[b.start - start:b.stop - start].T >= least_cosine
                if a == b:
                    np.fill_diagonal(near, False)
                else:
                    links[b] += copies[a] @ near
                links[a] += near @ copies[b]
                x, y = np.nonzero(near)
                merge_roots(roots, x + a.start, y + b.start)

            if split:
                _join(places, reach, slice(0, split), slice(split, len(rows_)), link)
            else:
                _join(places, reach, slice(start, stop), slice(start, stop), link)
        some = np.flatnonzero(links)
        return rows_[some], links[some], rows_[roots[some]]

    near = near_blocks(blocks, "kind", PLACES, reach)
    found = stored(compare_blocks(blocks, near, "kind", ["embedding", "copies", *PLACES], compare), "vector-links")
    roots = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    joined = blocks.select("label", "key_1", "key_2", "row", "copies", "least").join(
        counts, F.col("row") == counts.node, "left").drop("node").join(
        roots, F.col("row") == roots.node, "left").withColumn("root", F.coalesce("root", "row"))
    least = joined.groupBy("root").agg(F.min("least").alias("component_id"))
    groups = joined.join(least, "root").select(
        "label", "key_1", "key_2", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "component_id")
    linked = known.join(groups, ["label", "key_1", "key_2"]).select("vec_id", "n_links", "component_id")
    return linked.unionByName(rows.where("not sound").select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")))


def embedding_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every vector with its number of links and its group; the least id of a group is kept."""
    found = vector_groups(table(spark, root, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
