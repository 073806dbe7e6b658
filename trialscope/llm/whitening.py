"""Whitening of embeddings: leading principal components scaled to variance one.

The covariance of all vectors is summed by Spark; what reaches the driver has
the size of one covariance matrix. Its leading eigenvalues are found by
slicing the spectrum. The negative pivots of the LDL' factors of the matrix
less a shift tell how many eigenvalues lie below that shift, so counts at a
few shifts fence in each eigenvalue. Rayleigh quotient iteration then
converges cubically within the fence, and two more counts certify that the
value found has the number it is given.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope.llm.work import table

#: Components that are returned, at most.
COMPONENTS = 32

#: Shifts at which eigenvalues are counted at a time.
SHIFTS = 32

#: Eigenvalues closer than this share of the largest are found as one group; smaller ones than this share count as zero.
CLOSE = 1e-11

#: Entries of an embedding are counted in steps of one 64th from a fixed origin. Larger entries than the last figure have no exact count.
STEPS, ORIGIN, LARGEST = 64, 1_000_000, 2.0**46


@dataclass
class Moments:
    """Number of vectors, sum of each dimension, and covariance (divided by the number)."""

    count: int
    sums: np.ndarray
    covariance: np.ndarray


def sound(vector: str) -> Column:
    """Whether a vector is there and all of its entries are numbers that can be counted in steps."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST)), F.lit(False))


def common_length(vectors: DataFrame, column: str) -> int:
    """The length most vectors have, the smaller of two as common; 0 without any vector."""
    sizes = vectors.where(F.size(column) > 0).groupBy(F.size(column).alias("size")).count()
    first = sizes.orderBy(F.desc("count"), "size").first()
    return first["size"] if first else 0


def _rows(batch: pa.RecordBatch, size: int) -> np.ndarray:
    return batch.column(0).flatten().to_numpy().reshape(-1, size)


def _summed(vectors: DataFrame, column: str, size: int, total) -> np.ndarray:
    """``total`` of the rows of each Arrow batch, added up over all batches; a task sends one row for each entry."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = sum(total(_rows(batch, size)) for batch in batches if len(batch))
        if np.ndim(found):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(found))), pa.array(found)], ["place", "total"])

    parts = vectors.select(F.col(column).cast("array<double>")).mapInArrow(add, "place long, total double")
    return np.array([r.total for r in parts.groupBy("place").agg(F.sum("total").alias("total")).orderBy("place").collect()])


def moments(vectors: DataFrame, column: str, size: int) -> Moments:
    """Moments of all ``vectors``, each of ``size`` finite entries. Rows are centred before they are multiplied."""
    sums = _summed(vectors, column, size, lambda rows: np.append(rows.sum(0), len(rows)))
    if not len(sums):
        return Moments(0, np.zeros(size), np.zeros((size, size)))
    count, mean = int(sums[-1]), sums[:-1] / sums[-1]

    def products(rows: np.ndarray) -> np.ndarray:
        centred = rows - mean
        return (centred.T @ centred).ravel()

    return Moments(count, sums[:-1], _summed(vectors, column, size, products).reshape(size, size) / count)


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and side diagonal of a matrix with the same eigenvalues, by reflections."""
    a = np.array(matrix, np.float64)
    for k in range(len(a) - 2):
        x = a[k + 1:, k].copy()
        x[0] += np.copysign(np.linalg.norm(x), x[0])
        if (length := np.linalg.norm(x)) > 0:
            x /= length
            a[k + 1:] -= 2 * np.outer(x, x @ a[k + 1:])
            a[:, k + 1:] -= 2 * np.outer(a[:, k + 1:] @ x, x)
    return np.diag(a).copy(), np.diag(a, -1).copy()


def counts_below(diagonal: np.ndarray, side: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """How many eigenvalues lie below each shift: the negative pivots of the shifted matrix's LDL' factors."""
    least = np.finfo(float).tiny ** 0.5 + np.finfo(float).eps ** 2 * np.abs(diagonal).max()
    pivot = diagonal[0] - shifts
    below = (pivot < 0).astype(int)
    for k in range(1, len(diagonal)):
        pivot = np.where(np.abs(pivot) < least, -least, pivot)
        pivot = diagonal[k] - shifts - side[k - 1] ** 2 / pivot
        below += pivot < 0
    return below


def fences(count, low: float, high: float, first: int, close: float) -> list[tuple[float, float, int, int]]:
    """Intervals ``low, high, from, to`` that hold the eigenvalues numbered from ``first`` up, from the least.

    Each holds one eigenvalue, or several that lie within ``close``. ``count``
    tells how many lie below each of several shifts.
    """
    done, open_ = [], [(low, high, *count(np.array([low, high])).tolist())]
    while open_:
        low, high, begin, end = open_.pop()
        if end <= first or begin == end:
            continue
        if end - begin == 1 or high - low <= close:
            done.append((low, high, begin, end))
            continue
        cuts = np.linspace(low, high, SHIFTS + 1)
        held = count(cuts)
        held[0], held[-1] = begin, end
        open_ += list(zip(cuts[:-1], cuts[1:], held[:-1].tolist(), held[1:].tolist()))
    return sorted(done, reverse=True)


def _settled(matrix: np.ndarray, low: float, high: float, known: np.ndarray, count) -> tuple[float, np.ndarray]:
    """An eigenvalue between ``low`` and ``high`` and its vector, at right angles to those ``known``.

    Starts with fixed shifts and goes on with the Rayleigh quotient. If that
    leaves the fence, the fence is halved by a count and the search starts anew.
    """
    size, scale = len(matrix), np.abs(matrix).max()
    draw = np.random.default_rng(size)
    while True:
        shift, vector, last = (low + high) / 2, draw.normal(size=size), np.inf
        for step in range(60):
            vector -= known.T @ (known @ vector)
            vector /= np.linalg.norm(vector)
            value = float(vector @ matrix @ vector)
            rest = float(np.linalg.norm(matrix @ vector - value * vector))
            inside = low <= value <= high
            if inside and step > 2 and (rest <= 4 * np.finfo(float).eps * scale or rest >= last / 2 and rest <= 1e-12 * scale * size):
                return value, vector
            if step > 2 and not inside:
                break
            shift, last = value if inside and step > 1 else shift, rest
            try:
                vector = np.linalg.solve(matrix - shift * np.eye(size), vector)
            except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
                vector = np.linalg.solve(matrix - (shift + np.finfo(float).eps * scale) * np.eye(size), vector)
        middle = (low + high) / 2
        if middle in (low, high):
            raise ArithmeticError(f"no eigenvector found for the eigenvalue at {middle}")
        begin, half = count(np.array([low, middle])).tolist()
        low, high = (low, middle) if half > begin else (middle, high)


def leading_components(covariance: np.ndarray, most: int = COMPONENTS) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest eigenvalues above zero, falling, and their unit vectors as rows.

    An eigenvalue is returned only if counts just below and above it confirm
    its number; otherwise this is an error.
    """
    scale = float(np.trace(covariance))
    if not len(covariance) or not scale > 0:
        return np.zeros(0), np.zeros((0, len(covariance)))
    matrix = covariance / scale  # all eigenvalues lie between 0 and 1
    diagonal, side = tridiagonal(matrix)
    count = lambda shifts: counts_below(diagonal, side, shifts)
    size, margin = len(matrix), CLOSE
    values, vectors = [], np.zeros((0, size))
    for low, high, begin, end in fences(count, margin, 1 + margin, size - most, CLOSE):
        group = end - begin > 1
        for _ in range(min(end - begin, most - len(values))):
            value, vector = _settled(matrix, low - margin * group, high + margin * group, vectors, count)
            below, above = count(np.array([value - margin, value + margin])).tolist()
            if not below <= size - len(values) - 1 < above:
                raise ArithmeticError(f"the eigenvalue found at {value * scale} is not number {len(values) + 1}")
            values.append(value)
            vectors = np.vstack([vectors, vector])
    return np.array(values) * scale, vectors


def whitened(vectors: DataFrame, found: Moments, values: np.ndarray, components: np.ndarray, column: str, name: str = "whitened") -> DataFrame:
    """``vectors`` with ``name``: their deviation from the mean along each component, over its standard deviation."""
    if not len(values):
        return vectors.withColumn(name, F.array().cast("array<double>"))
    mean, scaled = found.sums / found.count, components.T / np.sqrt(values)

    @F.arrow_udf("array<double>")
    def project(lists: pa.Array) -> pa.Array:
        rows = (lists.flatten().to_numpy().reshape(-1, len(mean)) - mean) @ scaled
        ends = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(rows.ravel()))

    return vectors.withColumn(name, project(F.col(column).cast("array<double>")))


def in_steps(vector: str) -> Column:
    """A vector's entries as whole numbers of steps from the origin."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS) + ORIGIN)


def whitened_components(vectors: DataFrame, most: int = COMPONENTS) -> DataFrame:
    """One row for each vector of ``vectors`` (``vec_id, embedding``) and leading component.

    All vectors take part in the fit. Those that are null or empty, or hold
    null, infinite, NaN or huge entries, are left out, as are vectors of another
    length than most have. ``n`` counts the rest, repeated rows included.
    ``deviation`` is the sum of squares of ``n`` times a vector's distance from
    the mean, a whole number, or null if it exceeds a long. ``explained`` is a
    component's share of the total variance. ``identity_error`` tells how far
    the covariance of the whitened vectors is from the identity at most.
    Directions without variance are no components, so equal vectors give no row.
    """
    clean = vectors.select("vec_id", "embedding").where(sound("embedding"))
    size = common_length(clean, "embedding")
    rows = clean.where(F.size("embedding") == max(size, 1)).select("vec_id", in_steps("embedding").alias("x"))
    found = moments(rows, "x", size)
    values, components = leading_components(found.covariance, most)
    scaled = components / np.sqrt(values)[:, None]
    error = float(np.abs(scaled @ found.covariance @ scaled.T - np.eye(len(values))).max(initial=0))
    shares = F.array(*[F.lit(float(v)) for v in values / max(np.trace(found.covariance), 1e-300)]).cast("array<double>")
    number = F.lit(found.count).cast("long")
    sums = F.array(*[F.lit(int(s)).cast("long") for s in found.sums]).cast("array<long>")
    apart = F.zip_with("x", sums, lambda x, s: F.try_subtract(F.try_multiply(x, number), s))
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
    return whitened(rows, found, values, components, "x").withColumn("deviation", deviation).select(
        "vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), number.alias("n"), "deviation", "whitened",
        F.get(shares, "place").alias("explained"), F.lit(error).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding in its leading whitened components."""
    return whitened_components(table(spark, root, "embeddings"))
