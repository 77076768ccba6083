"""Whitening embeddings by the exact spectrum of their covariance.

Components are turned into whole numbers, so the scatter matrix of all vectors is a
matrix of whole numbers, summed without rounding on the cluster.  Its characteristic
polynomial is found modulo many primes, each in a task of its own, and put together
by the Chinese remainder theorem.  All its roots are real: they are separated by
Descartes' rule of signs, which is exact here, and narrowed down to far more digits
than a double has.  Inverse iteration in fixed-point numbers then gives the
components, also where eigenvalues are close or equal.

What the driver holds depends on the length of the vectors only, and on the logarithm
of their number.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rebuy.llm import storage

#: A component c becomes the whole number floor(SCALE * c) + SHIFT.
SCALE, SHIFT = 64, 1_000_000
#: Components returned at most.
MAX_COMPONENTS = 32
#: Vectors handled together in a task.
BLOCK_ROWS = 4096
#: Binary digits after the point, of eigenvalues and in inverse iteration.
ROOT_BITS, VECTOR_BITS = 128, 320
#: Sums are split here, so that both parts fit a decimal at any number of vectors.
_PART = 10 ** 18


# --- whole numbers from vectors --------------------------------------------------

def usable_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id`` and ``embedding`` (doubles) of the vectors without null and
    non-finite components, and without any too large for a whole number."""
    embedding = F.col("embedding").cast("array<double>")
    small = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < F.lit(2.0 ** 62 / scale), F.lit(False)))  # NaN is larger than all
    return vectors.select("vec_id", embedding.alias("embedding")).where(F.col("embedding").isNotNull() & (F.size("embedding") > 0) & small)


def _blocks(batches: Iterator[pa.RecordBatch], scale: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Batches of bounded size and their vectors as whole numbers, without the shift:
    it changes no difference from the mean."""
    for whole in batches:
        for at in range(0, len(whole), BLOCK_ROWS):
            batch = whole.slice(at, BLOCK_ROWS)
            flat = batch.column("embedding").flatten().to_numpy(zero_copy_only=False)
            yield batch, np.floor(scale * flat).astype(np.int64).reshape(len(batch), -1)


def _exact_products(rows: np.ndarray) -> np.ndarray:
    """``rows' * rows`` without rounding."""
    largest = int(np.abs(rows).max(initial=0))
    if len(rows) * largest ** 2 < 2 ** 53:
        wide = rows.astype(float)
        return (wide.T @ wide).astype(np.int64)
    wide = rows.astype(object)
    return wide.T @ wide


def _sums(scale: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for _, rows in _blocks(batches, scale):
            # A column of ones adds the number of vectors and the sums.
            total = total + _exact_products(np.column_stack([np.ones(len(rows), np.int64), rows])).astype(object)
        if isinstance(total, np.ndarray):
            entries = total[np.triu_indices(len(total))]
            parts = [pa.array([Decimal(int(x)) for x in part], pa.decimal128(38, 0)) for part in (entries // _PART, entries % _PART)]
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(entries))), *parts], names=["place", "high", "low"])
    return run


def scatter_sums(vectors: DataFrame, width: int, scale: int = SCALE) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of vectors, their sum and the sum of their products, exactly."""
    parts = vectors.select("embedding").mapInArrow(_sums(scale), "place long, high decimal(38,0), low decimal(38,0)")
    found = parts.groupBy("place").agg(F.sum("high"), F.sum("low")).collect()
    total = np.zeros((width + 1, width + 1), object)
    rows, columns = np.triu_indices(width + 1)
    for place, high, low in found:
        total[rows[place], columns[place]] = total[columns[place], rows[place]] = int(high) * _PART + int(low)
    return total[0, 0], total[0, 1:], total[1:, 1:]


# --- characteristic polynomial -----------------------------------------------------

def large_primes(count: int) -> list[int]:
    """The largest primes below 2 ** 31: products of two residues fit 64 bits."""
    small = np.arange(3, 46_342, 2)
    small = small[[all(p % q for q in range(3, math.isqrt(p) + 1, 2)) for p in small.tolist()]]
    found, at = [], 2 ** 31 - 1
    while len(found) < count:
        if (at % small).all():
            found.append(at)
        at -= 2
    return found


def polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients of ``det(x - matrix)`` modulo a prime, the constant one first:
    by a similar matrix without entries below the first subdiagonal."""
    h = (matrix % p).astype(np.int64)
    n = len(h)
    for k in range(n - 2):
        below = np.flatnonzero(h[k + 1:, k])
        if not len(below):
            continue
        pivot, at = k + 1 + below[0], k + 1
        h[[at, pivot]] = h[[pivot, at]]
        h[:, [at, pivot]] = h[:, [pivot, at]]
        factors = h[at + 1:, k] * pow(int(h[at, k]), -1, p) % p
        h[at + 1:] = (h[at + 1:] - factors[:, None] * h[at] % p) % p
        h[:, at] = (h[:, at] + (h[:, at + 1:] * factors % p).sum(axis=1)) % p
    # Polynomials of the leading blocks, each from all smaller ones.
    leading = np.zeros((n + 1, n + 1), np.int64)
    leading[0, 0] = 1
    for k in range(n):
        weights, chain = np.zeros(k + 1, np.int64), 1
        for i in range(k, -1, -1):
            weights[i] = int(h[i, k]) * chain % p
            chain = chain * int(h[i, i - 1]) % p if i else 0
        leading[k + 1, 1:] = leading[k, :-1]
        leading[k + 1] = (leading[k + 1] - (leading[:k + 1] * weights[:, None] % p).sum(axis=0)) % p
    return leading[n]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Whole coefficients of ``det(x - matrix)``, the constant one first, for a
    symmetric matrix of whole numbers without negative eigenvalues."""
    n = len(matrix)
    # With eigenvalues of a given sum, the product of all (1 + eigenvalue) is largest
    # when they are equal, and no coefficient exceeds it.
    bits = math.ceil(n * math.log2(2 + int(np.trace(matrix)) // n)) + 2
    primes = large_primes(bits // 30 + 1)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"prime": frame["prime"], "residues": [polynomial_modulo(matrix, p) for p in frame["prime"].tolist()]})

    tasks = min(len(primes), spark.sparkContext.defaultParallelism)
    found = (spark.createDataFrame([(p,) for p in primes], "prime long").repartition(tasks)
             .mapInPandas(run, "prime long, residues array<long>").collect())
    values, product = [0] * (n + 1), 1
    for p, residues in found:
        inverse = pow(product, -1, p)
        values = [v + product * ((r - v) * inverse % p) for v, r in zip(values, residues)]
        product *= p
    return [v - product if 2 * v > product else v for v in values]


# --- eigenvalues and components ------------------------------------------------------

def _roots_above(coefficients: list[int], at: int) -> int:
    """How many roots are larger than ``at``: the changes of sign of the polynomial
    moved there.  With real roots only, the rule is exact."""
    moved = list(coefficients)
    for i in range(len(moved) - 1):
        for j in range(len(moved) - 2, i - 1, -1):
            moved[j] += at * moved[j + 1]
    signs = [c > 0 for c in moved if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(coefficients: list[int], count: int, bits: int = ROOT_BITS) -> list[int]:
    """The largest positive roots, times ``2 ** bits``, falling and as often as they
    occur, of a polynomial whose roots are all real and not negative."""
    zeros = next(i for i, c in enumerate(coefficients) if c)
    rest = coefficients[zeros:]
    n = len(rest) - 1
    scaled = [c << bits * (n - k) for k, c in enumerate(rest)]

    def none_above(at: int, above: int) -> bool:
        """Whether no root lies between ``at`` and a place with ``above`` larger ones."""
        value = 0
        for c in reversed(scaled):
            value = value * at + c
        return value == 0 or (value > 0) == (above % 2 == 0)

    found: list[int] = []
    waiting = [(0, 1 << (-rest[-2]).bit_length() + bits, n, 0)] if n else []
    while waiting and len(found) < count:
        low, high, more, above = waiting.pop()  # the highest part first
        if more == above:
            continue
        if more - above == 1:
            while high - low > 1:
                middle = (low + high) // 2
                low, high = (low, middle) if none_above(middle, above) else (middle, high)
        if high - low <= 1:
            found += [high] * (more - above)
            continue
        middle = (low + high) // 2
        split = _roots_above(scaled, middle)
        waiting += [(low, middle, more, split), (middle, high, split, above)]
    return found[:count]


def _unit(vector: np.ndarray) -> np.ndarray:
    """A fixed-point vector of length 1."""
    largest = max(map(abs, vector.tolist()))
    vector = (vector << VECTOR_BITS) // largest
    return (vector << VECTOR_BITS) // math.isqrt(int((vector * vector).sum()))


def null_vectors(matrix: np.ndarray, root: int, count: int, bits: int = ROOT_BITS) -> list[np.ndarray]:
    """``count`` orthogonal unit vectors, in fixed-point numbers, that the matrix only
    stretches by ``root / 2 ** bits``: inverse iteration from several starts."""
    n, one = len(matrix), 1 << VECTOR_BITS
    size = max(1, int(np.trace(matrix)))
    shifted = ((matrix << bits) - root * np.eye(n, dtype=int).astype(object)) * one // (size << bits)
    rows, order = shifted, np.arange(n)
    for k in range(n):
        pivot = k + max(range(n - k), key=lambda i: abs(rows[k + i, k]))
        rows[[k, pivot]], order[[k, pivot]] = rows[[pivot, k]], order[[pivot, k]]
        rows[k, k] = rows[k, k] or 1
        rows[k + 1:, k] = rows[k + 1:, k] * one // rows[k, k]
        rows[k + 1:, k + 1:] -= rows[k + 1:, k, None] * rows[k, None, k + 1:] >> VECTOR_BITS
    draw = np.random.default_rng(0)
    found: list[np.ndarray] = []
    for _ in range(count):
        vector = _unit(draw.integers(1, 1 << 30, n).astype(object))
        for _ in range(3):
            vector = vector[order]
            for k in range(n):
                vector[k + 1:] -= rows[k + 1:, k] * vector[k] >> VECTOR_BITS
            for k in range(n - 1, -1, -1):
                vector[k] = (vector[k] - (int((rows[k, k + 1:] * vector[k + 1:]).sum()) >> VECTOR_BITS)) * one // rows[k, k]
            vector = _unit(vector)
            for other in found:
                vector = vector - (other * (int((other * vector).sum()) >> VECTOR_BITS) >> VECTOR_BITS)
            vector = _unit(vector)
        found.append(vector)
    return found


@dataclass
class Whitening:
    """What whitening needs: the fitted vectors' number and sums, and for each
    component its direction, its eigenvalue and its share of the variance."""
    scale: int
    vectors: int
    sums: np.ndarray
    directions: np.ndarray
    eigenvalues: np.ndarray
    explained: np.ndarray


def fit_whitening(vectors: DataFrame, width: int, components: int = MAX_COMPONENTS, scale: int = SCALE) -> Whitening:
    """Fit on all of ``usable_vectors`` of one length."""
    n, sums, products = scatter_sums(vectors, width, scale)
    scatter = n * products - np.outer(sums, sums)  # n * n times the covariance
    roots = largest_roots(characteristic_polynomial(vectors.sparkSession, scatter), components)
    directions = []
    for root in dict.fromkeys(roots):
        directions += null_vectors(scatter, root, roots.count(root))
    one, trace = 1 << VECTOR_BITS, int(np.trace(scatter))
    return Whitening(scale, n, sums, np.array([[x / one for x in d] for d in directions], float).reshape(len(roots), width),
                     np.array([r / (n * n << ROOT_BITS) for r in roots]), np.array([r / (trace << ROOT_BITS) for r in roots]))


# --- whitened vectors ----------------------------------------------------------------

def _from_mean(rows: np.ndarray, model: Whitening) -> np.ndarray:
    """``n`` times each vector's difference from the mean, in whole numbers."""
    if model.vectors * int(np.abs(rows).max(initial=0)) * 2 < 2 ** 62:
        return model.vectors * rows - model.sums.astype(np.int64)
    return model.vectors * rows.astype(object) - model.sums


def _square_sums(rows: np.ndarray) -> list[int | None]:
    """Exact sums of squares; null beyond the range of a long."""
    rough = (rows.astype(float) ** 2).sum(axis=1)
    exact = (rows * rows).sum(axis=1) if rough.max(initial=0) < 2 ** 62 else (rows.astype(object) ** 2).sum(axis=1)
    return [x if x < 2 ** 63 else None for x in exact.tolist()]


def _project(rows: np.ndarray, model: Whitening) -> np.ndarray:
    return rows.astype(float) / model.vectors @ model.directions.T / np.sqrt(model.eigenvalues)


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """Largest absolute difference between the covariance of the whitened vectors and
    the identity matrix."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(model.directions) + 1,) * 2)
        for _, rows in _blocks(batches, model.scale):
            white = np.column_stack([np.ones(len(rows)), _project(_from_mean(rows, model), model)])
            total += white.T @ white
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["place", "value"])

    found = vectors.select("embedding").mapInArrow(run, "place long, value double").groupBy("place").agg(F.sum("value")).collect()
    total = np.zeros(len(found))
    for place, value in found:
        total[place] = value
    total = total.reshape(len(model.directions) + 1, -1) / model.vectors
    # Whitened vectors already have the mean 0, but for rounding.
    return float(np.abs(total[1:, 1:] - np.outer(total[0, 1:], total[0, 1:]) - np.eye(len(total) - 1)).max())


_RESULT = ("component int, n long, deviation long, whitened double, explained double, identity_error double")


def whiten_vectors(vectors: DataFrame, components: int = MAX_COMPONENTS, scale: int = SCALE, shift: int = SHIFT) -> DataFrame:
    """Each row of ``vectors(vec_id, embedding)`` on the main components of all, with
    variance 1 on each and no correlation.

    Returns one row for each vector and component: ``vec_id, component`` (1 has the
    largest variance), ``n`` (vectors fitted), ``deviation`` (squared distance from the
    mean, times ``n`` squared, of the whole numbers; null beyond the range of a long),
    ``whitened``, ``explained`` (the component's share of the variance) and
    ``identity_error`` (how far the whitened vectors' covariance is from the identity).

    Vectors that are null, empty, or hold null, non-finite or huge components are left
    out, and so are those of another length than most.  Directions without variance
    are no components, so equal vectors, or a single one, give an empty result, as
    does an empty table.  Repeated rows all count and return.  Other columns are
    ignored.  ``shift`` moves all vectors alike and changes nothing.
    """
    usable = usable_vectors(vectors, scale)
    widths = usable.groupBy(F.size("embedding").alias("width")).agg(F.count("*").alias("n"))
    common = widths.orderBy(F.desc("n"), "width").first()
    id_type = vectors.select("vec_id").dtypes[0][1]
    schema = f"vec_id {id_type}, {_RESULT}"
    if common is None:
        return vectors.sparkSession.createDataFrame([], schema)
    usable = usable.where(F.size("embedding") == common["width"])
    model = fit_whitening(usable, common["width"], components, scale)
    if not len(model.directions):
        return vectors.sparkSession.createDataFrame([], schema)
    error = identity_error(usable, model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(model.directions)
        for batch, rows in _blocks(batches, model.scale):
            from_mean = _from_mean(rows, model)
            each = np.repeat(np.arange(len(rows)), k)
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id").take(pa.array(each)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(rows))),
                pa.array(np.full(len(each), model.vectors, np.int64)), pa.array(_square_sums(from_mean), pa.int64()).take(pa.array(each)),
                pa.array(_project(from_mean, model).ravel()), pa.array(np.tile(model.explained, len(rows))),
                pa.array(np.full(len(each), error))],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return usable.mapInArrow(run, schema)


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings on their 32 main components."""
    return whiten_vectors(storage.read(spark, folder, "embeddings"))
