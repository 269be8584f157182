"""Whitening of embeddings by spectral divide and conquer.

Whitened vectors have variance 1 along every component and no correlation between them, so
that no direction outweighs the others in a similarity or a model. The components are
eigenvectors of the covariance. They are found by splitting: the polar factor of the
covariance less a shift is +1 on the eigenvectors above the shift and -1 on those below,
which gives a projector for each of the two subspaces, and each is split further in the
same way. Polar factors come from the dynamically weighted Halley iteration, which needs
only QR decompositions and converges in about six steps.

Spark computes sums and covariances over all vectors and applies the components to them.
Only matrices of the vectors' dimension reach the driver, however many vectors there are.
Entries are rounded down to whole multiples of 1/64 first, so that sums are exact and
don't depend on the order of addition.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SCALE, OFFSET = 64, 1_000_000   #: x = floor(SCALE * entry) + OFFSET
LARGEST = 2.0 ** 20             #: larger entries count as this, so that sums stay exact
EPS = np.finfo(np.float64).eps


# ---------------------------------------------------------------------------------------
# Spectral divide and conquer, on matrices of the vectors' dimension
# ---------------------------------------------------------------------------------------

def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a square matrix, by the QR-based weighted Halley iteration."""
    n = len(a)
    x = a / (np.linalg.norm(a) or 1.0)
    lower = max(np.abs(np.linalg.qr(x, mode="r").diagonal()).min() / np.sqrt(n), EPS)
    for _ in range(40):
        gap = (4 * (1 - lower**2) / lower**4) ** (1 / 3) if lower < 1 else 0.0
        w = np.sqrt(1 + gap)
        top = w + 0.5 * np.sqrt(max(8 - 4 * gap + 8 * (2 - lower**2) / (lower**2 * w), 0.0))
        low = (top - 1) ** 2 / 4
        high = top + low - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(high) * x, np.eye(n)]))
        new = low / high * x + (top - low / high) / np.sqrt(high) * q[:n] @ q[n:].T
        moved = np.linalg.norm(new - x)
        x = new
        lower = min(lower * (top + low * lower**2) / (1 + high * lower**2), 1.0)
        if moved < 1e-10 and lower > 1 - 1e-10:
            break
    return x


def _subspaces(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Orthonormal bases of two invariant subspaces, split at a shift between eigenvalues.

    The shift starts at the median of the diagonal. If it meets an eigenvalue, the factor
    is no reflection, and another shift between the smallest and the largest value is tried.
    """
    diagonal = np.sort(a.diagonal())
    radius = np.abs(a - np.diag(a.diagonal())).sum(axis=1).max()
    low, high = diagonal[0] - radius, diagonal[-1] + radius
    shift = float(np.median(diagonal))
    for _ in range(200):
        factor = polar_factor(a - shift * np.eye(len(a)))
        above = (factor + factor.T) / 4 + np.eye(len(a)) / 2
        rank = round(float(np.trace(above)))
        if np.linalg.norm(above @ above - above) < 1e-8 * len(a):
            if 0 < rank < len(a):
                order = np.argsort(-above.diagonal(), kind="stable")
                basis, _ = np.linalg.qr(above[:, order])
                first = np.linalg.qr(above @ basis[:, :rank])[0]
                full, _ = np.linalg.qr(np.hstack([first, np.eye(len(a)) - first @ first.T]))
                rest = full[:, rank:len(a)]
                if np.linalg.norm(first.T @ a @ rest) < 1e-10 * np.linalg.norm(a):
                    return first, rest
            low, high = (low, shift) if rank == 0 else (shift, high) if rank == len(a) else (low, high)
            shift = (low + high) / 2
        else:
            shift += (high - low) * 1e-3 * np.sqrt(2)
    raise ArithmeticError("no shift splits the matrix")


def eigenvectors(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (as columns) of a symmetric matrix."""
    def split(block: np.ndarray, basis: np.ndarray) -> None:
        block = (block + block.T) / 2
        off = block - np.diag(block.diagonal())
        if np.linalg.norm(off) <= 4 * EPS * scale:
            found.extend(zip(block.diagonal(), basis.T))
            return
        for part in _subspaces(block):
            split(part.T @ block @ part, basis @ part)

    found: list[tuple[float, np.ndarray]] = []
    scale = np.linalg.norm(a)
    split(a, np.eye(len(a)))
    found.sort(key=lambda pair: -pair[0])
    return np.array([v for v, _ in found]), np.array([v for _, v in found]).T


# ---------------------------------------------------------------------------------------
# Fitting and applying on Spark
# ---------------------------------------------------------------------------------------

@dataclass(frozen=True)
class Whitening:
    """What is known of the fitted vectors, and their components.

    ``rows`` vectors of ``dimension`` entries were fitted; ``sums`` are their exact sums.
    ``variances`` fall; ``directions`` has the components as columns; ``explained`` is each
    component's share of the whole variance.
    """

    column: str
    rows: int
    dimension: int
    sums: np.ndarray
    variances: np.ndarray
    directions: np.ndarray
    explained: np.ndarray


def _finite(vector: str) -> Column:
    """Whether a vector has entries and all of them are numbers."""
    return (F.size(vector) > 0) & F.forall(
        vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))


def _usable(vectors: DataFrame, column: str, dimension: int) -> DataFrame:
    return vectors.where(F.coalesce(_finite(column), F.lit(False)) & (F.size(column) == dimension))


def _matrix(values: pa.Array, dimension: int) -> np.ndarray:
    return values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dimension)


def _lists(matrix: np.ndarray) -> pa.Array:
    """The rows of a matrix as a column of lists."""
    ends = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(matrix.ravel()))


def _whole(values: pa.Array, dimension: int) -> np.ndarray:
    """Vectors as whole numbers."""
    entries = np.clip(_matrix(values, dimension), -LARGEST, LARGEST)
    return np.floor(SCALE * entries).astype(np.int64) + OFFSET


def _added(parts: DataFrame, width: int) -> np.ndarray:
    """Rows ``place``, ``entries`` summed by place, as a matrix; the sums are combined in the tasks."""
    total = parts.groupBy("place").agg(
        F.array(*[F.sum(F.col("entries")[j]) for j in range(width)]).alias("entries"))
    return np.array([r.entries for r in total.orderBy("place").collect()])


def covariance(vectors: DataFrame, column: str, dimension: int, mean: np.ndarray, rows: int) -> np.ndarray:
    """The covariance of double vectors around ``mean``, with divisor ``rows``."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dimension, dimension))
        for b in batches:
            centred = _matrix(b.column(0), dimension) - mean
            total += centred.T @ centred
        yield pa.RecordBatch.from_pydict({"place": range(dimension), "entries": _lists(total)})

    parts = vectors.select(column).mapInArrow(products, "place long, entries array<double>")
    return _added(parts, dimension) / rows


def fit(vectors: DataFrame, column: str = "embedding", components: int = 32) -> Whitening:
    """Find the components of all vectors that hold finite numbers only.

    Vectors that are null, empty or hold a null or non-finite entry take no part, nor do
    those that are not of the commonest length (of equally common ones, the longest).
    Directions without variance are no components, so there can be fewer than asked for.
    """
    size = F.size(column).alias("size")
    lengths = vectors.where(_finite(column)).groupBy(size).count()
    common = lengths.orderBy(F.desc("count"), F.desc("size")).first()
    if common is None:
        return Whitening(column, 0, 0, np.zeros(0, np.int64), np.zeros(0), np.zeros((0, 0)), np.zeros(0))
    dimension, rows = common["size"], common["count"]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(dimension, np.int64)
        for b in batches:
            total += _whole(b.column(0), dimension).sum(axis=0)
        yield pa.RecordBatch.from_pydict({"place": [0], "entries": _lists(total[None])})

    used = _usable(vectors, column, dimension)
    total = _added(used.select(column).mapInArrow(sums, "place long, entries array<long>"), dimension)[0]

    def centred(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            off = (rows * _whole(b.column(0), dimension) - total) / rows
            yield pa.RecordBatch.from_pydict({column: _lists(off)})

    matrix = covariance(used.select(column).mapInArrow(
        centred, T.StructType([T.StructField(column, T.ArrayType(T.DoubleType()))])),
        column, dimension, np.zeros(dimension), rows)
    values, directions = eigenvectors(matrix)
    kept = int((values[:components] > dimension * EPS * max(values[0], 0)).sum())
    return Whitening(column, rows, dimension, total, values[:kept], directions[:, :kept],
                     values[:kept] / (np.trace(matrix) or 1.0))


def whiten(vectors: DataFrame, fitted: Whitening) -> DataFrame:
    """The rows with a usable vector, with ``deviation`` and ``whitened``.

    ``deviation`` is the exact sum of (rows * x - sums)^2 over the dimensions, a measure of
    how far a vector lies from the mean. ``whitened`` has one number for each component.
    Columns of these names are replaced; all others stay.
    """
    column, rows, total = fitted.column, fitted.rows, fitted.sums
    weights = fitted.directions / np.sqrt(fitted.variances)
    out = T.StructType([f for f in vectors.schema if f.name not in ("deviation", "whitened")] + [
        T.StructField("deviation", T.DecimalType(38, 0)), T.StructField("whitened", T.ArrayType(T.DoubleType()))])

    def applied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            off = rows * _whole(b.column(column), fitted.dimension) - total
            most = int(np.abs(off).max(initial=0))
            exact = off if most * most * fitted.dimension < 2**63 else off.astype(object)
            deviation = [Decimal(int(v)) for v in (exact * exact).sum(axis=1)]
            arrays = [b.column(f.name) for f in out[:-2]]
            yield pa.RecordBatch.from_arrays(
                [*arrays, pa.array(deviation, pa.decimal128(38, 0)), _lists(off / rows @ weights)],
                names=out.names)

    plain = vectors.drop("deviation", "whitened")
    return _usable(plain, column, fitted.dimension).mapInArrow(applied, out)


def identity_error(whitened: DataFrame, fitted: Whitening) -> float:
    """How far the covariance of ``whitened`` is from the identity, measured over all its rows."""
    k = len(fitted.variances)
    if not k:
        return 0.0
    mean = np.array(whitened.agg(F.array(*[F.avg(F.col("whitened")[j]) for j in range(k)])).first()[0])
    found = covariance(whitened, "whitened", k, mean, fitted.rows)
    return float(np.abs(found - np.eye(k)).max())
