"""Whitening of embeddings by a Golub-Kahan-Lanczos bidiagonalisation of the distinct vectors.

Entries are read on a grid of 1/64, so equal vectors are found by equality and sums are exact.
The centred distinct vectors form a matrix A, which stays on the executors in blocks. Each step of
the bidiagonalisation is one pass over them: every block multiplies its rows with a direction and
the products with its rows again. Only vectors as long as an embedding reach the driver.

The left vectors of the method have an entry for each row of A. They are never stored: the i-th one
is A p_i for a short vector p_i, and its product with A q follows from the same short vectors, so
both sides are fully reorthogonalised without another pass.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddyline.workspace import stored

STEPS_PER_UNIT = 64
ORIGIN = 1_000_000
TINY = 1e-13  # relative length below which a vector is rounding error


@dataclass
class Whitening:
    """What was learned from ``n`` distinct vectors: rows of ``directions`` are the components."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float = 0.0

    def __post_init__(self):
        # a mean is a whole number and a fraction below one half, so nothing is lost by centring
        self.whole = (2 * self.sums + self.n) // (2 * self.n) if self.n else self.sums
        self.fraction = (self.sums - self.n * self.whole) / max(self.n, 1)

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (x - self.whole) - self.fraction

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Coordinates with unit variance along each component."""
        return self.centred(x) @ (self.directions / np.sqrt(self.variances)[:, None]).T

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """Exact squared distance from the mean, times ``n`` squared; null where it has no place in 64 bits."""
        offset = self.n * (x - self.whole) - (self.sums - self.n * self.whole)
        fits = np.square(offset.astype(np.float64)).sum(axis=1) < 2.0 ** 62
        return [int(d) if ok else None for d, ok in zip(np.square(offset).sum(axis=1), fits)]


def on_grid(rows: DataFrame, ident: str, vector: str) -> DataFrame:
    """``ident`` and whole-number vectors ``x`` of the rows whose entries are all finite."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    grid = F.transform(vector, lambda c: F.floor(STEPS_PER_UNIT * c.cast("double")) + F.lit(ORIGIN))
    return rows.filter(F.col(vector).isNotNull() & (F.size(vector) > 0)).filter(finite).select(F.col(ident).alias("ident"), grid.alias("x"))


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            yield pa.RecordBatch.from_arrays([pa.array([_matrix(batch.column(0)).tobytes()], pa.binary())], ["rows"])


def _added(blocks: DataFrame, width: int, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray | None:
    """The sum of ``part(rows)`` over all blocks; tasks add up their own blocks first."""
    def one(batches):
        total = None
        for batch in batches:
            for block in batch.column(0):
                value = part(np.frombuffer(block.as_buffer(), np.int64).reshape(-1, width))
                total = value if total is None else total + value
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary()), pa.array([total.dtype.str])], ["total", "kind"])

    def all_tasks(batches):
        total = None
        for batch in batches:
            for value, kind in zip(batch.column(0), batch.column(1)):
                value = np.frombuffer(value.as_buffer(), kind.as_py())
                total = value if total is None else total + value
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary()), pa.array([total.dtype.str])], ["total", "kind"])

    schema = "total binary, kind string"
    rows = blocks.mapInArrow(one, schema).repartition(1).mapInArrow(all_tasks, schema).collect()  # one row or none
    return np.frombuffer(rows[0].total, rows[0].kind) if rows else None


def _fresh(rng: np.random.Generator, basis: np.ndarray) -> np.ndarray:
    """A random unit vector at right angles to the rows of ``basis``."""
    v = rng.normal(size=basis.shape[1])
    for _ in range(2):
        v -= (basis @ v) @ basis
    return v / np.linalg.norm(v)


def bidiagonalise(product: Callable[[np.ndarray], tuple[np.ndarray, float]], width: int, seed: int = 0
                  ) -> tuple[np.ndarray, np.ndarray]:
    """All singular values of A and its right singular vectors (rows), the largest first.

    ``product(q)`` gives Aᵀ(A q) and the squared length of A q. It is called ``width`` times: a
    shorter run could miss one of two equal singular values.
    """
    rng = np.random.default_rng(seed)
    right, left, back = np.zeros((3, width, width))  # v_i; p_i with u_i = A p_i; Aᵀ u_i
    bidiagonal = np.zeros((width, width))
    scale = beta = 0.0
    for k in range(width):
        if beta <= TINY * scale:
            beta, right[k] = 0.0, _fresh(rng, right[:k])  # what was reached so far is complete in itself
        q = right[k] - (beta * left[k - 1] if k else 0)
        image, square = product(q)
        overlap = left[:k] @ image
        q, image, square = q - overlap @ left[:k], image - overlap @ back[:k], square - overlap @ overlap
        alpha = np.sqrt(max(square, 0.0))
        scale = max(scale, alpha)
        if k:
            bidiagonal[k - 1, k] = beta
        if alpha <= TINY * scale:
            beta = 0.0
            continue
        bidiagonal[k, k], left[k], back[k] = alpha, q / alpha, image / alpha
        if k + 1 < width:
            v = back[k] - alpha * right[k]
            for _ in range(2):
                v -= (right[: k + 1] @ v) @ right[: k + 1]
            beta = float(np.linalg.norm(v))
            right[k + 1] = v / beta if beta else 0
    _, values, rotation = np.linalg.svd(bidiagonal)
    return values, rotation @ right


def fit_whitening(x: DataFrame, components: int) -> Whitening | None:
    """Components of the distinct vectors in column ``x``; null where there is no variance to find."""
    distinct = x.select("x").distinct()
    blocks = stored(distinct.mapInArrow(_pack, "rows binary"), "vector-blocks")
    width = x.select(F.size("x")).first()
    if width is None:
        return None
    width = width[0]
    first = _added(blocks, width, lambda rows: np.append(rows.sum(axis=0), len(rows)))
    fit = Whitening(int(first[-1]), first[:-1], np.zeros((0, width)), np.zeros(0), 0.0)

    def product(q):
        def part(rows):
            a = fit.centred(rows)
            u = a @ q
            return np.append(u @ a, u @ u)

        total = _added(blocks, width, part)
        return total[:-1], float(total[-1])

    values, vectors = bidiagonalise(product, width)
    found = int((values[:components] > 1e-7 * max(values[0], 1e-300)).sum())
    vectors = vectors[:found] * np.sign(vectors[np.arange(found), np.abs(vectors[:found]).argmax(axis=1)])[:, None]
    fit = Whitening(fit.n, fit.sums, vectors, values[:found] ** 2 / fit.n, float((values ** 2).sum() / fit.n))
    if found:
        covariance = _added(blocks, width, lambda rows: (lambda w: (w.T @ w).ravel())(fit.scores(rows))).reshape(found, found) / fit.n
        fit.identity_error = float(np.abs(covariance - np.eye(found)).max())
    return fit


def whitened(rows: DataFrame, ident: str = "vec_id", vector: str = "embedding", components: int = 16) -> DataFrame:
    """Every vector's coordinates along the principal components, each with variance one.

    Returns one row per row of ``rows`` and component (numbered from 1 by falling variance), with
    the number of distinct vectors ``n``, the vector's exact squared deviation from their mean
    (times n²), and the share of the variance that the component explains. Components are learned
    from distinct vectors, so copies carry no extra weight, but every row gets its coordinates.

    Rows whose vector is null, empty or not finite throughout are left out. Vectors have one length.
    Directions without variance are no components: a table of equal vectors, or an empty one, gives
    no rows. Repeated and null ids are kept as they are; other columns are not read.
    """
    x = on_grid(rows, ident, vector)
    fit = fit_whitening(x, components)
    kind = rows.schema[ident].dataType.simpleString()
    if fit is None or not len(fit.variances):
        return rows.sparkSession.createDataFrame(
            [], f"`{ident}` {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double")

    def project(batches):
        for batch in batches:
            if batch.num_rows:
                vectors = _matrix(batch.column(1))
                scores = fit.scores(vectors)
                lists = pa.ListArray.from_arrays(np.arange(0, scores.size + 1, scores.shape[1], np.int32), scores.ravel())
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(fit.deviations(vectors), pa.int64()), lists],
                                                 ["ident", "deviation", "scores"])

    explained = F.array(*[F.lit(float(v / fit.total_variance)) for v in fit.variances])
    return (x.mapInArrow(project, f"ident {kind}, deviation long, scores array<double>")
            .select("ident", "deviation", F.posexplode("scores").alias("at", "whitened"))
            .select(F.col("ident").alias(ident), (F.col("at") + 1).alias("component"), F.lit(fit.n).cast("long").alias("n"), "deviation",
                    "whitened", F.element_at(explained, F.col("at") + 1).alias("explained"), F.lit(fit.identity_error).alias("identity_error")))
