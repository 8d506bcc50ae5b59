"""Embedding whitening by Chebyshev-filtered subspace iteration.

The leading principal components come from products of the covariance with a
small block of vectors. Each product is one pass over the rows: tasks centre
their vectors, multiply and add up, and Spark sums the results entry by entry,
so neither the covariance nor the rows ever meet in one place. A polynomial of
such products damps the unwanted part of the spectrum; an orthogonal basis of
what is left is turned onto the eigenvectors, until their residuals certify them.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.llm.columns import integer_vectors, list_matrix
from pricetide.session import staged

# Steps of the run that bounds the spectrum, and products per filter.
BOUND_STEPS, MOST_PRODUCTS = 8, 12
# The most that one filter may favour the first component: more would drown the others in its rounding errors.
MOST_GROWTH = 1e10
# Residuals, as a part of the largest eigenvalue, that certify the components; the second one where rounding
# errors keep them from falling further.
CERTIFIED, SETTLED = 1e-14, 1e-10
MOST_ROUNDS = 100

Product = Callable[[np.ndarray], np.ndarray]


def summed(rows: DataFrame, width: int, measure: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum over all rows of the array that `measure` returns for a block of vectors `x`."""
    def add(batches):
        total = None
        for batch in batches:
            part = measure(list_matrix(batch.column(0), width))
            total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_pydict({"cell": np.arange(total.size), "value": total.ravel()})

    cells = rows.select("x").mapInArrow(add, f"cell long, value {kind}").groupBy("cell").agg(F.sum("value").alias("value"))
    found = cells.toArrow().sort_by("cell")
    return found["value"].to_numpy()


def spectrum_bounds(product: Product, width: int, rng: np.random.Generator) -> float:
    """An estimate from below of the smallest eigenvalue, by a short Lanczos run."""
    basis = rng.standard_normal((width, 1))
    basis /= np.linalg.norm(basis)
    diagonal, beside = [], []
    for _ in range(min(BOUND_STEPS, width)):
        ahead = product(basis[:, -1:])
        diagonal.append((basis[:, -1:] * ahead).sum())
        for _ in range(2):
            ahead = ahead - basis @ (basis.T @ ahead)
        beside.append(np.linalg.norm(ahead))
        if beside[-1] <= 1e-12 * diagonal[0]:
            break
        basis = np.hstack([basis, ahead / beside[-1]])
    values, vectors = np.linalg.eigh(np.diag(diagonal) + np.diag(beside[:-1], 1) + np.diag(beside[:-1], -1))
    return max(0.0, values[0] - beside[-1] * abs(vectors[-1, 0]))


def filtered(product: Product, block: np.ndarray, first: np.ndarray, low: float, high: float, degree: int) -> np.ndarray:
    """A Chebyshev polynomial of the covariance times `block`, whose plain product is `first`.

    Eigenvectors with values between `low` and `high` stay as they are at most;
    those above grow, the more the further they lie.
    """
    centre, half = (high + low) / 2, (high - low) / 2
    before, now = block, (first - centre * block) / half
    for _ in range(degree - 1):
        before, now = now, 2 * (product(now) - centre * now) / half - before
    return now


def leading_components(product: Product, width: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The `k` largest eigenvalues of a symmetric positive matrix known by its products, and their unit vectors."""
    rng = np.random.default_rng(0)
    k = min(k, width)
    size = min(width, k + 24)
    low = spectrum_bounds(product, width, rng) if size < width else 0.0
    block, last = np.linalg.qr(rng.standard_normal((width, size)))[0], np.inf
    for _ in range(MOST_ROUNDS):
        ahead = product(block)
        inner = block.T @ ahead
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, ahead = block @ turn, ahead @ turn
        residual = np.linalg.norm(ahead[:, :k] - block[:, :k] * values[:k], axis=0).max() / max(values[0], 1e-300)
        settled = residual <= SETTLED and residual > last / 2
        if size == width or values[0] <= 0 or residual <= CERTIFIED or settled:
            return values[:k], block[:, :k]
        last = residual
        high = max(values[-1], low + 1e-9 * values[0])
        reach = (2 * values[0] - high - low) / (high - low)
        growth = np.arccosh(max(reach, 1 + 1e-12))
        degree = int(np.clip(np.log(MOST_GROWTH) / growth, 2, MOST_PRODUCTS))
        block = np.linalg.qr(filtered(product, block, ahead, low, high, degree))[0]
    raise RuntimeError("the principal components did not settle")


def whiten(vectors: DataFrame, k: int = 8, scale: float = 1, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Every vector's coordinates along the `k` leading principal components, scaled to unit variance.

    Components are multiplied by `scale` and rounded down to whole numbers `x`,
    which makes sums exact. With n vectors and their sums S, a row per vector
    and component (numbered from 1 by falling variance) has: vec_id, component,
    n, deviation (the sum of (n * x - S) squared over all dimensions, exact;
    null where 64 bits cannot hold it), whitened, explained (the component's
    share of the total variance) and identity_error (how far the covariance of
    all whitened coordinates is from the identity, at most).

    Null vectors, those with null or non-finite components and those of another
    length than most are left out; repeated rows count each. Components without
    variance are left out, so equal vectors, or a single one, give no rows.
    """
    schema = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
              "identity_error double")
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).alias("vector"))
    rows, width = integer_vectors(rows, "vector", scale)
    if not width:
        return vectors.sparkSession.createDataFrame([], schema)
    rows = staged(rows.select("vec_id", "x"), "integer-vectors")

    n, *sums = summed(rows, width, lambda x: np.append(len(x), x.sum(axis=0)), "long").tolist()
    sums = np.array(sums, dtype=np.int64)
    whole, part = np.divmod(sums, n)
    centred = lambda x: (x - whole) - part / n
    product = lambda block: summed(rows, width, lambda x: (c := centred(x)).T @ (c @ block)).reshape(block.shape) / n
    total = summed(rows, width, lambda x: np.array([np.square(centred(x)).sum()]))[0] / n
    values, components = leading_components(product, width, k) if total else (np.zeros(0), np.zeros((width, 0)))
    varied = values > 1e-12 * total
    values, components = values[varied], components[:, varied]
    count = len(values)
    if not count:
        return vectors.sparkSession.createDataFrame([], schema)
    onto = components / np.sqrt(values)
    covariance = summed(rows, width, lambda x: (w := centred(x) @ onto).T @ w).reshape(count, count) / n
    error = float(np.abs(covariance - np.eye(count)).max())

    def project(batches):
        for batch in batches:
            x = list_matrix(batch.column(1), width)
            apart = (x - whole) * n - part
            fits = np.square(apart.astype(float)).sum(axis=1) < 2.0 ** 63 * (1 - 1e-9)
            deviation = pa.array(np.square(apart).sum(axis=1), mask=~fits)
            each = np.repeat(np.arange(len(x)), count)
            yield pa.RecordBatch.from_pydict({
                "vec_id": batch.column(0).take(pa.array(each)), "component": np.tile(np.arange(1, count + 1, dtype=np.int32), len(x)),
                "n": np.full(len(each), n), "deviation": deviation.take(pa.array(each)),
                "whitened": (centred(x) @ onto).ravel(), "explained": np.tile(values / total, len(x)),
                "identity_error": np.full(len(each), error)})

    return rows.mapInArrow(project, schema)
