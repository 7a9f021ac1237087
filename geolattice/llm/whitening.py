"""Whitening of embeddings along their leading principal components.

Spark adds up the covariance of all vectors, in two passes so that it is centred before
anything is multiplied. Its leading eigenvalues are then found by spectrum slicing: the
signs in the LDL' factors of the matrix shifted by s tell how many eigenvalues lie below s
(Sylvester's law of inertia), so halving isolates each eigenvalue by its number. Rayleigh
quotient iteration takes it from there and converges cubically; counts just below and just
above what it finds certify that it is the eigenvalue of that number.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import ship_package

COMPONENTS = 8
EPS = np.finfo(float).eps


def count_below(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix are less than ``shift``."""
    a = matrix - shift * np.eye(len(matrix))
    tiny = EPS * max(np.abs(a).max(), np.finfo(float).tiny)
    below = 0
    while len(a):
        # The greatest entry of the diagonal, or a 2 x 2 block where the diagonal is small beside the rest.
        p = int(np.abs(np.diag(a)).argmax())
        off = np.abs(a)
        np.fill_diagonal(off, 0)
        i, j = np.unravel_index(off.argmax(), off.shape)
        if abs(a[p, p]) >= 0.6 * off[i, j]:
            pivot = a[p, p] if abs(a[p, p]) > tiny else tiny
            below += pivot < 0
            rest = np.delete(np.arange(len(a)), p)
            column = a[rest, p]
            a = a[np.ix_(rest, rest)] - np.outer(column, column) / pivot
        else:
            block = a[np.ix_([i, j], [i, j])]
            below += 1  # its determinant is negative: one eigenvalue on either side
            rest = np.delete(np.arange(len(a)), [i, j])
            columns = a[np.ix_(rest, [i, j])]
            a = a[np.ix_(rest, rest)] - columns @ np.linalg.solve(block, columns.T)
    return below


def leading_eigenpairs(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` greatest eigenvalues, falling, and their unit eigenvectors as rows.

    Eigenvalues that agree to rounding have any orthonormal vectors of their common space.
    """
    n = len(matrix)
    bound = np.abs(matrix).sum(1).max()
    if bound == 0:
        return np.zeros(k), np.eye(n)[:k]
    close = 64 * n * EPS * bound
    values, vectors = np.zeros(0), np.zeros((0, n))
    for number in range(k):
        wanted = n - 1 - number  # eigenvalues below this one
        low, high = -bound * (1 + 1e-9), bound * (1 + 1e-9)
        value = vector = None
        while vector is None:
            middle = (low + high) / 2
            if count_below(matrix, middle) <= wanted:
                low = middle
            else:
                high = middle
            alone = high - low <= close or (count_below(matrix, low) == wanted and count_below(matrix, high) == wanted + 1)
            if alone:
                # Those found already are moved below all others, so that equal ones don't disturb.
                moved = matrix - (vectors.T * (values + 2 * bound)) @ vectors
                value, vector = _rayleigh(moved, low, high, vectors)
                certified = count_below(matrix, value - close) <= wanted < count_below(matrix, value + close)
                if not certified and high - low > close:
                    vector = None  # it ran to another eigenvalue: start from a narrower slice
        values, vectors = np.append(values, value), np.vstack([vectors, vector])
    return values, vectors


def _rayleigh(matrix: np.ndarray, low: float, high: float, known: np.ndarray) -> tuple[float, np.ndarray]:
    """Rayleigh quotient iteration from the middle of a slice, at right angles to ``known``."""
    n = len(matrix)
    scale = np.abs(matrix).max()

    def clear(x: np.ndarray) -> np.ndarray:
        for _ in range(2):
            x = x - known.T @ (known @ x)
        return x / np.linalg.norm(x)

    x, shift = clear(np.random.default_rng(len(known)).standard_normal(n)), (low + high) / 2
    best, best_rest = (shift, x), np.inf
    for step in range(50):
        y, nudge = None, 0.0
        while y is None:  # a shift that is an eigenvalue to the last bit leaves no inverse
            try:
                y = np.linalg.solve(matrix - (shift + nudge) * np.eye(n), x)
            except np.linalg.LinAlgError:
                nudge = 2 * nudge + EPS * scale
        x = clear(y)
        value = float(x @ matrix @ x)
        rest = np.linalg.norm(matrix @ x - value * x)
        if rest < best_rest:
            best, best_rest = (value, x), rest
        elif step > 3:
            break
        # Until the vector has turned towards the slice, its middle stays the shift.
        shift = value if low <= value <= high else (low + high) / 2
    return best


@dataclass
class Whitening:
    """What ``fit_whitening`` learned; ``components`` are rows, by falling eigenvalue."""

    n: int
    sums: np.ndarray
    eigenvalues: np.ndarray
    components: np.ndarray
    explained: np.ndarray
    identity_error: float


def usable(vector: str) -> Column:
    """True for vectors with at least one entry, all of them finite numbers."""
    finite = F.forall(F.col(vector), lambda c: c.isNotNull() & ~F.isnan(c.cast("double")) & (F.abs(c.cast("double")) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def _dense(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy())


def _products(batches: Iterator[pd.DataFrame], mean: np.ndarray) -> Iterator[pd.DataFrame]:
    """Per task: sums of centred vectors and of their products, as rows of a matrix."""
    d = len(mean)
    total, left = np.zeros((d, d)), np.zeros(d)
    for batch in batches:
        if len(batch):
            centred = _dense(batch["v"]).astype(float) - mean
            total += centred.T @ centred
            left += centred.sum(0)
    yield pd.DataFrame({"i": range(d + 1), "row": [*total, left]})


def fit_whitening(df: DataFrame, vector: str = "embedding", k: int = COMPONENTS) -> Whitening | None:
    """Fit on all usable vectors; None without any.

    Where lengths differ, vectors of the commonest length count (of several, the greatest).
    Sums of whole numbers are exact. Fewer than ``k`` components come back where the
    vectors are shorter, or do not vary in more directions.
    """
    ship_package(df.sparkSession)
    good = df.filter(usable(vector)).select(F.col(vector).alias("v"))
    sizes = good.groupBy(F.size("v").alias("d")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), F.desc("d")).first()
    if sizes is None:
        return None
    d, n = sizes
    good = good.filter(F.size("v") == d)
    by_place = good.select(F.posexplode("v").alias("i", "x")).groupBy("i").agg(F.sum("x").alias("s")).collect()
    sums = np.array([r.s for r in sorted(by_place)])
    mean = sums.astype(float) / n
    parts = good.mapInPandas(lambda batches: _products(batches, mean), "i int, row array<double>")
    cells = parts.select("i", F.posexplode("row").alias("j", "x")).groupBy("i", "j").agg(F.sum("x").alias("x")).toPandas()
    table = np.zeros((d + 1, d))
    table[cells["i"], cells["j"]] = cells["x"]
    rest = table[d] / n  # what rounding of the mean left
    covariance = table[:d] / n - np.outer(rest, rest)
    covariance = (covariance + covariance.T) / 2
    values, components = leading_eigenpairs(covariance, min(k, d))
    trace = float(np.trace(covariance))
    varied = values > d * EPS * max(trace, 0.0)
    values, components = values[varied], components[varied]
    white = components / np.sqrt(values)[:, None]
    error = np.abs(white @ covariance @ white.T - np.eye(len(values))).max() if len(values) else 0.0
    return Whitening(n, sums, values, components, values / trace if len(values) else values, float(error))


def whiten(df: DataFrame, model: Whitening | None, vector: str = "embedding", into: str = "whitened") -> DataFrame:
    """Rows of ``df`` with a usable vector, with ``into``: array of its centred projections on
    the components, each over the root of its eigenvalue. Other rows go; a column named
    ``into`` is replaced."""
    ship_package(df.sparkSession)
    d = len(model.sums) if model else -1
    rows = df.filter(usable(vector) & (F.size(vector) == d))
    if model is None:
        return rows.withColumn(into, F.array().cast("array<double>"))
    mean = model.sums.astype(float) / model.n
    white = model.components.T / np.sqrt(model.eigenvalues)

    @F.pandas_udf("array<double>")
    def project(vectors: pd.Series) -> pd.Series:
        return pd.Series(list((_dense(vectors).astype(float) - mean) @ white)) if len(vectors) else vectors

    return rows.withColumn(into, project(vector))
