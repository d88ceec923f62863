"""Whiten embeddings by shifted CholeskyQR.

The centred rows are orthogonalised in passes.  A pass adds up, task by task,
the rows' Gram matrix, takes its Cholesky factor, and the next one sees the
rows after a triangular solve with it.  A small shift keeps the first factors
defined however badly conditioned, or even dependent, the dimensions are.  The
product of the factors is the R of a QR decomposition, and its singular
vectors are the principal components: their precision does not suffer from
squaring the data, as that of a covariance matrix's eigenvectors does.

Only sums and square matrices of the vectors' width reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statline.llm.text import map_batches
from statline.session import stored

#: Entries are compared as whole multiples of 1/STEPS, counted from -ZERO.
STEPS = 64
ZERO = 1_000_000
EPS = np.finfo(float).eps


@dataclass
class Whitening:
    """Fitted on `n` vectors with these sums; `components` holds unit vectors as columns, by falling variance.

    `explained` is each component's share of all variance.  `identity_error`
    is how far the covariance of the whitened vectors is from the identity.
    """

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def apply(self, x: np.ndarray) -> np.ndarray:
        """Whitened rows, one column for each component."""
        return centred(x, self.n, self.sums) @ (self.components / np.sqrt(self.variances))


def integer_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, x): usable embeddings as whole numbers.

    Vectors that are null or hold null or non-finite entries are left out, as
    are those whose length is not the commonest (of several, the largest).
    """
    entries = F.col("embedding")
    bad = F.exists(entries, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    x = F.transform(entries, lambda c: (F.floor(c.cast("double") * STEPS) + ZERO).cast("long"))
    rows = stored(vectors.filter(entries.isNotNull() & ~bad).select("vec_id", x.alias("x")), "integer-vectors")
    width = rows.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    return rows.filter(F.size("x") == (width["width"] if width else 0))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """Rows less their mean; the difference is taken in whole numbers, so nothing cancels."""
    return (n * x - sums) / n


def _added(rows: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum of `part` (a matrix) over blocks of rows: added up in each task, then row by row of the matrix."""

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                total = total + part(_matrix(batch["x"]))
        if not np.isscalar(total):
            yield pa.RecordBatch.from_pydict({"line": np.arange(len(total)), "entries": pa.array(list(total))})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for line, entries in zip(batch["line"].to_pylist(), _matrix(batch["entries"]) if batch.num_rows else ()):
                totals[line] = totals.get(line, 0) + entries
        if totals:
            yield pa.RecordBatch.from_pydict({"line": list(totals), "entries": pa.array(list(totals.values()))})

    schema = f"line long, entries array<{kind}>"
    found = rows.select("x").mapInArrow(own, schema).repartition("line").mapInArrow(add, schema).collect()
    return np.array([r["entries"] for r in sorted(found, key=lambda r: r["line"])])


def solve_right(a: np.ndarray, r: np.ndarray) -> np.ndarray:
    """a times the inverse of an upper triangular r, column by column."""
    q = np.empty_like(a)
    for j in range(len(r)):
        q[:, j] = (a[:, j] - q[:, :j] @ r[:j, j]) / r[j, j]
    return q


def _shifted_factor(gram: np.ndarray, n: int) -> np.ndarray:
    """Upper triangular R with R'R = gram plus a shift just above the rounding errors of n rows."""
    width = len(gram)
    shift = 11 * (n * width + width * (width + 1)) * EPS / 2 * np.trace(gram)
    return np.linalg.cholesky(gram + shift * np.eye(width)).T


def fit_whitening(distinct: DataFrame, components: int | None = None) -> Whitening:
    """Principal components of the rows of `distinct` (x), at most `components` of them.

    Directions in which the vectors do not vary have no component: no rows,
    a single one or constant dimensions leave fewer, or none.
    """
    totals = _added(distinct, lambda x: np.concatenate([x.sum(axis=0), [len(x)]])[None], "long")
    n, sums = (int(totals[0, -1]), totals[0, :-1]) if len(totals) else (0, np.zeros(0, np.int64))
    width, factors = len(sums), []

    def gram(x: np.ndarray) -> np.ndarray:
        q = centred(x, n, sums)
        for r in factors:
            q = solve_right(q, r)
        return q.T @ q

    product = np.eye(width)
    varied = bool(width) and np.trace(first := _added(distinct, gram, "double")) > 0
    if not varied:
        return Whitening(n, sums, np.zeros((width, 0)), np.zeros(0), np.zeros(0))
    now = first
    for _ in range(2):
        factors.append(_shifted_factor(now, n))
        product = factors[-1] @ product
        now = _added(distinct, gram, "double")
    # The rows are orthonormal now but for the shift and for dependent dimensions; the root of their Gram matrix makes up for both.
    values, vectors = np.linalg.eigh(now)
    _, spread, turned = np.linalg.svd((np.sqrt(np.maximum(values, 0))[:, None] * vectors.T) @ product)
    kept = np.flatnonzero(spread > 1e-10 * spread[0])[:components]
    variances = spread**2 / n
    model = Whitening(n, sums, turned[kept].T, variances[kept], variances[kept] / variances.sum())
    white = _added(distinct, lambda x: (w := model.apply(x)).T @ w, "double")
    model.identity_error = float(np.abs(white / n - np.eye(len(kept))).max())
    return model


def whiten(rows: DataFrame, model: Whitening) -> DataFrame:
    """(vec_id, deviation, whitened) of rows (vec_id, x).

    deviation is n^2 times the squared distance from the mean, exact;
    whitened has an entry for each component.
    """

    def of(batch: pa.RecordBatch) -> pa.RecordBatch:
        x = _matrix(batch["x"])
        off = model.n * x - model.sums
        if x.size and float(np.abs(off).max()) ** 2 * x.shape[1] >= 2.0**62:
            off = off.astype(object)
        deviation = pa.array([int(d) for d in (off * off).sum(axis=1)], pa.decimal128(38, 0))
        return pa.RecordBatch.from_pydict({"vec_id": batch["vec_id"], "deviation": deviation, "whitened": pa.array(list(model.apply(x)), pa.list_(pa.float64()))})

    kind = rows.schema["vec_id"].dataType.simpleString()
    return map_batches(rows.select("vec_id", "x"), of, f"vec_id {kind}, deviation decimal(38,0), whitened array<double>")


def whitened_embeddings(vectors: DataFrame, components: int = 16) -> DataFrame:
    """(vec_id, component, n, deviation, whitened, explained, identity_error): a row for each usable vector and component.

    Needs vec_id and embedding.  The components are those of the distinct
    vectors, so repeats carry no weight of their own; every row is whitened.
    See `integer_vectors` for which vectors are usable.
    """
    rows = integer_vectors(vectors)
    model = fit_whitening(stored(rows.select("x").distinct(), "distinct-vectors"), components)
    explained = F.array(*[F.lit(float(v)) for v in model.explained]).cast("array<double>")
    return whiten(rows, model).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("at")).alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )
