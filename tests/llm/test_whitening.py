from __future__ import annotations

import numpy as np
import pytest

from statline.llm import queries, whitening


def table(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, x string, at int")


def check(rows, embeddings, components=16):
    """Compare with the covariance's own eigenvectors; embeddings: vec_id -> vector."""
    x = {i: np.floor(np.array(v, float) * 64).astype(int) + 1_000_000 for i, v in embeddings.items()}
    fit = np.unique(np.array(list(x.values())), axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T.astype(float), bias=True).reshape(fit.shape[1], -1))
    values, vectors = values[::-1], vectors[:, ::-1]
    count = min(components, int((values > 1e-9 * values[0]).sum()))
    assert len(rows) == count * len(x)
    white = {(r["vec_id"], r["component"]): r for r in rows}
    for i, own in x.items():
        assert white[i, 1]["deviation"] == sum(int(d) ** 2 for d in n * own - sums) and white[i, 1]["n"] == n
    for c in range(count):
        want = np.array([(own - sums / n) @ vectors[:, c] for own in x.values()]) / values[c] ** 0.5
        got = np.array([white[i, c + 1]["whitened"] for i in x])
        assert min(np.abs(got - want).max(), np.abs(got + want).max()) < 1e-6
        assert white[next(iter(x)), c + 1]["explained"] == pytest.approx(values[c] / values.sum(), rel=1e-8)
    assert all(r["identity_error"] < 1e-9 for r in rows)


def test_sample_against_eigenvectors(spark, data_root):
    folder = f"{data_root}/sf0.01"
    given = {r["vec_id"]: r["embedding"] for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()}
    check(queries.whitened_embeddings(spark, folder).collect(), given)


def test_dependent_dimensions_repeats_and_odd_vectors(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(0, [1000, 10, 0.5, 3], (200, 4)).round(2)
    rows = np.column_stack([base, base[:, 1], np.full(200, 7.0)])
    given = {i: list(map(float, r)) for i, r in enumerate([*rows, rows[0], rows[0], rows[5]])}
    odd = [None, [1.0] * 5 + [None], [1.0] * 5 + [float("nan")], [1.0] * 5 + [float("inf")], [], [1.0]]
    rows = [(i, v, "own", 3) for i, v in given.items()] + [(1000 + i, v, None, None) for i, v in enumerate(odd)]
    check(whitening.whitened_embeddings(table(spark, rows).repartition(5)).collect(), given)
    few = whitening.whitened_embeddings(table(spark, rows), components=2)
    assert {r["component"] for r in few.collect()} == {1, 2}


def test_nearly_dependent_dimensions_keep_their_precision(spark):
    rng = np.random.default_rng(4)
    wide = rng.integers(-(2**30), 2**30, 500)
    x = np.stack([wide, wide + rng.integers(-4, 5, 500), rng.integers(-99, 99, 500)], axis=1)
    model = whitening.fit_whitening(spark.createDataFrame([(r.tolist(),) for r in x], "x array<long>"))
    assert len(model.variances) == 3 and model.identity_error < 1e-6
    half = (x[:, 1] - x[:, 0]) / 2**0.5
    assert model.variances[2] == pytest.approx(half.var(), rel=0.02)


def test_nothing_that_varies(spark):
    for rows in ([], [(1, [1.0, 2.0], None, None)], [(i, [1.0, 2.0], None, None) for i in (1, None, 1)], [(1, [], None, None)]):
        assert whitening.whitened_embeddings(table(spark, rows)).collect() == []
