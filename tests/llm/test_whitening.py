"""Whitening against numpy's eigenvectors."""

from __future__ import annotations

import numpy as np
import pytest

from rill.llm.whitening import count_above, leading_eigenvectors, whiten


@pytest.mark.parametrize("seed", range(40))
def test_eigenvectors(seed):
    rng = np.random.default_rng(seed)
    dims, rows = int(rng.integers(1, 40)), int(rng.integers(2, 60))
    points = rng.standard_normal((rows, dims)) * 10 ** rng.uniform(-1, 2, dims)
    matrix = np.cov(points.T, bias=True).reshape(dims, dims)
    if seed % 4 == 0:  # every eigenvalue twice
        matrix = np.diag(np.repeat(rng.uniform(1, 5, dims), 2)[:dims])
    want = np.linalg.eigvalsh(matrix)[::-1]
    for shift in rng.uniform(0, 1.1 * want[0], 5):
        assert count_above(matrix, shift) == (want > shift).sum()
    values, vectors = leading_eigenvectors(matrix)
    assert len(values) == min(8, (want > 1e-9 * want[0]).sum())
    assert np.allclose(values, want[:len(values)], rtol=1e-9)
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-8)
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-10 * want[0]


def test_whiten(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.standard_normal((80, 12)) * np.linspace(1, 3, 12) + 5).astype(np.float32)
    vectors[10:20] = vectors[0]
    odd = [None, [], [1.0], [float("nan")] * 12, [float("inf")] * 12, [None] * 12, [1e300] * 12]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)] + [(900 + i, v, "x") for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "id long, v array<double>, component string").repartition(5)
    found = whiten(table, "id", "v").toPandas()
    x = np.floor(1024 * vectors.astype(float)).astype(np.int64) + 100_000
    n, total = len(x), x.sum(axis=0)
    centred = x - total / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    want = (centred @ axes / np.sqrt(values))[:, ::-1][:, :8]
    got = found.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert got.shape == want.shape
    assert np.allclose(got * np.sign((got * want).sum(axis=0)), want, atol=1e-9)
    assert [int(d) for d in found.drop_duplicates("vec_id").sort_values("vec_id").deviation] == \
        ((n * x - total) ** 2).sum(axis=1).tolist()
    assert set(found.n) == {n} and found.identity_error.max() < 1e-9
    assert np.allclose(sorted(found.explained.unique())[::-1], values[::-1][:8] / values.sum())


def test_nothing_to_whiten(spark):
    schema = "vec_id long, embedding array<float>"
    for rows in ([], [(1, None)], [(1, [1.0, 2.0])], [(i, [1.0, 2.0]) for i in range(5)]):
        assert whiten(spark.createDataFrame(rows, schema)).count() == 0


def test_one_direction_and_large_numbers(spark):
    rows = [(i, [1e9 * i, 0.5]) for i in range(9)]
    found = whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).toPandas()
    assert found.component.unique().tolist() == [1]
    x = [1024 * 10 ** 9 * i for i in range(9)]
    assert {r.vec_id: int(r.deviation) for r in found.itertuples()} == {
        i: (9 * x[i] - sum(x)) ** 2 for i in range(9)}
    assert found.identity_error.max() < 1e-9
