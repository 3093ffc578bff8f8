import math

import numpy as np
import pytest

from bidtrail.llm import embedding_whitening as ew


def test_eigenpairs_of_larger_matrices():
    rng = np.random.default_rng(3)
    for size, wanted in ((120, 5), (4, 9), (150, 2)):
        rows = rng.normal(size=(400, size)) * np.linspace(2, 1, size)
        matrix = rows.T @ rows / 400
        values, vectors = ew.leading_eigenpairs(lambda v: matrix @ v, size, wanted)
        assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:wanted], rtol=1e-13)
        assert np.abs(matrix @ vectors - vectors * values).max() < 1e-12


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "mine") for i, v in enumerate(vectors)], "vec_id long, embedding array<float>, n string")


def test_matches_a_dense_solution(spark):
    rng = np.random.default_rng(5)
    points = (rng.normal(size=(300, 6)) * [5, 4, 3, 2, 1, 0.5] + 100).astype(np.float32)
    odd = [None, [], [1.0, None, 1.0, 1.0, 1.0, 1.0], [math.nan] * 6, [1.0, 2.0, math.inf, 0.0, 0.0, 0.0], [1.0, 2.0], [3e38] * 6]
    vectors = table(spark, points.tolist() + points[:40].tolist() + odd)
    got = ew.whiten(vectors, ew.fit(vectors, components=4)).orderBy("vec_id", "component").toPandas()
    assert len(got) == 340 * 4 and set(got.component) == {1, 2, 3, 4}
    x = np.floor(points.astype(float) * 64).astype(int) + 1_000_000
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(0)
    assert set(got.n) == {n} and got.identity_error.max() < 1e-12
    values, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    expected = (np.vstack([x, x[:40]]) - sums / n) @ axes[:, :-5:-1] / np.sqrt(values[:-5:-1])
    whitened = got.whitened.to_numpy().reshape(-1, 4)
    assert np.allclose(whitened * np.sign((whitened * expected).sum(0)), expected, atol=1e-8)
    assert got.deviation[::4].tolist()[:300] == ((n * x - sums) ** 2).sum(1).tolist()
    assert got.explained[:4].tolist() == pytest.approx((values[:-5:-1] / values.sum()).tolist())


def test_few_vectors(spark):
    flat = table(spark, [[1.0, 0.0, 0.0], [2.0, 0.0, 0.0], [2.0, 0.0, 0.0], [4.0, 0.0, 0.0]])
    assert {r.component for r in ew.whiten(flat, ew.fit(flat)).collect()} == {1}
    for vectors in (flat.limit(0), table(spark, [None, []]), table(spark, [[1.0, 2.0]] * 3)):
        assert ew.whiten(vectors, ew.fit(vectors)).collect() == []


def test_deviations_beyond_a_long():
    model = ew.Whitening(2**20, np.array([0, 0]), np.zeros((2, 0)), np.zeros(0), 0.0, 0.0)
    assert ew._deviations(np.array([[2**11, 1], [2**12, 0]]), model) == [2**62 + 2**40, None]
