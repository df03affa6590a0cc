"""Whitened components against a plain eigendecomposition of the covariance matrix."""

import numpy as np
import pytest

from ledgerlens.llm import embedding_whitening as ew

SCHEMA = "vec_id long, embedding array<float>, label int, whitened string"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, None, "old") for i, v in enumerate(vectors)], SCHEMA).repartition(3)


def expected(vectors, components):
    x = np.floor(64 * np.array(vectors, np.float32).astype(float))
    fit = np.unique(x, axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    sums = fit.astype(int).sum(axis=0)
    deviation = ((len(fit) * x.astype(int) - sums) ** 2).sum(axis=1)
    return len(fit), values, (x - fit.mean(axis=0)) @ axes / np.sqrt(values), deviation


@pytest.mark.parametrize("partials", [256, 1])
def test_equals_plain_eigenvectors(spark, monkeypatch, partials):
    monkeypatch.setattr(ew, "PARTIALS", partials)
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(300, 24)) * np.linspace(1, 2, 24) + 1).tolist()
    vectors += vectors[:5] + [vectors[0]] * 40
    odd = [None, [], [None] * 24, [float("nan")] * 24, [float("inf")] + [0.0] * 23, [1.0] * 7]
    found, model = ew.whiten(table(spark, vectors + odd), components=6)
    rows = {r.vec_id: r for r in found.collect()}
    n, values, whitened, deviation = expected(vectors, 6)
    assert sorted(rows) == list(range(len(vectors)))
    assert model.n == n == 300 and model.identity_error < 1e-10
    np.testing.assert_allclose(model.values, values, rtol=1e-12)
    got = np.array([rows[i].whitened for i in range(len(vectors))])
    np.testing.assert_allclose(got * np.sign((got * whitened).sum(axis=0)), whitened, atol=1e-9)
    assert [rows[i].deviation for i in range(len(vectors))] == deviation.tolist()


def test_few_or_equal_vectors(spark):
    found, model = ew.whiten(table(spark, [None, None]))
    assert found.collect() == [] and model is None
    found, model = ew.whiten(table(spark, [[1.0, 2.0]] * 3))
    assert [(r.whitened, r.deviation) for r in found.collect()] == [([], 0)] * 3
    found, model = ew.whiten(table(spark, [[1.0, 2.0], [3.0, 6.0]]))
    assert sorted(round(abs(r.whitened[0]), 9) for r in found.collect()) == [1.0, 1.0] and len(model.values) == 1


def test_eigenpairs_of_close_and_equal_values():
    rng = np.random.default_rng(4)
    axes = np.linalg.qr(rng.normal(size=(80, 80)))[0]
    values = np.concatenate([[5.0, 5.0, 4.999], np.linspace(4, 0, 77)])
    matrix = axes * values @ axes.T
    found, vectors = ew.leading_eigenpairs(lambda w: matrix @ w, 80, 8)
    np.testing.assert_allclose(found, values[:8], rtol=1e-12)
    np.testing.assert_allclose(matrix @ vectors, vectors * found, atol=1e-12)
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(8), atol=1e-12)
