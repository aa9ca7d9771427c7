"""Whitened vectors against sums and covariances over plain Python integers."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from recordmill.llm import whitening
from recordmill.llm.whitening import cross_products, fit_whitening, whiten


@pytest.mark.parametrize("spread", [1, 700, 1 << 39])
@pytest.mark.parametrize("rows", [1, 63, 64, 200])
def test_cross_products_are_exact(rows, spread):
    x = np.random.default_rng(rows).integers(-spread, spread, (rows, 5)) + spread // 3
    x[:, 2] = 7
    whole = x.astype(object)
    assert (cross_products(x) == whole.T @ whole).all()


@pytest.fixture(scope="module")
def vectors() -> np.ndarray:
    rng = np.random.default_rng(4)
    x = (rng.normal(size=(300, 12)) @ rng.normal(size=(12, 12)) * 0.1).astype(np.float32)
    return np.concatenate([x, x[:40]])


@pytest.mark.parametrize("block", [8192, 50])
def test_same_as_covariance_of_all_rows(spark, monkeypatch, vectors, block):
    monkeypatch.setattr(whitening, "BLOCK_ROWS", block)
    bad = [None, [None] * 12, [float("nan")] * 12, [math.inf] + [0.0] * 11, [1e30] * 12]  # none of them can be whitened
    rows = [(i, v.tolist(), "own") for i, v in enumerate(vectors)] + [(-i - 1, v, "own") for i, v in enumerate(bad)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, n string").repartition(4)
    got = {r.vec_id: r for r in whiten(df, fit_whitening(df)).collect()}
    assert sorted(got) == list(range(len(vectors)))

    x = [[math.floor(1024 * float(c)) for c in v] for v in vectors]
    n, sums = len(x), [sum(c) for c in zip(*x)]
    covariance = np.cov(np.array(x, float).T, bias=True)
    values = np.linalg.eigvalsh(covariance)[::-1]
    found = np.array([[c.whitened for c in got[i].components] for i in range(n)])
    assert found.shape == (n, 8)
    np.testing.assert_allclose(np.cov(found.T, bias=True), np.eye(8), atol=1e-9)
    for i in range(n):
        r = got[i]
        assert (r.n, int(r.deviation)) == (n, sum((n * a - s) ** 2 for a, s in zip(x[i], sums)))
        assert [c.component for c in r.components] == list(range(1, 9))
        np.testing.assert_allclose([c.explained for c in r.components], values[:8] / values.sum(), rtol=1e-9)
        assert r.identity_error < 1e-9
    # the whitened values times the roots of the variances lie along eigenvectors
    centred = np.array(x, float) - np.mean(x, 0)
    axes = np.linalg.lstsq(centred, found * np.sqrt(values[:8]), rcond=None)[0]
    np.testing.assert_allclose(covariance @ axes, axes * values[:8], atol=1e-6 * values[0])


def test_lengths_equal_vectors_and_large_entries(spark):
    rows = [(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, [5.0]), (4, []), (5, [0.0, 1e9, 3.0]), (6, [1.0, -1e9, 3.0]), (7, [2.0, 0.0, 3.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {r.vec_id: r for r in whiten(df, fit_whitening(df)).collect()}
    assert {i: r.n for i, r in got.items()} == {1: 2, 2: 2, 3: 1, 4: 1, 5: 3, 6: 3, 7: 3}
    assert [c.whitened for c in got[1].components] == [None, None] and got[1].identity_error == 0
    assert got[4].components == [] and got[4].deviation == 0
    assert int(got[5].deviation) == 1024**2 * ((3 * 10**9) ** 2 + 9)
    assert got[5].components[0].whitened == pytest.approx(-got[6].components[0].whitened)
    assert got[5].components[2].whitened is None


def test_empty_table(spark):
    df = spark.createDataFrame([], "embedding array<float>")
    assert fit_whitening(df) == {}
    assert whiten(df, {}).select(F.explode("components")).count() == 0
