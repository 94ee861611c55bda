"""Z-scores and principal components against NumPy on built inputs."""

from __future__ import annotations

import numpy as np
import pytest

from mintlens.operators import ml

COLS = "symbol string, label string, z_return double, z_volatility double, z_max_drawdown double"


def _numpy_pca(x: np.ndarray, k: int):
    values, vectors = np.linalg.eigh(np.cov(x, rowvar=False, bias=True))
    order = np.argsort(values)[::-1]
    values, vectors = values[order], vectors[:, order]
    for i in range(k):
        if vectors[np.argmax(np.abs(vectors[:, i])), i] < 0:
            vectors[:, i] = -vectors[:, i]
    return x @ vectors[:, :k], values[:k] / values.sum()


@pytest.mark.parametrize("seed", [0, 1])
def test_pca_projection_matches_numpy(spark, seed):
    rng = np.random.default_rng(seed)
    raw = rng.normal(size=(300, 3)) @ rng.normal(size=(3, 3))
    x = (raw - raw.mean(axis=0)) / raw.std(axis=0)
    rows = [(f"c{i}", "average", *map(float, x[i])) for i in range(len(x))]
    df = spark.createDataFrame(rows, COLS)
    got = {r.symbol: r for r in ml.pca_projection(df).collect()}
    proj, share = _numpy_pca(x, 2)
    for i in range(len(x)):
        r = got[f"c{i}"]
        assert r.pc1 == pytest.approx(proj[i, 0], abs=1e-9)
        assert r.pc2 == pytest.approx(proj[i, 1], abs=1e-9)
        assert (r.explained1, r.explained2) == pytest.approx(tuple(share), abs=1e-12)


def test_pca_projection_of_nothing_is_empty(spark):
    assert ml.pca_projection(spark.createDataFrame([], COLS)).collect() == []


def test_standardize_metrics_matches_numpy(spark):
    # Odd rows: a NaN, an infinity and a NULL are left out; a constant column gives 0.
    rows = [("a", "top", 1.0, 2.0, -0.5), ("b", "average", 3.0, 2.0, -0.1),
            ("c", "worst", -2.0, 2.0, -0.9), ("d", "average", float("nan"), 1.0, 0.0),
            ("e", "average", 1.0, float("inf"), 0.0), ("f", "average", None, 1.0, 0.0)]
    df = spark.createDataFrame(rows, "symbol string, label string, return double, "
                                     "volatility double, max_drawdown double")
    got = {r.symbol: r for r in ml.standardize_metrics(df).collect()}
    assert set(got) == {"a", "b", "c"}
    ret = np.array([1.0, 3.0, -2.0])
    dd = np.array([-0.5, -0.1, -0.9])
    for i, s in enumerate("abc"):
        assert got[s].z_return == pytest.approx((ret[i] - ret.mean()) / ret.std())
        assert got[s].z_volatility == 0.0
        assert got[s].z_max_drawdown == pytest.approx((dd[i] - dd.mean()) / dd.std())
