"""Whitening against a direct covariance in exact and in double arithmetic."""

import math

import numpy as np
import pytest

from areatiers.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, x string, component int"


def plain(rows):
    """Distinct vectors, every kept row's vector, and the covariance."""
    kept = [(i, [math.floor(256 * float(np.float32(c))) for c in v]) for i, v in rows
            if v and all(c is not None and math.isfinite(c) for c in v)]
    fit = np.array(sorted({tuple(x) for _, x in kept}), float)
    return kept, fit, np.cov(fit.T, bias=True)


def test_equals_direct_covariance(spark):
    dice = np.random.default_rng(2)
    scale = np.array([3, 2, 1.5, 1, 0.5, 0.1])
    rows = [(i, (dice.normal(0, 1, 6) * scale).tolist()) for i in range(700)] + [(i, [5.0] * 6) for i in range(700, 900)]
    rows += [(900, None), (901, []), (902, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (903, [math.nan] * 6), (904, [math.inf] + [0.0] * 5), (905, [1.0, 2.0])]
    kept, fit, covariance = plain(rows[:-1])
    got = whitening.whiten(spark.createDataFrame([(i, v, "clash", 1) for i, v in rows], SCHEMA).repartition(5)).collect()
    values, vectors = np.linalg.eigh(covariance)
    assert len(got) == 4 * len(kept)
    by_key = {(r["vec_id"], r["component"]): r for r in got}
    n, sums = len(fit), fit.sum(axis=0)
    for k in range(1, 5):
        axis = vectors[:, -k]
        expected = (np.array([x for _, x in kept]) - sums / n) @ axis / math.sqrt(values[-k])
        own = np.array([by_key[i, k]["whitened"] for i, _ in kept])
        assert np.allclose(own * np.sign(own[0]), expected * np.sign(expected[0]), atol=1e-8)
        assert by_key[0, k]["explained"] == pytest.approx(values[-k] / values.sum())
    for i, x in kept:
        assert by_key[i, 1]["deviation"] == sum((n * v - int(s)) ** 2 for v, s in zip(x, sums)) and by_key[i, 1]["n"] == n
    assert got[0]["identity_error"] < 1e-9


@pytest.mark.parametrize("reach", [3, 1000, 1 << 40, (1 << 63) - 1])
def test_products_are_exact(reach):
    x = np.random.default_rng(1).integers(-reach, reach, (333, 5), dtype=np.int64)
    exact = x.astype(object)
    assert (whitening.cross_products(x) == exact.T @ exact).all()
    assert (whitening.column_sums(x) == exact.sum(axis=0)).all()


def test_few_vectors(spark):
    def rows(vectors):
        return whitening.whiten(spark.createDataFrame([(i, v, "", 1) for i, v in enumerate(vectors)], SCHEMA)).collect()

    assert rows([]) == [] and rows([None]) == [] and rows([[1.0, 2.0]] * 3) == []
    line = rows([[1.0, 1.0], [2.0, 2.0], [3.0, 3.0], [3.0, 3.0]])
    assert [r["component"] for r in line] == [1] * 4 and line[0]["explained"] == pytest.approx(1)
    far = rows([[1e15, 0.0], [-1e15, 0.0], [3e38, 0.0]])
    assert len(far) == 2 and far[0]["deviation"] is None
