"""Whitening against the eigenvectors of the whole covariance matrix."""

import numpy as np
import pytest

from tidemark.llm.whitening import learn_whitening, whitening_report


def covariance(vectors):
    """Mean and covariance of the distinct vectors."""
    x = np.unique(np.array(vectors, dtype=np.int64), axis=0)
    c = (len(x) * x - x.sum(axis=0)) / len(x)
    return x, c, c.T @ c / len(x)


def frame(spark, vectors):
    rows = [(i, None if v is None else [None if x is None else int(x) for x in v]) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, "vec_id long, vector array<long>")


def test_components_are_those_of_the_covariance_matrix(spark):
    rng = np.random.default_rng(3)
    made = (rng.standard_normal((400, 20)) @ np.diag(2.0 ** -np.arange(20)) @ rng.standard_normal((20, 20)) * 500 + 1_000_000).astype(int)
    vectors = [*made, *made[:50], *[made[0]] * 100, None, [None] * 20, [1, 2]]
    rows = whitening_report(frame(spark, vectors)).collect()
    x, c, cov = covariance([*made])
    values, directions = np.linalg.eigh(cov)
    values, directions = values[::-1][:16], directions[:, ::-1][:, :16]
    got = np.full((len(vectors), 16), np.nan)
    for r in rows:
        got[r.vec_id, r.component - 1] = r.whitened
        assert r.n == len(x) and r.identity_error < 1e-6
        assert r.explained == pytest.approx(values[r.component - 1] / np.trace(cov), rel=1e-6)
        assert r.deviation == sum((len(x) * int(a) - int(s)) ** 2 for a, s in zip(vectors[r.vec_id], x.sum(axis=0)))
    assert np.isnan(got[-3:]).all() and not np.isnan(got[:-3]).any()
    want = ((len(x) * np.array(vectors[:-3]) - x.sum(axis=0)) / len(x)) @ directions / np.sqrt(values)
    signs = np.sign((want * got[:-3]).sum(axis=0))
    assert np.abs(got[:-3] - want * signs).max() < 1e-6


def test_directions_of_equal_variance_are_all_found(spark):
    vectors = np.concatenate([np.diag([9, 9, 9, 4, 4, 0]), -np.diag([9, 9, 9, 4, 4, 0])])
    learned = learn_whitening(frame(spark, vectors).select("vector"))
    _, _, cov = covariance(vectors)
    assert len(learned.variances) == 5
    assert np.allclose(learned.variances, np.linalg.eigvalsh(cov)[::-1][:5])
    assert np.allclose(learned.directions.T @ learned.directions, np.eye(5))


@pytest.mark.parametrize("vectors", [[], [None], [[7, 7]] * 3])
def test_nothing_varies(spark, vectors):
    assert whitening_report(frame(spark, vectors)).collect() == []
