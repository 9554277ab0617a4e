"""Whitening against an eigenvalue decomposition of the covariance."""

from __future__ import annotations

import numpy as np
import pytest

from refusalscope.llm.whitening import bidiagonalised, fit_whitening


def by_hand(vectors, scale=64):
    x = np.unique([np.floor(scale * np.asarray(v, float)) for v in vectors], axis=0)
    values, turned = np.linalg.eigh(np.cov(x.T, bias=True))
    return len(x), x.mean(axis=0), values[::-1], turned.T[::-1]


def test_whitened_vectors_match_the_covariance(table):
    rng = np.random.default_rng(1)
    good = (rng.standard_normal((300, 12)) * np.linspace(1, 3, 12) + 5).astype(np.float32)
    rows = [(i, [float(c) for c in v], "x", 1) for i, v in enumerate(good)]
    rows += [(7, rows[7][1], "x", 1)] * 50  # one vector many times
    odd = [None, [], [1.0], [None] * 12, [float("nan")] * 12, [float("inf")] + [0.0] * 11, [1e30] * 12]
    source = table([*rows, *((900 + i, v, "x", 1) for i, v in enumerate(odd))], "vec_id long, embedding array<float>, id string, codes int")
    model = fit_whitening(source, components=5)
    n, mean, values, components = by_hand([r[1] for r in rows])
    assert model.n == n == 300 and model.identity_error < 1e-10
    assert np.allclose(model.variances, values[:5], rtol=1e-10) and np.allclose(model.explained, values[:5] / values.sum(), rtol=1e-10)
    got = sorted(model.apply(source).collect(), key=lambda r: r.id)
    assert [r.id for r in got] == sorted(r[0] for r in rows)
    sign = np.sign((model.components * components[:5]).sum(axis=1))
    for r in got:
        x = np.floor(64 * good[r.id].astype(float))
        want = sign * (components[:5] @ (x - mean)) / np.sqrt(values[:5])
        assert np.allclose(r.whitened, want, atol=1e-8)
        sums = [round(m * n) for m in mean]
        assert r.deviation == sum((n * int(c) - s) ** 2 for c, s in zip(x, sums))


@pytest.mark.parametrize("spectrum", [[5, 5, 5, 2, 2, 1], [3, 1, 0, 0, 0, 0], [1] * 6, [1e3, 1, 0.1, 0.01, 0, 0]])
def test_equal_and_missing_directions(spectrum):
    rng = np.random.default_rng(2)
    u, v = np.linalg.qr(rng.standard_normal((40, 6)))[0], np.linalg.qr(rng.standard_normal((6, 6)))[0]
    x = (u * spectrum) @ v.T
    directions, small = bidiagonalised(lambda w: ((x @ w) @ (x @ w), x.T @ (x @ w)), 6, (x**2).sum())
    k = directions.shape[1]
    assert np.allclose(directions.T @ directions, np.eye(k), atol=1e-12)
    assert np.allclose(np.linalg.svd(small)[1], sorted(spectrum, reverse=True)[:k], atol=1e-9 * max(spectrum))
    assert np.count_nonzero(spectrum) <= k


@pytest.mark.parametrize("vectors", [[], [None], [[]], [[1.0, 2.0]] * 3])
def test_tables_without_variance_have_no_components(table, vectors):
    source = table(list(enumerate(vectors)), "vec_id long, embedding array<float>")
    model = fit_whitening(source)
    assert not len(model.variances)
    assert [r.whitened for r in model.apply(source).collect()] == [[] for v in vectors if v]
