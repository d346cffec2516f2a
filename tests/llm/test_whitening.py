"""Whitened vectors against NumPy's own decomposition of the exact covariance."""

import math

import numpy as np
import pytest

from lookback.llm.bidiagonal import right_vectors
from lookback.llm.whitening import whiten


@pytest.mark.parametrize("kind", ["random", "graded", "equal", "nearly equal", "few rows", "one", "zero", "bulk"])
def test_singular_vectors(kind):
    rng = np.random.default_rng(5)
    a = rng.normal(size=(40, 40))
    if kind == "graded":
        a = a * np.logspace(0, -12, 40)
    if kind in ("equal", "nearly equal"):
        turn = np.linalg.qr(a)[0]
        a = turn * (1 + (kind != "equal") * rng.normal(size=40).round() * 1e-14) @ np.linalg.qr(rng.normal(size=(40, 40)))[0]
    if kind == "few rows":
        a[5:] = 0
    if kind == "one":
        a = a[:1, :1]
    if kind == "zero":
        a = np.zeros((7, 7))
    if kind == "bulk":
        a = np.linalg.qr(rng.normal(size=(100_000, 40)))[1]
    values, basis = right_vectors(a, 16)
    expected = np.linalg.svd(a, compute_uv=False)
    expected = expected[expected > 1e-14 * max(expected[0], 1e-300)][:16] if kind != "graded" else expected[:16]
    assert len(values) == len(expected) == basis.shape[1]
    assert np.allclose(values, expected, rtol=1e-10, atol=1e-15 * max(values, default=0))
    assert np.abs(basis.T @ basis - np.eye(len(values))).max(initial=0) < 1e-7
    assert np.abs(a.T @ (a @ basis) - basis * values**2).max(initial=0) <= 1e-12 * max(values, default=0) ** 2


def test_whitened_rows_equal_numpy(spark):
    rng = np.random.default_rng(2)
    rows = [(n, v) for n, v in enumerate((rng.normal(size=(300, 6)) * [3, 2, 1, 0.5, 0.25, 0.1] + 5).tolist())]
    rows += [(1000, rows[0][1]), (1001, rows[0][1]), (None, rows[1][1]), (1002, None), (1003, [1.0, None, 2.0, 3.0, 4.0, 5.0]),
             (1004, [math.nan] * 6), (1005, [math.inf] * 6), (1006, [1.0, 2.0]), (1007, []), (0, rows[5][1])]
    table = spark.createDataFrame([(*r, 1, 2.0) for r in rows], "vec_id long, embedding array<double>, n int, whitened double")
    kept = [(i, np.floor(64 * np.array(v)).astype(int) + 1_000_000) for i, v in rows
            if v and len(v) == 6 and all(c is not None and math.isfinite(c) for c in v)]
    fit = np.array(sorted({tuple(x) for _, x in kept}), dtype=object)
    n, total = len(fit), fit.sum(axis=0)
    centred = np.array((fit * n - total), float) / n
    values, basis = np.linalg.eigh(centred.T @ centred / n)
    values, basis = values[::-1], basis[:, ::-1]
    found = {}
    for r in whiten(table, components=4).collect():
        found.setdefault((r.vec_id, r.deviation), []).append(r)
    assert sum(map(len, found.values())) == 4 * len(kept)
    for i, x in kept:
        deviation = int(((x.astype(object) * n - total) ** 2).sum())
        for r in found[i, deviation]:
            k = r.component - 1
            assert r.n == n and abs(r.explained - values[k] / values.sum()) < 1e-12 and r.identity_error < 1e-9
            assert abs(abs(r.whitened) - abs((x - total / n).astype(float) @ basis[:, k]) / values[k] ** 0.5) < 1e-8
    signs = {k: {np.sign(r.whitened * ((x - total / n).astype(float) @ basis[:, k])) for i, x in kept
                 for r in found[i, int(((x.astype(object) * n - total) ** 2).sum())] if r.component == k + 1} for k in range(4)}
    assert all(len(s - {0.0}) == 1 for s in signs.values())


def test_tables_without_spread(spark):
    schema = "vec_id long, embedding array<float>"
    assert whiten(spark.createDataFrame([], schema)).count() == 0
    assert whiten(spark.createDataFrame([(1, None)], schema)).count() == 0
    assert whiten(spark.createDataFrame([(1, [0.5, 1.0]), (2, [0.5, 1.0])], schema)).count() == 0
    line = whiten(spark.createDataFrame([(n, [float(n), 1.0, -2.0 * n]) for n in range(5)], schema)).collect()
    assert {(r.component, round(r.explained, 12)) for r in line} == {(1, 1.0)} and len(line) == 5
    huge = whiten(spark.createDataFrame([(1, [1e30, 1.0]), (2, [-1e30, 2.0]), (3, [0.0, 3.0])], schema)).collect()
    assert {(r.vec_id, r.deviation) for r in huge} == {(1, None), (2, None), (3, 192**2)}
