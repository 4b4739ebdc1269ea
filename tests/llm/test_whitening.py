"""Whitened vectors, against a full eigenvalue decomposition."""

from __future__ import annotations

import numpy as np

from feedhouse.llm.whitening import leading_components, whiten

SCHEMA = "vec_id long, vector array<double>, component string"


def test_components_equal_a_full_decomposition(spark):
    rng = np.random.default_rng(6)
    x = np.floor(rng.standard_normal((300, 40)) * rng.uniform(5, 60, 40)) + 1_000_000
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(x)] + [(300, x[0].tolist(), ""), (300, x[0].tolist(), "")]
    bad = [None, [None] * 40, [float("nan")] * 40, [float("inf")] * 40, [1.0, 2.0], []]
    rows += [(900 + i, v, "") for i, v in enumerate(bad)]
    got = whiten(spark.createDataFrame(rows, SCHEMA), 4).toPandas()
    assert len(got) == 302 * 4 and set(got["n"]) == {300}

    centred = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / 300)
    expected = centred @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    table = got[got["vec_id"] < 300].pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.allclose(table * np.sign((table * expected).sum(axis=0)), expected, atol=1e-9)
    first = got.drop_duplicates("component").sort_values("component")
    assert np.allclose(first["explained"], values[::-1][:4] / values.sum()) and (got["identity_error"] < 1e-9).all()
    sums = [int(s) for s in x.sum(axis=0)]
    exact = {i: sum((300 * int(c) - s) ** 2 for c, s in zip(v, sums)) for i, v in enumerate(x)}
    assert all(r.deviation == exact[r.vec_id % 300] for r in got.itertuples())


def test_no_variance_gives_no_rows(spark):
    assert whiten(spark.createDataFrame([], SCHEMA)).count() == 0
    assert whiten(spark.createDataFrame([(1, [3.0, 4.0], ""), (2, [3.0, 4.0], ""), (3, [], "")], SCHEMA)).count() == 0
    flat = whiten(spark.createDataFrame([(i, [float(i), 7.0], "") for i in range(5)], SCHEMA))
    assert {r.component for r in flat.collect()} == {1}


def test_close_eigenvalues_are_told_apart():
    rng = np.random.default_rng(3)
    turn = np.linalg.qr(rng.standard_normal((120, 120)))[0]
    values = np.linspace(60, 50, 120)
    matrix = (turn * values) @ turn.T
    found, vectors = leading_components(lambda q: matrix @ q, 120, 10)
    assert np.allclose(found, values[:10], rtol=1e-12)
    assert np.allclose(np.abs((vectors * turn[:, :10]).sum(axis=0)), 1, atol=1e-10)
