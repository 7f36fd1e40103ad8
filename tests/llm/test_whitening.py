"""Whitening against numpy on small made-up vectors, odd ones among them."""

from __future__ import annotations

import numpy as np
import pytest

from leasehold.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, row string, whitened int"


def vectors(n: int = 300, size: int = 6) -> list[tuple]:
    """Correlated vectors; the last dimension is the sum of two others, so that the scatter lacks full rank."""
    draw = np.random.default_rng(5)
    x = np.round(draw.normal(size=(n, size)) @ draw.normal(size=(size, size)) * 64) / 1024
    x[:, -1] = x[:, 0] + x[:, 1]
    rows = [(i, v.tolist(), "r", i) for i, v in enumerate(x)]
    return [*rows, rows[3], rows[3]]


ODD = [(900, None, None, 1), (901, [], "r", 1), (902, [0.1, None, 0.1, 0.1, 0.1, 0.1], "r", 1),
       (903, [float("nan")] * 6, "r", 1), (904, [float("inf")] + [0.0] * 5, "r", 1), (905, [0.5] * 5, "r", 1)]


def test_components_match_the_eigenvectors(spark):
    rows = vectors()
    df = spark.createDataFrame(rows + ODD, SCHEMA).repartition(3)
    model, size = whitening.fitted_whitening(df, components=8)
    x = np.floor(np.array([r[1] for r in rows], np.float32).astype(float) * 1024).astype(np.int64) + 100_000
    values, axes = np.linalg.eigh(np.cov(x.T.astype(float), bias=True))
    assert (size, model.n, len(model.values)) == (6, len(rows), 5)
    assert model.values == pytest.approx(values[::-1][:5])
    assert np.abs((model.components * axes[:, ::-1][:, :5]).sum(0)) == pytest.approx(np.ones(5))
    assert sum(model.explained) == pytest.approx(1)
    white = whitening.whitened(df, model)
    assert white.columns == ["vec_id", "embedding", "row", "deviation", "whitened"]
    found = {r["vec_id"]: r for r in white.collect()}
    assert white.count() == len(rows) and set(found) == set(range(300))
    for i in range(300):
        away = [len(rows) * int(a) - int(s) for a, s in zip(x[i], x.sum(0))]
        assert int(found[i]["deviation"]) == sum(a * a for a in away)
        want = np.array(away) / len(rows) @ model.components / np.sqrt(model.values)
        assert found[i]["whitened"] == pytest.approx(want.tolist())
    assert whitening.identity_error(white, 5) < 1e-9


def test_vectors_without_spread(spark):
    same = spark.createDataFrame([(i, [0.25, 0.5], "r", 1) for i in range(4)], SCHEMA)
    model, _ = whitening.fitted_whitening(same)
    assert len(model.values) == 0
    assert [(int(r["deviation"]), r["whitened"]) for r in whitening.whitened(same, model).collect()] == [(0, [])] * 4
    none = spark.createDataFrame(ODD[:4], SCHEMA)
    assert whitening.fitted_whitening(none) == (None, 0) and whitening.whitened(none, None).count() == 0


def test_deviations_beyond_64_bits_stay_exact(spark):
    """Made-up vectors with one entry far off the grid's end."""
    df = spark.createDataFrame([(1, [1e30, 0.0], "r", 1), (2, [0.0, 0.0], "r", 1), (3, [0.0, 1.0], "r", 1)], SCHEMA)
    model, _ = whitening.fitted_whitening(df)
    found = {r["vec_id"]: int(r["deviation"]) for r in whitening.whitened(df, model).collect()}
    assert found[1] == (2 * 2 ** 40) ** 2 + 1024 ** 2


@pytest.mark.parametrize("rank", [1, 4, 7])
def test_factors_and_rotations(rank):
    half = np.random.default_rng(rank).normal(size=(7, rank)) * 10.0 ** -np.arange(rank)
    a = half @ half.T
    f = whitening.pivoted_cholesky(a)
    assert f.shape == (7, rank) and f @ f.T == pytest.approx(a)
    values, axes = whitening.principal(a)
    assert axes.T @ axes == pytest.approx(np.eye(rank), abs=1e-9) and a @ axes == pytest.approx(axes * values, abs=1e-9)
