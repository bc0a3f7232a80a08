"""The multinomial trainer against the conditions of its optimum."""

from __future__ import annotations

import numpy as np

from keelson.operators.linear import packed_rows, prepare_design
from keelson.operators.softmax import fit_softmax, lbfgs


def test_slope_is_zero_at_the_fitted_weights(spark):
    rng = np.random.default_rng(4)
    y = rng.integers(0, 4, 600)
    a = rng.normal(size=600) + y
    # Two features that nearly agree, one of a large offset and one that is constant.
    x = np.column_stack([a, a + 0.01 * rng.normal(size=600), 1e6 + 500 * rng.normal(size=600) * (y + 1), np.full(600, 0.1)])
    names = ["a", "b", "c", "d"]
    table = spark.createDataFrame([(*map(float, r), int(k)) for r, k in zip(x, y)], "a double, b double, c double, d double, y int").repartition(3)
    packed = packed_rows(prepare_design(table, names, "y", binary=False), 4)
    weights, intercepts = fit_softmax(packed, 4, 4, reg_param=0.001, max_iterations=200, tolerance=1e-13)
    assert (weights[:, 3] == 0.0).all()

    deviation = x.std(axis=0, ddof=1)
    margins = x @ weights.T + intercepts
    p = np.exp(margins - margins.max(axis=1, keepdims=True))
    rest = p / p.sum(axis=1, keepdims=True) - np.eye(4)[y]
    slope = rest.T @ ((x - x.mean(axis=0))[:, :3] / deviation[:3]) / 600 + 0.001 * weights[:, :3] * deviation[:3]
    assert abs(slope).max() < 1e-5
    assert abs(rest.mean(axis=0)).max() < 1e-5


def test_a_good_guess_of_the_curvature_saves_passes():
    curvature, calls = np.logspace(-6, 0, 30)[None, :], []

    def loss(point):
        calls.append(point)
        return float((curvature * (point - 1.0) ** 2).sum() / 2), curvature * (point - 1.0)

    found = lbfgs(loss, lambda slope: slope / (2 * curvature), np.zeros((1, 30)), 300, 1e-12)
    assert abs(found - 1.0).max() < 1e-3
    assert len(calls) < 30
