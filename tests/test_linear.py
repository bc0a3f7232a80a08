"""Gradient descent against hand-checked steps, snapshots and L-BFGS against Newton's method."""

from __future__ import annotations

import numpy as np
import pytest

from keelson.operators.linear import GradientDescent, fit_gradient_descent, fit_lbfgs, score

# Four rows (label; x1, x2) with known gradient-descent weights at regParam 0.1.
ROWS = [(1.0, 1.0, 2.0), (1.0, 2.0, 0.0), (0.0, -1.0, 1.0), (0.0, 0.0, -2.0)]
GOLDEN = [
    ("logistic", "l2", 1, [0.5, 0.375]),
    ("logistic", "l2", 3, [0.789779002, 0.498348073]),
    ("logistic", "l1", 3, [0.679027934, 0.386604567]),
    ("hinge", "l2", 1, [1.0, 0.75]),
    ("hinge", "l2", 3, [1.186544833, 0.345819528]),
    ("hinge", "l1", 3, [1.092668558, 0.489115167]),
]


@pytest.fixture(scope="module")
def tiny(spark):
    return spark.createDataFrame(ROWS, "y double, x1 double, x2 double").repartition(3)


def numpy_descent(x, y, spec: GradientDescent):
    """Brute-force reference: the same recurrence on the whole matrix in one process."""
    w = np.zeros(x.shape[1])
    for t in range(1, spec.num_iterations + 1):
        m = x @ w
        if spec.loss == "logistic":
            r = 1 / (1 + np.exp(-m)) - y
        else:
            z = 2 * y - 1
            r = np.where(z * m < 1, -z, 0.0)
        g = (r[:, None] * x).mean(axis=0)
        eta = spec.step_size / np.sqrt(t)
        if spec.penalty == "l2":
            new = w * (1 - eta * spec.reg_param) - eta * g
        else:
            v = w - eta * g
            new = np.sign(v) * np.maximum(0, np.abs(v) - eta * spec.reg_param)
        stop = spec.early_stop and t >= 2 and np.linalg.norm(new - w) < spec.tolerance * max(np.linalg.norm(new), 1)
        w = new
        if stop:
            break
    return w


@pytest.mark.parametrize("loss,penalty,iters,expected", GOLDEN)
def test_golden_steps(tiny, loss, penalty, iters, expected):
    spec = GradientDescent(loss=loss, penalty=penalty, reg_param=0.1, num_iterations=iters)
    [res] = fit_gradient_descent(tiny, ["x1", "x2"], "y", [spec])
    assert np.allclose(res.weights, expected, atol=1e-8)


def test_all_candidates_in_one_pass_equal_separate_fits(tiny):
    specs = [GradientDescent(loss=l, penalty=p, reg_param=0.1, num_iterations=i) for l, p, i, _ in GOLDEN]
    together = fit_gradient_descent(tiny, ["x1", "x2"], "y", specs)
    for spec, res in zip(specs, together):
        [alone] = fit_gradient_descent(tiny, ["x1", "x2"], "y", [spec])
        assert np.allclose(res.weights, alone.weights, rtol=1e-12, atol=1e-14)


def test_matches_brute_force_with_early_stop(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(400, 3))
    y = (x @ np.array([1.0, -2.0, 0.5]) + rng.normal(size=400) > 0).astype(float)
    df = spark.createDataFrame([(float(a), *map(float, b)) for a, b in zip(y, x)], "y double, a double, b double, c double")
    for spec in [
        GradientDescent(num_iterations=300, reg_param=0.01),
        GradientDescent(loss="hinge", penalty="l1", num_iterations=50, reg_param=0.001),
        GradientDescent(num_iterations=40, step_size=0.5, early_stop=False),
    ]:
        [res] = fit_gradient_descent(df, ["a", "b", "c"], "y", [spec])
        assert np.allclose(res.weights, numpy_descent(x, y, spec), rtol=1e-9, atol=1e-12)


def test_lbfgs_reaches_newton_optimum(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(500, 3))
    y = (rng.random(500) < 1 / (1 + np.exp(-(x @ np.array([0.8, -0.5, 0.3]))))).astype(float)
    df = spark.createDataFrame([(float(a), *map(float, b)) for a, b in zip(y, x)], "y double, a double, b double, c double")
    w, b = fit_lbfgs(df, ["a", "b", "c"], "y")
    assert b == 0.0
    newton = np.zeros(3)
    for _ in range(50):
        p = 1 / (1 + np.exp(-(x @ newton)))
        grad = x.T @ (p - y)
        hess = (x * (p * (1 - p))[:, None]).T @ x
        newton -= np.linalg.solve(hess, grad)
    assert np.allclose(w, newton, rtol=1e-4)


def test_score_zero_margin_predicts_zero(spark):
    df = spark.createDataFrame([(0.0, 0.0), (1.0, -1.0), (2.0, 1.0)], "a double, b double")
    out = score(df, ["a", "b"], [1.0, 1.0]).orderBy("a").collect()
    assert [r.prediction for r in out] == [0.0, 0.0, 1.0]


def test_resumed_runs_equal_fresh_fits(tiny):
    state = {}
    short = GradientDescent(reg_param=0.1, num_iterations=2, early_stop=False)
    longer = GradientDescent(reg_param=0.1, num_iterations=5, early_stop=False)
    [a] = fit_gradient_descent(tiny, ["x1", "x2"], "y", [short], state=state)
    [b] = fit_gradient_descent(tiny, ["x1", "x2"], "y", [longer], state=state)
    [c] = fit_gradient_descent(tiny, ["x1", "x2"], "y", [GradientDescent(reg_param=0.1, num_iterations=3, early_stop=False)], state=state)
    [fresh_b] = fit_gradient_descent(tiny, ["x1", "x2"], "y", [longer])
    [fresh_c] = fit_gradient_descent(tiny, ["x1", "x2"], "y", [GradientDescent(reg_param=0.1, num_iterations=3, early_stop=False)])
    assert np.allclose(b.weights, fresh_b.weights, rtol=1e-13)
    assert np.allclose(c.weights, fresh_c.weights, rtol=1e-13)
    assert state[short.run_key()].t == 5
    assert np.allclose(a.weights, fit_gradient_descent(tiny, ["x1", "x2"], "y", [short])[0].weights, rtol=1e-13)


@pytest.mark.parametrize("row, message", [((1.0, None), "feature x"), ((1.0, float("nan")), "feature x"), ((2.0, 1.0), "label y"), ((None, 1.0), "label y")])
def test_unfit_training_rows_are_refused(spark, row, message):
    rows = spark.createDataFrame([(0.0, 1.0), row], "y double, x double")
    with pytest.raises(Exception, match=message):
        fit_gradient_descent(rows, ["x"], "y", [GradientDescent(num_iterations=1)])
