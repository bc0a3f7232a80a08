"""Models on parts of the connection records against separate fits in NumPy, and the classifier of attack types."""

from __future__ import annotations

from collections import Counter
from datetime import date, timedelta

import numpy as np

from keelson.operators.linear import GradientDescent
from keelson.plans import attack_types, connection_history, connections
from tests.test_linear import numpy_descent


def model_rows(spark, folder):
    captured = connections.distinct_records(spark, folder).select("conn_id", "captured_at")
    rows = connections.split_table(spark, folder).join(captured, "conn_id").toPandas()
    return rows, rows[connections.FEATURES].to_numpy(float), rows["label"].to_numpy()


def expected(x, y, train, test):
    """(training rows, test rows, caught, false alarms, accuracy) of a model fitted in one process."""
    sd = x[train].std(axis=0, ddof=1)
    scaled = np.column_stack([x / np.where(sd > 0, sd, np.inf), np.ones(len(x))])
    predicted = scaled[test] @ numpy_descent(scaled[train], y[train], GradientDescent()) > 0
    return train.sum(), test.sum(), (predicted & (y[test] == 1)).sum(), (predicted & (y[test] == 0)).sum(), (predicted == y[test]).mean()


def test_learning_curve_equals_separate_fits(spark, small):
    rows, x, y = model_rows(spark, small)
    u = rows["u"].to_numpy()
    found = connection_history.learning_curve(spark, small).orderBy("share").collect()
    assert [r["share"] for r in found] == [0.1, 0.25, 0.5, 1.0]
    for r in found:
        n, tested, _, _, accuracy = expected(x, y, u < r["share"] * 0.8, u >= 0.8)
        assert (r["training_rows"], r["test_rows"]) == (n, tested)
        assert abs(r["w_recall"] - accuracy) < 1e-9


def test_weekly_backtest_equals_separate_fits(spark, small):
    rows, x, y = model_rows(spark, small)
    weeks = np.array([t.date() - timedelta(days=t.weekday()) for t in rows["captured_at"]])
    found = connection_history.weekly_backtest(spark, small).orderBy("week_start").collect()
    assert [r["week_start"] for r in found] == sorted(set(weeks))[1:]
    assert all(isinstance(r["week_start"], date) for r in found)
    for r in found:
        want = expected(x, y, weeks < r["week_start"], weeks == r["week_start"])
        assert (r["training_rows"], r["test_rows"], r["caught"], r["false_alarms"]) == want[:4]
        assert abs(r["w_recall"] - want[4]) < 1e-9


def test_kinds_are_assigned_as_at_the_optimum(spark):
    rng = np.random.default_rng(8)
    kind = rng.integers(0, 3, 900)
    x = rng.normal(size=(900, 2)) * [1, 30] + np.array([[0, 0], [2, 10], [-1, 60]])[kind]
    table = spark.createDataFrame([(*map(float, a), "abc"[k], i) for i, (a, k) in enumerate(zip(x, kind))], "p double, q double, kind string, i int")
    found = attack_types.classify_kinds(table.where("i < 700"), table.where("i >= 700"), ["p", "q"], "kind", reg_param=0.01).orderBy("i").collect()
    scaled = np.column_stack([x / x[:700].std(axis=0, ddof=1), np.ones(900)])
    w, onehot = np.zeros((3, 3)), np.eye(3)[kind[:700]]
    for _ in range(20000):
        p = np.exp(scaled[:700] @ w)
        g = scaled[:700].T @ (p / p.sum(axis=1, keepdims=True) - onehot) / 700
        w -= 0.3 * (g + 0.01 * w * [[1], [1], [0]])
    want = ["abc"[k] for k in (scaled[700:] @ w).argmax(axis=1)]
    assert sum(r["assigned"] != k for r, k in zip(found, want)) <= 1


def test_attack_types_add_up(spark, small):
    found = attack_types.attack_type_classifier(spark, small).collect()
    rows = connections.split_table(spark, small).where("side = 'test'").join(connections.distinct_records(spark, small).select("conn_id", "c41"), "conn_id")
    assert {r["c41"]: r["n"] for r in found} == Counter(r["c41"] for r in rows.select("c41").collect() if r["c41"] is not None)
    assert all(r["correct"] <= min(r["n"], r["assigned"]) for r in found)
