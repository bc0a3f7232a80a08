"""Thresholds within an alarm budget, pipelines on raw categories, sparse training and the store of models, against NumPy."""

from __future__ import annotations

import numpy as np
import pytest

from keelson.operators import metrics
from keelson.operators.linear import GradientDescent, fit_gradient_descent, prepare_sparse_design
from keelson.plans import connections, model_refresh, sparse
from keelson.session import fresh_path
from keelson.sources.parquet import read_labeled, write_new
from tests.test_linear import numpy_descent


def brute_detector(scores, y, share):
    """(area, threshold, caught, false alarms) by trying every score."""
    budget, best = share * (y == 0).sum(), (None, 0, 0)
    for t in sorted(set(scores), reverse=True):
        flagged = scores >= t
        if (flagged & (y == 0)).sum() > budget:
            break
        best = (t, (flagged & (y == 1)).sum(), (flagged & (y == 0)).sum())
    a, b = scores[y == 1][:, None], scores[y == 0]
    return ((a > b) + 0.5 * (a == b)).mean(), *best


def test_sparse_rows_train_as_dense_ones(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(200, 12)) * (rng.random((200, 12)) < 0.2)
    y = (x[:, 0] - x[:, 3] + 0.1 * rng.normal(size=200) > 0).astype(float)
    rows = [(float(v), np.flatnonzero(r).tolist(), r[r != 0].tolist()) for r, v in zip(x, y)]
    design = prepare_sparse_design(spark.createDataFrame(rows, "y double, i array<int>, v array<double>").repartition(3), "i", "v", "y")
    specs = [GradientDescent(penalty="l1", reg_param=0.02), GradientDescent(loss="hinge", reg_param=0.1, num_iterations=20)]
    for r in fit_gradient_descent(design, [str(i) for i in range(12)], "y", specs, cached=True):
        assert np.allclose(r.weights, numpy_descent(x, y, r.spec), atol=1e-9)


def test_selected_features_equal_a_dense_fit(spark):
    rng = np.random.default_rng(6)
    x = np.round(rng.normal(size=(300, 8)) + 1, 2) * (rng.random((300, 8)) < 0.4)
    x[:, 7] = 0.0
    y = (x[:, 1] > 0.5).astype(float)
    side = np.where(np.arange(300) < 200, "train", "test")
    rows = [(str(s), float(v), np.flatnonzero(r).tolist(), r[r != 0].tolist()) for s, v, r in zip(side, y, x)]
    table = spark.createDataFrame(rows, "side string, label double, indices array<int>, values array<double>")
    spec = GradientDescent(penalty="l1", reg_param=0.05)
    features, measured = sparse.select_features(table, 8, spec, fresh_path(spark, "selection-test"))
    sd = x[:200].std(axis=0, ddof=1)
    scaled = np.column_stack([x / np.where(sd > 0, sd, np.inf), np.ones(300)])
    w = numpy_descent(scaled[:200], y[:200], spec)
    found = {r["position"]: (r["weight"], r["lines"]) for r in features.collect()}
    assert set(found) == set(np.flatnonzero(w))
    for j, (weight, lines) in found.items():
        assert abs(weight - w[j]) < 1e-9 and lines == (scaled[:200, j] != 0).sum()
    assert abs(measured.first()["w_recall"] - ((scaled[200:] @ w > 0) == y[200:]).mean()) < 1e-9


def test_refresh_equals_separate_fits(spark, small):
    found = {r["model"]: r for r in model_refresh.refresh_saved_model(spark, small).collect()}
    captured = connections.distinct_records(spark, small).select("conn_id", "captured_at")
    rows = connections.split_table(spark, small).join(captured, "conn_id").toPandas()
    x, y = rows[connections.FEATURES].to_numpy(float), rows["label"].to_numpy()
    weeks_old = (rows["captured_at"].max() - rows["captured_at"]).dt.total_seconds().to_numpy() / (7 * 86400)
    for name, age in (("current", 2), ("new", 1)):
        train, test = weeks_old >= age, weeks_old < 1
        sd = x[train].std(axis=0, ddof=1)
        scaled = np.column_stack([x / np.where(sd > 0, sd, np.inf), np.ones(len(x))])
        flagged = scaled[test] @ numpy_descent(scaled[train], y[train], GradientDescent()) > 0
        r = found[name]
        assert (r["training_rows"], r["test_rows"]) == (train.sum(), test.sum())
        assert (r["caught"], r["false_alarms"]) == ((flagged & (y[test] == 1)).sum(), (flagged & (y[test] == 0)).sum())
    assert found["new"]["in_use"] == (found["new"]["w_precision"] >= found["current"]["w_precision"])
    assert found["current"]["in_use"] != found["new"]["in_use"]


def test_written_table_is_read_as_labeled_examples(spark):
    path = write_new(spark.createDataFrame([(1, 0, 5, 2.5), (2, 1, None, 1.0)], "id int, label int, b int, a double"), fresh_path(spark, "labeled-test"))
    found = read_labeled(spark, path, ["id"], ["a", "b"]).orderBy("id").collect()
    assert [tuple(r) for r in found] == [(1, 0.0, [2.5, 5.0]), (2, 1.0, [1.0, None])]


def test_binary_report_counts_all_cells(spark):
    rows = [(0.9, 1.0), (0.9, 0.0), (0.5, 1.0), (0.1, 0.0)]
    found = metrics.binary_report(spark.createDataFrame(rows, "margin double, label double"), "margin").orderBy("threshold").collect()
    assert [(r["threshold"], r["tp"], r["fp"], r["fn"], r["tn"]) for r in found] == [(0.1, 2, 2, 0, 0), (0.5, 2, 1, 0, 1), (0.9, 1, 1, 1, 1)]
    assert [round(r["f1"], 6) for r in found] == [0.666667, 0.8, 0.5]
