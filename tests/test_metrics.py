"""Class and threshold metrics on small hand-built tables, and the binned versions against exact ones."""

from __future__ import annotations

import numpy as np
import pytest

from keelson.operators import metrics
from keelson.operators.selection import binary_cell_metrics

# (tn, fp, fn, tp) -> weighted precision, weighted recall and ROC area of hard predictions.
GOLDEN = [
    ((4, 1, 2, 3), 0.708333, 0.7, 0.7),
    ((1, 0, 1, 0), 0.25, 0.5, 0.5),
    ((1, 1, 0, 0), 1.0, 0.5, 0.0),
    ((0, 0, 1, 1), 1.0, 0.5, 1.0),
]


def pairs(spark, cells):
    tn, fp, fn, tp = cells
    rows = [(0.0, 0.0)] * tn + [(0.0, 1.0)] * fp + [(1.0, 0.0)] * fn + [(1.0, 1.0)] * tp
    return spark.createDataFrame(rows, "label double, prediction double")


@pytest.mark.parametrize("cells,w_precision,w_recall,auc", GOLDEN)
def test_hard_prediction_goldens(spark, cells, w_precision, w_recall, auc):
    scored = pairs(spark, cells)
    summary = metrics.summary_metrics(metrics.confusion(scored)).collect()[0]
    assert summary.w_precision == pytest.approx(w_precision, abs=1e-6)
    assert summary.w_recall == pytest.approx(w_recall, abs=1e-6)
    assert summary.accuracy == pytest.approx(w_recall, abs=1e-12)
    got = metrics.area_under_roc(scored, "prediction").collect()[0].auc
    assert got == pytest.approx(auc, abs=1e-12)
    cell_df = spark.createDataFrame([cells], "tn long, fp long, fn long, tp long")
    row = binary_cell_metrics(cell_df).collect()[0]
    assert row.w_precision == pytest.approx(w_precision, abs=1e-6)
    assert row.hard_auc == pytest.approx(auc, abs=1e-12)


def test_precision_by_threshold_hand_case(spark):
    out = {r.threshold: r.precision for r in metrics.precision_by_threshold(pairs(spark, (4, 1, 2, 3))).collect()}
    assert out == {1.0: pytest.approx(0.75), 0.0: pytest.approx(0.5)}


def test_confusion_keeps_a_predicted_class_that_is_never_a_label(spark):
    scored = spark.createDataFrame([(0.0, 1.0), (0.0, 0.0)], "label double, prediction double")
    conf = metrics.confusion(scored)
    assert sum(r.n for r in conf.collect()) == 2
    wide = {r.label: (r.pred_0, r.pred_1) for r in metrics.confusion_wide(conf).collect()}
    assert wide == {0.0: (1, 1), 1.0: (0, 0)}
    per_class = {r["class"]: r for r in metrics.per_class_metrics(conf).collect()}
    assert per_class[1.0].n_label == 0 and per_class[1.0].precision == 0.0


def brute_auc(scores, labels):
    pos = scores[labels == 1]
    neg = scores[labels == 0]
    if len(pos) == 0:
        return 0.0
    if len(neg) == 0:
        return 1.0
    wins = (pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()
    return wins / (len(pos) * len(neg))


@pytest.fixture(scope="module")
def scored(spark):
    rng = np.random.default_rng(5)
    n = 3000
    labels = (rng.random(n) < 0.3).astype(float)
    scores = np.round(rng.normal(size=n) + labels, 2)  # rounded so that ties occur
    df = spark.createDataFrame([(float(s), float(y)) for s, y in zip(scores, labels)], "margin double, label double")
    return df.repartition(4), scores, labels


def test_exact_auc_equals_pair_count(scored, monkeypatch):
    df, scores, labels = scored
    monkeypatch.setattr(metrics, "SCORES_PER_RANGE", 50)  # many ranges, so the offsets are exercised
    row = metrics.area_under_roc(df, "margin").collect()[0]
    assert row.auc == pytest.approx(brute_auc(scores, labels), abs=1e-12)
    assert (row.positives, row.negatives) == (int(labels.sum()), int((1 - labels).sum()))


def test_threshold_table_equals_brute_force(scored, monkeypatch):
    df, scores, labels = scored
    monkeypatch.setattr(metrics, "SCORES_PER_RANGE", 37)
    table = {r.score: (r.tp, r.fp) for r in metrics.threshold_table(df, "margin").collect()}
    assert len(table) == len(np.unique(scores))
    for t, (tp, fp) in table.items():
        at = scores >= t
        assert (tp, fp) == (int((at & (labels == 1)).sum()), int((at & (labels == 0)).sum()))


def test_roc_and_pr_end_points_and_area(scored):
    df, scores, labels = scored
    roc = metrics.roc_curve(df, "margin").collect()
    assert (roc[0].fpr, roc[0].tpr) == (0.0, 0.0)
    assert max((r.fpr, r.tpr) for r in roc) == (1.0, 1.0)
    pr = sorted(metrics.pr_curve(df, "margin").collect(), key=lambda r: -r.threshold)
    assert pr[0].recall == 0.0 and pr[0].precision == pr[1].precision
    aupr = metrics.area_under_pr(df, "margin").collect()[0].aupr
    points = [(r.recall, r.precision) for r in pr]
    brute = sum((b[0] - a[0]) * (a[1] + b[1]) / 2 for a, b in zip(points, points[1:]))
    assert aupr == pytest.approx(brute, abs=1e-12)


def test_binned_metrics_stay_within_their_bounds(scored):
    df, scores, labels = scored
    approx = metrics.approx_area_under_roc(df, "margin", bins=50).collect()[0].auc
    assert abs(approx - brute_auc(scores, labels)) <= 0.01
    rows = metrics.approx_precision_by_threshold(df, "margin", bins=100).collect()
    assert 1 < len(rows) <= 100
    thresholds = [r.threshold for r in rows]
    assert thresholds == sorted(thresholds) and thresholds[0] == scores.min()
    for r in rows:
        at = scores >= r.threshold
        assert (r.tp, r.fp) == (int((at & (labels == 1)).sum()), int((at & (labels == 0)).sum()))


def test_single_label_areas(spark):
    only_neg = spark.createDataFrame([(0.1, 0.0), (0.2, 0.0)], "margin double, label double")
    only_pos = spark.createDataFrame([(0.1, 1.0), (0.2, 1.0)], "margin double, label double")
    assert metrics.area_under_roc(only_neg).collect()[0].auc == 0.0
    assert metrics.area_under_roc(only_pos).collect()[0].auc == 1.0
    assert metrics.area_under_pr(only_neg).collect()[0].aupr == 0.0
