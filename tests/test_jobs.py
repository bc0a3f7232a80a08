"""Jobs without reference SQL, checked against brute force, known laws and round trips."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from keelson.operators.features import approx_quantiles
from keelson.plans import connection_models, connection_scoring, connection_tables, diagnosis
from keelson.plans import connections as conn
from keelson.session import fresh_path
from keelson.sources.parquet import write_new
from keelson.sources.tables import read_table


def newton_logistic(x, y, intercept=False):
    """Brute-force optimum of the mean logistic loss by Newton's method."""
    if intercept:
        x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-(x @ w)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x, x.T @ (p - y))
        w -= step
        if np.abs(step).max() < 1e-12:
            break
    return w


@pytest.mark.parametrize("target", [diagnosis.NEPHRITIS, diagnosis.INFLAMMATION])
def test_diagnosis_weights_reach_the_optimum(spark, medium, target):
    train = diagnosis.split_rows(spark, medium, target).where(F.col("side") == "train").collect()
    x = np.array([[r[f] for f in diagnosis.FEATURES] for r in train])
    y = np.array([r.label for r in train])
    expected = newton_logistic(x, y)
    w, n = diagnosis.fitted_weights(spark, medium, target)
    assert n == len(train)
    assert np.allclose(w, expected, rtol=1e-3, atol=1e-5)


def test_diagnosis_report_is_consistent(spark, medium):
    report = dict(diagnosis.train_test_evaluate(spark, medium).collect())
    cells = [report[f"n_{a}{p}"] for a in (0, 1) for p in (0, 1)]
    n00, n01, n10, n11 = cells
    tpr, tnr = n11 / (n10 + n11), n00 / (n00 + n01)
    assert report["auc"] == pytest.approx((tpr + tnr) / 2, abs=1e-12)
    assert report["precision_at_1"] == pytest.approx(n11 / (n01 + n11), abs=1e-12)
    assert report["precision_at_0"] == pytest.approx((n10 + n11) / sum(cells), abs=1e-12)
    scored = diagnosis.scored_test(spark, medium)
    assert scored.count() == sum(cells)
    preview = diagnosis.preview_predictions(spark, medium).collect()
    smallest = [r.line_id for r in scored.orderBy("line_id").limit(5).collect()]
    assert [r.line_id for r in preview] == smallest


def test_random_split_laws(spark, medium):
    sides = dict(diagnosis.random_split(spark, medium).collect())
    valid = diagnosis.valid_rows(spark, medium).count()
    assert sides["train"] + sides["test"] == valid
    se = (0.8 * 0.2 / valid) ** 0.5
    assert abs(sides["train"] / valid - 0.8) <= 4 * se


def test_quantiles_are_within_rank_error(spark):
    rng = np.random.default_rng(1)
    values = rng.exponential(size=5000)
    df = spark.createDataFrame([(float(v),) for v in values] + [(None,), (float("nan"),)], "a double")
    out = approx_quantiles(df, ["a"], [0.1, 0.5, 0.9]).collect()
    ordered = np.sort(values)
    for r in out:
        rank = np.searchsorted(ordered, r.value, side="right")
        assert abs(rank - r.q * len(values)) <= 0.001 * len(values) + 1


def test_parquet_sink_refuses_an_existing_folder(spark, small):
    path = fresh_path(spark, "sink-test")
    first = connection_tables.parquet_sink(spark, small, path)
    n = first.count()
    with pytest.raises(Exception):
        connection_tables.parquet_sink(spark, small, path)
    assert spark.read.parquet(path).count() == n
    one = conn.connections(spark, small).model_table(spark).limit(1)
    write_new(one, path, overwrite=True)
    assert spark.read.parquet(path).count() == 1


def test_sweep_snapshots_equal_separate_fits(spark, small):
    snaps = connection_models.sweep_snapshots(spark, small).where(F.col("grid_id") == 20).orderBy("position").collect()
    from keelson.operators.linear import GradientDescent, fit_gradient_descent

    spec = GradientDescent(reg_param=snaps[0].reg_param, num_iterations=snaps[0].num_iterations)
    train = conn.split_table(spark, small).where(F.col("side") == "train")
    [alone] = fit_gradient_descent(train, conn.FEATURES, "label", [spec])
    assert np.allclose([r.weight for r in snaps], alone.weights, rtol=1e-9)


def test_spot_check_draws(spark, small):
    draws = connection_scoring.spot_check(spark, small).collect()
    assert [r.draw for r in sorted(draws, key=lambda r: r.draw)] == list(range(11))
    assert all(r.correct == (r.prediction == r.label) for r in draws)


def _label_totals(df):
    totals = {}
    for r in df.collect():
        totals[r.label] = totals.get(r.label, 0) + r.n
    return totals


def test_document_classifier_beats_the_majority_rate(spark, medium):
    from keelson.plans import documents
    from keelson.operators.splits import hash_split

    counts = documents.document_quality_classifier(spark, medium)
    rows = hash_split(documents.labeled_documents(spark, medium), "doc_id").where(F.col("side") == "test")
    expected = {r.label: r["count"] for r in rows.groupBy("label").count().collect()}
    assert _label_totals(counts) == expected
    correct = sum(r.n for r in counts.collect() if r.label == r.prediction)
    assert correct / sum(expected.values()) > max(expected.values()) / sum(expected.values())


def test_sparse_and_attack_counts_keep_label_totals(spark, medium):
    from keelson.plans import sparse
    from keelson.operators.splits import hash_split

    ok = sparse.libsvm_scan(spark, medium).where(F.col("status") == "ok")
    test = hash_split(ok, "line_id").where(F.col("side") == "test")
    expected = {(1.0 if r.label > 0 else 0.0): r["count"] for r in test.groupBy("label").count().collect()}
    assert _label_totals(sparse.libsvm_train_evaluate(spark, medium)) == expected
    split = conn.split_table(spark, medium).where(F.col("side") == "test")
    expected = {r.label: r["count"] for r in split.groupBy("label").count().collect()}
    assert _label_totals(connection_models.attack_detection_counts(spark, medium)) == expected


def test_large_grid_machinery_on_a_small_grid(spark, small, monkeypatch):
    from keelson.operators.linear import GradientDescent, candidate_cell_counts, fit_gradient_descent

    monkeypatch.setattr(connection_models, "LARGE_GRID_REGS", [0.00001, 0.5])
    monkeypatch.setattr(connection_models, "LARGE_GRID_ITERATIONS", [3, 7])
    out = connection_models.large_grid_sweep(spark, small).orderBy("grid_position").collect()
    assert [(r.reg_param, r.num_iterations) for r in out] == [(0.00001, 3), (0.00001, 7), (0.5, 3), (0.5, 7)]
    assert sorted(r["rank"] for r in out) == [1, 2, 3, 4]
    train = conn.split_table(spark, small).where(F.col("side") == "train")
    test_design = conn.design(spark, small, "test")
    for r in out:
        [alone] = fit_gradient_descent(train, conn.FEATURES, "label", [GradientDescent(reg_param=r.reg_param, num_iterations=r.num_iterations)])
        tn, fp, fn, tp = candidate_cell_counts(test_design, alone.weights[None, :])[0]
        assert r.w_recall == pytest.approx((tn + tp) / (tn + fp + fn + tp), abs=1e-12)


def test_detection_by_class_agrees_with_the_confusion_counts(spark, small):
    found = connection_models.detection_by_attack_class(spark, small)
    per_label = {(r.label, p): n for r in found.groupBy("label").agg(F.sum("n").alias("n"), F.sum("flagged").alias("f")).collect() for p, n in ((1.0, r.f), (0.0, r.n - r.f)) if n}
    assert per_label == {(r.label, r.prediction): r.n for r in connection_models.confusion_matrix(spark, small).collect()}


def test_drift_report_against_brute_force(spark, small):
    found = {r.feature: r for r in connection_scoring.drift_report(spark, small).collect()}
    seen = conn.connections(spark, small).model_table(spark).toPandas()
    new = read_table(spark, small, "conn_unlabeled").dropDuplicates(["score_id"]).toPandas()
    unseen = {r.column: r.n for r in connection_scoring.unseen_category_report(spark, small).groupBy("column").agg(F.sum("n").alias("n")).collect()}
    assert len(found) == 40
    assert {r.new_n + r.new_missing for r in found.values()} == {len(new)}
    for c in ("c1", "c2", "c3"):
        assert found[c].new_unseen == unseen.get(c, 0)
    for c in ("c4", "c24", "c33"):
        value, r = new[c].astype(float).dropna(), found[c]
        assert (r.seen_n, r.new_n, r.new_unseen) == (len(seen), len(value), int(((value < seen[c].min()) | (value > seen[c].max())).sum()))
        assert np.allclose([r.seen_mean, r.new_mean, r.seen_stddev, r.new_stddev], [seen[c].mean(), value.mean(), seen[c].std(), value.std()])
