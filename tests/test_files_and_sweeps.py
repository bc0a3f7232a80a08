"""Lines landed from files, training on them, and sweeps over any labeled tables."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from keelson.operators.linear import GradientDescent, fit_gradient_descent
from keelson.sources.text_files import land_lines
from tests.test_linear import numpy_descent


def test_line_addresses_do_not_depend_on_splits(spark, tmp_path):
    files = {"a/one+two %.csv": ["x,1\r", "", "é", "x,1\r"], "b.csv": [f"line {i}" for i in range(5000)], "c/d/empty.csv": []}
    for name, lines in files.items():
        path = tmp_path / "in" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes("".join(line + "\n" for line in lines).encode())
    want = sorted((name, i, line) for name, lines in files.items() for i, line in enumerate(lines, 1))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in (before, "3000"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            landed = land_lines(spark, str(tmp_path / "in"), str(tmp_path / f"out-{size}"))
            assert sorted(map(tuple, landed.collect())) == want
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert land_lines(spark, str(tmp_path / "in"), str(tmp_path / "some"), pattern="b*").count() == 5000


@pytest.fixture(scope="module")
def flowers(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(600, 3)) * [1.0, 50.0, 0.0] + [5.0, -200.0, 7.0]
    y = ((x[:, 0] - 5) + (x[:, 1] + 200) / 50 + rng.normal(size=600) > 0.3).astype(float)
    table = spark.createDataFrame([(float(b), *map(float, a), i % 4) for i, (a, b) in enumerate(zip(x, y))], "big double, width double, height double, same double, part int")
    return table, x, y


def test_candidates_on_parts_equal_separate_fits(flowers):
    table, x, y = flowers
    from keelson.operators.linear import prepare_design

    features = ["width", "height", "same"]
    specs = [GradientDescent(num_iterations=12, parts=(0,), scale=(1.0, 40.0, 0.0)), GradientDescent(num_iterations=30, parts=(1, 2)), GradientDescent(loss="hinge", num_iterations=7)]
    fitted = fit_gradient_descent(prepare_design(table, features, "big", F.col("part")), features, "big", specs, cached=True)
    part = np.arange(600) % 4
    for spec, r in zip(specs, fitted):
        rows = np.isin(part, spec.parts) if spec.parts else part >= 0
        assert np.allclose(r.weights, numpy_descent(x[rows] * spec.factors(3), y[rows], spec), rtol=1e-9, atol=1e-12)


def test_many_candidates_equal_few(flowers, monkeypatch):
    from keelson.operators import linear

    table = flowers[0].union(flowers[0].where("part = 1"))
    specs = [GradientDescent(reg_param=i / 10, num_iterations=n) for i in range(9) for n in (3, 8)]
    together = fit_gradient_descent(table, ["width", "height"], "big", specs)
    monkeypatch.setattr(linear, "MANY_RUNS", 2)
    monkeypatch.setattr(linear, "RUNS_PER_TASK", 4)
    apart = fit_gradient_descent(table, ["width", "height"], "big", specs)
    assert all(np.allclose(a.weights, b.weights, rtol=1e-10) and a.iterations_run == b.iterations_run for a, b in zip(together, apart))
