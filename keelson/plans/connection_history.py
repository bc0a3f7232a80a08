"""How connection models depend on the records they are trained on: fewer records, or only earlier weeks.

All models of a job are trained in the same passes over the rows, each on its own part of them.
"""

from __future__ import annotations

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.operators.features import moments_by_part, pooled_stddevs
from keelson.operators.layout import spread
from keelson.operators.linear import GradientDescent, candidate_cell_counts, fit_gradient_descent, packed_rows, prepare_design
from keelson.operators.selection import binary_cell_metrics
from keelson.plans import connections as conn

SHARES = (0.1, 0.25, 0.5, 1.0)
TRAINING = 0.8
CELLS = "training_rows long, tn long, fp long, fn long, tp long"


def _evaluated(rows: DataFrame, trained_on: list[tuple[int, ...]], tested_on: list[tuple[int, ...]]) -> list[tuple[int, ...]]:
    """(training rows, tn, fp, fn, tp) of one model for each pair of training and test parts of ``rows``.

    Features are divided by their standard deviation over a model's own training rows; a constant is added.
    """
    moments = moments_by_part(rows, conn.FEATURES, "part")
    specs = [GradientDescent(parts=parts, scale=(*pooled_stddevs(moments, parts, len(conn.FEATURES)), 1.0)) for parts in trained_on]
    names = conn.FEATURES + ["constant"]
    design = prepare_design(spread(rows, "conn_id").withColumn("constant", F.lit(1.0)), names, "label", F.col("part"))
    packed = packed_rows(design, len(names)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fitted = fit_gradient_descent(design, names, "label", specs, cached=True, packed=packed)
        weights = np.vstack([r.weights * r.spec.factors(len(names)) for r in fitted])
        cells = candidate_cell_counts(packed, weights, tested_on)
    finally:
        packed.unpersist()
    counts = [sum(moments[p][0] for p in parts if p in moments) for parts in trained_on]
    return [(int(n), *map(int, c)) for n, c in zip(counts, cells, strict=True)]


def learning_curve(spark: SparkSession, base: str, shares: tuple[float, ...] = SHARES) -> DataFrame:
    """Test metrics of models trained on growing shares of the training rows; the smaller sets lie within the larger ones.

    Shares without training rows are left out.
    """
    u = F.col("u")
    part = F.lit(len(shares))
    for i in reversed(range(len(shares))):
        part = F.when(u < shares[i] * TRAINING, i).otherwise(part)
    rows = conn.split_table(spark, base).withColumn("part", part)
    sets = [tuple(range(i + 1)) for i in range(len(shares))]
    found = _evaluated(rows, sets, [(len(shares),)] * len(shares))
    table = spark.createDataFrame([(s, *cells) for s, cells in zip(shares, found, strict=True) if cells[0]], f"share double, {CELLS}")
    tested = F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")
    return binary_cell_metrics(table).select("share", "training_rows", tested.alias("test_rows"), "w_recall", "w_precision")


def weekly_backtest(spark: SparkSession, base: str) -> DataFrame:
    """For every week but the first: how a model trained on all earlier weeks does on its records.

    Weeks start on Monday, 00:00 UTC, and records count in the week in which they were captured.
    """
    # 1970-01-01 was a Thursday, the fourth day of week 0.
    week = F.floor((F.floor(F.unix_seconds("captured_at") / 86400) + 3) / 7).cast("int")
    rows = conn.connections(spark, base).model_table(spark, "captured_at").withColumn("part", week)
    weeks = sorted(r["part"] for r in rows.select("part").distinct().collect())
    if len(weeks) < 2:
        found = []
    else:
        found = _evaluated(rows, [tuple(weeks[:i]) for i in range(1, len(weeks))], [(w,) for w in weeks[1:]])
    table = binary_cell_metrics(spark.createDataFrame([(w, *cells) for w, cells in zip(weeks[1:], found, strict=True)], f"week int, {CELLS}"))
    return table.select(
        F.date_from_unix_date(F.col("week") * 7 - 3).alias("week_start"),
        "training_rows",
        (F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")).alias("test_rows"),
        (F.col("fn") + F.col("tp")).alias("attacks"),
        F.col("tp").alias("caught"),
        F.col("fp").alias("false_alarms"),
        "w_recall",
        "w_precision",
    )
