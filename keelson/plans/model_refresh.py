"""Keeping the saved connection model fresh: retrain on newer records, and replace it only by one that does as well."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.operators.features import Scaling, moments_by_part, pooled_stddevs
from keelson.operators.layout import spread
from keelson.operators.linear import GradientDescent, fit_gradient_descent, prepare_design
from keelson.operators.selection import binary_cell_metrics
from keelson.plans import connections as conn
from keelson.session import fresh_path
from keelson.sources.model_store import ModelStore
from keelson.sources.models import LinearModel

CELLS = "model string, tn long, fp long, fn long, tp long"


def train_on_parts(rows: DataFrame, sets: dict[str, tuple[int, ...]], indexes: DataFrame) -> dict[str, tuple[int, LinearModel]]:
    """(training rows, model) for each set of values of ``part`` that has rows, all trained in the same passes."""
    moments, width = moments_by_part(rows, conn.FEATURES, "part"), len(conn.FEATURES)
    counts = {name: sum(moments[p][0] for p in parts if p in moments) for name, parts in sets.items()}
    names = [name for name, n in counts.items() if n]
    specs = [GradientDescent(parts=sets[name], scale=(*pooled_stddevs(moments, sets[name], width), 1.0)) for name in names]
    columns = conn.FEATURES + ["constant"]
    design = prepare_design(rows.withColumn("constant", F.lit(1.0)), columns, "label", F.col("part"))
    out = {}
    for name, fitted in zip(names, fit_gradient_descent(design, columns, "label", specs, cached=True), strict=True):
        spec, weights = fitted.spec, fitted.weights
        scaling = Scaling((0.0,) * width, spec.scale[:width])
        model = LinearModel(conn.FEATURES, weights[:width], float(weights[-1]), reg_param=spec.reg_param, num_iterations=spec.num_iterations, indexes=indexes, scaling=scaling)
        out[name] = (counts[name], model)
    return out


def compare_models(test: DataFrame, models: dict[str, LinearModel]) -> DataFrame:
    """One row per model with its counts and metrics on the same labeled rows."""
    rows = []
    for name, model in models.items():
        y, p = F.col("label") == 1.0, F.col("prediction") == 1.0
        cells = model.transform(test).agg(*[F.count_if(c) for c in (~y & ~p, ~y & p, y & ~p, y & p)]).first()
        rows.append((name, *cells))
    return binary_cell_metrics(test.sparkSession.createDataFrame(rows, CELLS))


def refresh_saved_model(spark: SparkSession, base: str, path: str | None = None, days: int = 7) -> DataFrame:
    """Compare the model in use with one trained on ``days`` more days of records, and keep the better one in use.

    The last ``days`` days are test rows for both. 'current' is trained on records at least twice as
    old and is put in use in the model store at ``path``; 'new' takes its place unless its weighted
    precision is lower. Both stay in the store. A model without training rows is left out.
    """
    prepared = conn.connections(spark, base)
    rows = prepared.model_table(spark, "captured_at").where(F.col("captured_at").isNotNull())
    end = rows.agg(F.max(F.unix_micros("captured_at")).alias("end")).first()["end"]
    age = (F.lit(end).cast("bigint") - F.unix_micros("captured_at")) / F.lit(days * 86_400_000_000)
    rows = spread(rows, "conn_id").withColumn("part", F.when(age >= 2, 0).when(age >= 1, 1).otherwise(2))
    trained = train_on_parts(rows, {"current": (0,), "new": (0, 1)}, prepared.indexes(spark))
    store = ModelStore(spark, path or fresh_path(spark, "model-store"))
    for name, (_, model) in trained.items():
        store.add(name, model)
        if store.in_use() is None:
            store.use(name)
    results = compare_models(rows.where(F.col("part") == 2), {name: store.load(name) for name in trained}).collect()
    precision = {r["model"]: r["w_precision"] for r in results}
    if store.in_use() == "current" and not (precision["new"] or 0.0) < (precision["current"] or 0.0):
        store.use("new")
    used = store.in_use()
    table = [
        (r["model"], trained[r["model"]][0], r["tn"] + r["fp"] + r["fn"] + r["tp"], r["tp"], r["fp"], r["w_recall"], r["w_precision"], r["model"] == used)
        for r in results
    ]
    schema = "model string, training_rows bigint, test_rows bigint, caught bigint, false_alarms bigint, w_recall double, w_precision double, in_use boolean"
    return spark.createDataFrame(table, schema)
