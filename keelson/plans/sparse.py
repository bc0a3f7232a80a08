"""Jobs over sparse LIBSVM feature lines: validation, a no-intercept logistic model and the choice of features."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.operators import metrics
from keelson.operators.layout import spread
from keelson.operators.linear import GradientDescent, fit_gradient_descent, lbfgs_model, prepare_sparse_design
from keelson.operators.splits import hash_split
from keelson.session import fresh_path
from keelson.sources.libsvm import NUM_FEATURES, parse_libsvm, write_and_read_libsvm
from keelson.sources.parquet import ensure_absent, write_new
from keelson.sources.tables import read_table


def libsvm_scan(spark: SparkSession, base: str) -> DataFrame:
    """Parsed lines with status; valid ones carry the label and 0-based indices with values."""
    return parse_libsvm(spread(read_table(spark, base, "sparse_lines"), "line_id"))


def libsvm_train_evaluate(spark: SparkSession, base: str) -> DataFrame:
    """L-BFGS logistic model (no intercept, no penalty) on the line_id split; test confusion counts.

    Labels +1 and -1 become 1.0 and 0.0. Each side is written as LIBSVM text
    and read back with Spark's LIBSVM reader, which builds the sparse vectors.
    """
    ok = libsvm_scan(spark, base).where(F.col("status") == "ok")
    rows = hash_split(ok.withColumn("label", F.when(F.col("label") > 0, 1.0).otherwise(0.0)), "line_id")
    folder = fresh_path(spark, "libsvm")
    train = write_and_read_libsvm(spark, rows.where(F.col("side") == "train"), f"{folder}/train")
    test = write_and_read_libsvm(spark, rows.where(F.col("side") == "test"), f"{folder}/test")
    model = lbfgs_model(train, None, "label", vector_col="features")
    return metrics.confusion(model.transform(test))


def select_features(
    rows: DataFrame, num_features: int, spec: GradientDescent, path: str, overwrite: bool = False
) -> tuple[DataFrame, DataFrame]:
    """The features that a penalized model keeps, and its metrics; both are also written under ``path``.

    ``rows`` hold side, label (0.0 or 1.0), indices and values. A feature that a row doesn't list is 0. Each
    is divided by its sample standard deviation over the training rows; a constant comes last.
    """
    spark = rows.sparkSession
    ensure_absent(spark, path, overwrite)
    train, test = (rows.where(F.col("side") == side) for side in ("train", "test"))
    n = train.count()
    entries = train.select(F.explode(F.arrays_zip("indices", "values")).alias("e")).select(F.col("e.indices").alias("position"), F.col("e.values").alias("v"))
    profile = entries.groupBy("position").agg(F.count("v").alias("m"), F.avg("v").alias("mean"), F.var_pop("v").alias("var"), F.count_if(F.col("v") != 0.0).alias("lines"))
    scales, lines = np.zeros(num_features + 1), np.zeros(num_features + 1, dtype=np.int64)
    scales[-1], lines[-1] = 1.0, n
    for r in profile.collect():
        # The n - m rows that don't list the feature count as zeros.
        squares = r["m"] * r["var"] + r["mean"] ** 2 * r["m"] * (n - r["m"]) / n
        scales[r["position"]], lines[r["position"]] = np.sqrt(squares / max(n - 1, 1)), r["lines"]

    def with_constant(side: DataFrame) -> DataFrame:
        return side.withColumns({"indices": F.array_append("indices", F.lit(num_features)), "values": F.array_append("values", F.lit(1.0))})

    design = prepare_sparse_design(with_constant(train), "indices", "values", "label")
    [fitted] = fit_gradient_descent(design, [str(i) for i in range(num_features + 1)], "label", [replace(spec, scale=tuple(scales.tolist()))], cached=True)
    kept = [(int(j), float(fitted.weights[j]), int(lines[j]), float(scales[j])) for j in np.flatnonzero(fitted.weights)]
    write_new(spark.createDataFrame(kept, "position int, weight double, lines bigint, scale double").coalesce(1), f"{path}/features", overwrite)

    weights = F.lit((fitted.weights * fitted.spec.factors(num_features + 1)).tolist())
    products = F.zip_with("indices", "values", lambda i, v: v * F.get(weights, i))
    margin = F.aggregate(products, F.lit(0.0), lambda total, p: total + p)
    scored = with_constant(test).select("label", F.when(margin > 0, 1.0).otherwise(0.0).alias("prediction"))
    write_new(metrics.summary_metrics(metrics.confusion(scored)).coalesce(1), f"{path}/metrics", overwrite)
    return spark.read.parquet(f"{path}/features"), spark.read.parquet(f"{path}/metrics")


def sparse_feature_selection(spark: SparkSession, base: str, path: str | None = None, overwrite: bool = False) -> DataFrame:
    """Which sparse features decide the label: position, weight on the scaled feature, and training lines that have it.

    ``path`` gets the kept features with their scales, the model's metrics on the test lines and the
    lines set aside, each with its reason.
    """
    path = path or fresh_path(spark, "sparse-features")
    ensure_absent(spark, path, overwrite)
    reason = F.when(F.col("status") != "ok", F.col("status")).when(~F.col("label").isin(1.0, -1.0), "bad_label")
    lines = libsvm_scan(spark, base).withColumn("reason", reason).persist()
    try:
        usable = lines.where(F.col("reason").isNull()).withColumn("label", F.when(F.col("label") > 0, 1.0).otherwise(0.0))
        spec = GradientDescent(penalty="l1", reg_param=0.01, num_iterations=100)
        features, _ = select_features(hash_split(usable, "line_id"), NUM_FEATURES, spec, f"{path}/model", overwrite)
        write_new(lines.where(F.col("reason").isNotNull()).select("line_id", "reason"), f"{path}/set_aside", overwrite)
    finally:
        lines.unpersist()
    return features.select("position", "weight", "lines")
