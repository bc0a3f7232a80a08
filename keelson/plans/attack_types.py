"""Naming the kind of attack: a model with one weight vector and intercept per class."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.feature import StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions.columns import NORMAL_CLASS
from keelson.operators.layout import spread
from keelson.operators.linear import packed_rows, prepare_design
from keelson.operators.softmax import fit_softmax
from keelson.plans import connections as conn

REG_PARAM = 0.00001
MAX_ITERATIONS = 300
TOLERANCE = 1e-7


def classify_kinds(train: DataFrame, test: DataFrame, features: list[str], kind: str, reg_param: float = REG_PARAM) -> DataFrame:
    """``test`` with ``assigned``, its most probable ``kind`` by multinomial logistic regression on ``train``.

    The loss is the mean negative log likelihood with an L2 penalty on the weights of the scaled
    features, intercepts excluded. Kinds that ``train`` lacks are never assigned; if it has
    none at all, ``assigned`` is null. A null or NaN feature makes it fail.
    """
    classes = StringIndexer(inputCol=kind, outputCol="__label").fit(train)
    if not classes.labels:
        return test.withColumn("assigned", F.lit(None).cast("string"))
    design = prepare_design(classes.transform(train), features, "__label", binary=False)
    packed = packed_rows(design, len(features)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        weights, intercepts = fit_softmax(packed, len(features), len(classes.labels), reg_param, MAX_ITERATIONS, TOLERANCE)
    finally:
        packed.unpersist()
    names = pa.array(classes.labels, pa.string())

    @F.arrow_udf("string")
    def most_probable(rows: pa.Array) -> pa.Array:
        x = rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), len(features))
        if np.isnan(x).any():
            raise ValueError("a feature is null or NaN")
        return names.take(pa.array((x @ weights.T + intercepts).argmax(axis=1)))

    return test.withColumn("assigned", most_probable(F.array(*[F.col(f).cast("double") for f in features])))


def attack_type_classifier(spark: SparkSession, base: str) -> DataFrame:
    """Per class of the test records: how many there are, how many are recognised or taken for normal, and how many records are assigned it."""
    rows = spread(conn.split_table(spark, base, "c41").where("c41 is not null"), "conn_id")
    train, test = (rows.where(F.col("side") == side).select("c41", *conn.FEATURES) for side in ("train", "test"))
    pairs = classify_kinds(train, test, conn.FEATURES, "c41").groupBy("c41", "assigned").count().persist()
    own = pairs.groupBy("c41").agg(
        F.sum("count").alias("n"),
        F.sum(F.when(F.col("assigned") == F.col("c41"), F.col("count")).otherwise(0)).alias("correct"),
        F.sum(F.when(F.col("assigned") == NORMAL_CLASS, F.col("count")).otherwise(0)).alias("as_normal"),
    )
    assigned = pairs.groupBy(F.col("assigned").alias("c41")).agg(F.sum("count").alias("assigned"))
    return own.join(assigned, "c41", "left").na.fill(0, ["assigned"]).select("c41", "n", "correct", "as_normal", "assigned")
