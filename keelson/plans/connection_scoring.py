"""Jobs around the saved connection model: save, load, spot checks and scoring of new rows.

The saved model carries the category indexes fitted at preparation, so raw
rows are encoded exactly as the training rows were; a value the indexes
never saw cannot be encoded and its row is rejected, not guessed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.operators.features import assemble
from keelson.operators.indexing import apply_indexes, stack_columns
from keelson.operators.quality import any_of, dedupe, nan_in
from keelson.operators.splits import spot_check_draws, take_sample as sample_rows
from keelson.plans import connections as conn
from keelson.session import fresh_path
from keelson.sources.models import LinearModel
from keelson.sources.parquet import write_new
from keelson.sources.tables import CATEGORY_FIELDS, NUMERIC_FIELDS, read_table

SCORED_COLUMNS = ["score_id", "captured_at", "status", "margin", "prediction"]


def model_save(spark: SparkSession, base: str, path: str | None = None, overwrite: bool = False) -> DataFrame:
    """Save the best connection model to ``path`` and describe what the folder holds after reading it back."""
    model, _ = conn.best_model(spark, base)
    target = path or fresh_path(spark, "saved-model")
    model.save(spark, target, overwrite)
    return LinearModel.load(spark, target).weights_frame(spark)


def model_load(spark: SparkSession, base: str) -> DataFrame:
    """Reload a saved model and check it scores every test row exactly as before saving."""
    model, _ = conn.best_model(spark, base)
    target = fresh_path(spark, "saved-model")
    model.save(spark, target)
    loaded = LinearModel.load(spark, target)
    test = conn.split_table(spark, base).where(F.col("side") == "test")
    before = model.transform(test).withColumnsRenamed({"margin": "m0", "prediction": "p0"})
    same = (F.col("margin") == F.col("m0")) & (F.col("prediction") == F.col("p0"))
    return loaded.transform(before).select("conn_id", "margin", "prediction", same.alias("same"))


def _saved_model(spark: SparkSession, base: str) -> LinearModel:
    _, path = conn.best_model(spark, base)
    return LinearModel.load(spark, path)


def predict_unlabeled(spark: SparkSession, base: str) -> DataFrame:
    """Every model-table row, label dropped, scored by the saved model: conn_id, margin, prediction."""
    model = _saved_model(spark, base)
    rows = conn.connections(spark, base).model_table(spark).drop("label")
    return model.transform(rows).select("conn_id", "margin", "prediction")


def spot_check(spark: SparkSession, base: str, draws: int = 11) -> DataFrame:
    """Eleven independent one-row draws from the test rows, each scored by the saved model."""
    model = _saved_model(spark, base)
    test = conn.split_table(spark, base).where(F.col("side") == "test")
    scored = model.transform(test)
    picked = spot_check_draws(scored, "conn_id", ["label", "prediction"], draws=draws)
    return picked.select("draw", "conn_id", "label", "prediction", (F.col("prediction") == F.col("label")).alias("correct"))


def take_sample(spark: SparkSession, base: str, n: int = 1) -> DataFrame:
    """The ``n`` test rows with the smallest 'sample:' hash draw, with label and features."""
    test = conn.split_table(spark, base).where(F.col("side") == "test")
    picked = sample_rows(test, "conn_id", n, salt="sample")
    return picked.select("conn_id", "v", "label", assemble(conn.FEATURES).alias("features"))


def encode_unlabeled(rows: DataFrame, indexes: DataFrame) -> DataFrame:
    """Attach saved indexes and a status: 'rejected' when a category is unseen or a field is null or NaN."""
    encoded = apply_indexes(rows, indexes, CATEGORY_FIELDS)
    bad = any_of(
        [F.col(f"{c}_index").isNull() for c in CATEGORY_FIELDS]
        + [F.col(c).isNull() for c in NUMERIC_FIELDS]
        + [nan_in(NUMERIC_FIELDS)]
    )
    return encoded.withColumn("status", F.when(bad, F.lit("rejected")).otherwise(F.lit("scored")))


def score_encoded(model: LinearModel, encoded: DataFrame) -> DataFrame:
    """Margin and prediction for 'scored' rows; null for 'rejected' ones."""
    scored = model.transform(encoded)
    ok = F.col("status") == "scored"
    return scored.withColumn("margin", F.when(ok, F.col("margin"))).withColumn("prediction", F.when(ok, F.col("prediction")))


def score_unlabeled_connections(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Score new raw connections with the saved model and indexes; write them and return what was written."""
    model = _saved_model(spark, base)
    rows = dedupe(read_table(spark, base, "conn_unlabeled"), ["score_id"])
    scored = score_encoded(model, encode_unlabeled(rows, model.indexes)).select(*SCORED_COLUMNS)
    target = path or fresh_path(spark, "scored-connections")
    write_new(scored, target)
    return spark.read.parquet(target)


def unseen_category_report(spark: SparkSession, base: str) -> DataFrame:
    """Category values of new connections that the fitted indexes never saw: (column, value, n)."""
    rows = dedupe(read_table(spark, base, "conn_unlabeled"), ["score_id"])
    counts = stack_columns(rows, CATEGORY_FIELDS).groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    known = conn.connections(spark, base).indexes(spark).select("column", "value")
    return counts.join(known, ["column", "value"], "left_anti")


def drift_report(spark: SparkSession, base: str) -> DataFrame:
    """Each raw feature of new connections beside the records that models are trained on.

    ``new_unseen`` counts new values outside the range of the training records, or
    categories that never occur there; ``new_missing`` counts nulls and NaN. A
    feature with either is flagged. Categories have no mean, deviation or range.
    """

    def profile(value: Column) -> list[Column]:
        return [F.avg(value).alias("mean"), F.stddev(value).alias("stddev"), F.min(value).alias("min"), F.max(value).alias("max")]

    prepared = conn.connections(spark, base)
    seen = prepared.model_table(spark).agg(F.count(F.lit(1)).alias("n"), *[F.struct(*profile(F.col(c))).alias(c) for c in NUMERIC_FIELDS]).first()
    rows = apply_indexes(dedupe(read_table(spark, base, "conn_unlabeled"), ["score_id"]), prepared.indexes(spark), CATEGORY_FIELDS)

    none = F.lit(None).cast("double")
    features, summaries = CATEGORY_FIELDS + NUMERIC_FIELDS, []
    for c in features:
        if c in CATEGORY_FIELDS:
            value, unseen, stats = F.col(c), F.col(f"{c}_index").isNull(), [none.alias(k) for k in ("mean", "stddev", "min", "max")]
        else:
            value = F.nanvl(F.col(c).cast("double"), none)
            unseen, stats = F.lit(True) if seen.n == 0 else ~value.between(seen[c]["min"], seen[c]["max"]), profile(value)
        counts = [F.count(value).alias("n"), F.count_if(value.isNull()).alias("missing"), F.count_if(value.isNotNull() & unseen).alias("unseen")]
        summaries.append(F.struct(*counts, *stats).alias(c))

    def line(c: str) -> Column:
        both = [F.lit(c).alias("feature"), F.lit(seen.n).cast("bigint").alias("seen_n")]
        both += [F.col(f"{c}.{k}").alias(f"new_{k}") for k in ("n", "missing", "unseen")]
        both.append((F.col(f"{c}.missing") + F.col(f"{c}.unseen") > 0).alias("flagged"))
        for k in ("mean", "stddev", "min", "max"):
            both += [F.lit(None if c in CATEGORY_FIELDS else seen[c][k]).cast("double").alias(f"seen_{k}"), F.col(f"{c}.{k}").alias(f"new_{k}")]
        return F.struct(*both)

    return rows.agg(*summaries).select(F.inline(F.array(*[line(c) for c in features])))
