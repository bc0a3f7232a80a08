"""Evaluation metrics as DataFrames.

Class metrics start from the confusion counts, a table with one row per
(label, prediction) pair, so everything after the first aggregation works on
a handful of rows.

Threshold metrics (ROC, PR, precision by threshold, AUC) need running sums
over the distinct scores in descending order. A single global window would
put every distinct score in one task. Instead the distinct scores are cut
into ranges at approximate quantiles; each range is summed on its own, the
range totals (a few thousand rows at most) give each range its offset, and
a window per range adds the offset to its running sums. Every task then
holds one range, and a hot score is already one row after the first
aggregation.
"""

from __future__ import annotations

import math
from collections import Counter

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.session import checkpoint_root

# Distinct scores per range in the exact threshold table.
SCORES_PER_RANGE = 200_000
INF = float("inf")


# ---------------------------------------------------------------- class metrics


def confusion(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Rows (label, prediction, n): one per pair that occurs."""
    return scored.groupBy(F.col(label).alias("label"), F.col(prediction).alias("prediction")).agg(
        F.count(F.lit(1)).alias("n")
    )


def class_counts(conf: DataFrame) -> DataFrame:
    """Per class occurring as a label or a prediction: n_label, n_pred, n_correct and the total N."""
    as_label = conf.select(
        F.col("label").alias("class"),
        F.col("n").alias("n_label"),
        F.lit(0).cast("bigint").alias("n_pred"),
        F.when(F.col("label") == F.col("prediction"), F.col("n")).otherwise(0).cast("bigint").alias("n_correct"),
    )
    as_pred = conf.select(
        F.col("prediction").alias("class"),
        F.lit(0).cast("bigint").alias("n_label"),
        F.col("n").alias("n_pred"),
        F.lit(0).cast("bigint").alias("n_correct"),
    )
    per_class = as_label.unionByName(as_pred).groupBy("class").agg(
        F.sum("n_label").alias("n_label"), F.sum("n_pred").alias("n_pred"), F.sum("n_correct").alias("n_correct")
    )
    # The window runs over one row per class, never over scored rows.
    return per_class.withColumn("total", F.sum("n_label").over(Window.partitionBy()))


def _ratio(num, den):
    return F.when(den > 0, num / den).otherwise(F.lit(0.0))


def per_class_metrics(conf: DataFrame) -> DataFrame:
    """Precision, recall, F1 and false-positive rate of each class."""
    c = class_counts(conf)
    p = _ratio(F.col("n_correct").cast("double"), F.col("n_pred"))
    r = _ratio(F.col("n_correct").cast("double"), F.col("n_label"))
    out = c.select(
        F.col("class"),
        F.col("n_label"),
        F.col("n_pred"),
        p.alias("precision"),
        r.alias("recall"),
        F.col("n_correct"),
        F.col("total"),
    )
    f1 = _ratio(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    fpr = _ratio((F.col("n_pred") - F.col("n_correct")).cast("double"), F.col("total") - F.col("n_label"))
    return out.select("class", "n_label", "n_pred", "precision", "recall", f1.alias("f1"), fpr.alias("fpr"))


def summary_metrics(conf: DataFrame) -> DataFrame:
    """One row: n, accuracy and the label-frequency-weighted precision, recall, F1 and FPR."""
    m = per_class_metrics(conf).join(class_counts(conf).select("class", "n_correct", "total"), "class")
    weight = F.col("n_label") / F.col("total")
    return m.agg(
        F.first("total").alias("n"),
        (F.sum("n_correct") / F.first("total")).alias("accuracy"),
        F.sum(weight * F.col("precision")).alias("w_precision"),
        F.sum(weight * F.col("recall")).alias("w_recall"),
        F.sum(weight * F.col("f1")).alias("w_f1"),
        F.sum(weight * F.col("fpr")).alias("w_fpr"),
    )


def confusion_wide(conf: DataFrame, classes: tuple[float, ...] = (0.0, 1.0)) -> DataFrame:
    """Matrix form: one row per class seen as a label or prediction, one zero-filled column per predicted class."""
    cells = [
        F.sum(F.when(F.col("prediction") == F.lit(c), F.col("n")).otherwise(0)).cast("bigint").alias(f"pred_{int(c)}")
        for c in classes
    ]
    seen = conf.select(F.col("label").alias("c")).union(conf.select(F.col("prediction").alias("c"))).distinct()
    counts = conf.groupBy("label").agg(*cells)
    return (
        seen.join(counts, seen["c"] == counts["label"], "left")
        .select(F.col("c").alias("label"), *[F.coalesce(F.col(f"pred_{int(c)}"), F.lit(0)).cast("bigint").alias(f"pred_{int(c)}") for c in classes])
    )


# ---------------------------------------------------------- threshold metrics


def plain_score(c: str) -> Column:
    """The score as a double with -0.0 written as 0.0: range search orders -0.0 below 0.0, comparisons do not."""
    s = F.col(c).cast("double")
    return F.when(s == 0.0, F.lit(0.0)).otherwise(s)


def score_counts(scored: DataFrame, score: str, label: str = "label") -> DataFrame:
    """Rows (score, pos, neg): positives and negatives per distinct score."""
    y = F.col(label).cast("double")
    return scored.groupBy(plain_score(score).alias("score")).agg(
        F.sum(F.when(y == 1.0, 1).otherwise(0)).cast("bigint").alias("pos"),
        F.sum(F.when(y == 1.0, 0).otherwise(1)).cast("bigint").alias("neg"),
    )


def _range_splits(df: DataFrame, column: str, ranges: int) -> list[float]:
    """Split points for ``ranges`` ranges of ``column`` at approximate quantiles (a bounded list)."""
    if ranges <= 1:
        return [-INF, INF]
    probs = [i / ranges for i in range(1, ranges)]
    cuts = df.approxQuantile(column, probs, 1.0 / (4 * ranges))
    finite = [float(c) for c in cuts if c is not None and not math.isinf(c) and c == c]
    # A score that fills several ranges gets one of its own, cut off just above it too.
    inner = sorted({*finite, *(math.nextafter(c, INF) for c, n in Counter(finite).items() if n > 1)})
    return [-INF] + inner + [INF]


def _bucketize(df: DataFrame, column: str, splits: list[float]) -> DataFrame:
    if len(splits) < 3:
        return df.withColumn("bucket", F.lit(0.0))
    return Bucketizer(splits=splits, inputCol=column, outputCol="bucket", handleInvalid="keep").transform(df)


def threshold_table(scored: DataFrame, score: str = "margin", label: str = "label") -> DataFrame:
    """Exact cumulative counts per distinct score, in descending order.

    Rows (score, pos, neg, tp, fp, p_total, n_total): ``tp`` and ``fp`` count
    positives and negatives scoring at or above ``score``.
    """
    # The counts feed a count, the range cuts and the result: materialize them once in the shared work folder.
    checkpoint_root(scored.sparkSession)
    counts = score_counts(scored, score, label).checkpoint()
    distinct = counts.count()
    ranges = 2 + distinct // SCORES_PER_RANGE
    running = Window.partitionBy("bucket").orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, 0)
    bucketed = _bucketize(counts, "score", _range_splits(counts, "score", ranges))
    # One row per range of SCORES_PER_RANGE scores: few enough for the global window and the broadcast below.
    totals = bucketed.groupBy("bucket").agg(F.sum("pos").alias("b_pos"), F.sum("neg").alias("b_neg"))
    above = Window.orderBy(F.desc("bucket")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    offsets = totals.select(
        "bucket",
        F.coalesce(F.sum("b_pos").over(above), F.lit(0)).alias("pos_above"),
        F.coalesce(F.sum("b_neg").over(above), F.lit(0)).alias("neg_above"),
        F.sum("b_pos").over(everything).alias("p_total"),
        F.sum("b_neg").over(everything).alias("n_total"),
    )
    joined = bucketed.join(F.broadcast(offsets), "bucket")
    return joined.select(
        "score",
        "pos",
        "neg",
        (F.col("pos_above") + F.sum("pos").over(running)).cast("bigint").alias("tp"),
        (F.col("neg_above") + F.sum("neg").over(running)).cast("bigint").alias("fp"),
        F.col("p_total").cast("bigint").alias("p_total"),
        F.col("n_total").cast("bigint").alias("n_total"),
    )


def precision_by_threshold(scored: DataFrame, score: str = "prediction", label: str = "label") -> DataFrame:
    """Rows (threshold, tp, fp, precision) for each distinct score t, calling positive every score >= t."""
    t = threshold_table(scored, score, label)
    return t.select(
        F.col("score").alias("threshold"),
        "tp",
        "fp",
        (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
    )


def binary_report(scored: DataFrame, score: str = "prediction", label: str = "label") -> DataFrame:
    """Per distinct score: counts of the four cells and precision, recall, F1 and FPR."""
    t = threshold_table(scored, score, label)
    fn = F.col("p_total") - F.col("tp")
    tn = F.col("n_total") - F.col("fp")
    precision = F.col("tp") / (F.col("tp") + F.col("fp"))
    recall = _ratio(F.col("tp").cast("double"), F.col("p_total"))
    out = t.select(
        F.col("score").alias("threshold"),
        "tp",
        "fp",
        fn.cast("bigint").alias("fn"),
        tn.cast("bigint").alias("tn"),
        precision.alias("precision"),
        recall.alias("recall"),
        _ratio(F.col("fp").cast("double"), F.col("n_total")).alias("fpr"),
    )
    f1 = _ratio(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    return out.select("threshold", "tp", "fp", "fn", "tn", "precision", "recall", f1.alias("f1"), "fpr")


def threshold_metrics(scored: DataFrame, score: str = "margin", label: str = "label") -> DataFrame:
    """Rows (threshold, recall, f1) per distinct score."""
    r = binary_report(scored, score, label)
    return r.select("threshold", "recall", "f1")


def roc_curve(scored: DataFrame, score: str = "margin", label: str = "label") -> DataFrame:
    """ROC points (threshold, fpr, tpr): (0, 0) at +inf, one per distinct score, and (1, 1) at -inf if not reached."""
    t = threshold_table(scored, score, label)
    spark = scored.sparkSession
    fpr = _ratio(F.col("fp").cast("double"), F.col("n_total"))
    tpr = _ratio(F.col("tp").cast("double"), F.col("p_total"))
    points = t.select(F.col("score").alias("threshold"), fpr.alias("fpr"), tpr.alias("tpr"))
    start = spark.createDataFrame([(INF, 0.0, 0.0)], "threshold double, fpr double, tpr double")
    reached = F.max(F.when((F.col("fpr") == 1.0) & (F.col("tpr") == 1.0), 1).otherwise(0))
    end = (
        points.agg(F.coalesce(reached, F.lit(0)).alias("reached"))
        .where(F.col("reached") == 0)
        .select(F.lit(-INF).alias("threshold"), F.lit(1.0).alias("fpr"), F.lit(1.0).alias("tpr"))
    )
    return start.unionByName(points).unionByName(end)


def area_under_roc(scored: DataFrame, score: str = "margin", label: str = "label") -> DataFrame:
    """One row (auc, positives, negatives): trapezoid area under the ROC curve, ties counting one half.

    Equal to the chance that a random positive scores above a random negative.
    0.0 with no positives and 1.0 with no negatives.
    """
    return auc_from_table(threshold_table(scored, score, label))


def auc_from_table(table: DataFrame) -> DataFrame:
    """One row (auc, positives, negatives) from a ``threshold_table``."""
    # Each distinct score moves the curve right by neg/N and up by pos/P: a trapezoid.
    strip = F.col("neg").cast("double") * (2 * F.col("tp") - F.col("pos")).cast("double") / 2.0
    agg = table.agg(F.sum(strip).alias("area"), F.max("p_total").alias("p"), F.max("n_total").alias("n"))
    return _auc_row(agg)


def _auc_row(agg: DataFrame) -> DataFrame:
    auc = (
        F.when(F.coalesce(F.col("p"), F.lit(0)) == 0, F.lit(0.0))
        .when(F.coalesce(F.col("n"), F.lit(0)) == 0, F.lit(1.0))
        .otherwise(F.col("area") / (F.col("p").cast("double") * F.col("n").cast("double")))
    )
    return agg.select(
        auc.alias("auc"),
        F.coalesce(F.col("p"), F.lit(0)).cast("bigint").alias("positives"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("negatives"),
    )


def pr_curve(scored: DataFrame, score: str = "margin", label: str = "label") -> DataFrame:
    """PR points (threshold, recall, precision): a first point at recall 0, then one per distinct score."""
    t = threshold_table(scored, score, label)
    recall = _ratio(F.col("tp").cast("double"), F.col("p_total"))
    precision = F.col("tp") / (F.col("tp") + F.col("fp"))
    points = t.select(F.col("score").alias("threshold"), recall.alias("recall"), precision.alias("precision"))
    first = points.orderBy(F.desc("threshold")).limit(1).select(
        F.lit(INF).alias("threshold"), F.lit(0.0).alias("recall"), F.col("precision")
    )
    return first.unionByName(points)


def area_under_pr(scored: DataFrame, score: str = "margin", label: str = "label") -> DataFrame:
    """One row (aupr): trapezoid area under the PR curve, recall on the x axis; 0.0 with no positives."""
    t = threshold_table(scored, score, label)
    p_here = F.col("tp") / (F.col("tp") + F.col("fp"))
    tp_prev = F.col("tp") - F.col("pos")
    fp_prev = F.col("fp") - F.col("neg")
    p_prev = F.when(tp_prev + fp_prev == 0, p_here).otherwise(tp_prev / (tp_prev + fp_prev))
    strip = F.col("pos").cast("double") * (p_here + p_prev) / 2.0
    agg = t.agg(F.sum(strip).alias("area"), F.max("p_total").alias("p"))
    return agg.select(
        F.when(F.coalesce(F.col("p"), F.lit(0)) == 0, F.lit(0.0)).otherwise(F.col("area") / F.col("p")).alias("aupr")
    )


# --------------------------------------------------------- binned (approximate)


def _binned(scored: DataFrame, score: str, label: str, bins: int) -> DataFrame:
    """Rows (bucket, low, pos, neg): scores cut into at most ``bins`` ranges of about equal row count."""
    s = scored.select(plain_score(score).alias("score"), F.col(label).cast("double").alias("y"))
    splits = _range_splits(s, "score", bins)
    return _bucketize(s, "score", splits).groupBy("bucket").agg(
        F.min("score").alias("low"),
        F.sum(F.when(F.col("y") == 1.0, 1).otherwise(0)).cast("bigint").alias("pos"),
        F.sum(F.when(F.col("y") == 1.0, 0).otherwise(1)).cast("bigint").alias("neg"),
    )


def approx_area_under_roc(scored: DataFrame, score: str = "margin", label: str = "label", bins: int = 1000) -> DataFrame:
    """One row (auc) from at most ``bins`` score ranges; pairs inside one range count one half."""
    b = _binned(scored, score, label, bins)
    above = Window.orderBy(F.desc("bucket")).rowsBetween(Window.unboundedPreceding, -1)
    with_prev = b.withColumn("pos_above", F.coalesce(F.sum("pos").over(above), F.lit(0)))
    strip = F.col("neg").cast("double") * (F.col("pos_above") + F.col("pos") / 2.0)
    agg = with_prev.agg(F.sum(strip).alias("area"), F.sum("pos").alias("p"), F.sum("neg").alias("n"))
    return _auc_row(agg).select("auc")


def approx_precision_by_threshold(
    scored: DataFrame, score: str = "margin", label: str = "label", bins: int = 1000
) -> DataFrame:
    """At most ``bins`` rows (threshold, tp, fp, precision), thresholds ascending.

    Each threshold is the lowest score of its range, so its counts of rows
    scoring at or above it are exact.
    """
    b = _binned(scored, score, label, bins)
    at_or_above = Window.orderBy(F.desc("bucket")).rowsBetween(Window.unboundedPreceding, 0)
    out = b.select(
        F.col("low").alias("threshold"),
        F.sum("pos").over(at_or_above).cast("bigint").alias("tp"),
        F.sum("neg").over(at_or_above).cast("bigint").alias("fp"),
    )
    return out.withColumn("precision", F.col("tp") / (F.col("tp") + F.col("fp"))).orderBy("threshold")
