"""Model selection: metrics of many candidates from their 2x2 counts, and ranking."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The loss that each learner of a parameter grid minimizes.
LOSS_OF = {"logistic": "logistic", "svm": "hinge"}


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den > 0, num.cast("double") / den).otherwise(F.lit(0.0))


def binary_cell_metrics(cells: DataFrame) -> DataFrame:
    """Add accuracy, w_precision, w_recall and hard_auc to rows holding tn, fp, fn, tp.

    Weighted precision weighs each class's precision by its share of labels;
    weighted recall is the same as accuracy. ``hard_auc`` is the ROC area of
    0/1 predictions: (TPR + TNR) / 2 when both labels occur, 0.0 without
    positives and 1.0 without negatives.
    """
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    n = tn + fp + fn + tp
    n0 = tn + fp
    n1 = fn + tp
    w_precision = _ratio(n0, n) * _ratio(tn, tn + fn) + _ratio(n1, n) * _ratio(tp, tp + fp)
    fpr = _ratio(fp, n0)
    tpr = _ratio(tp, n1)
    hard_auc = (
        F.when(n1 == 0, F.lit(0.0))
        .when(n0 == 0, F.lit(1.0))
        .otherwise(fpr * tpr / 2.0 + (F.lit(1.0) - fpr) * (tpr + F.lit(1.0)) / 2.0)
    )
    return cells.withColumn("accuracy", _ratio(tn + tp, n)).withColumn("w_precision", w_precision).withColumn(
        "w_recall", _ratio(tn + tp, n)
    ).withColumn("hard_auc", hard_auc)


def rank_by(df: DataFrame, metric: str, order: str) -> Column:
    """1-based rank by ascending ``metric``, ties by ascending ``order``, so the last rank is the best.

    The window runs over one row per candidate.
    """
    return F.row_number().over(Window.orderBy(F.asc(metric), F.asc(order))).cast("int")


def with_roles(ranked: DataFrame) -> DataFrame:
    """Add ``role``: 'worst' for rank 1, 'best' for the last rank (a lone candidate is 'best')."""
    last = F.max("rank").over(Window.partitionBy())
    return ranked.withColumn(
        "role", F.when(F.col("rank") == last, F.lit("best")).when(F.col("rank") == 1, F.lit("worst"))
    )
