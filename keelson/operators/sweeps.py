"""Exploring candidates on any labeled tables: train all, test all, rank them and keep the best as a model."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.operators.features import Scaling, standard_scaling
from keelson.operators.layout import spread
from keelson.operators.linear import GradientDescent, candidate_cell_counts, fit_gradient_descent, prepare_design
from keelson.operators.selection import binary_cell_metrics, rank_by
from keelson.sources.models import LinearModel

RESULTS = "position int, loss string, penalty string, reg_param double, num_iterations int, training_rows long, tn long, fp long, fn long, tp long"


def explore(
    train: DataFrame, test: DataFrame, features: list[str], label: str, candidates: list[GradientDescent], standardize: bool = False, indexes: DataFrame | None = None
) -> tuple[DataFrame, LinearModel]:
    """(one row per candidate with its test metrics and rank, the best model).

    ``train`` and ``test`` are any tables with ``features`` and a ``label`` of 0 or 1; null or
    NaN features and other labels fail. All candidates are trained in the same passes.
    With ``standardize`` features are centred and scaled by the training rows, and
    a constant feature, penalized like the others, is added. The rank orders by weighted
    precision, equal ones by their position in ``candidates``; the highest is the best.
    The model takes unscaled features and keeps ``indexes``.
    """
    scaling = standard_scaling(train, features) if standardize else None
    names = features + (["constant"] if standardize else [])

    def rows(side: DataFrame) -> DataFrame:
        columns = scaling.columns(features) if scaling else [F.col(f) for f in features]
        extra = [F.lit(1.0).alias("constant")] if standardize else []
        return prepare_design(spread(side).select(F.col(label), *columns, *extra), names, label)

    fitted = fit_gradient_descent(rows(train), names, label, candidates, cached=True)
    cells, training_rows = candidate_cell_counts(rows(test), np.vstack([r.weights for r in fitted])), train.count()
    table = [(i, s.loss, s.penalty, float(s.reg_param), int(s.num_iterations), training_rows, *map(int, c)) for i, (s, c) in enumerate(zip(candidates, cells, strict=True), 1)]
    results = binary_cell_metrics(train.sparkSession.createDataFrame(table, RESULTS))
    results = results.withColumn("rank", rank_by(results, "w_precision", "position"))
    best = results.orderBy(F.desc("rank")).first()
    return results, _model(features, fitted[best["position"] - 1].weights, candidates[best["position"] - 1], best, scaling, indexes)


def _model(features: list[str], weights: np.ndarray, spec: GradientDescent, metrics, scaling: Scaling | None, indexes: DataFrame | None) -> LinearModel:
    return LinearModel(
        features=features,
        weights=weights[: len(features)],
        intercept=float(weights[-1]) if len(weights) > len(features) else 0.0,
        kind="logistic" if spec.loss == "logistic" else "svm",
        loss=spec.loss,
        penalty=spec.penalty,
        reg_param=spec.reg_param,
        num_iterations=spec.num_iterations,
        w_precision=metrics["w_precision"],
        w_recall=metrics["w_recall"],
        indexes=indexes,
        scaling=scaling,
    )
