"""Spark ML wrappers: the gradient-descent trainer as an Estimator, its result as a Model.

They let the trainer sit in a ``pyspark.ml.Pipeline`` next to built-in stages
and be saved and loaded with the pipeline (``PipelineModel.save`` /
``PipelineModel.load``). The weights are a model parameter, so they travel in
the pipeline's metadata.
"""

from __future__ import annotations

import numpy as np
from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from keelson.operators.linear import GradientDescent, fit_gradient_descent, score


class _LinearParams(Params):
    inputCols = Param(Params._dummy(), "inputCols", "numeric feature columns, in weight order", TypeConverters.toListString)
    labelCol = Param(Params._dummy(), "labelCol", "label column holding 0.0 or 1.0", TypeConverters.toString)

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(labelCol="label")


class GradientDescentClassifier(Estimator, _LinearParams, DefaultParamsReadable, DefaultParamsWritable):
    """Logistic regression or linear SVM by full-batch gradient descent (see ``fit_gradient_descent``)."""

    loss = Param(Params._dummy(), "loss", "'logistic' or 'hinge'", TypeConverters.toString)
    penalty = Param(Params._dummy(), "penalty", "'l2' or 'l1'", TypeConverters.toString)
    regParam = Param(Params._dummy(), "regParam", "regularization strength", TypeConverters.toFloat)
    maxIter = Param(Params._dummy(), "maxIter", "number of iterations", TypeConverters.toInt)
    stepSize = Param(Params._dummy(), "stepSize", "step at iteration t is stepSize / sqrt(t)", TypeConverters.toFloat)
    tol = Param(Params._dummy(), "tol", "stop once the step is below tol times the weight norm", TypeConverters.toFloat)

    @keyword_only
    def __init__(
        self,
        *,
        inputCols=None,
        labelCol="label",
        loss="logistic",
        penalty="l2",
        regParam=0.00001,
        maxIter=100,
        stepSize=1.0,
        tol=0.001,
    ) -> None:
        super().__init__()
        self._setDefault(loss="logistic", penalty="l2", regParam=0.00001, maxIter=100, stepSize=1.0, tol=0.001)
        self._set(**self._input_kwargs)

    def spec(self) -> GradientDescent:
        return GradientDescent(
            loss=self.getOrDefault(self.loss),
            penalty=self.getOrDefault(self.penalty),
            reg_param=self.getOrDefault(self.regParam),
            num_iterations=self.getOrDefault(self.maxIter),
            step_size=self.getOrDefault(self.stepSize),
            tolerance=self.getOrDefault(self.tol),
        )

    def _fit(self, dataset: DataFrame) -> "LinearClassificationModel":
        cols = self.getOrDefault(self.inputCols)
        [result] = fit_gradient_descent(dataset, cols, self.getOrDefault(self.labelCol), [self.spec()])
        model = LinearClassificationModel(inputCols=cols, labelCol=self.getOrDefault(self.labelCol), weights=list(result.weights))
        return model


class LinearClassificationModel(Model, _LinearParams, DefaultParamsReadable, DefaultParamsWritable):
    """Adds ``margin`` (w.x) and ``prediction`` (1.0 when the margin is above 0)."""

    weights = Param(Params._dummy(), "weights", "one weight per input column", TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, *, inputCols=None, labelCol="label", weights=None) -> None:
        super().__init__()
        self._set(**self._input_kwargs)

    def coefficients(self) -> np.ndarray:
        return np.array(self.getOrDefault(self.weights), dtype=float)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return score(dataset, self.getOrDefault(self.inputCols), self.coefficients())
