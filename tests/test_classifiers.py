"""The Spark ML wrappers: same weights as the trainer, and a pipeline that saves and loads."""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline, PipelineModel

from keelson.operators.classifiers import GradientDescentClassifier, LinearClassificationModel
from keelson.operators.linear import GradientDescent, fit_gradient_descent
from keelson.session import fresh_path


def test_pipeline_fit_save_load(spark):
    rows = [(1.0, 1.0, 2.0), (1.0, 2.0, 0.0), (0.0, -1.0, 1.0), (0.0, 0.0, -2.0)]
    df = spark.createDataFrame(rows, "y double, x1 double, x2 double")
    est = GradientDescentClassifier(inputCols=["x1", "x2"], labelCol="y", loss="hinge", regParam=0.1, maxIter=3)
    model = Pipeline(stages=[est]).fit(df)
    [direct] = fit_gradient_descent(df, ["x1", "x2"], "y", [GradientDescent(loss="hinge", reg_param=0.1, num_iterations=3)])
    fitted = model.stages[0]
    assert isinstance(fitted, LinearClassificationModel)
    assert np.allclose(fitted.coefficients(), direct.weights, rtol=1e-12)
    path = fresh_path(spark, "pipeline")
    model.save(path)
    loaded = PipelineModel.load(path)
    before = [r.prediction for r in model.transform(df).orderBy("x1").collect()]
    after = [r.prediction for r in loaded.transform(df).orderBy("x1").collect()]
    assert before == after
    assert np.allclose(loaded.stages[0].coefficients(), direct.weights, rtol=1e-15)
