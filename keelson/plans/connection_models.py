"""Training, scoring, evaluation and model-selection jobs on the connection split.

Training rows are cached once per preparation; every candidate of a sweep is
trained in the same passes and evaluated in one pass over the test rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.functions.columns import binary_label
from keelson.operators import metrics
from keelson.operators.features import column_stddevs, scaled_features
from keelson.operators.linear import GradientDescent, fit_gradient_descent, fit_lbfgs, score, weights_frame
from keelson.operators.selection import LOSS_OF, rank_by, with_roles
from keelson.operators.splits import three_way_split
from keelson.plans import connections as conn
from keelson.sources.tables import read_table

# The full logistic grid: regParam from 0.00001 by 0.0005 (2,000 values, outer loop)
# and 100 to 2,800 iterations by 300 (10 values, inner loop).
LARGE_GRID_REGS = [0.00001 + 0.0005 * i for i in range(2000)]
LARGE_GRID_ITERATIONS = [100 + 300 * j for j in range(10)]


def _weights(spark: SparkSession, spec: GradientDescent, base: str) -> DataFrame:
    [result] = conn.fit(spark, base, [spec])
    return weights_frame(spark, conn.FEATURES, result.weights)


def logistic_gd(spark: SparkSession, base: str, reg_param: float = 0.00001, num_iterations: int = 100) -> DataFrame:
    """L2 logistic regression by full-batch gradient descent: (position, feature, weight)."""
    return _weights(spark, GradientDescent(reg_param=reg_param, num_iterations=num_iterations), base)


def logistic_l1_gd(spark: SparkSession, base: str, reg_param: float = 0.00001, num_iterations: int = 100) -> DataFrame:
    """L1 logistic regression by gradient descent with soft-thresholding."""
    return _weights(spark, GradientDescent(penalty="l1", reg_param=reg_param, num_iterations=num_iterations), base)


def svm_gd(spark: SparkSession, base: str, reg_param: float = 0.1, num_iterations: int = 10) -> DataFrame:
    """L2 linear SVM by full-batch subgradient descent on the hinge loss."""
    return _weights(spark, GradientDescent(loss="hinge", reg_param=reg_param, num_iterations=num_iterations), base)


def svm_l1(spark: SparkSession, base: str, reg_param: float = 0.1, num_iterations: int = 10) -> DataFrame:
    """Linear SVM with an L1 penalty (soft-thresholding)."""
    spec = GradientDescent(loss="hinge", penalty="l1", reg_param=reg_param, num_iterations=num_iterations)
    return _weights(spark, spec, base)


def logistic_gd_scaled(
    spark: SparkSession, base: str, reg_param: float = 0.00001, num_iterations: int = 100, step_size: float = 1.0
) -> DataFrame:
    """Logistic gradient descent on features scaled by their training stddev, plus a penalized intercept.

    Positions 0..39 are the scaled features, position 40 is 'intercept'.
    """
    split = conn.split_table(spark, base)
    train = split.where(F.col("side") == "train")
    stddevs = column_stddevs(train, conn.FEATURES)
    rows = train.select("label", *scaled_features(conn.FEATURES, stddevs), F.lit(1.0).alias("intercept"))
    names = conn.FEATURES + ["intercept"]
    spec = GradientDescent(reg_param=reg_param, num_iterations=num_iterations, step_size=step_size)
    [result] = fit_gradient_descent(rows, names, "label", [spec])
    return weights_frame(spark, names, result.weights)


def sweep_snapshots(spark: SparkSession, base: str) -> DataFrame:
    """Weights of every logistic L2 candidate of the parameter grid, one run per regParam.

    Each candidate equals a separate fit with its own iteration count, early
    stop included.
    """
    grid = read_table(spark, base, "param_grid").where((F.col("learner") == "logistic") & (F.col("penalty") == "l2"))
    rows = grid.orderBy("grid_id").collect()
    specs = [GradientDescent(reg_param=r.reg_param, num_iterations=r.num_iterations) for r in rows]
    results = conn.fit(spark, base, specs)
    out = [
        (r.grid_id, j, float(r.reg_param), int(r.num_iterations), float(w))
        for r, res in zip(rows, results)
        for j, w in enumerate(res.weights)
    ]
    return spark.createDataFrame(out, "grid_id long, position int, reg_param double, num_iterations int, weight double")


def predict_labeled(spark: SparkSession, base: str) -> DataFrame:
    """Test rows scored with the default logistic fit: conn_id, margin, prediction, label."""
    return conn.scored_test(spark, base)


def detection_by_attack_class(spark: SparkSession, base: str) -> DataFrame:
    """Per class name as written, how many test records there are and how many the default logistic fit flags as attacks.

    ``flagged_share`` is the detection rate of an attack and the false-alarm rate of normal traffic.
    """
    counts = conn.scored_test(spark, base, kept=("c41",)).groupBy("c41").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("prediction") == 1.0).alias("flagged")
    )
    return counts.select("c41", binary_label(F.col("c41")).alias("label"), "n", "flagged", (F.col("flagged") / F.col("n")).alias("flagged_share"))


def confusion_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Test rows counted by (label, prediction) under the default logistic fit."""
    return metrics.confusion(conn.scored_test(spark, base))


def confusion_matrix_wide(spark: SparkSession, base: str) -> DataFrame:
    """The confusion counts as a matrix: one row per class, zero-filled pred_0 and pred_1 columns."""
    return metrics.confusion_wide(metrics.confusion(conn.scored_test(spark, base)))


def weighted_precision(spark: SparkSession, base: str) -> DataFrame:
    """Precision per class weighted by class frequency, on the default fit's test predictions."""
    return metrics.summary_metrics(metrics.confusion(conn.scored_test(spark, base))).select("w_precision")


def weighted_recall(spark: SparkSession, base: str) -> DataFrame:
    """Recall per class weighted by class frequency (equal to accuracy), on the default fit's test predictions."""
    return metrics.summary_metrics(metrics.confusion(conn.scored_test(spark, base))).select("w_recall")


def evaluate_model(spark: SparkSession, base: str) -> DataFrame:
    """n, accuracy and weighted precision, recall, F1 and FPR of the default fit on the test rows."""
    return metrics.summary_metrics(metrics.confusion(conn.scored_test(spark, base)))


def per_class_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Precision, recall, F1 and false-positive rate of each class on the test rows."""
    return metrics.per_class_metrics(metrics.confusion(conn.scored_test(spark, base)))


def margin_area_under_roc(spark: SparkSession, base: str) -> DataFrame:
    """ROC area from the continuous margins (ties count one half), with the positive and negative counts."""
    return metrics.area_under_roc(conn.scored_test(spark, base), "margin")


def roc_curve(spark: SparkSession, base: str) -> DataFrame:
    """ROC points from the margins: one per distinct margin, plus both end points."""
    return metrics.roc_curve(conn.scored_test(spark, base), "margin")


def pr_curve(spark: SparkSession, base: str) -> DataFrame:
    """Precision-recall points from the margins, one per distinct margin, after a recall-0 start point."""
    return metrics.pr_curve(conn.scored_test(spark, base), "margin")


def area_under_pr(spark: SparkSession, base: str) -> DataFrame:
    """Trapezoid area under the precision-recall curve of the margins."""
    return metrics.area_under_pr(conn.scored_test(spark, base), "margin")


def threshold_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Recall and F1 at every distinct margin, to pick an operating point."""
    return metrics.threshold_metrics(conn.scored_test(spark, base), "margin")


def approx_area_under_roc(spark: SparkSession, base: str) -> DataFrame:
    """ROC area from at most 1,000 margin ranges, for tables too large for an exact sort."""
    return metrics.approx_area_under_roc(conn.scored_test(spark, base), "margin")


def approx_precision_by_threshold(spark: SparkSession, base: str) -> DataFrame:
    """Exact tp, fp and precision at up to 1,000 margin thresholds spread over the score range."""
    return metrics.approx_precision_by_threshold(conn.scored_test(spark, base), "margin")


def _grid_rows(spark: SparkSession, base: str, specs: list[GradientDescent]) -> DataFrame:
    evaluated = conn.evaluate_candidates(spark, base, specs)
    return evaluated.select(
        F.col("position").alias("grid_position"), "reg_param", "num_iterations", "w_recall", "w_precision", "hard_auc"
    )


def logistic_sweep(spark: SparkSession, base: str) -> DataFrame:
    """Every candidate of the logistic grid, in grid order, with its test weighted recall and precision."""
    return _grid_rows(spark, base, conn.LOGISTIC_GRID).drop("hard_auc")


def rank_models(spark: SparkSession, base: str) -> DataFrame:
    """The logistic sweep ranked worst to best by weighted precision (ties keep grid order), with roles."""
    sweep = logistic_sweep(spark, base)
    ranked = sweep.withColumn("rank", rank_by(sweep, "w_precision", "grid_position"))
    return with_roles(ranked)


def connection_sweep_report(spark: SparkSession, base: str) -> DataFrame:
    """The logistic sweep with its rank: 1 is the worst, the highest rank the best."""
    sweep = logistic_sweep(spark, base)
    ranked = sweep.withColumn("rank", rank_by(sweep, "w_precision", "grid_position"))
    return ranked.select("rank", "reg_param", "num_iterations", "w_recall", "w_precision")


def svm_sweep(spark: SparkSession, base: str) -> DataFrame:
    """The SVM grid trained by hinge-loss gradient descent and ranked by test weighted precision."""
    sweep = _grid_rows(spark, base, conn.SVM_GRID)
    ranked = sweep.withColumn("rank", rank_by(sweep, "w_precision", "grid_position"))
    return ranked.select("rank", "reg_param", "num_iterations", "w_recall", "w_precision")


def sweep_hard_auc(spark: SparkSession, base: str) -> DataFrame:
    """Per logistic candidate: the ROC area of its hard test predictions and its weighted precision."""
    sweep = _grid_rows(spark, base, conn.LOGISTIC_GRID)
    return sweep.select("grid_position", "reg_param", "num_iterations", F.col("hard_auc").alias("auc"), "w_precision")


def _grid_specs(rows) -> list[GradientDescent]:
    return [
        GradientDescent(loss=LOSS_OF[r.learner], penalty=r.penalty, reg_param=r.reg_param, num_iterations=r.num_iterations)
        for r in rows
    ]


def grid_table_sweep(spark: SparkSession, base: str) -> DataFrame:
    """Every parameter-grid row trained by its learner and penalty, evaluated and ranked (ties by grid_id)."""
    rows = read_table(spark, base, "param_grid").orderBy("grid_id").collect()
    evaluated = conn.evaluate_candidates(spark, base, _grid_specs(rows))
    ids = spark.createDataFrame([(i + 1, r.grid_id, r.learner) for i, r in enumerate(rows)], "position int, grid_id long, learner string")
    joined = evaluated.join(ids, "position")
    ranked = joined.withColumn("rank", rank_by(joined, "w_precision", "grid_id"))
    return ranked.select("grid_id", "learner", "penalty", "reg_param", "num_iterations", "w_recall", "w_precision", "rank")


def large_grid_sweep(spark: SparkSession, base: str) -> DataFrame:
    """The full 20,000-candidate logistic grid, ranked by test weighted precision (ties by grid position).

    The 10 iteration counts of one regParam are snapshots of one run. The 2,000 runs
    are shared out among the tasks where the training rows are few, and
    advance together, one pass per iteration, where they are many.
    """
    specs = [GradientDescent(reg_param=r, num_iterations=t) for r in LARGE_GRID_REGS for t in LARGE_GRID_ITERATIONS]
    sweep = _grid_rows(spark, base, specs)
    ranked = sweep.withColumn("rank", rank_by(sweep, "w_precision", "grid_position"))
    return ranked.select("grid_position", "reg_param", "num_iterations", "w_recall", "w_precision", "rank")


def validated_sweep(spark: SparkSession, base: str) -> DataFrame:
    """Choose the logistic L2 grid candidate on the validation part, report it on the untouched test part."""
    grid = read_table(spark, base, "param_grid").where((F.col("learner") == "logistic") & (F.col("penalty") == "l2"))
    rows = grid.orderBy("grid_id").collect()
    specs = _grid_specs(rows)
    val = conn.evaluate_candidates(spark, base, specs, side="validation", splitter=three_way_split)
    test = conn.evaluate_candidates(spark, base, specs, side="test", splitter=three_way_split)
    ids = spark.createDataFrame([(i + 1, r.grid_id) for i, r in enumerate(rows)], "position int, grid_id long")
    joined = (
        val.select("position", "reg_param", "num_iterations", F.col("w_precision").alias("val_w_precision"))
        .join(test.select("position", F.col("w_precision").alias("test_w_precision"), F.col("w_recall").alias("test_w_recall")), "position")
        .join(ids, "position")
    )
    best = Window.orderBy(F.desc("val_w_precision"), F.desc("grid_id"))
    return (
        joined.withColumn("choice", F.row_number().over(best))
        .where(F.col("choice") == 1)
        .select("grid_id", "reg_param", "num_iterations", "val_w_precision", "test_w_precision", "test_w_recall")
    )


def model_comparison(spark: SparkSession, base: str) -> DataFrame:
    """Logistic (reg 0.00001, 100 iterations) against SVM (reg 0.1, 10 iterations) on the same split."""
    rows = []
    for name, spec in (("logistic", conn.DEFAULT_LOGISTIC), ("svm", conn.DEFAULT_SVM)):
        [result] = conn.fit(spark, base, [spec])
        scored = conn.scored_test(spark, base, result.weights)
        summary = metrics.summary_metrics(metrics.confusion(scored)).collect()[0]
        auc = metrics.area_under_roc(scored, "margin").collect()[0]
        rows.append((name, summary.accuracy, summary.w_precision, summary.w_recall, auc.auc))
    schema = "learner string, accuracy double, w_precision double, w_recall double, margin_auc double"
    return spark.createDataFrame(rows, schema)


def attack_detection_counts(spark: SparkSession, base: str) -> DataFrame:
    """Test confusion counts of the unpenalized, no-intercept logistic optimum (L-BFGS)."""
    split = conn.split_table(spark, base)
    w, _ = fit_lbfgs(split.where(F.col("side") == "train"), conn.FEATURES, "label", max_iter=500, tol=1e-10)
    scored = score(split.where(F.col("side") == "test"), conn.FEATURES, w)
    return metrics.confusion(scored)


def select_best_model(spark: SparkSession, base: str, path: str | None = None, overwrite: bool = False) -> DataFrame:
    """Sweep, keep the best candidate, save it with its indexes and metrics; one row describing it.

    The model is also saved to ``path`` when given, which fails if something is there unless ``overwrite`` is asked.
    """
    model, _ = conn.best_model(spark, base)
    if path:
        model.save(spark, path, overwrite)
    row = [(float(model.reg_param), int(model.num_iterations), model.w_precision, model.w_recall, [float(w) for w in model.weights])]
    return spark.createDataFrame(row, "reg_param double, num_iterations int, w_precision double, w_recall double, weights array<double>")
