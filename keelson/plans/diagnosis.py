"""Nephritis diagnosis jobs: parse tab-separated patient lines, train, and evaluate.

Each line holds a temperature with a decimal comma and seven yes/no answers.
Parsing is a single projection: split on tabs, convert the temperature, decode
the tokens and name the first field that fails. Valid lines become labeled
six-feature rows; the others go to a quarantine table with their status.

The model is the unpenalized, no-intercept logistic optimum found by L-BFGS;
metrics are computed from hard 0/1 predictions, which is what makes the
reported ROC area equal to (TPR + TNR) / 2.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions.columns import strict_double, yes_no
from keelson.operators import metrics
from keelson.operators.layout import spread
from keelson.operators.linear import GradientDescent, fit_gradient_descent, fit_lbfgs, score, weights_frame
from keelson.operators.selection import LOSS_OF
from keelson.operators.splits import hash_split, random_split as random_sides
from keelson.operators.sweeps import explore
from keelson.session import fresh_path, input_state
from keelson.sources.parquet import ensure_absent, write_new
from keelson.sources.tables import read_table
from keelson.sources.text_files import land_lines

# Field names by position; field 0 is the temperature, fields 1-7 are yes/no answers.
FIELD_NAMES = [
    "temperature",
    "nausea",
    "lumbar_pain",
    "urine_pushing",
    "micturition_pain",
    "burning",
    "inflammation",
    "nephritis",
]
FEATURES = FIELD_NAMES[:6]
N_FIELDS = 8
NEPHRITIS = 7
# L-BFGS settings that reach the optimum to well within 1e-3 relative on the six features.
OPTIMUM_ITERATIONS = 500
OPTIMUM_TOLERANCE = 1e-10
INFLAMMATION = 6


def fields(line: Column) -> Column:
    """The tab-separated fields of a line; empty fields count, an empty line has one field."""
    return F.split(line, "\t", -1)


def field(parts: Column, i: int) -> Column:
    """Field ``i`` (from 0) verbatim, or null when the line is shorter."""
    return F.get(parts, i)


def temperature(text: Column) -> Column:
    """A decimal-comma temperature: commas become points, then it must be a plain decimal number."""
    return strict_double(F.translate(text, ",", "."))


def parse_lines(lines: DataFrame, target: int = NEPHRITIS, *keep: str) -> DataFrame:
    """One row per line: line_id, status, label and the six features (nulls unless status is 'ok'), and the columns ``keep``.

    Status is 'short' for fewer than 8 fields, else 'field_<i>' for the first
    field that fails, else 'ok'. Fields past the eighth are ignored. The
    label is field ``target`` (7, nephritis, by default).
    """
    parts = fields(F.col("line"))
    temp = temperature(field(parts, 0))
    answers = {i: yes_no(field(parts, i)) for i in range(1, N_FIELDS)}
    status = F.when(F.size(parts) < N_FIELDS, F.lit("short")).when(temp.isNull(), F.lit("field_0"))
    for i in range(1, N_FIELDS):
        status = status.when(answers[i].isNull(), F.lit(f"field_{i}"))
    status = status.otherwise(F.lit("ok"))
    ok = F.col("status") == "ok"
    parsed = lines.select(
        "line_id",
        *keep,
        status.alias("status"),
        answers[target].cast("double").alias("__label"),
        temp.alias("__temperature"),
        *[answers[i].cast("double").alias(f"__{FIELD_NAMES[i]}") for i in range(1, 6)],
    )
    return parsed.select(
        "line_id",
        "status",
        F.when(ok, F.col("__label")).alias("label"),
        *[F.when(ok, F.col(f"__{name}")).alias(name) for name in FEATURES],
        *keep,
    )


def lines(spark: SparkSession, base: str) -> DataFrame:
    """Raw lines, spread over the cores when the table arrives in fewer partitions."""
    return spread(read_table(spark, base, "diagnosis_lines"), "line_id")


def valid_rows(spark: SparkSession, base: str, target: int = NEPHRITIS) -> DataFrame:
    """Lines that parse, as labeled six-feature rows."""
    return parse_lines(lines(spark, base), target).where(F.col("status") == "ok")


# ------------------------------------------------------------- parsing jobs


def text_scan(spark: SparkSession, base: str) -> DataFrame:
    """Raw lines, one row each, the text exactly as stored."""
    return lines(spark, base).select("line_id", F.col("line").alias("value"))


def split_fields(spark: SparkSession, base: str) -> DataFrame:
    """Number of tab-separated fields and the first eight fields verbatim (null where missing)."""
    parts = fields(F.col("line"))
    return lines(spark, base).select(
        "line_id", F.size(parts).cast("int").alias("n_fields"), *[field(parts, i).alias(f"f{i}") for i in range(N_FIELDS)]
    )


def decimal_comma(spark: SparkSession, base: str) -> DataFrame:
    """The temperature of each line as a number, null when it is not a plain decimal."""
    return lines(spark, base).select("line_id", temperature(field(fields(F.col("line")), 0)).alias("temperature"))


def yes_no_decode(spark: SparkSession, base: str) -> DataFrame:
    """Per line and answer position 1..7 present: the token verbatim and 1, 0 or null."""
    exploded = lines(spark, base).select("line_id", F.posexplode(fields(F.col("line"))).alias("position", "token"))
    answers = exploded.where((F.col("position") >= 1) & (F.col("position") < N_FIELDS))
    return answers.select("line_id", F.col("position").cast("int").alias("position"), "token", yes_no(F.col("token")).alias("value"))


def prepare_diagnosis(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Parse every line; write valid rows as labeled examples and the rest, with their text, to a quarantine table.

    Returns all lines with their status, read back from the two written tables.
    """
    target = path or fresh_path(spark, "diagnosis")
    parsed = parse_lines(lines(spark, base), NEPHRITIS, "line")
    write_new(parsed.where(F.col("status") == "ok").drop("line"), f"{target}/examples")
    write_new(parsed.where(F.col("status") != "ok"), f"{target}/quarantine")
    return spark.read.parquet(f"{target}/examples").unionByName(spark.read.parquet(f"{target}/quarantine").drop("line"))


def random_split(spark: SparkSession, base: str) -> DataFrame:
    """Valid rows assigned at random (no seed) to train (0.8) or test: one row per side with n."""
    sides = random_sides(valid_rows(spark, base))
    return sides.groupBy("side").agg(F.count(F.lit(1)).alias("n"))


# ---------------------------------------------------------- training jobs

_FITS: dict[tuple, tuple] = {}


def split_rows(spark: SparkSession, base: str, target: int = NEPHRITIS) -> DataFrame:
    """Valid rows with the line_id hash split (salt 11, 80/20)."""
    return hash_split(valid_rows(spark, base, target), "line_id")


def fitted_weights(spark: SparkSession, base: str, target: int = NEPHRITIS):
    """L-BFGS weights of the no-intercept, unpenalized logistic model on the training rows (once per input)."""
    raw = lines(spark, base)
    key = (input_state(spark, raw), target)
    if key not in _FITS:
        train = split_rows(spark, base, target).where(F.col("side") == "train")
        w, _ = fit_lbfgs(train, FEATURES, "label", max_iter=OPTIMUM_ITERATIONS, tol=OPTIMUM_TOLERANCE)
        _FITS[key] = (w, train.count())
    return _FITS[key]


def scored_test(spark: SparkSession, base: str, target: int = NEPHRITIS) -> DataFrame:
    """Test rows with label, margin and prediction of the L-BFGS model."""
    w, _ = fitted_weights(spark, base, target)
    test = split_rows(spark, base, target).where(F.col("side") == "test")
    return score(test, FEATURES, w).select("line_id", "label", "margin", "prediction")


def _report(spark: SparkSession, base: str, target: int) -> DataFrame:
    quarantine = parse_lines(lines(spark, base), target, "line").where(F.col("status") != "ok").select("line_id", "status", "line")
    write_new(quarantine, fresh_path(spark, "diagnosis-quarantine"))
    w, training_rows = fitted_weights(spark, base, target)
    scored = scored_test(spark, base, target)
    table = metrics.threshold_table(scored, "prediction")
    auc = metrics.auc_from_table(table).select(F.lit("auc").alias("name"), F.col("auc").alias("value"))
    precisions = []
    for t in (0, 1):
        at = table.where(F.col("score") == float(t)).select((F.col("tp") / (F.col("tp") + F.col("fp"))).alias("p"))
        precisions.append(at.agg(F.first("p").alias("value")).select(F.lit(f"precision_at_{t}").alias("name"), "value"))
    cells = scored.agg(
        *[
            F.sum(F.when((F.col("label") == float(a)) & (F.col("prediction") == float(p)), 1).otherwise(0)).cast("double").alias(f"n_{a}{p}")
            for a in (0, 1)
            for p in (0, 1)
        ]
    )
    cell_rows = cells.select(
        F.explode(F.array(*[F.struct(F.lit(f"n_{a}{p}").alias("name"), F.col(f"n_{a}{p}").alias("value")) for a in (0, 1) for p in (0, 1)])).alias("c")
    ).select("c.name", "c.value")
    fixed = spark.createDataFrame(
        [(f"weight_{j}", float(x)) for j, x in enumerate(w)] + [("training_rows", float(training_rows))], "name string, value double"
    )
    out = fixed.unionByName(auc)
    for p in precisions:
        out = out.unionByName(p)
    return out.unionByName(cell_rows)


def train_test_evaluate(spark: SparkSession, base: str) -> DataFrame:
    """The diagnosis job: weights, training rows, hard-prediction AUC, precision at 0 and 1, and the four cells."""
    return _report(spark, base, NEPHRITIS)


def inflammation_train_evaluate(spark: SparkSession, base: str) -> DataFrame:
    """The same job with bladder inflammation (field 6) as the target."""
    return _report(spark, base, INFLAMMATION)


def logistic_lbfgs(spark: SparkSession, base: str) -> DataFrame:
    """Weights of the unpenalized no-intercept logistic optimum on the diagnosis training rows."""
    w, _ = fitted_weights(spark, base)
    return weights_frame(spark, FEATURES, w)


def model_weights(spark: SparkSession, base: str) -> DataFrame:
    """The diagnosis model's coefficients by feature, with its intercept (0.0)."""
    w, _ = fitted_weights(spark, base)
    return weights_frame(spark, FEATURES, w, intercept=0.0)


def precision_by_threshold(spark: SparkSession, base: str, score_col: str = "prediction") -> DataFrame:
    """Precision of calling positive at or above each distinct score (hard predictions by default)."""
    return metrics.precision_by_threshold(scored_test(spark, base), score_col)


def binary_report(spark: SparkSession, base: str, score_col: str = "prediction") -> DataFrame:
    """Threshold table of the diagnosis test rows: the four counts, precision, recall, F1 and FPR."""
    return metrics.binary_report(scored_test(spark, base), score_col)


def area_under_roc(spark: SparkSession, base: str) -> DataFrame:
    """ROC area of the hard test predictions, as the diagnosis job reports it."""
    return metrics.area_under_roc(scored_test(spark, base), "prediction").select("auc")


def preview_predictions(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    """The first ``n`` scored test rows by line_id."""
    return scored_test(spark, base).orderBy("line_id").limit(n).select("line_id", "prediction", "label")


def diagnosis_gd(spark: SparkSession, base: str, reg_param: float = 0.00001, num_iterations: int = 100) -> DataFrame:
    """The diagnosis model trained by logistic gradient descent; test confusion counts."""
    split = split_rows(spark, base)
    spec = GradientDescent(reg_param=reg_param, num_iterations=num_iterations)
    [result] = fit_gradient_descent(split.where(F.col("side") == "train"), FEATURES, "label", [spec])
    scored = score(split.where(F.col("side") == "test"), FEATURES, result.weights)
    return metrics.confusion(scored)


def diagnosis_sweep(spark: SparkSession, base: str, source: DataFrame | None = None, path: str | None = None, overwrite: bool = False) -> DataFrame:
    """Every candidate of the parameter grid on standardized diagnosis features, ranked by weighted precision.

    ``source`` (line_id, line) replaces the table of lines, for instance by ``lines_from_files``. ``path`` (by default a
    new folder) then holds ``model``, the best candidate with its scaling, parameters and metrics, and
    ``quarantine``, the lines that don't parse. If it exists the job fails, unless ``overwrite`` is asked.
    """
    target = path or fresh_path(spark, "diagnosis-sweep")
    ensure_absent(spark, target, overwrite)
    parsed = parse_lines(lines(spark, base) if source is None else source, NEPHRITIS, "line")
    write_new(parsed.where(F.col("status") != "ok").select("line_id", "status", "line"), f"{target}/quarantine", overwrite)
    split = hash_split(parsed.where(F.col("status") == "ok"), "line_id")
    grid = read_table(spark, base, "param_grid").orderBy("grid_id").collect()
    specs = [GradientDescent(loss=LOSS_OF[r.learner], penalty=r.penalty, reg_param=r.reg_param, num_iterations=r.num_iterations) for r in grid]
    train, test = (split.where(F.col("side") == side) for side in ("train", "test"))
    results, best = explore(train, test, FEATURES, "label", specs, standardize=True)
    best.save(spark, f"{target}/model", overwrite)
    ids = spark.createDataFrame([(i, r.grid_id, r.learner) for i, r in enumerate(grid, 1)], "position int, grid_id long, learner string")
    return results.join(ids, "position").select("grid_id", "learner", "penalty", "reg_param", "num_iterations", "w_recall", "w_precision", "rank")


def lines_from_files(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """(line_id, line) for every line of the text files below ``folder``; the id is a hash of the file's name and the line's number."""
    landed = land_lines(spark, folder, path or fresh_path(spark, "diagnosis-lines"))
    return landed.select(F.xxhash64("file", "line_no").alias("line_id"), "line")
