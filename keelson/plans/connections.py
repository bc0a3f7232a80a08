"""Intrusion-detection jobs on labeled connection records.

Flow: ``conn_records`` -> de-duplicate by ``conn_id`` -> quarantine records
unfit for training -> fit category indexes -> numeric model table (label,
37 numeric fields, 3 category indexes) written to storage -> hash split ->
gradient-descent training -> scoring and metrics -> saved model.

The prepared model table, the cached training rows and fitted weights are
remembered per Spark application, keyed by the input files, so the many
reports that start from the same preparation or the same fit share it
instead of recomputing it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keelson.functions.columns import binary_label
from keelson.operators.indexing import apply_indexes, fit_indexes
from keelson.operators.linear import (
    FitResult,
    GradientDescent,
    candidate_cell_counts,
    fit_gradient_descent,
    packed_rows,
    prepare_design,
    score,
)
from keelson.operators.layout import spread
from keelson.operators.quality import dedupe, first_failure, nan_in, null_in
from keelson.operators.selection import binary_cell_metrics
from keelson.operators.splits import hash_split
from keelson.session import fresh_path, input_state
from keelson.sources.models import LinearModel
from keelson.sources.parquet import ensure_absent, write_new
from keelson.sources.tables import CATEGORY_FIELDS, CLASS_FIELD, NUMERIC_FIELDS, read_table

INDEXED_FIELDS = CATEGORY_FIELDS + [CLASS_FIELD]
INDEX_COLUMNS = [f"{c}_index" for c in CATEGORY_FIELDS]
# Feature order of every model trained on connections: c4..c40, then the three category indexes.
FEATURES = NUMERIC_FIELDS + INDEX_COLUMNS
MODEL_TABLE_COLUMNS = ["conn_id", "label"] + FEATURES
# Columns of the records that are stored beside the model table's own, so that no job has to join them again.
RECORD_COLUMNS = ["captured_at", *CATEGORY_FIELDS, CLASS_FIELD]

DEFAULT_LOGISTIC = GradientDescent(loss="logistic", penalty="l2", reg_param=0.00001, num_iterations=100)
DEFAULT_SVM = GradientDescent(loss="hinge", penalty="l2", reg_param=0.1, num_iterations=10)
# The logistic grid: regParam 0.00001 (outer loop) with 100 and 200 iterations (inner loop).
LOGISTIC_GRID = [GradientDescent(reg_param=0.00001, num_iterations=t) for t in (100, 200)]
# The SVM grid: regParam 0.1 with 10 and 20 iterations.
SVM_GRID = [GradientDescent(loss="hinge", reg_param=0.1, num_iterations=t) for t in (10, 20)]


def training_reason():
    """Why a record cannot be used for training, or null: categories, then nulls, then NaN."""
    return first_failure(
        [
            (null_in(CATEGORY_FIELDS), "null_category"),
            (null_in(NUMERIC_FIELDS), "null_feature"),
            (nan_in(NUMERIC_FIELDS), "nan_feature"),
        ]
    )


@dataclass(frozen=True)
class PreparedConnections:
    """A prepared connection dataset: model table, quarantine and category indexes under one folder."""

    path: str
    schema: StructType

    @property
    def model_table_path(self) -> str:
        return f"{self.path}/model_table"

    @property
    def quarantine_path(self) -> str:
        return f"{self.path}/quarantine"

    @property
    def indexes_path(self) -> str:
        return f"{self.path}/indexes"

    def model_table(self, spark: SparkSession, *kept: str) -> DataFrame:
        """The model table, followed by columns that were ``kept`` from the records."""
        return spark.read.schema(self.schema).parquet(self.model_table_path).select(*MODEL_TABLE_COLUMNS, *kept)

    def indexes(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.indexes_path)

    def quarantine(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.quarantine_path)


def encode_model_rows(accepted: DataFrame, indexes: DataFrame, key: list[str], keep: Sequence[str] = ()) -> DataFrame:
    """Model-table rows: key, label, c4..c40 as doubles, the three category indexes and the columns to ``keep``."""
    indexed = apply_indexes(accepted, indexes, CATEGORY_FIELDS)
    return indexed.select(
        *key,
        binary_label(F.col(CLASS_FIELD)).alias("label"),
        *[F.col(c).cast("double").alias(c) for c in NUMERIC_FIELDS],
        *INDEX_COLUMNS,
        *keep,
    )


def prepare_records(
    spark: SparkSession, records: DataFrame, path: str, key: list[str], overwrite: bool = False, distinct: bool = True, keep: Sequence[str] = (), split: bool = False
) -> PreparedConnections:
    """Curate connection rows into a model table under ``path``.

    Copies of a key count once (when ``distinct``); records with a null
    category or a null or NaN numeric field go to the quarantine with their
    reason; c1, c2, c3 and c41 are indexed over the remaining records; the
    model table, with the columns to ``keep``, and the indexes are written next
    to the quarantine. With ``split`` it also has ``u`` and ``side`` of the hash
    split, and a folder for each side, so that a step that needs one side reads no
    other. An existing ``path`` fails unless ``overwrite`` is asked.
    """
    ensure_absent(spark, path, overwrite)
    rows = dedupe(records, key) if distinct else records
    checked = rows.withColumn("reason", training_reason())
    # Three steps read these rows. As Parquet they take a tenth of the room that they would take in memory.
    checked = spark.read.schema(checked.schema).parquet(write_new(checked, fresh_path(spark, "checked-records")))
    write_new(checked.where(F.col("reason").isNotNull()), f"{path}/quarantine", overwrite)
    accepted = checked.where(F.col("reason").isNull()).drop("reason")
    write_new(fit_indexes(accepted, INDEXED_FIELDS).coalesce(1), f"{path}/indexes", overwrite)
    encoded = encode_model_rows(accepted, spark.read.parquet(f"{path}/indexes"), key, keep)
    if split:
        encoded = hash_split(encoded, *key)
    prepared = PreparedConnections(path, encoded.schema)
    write_new(encoded, prepared.model_table_path, overwrite, ["side"] if split else [])
    return prepared


# ------------------------------------------------------------ per-session reuse

_PREPARED: dict[tuple, PreparedConnections] = {}
_PACKED: dict[tuple, RDD] = {}
_RUNS: dict[tuple, dict] = {}
_BEST: dict[tuple, tuple[LinearModel, str]] = {}


def records(spark: SparkSession, base: str) -> DataFrame:
    """conn_records with its declared schema."""
    return read_table(spark, base, "conn_records")


def distinct_records(spark: SparkSession, base: str) -> DataFrame:
    """conn_records with each re-delivered conn_id once."""
    return dedupe(records(spark, base), ["conn_id"])


def connections(spark: SparkSession, base: str) -> PreparedConnections:
    """The prepared connection dataset for ``base``, prepared once per application into the work folder."""
    raw = records(spark, base)
    key = input_state(spark, raw)
    if key not in _PREPARED:
        _PREPARED[key] = prepare_records(spark, raw, fresh_path(spark, "connections"), ["conn_id"], keep=RECORD_COLUMNS, split=True)
    return _PREPARED[key]


def split_table(spark: SparkSession, base: str, *kept: str) -> DataFrame:
    """Model table with ``u`` and ``side`` from the conn_id hash split (salt 11, 80/20), and some of ``RECORD_COLUMNS``."""
    return connections(spark, base).model_table(spark, "u", "side", *kept)


def design(spark: SparkSession, base: str, side: str = "train", splitter=hash_split) -> DataFrame:
    """The rows of one split side as the trainer takes them."""
    rows = split_table(spark, base) if splitter is hash_split else splitter(connections(spark, base).model_table(spark), "conn_id")
    rows = rows.where(F.col("side") == side)
    return prepare_design(spread(rows, "conn_id"), FEATURES, "label")


def packed_design(spark: SparkSession, base: str, side: str = "train", splitter=hash_split) -> RDD:
    """The rows of ``design`` in compact blocks; cached once and shared by every fit and evaluation."""
    key = (connections(spark, base).path, side, splitter.__name__)
    if key not in _PACKED:
        _PACKED[key] = packed_rows(design(spark, base, side, splitter), len(FEATURES)).persist(StorageLevel.MEMORY_AND_DISK)
    return _PACKED[key]


def release(spark: SparkSession, base: str) -> None:
    """Drop the cached training rows of ``base``."""
    prepared = connections(spark, base)
    for key in [k for k in _PACKED if k[0] == prepared.path]:
        _PACKED.pop(key).unpersist()


def fit(spark: SparkSession, base: str, specs: list[GradientDescent], side: str = "train", splitter=hash_split) -> list[FitResult]:
    """Fit candidates on one split side; runs are kept, so later requests continue them."""
    prepared = connections(spark, base)
    state = _RUNS.setdefault((prepared.path, side, splitter.__name__), {})
    rows, packed = design(spark, base, side, splitter), packed_design(spark, base, side, splitter)
    return fit_gradient_descent(rows, FEATURES, "label", specs, cached=True, state=state, packed=packed)


def default_weights(spark: SparkSession, base: str) -> np.ndarray:
    """Weights of logistic gradient descent with reg 0.00001 and 100 iterations on the training rows."""
    return fit(spark, base, [DEFAULT_LOGISTIC])[0].weights


def scored_test(spark: SparkSession, base: str, weights=None, kept: Sequence[str] = ()) -> DataFrame:
    """Test rows scored with ``weights`` (default: logistic gradient descent, reg 0.00001, 100 iterations)."""
    w = default_weights(spark, base) if weights is None else weights
    test = split_table(spark, base, *kept).where(F.col("side") == "test")
    return score(test, FEATURES, w).select("conn_id", "margin", "prediction", "label", *kept)


def evaluate_candidates(spark: SparkSession, base: str, specs: list[GradientDescent], side: str = "test", splitter=hash_split) -> DataFrame:
    """One row per candidate (in the order given) with its test cells and metrics, from one pass over the test rows."""
    fitted = fit(spark, base, specs, splitter=splitter)
    w = np.vstack([r.weights for r in fitted])
    cells = candidate_cell_counts(packed_design(spark, base, side, splitter), w)
    rows = [
        (i + 1, s.loss, s.penalty, float(s.reg_param), int(s.num_iterations), *map(int, c))
        for i, (s, c) in enumerate(zip(specs, cells))
    ]
    schema = "position int, loss string, penalty string, reg_param double, num_iterations int, tn long, fp long, fn long, tp long"
    return binary_cell_metrics(spark.createDataFrame(rows, schema))


def best_model(spark: SparkSession, base: str) -> tuple[LinearModel, str]:
    """Sweep the logistic grid, keep the best candidate (ties to the later one) and save it once.

    Returns the model and the folder it was saved to.
    """
    prepared = connections(spark, base)
    if prepared.path not in _BEST:
        metrics = evaluate_candidates(spark, base, LOGISTIC_GRID).collect()
        best = max(metrics, key=lambda r: (r.w_precision, r.position))
        spec = LOGISTIC_GRID[best.position - 1]
        [result] = fit(spark, base, [spec])
        model = LinearModel(
            features=FEATURES,
            weights=result.weights,
            intercept=0.0,
            kind="logistic",
            loss=spec.loss,
            penalty=spec.penalty,
            reg_param=spec.reg_param,
            num_iterations=spec.num_iterations,
            w_precision=best.w_precision,
            w_recall=best.w_recall,
            indexes=prepared.indexes(spark),
        )
        path = model.save(spark, fresh_path(spark, "connection-model"))
        _BEST[prepared.path] = (model, path)
    return _BEST[prepared.path]
