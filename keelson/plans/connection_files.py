"""From a folder of connection CSV files to a saved model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.operators.splits import content_split
from keelson.operators.sweeps import explore
from keelson.plans import connections as conn
from keelson.session import fresh_path
from keelson.sources.connection_lines import content, load_lines
from keelson.sources.parquet import ensure_absent, write_new
from keelson.sources.text_files import land_lines


def train_from_files(spark: SparkSession, folder: str, path: str | None = None, overwrite: bool = False) -> DataFrame:
    """Train on every headerless CSV file below ``folder``: one row per candidate of the logistic grid, with its rank.

    ``path`` (by default a new folder) then holds ``model``, the best candidate with its category indexes;
    ``rejected_lines`` with a reason each; ``lines``; and ``prepared``, the model table. If
    it exists the job fails before reading, unless ``overwrite`` is asked.

    Equal lines are separate records on the same side of the split, whatever file they
    are in and whether they end in a carriage return.
    """
    target = path or fresh_path(spark, "model-from-files")
    ensure_absent(spark, target, overwrite)
    lines = land_lines(spark, folder, f"{target}/lines", overwrite).withColumnRenamed("file", "drop_file")
    good, bad = load_lines(content_split(lines, content(F.col("line"))), ["drop_file", "line_no", "side"])
    write_new(bad, f"{target}/rejected_lines", overwrite)
    prepared = conn.prepare_records(spark, good, f"{target}/prepared", ["drop_file", "line_no", "side"], overwrite, distinct=False)
    rows = spark.read.parquet(prepared.model_table_path)
    train, test = (rows.where(F.col("side") == side) for side in ("train", "test"))
    results, best = explore(train, test, conn.FEATURES, "label", conn.LOGISTIC_GRID, indexes=prepared.indexes(spark))
    best.save(spark, f"{target}/model", overwrite)
    n = F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")
    return results.select("reg_param", "num_iterations", "training_rows", n.alias("test_rows"), "w_recall", "w_precision", "rank")
