"""LIBSVM lines (``label index:value ...``): parsing with validation, and writing for Spark's LIBSVM reader.

Parsing is one projection over the lines. Spark ML's own ``libsvm`` data
source is what turns valid rows into sparse vectors for training: rows are
written back as normalized LIBSVM text and read with ``numFeatures`` fixed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

NUM_FEATURES = 3200
NUMBER = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
ENTRY = rf"(?<= )([+-]?[0-9]+):({NUMBER})(?= |\z)"


def parse_libsvm(lines: DataFrame, num_features: int = NUM_FEATURES) -> DataFrame:
    """One row per non-blank, non-comment line: line_id, status, label, indices (0-based), values.

    Status is 'bad_token' when the label or a value is not a finite decimal
    number or a further token is not ``index:value``, else 'bad_index' when an
    index is below 1 or above ``num_features``, else 'bad_order' when the indices
    are not strictly ascending, else 'ok'. Bad rows carry null label, indices and values.

    Indices and values are pulled out of the text with regular expressions
    and checked with array functions, all in generated code; the line is
    never exploded into one row per entry.
    """
    line = F.col("line")
    kept = lines.where((F.trim(line) != "") & ~line.startswith("#"))
    text = F.trim(line)
    parsed = kept.select(
        "line_id",
        (F.size(F.split(text, " +")) - 1).alias("__tokens"),
        F.regexp_extract(text, rf"^({NUMBER})(?: |\z)", 1).try_cast("double").alias("__label"),
        F.regexp_extract_all(text, F.lit(ENTRY), 1).try_cast("array<int>").alias("__idx"),
        F.regexp_extract_all(text, F.lit(ENTRY), 2).cast("array<double>").alias("__val"),
    )
    idx, infinite = F.col("__idx"), F.lit(float("inf"))
    numbers = F.concat(F.array("__label"), "__val")
    bad_token = F.col("__label").isNull() | (F.size("__val") != F.col("__tokens")) | (F.array_max(numbers) == infinite) | (F.array_min(numbers) == -infinite)
    bad_index = idx.isNull() | (F.size(F.array_compact(idx)) != F.size(idx)) | (F.array_min(idx) < 1) | (F.array_max(idx) > num_features)
    bad_order = F.array_sort(F.array_distinct(idx)) != idx
    status = F.when(bad_token, F.lit("bad_token")).when(bad_index, F.lit("bad_index")).when(bad_order, F.lit("bad_order")).otherwise(F.lit("ok"))
    checked = parsed.withColumn("status", status)
    ok = F.col("status") == "ok"
    return checked.select(
        "line_id",
        "status",
        F.when(ok, F.col("__label")).alias("label"),
        F.when(ok, F.transform(idx, lambda i: i - 1)).alias("indices"),
        F.when(ok, F.col("__val")).alias("values"),
    )


def to_libsvm_text(rows: DataFrame, label: str = "label") -> DataFrame:
    """Rows (label, indices 0-based, values) as LIBSVM text lines with 1-based indices."""
    pairs = F.transform(F.arrays_zip("indices", "values"), lambda p: F.concat_ws(":", (p["indices"] + 1).cast("string"), p["values"].cast("string")))
    return rows.select(F.concat_ws(" ", F.col(label).cast("string"), F.array_join(pairs, " ")).alias("value"))


def write_and_read_libsvm(spark: SparkSession, rows: DataFrame, path: str, num_features: int = NUM_FEATURES) -> DataFrame:
    """Write rows as LIBSVM text to ``path`` and read them back as (label, features sparse vector)."""
    to_libsvm_text(rows).write.mode("errorifexists").text(path)
    return spark.read.format("libsvm").option("numFeatures", str(num_features)).load(path)
