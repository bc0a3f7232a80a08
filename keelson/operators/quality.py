"""Data-quality operators: de-duplication, record validation and duplicate profiles.

Grouping by a record's whole content is a shuffle on that content; these
aggregations combine map-side first, so a content repeated a million times
reaches its reducer as one partial row per task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.functions.columns import binary_label
from keelson.operators.layout import spread
from keelson.session import fresh_path
from keelson.sources.parquet import write_new

# Rows that a task of ``dedupe`` sorts; wide ones then still fit in its memory.
SORTED_ROWS = 250_000
# The most repeated keys that are sent to all tasks, and how many rows there must be for each.
SENT_KEYS = 2_000_000
ROWS_PER_SENT_KEY = 20
# How many times an even share of the rows one task may get by the layout of the input.
UNEVEN = 2


def dedupe(df: DataFrame, key: list[str]) -> DataFrame:
    """One row per key. Copies of a key must be identical, so which copy survives does not matter.

    Rows are dealt by key to as many tasks as their number asks for, each of which sorts its share once.
    In a table too large for one round of such tasks the keys are counted first. If few of them
    repeat, only the rows that hold these are dealt and sorted, and all others stay where they are.
    They do not stay if they lie in a few large pieces, such as Parquet files of one row group, as most cores would then be idle.
    """
    spark, cores = df.sparkSession, df.sparkSession.sparkContext.defaultParallelism
    pieces = df.groupBy(F.spark_partition_id()).agg(F.count(F.lit(1)).alias("n"))
    rows, largest = pieces.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.max("n"), F.lit(0))).first()
    if rows <= cores * SORTED_ROWS or largest * cores > UNEVEN * rows:
        return _sorted_once(df, key, rows)
    counts = _dealt(df.select(*key), key, rows).groupBy(*key).agg(F.count(F.lit(1)).alias("__n"))
    repeated = spark.read.schema(counts.schema).parquet(write_new(counts.where("__n > 1"), fresh_path(spark, "repeated-keys")))
    keys, copies = repeated.agg(F.count(F.lit(1)), F.coalesce(F.sum("__n"), F.lit(0))).first()
    if keys > SENT_KEYS or keys * ROWS_PER_SENT_KEY > rows:
        return _sorted_once(df, key, rows)
    sent = F.broadcast(repeated.select(*[F.col(k).alias(f"__key_{k}") for k in key]))
    same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"__key_{k}")) for k in key])
    dealt = spread(df, *key)
    return dealt.join(sent, same, "left_anti").unionByName(_sorted_once(dealt.join(sent, same, "left_semi"), key, copies))


def _sorted_once(df: DataFrame, key: list[str], rows: int) -> DataFrame:
    """The first row of each key, by sorting the given number of ``rows``."""
    copy = F.row_number().over(Window.partitionBy(*key).orderBy(*key))
    return _dealt(df, key, rows).withColumn("__copy", copy).where("__copy = 1").drop("__copy")


def _dealt(df: DataFrame, key: list[str], rows: int) -> DataFrame:
    """The given number of ``rows``, dealt by key to so many tasks that none holds many more than ``SORTED_ROWS`` keys."""
    return df.repartition(max(df.sparkSession.sparkContext.defaultParallelism, -(-rows // SORTED_ROWS)), *key)


def first_failure(checks: list[tuple[Column, str]]) -> Column:
    """The reason of the first failing check, or null when all pass."""
    out = None
    for cond, reason in checks:
        out = F.when(cond, F.lit(reason)) if out is None else out.when(cond, F.lit(reason))
    return out


def any_of(conds: list[Column]) -> Column:
    total = F.lit(False)
    for c in conds:
        total = total | F.coalesce(c, F.lit(False))
    return total


def null_in(columns: list[str]) -> Column:
    return any_of([F.col(c).isNull() for c in columns])


def nan_in(columns: list[str]) -> Column:
    return any_of([F.isnan(F.col(c).cast("double")) for c in columns])


def outside_unit(columns: list[str]) -> Column:
    return any_of([(F.col(c) < 0.0) | (F.col(c) > 1.0) for c in columns])


def content_key(columns: list[str]) -> Column:
    """A struct of the columns; grouping by it treats nulls as equal and NaN as equal to NaN."""
    return F.struct(*[F.col(c) for c in columns])


def copy_profile(df: DataFrame, content: list[str], by: str) -> DataFrame:
    """Per value of ``by``: records, distinct contents and the size of the largest group of copies."""
    groups = df.groupBy(F.col(by).alias(by), content_key(content).alias("__content")).agg(
        F.count(F.lit(1)).alias("copies")
    )
    return groups.groupBy(by).agg(
        F.sum("copies").cast("bigint").alias("records"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_contents"),
        F.max("copies").cast("bigint").alias("largest"),
    )


def conflicting_groups(df: DataFrame, features: list[str], key: str, label: str, side: str) -> DataFrame:
    """Groups of rows with equal features that hold both labels.

    Rows (min_<key>, n_normal, n_attack, sides): the smallest key, the counts
    of label 0.0 and 1.0 and the number of distinct split sides in the group.
    Only rows whose features have a hash that occurs with both labels are grouped by all features.
    """
    hashed = df.withColumn("__hash", F.xxhash64(*features))
    labels = hashed.groupBy("__hash").agg(F.min(label).alias("low"), F.max(label).alias("high"))
    grouped = hashed.join(labels.where("low < high"), "__hash", "left_semi").groupBy(content_key(features).alias("__features")).agg(
        F.min(key).alias(f"min_{key}"),
        F.sum(F.when(F.col(label) == 0.0, 1).otherwise(0)).cast("bigint").alias("n_normal"),
        F.sum(F.when(F.col(label) == 1.0, 1).otherwise(0)).cast("bigint").alias("n_attack"),
        F.when(F.min(side) == F.max(side), F.lit(1)).otherwise(F.lit(2)).alias("sides"),
    )
    return grouped.where((F.col("n_normal") > 0) & (F.col("n_attack") > 0)).drop("__features")


def class_distribution(df: DataFrame, cls: str, side: str) -> DataFrame:
    """Rows (class, side, label, n): counts per raw class (null is its own class) and split side."""
    return df.groupBy(F.col(cls).alias(cls), F.col(side).alias(side)).agg(F.count(F.lit(1)).alias("n")).withColumn(
        "label", binary_label(F.col(cls))
    ).select(cls, side, "label", "n")
