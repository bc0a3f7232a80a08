"""Category indexes: rank each value of a text column by descending frequency.

``fit_indexes`` counts every (column, value) pair in one pass: the columns are
stacked into one long (column, value) relation, so several columns share a
single scan and a single shuffle with map-side partial counts. A hot value
collapses to one row per map task before the shuffle, so skew does not reach
the reducers. The rank window runs over the count table, which has one row
per distinct value, never over row-level data.

``apply_indexes`` attaches the indexes with one equi-join per column. Spark
broadcasts the values of a column when their bytes are few, so a column with a
handful of hot values is never shuffled on them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def stack_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Long form (column, value) of ``columns``; null values are dropped."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns])
    return df.select(F.explode(pairs).alias("p")).select("p.column", "p.value").where(F.col("value").isNotNull())


def rank_counts(counts: DataFrame) -> DataFrame:
    """Add ``index`` to a (column, value, n) table: rank by descending n from 0.0, ties to the smaller value.

    Spark orders strings by their UTF-8 bytes, which is the binary order the
    tie rule asks for.
    """
    w = Window.partitionBy("column").orderBy(F.desc("n"), F.asc("value"))
    return counts.withColumn("index", (F.row_number().over(w) - 1).cast("double"))


def fit_indexes(df: DataFrame, columns: list[str]) -> DataFrame:
    """Fit frequency indexes of ``columns`` over ``df``: rows (column, value, n, index)."""
    counts = stack_columns(df, columns).groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    return rank_counts(counts).select("column", "value", "n", "index")


def apply_indexes(
    df: DataFrame,
    indexes: DataFrame,
    columns: list[str],
    suffix: str = "_index",
    how: str = "left",
) -> DataFrame:
    """Add ``<column><suffix>`` for each of ``columns``, looked up in a fitted index table.

    With ``how='left'`` an unseen or null value gets a null index; with
    ``how='inner'`` such rows are dropped.
    """
    lookup = indexes.select("column", "value", "index")
    out = df
    for c in columns:
        one = lookup.where(F.col("column") == c).select(
            F.col("value").alias(f"__v_{c}"), F.col("index").alias(f"{c}{suffix}")
        )
        out = out.join(one, out[c] == one[f"__v_{c}"], how).drop(f"__v_{c}")
    return out
