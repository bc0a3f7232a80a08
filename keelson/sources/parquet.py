"""Parquet model tables: a guarded writer and a reader that returns labeled examples."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.session import path_exists


def write_new(df: DataFrame, path: str, overwrite: bool = False, by: Sequence[str] = ()) -> str:
    """Write ``df`` as Parquet to ``path``, with a folder for each value of the columns ``by``.

    An existing location makes the write fail and stays as it was, unless
    ``overwrite`` is asked, which replaces it entirely.
    """
    mode = "overwrite" if overwrite else "errorifexists"
    df.write.mode(mode).partitionBy(*by).parquet(path)
    return path


def ensure_absent(spark: SparkSession, path: str, overwrite: bool) -> None:
    """Fail before writing anything when ``path`` exists and overwriting was not asked."""
    if not overwrite and path_exists(spark, path):
        raise FileExistsError(f"{path} already exists; pass overwrite=True to replace it")


def read_labeled(spark: SparkSession, path: str, key: list[str], features: list[str], label: str = "label") -> DataFrame:
    """Reload a written model table as (key..., label, features array<double>) in the given feature order."""
    df = spark.read.parquet(path)
    return df.select(*key, F.col(label).cast("double").alias("label"), F.array(*[F.col(f).cast("double") for f in features]).alias("features"))
