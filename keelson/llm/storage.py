"""Intermediate tables in the shared work folder, so that a lost executor costs a re-read and not a recomputation."""

from __future__ import annotations

from pyspark.sql import DataFrame

from keelson.session import fresh_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new folder under the work root and return a scan of it."""
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
