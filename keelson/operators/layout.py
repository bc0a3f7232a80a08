"""Partition layout helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Give a small input at least one partition per core, so CPU-bound work uses every core.

    A single-file table with one row group is read as one partition; parsing
    it or training on it would then run on one core. Inputs that already
    have a partition per core keep their layout, so large inputs never pay
    for this. With ``keys`` rows are placed by their hash, the same in every run.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, *keys) if keys else df.repartition(cores)
