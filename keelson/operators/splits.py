"""Splits and samples defined by hashes of row keys.

A row's side depends only on its key (and a salt standing for the seed), so
a split is the same under any partitioning, on any cluster size and in any
re-run, and a lost executor recomputes exactly the rows it lost. None of
these operators shuffles; ``take_sample`` and ``spot_check_draws`` keep only
the best candidates per task before merging.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.functions.columns import hash_uniform, salted_uniform

SPLIT_SALT = "11"
TRAIN_FRACTION = 0.8


def hash_split(df: DataFrame, key: str, salt: str = SPLIT_SALT, train_fraction: float = TRAIN_FRACTION) -> DataFrame:
    """Add ``u`` (the key's hash draw) and ``side``: 'train' when u < train_fraction, else 'test'."""
    u = salted_uniform(salt, key)
    return df.withColumn("u", u).withColumn(
        "side", F.when(F.col("u") < F.lit(train_fraction), F.lit("train")).otherwise(F.lit("test"))
    )


def three_way_split(
    df: DataFrame, key: str, salt: str = SPLIT_SALT, train_fraction: float = 0.6, validation_fraction: float = 0.2
) -> DataFrame:
    """Add ``u`` and ``side``: 'train', 'validation' or 'test' by consecutive ranges of u."""
    u = salted_uniform(salt, key)
    cut = train_fraction + validation_fraction
    side = (
        F.when(F.col("u") < F.lit(train_fraction), F.lit("train"))
        .when(F.col("u") < F.lit(cut), F.lit("validation"))
        .otherwise(F.lit("test"))
    )
    return df.withColumn("u", u).withColumn("side", side)


def content_split(df: DataFrame, content: Column, salt: str = SPLIT_SALT, train_fraction: float = TRAIN_FRACTION) -> DataFrame:
    """Split keyless rows by a hash of their content: identical content always lands on the same side."""
    u = hash_uniform(F.concat(F.lit(f"{salt}:"), content))
    return df.withColumn("u", u).withColumn(
        "side", F.when(F.col("u") < F.lit(train_fraction), F.lit("train")).otherwise(F.lit("test"))
    )


def random_split(df: DataFrame, train_fraction: float = TRAIN_FRACTION, seed: int | None = None) -> DataFrame:
    """Add ``side`` drawn at random per row (no seed by default, so runs differ).

    Each row gets exactly one side, so the parts are disjoint and complete.
    Use the hash splits when the split must be reproducible.
    """
    draw = F.rand(seed) if seed is not None else F.rand()
    return df.withColumn("side", F.when(draw < F.lit(train_fraction), F.lit("train")).otherwise(F.lit("test")))


def take_sample(df: DataFrame, key: str, n: int = 1, salt: str = "sample") -> DataFrame:
    """The ``n`` rows with the smallest hash draw ``v`` (ties to the smaller key), without replacement.

    Planned as a top-k: each task keeps its ``n`` best rows and only those are merged.
    """
    v = hash_uniform(F.concat(F.lit(f"{salt}:"), F.col(key).cast("string")))
    return df.withColumn("v", v).orderBy(F.col("v"), F.col(key)).limit(n)


def spot_check_draws(df: DataFrame, key: str, carry: list[str], draws: int = 11, salt: str = "spot") -> DataFrame:
    """Independent one-row draws: draw d picks the row with the smallest hash of ``'<salt><d>:' || key``.

    All draws are answered by one aggregation (a min per draw over structs
    ordered by draw value, then key), so the input is read once and each task
    sends only one candidate per draw. A row may win several draws.
    """
    aggs = []
    for d in range(draws):
        v = hash_uniform(F.concat(F.lit(f"{salt}{d}:"), F.col(key).cast("string")))
        aggs.append(F.min(F.struct(v.alias("v"), F.col(key).alias(key), *[F.col(c) for c in carry])).alias(f"d{d}"))
    wide = df.agg(*aggs)
    entries = [F.struct(F.lit(d).alias("draw"), F.col(f"d{d}").alias("pick")) for d in range(draws)]
    picked = wide.select(F.explode(F.array(*entries)).alias("e"))
    return picked.select(F.col("e.draw").alias("draw"), F.col(f"e.pick.{key}").alias(key), *[F.col(f"e.pick.{c}").alias(c) for c in carry])
