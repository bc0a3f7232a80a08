"""Feature operators: projections, dense assembly, one-hot blocks, scaling and column profiles.

All of them are single projections or single aggregations, so they run inside
generated code and need at most one pass over the rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def without_nan(c: Column | str) -> Column:
    """The column with NaN turned into null, so aggregates skip both."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(col), col)


def cast_project(df: DataFrame, keep: list[str], numeric: list[str]) -> DataFrame:
    """Keep ``keep`` as they are and ``numeric`` as doubles; every other column is dropped."""
    return df.select(*keep, *[F.col(c).cast("double").alias(c) for c in numeric])


def assemble(features: list[str]) -> Column:
    """A dense ``array<double>`` of the feature columns, in the order given."""
    return F.array(*[F.col(f).cast("double") for f in features])


def one_hot_block(index_col: str, categories: int) -> Column:
    """``categories - 1`` indicators of an index column; the last category is all zeros."""
    width = categories - 1
    if width <= 0:
        return F.array().cast("array<double>")
    idx, zero = F.col(index_col).cast("int"), F.lit(0.0)
    ones = F.concat(F.array_repeat(zero, idx), F.array(F.lit(1.0)), F.array_repeat(zero, F.lit(width - 1) - idx))
    return F.when(idx < width, ones).otherwise(F.array_repeat(zero, width))


def one_hot_features(numeric: list[str], blocks: list[tuple[str, int]]) -> Column:
    """Numeric features followed by one one-hot block per (index column, category count)."""
    return F.concat(assemble(numeric), *[one_hot_block(c, k) for c, k in blocks])


def column_stddevs(df: DataFrame, features: list[str]) -> list[float | None]:
    """Sample standard deviation of each feature in one aggregation (d numbers reach the driver)."""
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("v")) for f in features])
    long = df.select(F.explode(pairs).alias("p")).select("p.feature", "p.v")
    found = {r.feature: r.s for r in long.groupBy("feature").agg(F.stddev_samp("v").alias("s")).collect()}
    return [found.get(f) for f in features]


def scaled_features(features: list[str], stddevs: list[float | None]) -> list[Column]:
    """x_j / s_j for each feature, or 0.0 where s_j is 0 or undefined. Values are not centred."""
    out = []
    for f, s in zip(features, stddevs):
        if s is None or s == 0.0 or s != s:
            out.append(F.lit(0.0).alias(f))
        else:
            out.append((F.col(f).cast("double") / F.lit(float(s))).alias(f))
    return out


@dataclass(frozen=True)
class Scaling:
    """Centres and scales of features; a feature with scale 0.0 counts as 0.0."""

    centers: tuple[float, ...]
    scales: tuple[float, ...]

    def columns(self, features: list[str]) -> list[Column]:
        """The scaled features under their own names."""
        out = []
        for f, center, scale in zip(features, self.centers, self.scales, strict=True):
            x = F.col(f).cast("double")
            # Null and NaN stay what they are, so that later checks find them.
            out.append(((x - F.lit(center)) / F.lit(scale) if scale else x * F.lit(0.0)).alias(f))
        return out


def moments_by_part(df: DataFrame, features: list[str], part: str) -> dict[int, tuple[int, np.ndarray, np.ndarray]]:
    """Rows, means and population variances of ``features`` for each value of ``part``, in one aggregation."""
    pairs = F.array(*[F.struct(F.lit(i).alias("i"), F.col(f).cast("double").alias("v")) for i, f in enumerate(features)])
    long = df.select(part, F.explode(pairs).alias("p")).groupBy(part, "p.i").agg(F.count("*").alias("n"), F.avg("p.v").alias("mean"), F.var_pop("p.v").alias("var"))
    out: dict[int, tuple[int, np.ndarray, np.ndarray]] = {}
    for r in long.collect():
        _, mean, var = out.setdefault(r[part], (r["n"], np.zeros(len(features)), np.zeros(len(features))))
        mean[r["i"]], var[r["i"]] = r["mean"], r["var"]
    return out


def pooled_stddevs(moments: dict[int, tuple[int, np.ndarray, np.ndarray]], parts: tuple[int, ...], width: int) -> tuple[float, ...]:
    """Sample standard deviation of each feature over the rows of several ``parts`` together; 0.0 for fewer than two rows."""
    n, mean, squares = 0, np.zeros(width), np.zeros(width)
    for m, part_mean, part_var in (moments[p] for p in parts if p in moments):
        apart = part_mean - mean
        squares += m * part_var + apart**2 * n * m / (n + m)
        mean, n = mean + apart * m / (n + m), n + m
    return tuple(np.sqrt(squares / (n - 1)).tolist()) if n > 1 else (0.0,) * width


def standard_scaling(df: DataFrame, features: list[str]) -> Scaling:
    """The means and sample standard deviations of ``features``."""
    moments = moments_by_part(df.withColumn("__all", F.lit(0)), features, "__all")
    means = moments[0][1].tolist() if moments else [0.0] * len(features)
    return Scaling(tuple(means), pooled_stddevs(moments, (0,), len(features)))


def stack_values(df: DataFrame, features: list[str]) -> DataFrame:
    """Long form (feature, v) of numeric columns as doubles, NaN turned into null."""
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), without_nan(F.col(f).cast("double")).alias("v")) for f in features])
    return df.select(F.explode(pairs).alias("p")).select("p.feature", "p.v")


def feature_summary(df: DataFrame, features: list[str]) -> DataFrame:
    """Per feature: n (non-null, non-NaN), nulls (null or NaN), mean, sample stddev, min, max.

    The columns are stacked into (feature, value) pairs and grouped by
    feature: six aggregates in generated code instead of six per column in
    one operator, and each task sends one partial row per feature.
    """
    long = stack_values(df, features)
    return long.groupBy("feature").agg(
        F.count("v").alias("n"),
        F.sum(F.when(F.col("v").isNull(), 1).otherwise(0)).cast("bigint").alias("nulls"),
        F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("stddev"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
    )


def approx_quantiles(
    df: DataFrame, features: list[str], probabilities: list[float], accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles of each feature, ignoring null and NaN: rows (feature, q, value).

    ``percentile_approx`` keeps a bounded sketch per feature and task and
    merges the sketches, so the cost is one pass whatever the row count. The
    rank error is at most ``1 / accuracy`` of the non-null count.
    """
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    per_feature = stack_values(df, features).groupBy("feature").agg(F.percentile_approx("v", probs, accuracy).alias("values"))
    pairs = F.arrays_zip(probs.alias("q"), F.col("values").alias("value"))
    return per_feature.select("feature", F.explode(pairs).alias("p")).select(
        "feature", F.col("p.q").alias("q"), F.col("p.value").alias("value")
    )
