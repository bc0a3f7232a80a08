"""Uniform shuffling of documents into shards whose row counts are at most one apart."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructType

ROWS_PER_CELL = 5_000
INNER = ("__shard", "__key")


def hypergeometric(rng: np.random.Generator, good: int, total: int, drawn: int) -> int:
    """How many of ``drawn`` items, taken without replacement out of ``total``, are among the ``good`` ones.

    NumPy draws from fewer than 10^9 items only. Beyond, the distribution is inverted
    around its mode from exact ratios of neighbouring probabilities.
    """
    if total < 10**9:
        return int(rng.hypergeometric(good, total - good, drawn))
    low, high = max(0, drawn - (total - good)), min(drawn, good)
    if low == high:
        return low
    mode = min(high, max(low, (drawn + 1) * (good + 1) // (total + 2)))
    spread = int(9 * np.sqrt(drawn * (good / total) * (1 - good / total)) + 40)
    first, last = max(low, mode - spread), min(high, mode + spread)
    k = np.arange(first, last, dtype=float)
    steps = np.log((good - k) * (drawn - k)) - np.log((k + 1) * (total - good - drawn + k + 1))
    weight = np.concatenate(([0.0], np.cumsum(steps)))
    chance = np.cumsum(np.exp(weight - weight.max()))
    return first + int(np.searchsorted(chance, rng.random() * chance[-1], side="right").clip(0, last - first))


def shard_counts(before: np.ndarray, part: int, shards: int, seed: int) -> np.ndarray:
    """How many rows of one partition go to each shard, as in a uniform shuffle into shards of fixed sizes.

    ``before`` holds the number of rows ahead of every partition, and the total. The
    counts of all partitions form a matrix that is never held as a whole: its
    partitions are halved until ``part`` is left, and each halving draws how much of
    every shard the first half fills. The draws depend on the halves and ``seed``
    alone, so all partitions find counts that fit together.
    """
    low, high, total = 0, len(before) - 1, int(before[-1])
    free = [total // shards + (j < total % shards) for j in range(shards)]
    while high - low > 1:
        middle = (low + high) // 2
        rng = np.random.default_rng([seed, low, high])
        room, left = int(before[high] - before[low]), int(before[middle] - before[low])
        first = []
        for size in free:
            first.append(hypergeometric(rng, size, room, left))
            room, left = room - size, left - first[-1]
        if part < middle:
            high, free = middle, first
        else:
            low, free = middle, [size - n for size, n in zip(free, first, strict=True)]
    return np.array(free, dtype=np.int64)


def shuffle_into_shards(docs: DataFrame, shards: int, seed: int = 0, rows_per_cell: int = ROWS_PER_CELL) -> DataFrame:
    """``docs`` with ``shard`` (from 0) and ``slot``, the row's place in its shard (from 0, without gaps).

    Every assignment of rows to shards and slots is equally likely, and shard
    sizes differ by one row at most. All rows count, whatever their nulls or
    repetitions; existing columns named shard or slot are replaced. An empty table
    stays empty.

    ``docs`` must read stored files, so that a partition read again holds the same
    rows in the same order. Partition sizes are counted first (8 bytes for each,
    broadcast). Each task draws its own counts per shard and permutes its rows over
    them, one exchange moves the rows, and they are permuted again where they
    arrive: within cells, equal ranges of a random key, of about ``rows_per_cell``
    rows each.
    """
    docs = docs.drop("shard", "slot", *INNER)
    spark = docs.sparkSession
    sizes = {r["part"]: r["count"] for r in docs.groupBy(F.spark_partition_id().alias("part")).count().collect()}
    before = np.cumsum([0] + [sizes.get(part, 0) for part in range(max(sizes, default=0) + 1)])
    sent = spark.sparkContext.broadcast(before)
    cells = max(1, -(-int(before[-1]) // (shards * rows_per_cell)))

    def permute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, at = TaskContext.get().partitionId(), 0
        rng = np.random.default_rng([seed, part])
        counts = shard_counts(sent.value, part, shards, seed) if part < len(sent.value) - 1 else 0
        to = rng.permutation(np.repeat(np.arange(shards, dtype=np.int32), counts))
        keys = rng.random(len(to))
        for batch in batches:
            span = slice(at, at + batch.num_rows)
            at = span.stop
            if at > len(to):
                break
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(to[span]), pa.array(keys[span])], [*batch.schema.names, *INNER])
        if at != len(to):
            raise RuntimeError("a partition changed between two reads; store the documents before sharding them")

    def placed(rows: DataFrame) -> DataFrame:
        schema = StructType([*rows.schema.fields]).add(INNER[0], IntegerType()).add(INNER[1], DoubleType())
        return rows.mapInArrow(permute, schema).withColumn("__cell", F.floor(F.col("__key") * cells))

    per_cell = placed(docs.select(F.lit(1).alias("row"))).groupBy("__shard", "__cell").count()
    before = F.sum("count").over(Window.partitionBy("__shard").orderBy("__cell")) - F.col("count")
    starts = per_cell.select("__shard", "__cell", before.alias("__start"))
    within = F.row_number().over(Window.partitionBy("__shard", "__cell").orderBy("__key")) - 1
    moved = placed(docs).join(starts, ["__shard", "__cell"]).withColumn("slot", F.col("__start") + within)
    return moved.withColumn("shard", F.col("__shard")).select(*docs.columns, "shard", "slot")
