"""What keeps the connection jobs within memory when their tables grow."""

import numpy as np
from pyspark.sql import functions as F

from keelson.operators import quality
from keelson.operators.features import one_hot_block
from keelson.operators.linear import candidate_cell_counts, packed_rows, prepare_design, row_count
from keelson.plans import connections
from keelson.sources.parquet import write_new


def test_packed_rows_are_small_and_count_like_the_table(spark):
    columns = [(F.col("id") % (i + 2)).cast("double").alias(f"x{i}") for i in range(20)]
    table = spark.range(4000).select(*columns, F.sqrt("id").alias("x20"), (F.col("id") % 2).alias("y"))
    design = prepare_design(table, [f"x{i}" for i in range(21)], "y")
    packed = packed_rows(design, 21)
    assert row_count(packed) == 4000
    assert sum(len(r["block"]) for r in packed.collect()) < 4000 * 21 * 8 / 3
    weights = np.random.default_rng(1).normal(size=(3, 21))
    x, y = (np.array(v) for v in zip(*((r["x"], r["y"]) for r in design.collect()), strict=True))
    hit = x @ weights.T > 0
    expected = np.column_stack([(~hit[y == 0]).sum(0), hit[y == 0].sum(0), (~hit[y == 1]).sum(0), hit[y == 1].sum(0)])
    assert np.array_equal(candidate_cell_counts(packed, weights), expected)


def test_copies_are_dropped_by_as_many_tasks_as_the_rows_need(spark, monkeypatch):
    monkeypatch.setattr(quality, "SORTED_ROWS", 10)
    rows = spark.range(300).select((F.col("id") % 150).alias("k"), F.when(F.col("id") % 150 > 0, "v").alias("v"))
    once = quality.dedupe(rows.union(spark.sql("select cast(null as bigint), 'n' from range(2)")), ["k"])
    assert once.rdd.getNumPartitions() == 31
    assert once.count() == 151


def test_only_rows_with_repeated_keys_are_moved(spark, monkeypatch):
    monkeypatch.setattr(quality, "SORTED_ROWS", 10)
    # Keys 40 to 49 occur twice, null 40 times.
    rows = spark.range(4000).select(F.when(F.col("id") >= 40, F.when(F.col("id") >= 3990, F.col("id") - 3950).otherwise(F.col("id"))).alias("k"))
    rows = rows.withColumn("part", F.lit("a")).repartition(2 * spark.sparkContext.defaultParallelism)
    for key in (["k"], ["part", "k"]):
        once = quality.dedupe(rows, key)
        assert once.rdd.getNumPartitions() < 400  # as many tasks as would sort all rows
        found = once.collect()
        assert len(found) == len(set(found)) == rows.distinct().count()


def test_rows_in_few_large_pieces_are_dealt_to_all_tasks(spark, monkeypatch):
    monkeypatch.setattr(quality, "SORTED_ROWS", 100)
    cores = spark.sparkContext.defaultParallelism
    # One piece of many rows beside empty ones, as a large file of a single row group is read.
    rows = spark.range(0, 400 * cores, 1, cores).repartition(2 * cores, F.lit(1))
    sizes = [n for n in quality.dedupe(rows, ["id"]).rdd.mapPartitions(lambda part: [sum(1 for _ in part)]).collect() if n]
    assert sum(sizes) == 400 * cores
    assert max(sizes) < 200


def test_keys_are_counted_by_as_many_tasks_as_the_rows_need(spark, monkeypatch):
    monkeypatch.setattr(quality, "SORTED_ROWS", 100)
    counted = []
    monkeypatch.setattr(quality, "write_new", lambda df, path: counted.append(df.rdd.getNumPartitions()) or write_new(df, path))
    rows = spark.range(0, 4000, 1, 2 * spark.sparkContext.defaultParallelism).select((F.col("id") % 3990).alias("k"))
    assert quality.dedupe(rows, ["k"]).count() == 3990
    assert counted == [40]


def test_indicators_of_every_index(spark):
    rows = spark.createDataFrame([(0.0,), (1.0,), (2.0,), (None,)], "i double").select("i", one_hot_block("i", 3).alias("x"))
    assert {r.i: r.x for r in rows.collect()} == {0.0: [1.0, 0.0], 1.0: [0.0, 1.0], 2.0: [0.0, 0.0], None: [0.0, 0.0]}
    assert "lambda" not in rows._jdf.queryExecution().toString()


def test_only_patterns_with_both_labels_are_grouped(spark):
    rows = spark.createDataFrame([(1, 0.0, 5.0, "train"), (2, 1.0, 5.0, "test"), (3, 1.0, 6.0, "test"), (4, 1.0, -0.0, "test"), (5, 0.0, 0.0, "test")], "k int, y double, x double, side string")
    assert sorted(map(tuple, quality.conflicting_groups(rows, ["x"], "k", "y", "side").collect())) == [(1, 1, 1, 2), (4, 1, 1, 1)]


def test_stored_records_keep_their_time_and_raw_categories(spark, small):
    kept = connections.split_table(spark, small, *connections.RECORD_COLUMNS)
    records = connections.distinct_records(spark, small).select("conn_id", *connections.RECORD_COLUMNS)
    assert kept.select(records.columns).exceptAll(records).isEmpty()
