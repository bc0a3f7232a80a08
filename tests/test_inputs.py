"""Replaced inputs, rejected lines and malformed entries, on small made-up rows."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import functions as F

from keelson.operators.metrics import threshold_table
from keelson.plans import connection_lines, connection_tables, diagnosis
from keelson.session import fresh_path
from keelson.sources.libsvm import parse_libsvm


def test_a_replaced_input_file_gives_new_rows(spark, small, tmp_path):
    target = tmp_path / "conn_records.parquet"
    rows = spark.read.parquet(f"{small}/conn_records.parquet")

    def put(df):
        df.coalesce(1).write.parquet(made := fresh_path(spark, "replacement"))
        folder = made.removeprefix("file://")
        [part] = [name for name in os.listdir(folder) if name.endswith(".parquet")]
        shutil.copyfile(f"{folder}/{part}", target)

    put(rows)
    before = connection_tables.prepare_connections(spark, str(tmp_path)).count()
    put(rows.where("conn_id % 2 = 0"))
    after = connection_tables.prepare_connections(spark, str(tmp_path))
    assert 0 < after.count() < before
    assert after.where("conn_id % 2 != 0").isEmpty()


def test_the_diagnosis_quarantine_keeps_the_lines(spark, small, tmp_path):
    diagnosis.prepare_diagnosis(spark, small, str(tmp_path / "out"))
    kept = spark.read.parquet(str(tmp_path / "out/quarantine")).select("line_id", "line")
    given = spark.read.parquet(f"{small}/diagnosis_lines.parquet").select("line_id", "line")
    assert kept.count() > 0
    assert kept.exceptAll(given).isEmpty()


def test_malformed_sparse_lines_are_rejected(spark):
    lines = ["1 1 2:3", "x 1:1", "+1 1:1e999", "1 0:1", "1 3:1 2:1", "-1  1:.5 3200:2e1 ", "1", "1 99999999999:1", "1 1:a"]
    rows = parse_libsvm(spark.createDataFrame(list(enumerate(lines)), "line_id bigint, line string")).orderBy("line_id").collect()
    assert [r["status"] for r in rows] == ["bad_token", "bad_token", "bad_token", "bad_index", "bad_order", "ok", "ok", "bad_index", "bad_token"]
    assert (rows[5]["label"], rows[5]["indices"], rows[5]["values"]) == (-1.0, [0, 3199], [0.5, 20.0])


def test_content_split_reads_the_lines_once(spark, small):
    plan = connection_lines.content_hash_split(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Scan parquet") == 1 and "Join" not in plan


def test_threshold_counts_with_one_very_frequent_score(spark):
    scored = spark.range(1000).select(F.when(F.col("id") < 900, 0.5).otherwise(F.col("id") / 1000.0).alias("margin"), (F.col("id") % 2).cast("double").alias("label"))
    rows = {r["score"]: (r["tp"], r["fp"]) for r in threshold_table(scored).collect()}
    assert rows[0.5] == (500, 500) and rows[0.999] == (1, 0)
