"""Streaming jobs on small built drops: restarts neither lose nor repeat rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from keelson.plans import connections as conn
from keelson.session import fresh_path
from keelson.sources.tables import CONN_LINES, CONN_RECORDS, read_table
from keelson.streaming import connections as streaming


def test_encode_stream_across_restarts_with_a_redelivery(spark, small):
    records = read_table(spark, small, "conn_records")
    ids = [r.conn_id for r in records.select("conn_id").distinct().orderBy("conn_id").limit(40).collect()]
    rows = records.where(F.col("conn_id").isin(ids))
    first, second = rows.where(F.col("conn_id") <= ids[19]), rows.where(F.col("conn_id") > ids[19])
    again = rows.where(F.col("conn_id") == ids[3])  # a copy of an early record, delivered again after the restart
    stage = fresh_path(spark, "stream-test-stage")
    sink, quarantine, checkpoint = fresh_path(spark, "s"), fresh_path(spark, "q"), fresh_path(spark, "c")
    indexes = conn.connections(spark, small).indexes(spark)
    for part in (first, second.unionByName(again)):
        part.write.mode("append").parquet(stage)
        stream = spark.readStream.schema(CONN_RECORDS).parquet(stage)
        streaming.start_prepare_connections(stream, indexes, sink, quarantine, checkpoint).awaitTermination()
    out = streaming.read_batches(spark, sink)
    set_aside = streaming.read_batches(spark, quarantine)
    got = [r.conn_id for r in out.collect()] + [r.conn_id for r in set_aside.collect()]
    assert sorted(got) == sorted(ids)
    assert out.select("features").first().features is not None
    assert set(CONN_RECORDS.names) | {"reason"} == set(set_aside.columns)
    assert set_aside.where("reason is null").isEmpty()


def test_rejected_lines_are_counted_once_across_restarts(spark):
    """Lines made up for the test: blank and short ones, one of them delivered twice."""
    drops = [[("s1/a", 1, ""), ("s1/a", 2, "1,2"), ("s2/b", 1, "1,2")], [("s1/c", 1, " "), ("s1/a", 2, "1,2")]]
    stage, sink, checkpoint = (fresh_path(spark, name) for name in ("drops", "counts", "c"))
    for drop in drops:
        spark.createDataFrame(drop, CONN_LINES).write.mode("append").parquet(stage)
        stream = spark.readStream.schema(CONN_LINES).parquet(stage)
        streaming.start_rejected_counts(stream, sink, checkpoint).awaitTermination()
    found = {(r.sensor, r.reason): r.n for r in streaming.latest_counts(spark, sink).collect()}
    assert found == {("s1", "blank"): 2, ("s1", "short"): 1, ("s2", "short"): 1}
