"""Exact de-duplication of documents with disk-backed streaming state."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.frequent import join_counted
from keelson.llm.storage import stored
from keelson.session import fresh_path

ROCKSDB = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def _run(stream, state: str) -> None:
    """Start a stream writer over what has arrived, wait for its end, and put the session's settings back."""
    spark = stream._spark
    before = {k: spark.conf.get(k, None) for k in ROCKSDB}
    for k, v in ROCKSDB.items():
        spark.conf.set(k, v)
    try:
        stream.option("checkpointLocation", state).trigger(availableNow=True).start().awaitTermination()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def deduplicate(spark: SparkSession, path: str, work: str | None = None, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """One row per document of the Parquet table at ``path``: which copy of its text stays.

    Columns: doc_id, keep_id (largest doc_id of the equal texts), group_size,
    kept, digest. Texts are equal when their bytes are; a null text is an empty
    one. Exactly one row per text is kept: rows repeating the largest doc_id are
    told apart by their place in the files. A null doc_id stays only when no
    copy has one. An empty table gives an empty result.

    A first stream digests new files. A second keeps, per digest and without
    expiry, a count with the identifier and location of the row to keep, in
    RocksDB. Both resume from ``work``: a later call with the same folder reads
    only files that have landed since. The texts behind each digest are
    then compared whole, copies within a task first, so a digest shared by different
    texts (which tests force with a short ``digest``) does no harm.
    """
    work = work or fresh_path(spark, "exact-dedup")
    schema = spark.read.parquet(path).select("doc_id", "text").schema
    text = F.coalesce("text", F.lit(""))
    place = F.struct("doc_id", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")).alias("place")

    # A stream reads a folder or a pattern: this pattern fits the table alone, be it a folder or a single file.
    alone = f"{path.rstrip('/')[:-1]}[{path.rstrip('/')[-1]}]"
    # Files count as new by name, however old the time stamp that a copy kept.
    arriving = spark.readStream.schema(schema).option("maxFileAge", "36500d").parquet(alone).select(digest(text).alias("digest"), place)
    _run(arriving.writeStream.format("parquet").option("path", f"{work}/digests"), f"{work}/digest-state")
    digests = spark.read.schema(arriving.schema).parquet(f"{work}/digests")

    per_digest = spark.readStream.schema(arriving.schema).parquet(f"{work}/digests").groupBy("digest").agg(F.count("*").alias("n"), F.max("place").alias("keep"))

    def save(changed: DataFrame, batch: int) -> None:
        changed.write.mode("overwrite").parquet(f"{work}/changes/batch={batch}")

    _run(per_digest.writeStream.outputMode("update").foreachBatch(save), f"{work}/group-state")
    changes = spark.read.schema(per_digest.schema).parquet(f"{work}/changes/batch=*")
    groups = stored(changes.groupBy("digest").agg(F.max(F.struct("n", "keep")).alias("last")).select("digest", "last.*"), "groups")

    texts = spark.read.parquet(path).select(digest(text).alias("digest"), text.alias("text"), place)
    clashes = stored(texts.select("digest", "text").distinct().groupBy("digest").count().where("count > 1").select("digest"), "clashes")

    result = join_counted(digests, groups, "digest")
    if not clashes.isEmpty():
        hits = texts.join(clashes, "digest")
        contents = hits.groupBy("digest", "text").agg(F.count("*").alias("n"), F.max("place").alias("keep"))
        apart = hits.join(contents, ["digest", "text"]).select("digest", "place", "n", "keep")
        result = result.join(clashes, "digest", "anti").unionByName(apart)
    return result.select(
        F.col("place.doc_id").alias("doc_id"),
        F.col("keep.doc_id").alias("keep_id"),
        F.col("n").alias("group_size"),
        (F.col("place") == F.col("keep")).alias("kept"),
        "digest",
    )

