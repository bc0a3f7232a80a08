"""Streaming connection jobs: load file drops, encode records, score new rows, count outcomes.

Each job takes a streaming DataFrame plus sink and checkpoint locations and
returns the started ``StreamingQuery``. Progress and state live in the
checkpoint, so a stopped or failed query restarts where it left off:

* keys are de-duplicated with ``dropDuplicates`` on the record id; the seen
  ids are state, so a re-delivered record is dropped even after a restart.
  Re-deliveries can come days after the first copy, so no watermark bounds
  this state; for large streams use the RocksDB state store provider.
* jobs with two outputs write them in ``foreachBatch`` into one folder per
  batch id, replacing that folder; a batch that is run again after a
  failure rewrites exactly its own output, so every row lands once.
* the category indexes and the model are static: they are read once when
  the query starts and joined or applied to every micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keelson.functions.columns import binary_label
from keelson.operators.features import assemble
from keelson.plans.connection_scoring import SCORED_COLUMNS, encode_unlabeled, score_encoded
from keelson.plans.connections import FEATURES, training_reason
from keelson.sources.connection_lines import checked_lines, typed_rows
from keelson.sources.models import LinearModel


def _writer(df: DataFrame, checkpoint: str, trigger: dict | None):
    w = df.writeStream.option("checkpointLocation", checkpoint)
    return w.trigger(**(trigger or {"availableNow": True}))


def _batch_writer(outputs: dict[str, tuple[str, list[str]]]):
    """foreachBatch function writing the columns of each named part of a batch to ``<folder>/batch_id=<id>``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for part, (folder, columns) in outputs.items():
                rows = batch.where(F.col("__part") == part).select(*columns)
                rows.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")
        finally:
            batch.unpersist()

    return write


def encode_records(stream: DataFrame, indexes: DataFrame) -> DataFrame:
    """Distinct conn_ids with all their fields, label, features and reason; ``__part`` is 'rows' or 'set_aside'.

    The reason is null for encoded rows; otherwise it is that of ``training_reason``,
    or 'unseen_category' for a value that the indexes lack.
    """
    encoded = encode_unlabeled(stream.dropDuplicates(["conn_id"]), indexes)
    fits = F.col("status") == "scored"
    return encoded.select(
        *stream.columns,
        binary_label(F.col("c41")).alias("label"),
        F.when(fits, assemble(FEATURES)).alias("features"),
        F.when(~fits, F.coalesce(training_reason(), F.lit("unseen_category"))).alias("reason"),
        F.when(fits, F.lit("rows")).otherwise(F.lit("set_aside")).alias("__part"),
    )


def start_prepare_connections(
    stream: DataFrame, indexes: DataFrame, sink: str, quarantine: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Encode landing connection records into (conn_id, label, features) as they arrive.

    Records with a null or unindexed category, or a null or NaN numeric
    field, go to ``quarantine`` with all their fields and a reason.
    """
    outputs = {"rows": (sink, ["conn_id", "label", "features"]), "set_aside": (quarantine, [*stream.columns, "reason"])}
    return _writer(encode_records(stream, indexes), checkpoint, trigger).foreachBatch(_batch_writer(outputs)).start()


def _start_counts(counts: DataFrame, sink: str, checkpoint: str, trigger: dict | None, mode: str = "complete") -> StreamingQuery:
    """Write counts after every batch to a folder of its own, so that a failed write leaves the earlier ones.

    In mode 'complete' these are all counts, in mode 'update' those of groups that the batch changed.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    return _writer(counts, checkpoint, trigger).outputMode(mode).foreachBatch(write).start()


def latest_counts(spark: SparkSession, sink: str) -> DataFrame:
    """The running counts after the newest batch in ``sink``."""
    counts = spark.read.parquet(sink)
    newest = counts.agg(F.max("batch_id")).first()[0]
    return counts.where(F.col("batch_id") == F.lit(newest)).drop("batch_id")


def changed_counts(spark: SparkSession, sink: str, *group: str) -> DataFrame:
    """The running counts of every ``group``, each from the last batch in ``sink`` that changed it."""
    counts = spark.read.parquet(sink)
    values = F.struct(*[c for c in counts.columns if c not in (*group, "batch_id")])
    return counts.groupBy(*group).agg(F.max_by(values, "batch_id").alias("last")).select(*group, "last.*")


def start_hourly_alerts(stream: DataFrame, model: LinearModel, sink: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Running counts of connections, predicted attacks and rejected ones by hour (UTC) and service as written.

    Each score_id counts once, in the hour in which it was captured, however late or often it
    arrives. A batch writes only the hours and services that it changed, so its cost doesn't
    grow with the time covered; read the counts with ``changed_counts(spark, sink, "hour", "c2")``.
    """
    scored = score_encoded(model, encode_unlabeled(stream.dropDuplicates(["score_id"]), model.indexes))
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("captured_at") / 3600) * 3600).alias("hour")
    counts = scored.groupBy(hour, "c2").agg(
        F.count(F.lit(1)).alias("connections"), F.count_if(F.col("prediction") == 1.0).alias("attacks"), F.count_if(F.col("status") == "rejected").alias("rejected")
    )
    return _start_counts(counts, sink, checkpoint, trigger, "update")


def start_confusion_counts(
    stream: DataFrame, model: LinearModel, sink: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Running counts of (label, prediction) over distinct encoded conn_ids; read them with ``latest_counts``."""
    encoded = encode_records(stream, model.indexes).where(F.col("__part") == "rows")
    rows = encoded.select("conn_id", "label", *[F.col("features")[j].alias(f) for j, f in enumerate(FEATURES)])
    scored = model.transform(rows)
    counts = scored.groupBy("label", "prediction").agg(F.count(F.lit(1)).alias("n"))
    return _start_counts(counts, sink, checkpoint, trigger)


def start_rejected_counts(stream: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Running counts of rejected connection lines by sensor and reason; read them with ``latest_counts``.

    The sensor is the first folder of a drop's path. A line delivered again under
    the same file and line number counts once.
    """
    rejected = checked_lines(stream.dropDuplicates(["drop_file", "line_no"])).where(F.col("reason").isNotNull())
    sensor = F.substring_index("drop_file", "/", 1).alias("sensor")
    return _start_counts(rejected.groupBy(sensor, "reason").agg(F.count(F.lit(1)).alias("n")), sink, checkpoint, trigger)


def start_predict(
    stream: DataFrame, model: LinearModel, sink: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Score each distinct score_id with the saved model and append it to a Parquet sink (exactly once)."""
    distinct = stream.dropDuplicates(["score_id"])
    scored = score_encoded(model, encode_unlabeled(distinct, model.indexes)).select(*SCORED_COLUMNS)
    return _writer(scored, checkpoint, trigger).format("parquet").option("path", sink).outputMode("append").start()


def start_load_lines(
    stream: DataFrame, sink: str, quarantine: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Parse arriving connection lines: typed rows of passing lines to ``sink``, rejected lines with reasons to ``quarantine``."""
    checked = checked_lines(stream)
    good = typed_rows(checked.where(F.col("reason").isNull()), ["drop_file", "line_no"]).select(
        "*", F.lit(None).cast("string").alias("reason"), F.lit(None).cast("string").alias("line"), F.lit("rows").alias("__part")
    )
    nulls = [F.lit(None).cast(f.dataType).alias(f.name) for f in good.schema.fields if f.name not in ("drop_file", "line_no", "reason", "line", "__part")]
    bad = checked.where(F.col("reason").isNotNull()).select("drop_file", "line_no", *nulls, "reason", "line", F.lit("rejected").alias("__part"))
    both = good.unionByName(bad)
    typed_names = [f.name for f in good.schema.fields if f.name not in ("reason", "line", "__part")]

    outputs = {"rows": (sink, typed_names), "rejected": (quarantine, ["drop_file", "line_no", "reason", "line"])}
    return _writer(both, checkpoint, trigger).foreachBatch(_batch_writer(outputs)).start()


def read_batches(spark, folder: str) -> DataFrame:
    """Everything a batch-folder sink holds, without the batch id."""
    return spark.read.parquet(folder).drop("batch_id")
