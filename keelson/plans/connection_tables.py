"""Table-level connection jobs: curation, labels, indexes, features and profiles.

Every job takes the SparkSession and the folder holding ``conn_records`` and
returns a DataFrame; nothing is collected except bounded lists (category
counts, per-feature statistics).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions.columns import binary_label
from keelson.operators.features import approx_quantiles, assemble, column_stddevs, feature_summary, one_hot_features, scaled_features
from keelson.operators.indexing import fit_indexes
from keelson.operators.linear import row_count
from keelson.operators.quality import conflicting_groups, copy_profile, first_failure, nan_in, null_in, outside_unit
from keelson.operators.splits import hash_split, three_way_split
from keelson.plans import connections as conn
from keelson.session import fresh_path
from keelson.sources.parquet import read_labeled, write_new
from keelson.sources.tables import CLASS_FIELD, CONN_RECORDS, NUMERIC_FIELDS, RATE_FIELDS

QUANTILES = [0.1, 0.25, 0.5, 0.75, 0.9]


def dedupe_connection_records(spark: SparkSession, base: str) -> DataFrame:
    """Each conn_id once, with all its columns; different ids with equal fields stay apart."""
    return conn.distinct_records(spark, base).select(*CONN_RECORDS.fieldNames())


def validate_connection_records(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Rejected conn_ids with their first failing reason; accepted records give no row.

    Reasons in order: null_category, null_feature, nan_feature, bad_rate (a
    rate outside [0, 1]), bad_label (null class or no trailing dot).
    """
    cls = F.col(CLASS_FIELD)
    reason = first_failure(
        [
            (null_in(conn.CATEGORY_FIELDS), "null_category"),
            (null_in(NUMERIC_FIELDS), "null_feature"),
            (nan_in(NUMERIC_FIELDS), "nan_feature"),
            (outside_unit(RATE_FIELDS), "bad_rate"),
            (cls.isNull() | ~cls.endswith("."), "bad_label"),
        ]
    )
    checked = conn.distinct_records(spark, base).withColumn("reason", reason)
    target = path or fresh_path(spark, "record-quarantine")
    write_new(checked.where(F.col("reason").isNotNull()), target)
    return spark.read.parquet(target).select("conn_id", "reason")


def binary_label_job(spark: SparkSession, base: str) -> DataFrame:
    """conn_id, raw class and the binary label (0.0 only for exactly 'normal.')."""
    return conn.distinct_records(spark, base).select("conn_id", CLASS_FIELD, binary_label(F.col(CLASS_FIELD)).alias("label"))


def cast_project(spark: SparkSession, base: str) -> DataFrame:
    """conn_id and the 37 numeric fields as doubles (null stays null, NaN stays NaN)."""
    return conn.distinct_records(spark, base).select("conn_id", *[F.col(c).cast("double").alias(c) for c in NUMERIC_FIELDS])


def string_index(spark: SparkSession, base: str) -> DataFrame:
    """Services ranked by record count: (value, n, index)."""
    return fit_indexes(conn.distinct_records(spark, base), ["c2"]).select("value", "n", "index")


def string_index_multi(spark: SparkSession, base: str) -> DataFrame:
    """Frequency indexes of protocol, service, flag and class in one pass: (column, value, n, index)."""
    return fit_indexes(conn.distinct_records(spark, base), conn.INDEXED_FIELDS)


def prepare_connections(spark: SparkSession, base: str, path: str | None = None, overwrite: bool = False) -> DataFrame:
    """The numeric model table, written to ``path`` (by default the work folder) and read back.

    An existing ``path`` fails unless ``overwrite`` is asked.
    """
    if path:
        return conn.prepare_records(spark, conn.records(spark, base), path, ["conn_id"], overwrite).model_table(spark)
    return conn.connections(spark, base).model_table(spark)


def assemble_features(spark: SparkSession, base: str) -> DataFrame:
    """conn_id, label and the 40-value feature array in model order."""
    table = conn.connections(spark, base).model_table(spark)
    return table.select("conn_id", "label", assemble(conn.FEATURES).alias("features"))


def parquet_sink(spark: SparkSession, base: str, path: str | None = None, overwrite: bool = False) -> DataFrame:
    """Write the model table to ``path`` (a new folder by default) and return what was written."""
    target = path or fresh_path(spark, "model-table")
    write_new(conn.connections(spark, base).model_table(spark), target, overwrite)
    return spark.read.parquet(target).select(*conn.MODEL_TABLE_COLUMNS)


def parquet_scan(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Reload a written model table as labeled examples (conn_id, label, features).

    Without ``path`` the model table is first written to a new folder, then read.
    """
    if path is None:
        path = fresh_path(spark, "model-table")
        write_new(conn.connections(spark, base).model_table(spark), path)
    return read_labeled(spark, path, ["conn_id"], conn.FEATURES)


def one_hot_encode(spark: SparkSession, base: str) -> DataFrame:
    """Numeric fields followed by one-hot blocks of k-1 indicators for protocol, service and flag."""
    prepared = conn.connections(spark, base)
    sizes = {
        r.column: r.k
        for r in prepared.indexes(spark).where(F.col("column").isin(*conn.CATEGORY_FIELDS)).groupBy("column").agg(F.count(F.lit(1)).alias("k")).collect()
    }
    blocks = [(f"{c}_index", sizes.get(c, 0)) for c in conn.CATEGORY_FIELDS]
    return prepared.model_table(spark).select("conn_id", "label", one_hot_features(NUMERIC_FIELDS, blocks).alias("features"))


def standardize_features(spark: SparkSession, base: str) -> DataFrame:
    """Each feature divided by its sample standard deviation over the training rows (0.0 where that is 0)."""
    split = conn.split_table(spark, base)
    stddevs = column_stddevs(split.where(F.col("side") == "train"), conn.FEATURES)
    scaled = split.select("conn_id", "label", *scaled_features(conn.FEATURES, stddevs))
    return scaled.select("conn_id", "label", assemble(conn.FEATURES).alias("features"))


def feature_summary_job(spark: SparkSession, base: str) -> DataFrame:
    """Count, nulls, mean, sample stddev, min and max of each raw numeric field."""
    return feature_summary(conn.distinct_records(spark, base), NUMERIC_FIELDS)


def approx_feature_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate deciles and quartiles of each raw numeric field (rank error within 0.001 n)."""
    return approx_quantiles(conn.distinct_records(spark, base), NUMERIC_FIELDS, QUANTILES)


def train_test_split(spark: SparkSession, base: str) -> DataFrame:
    """conn_id, its hash draw u and its side ('train' when u < 0.8)."""
    return conn.split_table(spark, base).select("conn_id", "u", "side")


def three_way_split_job(spark: SparkSession, base: str) -> DataFrame:
    """conn_id and side: 'train' (u < 0.6), 'validation' (u < 0.8) or 'test'."""
    return three_way_split(conn.connections(spark, base).model_table(spark), "conn_id").select("conn_id", "side")


def materialize_count(spark: SparkSession, base: str) -> DataFrame:
    """Cache the training rows (kept until released) and report the sizes of both sides."""
    training_rows = row_count(conn.packed_design(spark, base, "train"))
    split = conn.split_table(spark, base)
    return split.agg(
        F.lit(training_rows).cast("bigint").alias("training_rows"),
        F.sum(F.when(F.col("side") == "test", 1).otherwise(0)).cast("bigint").alias("test_rows"),
    )


def class_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Records per raw class and split side, before quarantine, with the binary label."""
    rows = hash_split(conn.distinct_records(spark, base), "conn_id")
    counts = rows.groupBy(CLASS_FIELD, "side").agg(F.count(F.lit(1)).alias("n"))
    return counts.select(CLASS_FIELD, "side", binary_label(F.col(CLASS_FIELD)).alias("label"), "n")


def duplicate_content_report(spark: SparkSession, base: str) -> DataFrame:
    """Per class: records, distinct contents of c0..c41 and the largest group of copies."""
    content = [f"c{i}" for i in range(0, 42)]
    return copy_profile(conn.distinct_records(spark, base), content, CLASS_FIELD)


def conflicting_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Feature patterns that occur with both labels, with the number of split sides they span."""
    return conflicting_groups(conn.split_table(spark, base), conn.FEATURES, "conn_id", "label", "side")
