"""Jobs over raw connection file drops (one row per physical line)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.operators.layout import spread
from keelson.operators.splits import content_split
from keelson.plans.connections import prepare_records
from keelson.session import fresh_path
from keelson.sources.connection_lines import load_lines, scan_lines, scanned_content
from keelson.sources.parquet import write_new
from keelson.sources.tables import read_table


def lines(spark: SparkSession, base: str) -> DataFrame:
    """Raw lines, spread over the cores when the table arrives in fewer partitions."""
    return spread(read_table(spark, base, "conn_lines"), "drop_file", "line_no")


def csv_scan(spark: SparkSession, base: str) -> DataFrame:
    """Typed 42-field rows of every non-blank, non-header line."""
    return scan_lines(lines(spark, base))


def quarantine_connection_lines(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Validate the drops: passing lines load strictly into a typed table, rejected ones go to a quarantine table.

    Returns the quarantine (drop_file, line_no, reason, line) read back from where it was written.
    """
    good, bad = load_lines(lines(spark, base))
    target = path or fresh_path(spark, "line-load")
    write_new(good, f"{target}/rows")
    write_new(bad, f"{target}/quarantine")
    return spark.read.parquet(f"{target}/quarantine")


def content_hash_split(spark: SparkSession, base: str) -> DataFrame:
    """Split the scanned lines by a hash of their text, so identical records share a side."""
    rows = scanned_content(lines(spark, base))
    return content_split(rows, F.col("content")).select("drop_file", "line_no", "u", "side")


def prepare_connections_from_csv(spark: SparkSession, base: str, path: str | None = None, overwrite: bool = False) -> DataFrame:
    """Load drops strictly, then prepare the model table keyed by (drop_file, line_no) and write it.

    Identical lines stay separate records. Rejected lines go to a line
    quarantine next to the model table.
    """
    target = path or fresh_path(spark, "connections-from-csv")
    good, bad = load_lines(lines(spark, base))
    prepared = prepare_records(spark, good, f"{target}/prepared", ["drop_file", "line_no"], overwrite=overwrite, distinct=False)
    write_new(bad, f"{target}/rejected_lines", overwrite)
    table = spark.read.parquet(prepared.model_table_path)
    return table
