"""Lines of text files: every file of a folder, with a stable address for each line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.sources.parquet import write_new


def land_lines(spark: SparkSession, folder: str, path: str, overwrite: bool = False, pattern: str | None = None) -> DataFrame:
    """Copy the lines of all files below ``folder`` to a table at ``path`` and return it: file, line_no, line.

    ``file`` is the file's path within the folder and ``line_no`` counts from 1. Both
    are the same however Spark splits the files and in whatever order it reads them. Lines end
    at a line feed, and a carriage return before it stays part of the line. ``pattern``
    limits the names of the files; those that start with a dot or an underscore are left out.

    Every file is read once. The table keeps which split a line came from and its
    place there, and the line numbers follow from the number of lines in earlier splits.
    """
    reader = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true")
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    root = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(hpath).toUri().toString().rstrip("/")
    # Names arrive encoded as in addresses, in which a plus sign stands for itself.
    name = F.url_decode(F.replace(F.substring(F.regexp_replace("_metadata.file_path", "^file:/+", "file:/"), len(_slim(root)) + 2, 1 << 20), F.lit("+"), F.lit("%2B")))
    split = F.col("_metadata.file_block_start").alias("split")
    write_new(reader.text(folder).select(name.alias("file"), split, F.monotonically_increasing_id().alias("id"), F.col("value").alias("line")), path, overwrite)

    lines = spark.read.parquet(path)
    splits = lines.groupBy("file", "split").agg(F.min("id").alias("first"), F.count("*").alias("n"))
    earlier = F.sum("n").over(Window.partitionBy("file").orderBy("split")) - F.col("n")
    starts = splits.select("file", "split", (earlier - F.col("first") + 1).alias("shift"))
    return lines.join(starts, ["file", "split"]).select("file", (F.col("id") + F.col("shift")).cast("int").alias("line_no"), "line")


def _slim(address: str) -> str:
    """A local address with one slash after its scheme, as both spellings occur."""
    return "file:/" + address[5:].lstrip("/") if address.startswith("file:") else address
