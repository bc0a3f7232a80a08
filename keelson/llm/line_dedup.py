"""Removing lines that nearly repeat a line of the same or another document."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.llm.components import bucket_clusters, shared_buckets
from keelson.llm.shingles import KEY_BITS, keys, per_row, pieces, shingle_hashes, smallest
from keelson.llm.storage import stored

SIMILARITY = 0.8
# Characters in the shingles that lines are compared by, and in the rarer ones that sign them.
SHINGLE = 5
SIGNED_SHINGLE = 8
SIGNATURE = 16
BAND = 3
OUTLINE_WORDS = 4
OUTLINE = T.StructType([T.StructField("size", T.IntegerType()), *[T.StructField(f"bits{w}", T.LongType()) for w in range(OUTLINE_WORDS)]])


def row_hash() -> Column:
    """Tells documents apart by identifier and text, a null in either from any value."""
    return F.xxhash64(F.col("doc_id").isNull(), "doc_id", F.col("text").isNull(), "text")


@F.arrow_udf(T.ArrayType(T.LongType()))
def signature(lines: pa.Array) -> pa.Array:
    """The smallest hashes of the longer shingles of a line, each once and in order."""
    return pa.concat_arrays([smallest(*shingle_hashes(piece, SIGNED_SHINGLE), SIGNATURE) for [piece] in pieces(lines)])


def bands(low: Column) -> Column:
    """Hashes of every run of neighbouring values in ``low``, the signature of a line, and the values of a short line.

    Two sets meet in such a run when these values are common to both and no value of
    only one set lies between them. One of the runs agrees for 98 of 100 pairs even
    at a similarity of 0.7, to which single changed characters bring the longer
    shingles of lines that are 0.8 alike.
    """
    runs = F.transform(F.sequence(F.lit(1), F.greatest(F.size(low) - BAND + 1, F.lit(1))), lambda i: F.xxhash64(F.slice(low, i, BAND)))
    return F.array_distinct(F.when(F.size(low) <= SIGNATURE // 2, F.concat(runs, low)).otherwise(runs))


@F.arrow_udf(T.DoubleType())
def jaccard(x: pa.Array, y: pa.Array) -> pa.Array:
    """Exact Jaccard similarity of the sets of shingles of two lines, or of two sets given as lists, which may repeat a shingle."""
    found = []
    for both in pieces(x, y):
        of_x, of_y = (keys(*shingle_hashes(side, SHINGLE)) for side in both)
        rows = len(both[0])
        common = per_row(np.intersect1d(of_x, of_y, assume_unique=True), rows)
        found.append(common / (per_row(of_x, rows) + per_row(of_y, rows) - common))
    return pa.array(np.concatenate(found))


@F.arrow_udf(OUTLINE)
def outline(rows: pa.Array) -> pa.Array:
    """The number of different shingles of a line, or of a set given as a list, and 256 bits, each telling whether an odd number of them fall on it."""
    found = []
    for [piece] in pieces(rows):
        own = keys(*shingle_hashes(piece, SHINGLE))
        row, bit = (own >> np.uint64(KEY_BITS)).astype(np.int64), (own & np.uint64(64 * OUTLINE_WORDS - 1)).astype(np.int64)
        odd = np.bincount(row * 64 * OUTLINE_WORDS + bit, minlength=len(piece) * 64 * OUTLINE_WORDS) % 2
        words = np.packbits(odd.astype(bool).reshape(-1, 64), axis=1, bitorder="little").view("<i8").reshape(-1, OUTLINE_WORDS)
        columns = {"size": per_row(own, len(piece)).astype(np.int32)} | {f"bits{w}": words[:, w] for w in range(OUTLINE_WORDS)}
        found.append(pa.StructArray.from_arrays([pa.array(c) for c in columns.values()], list(columns)))
    return pa.concat_arrays(found)


def may_be_similar(x: Column, y: Column, similarity: float) -> Column:
    """False only for outlines of sets whose Jaccard similarity is below ``similarity``.

    Every bit in which the outlines differ stands for at least one shingle that only
    one of the sets has, and similar sets have few of those for their sizes.
    """
    apart = sum((F.bit_count(x[f"bits{w}"].bitwiseXOR(y[f"bits{w}"])) for w in range(OUTLINE_WORDS)), F.lit(0))
    sizes_fit = F.least(x["size"], y["size"]) >= similarity * F.greatest(x["size"], y["size"])
    return sizes_fit & (apart * (1 + similarity) <= (1 - similarity) * (x["size"] + y["size"]) + 1e-6)


def near_duplicate_lines(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row per line of every text: doc_id, line_no (from 0), keep_doc_id, keep_line_no and kept.

    Lines are linked when they share a signature band and the sets of all their
    five-character shingles have a Jaccard similarity of at least ``similarity``. Of the lines that links join, the first by doc_id and line number stays. Lines of white
    space only always stay. A null or empty text is one such line. Different texts under one
    doc_id are different documents, while rows that repeat both count as one and get the same
    result. A null doc_id comes first. An empty table gives an empty result.

    Lines are told apart by a 64-bit hash, and equal lines are searched for once.
    """
    return _judged(docs, similarity).drop("row")


def _judged(docs: DataFrame, similarity: float) -> DataFrame:
    """The result of ``near_duplicate_lines`` with ``row``, which tells documents apart."""
    line = F.posexplode(F.split(F.make_valid_utf8(F.coalesce("text", F.lit(""))), "\n")).alias("line_no", "line")
    lines = docs.select("doc_id", row_hash().alias("row"), line).withColumn("node", F.when(F.col("line").rlike(r"\S"), F.xxhash64("line")))

    signed = lines.where("node is not null").select("node", signature(F.col("line")).alias("low")).distinct()
    members = signed.select(F.explode(bands(F.col("low"))).alias("bucket"), "node").repartition("bucket")

    shared = shared_buckets(members)
    # Texts are stored and not their shingles, which take eight times the room.
    texts = stored(lines.join(shared.select("node").distinct(), "node").groupBy("node").agg(F.first("line").alias("line")), "line-texts")

    def similar(pairs: DataFrame) -> DataFrame:
        of_a, of_b = texts.select(F.col("node").alias("a"), F.col("line").alias("x")), texts.select(F.col("node").alias("b"), F.col("line").alias("y"))
        return pairs.distinct().join(of_a, "a").join(of_b, "b").where(jaccard("x", "y") >= similarity).select("a", "b")

    outlines = texts.select("node", outline("line").alias("outline"))
    found = bucket_clusters(shared, similar, outlines, lambda x, y: may_be_similar(x, y, similarity))
    placed = stored(lines.select("doc_id", "row", "line_no", "node").join(found, "node", "left").withColumn("component", F.coalesce("component", "node")), "lines")
    keep = placed.where("component is not null").groupBy("component").agg(F.min(F.struct("doc_id", "line_no", "row")).alias("keep"))
    own = F.struct("doc_id", "line_no", "row")
    return placed.join(keep, "component", "left").withColumn("keep", F.coalesce("keep", own)).select(
        "doc_id", "line_no", F.col("keep.doc_id").alias("keep_doc_id"), F.col("keep.line_no").alias("keep_line_no"), F.col("keep").eqNullSafe(own).alias("kept"), "row"
    )


def without_repeated_lines(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with the lines that ``near_duplicate_lines`` doesn't keep cut out of ``text``; rows that repeat doc_id and text come once."""
    cut = _judged(docs, similarity).where("not kept").groupBy(F.col("row").alias("__row")).agg(F.collect_set("line_no").alias("__cut"))
    left = F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("__cut", i))
    joined = docs.withColumn("__row", row_hash()).dropDuplicates(["__row"]).join(cut, "__row", "left")
    return joined.withColumn("text", F.when(F.col("__cut").isNull(), F.col("text")).otherwise(F.array_join(left, "\n"))).select(*docs.columns)
