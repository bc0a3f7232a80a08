"""Near-duplicate documents by SimHash fingerprints and a pigeonring search for close ones."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.llm.components import bucket_clusters, shared_buckets
from keelson.llm.storage import stored

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASHES_AT_ONCE = 1 << 18


def fingerprint(text: str | None, words_per_shingle: int = SHINGLE_WORDS) -> int:
    """64 majority bits over the XXH64 hashes (seed 42) of all word shingles; zero for a text without words.

    Words are split at ASCII white space and A-Z count as a-z. A text of fewer
    words than a shingle is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = min(words_per_shingle, len(words))
    spans = list(zip(starts[: len(words) - n + 1].tolist(), ends[n - 1 :].tolist(), strict=True))
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, dtype=np.int64)
    for at in range(0, len(spans), HASHES_AT_ONCE):
        hashes = np.array([digest(joined[a:b], 42) for a, b in spans[at : at + HASHES_AT_ONCE]], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(spans), bitorder="little").view("<i8")[0])


def segments(distance: int) -> list[int]:
    """Bit masks of ``distance`` + 1 consecutive segments of a fingerprint, as signed numbers."""
    cuts = [round(64 * i / (distance + 1)) for i in range(distance + 2)]
    return [_signed(sum(1 << b for b in range(lo, hi))) for lo, hi in zip(cuts, cuts[1:], strict=False)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def ring_keys(distance: int) -> list[tuple[int, int]]:
    """(start, mask) of the keys under which two fingerprints within ``distance`` bits must meet at least once.

    Differences of at most d bits over a ring of d + 1 segments leave a start from
    which every chain of k segments has at most k * d / (d + 1) of them: none in
    the first segment, at most one in the first two. So each key holds a segment and
    the next one without one of its bits.
    """
    masks = segments(distance)
    if len(masks) == 1:
        return [(0, masks[0])]
    keys = []
    for i, mask in enumerate(masks):
        following = masks[(i + 1) % len(masks)] & (2**64 - 1)
        keys += [(i, _signed((mask & (2**64 - 1)) | (following & ~(1 << b)))) for b in range(64) if following >> b & 1]
    return keys


def close(a: Column, b: Column, distance: int) -> Column:
    """True when ``a`` and ``b`` differ in at most ``distance`` bits; chains over budget are dropped before the full count."""
    masks, apart = segments(distance), a.bitwiseXOR(b)
    chains = []
    for i in range(len(masks)):
        grown, within = 0, F.lit(True)
        for k in range(1, len(masks)):
            grown |= masks[(i + k - 1) % len(masks)]
            within &= F.bit_count(apart.bitwiseAND(F.lit(grown))) <= k * distance // len(masks)
        chains.append(within)
    viable = chains[0]
    for chain in chains[1:]:
        viable |= chain
    return viable & (F.bit_count(apart) <= distance)


def near_duplicates(docs: DataFrame, distance: int = MAX_DISTANCE, words_per_shingle: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, simhash, component_id) for every row of ``docs``, whatever its nulls or repetitions.

    Documents are linked when their fingerprints differ in at most ``distance``
    bits; ``component_id`` is the smallest doc_id that links reach. Null and
    wordless texts have fingerprint 0, which is linked like any other. Bytes that are not UTF-8 are read as U+FFFD. A component
    in which every doc_id is null has none.

    Each distinct fingerprint is searched for once, so exact copies cost nothing.
    """
    prints, components = _grouped(docs.select("doc_id", "text"), distance, words_per_shingle)
    first = components.groupBy("component").agg(F.min("first_id").alias("component_id"))
    names = components.join(first, "component").select(F.col("node").alias("simhash"), "component_id")
    return prints.join(names, "simhash").select("doc_id", "simhash", "component_id")


def without_near_copies(docs: DataFrame, distance: int = MAX_DISTANCE, words_per_shingle: int = SHINGLE_WORDS) -> DataFrame:
    """Exactly one row of ``docs`` for each group of near copies, with all its columns.

    Groups are those of ``near_duplicates``. The row with the smallest doc_id stays;
    one without a doc_id stays only if its whole group has none. Rows that repeat both
    doc_id and text count as copies, while different texts under one doc_id don't.
    """
    row = F.md5(F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(":"), F.coalesce("text", F.lit(""))))
    prints, components = _grouped(docs.select("doc_id", "text", row.alias("__row")), distance, words_per_shingle)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "__row"))
    per_print = prints.groupBy(F.col("simhash").alias("node")).agg(first.alias("first"))
    kept = per_print.join(components, "node").groupBy("component").agg(F.min("first").alias("first")).select("first.__row")
    return docs.withColumn("__row", row).join(kept, "__row").dropDuplicates(["__row"]).select(*docs.columns)


def _grouped(docs: DataFrame, distance: int, words_per_shingle: int) -> tuple[DataFrame, DataFrame]:
    """``docs`` with ``simhash`` for its text, and (node, first_id, component) for every distinct fingerprint."""

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py(), words_per_shingle) for t in texts], pa.int64())

    prints = stored(docs.withColumn("simhash", simhash(F.make_valid_utf8("text"))).drop("text"), "fingerprints")
    nodes = prints.groupBy(F.col("simhash").alias("node")).agg(F.min("doc_id").alias("first_id"))
    keys = F.array(*[F.xxhash64(F.lit(n), F.col("node").bitwiseAND(F.lit(mask))) for n, (_, mask) in enumerate(ring_keys(distance))])
    # Each node becomes 64 rows, so the nodes are spread first: a given number of partitions isn't merged into a few.
    spread = nodes.repartition(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), "node")
    members = spread.select(F.explode(keys).alias("bucket"), "node").repartition("bucket")
    found = bucket_clusters(shared_buckets(members), lambda pairs: pairs.where(close(F.col("a"), F.col("b"), distance)).distinct())
    return prints, nodes.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
