"""Corpus-preparation jobs over a folder of tables: each takes (spark, folder) and returns one DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm import bpe, clustering, decontamination, exact_dedup, licenses, line_dedup, mixing, quality, secrets, sharding, simhash, url_filter

SHARDS = 24


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which copy of every document text stays: the one with the largest doc_id."""
    groups = exact_dedup.deduplicate(spark, f"{folder}/documents.parquet")
    return groups.withColumnRenamed("digest", "text_sha256")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """A uniform shuffle of all documents into 24 shards whose row counts are at most one apart."""
    docs = _table(spark, folder, "documents")
    placed = sharding.shuffle_into_shards(docs.select("doc_id", "text"), SHARDS)
    text = F.coalesce("text", F.lit(""))
    return placed.select(
        "doc_id",
        (F.octet_length(text) + 8).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        F.col("slot").cast("bigint").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """For every line of every document, the first line that it nearly repeats, and whether it stays."""
    return line_dedup.near_duplicate_lines(_table(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats passages of benchmark items, and which items those are."""
    found = decontamination.benchmark_matches(_table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "benchmark"))
    items = F.array_distinct("matches.item")
    hit = decontamination.hit_words()
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size(items).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(F.sort_array(items), ","), 256).alias("items_sha256"),
        (F.size("matches") > 0).alias("contaminated"),
        "matches",
    )


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The known licence that each document is, and the licences that its lines declare."""
    return licenses.find_licences(_table(spark, folder, "documents"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts by kind, a digest of those with a known form, and all places."""
    found = secrets.find_secrets(_table(spark, folder, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"] != "random")
    return found.select(
        "doc_id",
        count("assign"),
        count("access"),
        count("hex"),
        F.sha2(secrets.written(base), 256).alias("base_sha256"),
        secrets.written(F.col("spans")).alias("spans"),
        count("random"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document go into a mix of the sources by weight."""
    taken = mixing.taken_words(_table(spark, folder, "documents"))
    return taken.select("doc_id", "size", "source_size", "target", "taken", "source")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the address of every page is allowed or blocked, and by which site rule."""
    return url_filter.judge_urls(_table(spark, folder, "pages").select("page_id", "url")).select("page_id", "host", "path", "rule", "verdict")


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document and the group of near copies that it belongs to."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def held_out() -> Column:
    """A fifth of the documents, picked by identifier, whose labels are kept for testing."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from the labels outside the held-out fifth."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    model = quality.fit(docs.where(~held_out()), _table(spark, folder, "labels"))
    scored = quality.with_score(docs, model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= quality.ACCEPT).cast("int").alias("predicted"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every vector, with a digest of its centroid and how far vectors lie from theirs."""
    assigned, centroids = clustering.cluster(_table(spark, folder, "embeddings"))
    centroid = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256")
    return clustering.with_inertia(assigned, centroids).select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", centroid)


def document_tokens(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """How many tokens every document has, with digests of the tokens and of the text that they decode to.

    ``vocabulary`` is a byte-level tokenizer file; by default the one in the folder that TOKENIZER_DIR names.
    """
    tables = bpe.read_vocabulary(spark, vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokens = bpe.with_tokens(_table(spark, folder, "documents").select("doc_id", "text"), tables)
    return bpe.with_text(tokens, tables).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
