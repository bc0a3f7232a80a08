"""Quality scores from how well a text compresses against dictionaries of good and bad writing."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.storage import stored

SAMPLE_DOCUMENTS = 1_500
DICTIONARY_BYTES = 64 * 1024
CHUNK_BYTES = 1_024
SHORT_BYTES = 128
ACCEPT = 0.3


@dataclass
class CompressionClassifier:
    """Two trained dictionaries, and the logistic curve that turns a difference of sizes into a score."""

    good: bytes
    bad: bytes
    curve: np.ndarray


def chunks(text: bytes) -> list[bytes]:
    return [text[i : i + CHUNK_BYTES] for i in range(0, len(text), CHUNK_BYTES)]


def evidence(text: str | None, good: zstandard.ZstdCompressor, bad: zstandard.ZstdCompressor) -> tuple[float, float, float]:
    """What the score is made of: the normalised difference of compressed sizes, how much text it rests on, and 1.

    The difference is the size against the bad dictionary less that against the good
    one, divided by the length. A few bytes more in the divisor keep the chance
    differences of short texts small. The text is compressed in chunks, so that the
    dictionaries and not its own earlier parts decide, however long it is.
    """
    data = (text or "").encode()
    whole = len(data) + SHORT_BYTES
    return sum(len(bad.compress(c)) - len(good.compress(c)) for c in chunks(data)) / whole, len(data) / whole, 1.0


def compressors(good: bytes, bad: bytes) -> tuple[zstandard.ZstdCompressor, zstandard.ZstdCompressor]:
    plain = zstandard.ZstdCompressionParameters.from_level(3, write_content_size=0, write_dict_id=0)
    return tuple(zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(d), compression_params=plain) for d in (good, bad))


def dictionary(texts: list[str]) -> bytes:
    """A trained dictionary, or the texts themselves when they are too few to train one."""
    pieces = [c for t in texts for c in chunks(t.encode())]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pieces, d=8, k=256).as_bytes()
    except zstandard.ZstdError:
        return b"".join(pieces)[:DICTIONARY_BYTES]


def calibrate(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Coefficients of a weighted logistic regression with a slight pull to zero, by Newton's method."""
    scale = np.maximum(np.abs(x).mean(axis=0), 1e-9)
    features, beta = x / scale, np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-features @ beta))
        curvature = (features * (weight * p * (1 - p))[:, None]).T @ features + 1e-2 * np.eye(len(beta))
        step = np.linalg.solve(curvature, features.T @ (weight * (y - p)) - 1e-2 * beta)
        beta += step
        if np.abs(step).max() < 1e-9:
            break
    return beta / scale


def fit(docs: DataFrame, labels: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> CompressionClassifier:
    """Learn from the documents (doc_id, text) that ``labels`` (doc_id, quality) marks 0 or 1.

    Up to ``sample_documents`` texts of each label, picked by a hash of their
    identifier, come to the driver: this bound is all that the model sees. Half of
    them build the dictionaries, the others set the curve, weighted by how common each
    label is. Without two examples of both labels the score is the share of good ones,
    or 0.5 without any. Only identifiers are shuffled to find the sample.
    """
    marks = labels.select("doc_id", "quality").where("quality in (0, 1)").distinct()
    marked = stored(docs.select("doc_id").join(marks, "doc_id"), "labeled")
    counts = {r["quality"]: r["count"] for r in marked.groupBy("quality").count().collect()}
    order = (F.xxhash64("doc_id"), F.col("doc_id"))
    picked = [marked.where(F.col("quality") == q).orderBy(*order).limit(sample_documents) for q in (1, 0)]
    rows = docs.select("doc_id", F.make_valid_utf8("text").alias("text")).join(F.broadcast(picked[0].union(picked[1]).distinct()), "doc_id").orderBy(*order, "text").collect()
    texts = {q: [r["text"] or "" for r in rows if r["quality"] == q] for q in (1, 0)}
    if min(map(len, texts.values())) < 2:
        share = (counts.get(1, 0) + 0.5) / (sum(counts.values()) + 1)
        return CompressionClassifier(b"", b"", np.array([0.0, 0.0, np.log(share / (1 - share))]))
    good, bad = (dictionary(texts[q][::2]) for q in (1, 0))
    pair = compressors(good, bad)
    x, y, weight = [], [], []
    for q, examples in texts.items():
        held = examples[1::2]
        x += [evidence(t, *pair) for t in held]
        y += [q] * len(held)
        weight += [counts[q] / len(held)] * len(held)
    weights = np.array(weight) * len(x) / sum(weight)
    return CompressionClassifier(good, bad, calibrate(np.array(x), np.array(y, dtype=float), weights))


def with_score(docs: DataFrame, model: CompressionClassifier) -> DataFrame:
    """``docs`` with ``score``, from 0 to 1 and higher for better text; it replaces a column of that name.

    The whole text counts, however long. Null and empty texts get the score of a
    text that says nothing. Bytes that are not UTF-8 are read as U+FFFD.
    """
    sent = docs.sparkSession.sparkContext.broadcast((model.good, model.bad, model.curve))

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        good, bad, curve = sent.value
        pair = compressors(good, bad)
        for texts in batches:
            x = np.array([evidence(t.as_py(), *pair) for t in texts]).reshape(-1, 3)
            yield pa.array(1 / (1 + np.exp(-x @ curve)), pa.float64())

    return docs.withColumn("score", score.asNondeterministic()(F.make_valid_utf8("text")))
