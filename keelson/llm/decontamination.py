"""Finding and removing documents that repeat passages of benchmark items, by suffix arrays over the documents."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 10
BLOCK_WORDS = 2_000_000
SHARD_CHARACTERS = 16_000_000
MATCHES = "array<struct<item:string,item_at:bigint,doc_at:bigint,words:bigint>>"
HITS = f"struct<n_words:bigint,spans:{MATCHES}>"
SPAN = pa.struct([("item", pa.string()), ("item_at", pa.int64()), ("doc_at", pa.int64()), ("words", pa.int64())])

# Word bytes are digits, letters and everything outside ASCII; A-Z are lowered, all else separates.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(FOLD).split()


def sort_keys(words: np.ndarray) -> np.ndarray:
    """Rows of word codes as byte strings, which sort in the same order."""
    return np.ascontiguousarray(words, dtype=">u4").view(f"S{4 * words.shape[1]}").ravel()


def item_suffixes(items: list[tuple[str, list[bytes]]], window: int) -> SimpleNamespace:
    """The test suffixes of one block of items, cut to the window and coded by the block's own vocabulary.

    They come sorted, as the first and the last key that a match can have, with
    ``owners``: item, place in it and number of words. About 100 bytes a word. A plain
    namespace can be read by tasks without this package.
    """
    codes: dict[bytes, int] = {}
    keys, owners = [np.zeros((0, window), dtype=np.uint32)], [np.zeros((0, 3), dtype=np.int32)]
    for k, (_, words) in enumerate(items):
        coded = np.array([codes.setdefault(w, len(codes) + 1) for w in words], dtype=np.uint32)
        size = min(window, len(words))
        suffixes = np.zeros((len(words) - size + 1, window), dtype=np.uint32)
        suffixes[:, :size] = sliding_window_view(coded, size)
        keys.append(suffixes)
        owners.append(np.array([(k, at, size) for at in range(len(suffixes))], dtype=np.int32))
    words, owner = np.concatenate(keys), np.concatenate(owners)
    # After the words of a shorter item anything may follow.
    first, last = sort_keys(words), sort_keys(np.where(words == 0, np.uint32(2**32 - 1), words))
    order = np.argsort(first)
    return SimpleNamespace(codes=codes, names=[name for name, _ in items], first=first[order], last=last[order], owners=owner[order])


def shards_of(texts: Iterable[str | None], characters: int) -> Iterator[list[str | None]]:
    """Consecutive texts, in lists that end once they hold ``characters``."""
    shard, size = [], 0
    for text in texts:
        shard.append(text)
        size += len(text or "")
        if size >= characters:
            yield shard
            shard, size = [], 0
    if shard:
        yield shard


def find_in_shard(texts: list[str | None], probes: SimpleNamespace, window: int) -> list[tuple[int, list[tuple[str, int, int, int]]]]:
    """Per text: its number of words, and its longest verbatim matches (item, place in item, place in text, words).

    The texts form one shard. Words that no item has are coded 0 and match
    nothing, so the suffix array keeps only the suffixes that start with enough
    known words to hold a window; they are ordered by their first ``window`` words.
    """
    get, coded = probes.codes.get, []
    for text in texts:
        coded.append(np.array([get(w, 0) for w in words_of(text)] + [0], dtype=np.uint32))
    starts = np.cumsum([0, *map(len, coded)])
    tokens = np.concatenate([*coded, np.zeros(window, dtype=np.uint32)])
    gaps, places = np.flatnonzero(tokens == 0), np.arange(starts[-1])
    shortest = int(probes.owners[:, 2].min(initial=window))
    places = places[gaps[np.searchsorted(gaps, places)] - places >= shortest]
    keys = sort_keys(sliding_window_view(tokens, window)[places])
    order = np.argsort(keys)
    keys, places = keys[order], places[order]

    found: list[list[tuple[int, int, int, int]]] = [[] for _ in texts]
    low, high = np.searchsorted(keys, probes.first, side="left"), np.searchsorted(keys, probes.last, side="right")
    for probe in np.flatnonzero(low < high).tolist():
        item, item_at, size = probes.owners[probe].tolist()
        at = places[low[probe] : high[probe]]
        docs = np.searchsorted(starts, at, side="right") - 1
        for doc, doc_at in zip(docs.tolist(), (at - starts[docs]).tolist(), strict=True):
            found[doc].append((item, doc_at - item_at, item_at, size))
    return [(len(codes) - 1, longest(hits, probes.names)) for codes, hits in zip(coded, found, strict=True)]


def longest(hits: list[tuple[int, int, int, int]], names: list[str]) -> list[tuple[str, int, int, int]]:
    """Join windows of one item that continue each other in both texts."""
    out = []
    for (item, shift), group in groupby(sorted(hits), key=lambda h: h[:2]):
        begin = end = -1
        for _, _, at, size in group:
            if begin >= 0 and at > end - size + 1:
                out.append((names[item], begin, begin + shift, end - begin))
                begin = -1
            begin, end = (at if begin < 0 else begin), at + size
        out.append((names[item], begin, begin + shift, end - begin))
    return out


def item_blocks(benchmark: DataFrame, block_words: int) -> Iterator[list[tuple[str, list[bytes]]]]:
    block, size = [], 0
    for row in benchmark.select(F.col("item_id").cast("string").alias("item"), F.make_valid_utf8("text").alias("text")).toLocalIterator():
        if words := words_of(row["text"]):
            block.append((row["item"] or "", words))
            size += len(words)
        if size >= block_words:
            yield block
            block, size = [], 0
    yield block


def _search(probes: Broadcast, window: int) -> Callable[[str], Column]:
    """A column function that looks up the test suffixes of ``probes`` in each batch of texts."""

    @F.arrow_udf(HITS)
    def search(texts: pa.Array) -> pa.Array:
        shards = shards_of((t.as_py() for t in texts), SHARD_CHARACTERS)
        found = [result for shard in shards for result in find_in_shard(shard, probes.value, window)]
        return pa.array([{"n_words": n, "spans": [dict(zip(SPAN.names, s, strict=True)) for s in spans]} for n, spans in found], pa.struct([("n_words", pa.int64()), ("spans", pa.list_(SPAN))]))

    return search.asNondeterministic()


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``docs`` with ``n_words`` and ``matches``, the passages each document shares with items of ``benchmark``.

    A passage is at least ``window`` words long, or a whole item of fewer words.
    ``matches`` holds item, item_at, doc_at and words (places count words from 0);
    both columns replace columns of these names. A null or wordless text has no
    words and no matches; wordless items match nothing; a null item_id reads as an
    empty name. Bytes that are not UTF-8 are read as U+FFFD. Empty tables are fine.

    Documents that reach a task together form shards of about ``SHARD_CHARACTERS``
    characters with a suffix array each, in which every test suffix is looked up by binary search. Items go to the tasks in
    blocks of about ``block_words`` words, one pass over the documents each.
    """
    spark = docs.sparkSession
    docs = docs.drop("n_words", "matches").withColumn("matches", F.expr(f"cast(array() as {MATCHES})"))
    for block in item_blocks(benchmark, block_words):
        sent = spark.sparkContext.broadcast(item_suffixes(block, window))
        docs = docs.withColumn("__hit", _search(sent, window)(F.make_valid_utf8("text")))
        docs = docs.withColumns({"n_words": F.col("__hit.n_words"), "matches": F.concat("matches", "__hit.spans")}).drop("__hit")
    return docs


def hit_words(matches: str = "matches"):
    """Number of words of a document that lie in any match: spans in order, each counted from where the last one ended."""
    spans = F.array_sort(F.transform(matches, lambda m: F.struct(m["doc_at"].alias("a"), (m["doc_at"] + m["words"]).alias("b"))))
    zero = F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0).cast("bigint").alias("end"))
    step = lambda s, m: F.struct((s["n"] + F.greatest(F.lit(0).cast("bigint"), m["b"] - F.greatest(s["end"], m["a"]))).alias("n"), F.greatest(s["end"], m["b"]).alias("end"))
    return F.aggregate(spans, zero, step)["n"]


def decontaminate(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The rows of ``docs``, unchanged, that share no passage with any item of ``benchmark``."""
    return benchmark_matches(docs, benchmark, window).where(F.size("matches") == 0).select(*docs.columns)
