"""Byte-pair encoding of whole texts by a guess that is checked: longest matches first, exact merging only where they are wrong."""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator
from itertools import accumulate, chain, zip_longest
from typing import Any

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Contractions, letters, digits and other marks, each with a space before it if there is one, and runs of white space.
WORD = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
CACHED_BYTES = 1 << 27
CHARACTERS_AT_ONCE = 1 << 20
# Longest word in bytes that is merged together with others, one merge at a time.
SHORT = 64
NEVER = 1 << 40


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary files: printable bytes as they are, the others from U+0100 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def read_vocabulary(spark: SparkSession, path: str) -> dict[str, Any]:
    """The tokens and merges of a byte-level tokenizer file, as plain tables for ``with_tokens`` and ``with_text``.

    The file is read once, on any file system Spark reads, and sent to the tasks.
    Vocabularies in which merges make a token twice, or out of two tokens that appear later, are refused.
    """
    [row] = spark.read.text(path, wholetext=True).collect()
    file = json.loads(row["value"])
    letters, named = byte_letters(), file["model"]["vocab"]
    as_bytes = {name: bytes(letters[c] for c in name) for name in named}
    special = {t["content"]: t["id"] for t in file["added_tokens"]}
    size = max([*named.values(), *special.values()]) + 1

    left, right, made = np.full(size, -1), np.full(size, -1), np.full(size, -1)
    pairs: dict[tuple[int, int], tuple[int, int]] = {}
    for rank, merge in enumerate(file["model"]["merges"]):
        a, b = merge.split(" ") if isinstance(merge, str) else merge
        x, y, whole = named[a], named[b], named[a + b]
        if made[whole] >= 0 or max(made[x], made[y]) >= rank or (len(a) > 1 and made[x] < 0) or (len(b) > 1 and made[y] < 0):
            raise ValueError(f"merge {rank} of {path} does not make a new token of earlier ones")
        left[whole], right[whole], made[whole], pairs[x, y] = x, y, rank, (rank, whole)

    # Pairs are listed in the order of their merges.
    keys = np.array([x * size + y for x, y in pairs], dtype=np.int64)
    order = np.argsort(keys)
    vocabulary = {
        "left": left, "right": right, "made": made, "pairs": pairs, "special": special,
        "keys": keys[order], "ranks": order, "wholes": np.array([whole for _, whole in pairs.values()]),
        "bytes": [b""] * size,
    }
    for name, i in named.items():
        vocabulary["bytes"][i] = as_bytes[name]
    for content, i in special.items():
        vocabulary["bytes"][i] = content.encode()
    vocabulary["starts"] = _beginnings(vocabulary, named.values())
    return vocabulary


def _beginnings(vocabulary: dict[str, Any], ids) -> dict[bytes, int]:
    """Every beginning of a token, with the token's id where it is a whole one that its own bytes merge into, else -1."""
    made = vocabulary["made"]
    merged = np.flatnonzero(made >= 0)
    sound = np.ones(len(made), dtype=bool)
    sound[merged] = compatible(vocabulary, vocabulary["left"][merged], vocabulary["right"][merged], 2 * made[merged])
    for i in merged[np.argsort(made[merged])]:
        sound[i] &= sound[vocabulary["left"][i]] & sound[vocabulary["right"][i]]
    starts: dict[bytes, int] = {}
    for i in ids:
        token = vocabulary["bytes"][i]
        for end in range(1, len(token)):
            starts.setdefault(token[:end], -1)
        if sound[i]:
            starts[token] = i
    return starts


def merge_ranks(vocabulary: dict[str, Any], x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """The place of the merge of each pair of tokens among all merges, or ``NEVER``."""
    keys, key = vocabulary["keys"], x * len(vocabulary["made"]) + y
    at = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
    return np.where(keys[at] == key, vocabulary["ranks"][at], NEVER)


def compatible(vocabulary: dict[str, Any], a: np.ndarray, b: np.ndarray, until: np.ndarray | None = None) -> np.ndarray:
    """For every pair of neighbouring tokens: whether no merge crosses their border when their bytes are merged together.

    The parts at a border are followed back in time, from the finished tokens to
    single bytes. While two parts touch, their own merge must not be due; of
    equal merges the one further left comes first. ``until`` ends the time looked
    at, in half ranks.
    """
    left, right, made = (vocabulary[k] for k in ("left", "right", "made"))
    holds = np.ones(len(a), dtype=bool)
    open_pairs, x, y = np.arange(len(a)), np.asarray(a, np.int64), np.asarray(b, np.int64)
    end = np.full(len(a), NEVER) if until is None else np.asarray(until, np.int64)
    while len(open_pairs):
        rank = merge_ranks(vocabulary, x, y)
        crossed = (rank < NEVER) & (2 * rank < end)
        holds[open_pairs[crossed]] = False
        on = ~crossed & (np.maximum(made[x], made[y]) >= 0)
        open_pairs, x, y = open_pairs[on], x[on], y[on]
        # The part made last is taken apart: what it was merged from touched the border until then.
        of_y = made[y] >= made[x]
        end = np.where(of_y, 2 * made[y] + 1, 2 * made[x])
        x, y = np.where(of_y, x, right[x]), np.where(of_y, left[y], y)
    return holds


def longest_matches(word: bytes, starts: dict[bytes, int]) -> list[int]:
    """The longest token at the start of ``word``, then at the start of what is left, and so on; empty if a byte has none."""
    get, size, found, at = starts.get, len(word), [], 0
    while at < size:
        best = -1
        for end in range(at + 1, size + 1):
            token = get(word[at:end])
            if token is None:
                break
            if token >= 0:
                best, stop = token, end
        if best < 0:
            return []
        found.append(best)
        at = stop
    return found


def merge_exactly(words: list[bytes], vocabulary: dict[str, Any]) -> list[list[int]]:
    """The tokens of each word by the merges themselves: always the earliest one that applies, the leftmost first."""
    single = np.array([vocabulary["starts"].get(bytes([b]), -1) for b in range(256)])
    short = [w for w in words if len(w) <= SHORT]
    together = iter(_merge_together(short, single, vocabulary))
    return [next(together) if len(w) <= SHORT else _merge_long(single[np.frombuffer(w, np.uint8)].tolist(), vocabulary["pairs"]) for w in words]


def _merge_together(words: list[bytes], single: np.ndarray, vocabulary: dict[str, Any]) -> list[list[int]]:
    """Take every word one merge further at a time, until none applies."""
    tokens = single[np.frombuffer(b"".join(words), np.uint8)]
    owner = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)))

    def ranks(at: np.ndarray) -> np.ndarray:
        after = np.minimum(at + 1, len(tokens) - 1)
        return np.where((at < after) & (owner[at] == owner[after]), merge_ranks(vocabulary, tokens[at], tokens[after]), NEVER)

    due = ranks(np.arange(len(tokens)))
    while len(due) and due.min() < NEVER:
        starts = np.flatnonzero(np.diff(owner, prepend=-1))
        earliest = np.repeat(np.minimum.reduceat(due, starts), np.diff(starts, append=len(owner)))
        hits = np.flatnonzero((due == earliest) & (due < NEVER))
        at = hits[np.flatnonzero(np.diff(owner[hits], prepend=-1))]
        tokens[at] = vocabulary["wholes"][due[at]]
        left = np.ones(len(tokens), dtype=bool)
        left[at + 1] = False
        tokens, owner, due = tokens[left], owner[left], due[left]
        at -= np.arange(len(at))
        changed = np.concatenate([at, at[at > 0] - 1])
        due[changed] = ranks(changed)
    ends = np.cumsum(np.bincount(owner, minlength=len(words))).tolist() if words else []
    flat = tokens.tolist()
    return [flat[a:b] for a, b in zip([0, *ends], ends)]


def _merge_long(tokens: list[int], pairs: dict[tuple[int, int], tuple[int, int]]) -> list[int]:
    """Keep the merges that are due in a heap, for words of any length."""
    size = len(tokens)
    following, previous = list(range(1, size + 1)), list(range(-1, size - 1))
    due = [(*pairs[p], i, p) for i, p in enumerate(zip(tokens, tokens[1:])) if p in pairs]
    heapq.heapify(due)
    while due:
        _, whole, i, pair = heapq.heappop(due)
        j = following[i]
        if j >= size or (tokens[i], tokens[j]) != pair:
            continue
        tokens[i], tokens[j], following[i] = whole, -1, following[j]
        if following[i] < size:
            previous[following[i]] = i
        for k in (previous[i], i):
            if k >= 0 and following[k] < size and (p := (tokens[k], tokens[following[k]])) in pairs:
                heapq.heappush(due, (*pairs[p], k, p))
    return [t for t in tokens if t >= 0]


def encode_words(words: list[str], vocabulary: dict[str, Any]) -> list[bytes]:
    """The tokens of each word as 32-bit integers: longest matches if all their borders hold, else those of ``merge_exactly``."""
    encoded = [w.encode() for w in words]
    guesses = [longest_matches(w, vocabulary["starts"]) for w in encoded]
    sizes = np.fromiter(map(len, guesses), np.int64, len(guesses))
    tokens = np.fromiter(chain.from_iterable(guesses), np.int64, int(sizes.sum()))
    owner = np.repeat(np.arange(len(words)), sizes)
    inside = np.flatnonzero(owner[:-1] == owner[1:])
    wrong = sizes == 0
    wrong[owner[inside[~compatible(vocabulary, tokens[inside], tokens[inside + 1])]]] = True
    failed = np.flatnonzero(wrong).tolist()
    for i, exact in zip(failed, merge_exactly([encoded[i] for i in failed], vocabulary), strict=True):
        guesses[i] = exact
    flat = np.fromiter(chain.from_iterable(guesses), np.int32).tobytes()
    ends = list(accumulate((4 * len(g) for g in guesses), initial=0))
    return [flat[a:b] for a, b in zip(ends, ends[1:])]


class Encoder:
    """Encodes texts and remembers the tokens of their words, and of the stretches between their single spaces."""

    def __init__(self, vocabulary: dict[str, Any]):
        self.vocabulary, self.word = vocabulary, regex.compile(WORD)
        special = vocabulary["special"]
        self.special = {name: np.array([i], np.int32).tobytes() for name, i in special.items()}
        self.names = re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")") if special else None
        self.forget()

    def forget(self) -> None:
        self.words: dict[str, bytes] = {}
        self.stretches: dict[str, bytes | None] = {}
        self.room = CACHED_BYTES

    def encode(self, texts: list[str]) -> list[bytes]:
        """The tokens of every text as 32-bit integers."""
        if self.room < 0:
            self.forget()
        # Every second part is the name of a special token.
        parts = [self.names.split(text) if self.names else [text] for text in texts]
        plain = [[_stretches(part) for part in of_text[::2]] for of_text in parts]
        known = self.stretches
        if new := [s for s in dict.fromkeys(s for of_text in plain for part in of_text for s in part) if s not in known]:
            even = [s for s in new if (inner := s.removeprefix(" ")) and not inner[0].isspace() and not inner[-1].isspace()]
            known.update(dict.fromkeys(new))
            known.update(zip(even, self._by_words(even), strict=True))
            self.room -= sum(map(len, new)) * 8 + 200 * len(new)
        out = []
        for of_text, stretches in zip(parts, plain, strict=True):
            tokens = [self._joined(part) for part in stretches]
            names = [self.special[name] for name in of_text[1::2]]
            out.append(b"".join(chain.from_iterable(zip_longest(tokens, names, fillvalue=b""))))
        return out

    def _joined(self, stretches: list[str]) -> bytes:
        tokens = list(map(self.stretches.__getitem__, stretches))
        if None not in tokens:
            return b"".join(tokens)
        # Where other white space touches a space, the stretches around it are read as one.
        out, at = [], 0
        while at < len(stretches):
            end = at + 1
            while end < len(stretches) and (tokens[end - 1] is None or tokens[end] is None):
                end += 1
            out.append(tokens[at] if end == at + 1 and tokens[at] is not None else self._by_words(["".join(stretches[at:end])])[0])
            at = end
        return b"".join(out)

    def _by_words(self, stretches: list[str]) -> list[bytes]:
        split = list(map(self.word.findall, stretches))
        if new := [w for w in dict.fromkeys(chain.from_iterable(split)) if w not in self.words]:
            self.words.update(zip(new, encode_words(new, self.vocabulary), strict=True))
            self.room -= sum(map(len, new)) * 8 + 200 * len(new)
        return [b"".join(map(self.words.__getitem__, words)) for words in split]


def _stretches(text: str) -> list[str]:
    """``text`` cut before every space: no word reaches across one with other characters than white space on both sides."""
    first, *others = text.split(" ")
    return [first, *map(" ".__add__, others)]


def _groups(texts: pa.Array) -> Iterator[list[str]]:
    """The texts in order, in lists of about ``CHARACTERS_AT_ONCE``."""
    group, size = [], 0
    for text in texts:
        group.append(text.as_py() or "")
        size += len(group[-1])
        if size >= CHARACTERS_AT_ONCE:
            yield group
            group, size = [], 0
    yield group


def with_tokens(docs: DataFrame, vocabulary: dict[str, Any], text: str = "text", ids: str = "ids") -> DataFrame:
    """``docs`` with ``ids``, the tokens of every whole text, as an array that replaces a column of that name.

    A null or empty text has no tokens. The names of special tokens in a text
    become these tokens. Bytes that are not UTF-8 are read as U+FFFD. An empty table
    gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(shared.value)
        for texts in batches:
            encoded = [tokens for group in _groups(texts) for tokens in encoder.encode(group)]
            ends = np.cumsum([0, *(len(tokens) // 4 for tokens in encoded)])
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(encoded), np.int32)))

    return docs.withColumn(ids, encode.asNondeterministic()(F.make_valid_utf8(text)))


def with_text(tokens: DataFrame, vocabulary: dict[str, Any], ids: str = "ids", text: str = "decoded") -> DataFrame:
    """``tokens`` with ``text``, what their ``ids`` stand for; bytes that are not UTF-8 become U+FFFD, null ids an empty text."""
    shared = tokens.sparkSession.sparkContext.broadcast(vocabulary["bytes"])

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        of, flat = shared.value.__getitem__, lists.flatten().to_numpy(zero_copy_only=False)
        ends = np.cumsum(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)).tolist()
        return pa.array([b"".join(map(of, flat[a:b].tolist())).decode(errors="replace") for a, b in zip([0, *ends], ends)], pa.string())

    return tokens.withColumn(text, decode(ids))
