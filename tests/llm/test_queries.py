"""Corpus jobs on a folder of small tables against brute force; texts and credentials are made up for the test."""

from __future__ import annotations

import random
import re
import zlib
from hashlib import sha256

import pytest

from keelson.llm import queries

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SECRETS = (
    ("assign", re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 1, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 24),
)


def digest(parts) -> str:
    return sha256(",".join(parts).encode()).hexdigest()


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    rng = random.Random(21)
    words = ["red", "Über", "7", "stone", "and", "x_y"]
    items = {"10": rng.choices(words, k=40), "9": rng.choices(words, k=12), "b": ["stone", "7", "RED"], "c": [], "d": rng.choices(words, k=10)}
    keys = ["Token: 'abc_123'", "password=12345", 'API_KEY = "aaaa.bbbb"', "AKIA" + "Q7" * 8, "AKIA" + "Z" * 15, "0a" * 12, "ab" * 11 + "c", "secret=" + "3f" * 20]
    texts = [None, "", "stone, 7 red", "é" * 50]
    for _ in range(120):
        item = items[rng.choice(list(items))]
        at = rng.randrange(len(item) + 1)
        texts.append(rng.choice(" \n").join([*rng.choices(words, k=rng.randrange(15)), *item[at : at + rng.randrange(30)], rng.choice(keys), *rng.choices(words, k=3)]))
    docs = [*enumerate(texts), (5, texts[5]), (None, texts[9])]
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(docs, "doc_id bigint, text string").repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(k, "; ".join(v)) for k, v in items.items()], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, docs, {k: "; ".join(v) for k, v in items.items()}


def words_of(text: str | None) -> list[bytes]:
    return WORD.findall((text or "").encode().lower())


def test_benchmark_contamination(spark, tables):
    folder, docs, items = tables
    expected = []
    for i, text in docs:
        own, hit, found = words_of(text), set(), set()
        for name, item in items.items():
            known = words_of(item)
            n = min(10, len(known))
            windows = [known[a : a + n] for a in range(len(known) - n + 1)] if n else []
            for a in range(len(own)):
                if own[a : a + n] in windows:
                    hit.update(range(a, a + n))
                    found.add(name)
        expected.append((i, len(own), len(hit), len(found), digest(sorted(found)), bool(hit)))
    rows = queries.benchmark_contamination(spark, folder).select("doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated").collect()
    assert sorted(map(str, map(tuple, rows))) == sorted(map(str, expected))
    assert {e[3] for e in expected} >= {0, 1, 2}


def test_document_secrets(spark, tables):
    folder, docs, _ = tables
    expected = []
    for i, text in docs:
        spans = [(m.start(), k, kind, m.end()) for k, (kind, p, g, least) in enumerate(SECRETS) for m in p.finditer(text or "") if len(m[g]) >= least]
        counts = [sum(s[1] == k for s in spans) for k in range(3)]
        expected.append((i, *counts, digest(f"{kind}:{a}:{b}" for a, _, kind, b in sorted(spans))))
    rows = queries.document_secrets(spark, folder).select("doc_id", "n_assign", "n_access", "n_hex", "base_sha256").collect()
    assert sorted(map(str, map(tuple, rows))) == sorted(map(str, expected))
    assert all(any(e[k] for e in expected) for k in (1, 2, 3))


def test_document_shards(spark, tables):
    folder, docs, _ = tables
    rows = queries.document_shards(spark, folder).collect()
    expected = [(i, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t in docs]
    assert sorted(str((r["doc_id"], r["size"], r["text_crc32"])) for r in rows) == sorted(map(str, expected))
    sizes = [sum(r["shard"] == s for r in rows) for s in range(24)]
    assert sum(sizes) == len(docs) and max(sizes) - min(sizes) <= 1
    assert sorted((r["shard"], r["slot"]) for r in rows) == [(s, k) for s, n in enumerate(sizes) for k in range(n)]
