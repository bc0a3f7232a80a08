"""Benchmark passages, licences, secrets and addresses, on small texts made up for these tests."""

from __future__ import annotations

import random
import re
import textwrap
import uuid

from pyspark.sql import functions as F

from keelson.llm import decontamination, licenses, secrets, url_filter
from keelson.llm.licence_texts import LICENCES


def docs(spark, texts):
    """Documents with extra columns that have the names of results."""
    return spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, n_words int, spans string")


def slow_matches(text, items, window):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    doc, hit, names = words(text), set(), set()
    for name, item in items:
        w = words(item)
        k = min(window, len(w))
        for a in range(len(w) - k + 1 if k else 0):
            for b in range(len(doc) - k + 1):
                if doc[b : b + k] == w[a : a + k]:
                    hit.update(range(b, b + k))
                    names.add(str(name or ""))
    return len(doc), len(hit), names


def test_benchmark_passages(spark):
    rng = random.Random(2)
    vocabulary = ["a", "B", "ç", "d4", "É", "\U0001f600"]
    text = lambda n: rng.choice([" ", "-", "\n"]).join(rng.choices(vocabulary, k=n))
    items = [(1, text(12)), (2, text(30)), (3, "É a d4"), (4, ""), (5, None), (None, "zz"), (1, text(11))]
    texts = [text(rng.randrange(0, 60)) for _ in range(80)] + [None, "", "...", items[1][1] * 2, "zz", "a " * 20_000]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    for block_words in (5_000_000, 10):
        found = decontamination.benchmark_matches(docs(spark, texts), benchmark, 4, block_words)
        rows = found.select("doc_id", "n_words", decontamination.hit_words().alias("hit"), "matches").collect()
        got = {r["doc_id"]: (r["n_words"], r["hit"], {m["item"] for m in r["matches"]}) for r in rows}
        assert got == {i: slow_matches(t, items, 4) for i, t in enumerate(texts)}


def test_a_match_is_as_long_as_the_shared_passage(spark):
    item = " ".join(f"q{i}" for i in range(40))
    found = decontamination.benchmark_matches(docs(spark, [f"x y {' '.join(item.split()[5:30])} z", "clean"]), spark.createDataFrame([(7, item)], "item_id bigint, text string"))
    rows = found.orderBy("doc_id").collect()
    assert [tuple(m) for m in rows[0]["matches"]] == [("7", 5, 2, 25)] and rows[1]["matches"] == []
    kept = decontamination.decontaminate(docs(spark, [item, "clean"]), spark.createDataFrame([(7, item)], "item_id bigint, text string"))
    assert [r["text"] for r in kept.collect()] == ["clean"] and kept.columns == ["doc_id", "text", "n_words", "spans"]


def test_licences(spark):
    mit = LICENCES[0][1]
    british = mit.replace("sublicense", "sub-licence").replace(". ", ".\n\n").upper()
    texts = ["Copyright (c) 2020 Somebody\n\n" + mit, british, "Some text.\nReleased under the MIT Licence!\nMore.", None, "", "no licence", mit + " and more", "SPDX-License-Identifier: Apache-2.0"]
    rows = licenses.find_licences(docs(spark, texts)).orderBy("doc_id").collect()
    assert [(r["licence"], r["notices"]) for r in rows] == [("MIT", ["MIT"]), ("MIT", []), (None, ["MIT"]), (None, []), (None, []), (None, []), (None, []), ("Apache-2.0", ["Apache-2.0"])]


def test_long_licences(spark):
    names = ["Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "CC0-1.0", "CC-BY-4.0", "CC-BY-SA-4.0", "BSL-1.0", "Unlicense"]
    texts = [next((t for n, t in LICENCES if n == name), "") for name in names]
    rows = licenses.find_licences(docs(spark, [t.replace("\n", "\r\n") for t in texts])).orderBy("doc_id").collect()
    assert [r["licence"] for r in rows] == names


def test_wrapped_licences(spark):
    """Every known licence at many widths; paragraphs that state a copyright keep their lines."""

    def wrapped(text, width):
        parts = re.split(r"\n\s*\n", text)
        return "\n\n".join(p if re.search(r"(?i)copyright (\(c\)|\[)", p) else textwrap.fill(p, width, break_long_words=False) for p in parts)

    statements = ["Copyright (c) 2020 Somebody", "Copyright 2020 Somebody", "(c) 2020 Somebody", "Copyright The Authors", "© Somebody", "Copyright <YEAR> <OWNER>"]
    texts = [(name, wrapped(text, width)) for name, text in LICENCES for width in range(30, 120, 9 if len(text) < 3_000 else 40)]
    texts += [("MIT", f"{s}\n\n{wrapped(LICENCES[0][1], 70)}") for s in statements]
    rows = licenses.find_licences(docs(spark, [t for _, t in texts])).orderBy("doc_id").collect()
    assert [(n, t[:200]) for (n, t), r in zip(texts, rows, strict=True) if r["licence"] != n] == []


def test_secrets(spark):
    rng = random.Random(1)
    symbols = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
    # None of these values is a real credential.
    keys = ["".join(rng.choices(symbols, k=44)) for _ in range(30)]
    texts = [
        'é Token = "abcdef"; secret: abc; \u017fecret=abcdefgh',
        "AKIA" + "A1" * 8 + " AKIA123",
        "x" + "0f" * 12 + " " + "0f" * 11,
        None,
        "",
        *keys,
        *(f"Qq1{'q' * n}" for n in range(20, 60)),
    ]
    rows = secrets.find_secrets(docs(spark, texts)).orderBy("doc_id").select(secrets.written(F.col("spans")).alias("s")).collect()
    assert [r["s"] for r in rows[:5]] == ["assign:2:17", "access:0:20", "hex:1:25", "", ""]
    assert sum(r["s"].startswith("random:0:") for r in rows[5:35]) >= 27
    assert all(r["s"] == "" for r in rows[35:])


def test_random_keys_in_their_surroundings(spark):
    """Keys made up for the test, after names, in addresses and in every alphabet."""
    rng = random.Random(3)
    lower, digits = "abcdefghijklmnopqrstuvwxyz", "0123456789"
    key = lambda symbols, n=40: "".join(rng.choices(symbols, k=n))
    mixed = lower + lower.upper() + digits
    forms = {
        "AUTH_KEY=%s": lambda: key(mixed + "+/", 42) + "==",
        "https://example.org/some-path/x?sig=%s&v=1": lambda: key(mixed),
        "https://example.org/a_b/%s": lambda: key(lower + digits),
        "key-%s": lambda: key(lower + digits),
        "%s": lambda: key(lower.upper() + digits),
        "Order-%s": lambda: str(uuid.UUID(int=rng.getrandbits(128), version=4)),
    }
    texts = [(form.index("%"), k, form % k) for form, make in forms.items() for k in (make() for _ in range(20))]
    rows = secrets.find_secrets(docs(spark, [t for _, _, t in texts])).orderBy("doc_id").collect()
    hits = [any(s["start"] <= at + 1 and s["end"] == at + len(k) for s in r["spans"]) for r, (at, k, _) in zip(rows, texts, strict=True)]
    assert all(sum(hits[i : i + 20]) >= 17 for i in range(0, len(hits), 20)), [sum(hits[i : i + 20]) for i in range(0, len(hits), 20)]


def test_addresses(spark):
    urls = {
        "http://a.example.net/en/1": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "http://EXAMPLE.NET/EN/1?x#y": ("example.net", "/EN/1", "net/", "block"),
        "https://net": ("net", "", None, "allow"),
        "https://myexample.com/de/": ("myexample.com", "/de/", None, "allow"),
        "https://example.com/de": ("example.com", "/de", None, "allow"),
        "x://y.org/fr/?a://b.net/": ("y.org", "/fr/", "org/fr/", "allow"),
        "http://www.casino-win.example.com/en/": ("www.casino-win.example.com", "/en/", None, "block"),
        "http://casinos.example.com/Poker/": ("casinos.example.com", "/Poker/", None, "block"),
        "no scheme": ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "mine") for u in [*urls, None]], "url string, rule string")
    rows = {r["url"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_filter.judge_urls(pages).collect()}
    assert rows == urls | {None: ("", "", None, "allow")}


def test_empty_tables(spark):
    nothing, item = docs(spark, []), spark.createDataFrame([], "item_id bigint, text string")
    assert decontamination.benchmark_matches(nothing, item).count() == 0
    assert decontamination.benchmark_matches(docs(spark, ["a b"]), item).where("size(matches) = 0 and n_words = 2").count() == 1
    assert licenses.find_licences(nothing).count() == 0
    assert secrets.find_secrets(nothing).count() == 0
    assert url_filter.judge_urls(spark.createDataFrame([], "url string")).count() == 0
