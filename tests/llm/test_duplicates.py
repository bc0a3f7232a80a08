"""Exact copies, near copies and repeated lines against brute force, on small made-up texts."""

from __future__ import annotations

import os
import random

import pytest
import xxhash
from pyspark.sql import functions as F

from keelson.llm import exact_dedup, line_dedup, simhash
from keelson.llm.components import components
from keelson.llm.frequent import join_counted

SCHEMA = "doc_id bigint, text string, source string, bucket string, node string"
WORDS = [f"w{i}x{i * i}" for i in range(400)]


def docs(spark, rows):
    """Documents with extra columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, "s", "b", "n") for i, t in rows], SCHEMA)


def written(spark, tmp_path, rows):
    path = str(tmp_path / "documents.parquet")
    docs(spark, rows).repartition(3).write.parquet(path)
    return path


def shorten(text):
    return F.substring(F.sha2(text, 256), 1, 1)


@pytest.mark.parametrize("digest", [exact_dedup.sha256, shorten])
def test_exact_copies(spark, tmp_path, digest):
    texts = ["a", "b", None, "", "a", "A", "a ", "é" * 5000, "é" * 5000] + [f"t{i % 23}" for i in range(60)]
    rows = [*enumerate(texts), (None, "a"), (4, "a")]
    found = exact_dedup.deduplicate(spark, written(spark, tmp_path, rows), digest=digest).collect()
    groups: dict[str, list] = {}
    for i, t in rows:
        groups.setdefault(t or "", []).append(i)
    expected = sorted((str(i), max(x for x in ids if x is not None), len(ids)) for ids in groups.values() for i in ids)
    assert sorted((str(r["doc_id"]), r["keep_id"], r["group_size"]) for r in found) == expected
    assert sum(r["kept"] for r in found) == len(groups)


def test_exact_copies_of_later_files_join_earlier_groups(spark, tmp_path):
    path, work = written(spark, tmp_path, [(1, "a"), (2, "b")]), str(tmp_path / "work")
    exact_dedup.deduplicate(spark, path, work).collect()
    docs(spark, [(3, "a")]).write.mode("append").parquet(path)
    found = {r["doc_id"]: (r["keep_id"], r["group_size"]) for r in exact_dedup.deduplicate(spark, path, work).collect()}
    assert found == {1: (3, 2), 2: (2, 1), 3: (3, 2)}


def test_exact_copies_in_later_files_with_old_time_stamps(spark, tmp_path):
    table, work = tmp_path / "late.parquet", str(tmp_path / "late-work")
    docs(spark, [(1, "a")]).write.parquet(str(table))
    assert exact_dedup.deduplicate(spark, str(table), work).count() == 1
    first = set(table.glob("part-*"))
    docs(spark, [(2, "a")]).write.mode("append").parquet(str(table))
    for file in set(table.glob("part-*")) - first:
        os.utime(file, (1_000_000_000, 1_000_000_000))
    assert {(r["doc_id"], r["kept"]) for r in exact_dedup.deduplicate(spark, str(table), work).collect()} == {(1, False), (2, True)}


def test_frequent_keys_are_joined_like_others(spark):
    keys = [0] * 300 + [1] * 40 + [None] * 5 + [k for k in range(2, 60) for _ in range(k % 3 + 1)]
    rows = spark.createDataFrame(list(enumerate(keys)), "row int, key int")
    groups = rows.where("key is not null and key % 5 < 4").groupBy("key").agg(F.count("*").alias("n"), F.min("row").alias("first"))
    expected = sorted((k, i, keys.count(k), keys.index(k)) for i, k in enumerate(keys) if k is not None and k % 5 < 4)
    for most in (1, 10, 10_000):
        assert sorted(tuple(r) for r in join_counted(rows, groups, "key", most).collect()) == expected
    assert join_counted(rows, groups.limit(0), "key").isEmpty()


def test_components_of_random_links(spark):
    rng = random.Random(5)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + [(i, i + 1) for i in range(1000, 1060)]
    parent: dict[int, int] = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in links:
        if a != b:
            parent[max(find(a), find(b))] = min(find(a), find(b))
    found = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {x: find(x) for x in parent}


def slow_fingerprint(text):
    words = (text or "").encode().lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in range(max(1, len(words) - 3))] if words else []
    bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    return bits - (1 << 64) if bits >> 63 else bits


def test_near_copies(spark):
    rng = random.Random(7)
    texts = [None, "", " \n", "one", "ONE", "Ärger über\u00a0alles heute", "x " * 20_000]
    for _ in range(12):
        base = rng.choices(WORDS, k=300)
        texts.append(" ".join(base))
        for _ in range(8):
            near = list(base)
            for _ in range(rng.randrange(1, 9)):
                near[rng.randrange(300)] = rng.choice(WORDS)
            texts.append(" ".join(near))
    rows = [*enumerate(texts), (None, "one"), (3, "one")]
    prints = [slow_fingerprint(t) for _, t in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if ((prints[i] ^ prints[j]) & (2**64 - 1)).bit_count() <= 4 and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    smallest = {g: min(i for (i, _), h in zip(rows, group, strict=True) if h == g and i is not None) for g in group}
    expected = sorted((str(i), p, smallest[g]) for (i, _), p, g in zip(rows, prints, group, strict=True))
    found = sorted((str(r["doc_id"]), r["simhash"], r["component_id"]) for r in simhash.near_duplicates(docs(spark, rows)).collect())
    assert found == expected
    assert len(set(group)) < len(set(prints))


def test_one_row_of_each_group_of_near_copies_stays(spark):
    rng = random.Random(5)
    one, two, three = (" ".join(rng.choices(WORDS, k=300)) for _ in range(3))
    rows = [(4, one), (2, one), (2, one), (None, one), (2, two), (None, three), (None, three), (7, None), (6, ""), (6, "")]
    table = docs(spark, rows)
    kept = simhash.without_near_copies(table)
    assert kept.columns == table.columns
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept.collect()) == sorted([(2, one), (2, two), (0, three), (6, "")])


def test_any_two_close_fingerprints_share_a_key():
    rng = random.Random(3)
    keys = simhash.ring_keys(4)
    for _ in range(2000):
        a = rng.getrandbits(64)
        b = a
        for bit in rng.sample(range(64), rng.randrange(5)):
            b ^= 1 << bit
        assert any((a ^ b) & mask & (2**64 - 1) == 0 for _, mask in keys)


def test_repeated_lines(spark):
    rng = random.Random(11)
    base = [" ".join(rng.choices(WORDS, k=40)) for _ in range(20)]
    near = [line.rsplit(" ", 1)[0] + " changed" for line in base]
    rows = [(1, "\n".join(base)), (2, "\n".join([*near, "", "  "])), (3, None), (4, ""), (5, base[0] + "\n" + base[0]), (None, "alone"), (6, "short")]
    found = line_dedup.near_duplicate_lines(docs(spark, rows)).collect()
    places = {(r["doc_id"], r["line_no"]): ((r["keep_doc_id"], r["keep_line_no"]), r["kept"]) for r in found}
    assert len(found) == sum((t or "").count("\n") + 1 for _, t in rows)
    assert all(places[2, k] == ((1, k), False) for k in range(20))
    assert places[5, 0] == places[5, 1] == ((1, 0), False)
    assert all(kept for at, (_, kept) in places.items() if at not in {(5, 0), (5, 1)} and (at[0] != 2 or at[1] > 19))
    left = {r["doc_id"]: r["text"] for r in line_dedup.without_repeated_lines(docs(spark, rows)).collect()}
    assert left == {1: "\n".join(base), 2: "\n  ", 3: None, 4: "", 5: "", 6: "short", None: "alone"}


def test_lines_are_compared_in_full(spark):
    """Addresses, lines without spaces and long numbers, all made up for the test."""
    rng = random.Random(12)
    spaceless = ["".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(60)) for _ in range(4)]
    apart = [*(f"https://example.org/{rng.getrandbits(80):x}" for _ in range(4)), *(f"12345678{rng.getrandbits(90)}" for _ in range(4)), *spaceless]
    words = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=5)) for _ in range(17)]
    near = [(" ".join(words), " ".join([*words[:8], "ZZZZZ", *words[9:]])), (spaceless[0], spaceless[0][1:]), ("123456789", "12345678")]
    rows = [(0, "\n".join([*apart, near[0][0], near[2][0]])), (1, "\n".join(second for _, second in near))]
    found = {(r["doc_id"], r["line_no"]): (r["keep_doc_id"], r["keep_line_no"]) for r in line_dedup.near_duplicate_lines(docs(spark, rows)).collect()}
    assert found == {(0, i): (0, i) for i in range(14)} | {(1, 0): (0, 12), (1, 1): (0, 8), (1, 2): (0, 13)}


def test_outlines_never_hide_a_similar_line(spark):
    """Edited copies of one line on both sides of the limit, as sets made up for the test."""
    rng = random.Random(5)
    base = [rng.getrandbits(63) for _ in range(60)]
    sets = [[*rng.sample(base, 60 - k), *(-rng.getrandbits(63) for _ in range(rng.randrange(k + 1)))] for k in range(20) for _ in range(4)]
    rows = spark.createDataFrame([(i, s) for i, s in enumerate([*sets, [7], [7, 8]])], "node int, set array<bigint>")
    rows = rows.select("node", "set", line_dedup.outline(F.col("set")).alias("outline"))
    x, y = rows.alias("x"), rows.alias("y")
    pairs = x.join(y, F.col("x.node") < F.col("y.node")).select(
        (line_dedup.jaccard(F.col("x.set"), F.col("y.set")) >= 0.8).alias("similar"),
        line_dedup.may_be_similar(F.col("x.outline"), F.col("y.outline"), 0.8).alias("possible"),
    )
    counts = {(r["similar"], r["possible"]): r["count"] for r in pairs.groupBy("similar", "possible").count().collect()}
    assert (True, False) not in counts
    assert counts[True, True] > 100
    assert counts[False, False] > 5 * counts[False, True]


def test_empty_tables(spark, tmp_path):
    nothing = docs(spark, [])
    assert exact_dedup.deduplicate(spark, written(spark, tmp_path, [])).count() == 0
    assert simhash.near_duplicates(nothing).count() == 0
    assert simhash.without_near_copies(nothing).count() == 0
    assert line_dedup.near_duplicate_lines(nothing).count() == 0
