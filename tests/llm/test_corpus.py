"""Shards, source mix, quality scores and the whole pipeline, on small made-up documents."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from keelson.llm import mixing, quality, sharding

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def docs(spark, rows):
    return spark.createDataFrame([(i, t, "en", s, len(t or "")) for i, t, s in rows], SCHEMA)


def stored(spark, df, tmp_path, name="documents"):
    df.repartition(5).write.parquet(path := str(tmp_path / f"{name}.parquet"))
    return spark.read.parquet(path)


def test_hypergeometric_draws_have_the_right_mean_and_spread():
    rng = np.random.default_rng(4)
    for good, total, drawn in ((5, 20, 7), (300, 1000, 120), (3 * 10**9, 10**10, 10**6)):
        draws = np.array([sharding.hypergeometric(rng, good, total, drawn) for _ in range(4000)])
        share = good / total
        spread = np.sqrt(drawn * share * (1 - share) * (total - drawn) / (total - 1))
        assert abs(draws.mean() - drawn * share) < 5 * spread / np.sqrt(len(draws))
        assert abs(draws.std() / spread - 1) < 0.08


def test_counts_that_partitions_draw_alone_fit_together():
    rows, shards = [40, 0, 7, 300, 1, 52, 100], 6
    before = np.cumsum([0, *rows])
    draws = np.array([[sharding.shard_counts(before, part, shards, seed) for part in range(len(rows))] for seed in range(1500)])
    assert (draws >= 0).all() and (draws.sum(axis=2) == rows).all()
    assert (draws.sum(axis=1) == [84, 84, 83, 83, 83, 83]).all()
    share = 84 / 500
    spread = np.sqrt(300 * share * (1 - share) * 200 / 499)
    assert abs(draws[:, 3, 0].mean() - 300 * share) < 5 * spread / np.sqrt(1500)
    assert abs(draws[:, 3, 0].std() / spread - 1) < 0.12


def test_shards(spark, tmp_path):
    rows = [(i if i % 7 else None, None if i % 5 == 0 else f"t{i}", None) for i in range(997)]
    given = stored(spark, docs(spark, rows).withColumn("slot", F.lit("x")), tmp_path)
    for rows_per_cell in (5_000, 10):
        found = sharding.shuffle_into_shards(given, 6, rows_per_cell=rows_per_cell)
        places = found.select("shard", "slot").collect()
        sizes = Counter(r["shard"] for r in places)
        assert max(sizes.values()) - min(sizes.values()) == 1
        assert sorted((r["shard"], r["slot"]) for r in places) == [(s, k) for s in range(6) for k in range(sizes[s])]
        assert found.drop("shard", "slot").exceptAll(given.drop("slot")).isEmpty()
        assert found.exceptAll(sharding.shuffle_into_shards(given, 6, rows_per_cell=rows_per_cell)).isEmpty()
    assert sharding.shuffle_into_shards(given.limit(0), 6).count() == 0


def test_permutations_are_complete(spark):
    for n in (1, 2, 97, 1000):
        numbers = spark.range(n).select(mixing.shuffled_index(F.col("id"), F.lit(n), F.lit(3)).alias("x")).collect()
        assert sorted(r["x"] for r in numbers) == list(range(n))
        assert n < 97 or [r["x"] for r in numbers] != list(range(n))


def test_targets_stop_at_three_times_a_source(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 1000), (None, 30)], "source string, source_size bigint")
    found = {r["source"]: r["target"] for r in mixing.source_targets(sizes).collect()}
    assert found == pytest.approx({"a": 30.0, None: 90.0, "b": 1920 * 2 / 3, "c": 1920 / 3})


def test_source_mix(spark, tmp_path):
    rng = random.Random(9)
    rows = [(i, " ".join(f"{i}-{k}" for k in range(rng.randrange(0, 300))) + "\n" * (i % 3), f"s{i % 4}" if i % 11 else None) for i in range(600)]
    rows += [(1, None, "s1"), (None, "x  y\tz", "s2"), (None, "x  y\tz", "s2"), (700, "long " * 20_000, "s3")]
    given = stored(spark, docs(spark, rows), tmp_path)
    taken = mixing.taken_words(given, block_words=64).collect()
    assert len(taken) == len(rows) and all(r["taken"] <= 3 * r["size"] for r in taken)
    by_source = {r["source"]: [r["target"], 0] for r in taken}
    for r in taken:
        by_source[r["source"]][1] += r["taken"]
    assert all(abs(got - target) <= 0.02 * target + 64 for target, got in by_source.values())

    mixed = mixing.mix(given, block_words=64)
    assert mixed.columns == [*given.columns, "output_shard"]
    words = {(r["doc_id"], r["source"]): r["n"] for r in mixed.groupBy("doc_id", "source").agg(F.sum(F.regexp_count("text", F.lit(mixing.WORD))).alias("n")).collect()}
    expected = Counter()
    for r in taken:
        expected[r["doc_id"], r["source"]] += r["taken"]
    assert words == {k: n for k, n in expected.items() if n}
    whole = mixed.where("doc_id is null").select("text").distinct().collect()
    assert {r["text"] for r in whole} <= {"x  y\tz", "x  ", "x", "  y\tz", "x  y", "\tz", "  y"}
    assert mixing.taken_words(given.limit(0)).count() == 0


def writing(rng, good):
    if good:
        return " ".join(rng.choice(["the", "river", "of", "quiet", "stones", "runs", "under", "old", "bridges", "slowly"]) for _ in range(rng.randrange(5, 200))) + "."
    return " ".join(rng.choice(["BUY", "NOW", "$$$", "!!!", "CLICK", "WIN"]) + "!!" for _ in range(rng.randrange(5, 200)))


def test_quality_scores_of_unseen_texts(spark):
    rng = random.Random(6)
    marks = {i: i % 3 != 0 for i in range(900)}
    given = docs(spark, [(i, writing(rng, good), "s") for i, good in marks.items()])
    labels = spark.createDataFrame([(i, int(good)) for i, good in marks.items() if i < 600] + [(None, 1), (5, None)], "doc_id bigint, quality int")
    model = quality.fit(given, labels)
    unseen = quality.with_score(given.where("doc_id >= 600"), model).collect()
    right = sum((r["score"] >= 0.5) == marks[r["doc_id"]] for r in unseen)
    assert right / len(unseen) > 0.97
    odd = quality.with_score(docs(spark, [(1, None, "s"), (2, "", "s"), (3, " ".join(writing(rng, True) for _ in range(1000)), "s")]), model).collect()
    assert all(0 <= r["score"] <= 1 for r in odd) and odd[2]["score"] > 0.9
    blank = quality.fit(given, labels.limit(0))
    assert [r["score"] for r in quality.with_score(given.limit(1), blank).collect()] == [0.5]


def test_pipeline(spark, tmp_path):
    rng = random.Random(8)
    passage = " ".join(f"bench{i}" for i in range(20))
    rows = [(i, writing(rng, i % 4 != 0), f"s{i % 3}") for i in range(400)] + [(1000 + i, "the river runs " * 9 + passage, "s0") for i in range(3)] + [(None, None, None)]
    stored(spark, docs(spark, rows), tmp_path)
    stored(spark, spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(300)], "doc_id bigint, quality int"), tmp_path, "labels")
    stored(spark, spark.createDataFrame([(1, passage)], "item_id bigint, text string"), tmp_path, "benchmark")
    out = corpus_pipeline.run(spark, str(tmp_path))
    assert out.columns == ["doc_id", "text", "lang", "source", "n_chars", "shard", "slot"]
    found = out.collect()
    assert found and all("bench" not in r["text"] and "$$$" not in r["text"] and r["n_chars"] == len(r["text"]) for r in found)
