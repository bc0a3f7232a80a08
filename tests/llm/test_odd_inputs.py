"""Texts that are not UTF-8, executors without the library, repeated identifiers and small sources."""

from __future__ import annotations

import os
import re
import subprocess
import sys
import textwrap

from pyspark.sql import functions as F

from keelson.llm import decontamination, licenses, line_dedup, mixing, quality, secrets, simhash, url_filter
from keelson.llm.licence_texts import LICENCES

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def test_invalid_utf8_is_read_with_replacements(spark):
    # Made-up texts: the second has a byte that no UTF-8 text has.
    docs = spark.sql("select 1L as doc_id, 'one two three' as text union all select 2L, cast(x'6f6e6520ff2074776f' as string)")
    benchmark = spark.createDataFrame([("q", "one two three")], "item_id string, text string")
    labels = spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, quality int")
    assert simhash.near_duplicates(docs).count() == 2
    assert secrets.find_secrets(docs).count() == 2
    assert quality.with_score(docs, quality.fit(docs, labels)).where("score between 0 and 1").count() == 2
    assert [r["doc_id"] for r in decontamination.decontaminate(docs, benchmark).collect()] == [2]
    assert url_filter.judge_urls(docs.select(F.col("doc_id").alias("page_id"), F.col("text").alias("url"))).count() == 2


def test_executors_need_no_copy_of_the_library(tmp_path):
    script = f"""
        import sys
        sys.path.insert(0, {ROOT!r})
        from pyspark.sql import SparkSession
        from keelson.llm import decontamination, quality
        from keelson.operators.linear import GradientDescent, fit_gradient_descent
        sys.path.remove({ROOT!r})
        spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2").config("spark.checkpoint.dir", {str(tmp_path)!r}).getOrCreate()
        def absent(_):
            try:
                import keelson
            except ImportError:
                return ["absent"]
            return ["there"]
        assert spark.sparkContext.parallelize([1], 1).mapPartitions(absent).collect() == ["absent"]
        docs = spark.createDataFrame([(i, f"text {{i}} of some words", i % 2.0) for i in range(40)], "doc_id long, text string, y double")
        assert decontamination.decontaminate(docs, docs.where("doc_id = 3").withColumnRenamed("doc_id", "item_id"), 5).count() == 39
        model = quality.fit(docs, docs.select("doc_id", (docs.doc_id % 2).alias("quality")))
        assert quality.with_score(docs, model).where("score is not null").count() == 40
        assert fit_gradient_descent(docs, ["doc_id"], "y", [GradientDescent(num_iterations=2)])[0].iterations_run == 2
        assert len(fit_gradient_descent(docs, ["doc_id"], "y", [GradientDescent(reg_param=i / 300, num_iterations=2) for i in range(300)])) == 300
        print("finished")
    """
    environment = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", textwrap.dedent(script)], cwd=tmp_path, env=environment, capture_output=True, text=True, timeout=300)
    assert done.stdout.endswith("finished\n"), done.stderr[-2000:]


def test_lines_of_repeated_identifiers_are_not_lost(spark):
    rows = [(1, "the first line of them all"), (5, "the first line of them all"), (5, "quite another sentence that occurs nowhere else"), (5, "the first line of them all")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = [r["text"] for r in line_dedup.without_repeated_lines(docs).collect()]
    assert sorted(t for t in left if t) == sorted({t for _, t in rows})


def test_small_sources_meet_their_targets(spark):
    docs = spark.createDataFrame([(i, f"{i:03}", "word " * 200) for i in range(30)] + [(99, "tiny", "a b c")], "doc_id long, source string, text string")
    for r in mixing.taken_words(docs).groupBy("source", "target").agg(F.sum("taken").alias("taken")).collect():
        assert abs(r["taken"] - r["target"]) <= 3, r


def test_equal_spellings_of_licences(spark):
    texts = dict(LICENCES)
    bsd = texts["BSD-3-Clause"]
    starred = re.sub(r"(?<=[.:;])\s+\(?\d[.)]\s", "\n  * ", bsd)
    assert starred != bsd
    apache = texts["Apache-2.0"].replace("http://", "https://")
    found = licenses.find_licences(spark.createDataFrame([(1, starred), (2, apache)], "doc_id long, text string"))
    assert {r["doc_id"]: r["licence"] for r in found.collect()} == {1: "BSD-3-Clause", 2: "Apache-2.0"}


def test_patterns_without_words_run_on_every_url(spark):
    pages = spark.createDataFrame([(1, "http://a.b/x?y"), (2, "http://a.b/%41")], "page_id long, url string")
    found = url_filter.judge_urls(pages, patterns=(url_filter.PatternRule(r"(?s:.*)%", ()),))
    assert {r["page_id"]: r["verdict"] for r in found.collect()} == {1: "allow", 2: "block"}
