"""The manifest against a plain Merkle tree built row by row."""

import hashlib
import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from keelson.llm import merkle

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, leaf int, root string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def tree(nodes, fanout):
    """The root of ``nodes`` and the siblings of each."""
    paths, owners = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + fanout, len(nodes))) for i in range(0, len(nodes), fanout)]
        for run in runs:
            for i in run:
                for owner in owners[i]:
                    paths[owner] += [nodes[j] for j in run if j != i]
        nodes, owners = [digest(*(nodes[i] for i in run)) for run in runs], [[o for i in run for o in owners[i]] for run in runs]
    return nodes[0], paths


def expected(rows, fanout):
    """(doc_id, leaf, subroot, root, digest of all siblings) of every row."""
    order = sorted(rows, key=lambda r: (r[2] is not None, (r[2] or "").encode(), r[0] is not None, r[0] or 0, leaf(r)))
    groups = [list(g) for _, g in groupby(order, key=lambda r: r[2])]
    trees = [tree([leaf(r) for r in g], fanout) for g in groups]
    root, above = tree([subroot for subroot, _ in trees], fanout)
    return [(r[0], leaf(r), subroot, root, digest(*path, *up)) for g, (subroot, paths), up in zip(groups, trees, above) for r, path in zip(g, paths)]


@pytest.mark.parametrize(("fanout", "levels"), [(2, 3), (3, 2), (2, 10)])
def test_manifest_equals_plain_trees(spark, monkeypatch, fanout, levels):
    monkeypatch.setattr(merkle, "LEVELS", levels)
    rng = random.Random(fanout * levels)
    sizes = {"en": 150, "de": 17, None: 9, "": 8, "fr": 1, "é": 2}
    rows = [(i, rng.choice(["a", None]), lang, rng.choice([5, None]), rng.choice(["", None, "ä\nb", "x" * 5000]), 1, "r") for i, lang in enumerate(l for l, n in sizes.items() for _ in range(n))]
    rows += [rows[3], (None, None, None, None, None, None, None), (7, "a", "en", 1, "another text under this number", 0, "")]
    rng.shuffle(rows)
    found = merkle.manifest(spark.createDataFrame(rows, SCHEMA).repartition(5), fanout=fanout)
    got = found.select("doc_id", "leaf", "subroot", "root", merkle.siblings_digest(F.col("proof")), merkle.folded_root(F.col("leaf"), F.col("proof"))).collect()
    assert sorted((tuple(r)[:5] for r in got), key=str) == sorted(expected(rows, fanout), key=str)
    assert {r[5] for r in got} == {got[0]["root"]}


def test_changed_record_does_not_fold_to_the_root(spark):
    docs = spark.range(40).selectExpr("id as doc_id", "'s' as source", "'en' as lang", "id as n_chars", "'t' as text")
    changed = merkle.record_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars") + (F.col("doc_id") == 3).cast("long"), F.col("text"))
    found = merkle.manifest(docs.withColumn("changed", changed), carry=["changed"])
    assert [r["doc_id"] for r in found.where(merkle.folded_root(F.col("changed"), F.col("proof")) != F.col("root")).collect()] == [3]


def test_empty_table(spark):
    assert merkle.manifest(spark.createDataFrame([], SCHEMA)).collect() == []
