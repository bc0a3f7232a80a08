"""Byte-pair encoding against the tokenizers library."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from keelson.llm import bpe

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def vocabulary(spark):
    return bpe.read_vocabulary(spark, PATH)


@pytest.fixture(scope="module")
def library():
    return pytest.importorskip("tokenizers").Tokenizer.from_file(PATH)


def test_words_merge_as_in_the_library(vocabulary, library):
    rng = random.Random(3)
    words = ["".join(rng.choice("aabcehinorstéß漢") for _ in range(rng.randint(1, 24))) for _ in range(5000)] + ["a" * n for n in range(1, 200)] + ["ab" * 3000]
    tokens = [np.frombuffer(t, np.int32).tolist() for t in bpe.encode_words(words, vocabulary)]
    assert tokens == [e.ids for e in library.encode_batch(words, add_special_tokens=False)]
    exact = bpe.merge_exactly([w.encode() for w in words], vocabulary)
    assert exact == tokens
    assert exact != [bpe.longest_matches(w.encode(), vocabulary["starts"]) for w in words]


def test_texts_round_trip(spark, vocabulary, library):
    texts = ["", None, " ", "\n\n  a", "It's 3 o'clock,  she'd said:\t“no”!\r\n", "x<|endoftext|>y <|endoftext|>", "😀" * 50, "word " * 60_000, "0123456789" * 3000, "\x00\x1c　�"] * 2
    texts += ["a  b", " \n a \n", "x\u00a0 y", "  ", "a ", " a", "a\nb c\n\nd  e"]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id int, text string, ids string").repartition(3)
    rows = bpe.with_text(bpe.with_tokens(docs, vocabulary), vocabulary).orderBy("doc_id").collect()
    assert [r["ids"] for r in rows] == [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert [r["decoded"] for r in rows] == [t or "" for t in texts]
    assert bpe.with_tokens(docs.limit(0), vocabulary).collect() == []


def test_bytes_that_are_not_utf8(spark, vocabulary):
    docs = spark.range(1).select(F.expr("cast(x'61ff62' as string)").alias("text"))
    assert bpe.with_text(bpe.with_tokens(docs, vocabulary), vocabulary).first()["decoded"] == "a�b"


def test_unordered_merges_are_refused(spark, tmp_path):
    model = '{"added_tokens": [], "model": {"vocab": {"a": 0, "b": 1, "ab": 2, "abb": 3}, "merges": [["ab", "b"], ["a", "b"]]}}'
    (tmp_path / "t.json").write_text(model)
    with pytest.raises(ValueError, match="merge 0"):
        bpe.read_vocabulary(spark, str(tmp_path / "t.json"))
