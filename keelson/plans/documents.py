"""Document quality: four text statistics per labeled document and a logistic classifier.

The statistics are built-in string functions (length, regular-expression
replacement, split, distinct), evaluated per document on the executors over
the whole text.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.operators import metrics
from keelson.operators.layout import spread
from keelson.operators.linear import lbfgs_model
from keelson.operators.splits import hash_split
from keelson.sources.tables import read_table

FEATURES = ["log_chars", "lower_share", "nonspace_share", "distinct_word_share"]


def text_statistics(text: Column) -> list[Column]:
    """ln(1 + characters), share of lowercase letters, share of non-white-space characters,
    and distinct words / words (words split on white space; 0 when there are none)."""
    chars = F.length(text)
    lower = F.length(F.regexp_replace(text, r"[^\p{Ll}]", ""))
    nonspace = F.length(F.regexp_replace(text, r"(?U)\s", ""))
    words = F.filter(F.split(text, r"(?U)\s+"), lambda w: w != "")
    n_words = F.size(words)

    def share(part: Column) -> Column:
        return F.when(chars > 0, part / chars).otherwise(F.lit(0.0))

    return [
        F.log1p(chars.cast("double")).alias("log_chars"),
        share(lower).alias("lower_share"),
        share(nonspace).alias("nonspace_share"),
        F.when(n_words > 0, F.size(F.array_distinct(words)) / n_words).otherwise(F.lit(0.0)).alias("distinct_word_share"),
    ]


def labeled_documents(spark: SparkSession, base: str) -> DataFrame:
    """doc_id, label (quality) and the four statistics, for documents that have a quality label.

    A missing text counts as an empty one; a document whose quality is
    missing has no label to learn or test against and is left out.
    """
    docs = spread(read_table(spark, base, "documents").select("doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text")), "doc_id")
    labels = read_table(spark, base, "labels").where(F.col("quality").isNotNull())
    labels = labels.select("doc_id", F.col("quality").cast("double").alias("label"))
    return docs.join(labels, "doc_id").select("doc_id", "label", *text_statistics(F.col("text")))


def document_quality_classifier(spark: SparkSession, base: str) -> DataFrame:
    """Logistic model with intercept (no penalty) on the doc_id split; test confusion counts."""
    rows = hash_split(labeled_documents(spark, base), "doc_id")
    model = lbfgs_model(rows.where(F.col("side") == "train"), FEATURES, "label", fit_intercept=True)
    test = VectorAssembler(inputCols=FEATURES, outputCol="__features").transform(rows.where(F.col("side") == "test"))
    return metrics.confusion(model.transform(test))
