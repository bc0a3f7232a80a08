"""Recognising licence texts and notices by digests of their canonical form."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.licence_texts import LICENCES, NOTICES
from keelson.llm.storage import stored

# Spellings that count as equal in licence texts: whole words of the canonical form, then pairs of words.
EQUIVALENT_WORDS = {
    "https": "http",
    "licence": "license",
    "licences": "licenses",
    "licenced": "licensed",
    "sublicence": "sublicense",
    "favour": "favor",
    "organisation": "organization",
    "authorised": "authorized",
    "noninfringement": "non infringement",
}
EQUIVALENT_PAIRS = {
    "sub license": "sublicense",
    "copyright holder": "copyright owner",
    "copyright holders": "copyright owners",
    "non commercial": "noncommercial",
}
# Lines that state a copyright: by a sign, year or placeholder, or by a name alone if they stand between empty lines.
# Other lines that begin with the word are parts of wrapped sentences.
COPYRIGHT_LINE = (
    r"(?im)^[^\p{L}\p{N}\n(©<\[{]*(?:"
    r"(?:copyright|\(c\)|©)[\s&&[^\n]]*[:,]?[\s&&[^\n]]*(?:\(c\)|©|&copy;|copyright|[12]\d{3}\b|[<\[{]|year\b|yyyy\b|.*all rights reserved)"
    r"|©|all rights reserved"
    r"|(?<!\S[\r\t ]{0,8}\n[^\p{L}\p{N}\n]{0,8})copyright\s+(?-i:\p{Lu})(?=[^\n]*(?:\n[\s&&[^\n]]*\n|\n?\z))"
    r").*$"
)

# Numbers or letters before the items of a list; other marks are no words anyway.
LIST_MARK = r"(?<=[.:;])(\s+)\(?(?:\d{1,2}|[a-z])[.)](?=\s)"


def usual_spelling(text: Column, spellings: dict[str, str]) -> Column:
    for spelling, usual in spellings.items():
        text = F.replace(text, F.lit(f" {spelling} "), F.lit(f" {usual} "))
    return text


def canonical_lines(text: Column) -> Column:
    """``text`` without copyright statements and list marks, in lower case and usual spelling, with a space before, between and after words; line feeds stay."""
    plain = F.regexp_replace(F.regexp_replace(F.coalesce(text, F.lit("")), COPYRIGHT_LINE, ""), LIST_MARK, "$1")
    spaced = F.replace(F.regexp_replace(F.lower(plain), r"[^\p{L}\p{N}\n]+", " "), F.lit("\n"), F.lit(" \n "))
    return usual_spelling(F.concat(F.lit(" "), spaced, F.lit(" ")), EQUIVALENT_WORDS | EQUIVALENT_PAIRS)


def canonical(lines: Column) -> Column:
    """One line of single-spaced words from the form of ``canonical_lines``, or from a part of it."""
    joined = F.concat(F.lit(" "), F.array_join(F.array_remove(F.split(F.replace(lines, F.lit("\n"), F.lit(" ")), " "), ""), " "), F.lit(" "))
    return F.trim(usual_spelling(joined, EQUIVALENT_PAIRS))


def known_licences(spark: SparkSession) -> DataFrame:
    """(licence, text) of the licences and notices that come with the library."""
    return spark.createDataFrame([*LICENCES, *NOTICES], "licence string, text string")


def find_licences(docs: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """One row per row of ``docs``: doc_id, digest, licence and notices.

    ``licence`` is the known text that the whole document equals in canonical
    form, else null. ``notices`` lists, in order of name, the licences whose text is
    a whole line of it. ``digest`` is the SHA-256 of the canonical document. Texts
    without letters or digits, nulls among them, match nothing, whatever ``known``
    holds. Of several known names for one text, the first counts. ``known`` has licence and text.
    """
    spark = docs.sparkSession
    known = known_licences(spark) if known is None else known
    form = canonical(canonical_lines(F.col("text")))
    names = stored(known.select(F.sha2(form, 256).alias("known"), "licence").where(form != "").groupBy("known").agg(F.min("licence").alias("licence")), "licences")

    # Place 0 is the whole document, the others are its lines.
    rows = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), canonical_lines(F.col("text")).alias("text"))
    parts = rows.select("doc_id", "row", F.posexplode(F.concat(F.array("text"), F.split("text", "\n"))).alias("place", "part"))
    digests = parts.select("doc_id", "row", "place", F.sha2(F.when(F.col("place") == 0, canonical(F.col("part"))).otherwise(F.trim("part")), 256).alias("known"))
    whole = F.col("place") == 0
    return (
        digests.join(names, "known", "left")
        .groupBy("row", "doc_id")
        .agg(
            F.max(F.when(whole, F.col("known"))).alias("digest"),
            F.max(F.when(whole, F.col("licence"))).alias("licence"),
            F.sort_array(F.collect_set(F.when(~whole, F.col("licence")))).alias("notices"),
        )
        .drop("row")
    )
