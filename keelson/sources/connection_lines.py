"""Headerless comma-separated connection lines: typed parsing and line validation.

The lines arrive as rows of text (one per physical line of a dropped file).
Everything here is a built-in string expression evaluated in generated code:

* quotes around a field are removed with one regular-expression replacement
  over the whole line, then the line is split once on commas;
* a line is checked with one anchored pattern over the whole line, which
  spells out the 42-field layout (numbers where numbers belong), instead of a
  check per field. Only a line holding a run of 309 or more digits, the one
  way a plain decimal can overflow a double, gets the per-field check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.functions.columns import DECIMAL, PLAIN_INTEGER
from keelson.operators.quality import first_failure
from keelson.sources.tables import BIGINT_FIELDS, CATEGORY_FIELDS, CLASS_FIELD, INT_FIELDS, TYPED_CONNECTION_LINE

N_FIELDS = 42
STRING_FIELDS = CATEGORY_FIELDS + [CLASS_FIELD]
NUMBER_POSITIONS = [i for i in range(N_FIELDS) if f"c{i}" not in STRING_FIELDS]

# A field wrapped in double quotes, at the start of the line or after a comma.
QUOTED_FIELD = r'(^|,)"([^,]*)"(?=,|\z)'
PLAIN_NUMBER = r"[+-]?[0-9]+(?:\.[0-9]+)?"


def _line_pattern() -> str:
    parts = [PLAIN_NUMBER if i in NUMBER_POSITIONS else "[^,]*" for i in range(N_FIELDS)]
    return "^" + ",".join(parts) + r"\z"


# The 42-field layout with a plain decimal number in every numeric position.
WELL_FORMED_LINE = _line_pattern()


def content(line: Column) -> Column:
    """The line without a trailing carriage return."""
    return F.regexp_replace(line, "\r$", "")


def with_fields(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add ``__text`` (no trailing CR), ``__u`` (fields unquoted) and ``__f`` (the fields of ``__u``)."""
    text = lines.withColumn("__text", content(F.col(line)))
    unquoted = text.withColumn("__u", F.regexp_replace(F.col("__text"), QUOTED_FIELD, "$1$2"))
    return unquoted.withColumn("__f", F.split(F.col("__u"), ",", -1))


def _raw(i: int) -> Column:
    return F.get(F.col("__f"), i)


def _blank() -> Column:
    return F.trim(F.col("__text")) == ""


def _header() -> Column:
    return F.col("__u").rlike(r"^c0(,|\z)")


def typed_rows(parsed: DataFrame, keep: list[str]) -> DataFrame:
    """Columns ``keep`` and c0..c41 in the declared layout, from rows carrying ``__f``.

    Empty, unparseable, missing or out-of-range values become null. The work
    is staged so that every field is looked up, matched and cast once.
    """
    raw = parsed.select(*keep, *[F.get(F.col("__f"), int(f.name[1:])).alias(f.name) for f in TYPED_CONNECTION_LINE.fields[2:]])
    cast = []
    for f in TYPED_CONNECTION_LINE.fields[2:]:
        c = F.col(f.name)
        if f.name in STRING_FIELDS:
            cast.append(F.when(c != "", c).alias(f.name))
        elif f.name in BIGINT_FIELDS:
            cast.append(F.when(c.rlike(PLAIN_INTEGER), c.try_cast("bigint")).alias(f.name))
        elif f.name in INT_FIELDS:
            cast.append(F.when(c.rlike(PLAIN_INTEGER), c.try_cast("int")).alias(f.name))
        else:
            cast.append(F.when(c.rlike(DECIMAL), c.try_cast("double")).alias(f.name))
    typed = raw.select(*keep, *cast)
    finite = [
        F.when(F.abs(F.col(f.name)) < F.lit(float("inf")), F.col(f.name)).alias(f.name) if f.dataType.simpleString() == "double" else F.col(f.name)
        for f in TYPED_CONNECTION_LINE.fields[2:]
    ]
    return typed.select(*keep, *finite)


def _overflows() -> Column:
    """True when a numeric field is too large for a double (only possible with 309 or more digits)."""
    numbers = F.array(*[_raw(i) for i in NUMBER_POSITIONS])
    too_big = F.exists(numbers, lambda x: F.coalesce(F.abs(x.try_cast("double")) == F.lit(float("inf")), F.lit(False)))
    return F.col("__u").rlike("[0-9]{309}") & too_big


def rejection_reason() -> Column:
    """'blank', 'header', 'short', 'long', 'bad_number' or null, for rows carrying the parsed columns."""
    n = F.size(F.split(F.col("__u"), ",", -1))
    return first_failure(
        [
            (_blank(), "blank"),
            (_header(), "header"),
            (n < N_FIELDS, "short"),
            (n > N_FIELDS, "long"),
            (~F.col("__u").rlike(WELL_FORMED_LINE), "bad_number"),
            (_overflows(), "bad_number"),
        ]
    )


def scan_lines(lines: DataFrame) -> DataFrame:
    """Typed rows (drop_file, line_no, c0..c41) for every line that is neither blank nor a header."""
    split = with_fields(lines)
    kept = split.where(~_blank() & ~_header())
    return typed_rows(kept, ["drop_file", "line_no"])


def scanned_content(lines: DataFrame) -> DataFrame:
    """(drop_file, line_no, content) for every line that ``scan_lines`` reads."""
    return with_fields(lines).where(~_blank() & ~_header()).select("drop_file", "line_no", F.col("__text").alias("content"))


def checked_lines(lines: DataFrame) -> DataFrame:
    """Lines (with the parsed columns) and their rejection reason, null when the line passes."""
    return with_fields(lines).withColumn("reason", rejection_reason())


def load_lines(lines: DataFrame, keep: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """(typed rows of passing lines with the columns ``keep``, rejected lines with drop_file, line_no, reason, line)."""
    checked = checked_lines(lines)
    good = typed_rows(checked.where(F.col("reason").isNull()), keep or ["drop_file", "line_no"])
    bad = checked.where(F.col("reason").isNotNull()).select("drop_file", "line_no", "reason", "line")
    return good, bad
