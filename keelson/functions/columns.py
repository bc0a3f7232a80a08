"""Column expressions: layout-independent hash draws, strict number parsing and label rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional fraction. No exponent,
# no surrounding space, no thousands separator.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# The same with an optional exponent, as programs write very small and very large numbers.
DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
PLAIN_INTEGER = r"^[+-]?[0-9]+\z"

# The class text of a normal (non-attack) connection; anything else is an attack.
NORMAL_CLASS = "normal."


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hash_uniform(text: Column | str) -> Column:
    """A number in [0, 1) from the first 8 hex digits of md5(text), read as unsigned.

    Depends only on the text, so a split or sample defined with it is the same
    for any partitioning, any executor count and any re-run.
    """
    hex8 = F.substring(F.md5(_col(text)), 1, 8)
    return F.conv(hex8, 16, 10).cast("bigint") / F.lit(4294967296.0)


def salted_uniform(salt: str, key: Column | str) -> Column:
    """``hash_uniform`` of ``'<salt>:' || key``; the salt plays the part of a seed."""
    return hash_uniform(F.concat(F.lit(f"{salt}:"), _col(key).cast("string")))


def binary_label(cls: Column | str) -> Column:
    """0.0 for exactly ``'normal.'``; 1.0 for everything else, including null and other spellings."""
    return F.when(_col(cls) == F.lit(NORMAL_CLASS), F.lit(0.0)).otherwise(F.lit(1.0))


def unquote(field: Column | str) -> Column:
    """Strip one pair of surrounding double quotes, if present."""
    c = _col(field)
    quoted = (F.length(c) >= 2) & c.startswith('"') & c.endswith('"')
    return F.when(quoted, c.substr(F.lit(2), F.length(c) - 2)).otherwise(c)


def strict_double(text: Column | str) -> Column:
    """The value of a plain decimal number as a double; null for anything else or an overflow."""
    c = _col(text)
    v = F.when(c.rlike(PLAIN_DECIMAL), c.try_cast("double"))
    return F.when(~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))), v)


def strict_integer(text: Column | str, type_name: str = "int") -> Column:
    """The value of a plain integer as ``type_name``; null for anything else or an overflow."""
    c = _col(text)
    return F.when(c.rlike(PLAIN_INTEGER), c.try_cast(type_name))


def yes_no(token: Column | str) -> Column:
    """1 for exactly ``'yes'``, 0 for exactly ``'no'``, null for any other token (case and spaces count)."""
    c = _col(token)
    return F.when(c == "yes", F.lit(1)).when(c == "no", F.lit(0))
