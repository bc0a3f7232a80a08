"""Joins in which one key may hold a large part of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_FREQUENT = 10_000


def join_counted(rows: DataFrame, groups: DataFrame, key: str, most: int = MOST_FREQUENT) -> DataFrame:
    """``rows`` joined to ``groups``, which has one row per ``key`` and says in ``n`` how many of ``rows`` hold it.

    Groups of more than one row in ``most`` are sent to all tasks, and their rows stay
    where they are. However large the table, there are fewer than ``most`` such groups.
    All other rows are shuffled by key. Both tables are read twice, so they should be stored.
    """
    total = groups.agg(F.sum("n")).first()[0] or 0
    often = F.col("n") * F.lit(most) > total
    frequent = groups.where(often)
    others = rows.join(F.broadcast(frequent.select(key)), key, "anti")
    return rows.join(F.broadcast(frequent), key).unionByName(others.join(groups.where(~often).hint("merge"), key))
