"""A manifest of a dataset as Merkle trees: one digest for all rows, one per group, and for every row a proof that it belongs."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.llm.storage import stored

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FANOUT = 2
# Levels climbed in one pass: a window then holds FANOUT ** LEVELS rows, however large their group is.
LEVELS = 10
PROOF = "array<struct<left:string,right:string>>"


def record_digest(*fields: Column) -> Column:
    """SHA-256 of a record: every field as its length in bytes, a colon and the value, or a dash if it is null."""
    values = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` leads to by ``proof``; it differs from the manifest's if the record was changed."""
    return F.aggregate(proof, leaf, lambda node, level: F.sha2(F.concat(level["left"], node, level["right"]), 256))


def siblings_digest(proof: Column) -> Column:
    """SHA-256 of all siblings in ``proof``, from the leaf's level to the root's, each level from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda level: F.concat(level["left"], level["right"])), ""), 256)


def manifest(docs: DataFrame, fields: Sequence[str] = FIELDS, group: str = "lang", key: str = "doc_id", carry: Sequence[str] = (), fanout: int = FANOUT) -> DataFrame:
    """``key``, ``carry``, leaf, subroot, root and proof for every row of ``docs``.

    A leaf is the ``record_digest`` of ``fields``. The leaves of a group, ordered by
    ``key``, are hashed ``fanout`` at a time until its subroot remains; the subroots,
    ordered by the names of their groups, lead to the root in the same way. A run at
    the end may be shorter, even a single node. ``proof`` lists the siblings to
    the left and right on every level, as ``folded_root`` takes them.

    Null is a group of its own and comes first, as does a null key. Rows that repeat
    a key are ordered by their leaves, so the root doesn't depend on where rows are stored. A null
    text and an empty one have different leaves. An empty table gives an empty result.
    """
    name = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = docs.select(name.alias("__group"), F.col(key), *carry, record_digest(*map(F.col, fields)).alias("__digest"))
    nodes = _numbered(leaves, "__group", [key, "__digest"])

    def over_groups(subroots: DataFrame) -> DataFrame:
        named = subroots.select(F.lit("").alias("__group"), F.col("__group").alias("__name"), "__digest")
        found = _proofs(_numbered(named, "__group", ["__name"]), fanout, _ended)
        return found.select(F.col("__name").alias("__group"), F.col("__digest").alias("subroot"), "root", "proof")

    return _proofs(nodes, fanout, over_groups).select(key, *carry, F.col("__digest").alias("leaf"), "subroot", "root", "proof")


def _ended(subroots: DataFrame) -> DataFrame:
    """Subroot, root and proof of a group above which there is no other tree."""
    return subroots.select("__group", F.col("__digest").alias("subroot"), F.col("__digest").alias("root"), F.expr(f"cast(array() as {PROOF})").alias("proof"))


def _numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` with ``__place``, from 0 within their group and in ``order``, and ``__n``, the size of the group.

    Ranges of rows are sorted in separate tasks, so a large group is never in one
    of them. Only the counts of each range are added up.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = rows.repartitionByRange(parts, group, *order).sortWithinPartitions(group, *order)
    ordered = stored(ranges.withColumn("__id", F.monotonically_increasing_id()), "manifest-order").withColumn("__part", F.shiftright("__id", 33))
    counts = ordered.groupBy(group, "__part").agg(F.min("__id").alias("__first"), F.count("*").alias("__rows"))
    earlier = F.sum("__rows").over(Window.partitionBy(group).orderBy("__part")) - F.col("__rows")
    starts = counts.select(group, "__part", (earlier - F.col("__first")).alias("__shift"), F.sum("__rows").over(Window.partitionBy(group)).alias("__n"))
    return ordered.join(starts, [group, "__part"]).withColumn("__place", F.col("__id") + F.col("__shift")).drop("__id", "__part", "__shift")


def _proofs(nodes: DataFrame, fanout: int, top: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``nodes`` with subroot, root and proof; ``top`` gives these for the last node (__group, __digest) of every group."""
    if nodes.where("__n > 1").isEmpty():
        return nodes.join(top(nodes.select("__group", "__digest")), "__group")
    size = fanout**LEVELS
    climbed = stored(_climb(nodes, fanout), "manifest-levels")
    higher = climbed.where(F.col("__place") % size == 0).select("__group", F.col("__block").alias("__place"), F.ceil(F.col("__n") / size).alias("__n"), F.col("__node").alias("__digest"))
    above = _proofs(higher, fanout, top).select("__group", F.col("__place").alias("__block"), "subroot", "root", F.col("proof").alias("__above"))
    joined = climbed.drop("__node").join(above, ["__group", "__block"])
    return joined.withColumn("proof", F.concat("proof", "__above")).drop("__above", "__block")


def _climb(nodes: DataFrame, fanout: int) -> DataFrame:
    """Hash the nodes of every block of neighbours up to one node, and list the siblings passed on the way as ``proof``.

    On each level the first row below a node carries it. Its siblings are then a
    fixed number of rows before and after it, and the first of them hashes their parent.
    """
    place, n = F.col("__place"), F.col("__n")
    rows = nodes.withColumns({"__block": F.floor(place / fanout**LEVELS), "__node": F.col("__digest")})
    block = Window.partitionBy("__group", "__block").orderBy("__place")
    levels = []
    for level in range(LEVELS):
        step = fanout**level
        slot = F.floor(place / step) % fanout
        run = F.least(F.lit(fanout), F.ceil(n / step) - F.floor(place / step) + slot)
        before = [F.when(slot >= j, F.lag("__node", j * step).over(block)) for j in range(fanout - 1, 0, -1)]
        after = [F.when(slot + j < run, F.lead("__node", j * step).over(block)) for j in range(1, fanout)]
        rows = rows.withColumns({"__left": F.concat_ws("", *before), "__right": F.concat_ws("", *after)})
        unfinished = n > step
        siblings = F.when(unfinished & F.col("__node").isNotNull(), F.struct(F.col("__left").alias("left"), F.col("__right").alias("right")))
        parent = F.when(~unfinished, F.col("__node")).when(slot == 0, F.sha2(F.concat("__node", "__right"), 256))
        rows = rows.withColumns({f"__level{level}": siblings, "__node": parent})
        levels.append(f"__level{level}")
    # Rows further down find the siblings of their own ancestors in the last row that carried one.
    own = F.array(*[F.last(c, ignorenulls=True).over(block.rowsBetween(Window.unboundedPreceding, 0)) for c in levels])
    return rows.withColumn("proof", F.filter(own, lambda s: s.isNotNull()).cast(PROOF)).drop("__left", "__right", *levels)
