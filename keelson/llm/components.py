"""Connected components by distributed union-find, and clusters of nodes that share buckets."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component is named by its smallest node.

    Each pass hooks every root to its smallest neighbour, shortens the chains of
    hooks until each node points at a root, and replaces the ends of the links by
    their roots. Links inside a tree vanish, so the links shrink by half or more
    per pass. Duplicate links, self links and an empty table are fine.
    """
    links = stored(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct(), "links")
    labels = None
    while not links.isEmpty():
        ends = links.union(links.select("b", "a"))
        roots = stored(ends.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("up")).select("node", F.least("node", "up").alias("root")), "roots")
        while True:
            up = roots.select(F.col("node").alias("root"), F.col("root").alias("top"))
            longer = stored(roots.join(up, "root").select("node", F.col("top").alias("root"), (F.col("top") != F.col("root")).alias("moved")), "roots")
            roots = longer.select("node", "root")
            if longer.where("moved").isEmpty():
                break
        if labels is None:
            labels = roots.withColumnRenamed("root", "component")
        else:
            renamed = roots.select(F.col("node").alias("component"), "root")
            labels = labels.join(renamed, "component", "left").select("node", F.coalesce("root", "component").alias("component"))
        labels = stored(labels, "labels")
        at_a, at_b = roots.select(F.col("node").alias("a"), F.col("root").alias("ra")), roots.select(F.col("node").alias("b"), F.col("root").alias("rb"))
        moved = links.join(at_a, "a").join(at_b, "b").where("ra != rb")
        links = stored(moved.select(F.least("ra", "rb").alias("a"), F.greatest("ra", "rb").alias("b")).distinct(), "links")
    return labels if labels is not None else links.select(F.col("a").alias("node"), F.col("b").alias("component"))


PIVOTS = 8


def shared_buckets(members: DataFrame) -> DataFrame:
    """The rows of ``members`` (bucket, node) whose bucket holds several nodes, with its smallest and largest node (low, high)."""
    bucket = Window.partitionBy("bucket")
    ends = members.select("bucket", "node", F.min("node").over(bucket).alias("low"), F.max("node").over(bucket).alias("high"))
    return stored(ends.where("low < high"), "shared-buckets")


def bucket_clusters(
    shared: DataFrame,
    linked: Callable[[DataFrame], DataFrame],
    outlines: DataFrame | None = None,
    possible: Callable[[Column, Column], Column] | None = None,
) -> DataFrame:
    """(node, component) for the nodes linked to another node of one of their buckets.

    ``shared`` comes from ``shared_buckets``. ``linked`` takes candidate
    pairs (a, b), perhaps repeated, and returns those that are true links. The
    components are those of all true links between nodes that share a bucket,
    yet the pairs of a large bucket are not all formed:

    1. every member is compared with the smallest and the largest node of its
       bucket, which joins nearly all of a group of near copies;
    2. in buckets that still hold several components, the members outside the
       bucket's largest component are compared with ``PIVOTS`` random members of it;
    3. in buckets that hold several components even then, they are compared with
       all members of other components.

    Where a true link is costly to tell, ``outlines`` (node, outline) describes every
    node in brief, and the pairs of steps 2 and 3 are formed only if ``possible`` holds
    for their outlines. It must hold for every true link.
    """
    stars = shared.select(F.explode(F.array("low", "high")).alias("end"), "node").where("end != node")
    found = components(linked(stars.select(F.least("end", "node").alias("a"), F.greatest("end", "node").alias("b"))))
    open_members = shared.select("bucket", "node")
    if outlines is None:
        open_members = open_members.withColumn("outline", F.lit(True))
    bucket = Window.partitionBy("bucket")
    for with_pivots in (True, False):
        placed = open_members.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
        members = placed.withColumns({"first": F.min("component").over(bucket), "last": F.max("component").over(bucket)}).where("first < last")
        size = F.count("*").over(Window.partitionBy("bucket", "component"))
        members = members.withColumn("size", size).withColumn("main", F.max(F.struct("size", "component")).over(bucket)["component"]).drop("first", "last", "size")
        if "outline" not in members.columns:
            members = members.join(outlines, "node")
        members = stored(members, "open-buckets")
        few = members.where("component != main").select("bucket", F.col("node").alias("x"), F.col("component").alias("cx"), F.col("outline").alias("ox"))
        others = members.select("bucket", F.col("node").alias("y"), F.col("component").alias("cy"), "main", F.col("outline").alias("oy"))
        if with_pivots:
            picks = [F.min_by(F.struct("y", "cy", "main", "oy"), F.xxhash64("y", "bucket", F.lit(i))) for i in range(PIVOTS)]
            others = others.where("cy = main").groupBy("bucket").agg(F.array_distinct(F.array(*picks)).alias("picks")).select("bucket", F.inline("picks"))
        pairs = few.join(others, "bucket").where("cx != cy and (cy = main or x < y)")
        if possible is not None:
            pairs = pairs.where(possible(F.col("ox"), F.col("oy")))
        late = stored(linked(pairs.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))), "late-links")
        if not late.isEmpty():
            found = _joined(found, late)
        open_members = members.select("bucket", "node", "outline")
    return found


def _joined(found: DataFrame, links: DataFrame) -> DataFrame:
    """The components (node, component) of ``found`` after further ``links`` (a, b) between their nodes or new ones."""
    for end in ("a", "b"):
        name = found.select(F.col("node").alias(end), F.col("component").alias("root"))
        links = links.join(name, end, "left").withColumn(end, F.coalesce("root", end)).drop("root")
    merged = components(links)
    renamed = found.join(merged.select(F.col("node").alias("component"), F.col("component").alias("root")), "component", "left")
    renamed = renamed.select("node", F.coalesce("root", "component").alias("component"))
    return stored(renamed.union(merged.join(found, "node", "anti")), "clusters")
