"""Mixing sources to target weights in blocks of a fixed number of words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.llm.storage import stored

WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3
BLOCK_WORDS = 256
OUTPUT_SHARDS = 64
BUCKETS = 1_024
SLOTS_PER_ROW = 4_096
ROUNDS = 24
WORD = r"[^\x20\x09-\x0D]+"
WORD_AND_GAPS = r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+(?:[\x20\x09-\x0D]+\z)?"
INNER = ("__size", "__source", "__row", "__bucket", "__blocks", "__from", "__block", "__shard", "__first", "__count", "__length")
# A source has at least this many blocks if it has as many words; those of small sources are shorter.
LEAST_BLOCKS = 64


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``sizes`` (source, source_size) with ``source_no`` and ``target``, in words of a mix as large as all sources together.

    Sources take the weights in turn, in the order of their names, null last. A
    source gives its size ``max_repeats`` times at most; the others share by weight
    what it can't give. In order of size for their weight, then, the sources up to
    some place are full, and those from there on share what is left.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    ranked = sizes.withColumn("source_no", F.row_number().over(by_name) - 1)
    ranked = ranked.withColumn("weight", F.get(F.array(*map(F.lit, weights)), F.pmod("source_no", F.lit(len(weights)))))
    ranked = ranked.withColumn("most", F.col("source_size") * float(max_repeats))
    by_room = Window.orderBy(F.col("most") / F.col("weight"), "source_no")
    everything = Window.partitionBy()
    full = F.coalesce(F.sum("most").over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    level = (F.sum("source_size").over(everything) - full) / F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing))
    levels = ranked.withColumn("level", level).withColumn("place", F.row_number().over(by_room))
    fits = F.when(F.col("level") * F.col("weight") <= F.col("most"), F.struct("place", "level"))
    share = F.coalesce(F.min(fits).over(everything)["level"] * F.col("weight"), F.col("most"))
    return levels.withColumn("target", F.least("most", share)).select("source", "source_no", "source_size", "target")


def shuffled_index(index: Column, n: Column, *key: Column) -> Column:
    """A pseudorandom permutation of 0 .. n - 1 that ``key`` selects.

    In every round an index is paired with its mirror image around a random
    point, and a hash of the pair decides whether the two trade places.
    """

    def trade(x: Column, r: Column) -> Column:
        mirror = F.pmod(F.pmod(F.xxhash64(r, *key), n) - x, n)
        return F.when(F.xxhash64(F.greatest(x, mirror), r, *key).bitwiseAND(F.lit(1)) == 1, mirror).otherwise(x)

    return F.aggregate(F.array(*map(F.lit, range(ROUNDS))), index, trade)


def drawn_blocks(sources: DataFrame, shards: int, seed: int) -> DataFrame:
    """(__source, __block, __shard): every slot of the mix with the block that fills it.

    A source has as many slots as its target asks for. Each slot picks its output
    shard at random, so the counts per shard are multinomial while their sums meet
    the target. The slots of a source walk through a permutation of its blocks, and
    through another one each time all blocks have been used.
    """
    slots = F.round(F.col("target") / F.col("source_size") * F.col("blocks")).cast("bigint")
    rows = sources.where("source_size > 0").select("source_no", "blocks", slots.alias("slots")).where("slots > 0")
    rows = rows.select("*", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("slots") - 1) / SLOTS_PER_ROW))).alias("part")).repartition(int(sources.sparkSession.conf.get("spark.sql.shuffle.partitions")), "source_no", "part")
    first, last = F.col("part") * SLOTS_PER_ROW, F.least("slots", (F.col("part") + 1) * SLOTS_PER_ROW) - 1
    each = rows.select("source_no", "blocks", F.explode(F.sequence(first, last)).alias("slot"))
    block = shuffled_index(F.pmod("slot", "blocks"), F.col("blocks"), F.lit(seed), F.col("source_no"), F.floor(F.col("slot") / F.col("blocks")))
    shard = F.pmod(F.xxhash64(F.lit(seed), F.lit("shard"), "source_no", "slot"), F.lit(shards)).cast("int")
    return each.select(F.col("source_no").alias("__source"), block.alias("__block"), shard.alias("__shard"))


def _mixture(docs: DataFrame, size: Column, weights, max_repeats: int, block_words: int, shards: int, seed: int):
    """(sources with targets, documents with their place in their source's word sequence, drawn blocks)."""
    # Only hashes of the identifier place a document, so that hot sources spread over buckets.
    rows = docs.drop(*INNER).withColumns({"__size": size.cast("bigint"), "__row": F.monotonically_increasing_id()})
    rows = rows.withColumn("__bucket", F.pmod(F.xxhash64(F.lit(seed), "doc_id", "__size"), F.lit(BUCKETS)).cast("int"))
    buckets = stored(rows.groupBy("source", "__bucket").agg(F.sum("__size").alias("words")), "mix-buckets")
    sizes = buckets.groupBy("source").agg(F.sum("words").alias("source_size"))
    length = F.least(F.lit(block_words), F.greatest(F.lit(1), F.floor(F.col("source_size") / LEAST_BLOCKS)))
    sources = source_targets(sizes, weights, max_repeats).withColumn("length", length)
    sources = stored(sources.withColumn("blocks", F.ceil(F.col("source_size") / F.col("length"))), "mix-sources")

    earlier = F.sum("words").over(Window.partitionBy("source").orderBy("__bucket")) - F.col("words")
    starts = buckets.select(F.col("source").alias("__name"), F.col("__bucket").alias("__b"), earlier.alias("__start"))
    numbers = sources.select(F.col("source").alias("__name"), F.col("source_no").alias("__source"), F.col("length").alias("__length"))
    starts = stored(starts.join(numbers.withColumnRenamed("__name", "__n"), F.col("__name").eqNullSafe(F.col("__n"))).drop("__n"), "mix-starts")
    order = Window.partitionBy("source", "__bucket").orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id", "__size", "__row")
    before = F.sum("__size").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("__size")
    placed = rows.withColumn("__from", before).join(starts, F.col("source").eqNullSafe(F.col("__name")) & (F.col("__bucket") == F.col("__b")))
    placed = placed.withColumn("__from", F.col("__from") + F.col("__start")).drop("__name", "__b", "__start", "__bucket")
    # Stored, since Spark takes rows that it has yet to generate for few and would broadcast them.
    return sources, placed, stored(drawn_blocks(sources, shards, seed), "mix-slots")


def _pieces(placed: DataFrame) -> DataFrame:
    """One row per document and block that holds some of its words: ``__first`` and ``__count`` say which."""
    start, end = F.col("__from"), F.col("__from") + F.col("__size")
    blocks = F.sequence(F.floor(start / F.col("__length")), F.floor((end - 1) / F.col("__length")))
    rows = placed.where("__size > 0").withColumn("__block", F.explode(blocks))
    first = F.greatest(F.lit(0), F.col("__block") * F.col("__length") - start)
    last = F.least("__size", (F.col("__block") + 1) * F.col("__length") - start)
    return rows.withColumns({"__first": first, "__count": last - first})


def taken_words(docs: DataFrame, weights=WEIGHTS, max_repeats: int = MAX_REPEATS, block_words: int = BLOCK_WORDS, shards: int = OUTPUT_SHARDS, seed: int = 0) -> DataFrame:
    """What the mix takes of each document: doc_id, source, size, source_size, target, taken (all in words).

    ``docs`` has doc_id, source and text; every row counts on its own, whatever its
    nulls and repetitions. A null text has no words, and a document without words
    gives none. Null is a source of its own. An empty table gives an empty result.
    """
    narrow = stored(docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).alias("__words")), "mix-documents")
    sources, placed, drawn = _mixture(narrow, F.col("__words"), weights, max_repeats, block_words, shards, seed)
    placed = stored(placed, "mix-places")
    times = drawn.groupBy("__source", "__block").agg(F.count("*").alias("times"))
    taken = _pieces(placed).join(times, ["__source", "__block"]).groupBy("__row").agg(F.sum(F.col("__count") * F.col("times")).alias("taken"))
    named = placed.select("__row", "doc_id", F.col("__size").alias("size"), "__source").join(taken, "__row", "left")
    return named.join(sources.withColumnRenamed("source_no", "__source"), "__source").select(
        "doc_id", "source", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("bigint").alias("taken")
    )


def mix(docs: DataFrame, weights=WEIGHTS, max_repeats: int = MAX_REPEATS, block_words: int = BLOCK_WORDS, shards: int = OUTPUT_SHARDS, seed: int = 0) -> DataFrame:
    """The mixed text: the columns of ``docs``, with ``text`` cut to the part of the document that a drawn block holds.

    ``output_shard`` is added. A part comes as often as its block was drawn; white
    space stays as it was. The rules of ``taken_words`` hold, and the parts taken of
    a document have as many words as stated there.
    """
    columns = [c for c in docs.columns if c not in INNER and c != "output_shard"]
    _, placed, drawn = _mixture(docs, F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)), weights, max_repeats, block_words, shards, seed)
    words = placed.withColumn("__words", F.regexp_extract_all("text", F.lit(WORD_AND_GAPS), F.lit(0)))
    part = F.array_join(F.slice("__words", (F.col("__first") + 1).cast("int"), F.col("__count").cast("int")), "")
    cut = _pieces(words).withColumn("text", part).select(*columns, "__source", "__block")
    return cut.join(drawn, ["__source", "__block"]).select(*columns, F.col("__shard").alias("output_shard"))
