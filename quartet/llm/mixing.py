"""A training mix that draws on sources by weight.

Each source's documents lie end to end and are cut into blocks of a fixed number of words.  A source's
target gives it a number of slots in the mix.  Slots are dealt to output shards at random without
replacement, so a shard's source counts are multinomial draws that add up to every source's target.  The
shards' counts, summed in their order, number a source's slots, and a pseudorandom permutation of the source's
own takes the i-th slot to a block; each further round through a source has another permutation, so no block is
taken again before all others were.  The mix itself is the text of these blocks: every document comes with the
pieces that shards take of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
_LEADING_SPACE, _WORD_START = r"^[\x20\x09-\x0D]+", r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])"
#: Weights of the sources in their order, repeating.
WEIGHTS = (5, 2, 1)
#: Words in a block, slots in an output shard, and how often a source may be used at most.
BLOCK, SHARD, MOST = 128, 8192, 3
_ROUNDS = 24
_CHUNK = 4096


def permuted(index: Column, size: Column, key: Column) -> Column:
    """Where a pseudorandom permutation of 0 to ``size - 1``, chosen by ``key``, takes ``index``.

    A swap-or-not shuffle: each round pairs every number with another and swaps the pair or not, by a hash.
    """

    def swap(x: Column, i: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, i), size) - x, size)
        return F.when(F.xxhash64(key, i, F.greatest(x, partner)) % 2 == 0, partner).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(_ROUNDS)), index.cast("long"), swap)


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: float = MOST) -> DataFrame:
    """Add ``number`` and ``target`` to one row per source with its ``source_size``.

    Sources in order, null last, share the total size by weight.  No target exceeds ``most`` times its
    source's size; what is cut off goes to the others by weight.  The common share per weight follows from
    running sums over the sources, in the order in which they reach their limit.
    """
    numbered = sizes.withColumn("number", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("number") % len(weights) + 1).cast("int"))
    limits = numbered.withColumn("weight", weight.cast("double")).withColumn("limit", F.col("source_size") * float(most))
    every = Window.partitionBy()
    before = Window.orderBy(F.col("limit") / F.col("weight"), "number").rowsBetween(Window.unboundedPreceding, -1)
    held = lambda name: F.coalesce(F.sum(name).over(before), F.lit(0.0))
    left = (F.sum("source_size").over(every) - held("limit")) / (F.sum("weight").over(every) - held("weight"))
    share = F.max("share").over(every) * F.col("weight")
    return limits.withColumn("share", left).select(
        "source", "source_size", "number", F.least("limit", share).alias("target")
    )


def place_documents(docs: DataFrame, id_col: str, text_col: str, source_col: str) -> tuple[DataFrame, DataFrame]:
    """Documents with their size and place in their source, and the sources with targets.

    Running sums are taken in many small buckets of each source and then over the buckets, so that a large
    source is never summed in one task.
    """
    sizes = docs.select(
        F.col(id_col).alias("doc"),
        F.col(source_col).cast("string").alias("source"),
        F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(text_col).alias("print"),
    ).checkpoint()
    buckets = int(sizes.count() ** 0.5) + 1
    sizes = sizes.withColumn("bucket", F.pmod(F.xxhash64("doc", "size"), F.lit(buckets)))
    totals = sizes.groupBy("source", "bucket").agg(F.sum("size").alias("bucket_size"))
    sources = source_targets(totals.groupBy("source").agg(F.sum("bucket_size").alias("source_size"))).checkpoint()

    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("source", "bucket", F.coalesce(F.sum("bucket_size").over(earlier), F.lit(0)).alias("base"))
    inside = Window.partitionBy("source", "bucket").orderBy("doc", "size").rowsBetween(Window.unboundedPreceding, 0)
    running = sizes.withColumn("until", F.sum("size").over(inside))
    same = lambda a, b: a["source"].eqNullSafe(b["source"])
    placed = (
        running.alias("r")
        .join(bases.alias("b"), (F.col("r.bucket") == F.col("b.bucket")) & F.col("r.source").eqNullSafe(F.col("b.source")))
        .select("r.doc", "r.source", "r.size", "r.print", (F.col("b.base") + F.col("r.until") - F.col("r.size")).alias("start"))
    )
    return (
        placed.join(sources, same(placed, sources)).select("doc", "number", "source_size", "target", "size", "start", "print").checkpoint(),
        sources,
    )


def draw_shards(sources: DataFrame, block: int = BLOCK, shard: int = SHARD, seed: int = 3) -> DataFrame:
    """How many slots each output shard draws of each source: (``shard``, ``number``, ``blocks``, ``drawn``).

    A source's target gives it a number of slots, and a pseudorandom permutation deals all slots to shards.
    Shards without a slot of a source have no row for it.
    """
    quota = (
        sources.where("source_size > 0")
        .withColumn("blocks", F.ceil(F.col("source_size") / block))
        .withColumn("slots", F.round(F.col("target") * F.col("blocks") / F.col("source_size")).cast("long"))
        .where("slots > 0")
    )
    before = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    quota = quota.withColumn("first", F.coalesce(F.sum("slots").over(before), F.lit(0)))
    total = quota.agg(F.sum("slots")).first()[0] or 0
    chunks = quota.withColumn("low", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slots") - 1, F.lit(_CHUNK).cast("long"))))
    slots = chunks.repartition(total // (16 * _CHUNK) + 1, "number", "low").withColumn(
        "slot", F.explode(F.sequence("low", F.least(F.col("low") + _CHUNK, F.col("slots")) - 1))
    )
    place = permuted(F.col("first") + F.col("slot"), F.lit(total), F.lit(seed))
    return slots.groupBy(F.floor(place / shard).alias("shard"), "number", "blocks").agg(F.count("*").alias("drawn"))


def fill_shards(draws: DataFrame, seed: int = 3) -> DataFrame:
    """The blocks that fill the drawn slots: (``shard``, ``place``, ``number`` of the source, ``block``).

    Sorting a shard by ``place`` shuffles the sources' blocks.
    Shards take a source's blocks in turn: where one stops in the source's permutation, the next goes on.
    """
    before = Window.partitionBy("number").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    ranges = draws.withColumn("first", F.coalesce(F.sum("drawn").over(before), F.lit(0))).checkpoint()  # a row per shard
    slots = ranges.repartition(ranges.count() // 8 + 1, "number", "shard").select(
        "shard", "number", "blocks", F.explode(F.sequence("first", F.col("first") + F.col("drawn") - 1)).alias("slot")
    )
    turn = F.xxhash64(F.lit(seed), "number", F.floor(F.col("slot") / F.col("blocks")))
    return slots.select(
        "shard", F.xxhash64(F.lit(seed), "slot", "number").alias("place"), "number",
        permuted(F.col("slot") % F.col("blocks"), F.col("blocks"), turn).alias("block"),
    )


def cut_pieces(text: Column, cuts: Column) -> Column:
    """The text of every cut (``skip``, ``n_words``), with the white space that follows its words."""
    words = F.split(F.regexp_replace(text, _LEADING_SPACE, ""), _WORD_START)
    piece = lambda own, c: F.struct(c["shard"], c["place"], c["skip"], c["n_words"], F.array_join(F.slice(own, c["skip"] + 1, c["n_words"]), "").alias("text"))
    # The outer array binds the words to a name, so a text is split once and not for every piece.
    return F.transform(F.array(words), lambda own: F.transform(cuts, lambda c: piece(own, c)))[0]


def mixed_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", block: int = BLOCK
) -> DataFrame:
    """The mix, by document: (id, ``size``, ``source_size``, ``target``, ``taken``, ``pieces``), in words.

    Words are runs of anything but ASCII white space.  ``pieces`` has a (``shard``, ``place``, ``skip``, ``n_words``,
    ``text``) for every time a shard takes words of the document: those after its first ``skip``.  A shard of the
    mix is the text of its pieces by place; pieces of one block share a place.  ``taken`` counts all their words,
    repeats included, and is at most 3 times the size.  A null or empty text has size 0 and is never taken.  A null
    source is a source of its own, the last.  Rows that repeat an id are documents of their own.  The same rows
    always give the same mix.
    """
    placed, sources = place_documents(docs, id_col, text_col, source_col)
    draws = fill_shards(draw_shards(sources, block))
    end, begin = F.col("start") + F.col("size"), F.greatest("start", F.col("block") * block)
    parts = (
        placed.where("size > 0")
        .select("number", "start", "size", F.explode(F.sequence(F.floor(F.col("start") / block), F.floor((end - 1) / block))).alias("block"))
        .withColumn("n_words", F.least(end, (F.col("block") + 1) * block) - begin)
        .withColumn("skip", begin - F.col("start"))
    )
    cut = F.struct("shard", "place", F.col("skip").cast("int").alias("skip"), F.col("n_words").cast("int").alias("n_words"))
    taken = parts.join(draws, ["number", "block"]).groupBy("number", "start").agg(
        F.sum("n_words").alias("words"), F.sort_array(F.collect_list(cut)).alias("cuts")
    )
    own = (placed.number == taken.number) & (placed.start == taken.start) & (placed["size"] > 0)
    mixed = placed.join(taken, own, "left").select("doc", "print", "size", "source_size", "target", "words", "cuts")
    texts = docs.select(F.col(id_col).alias("doc"), F.xxhash64(text_col).alias("print"), F.col(text_col).alias("text"))
    texts = texts.where("text is not null").dropDuplicates(["doc", "print"])
    same = mixed["doc"].eqNullSafe(texts["doc"]) & (mixed["print"] == texts["print"])
    return mixed.join(texts, same, "left").select(
        mixed["doc"].alias(id_col), "size", "source_size", "target",
        F.coalesce("words", F.lit(0)).cast("long").alias("taken"),
        F.coalesce(cut_pieces(F.col("text"), F.col("cuts")), F.array()).alias("pieces"),
    )
