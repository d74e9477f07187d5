"""Mixing sources to target weights, in blocks of a fixed number of words.

The documents of a source are laid end to end in a pseudorandom order and cut
into blocks. Every output shard has the same number of slots; how many of them
each source gets is drawn for the shard. The slots of a source are numbered
across the shards and mapped to its blocks by a pseudorandom permutation, a
new one for each pass over the source, so no block comes a third time before
all came twice. Slots and blocks meet in a join on the block's index.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from sonora.operators.indexing import with_global_row_number
from sonora.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3.0, 1.0, 2.0)
#: The mix as a share of all words, and the most passes over a source.
MIX_SHARE, MAX_PASSES = 1.5, 2
BLOCK_WORDS = 128
SHARD_BLOCKS = 4096
#: Words of a source laid end to end in one task.
LANE_WORDS = 500_000
SEED = 42
_SHARDS_TOGETHER = 1024  # numbers made in one row
#: Strides of the permutations: primes, so that most of them have no common factor with the number of blocks.
_STRIDES = (1_000_003, 1_299_709, 1_618_033, 2_750_159, 3_497_861, 7_368_787)


def _share(*key: Column | str) -> Column:
    """A pseudorandom number from 0 to below 1."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(SEED), *key), 11) / F.lit(float(1 << 53))


def source_targets(sized: DataFrame, weights: Sequence[float] = WEIGHTS) -> DataFrame:
    """``source``, ``place``, ``source_size`` and ``target`` of each source.

    Sources are taken by code point, null last, and get the weights in turn.
    What a source cannot take is shared again among the others until none is
    above its limit; each round sends two numbers to the driver.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = with_global_row_number(sources, [F.col("source").isNull(), F.col("source")], "place", start=0)
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int"))
    sources = materialize(sources.withColumn("weight", weight), "sources")
    total = MIX_SHARE * (sources.agg(F.sum("source_size")).first()[0] or 0)
    most, rate = F.col("source_size") * float(MAX_PASSES), 0.0
    while True:
        full = F.col("weight") * rate > most
        taken, free = sources.agg(F.sum(F.when(full, most)), F.sum(F.when(~full, F.col("weight")))).first()
        before, rate = rate, (total - (taken or 0.0)) / free if free else rate
        if rate <= before:
            break
    return sources.select("source", "place", "source_size", F.least(F.col("weight") * rate, most).alias("target"))


def _place_in_blocks(sized: DataFrame, targets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The first word of each document in its lane of the source, and the
    number of blocks and the first block of each lane. Lane and order follow
    from the documents alone, not from how their files were read."""
    lanes = F.ceil(F.col("source_size") / LANE_WORDS)
    placed = sized.filter(F.col("size") > 0).alias("d").join(targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")))
    placed = placed.select("row", "key", "place", "size", F.pmod("key", lanes).alias("lane"))
    in_lane = Window.partitionBy("place", "lane").orderBy(F.xxhash64("key", F.lit(SEED)), "key", "row")
    placed = materialize(placed.withColumn("at", F.sum("size").over(in_lane) - F.col("size")), "placed")
    blocks = placed.groupBy("place", "lane").agg(F.ceil(F.sum("size") / BLOCK_WORDS).alias("blocks"))
    before = Window.partitionBy("place").orderBy("lane").rowsBetween(Window.unboundedPreceding, -1)
    first = blocks.withColumn("first_block", F.coalesce(F.sum("blocks").over(before), F.lit(0)))
    return placed, first


def _draw_slots(sources: DataFrame) -> DataFrame:
    """``place``, ``shard`` and ``block`` of every slot.

    A shard first gives each source the whole part of its expected count. The
    remaining slots are drawn one by one with the fractions as chances, a
    multinomial draw whose counts stay near the targets.
    """
    slots = sources.agg(F.ceil(F.sum("wanted"))).first()[0] or 0
    shards = -(-slots // SHARD_BLOCKS)
    if not shards:
        return sources.select("place", F.lit(0).alias("shard"), F.lit(0).cast("long").alias("block")).limit(0)
    size = F.least(F.lit(SHARD_BLOCKS), F.lit(slots) - F.col("shard") * SHARD_BLOCKS)
    total = sources.agg(F.sum("wanted")).first()[0]
    expected = size * F.col("wanted") / total
    by_shard = Window.partitionBy("shard")
    counts = (
        sources.select("place", "blocks", "wanted", F.explode(F.sequence(F.lit(0), F.lit(shards - 1), F.lit(_SHARDS_TOGETHER))).alias("from"))
        .select("*", F.explode(F.sequence("from", F.least(F.col("from") + _SHARDS_TOGETHER, F.lit(shards)) - 1)).alias("shard"))
        .withColumns({"whole": F.floor(expected), "part": expected - F.floor(expected)})
        .withColumn("high", F.sum("part").over(by_shard.orderBy("place").rowsBetween(Window.unboundedPreceding, 0)))
        .withColumns({"parts": F.sum("part").over(by_shard), "left": F.round(F.sum("part").over(by_shard)).cast("int")})
    )
    draws = F.when(F.col("left") > 0, F.sequence(F.lit(1), F.greatest("left", F.lit(1)))).otherwise(F.array().cast("array<int>"))
    drawn = F.filter(
        draws,
        lambda t: (_share("shard", t) * F.col("parts") < F.col("high"))
        & (_share("shard", t) * F.col("parts") >= F.col("high") - F.col("part")),
    )
    counts = counts.withColumn("slots", F.col("whole") + F.size(drawn))
    earlier = Window.partitionBy("place").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("first", F.coalesce(F.sum("slots").over(earlier), F.lit(0))).filter(F.col("slots") > 0)
    slot = counts.select(
        "place", "blocks", "shard", F.explode(F.sequence("first", F.col("first") + F.col("slots") - 1)).alias("slot")
    ).filter(F.col("slot") < MAX_PASSES * F.col("blocks"))
    turn = F.floor(F.col("slot") / F.col("blocks"))
    # The stride that takes neighbouring slots furthest apart; one with a common factor would skip blocks.
    apart = [F.when(F.col("blocks") % p != 0, F.least(p % F.col("blocks"), F.col("blocks") - p % F.col("blocks"))) for p in _STRIDES]
    stride = F.array_max(F.array(*[F.struct(a.alias("apart"), F.lit(p).cast("long").alias("stride")) for a, p in zip(apart, _STRIDES)]))["stride"]
    shift = F.pmod(F.xxhash64(F.lit(SEED), "place", turn), F.col("blocks"))
    return slot.select("place", "shard", ((F.col("slot") % F.col("blocks") * stride + shift) % F.col("blocks")).alias("block"))


def mix_blocks(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """The mix as pieces of documents: ``shard``, ``place`` (of the source),
    ``block``, ``row``, ``start`` and ``words`` (a range of the document's
    words). A block taken twice gives its pieces twice.

    Slots are made from a few rows, so Spark takes them for a small table; the
    join is always shuffled, to keep them off the driver.
    """
    placed, lanes = _place_in_blocks(sized, targets)
    sources = lanes.groupBy("place").agg(F.sum("blocks").alias("blocks")).join(targets, "place")
    wanted = F.col("blocks") * F.col("target") / F.col("source_size")
    slots = _draw_slots(materialize(sources.select("place", "blocks", wanted.alias("wanted")), "wanted"))
    last = F.col("at") + F.col("size")
    pieces = (
        placed.join(lanes.drop("blocks"), ["place", "lane"])
        .select("*", last.alias("last"), F.explode(F.sequence(F.floor(F.col("at") / BLOCK_WORDS), F.floor((last - 1) / BLOCK_WORDS))).alias("b"))
        .withColumn("from", F.greatest(F.col("b") * BLOCK_WORDS, "at"))
        .select(
            "place",
            (F.col("first_block") + F.col("b")).alias("block"),
            "row",
            (F.col("from") - F.col("at")).alias("start"),
            (F.least((F.col("b") + 1) * BLOCK_WORDS, "last") - F.col("from")).alias("words"),
        )
    )
    return slots.hint("merge").join(pieces, ["place", "block"])


def number_and_size(docs: DataFrame, columns: Sequence[str], text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``columns`` of ``docs`` with ``size``, the words of the text (null: 0),
    ``key``, a hash of id and text, and a unique ``row`` number. Written once,
    so that numbers stay."""
    size = F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long")
    key = F.xxhash64(F.lit(SEED), F.col(id_col), F.col(text_col))
    return materialize(docs.select(*columns, size.alias("size"), key.alias("key"), F.monotonically_increasing_id().alias("row")), "sized")


def mix_documents(docs: DataFrame, weights: Sequence[float] = WEIGHTS) -> DataFrame:
    """The mixed corpus as documents, with the columns of ``docs``.

    A document comes once for each pass that took words of it, with these
    words and the white space behind them; a document taken whole keeps its
    text as it is. Documents without words are never taken. ``n_chars``, where
    it exists, is set to the new length.
    """
    doc = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")
    numbered = number_and_size(docs, [doc, F.col("source").alias("source")])
    sized = numbered.select("row", "key", "source", "size")
    pieces = mix_blocks(sized, source_targets(sized, weights)).groupBy("row", "start", "words").agg(F.count("*").alias("times"))
    taken = pieces.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "words", "times"))).alias("pieces"))
    copies = numbered.join(taken, "row").select(
        "doc", "size", "pieces", F.explode(F.sequence(F.lit(1), F.array_max("pieces.times"))).alias("copy")
    )
    mine = F.filter("pieces", lambda p: p["times"] >= F.col("copy"))
    whole = F.aggregate(mine, F.lit(0).cast("long"), lambda a, p: a + p["words"]) == F.col("size")
    words = F.regexp_extract_all("doc.text", F.lit(WORD + r"[\x20\x09-\x0D]*"), F.lit(0))
    cut = F.array_join(F.flatten(F.transform(F.col("mine"), lambda p: F.slice(F.col("all_words"), (p["start"] + 1).cast("int"), p["words"].cast("int")))), "")
    out = (
        copies.withColumns({"mine": mine, "whole": whole})
        .withColumn("all_words", F.when(~F.col("whole"), words))
        .withColumn("_text", F.when(F.col("whole"), F.col("doc.text")).otherwise(cut))
    )
    new = {"text": F.col("_text"), "n_chars": F.length("_text").cast("long")}
    return out.select(*[new.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns])


def mixed_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size, source target and words taken of every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    sized = number_and_size(docs, ["doc_id", "source"])
    targets = source_targets(sized)
    taken = mix_blocks(sized.select("row", "key", "source", "size"), targets).groupBy("row").agg(F.sum("words").alias("taken"))
    return (
        sized.alias("d")
        .join(targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")))
        .join(taken, "row", "left")
        .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "d.source")
    )
