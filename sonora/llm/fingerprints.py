"""Document fingerprints: weighted SimHash, and a search by pairs of blocks.

Every word of a text votes with its hash: for a set bit with its weight, for a
clear bit against it. The fingerprint has the bits with a majority. Texts that
share most of their longer words have fingerprints that differ in few bits.
"""

from __future__ import annotations

import math
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from sonora.session import materialize

BITS = 128
#: Words of more than SHORT characters count LONG_WEIGHT times a short one, as
#: short words are much the same in every text of a language.
SHORT, LONG_WEIGHT = 4, 15
#: Bits in which fingerprints found by the search may differ. Of copies with 2 %
#: of their words replaced, 94 % differ in at most so many (texts of 100 to 2,000 words).
RADIUS = 12
#: Words whose votes fit four to a signed long, 16 bits each.
_CHUNK = 2048
#: Rows of ids put in order together.
_BUCKET_ROWS = 20_000


def fingerprint_texts(texts: DataFrame, keys: list[str], text_col: str = "text") -> DataFrame:
    """``keys``, and the fingerprint's halves ``high`` and ``low`` (long).

    ``keys`` must tell the rows apart. Votes are summed where the words are
    read: four bits share a long, so a text sends a few hundred bytes, however
    long it is. Null, empty and blank texts have fingerprint 0.
    """
    words = F.split(F.lower(F.coalesce(F.col(text_col), F.lit(""))), r"[\x20\x09-\x0D]+")
    voting = texts.select(*keys, F.posexplode(words).alias("at", "word")).select(
        *keys,
        F.floor(F.col("at") / _CHUNK).alias("chunk"),
        F.when(F.col("word") == "", 0).when(F.length("word") > SHORT, LONG_WEIGHT).otherwise(1).cast("long").alias("weight"),
        F.xxhash64("word").alias("h0"),
        F.xxhash64("word", F.lit(1)).alias("h1"),
    )
    every_16th = F.lit(0x0001000100010001)
    packed = [
        F.sum(F.shiftright(h, s).bitwiseAND(every_16th) * F.col("weight")).alias(f"{h}_{s}") for h in ("h0", "h1") for s in range(16)
    ]
    chunks = voting.groupBy(*keys, "chunk").agg(F.sum("weight").alias("weight"), *packed)
    halves = F.lit(0x0000FFFF0000FFFF)
    widened = [
        F.sum(F.shiftrightunsigned(f"{h}_{s}", shift).bitwiseAND(halves)).alias(f"{h}_{s}_{shift}")
        for h in ("h0", "h1")
        for shift in (0, 16)
        for s in range(16)
    ]
    votes = chunks.groupBy(*keys).agg(F.sum("weight").alias("weight"), *widened)


    def majority(h: str) -> Column:
        """Votes come as 32 longs: long i counts bit i in its lower half and
        bit i + 32 in its upper half."""
        counts = F.array(*[F.col(f"{h}_{s}_{shift}") for shift in (0, 16) for s in range(16)])
        halves = F.concat(F.transform(counts, lambda v: v.bitwiseAND(F.lit(0xFFFFFFFF))), F.transform(counts, lambda v: F.shiftrightunsigned(v, 32)))
        digits = F.transform(halves, lambda n: F.when(n * 2 > F.col("weight"), "1").otherwise("0"))
        return F.conv(F.array_join(F.reverse(digits), ""), 2, -10).cast("long")

    return votes.select(*keys, majority("h0").alias("high"), majority("h1").alias("low"))


def likeness(high: Column, low: Column, other_high: Column, other_low: Column) -> Column:
    """Share of the bits that two fingerprints have in common."""
    differ = F.bit_count(high.bitwiseXOR(other_high)) + F.bit_count(low.bitwiseXOR(other_low))
    return 1 - differ / float(BITS)


def find_near(prints: DataFrame, queries: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Pairs of distinct fingerprints within ``radius`` bits: the columns
    ``high``, ``low`` of ``queries`` and ``near_high``, ``near_low`` of ``prints``.

    Fingerprints are cut into at least ``radius`` + 2 blocks, and entered in one
    table for each pair of blocks with both blocks as the key. Whatever differs
    in at most ``radius`` bits agrees in two blocks; matches are verified in
    full, and taken from the table of the first two blocks that agree. The
    tables are always shuffled: Spark plans by the size of the fingerprints
    alone, and would send their many entries through the driver.
    """
    per_half = radius // 2 + 1 + radius % 2
    edges = [i * 64 // per_half for i in range(per_half + 1)]
    assert per_half <= 64

    def blocks(high: Column, low: Column) -> list[Column]:
        masks = [(start, (1 << end - start) - 1 if end - start < 64 else -1) for start, end in zip(edges, edges[1:])]
        return [F.shiftrightunsigned(half, start).bitwiseAND(F.lit(mask)) for half in (high, low) for start, mask in masks]

    pairs = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i, j in combinations(range(2 * per_half), 2)])

    def tables(df: DataFrame) -> DataFrame:
        key = F.xxhash64("pair.i", "pair.j", F.col("blocks")[F.col("pair.i")], F.col("blocks")[F.col("pair.j")])
        cut = df.select("high", "low").distinct().withColumn("blocks", F.array(*blocks(F.col("high"), F.col("low"))))
        return cut.select("high", "low", "blocks", F.explode(pairs).alias("pair")).select("high", "low", "pair.j", key.alias("key"))

    found = tables(prints).select(F.col("high").alias("near_high"), F.col("low").alias("near_low"), "key")
    high, low, near_high, near_low = map(F.col, ("high", "low", "near_high", "near_low"))
    near = (1 - likeness(high, low, near_high, near_low)) * BITS <= radius
    differ = blocks(high.bitwiseXOR(near_high), low.bitwiseXOR(near_low))
    agree_before = sum(F.when((bits == 0) & (F.col("j") > i), 1).otherwise(0) for i, bits in enumerate(differ))
    return tables(queries).hint("merge").join(found, "key").filter(near & (agree_before == 1)).drop("key", "j").distinct()


def with_next_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``text`` and ``next_text``: every document with the text of
    the next one by descending id; after the last comes the first.

    Null ids come last; rows of equal ids are ordered by a hash of the text.
    Rows are grouped in ``bucket``s of neighbouring ids, so that texts are
    shuffled once. The first document of a bucket is also sent to the bucket
    before it as its end: these copies have ``head`` true and no next text.
    ``place`` orders the rows of a bucket.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    place = F.struct(F.col(id_col).isNull().alias("last"), F.bitwise_not(F.col(id_col)).alias("id"), F.xxhash64(text).alias("hash"))
    rows = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"), place.alias("place"))
    rows = rows.withColumn("bucket", _bucket(rows))
    buckets = Window.orderBy("bucket")
    heads = rows.groupBy("bucket").agg(F.min("place").alias("place"))
    before = F.coalesce(F.lag("bucket").over(buckets), F.max("bucket").over(Window.partitionBy()))
    ends = rows.join(F.broadcast(heads.withColumn("to", before)), ["bucket", "place"]).dropDuplicates(["to"])
    ends = ends.select("doc_id", "text", "place", F.col("to").alias("bucket"), F.lit(True).alias("head"))
    in_order = Window.partitionBy("bucket").orderBy("head", "place")
    return rows.withColumn("head", F.lit(False)).unionByName(ends).withColumn("next_text", F.lead("text").over(in_order))


def _bucket(rows: DataFrame) -> Column:
    """Number of a document's bucket, rising as ids fall: its percentile, and
    an even part of the ids between this percentile and the next."""
    percents = F.percentile_approx("doc_id", [i / 100 for i in range(101)], 10_000)
    count, top, bounds = rows.agg(F.count("*"), F.max("doc_id"), percents).first()
    if not bounds:
        return F.lit(0).cast("long")
    # As doubles, which rise with the ids and have room beyond the largest one.
    edges = F.array(*map(F.lit, sorted({*map(float, bounds), math.nextafter(float(top), math.inf)})))
    place = F.col("doc_id").cast("double")
    step = F.greatest(F.size(F.filter(edges, lambda b: b <= place)), F.lit(1))
    first, end = F.element_at(edges, step), F.element_at(edges, step + 1)
    parts = -(-count // (100 * _BUCKET_ROWS))
    part = F.floor((place - first) / (end - first) * parts)
    return F.coalesce(-(step * parts + F.least(F.greatest(part, F.lit(0)), F.lit(parts - 1))), F.lit(1)).cast("long")


def compare_edited(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint of every document, of its text with the second half replaced
    by the start of the next document, and how alike the fingerprints are.

    Fingerprints are columns ``high``, ``low``, ``edited_high``,
    ``edited_low``. One row per row of ``docs``; null texts count as empty,
    and equal texts have equal fingerprints.
    """
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("next_text", F.lit(1), half))
    keys = ["row", "bucket", "place", "head", "doc_id", "n_chars", "edited_sha256"]
    both = (
        with_next_text(docs, id_col, text_col)
        .withColumns({"edited": F.when(~F.col("head"), edited), "row": F.monotonically_increasing_id()})
        .select(
            "row",
            "bucket",
            "place",
            "head",
            "doc_id",
            F.length("text").cast("long").alias("n_chars"),
            F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
            F.explode(F.array(F.struct(F.lit(0).alias("edit"), "text"), F.struct(F.lit(1).alias("edit"), F.col("edited").alias("text")))).alias("one"),
        )
        .select(*keys, "one.*")
    )
    prints = fingerprint_texts(both, [*keys, "edit"])
    of = lambda edit, half: F.max(F.when(F.col("edit") == edit, F.col(half)))
    prints = materialize(
        prints.groupBy(*keys).agg(
            of(0, "high").alias("high"), of(0, "low").alias("low"), of(1, "high").alias("edited_high"), of(1, "low").alias("edited_low")
        ),
        "fingerprints",
    )
    following = F.lead(F.struct("high", "low")).over(Window.partitionBy("bucket").orderBy("head", "place"))
    high, low = F.col("high"), F.col("low")
    return (
        prints.withColumn("next", following)
        .filter(~F.col("head"))
        .withColumn("near_edited", likeness(high, low, F.col("edited_high"), F.col("edited_low")))
        .withColumn("near_next", likeness(high, low, F.col("next.high"), F.col("next.low")))
        .select("doc_id", "n_chars", "edited_sha256", "high", "low", "edited_high", "edited_low", "near_edited", "near_next")
    )


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts, and for every
    hundredth id the number of other documents within the search radius."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    prints = materialize(compare_edited(docs), "compared")
    copies = prints.groupBy(F.col("high").alias("near_high"), F.col("low").alias("near_low")).agg(F.count("*").alias("copies"))
    asked = F.col("doc_id") % 100 == 0
    near = find_near(prints, prints.filter(asked)).join(copies, ["near_high", "near_low"]).groupBy("high", "low").agg(F.sum("copies").alias("copies"))
    text = lambda high, low: F.lower(F.concat(F.lpad(F.hex(high), 16, "0"), F.lpad(F.hex(low), 16, "0")))
    return prints.join(near, ["high", "low"], "left").select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        text("high", "low").alias("fingerprint"),
        text("edited_high", "edited_low").alias("edited_fingerprint"),
        "near_edited",
        "near_next",
        F.when(asked, F.col("copies") - 1).alias("n_near"),
    )
