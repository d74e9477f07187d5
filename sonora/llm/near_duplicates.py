"""Near-duplicate documents: SimHash fingerprints compared through pivots.

Every document gets a 64-bit SimHash of its word shingles. Fingerprints that
differ in few bits are found with a pivot distance table: the Hamming
distances of each fingerprint to fixed reference fingerprints. Distances to
one pivot differ by no more than the fingerprints themselves do, so
fingerprints whose coordinates differ by more cannot be linked. The pivots are
zero and one fingerprint for each block of four bits with the block's bits
set; their distances give the number of set bits in each block. Two
fingerprints that differ in at most two bits then have block counts at most
two steps apart, so some cell of counts lies within one step of both. Looking
fingerprints up by these cells leaves only pairs with near coordinates, which
are verified bit by bit.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import LongType, StructField

from sonora.llm.components import component_roots
from sonora.llm.words import hash_ranges, map_texts, split_words
from sonora.session import materialize

SHINGLE_WORDS = 3
MAX_BITS = 2
BLOCK_BITS = 4
#: Shingles whose bits are counted in one step.
_VOTE_STEP = 1 << 17

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def simhash(texts: list[bytes], shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """64-bit SimHash of each text as uint64.

    A bit is set where it is set in more than half of the XXH64 hashes of the
    shingles, repeats included. A text with fewer words has one shingle of all
    its words; a text without words has fingerprint 0.
    """
    words = split_words(texts)
    n = len(texts)
    if not len(words.start):
        return np.zeros(n, np.uint64)
    size = words.end - words.start
    keep = np.zeros(len(words.data), bool)
    keep[words.start] = True
    keep[words.end + 1] ^= True
    keep = np.logical_xor.accumulate(keep)  # the words, each with the byte after it
    joined = np.append(_LOWER[words.data[keep]], np.zeros(8, np.uint8))
    end = np.cumsum(size + 1) - 1
    joined[end] = 32
    start = end - size
    count = np.bincount(words.text, minlength=n)
    first = np.cumsum(count) - count
    place = np.arange(len(start)) - first[words.text]
    heads = np.flatnonzero((place == 0) | (place + shingle_words <= count[words.text]))
    tails = np.minimum(heads + shingle_words, (first + count)[words.text[heads]]) - 1
    hashes = hash_ranges(joined, start[heads], end[tails])
    owner = words.text[heads]
    votes = np.zeros((n, 64), np.int64)
    for i in range(0, len(hashes), _VOTE_STEP):
        own = owner[i : i + _VOTE_STEP]
        bits = np.unpackbits(hashes[i : i + _VOTE_STEP].astype("<u8").view(np.uint8), bitorder="little").reshape(-1, 64)
        runs = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
        votes[own[runs]] += np.add.reduceat(bits, runs, axis=0, dtype=np.int64)
    most = 2 * votes > np.bincount(owner, minlength=n)[:, None]
    return np.packbits(most, axis=1, bitorder="little").view("<u8").ravel()


def pivot_cell(fingerprint: Column) -> Column:
    """The number of set bits in each block, three bits for each count, from
    the distances to the pivots."""
    to_zero = F.bit_count(fingerprint)
    cell = F.lit(0).cast("long")
    for i in range(64 // BLOCK_BITS):
        pivot = ((1 << BLOCK_BITS) - 1) << (BLOCK_BITS * i)
        distance = F.bit_count(fingerprint.bitwiseXOR(F.lit(pivot - (1 << 64) if pivot >> 63 else pivot)))
        set_bits = F.shiftright(to_zero + BLOCK_BITS - distance, 1)
        cell = cell + F.shiftleft((set_bits + 1).cast("long"), 3 * i)
    return cell


def linked_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """Pairs ``high`` > ``low`` of distinct fingerprints (column
    ``fingerprint``) that differ in at most two bits.

    The join is always shuffled: Spark plans by the size before the cells are
    made, 33 times less, and would send them all through the driver.
    """
    one_step = [sign << (3 * i) for i in range(64 // BLOCK_BITS) for sign in (1, -1)]
    cells = (
        fingerprints.select("fingerprint", pivot_cell(F.col("fingerprint")).alias("own"))
        .select("fingerprint", "own", F.explode(F.array(*[F.lit(s).cast("long") for s in (0, *one_step)])).alias("step"))
        .select("fingerprint", (F.col("own") + F.col("step")).alias("cell"))
    )
    left = cells.withColumnRenamed("fingerprint", "low")
    right = cells.withColumnRenamed("fingerprint", "high")
    near = F.bit_count(F.col("low").bitwiseXOR(F.col("high"))) <= MAX_BITS
    return left.hint("merge").join(right, "cell").filter((F.col("low") < F.col("high")) & near).select("high", "low").distinct()


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: ``row_id``, ``row_key``, ``fingerprint`` (long),
    and ``first_id``, ``first_key`` of the group's first document.

    A group is a set of documents joined by links between fingerprints that
    differ in at most two bits. Its first document has the smallest id (null
    ids last). ``row_key`` hashes id and text, so that it tells apart rows
    with a null or repeated id; equal rows share it. Documents without words
    (null, empty) have fingerprint 0 and are linked like any other. Copies
    share a fingerprint and cost one entry in the search, whatever their
    number. An empty table gives an empty result.
    """
    keyed = docs.select(
        F.col(id_col).alias("row_id"), F.xxhash64(id_col, text_col).alias("row_key"), F.col(text_col).alias("text")
    )
    prints = materialize(
        map_texts(
            keyed,
            lambda texts: {"fingerprint": simhash(texts, shingle_words).view(np.int64)},
            [StructField("fingerprint", LongType())],
            keep=["row_id", "row_key"],
        ).select("row.*", "fingerprint"),
        "fingerprints",
    )
    order = F.struct(F.col("row_id").isNull().alias("last"), "row_id", "row_key")
    firsts = materialize(prints.groupBy("fingerprint").agg(F.min(order).alias("first")), "firsts")
    roots = component_roots(linked_fingerprints(firsts))
    # Both sides are written before they meet, so that a giant group can be split over tasks.
    linked = materialize(
        firsts.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
            "fingerprint", F.coalesce("root", "fingerprint").alias("root"), "first"
        ),
        "linked",
    )
    of_root = materialize(linked.groupBy("root").agg(F.min("first").alias("first")), "of_root")
    groups = materialize(linked.drop("first").join(of_root, "root").select("fingerprint", "first"), "groups")
    return prints.join(groups, "fingerprint").select(
        "row_id", "row_key", "fingerprint", F.col("first.row_id").alias("first_id"), F.col("first.row_key").alias("first_key")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The first document of each group of near-duplicates, with the columns
    of ``docs``. Of equal rows one stays."""
    groups = near_duplicate_groups(docs, shingle_words, id_col, text_col)
    firsts = groups.select("first_key").distinct()
    # Two hashes tell rows apart; the struct keeps them apart from columns of the same name.
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
        F.xxhash64(id_col, text_col).alias("key"),
        F.xxhash64(F.lit(1), text_col, id_col).alias("check"),
    )
    return rows.join(firsts, F.col("key") == F.col("first_key"), "left_semi").dropDuplicates(["key", "check"]).select("row.*")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and group of every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return near_duplicate_groups(docs).select(
        F.col("row_id").alias("doc_id"),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("first_id").alias("component_id"),
    )
