"""Phrases whose words keep company, found by fingerprints of word n-grams.

Word n-grams are hashed Rabin-Karp style: prefix sums of a polynomial over the
words' hashes give the fingerprint of any n-gram by one subtraction. Numbers of
short fingerprints alone are shuffled first. An n-gram can only be frequent if its
parts are, so after each scan the frequent fingerprints are marked in a bit
table of fixed size, and the next scan looks at longer n-grams only where all
their parts are marked. What is marked in the end is counted exactly, by
language and with a second fingerprint, each n-gram with a pointer to a text
where it stands. These texts are read once more, and frequent phrases alone are
written out as words. A wrong mark costs a counted row, never a result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from sonora.llm.words import hash_ranges, text_steps
from sonora.session import materialize

MAX_WORDS = 5
MIN_COUNT = 100
TOP = 2000
UNKNOWN = "und"
#: Bits of a table of frequent fingerprints (32 at most): 8 MB, at any size of the corpus.
TABLE_BITS = 26
#: Bytes of text whose n-grams a task holds at once.
_STEP_BYTES = 1_000_000
#: Phrases written out in one Arrow batch; each brings up to 14 parts along.
_WRITTEN_TOGETHER = 20_000

#: Odd numbers, so that they have inverses modulo 2**64.
_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
_MIX = np.uint64(0xFF51AFD7ED558CCD)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_BREAK = np.zeros(256, bool)
_BREAK[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_GAP = _BREAK.copy()
_GAP[[0x20, 0x09]] = True

_KEY = ["lang", "words", "print", "check"]


class _Grams:
    """The words of some texts, and fingerprints of their n-grams."""

    def __init__(self, texts: list[bytes]) -> None:
        self.data = data = _LOWER[np.frombuffer(b"\n".join(texts) + b"\n" * 9, np.uint8)]
        gap = _GAP[data]
        edges = np.flatnonzero(gap[1:] != gap[:-1]) + 1
        if not gap[0]:
            edges = np.append(0, edges)
        self.start, self.end = edges[0::2], edges[1::2]
        self.text = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), self.start, "right")
        breaks = np.flatnonzero(_BREAK[data])
        self.piece = np.searchsorted(breaks, self.start)
        digits = hash_ranges(data, self.start, self.end)
        self._sums, self._unscale = [], []
        for base, digit in zip(_BASES, (digits, (digits ^ (digits >> np.uint64(31))) * _MIX)):
            inverse = np.full(len(digits) + 1, pow(base, -1, 1 << 64), np.uint64)
            scale = np.full(len(digits), base, np.uint64)
            scale[:1] = inverse[0] = 1
            np.multiply.accumulate(scale, out=scale)
            self._sums.append(np.append(np.uint64(0), np.cumsum(digit * scale, dtype=np.uint64)))
            self._unscale.append(np.multiply.accumulate(inverse))

    def prints(self, at: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
        """Two fingerprints of the n-gram that starts at each word of ``at``."""
        return tuple((s[at + words] - s[at]) * u[at] for s, u in zip(self._sums, self._unscale))

    def starts(self, words: int) -> np.ndarray:
        """Words where an n-gram starts that lies within one piece of a text."""
        if words < 2:
            return np.arange(len(self.start))
        return np.flatnonzero(self.piece[: 1 - words] == self.piece[words - 1 :])

    def phrase(self, at: int, words: int) -> bytes:
        return b" ".join(self.data[a:b].tobytes() for a, b in zip(self.start[at : at + words], self.end[at : at + words]))


def _cell(fingerprint: np.ndarray, bits: int) -> np.ndarray:
    return (fingerprint & np.uint64((1 << bits) - 1)).astype(np.int64)


def _marked(table: np.ndarray, fingerprint: np.ndarray) -> np.ndarray:
    cell = _cell(fingerprint, len(table).bit_length() + 2)
    return (table[cell >> 3] >> (cell & 7).astype(np.uint8) & 1).astype(bool)


def _mark(fingerprints: DataFrame, name: str, bits: int) -> Broadcast:
    """A bit table of a column of fingerprints, sent to all executors.

    Spark sets the bits in blocks; the driver gets at most ``2**bits`` bits.
    """
    cell = F.col(name).bitwiseAND(F.lit((1 << bits) - 1))
    # Bitmap functions count buckets and numbers from 1.
    blocks = (
        fingerprints.select((cell + 1).alias("cell"))
        .groupBy(F.bitmap_bucket_number("cell").alias("block"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("cell")).alias("bits"))
    )
    table = np.zeros(1 << (bits - 3), np.uint8)
    for block, found in blocks.collect():
        first = (block - 1) * len(found)
        table[first : first + len(found)] = np.frombuffer(found, np.uint8)[: len(table) - first]
    return fingerprints.sparkSession.sparkContext.broadcast(table)


def _merged(grams: _Grams, at: np.ndarray, words: int) -> tuple:
    """The n-grams at the words ``at``, equal ones as one row with their number."""
    fingerprint, check = grams.prints(at, words)
    order = np.argsort(fingerprint)
    fingerprint, check = fingerprint[order], check[order]
    new = np.flatnonzero(np.append(len(at) > 0, (fingerprint[1:] != fingerprint[:-1]) | (check[1:] != check[:-1])))
    count = np.diff(np.append(new, len(order)))
    return at[order[new]], np.full(len(new), words, np.int32), fingerprint[new].view(np.int64), check[new].view(np.int64), count


def _frequent_prints(docs: DataFrame, lengths: list[int], min_count: int, parts: Broadcast | None = None, part_words: int = 0) -> DataFrame:
    """Fingerprints found ``min_count`` times or more among the n-grams of
    some lengths. With ``parts``, only n-grams count whose parts of
    ``part_words`` words are all marked there.

    Only the last 32 bits of a fingerprint are shuffled, as no more than the
    bits of a table are used. N-grams that share them are counted together,
    so a frequent one is never missed."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in text_steps(batch.column(0), _STEP_BYTES):
                grams = _Grams(texts)
                if parts is not None:
                    starts = grams.starts(part_words)
                    good = np.zeros(len(grams.start), bool)
                    good[starts] = _marked(parts.value, grams.prints(starts, part_words)[0])
                for words in lengths:
                    at = grams.starts(words)
                    for i in range(words - part_words + 1) if parts is not None else ():
                        at = at[good[at + i]]
                    fingerprint, found = np.unique(grams.prints(at, words)[0].astype(np.uint32), return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(fingerprint.view(np.int32)), pa.array(found)], ["print", "found"])
                del grams  # before the next ones are made

    found = docs.select("text").mapInArrow(run, "print int, found long")
    return found.groupBy("print").agg(F.sum("found").alias("a")).where(F.col("a") >= min_count)


def _scan(docs: DataFrame, schema: str, read: Callable[[_Grams], Iterator[tuple]], pointed: Broadcast | None = None) -> DataFrame:
    """``lang``, ``pointer`` and what ``read`` finds: the words where some
    n-grams start, and further columns. With ``pointed``, only texts whose
    pointer is marked there are read, and copies in a batch once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["lang", "pointer", *(f.split()[0] for f in schema.split(", "))]
        for batch in batches:
            for lang in batch.column(0).unique().to_pylist():
                rows = batch.filter(pc.equal(batch.column(0), lang))
                if pointed is not None:
                    pointer, first = np.unique(rows.column(2).to_numpy(), return_index=True)
                    rows = rows.take(pa.array(first[_marked(pointed.value, pointer.view(np.uint64))]))
                for part, texts in text_steps(rows.column(1), _STEP_BYTES):
                    grams = _Grams(texts)
                    pointers = rows.column(2).slice(part.start)
                    for at, *columns in read(grams):
                        own = [pa.repeat(lang, len(at)), pointers.take(pa.array(grams.text[at]))]
                        columns = [c if isinstance(c, pa.Array) else pa.array(c) for c in columns]
                        yield pa.RecordBatch.from_arrays([*own, *columns], names)
                    del grams

    return docs.mapInArrow(run, f"lang string, pointer long, {schema}")


def _count(docs: DataFrame, marks: dict[int, Broadcast]) -> DataFrame:
    """Number ``a`` of each n-gram marked in the table of its length, with the
    pointer to one text. The empty n-gram stands at every word, so that its
    number is that of all words."""

    def read(grams: _Grams) -> Iterator[tuple]:
        yield _merged(grams, grams.starts(0), 0)
        for words, table in marks.items():
            at = grams.starts(words)
            yield _merged(grams, at[_marked(table.value, grams.prints(at, words)[0])], words)

    counted = _scan(docs, "words int, print long, check long, found long", read)
    return counted.groupBy(*_KEY).agg(F.sum("found").alias("a"), F.min("pointer").alias("pointer"))


def _write_out(docs: DataFrame, phrases: DataFrame, max_words: int, table_bits: int) -> DataFrame:
    """``phrases`` with their words, read from the texts that their pointers
    name, and ``parts``: place and fingerprints of every shorter n-gram within."""
    pointed, marked = _mark(phrases, "pointer", table_bits), _mark(phrases, "print", table_bits)

    def read(grams: _Grams) -> Iterator[tuple]:
        for words in range(2, max_words + 1):
            at = grams.starts(words)
            at = at[_marked(marked.value, grams.prints(at, words)[0])]
            if not len(at):
                continue
            merged = _merged(grams, at, words)[:-1]
            for i in range(0, len(merged[0]), _WRITTEN_TOGETHER):
                at, *key = (c[i : i + _WRITTEN_TOGETHER] for c in merged)
                parts = [
                    np.stack([np.full(len(at), skip), np.full(len(at), size), *(p.view(np.int64) for p in grams.prints(at + skip, size))], 1)
                    for size in range(1, words)
                    for skip in range(words - size + 1)
                ]
                flat = np.ascontiguousarray(np.stack(parts, 1).reshape(-1, 4).T)
                ends = np.arange(len(at) + 1, dtype=np.int32) * len(parts)
                of_parts = pa.StructArray.from_arrays([pa.array(c) for c in flat], ["skip", "size", "print", "check"])
                phrase = pa.array([grams.phrase(i, words) for i in at.tolist()], pa.binary())
                yield at, *key, phrase, pa.ListArray.from_arrays(pa.array(ends), of_parts)

    schema = "words int, print long, check long, phrase binary, parts array<struct<skip:long,size:long,print:long,check:long>>"
    found = _scan(docs, schema, read, pointed)
    once = found.drop("pointer").dropDuplicates(_KEY).withColumn("phrase", F.col("phrase").cast("string"))
    written = materialize(phrases.join(once, _KEY), "written-phrases")  # leaves behind what was marked by chance
    pointed.destroy()
    marked.destroy()
    return written


def collocations(
    docs: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS, top: int = TOP, contained_percent: int = 100,
    table_bits: int = TABLE_BITS, text_col: str = "text", lang_col: str = "lang",
) -> DataFrame:
    """The phrases of each language that occur far more often than their parts
    would meet by chance: ``lang, rank, phrase, a, l, r, n, score``.

    Texts are lower-cased (A-Z) and cut into pieces at ``.,;:!?`` and line
    breaks, pieces into words at spaces and tabs. Phrases of two to
    ``max_words`` words with ``a >= min_count`` occurrences compete. Cut into
    two parts that occur ``l`` and ``r`` times among the ``n`` words of the
    language, a phrase scores ``floor(1000 * a * n / (l * r))``; the cut with
    the lowest score counts, of equal ones the first. A phrase within a longer one is left
    out if the longer one has at least ``contained_percent`` percent of its
    occurrences. Null texts are empty, a null language is ``und``, copies
    count each time, and a table without rows gives none.
    """
    text = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    docs = docs.select(F.coalesce(F.col(lang_col), F.lit(UNKNOWN)).alias("lang"), text.alias("text"), F.xxhash64(text).alias("pointer"))
    marks = {1: _mark(_frequent_prints(docs, [1], min_count), "print", table_bits)}
    marks[2] = _mark(_frequent_prints(docs, [2], min_count, marks[1], 1), "print", table_bits)
    # Pairs rule out most longer n-grams, so that one scan does for all of them.
    if longer := range(3, max_words + 1):
        marks |= dict.fromkeys(longer, _mark(_frequent_prints(docs, [*longer], min_count, marks[2], 2), "print", table_bits))
    counts = materialize(_count(docs, marks).where(F.col("a") >= min_count), "counts")
    for table in set(marks.values()):  # the counts are written; no task needs the tables again
        table.destroy()
    phrases, totals = counts.where("words > 1"), counts.where("words = 0").select("lang", F.col("a").alias("n"))
    written = _write_out(docs, phrases, max_words, table_bits)
    counts = counts.select("lang", F.col("words").cast("long").alias("size"), "print", "check", F.col("a").alias("part_a"))
    parts = materialize(
        written.select("lang", "phrase", "words", "a", F.inline("parts")).join(counts, ["lang", "size", "print", "check"]), "parts"
    )
    contained = parts.where((F.col("size") > 1) & (100 * F.col("a") >= contained_percent * F.col("part_a"))).select(
        "lang", F.col("size").cast("int").alias("words"), "print", "check"
    ).distinct()
    left, right = F.col("skip") == 0, F.col("skip") + F.col("size") == F.col("words")
    cut = F.when(left, F.col("size")).otherwise(F.col("skip"))
    # Products may pass 64 bits; decimals of 18 digits multiply without rounding.
    exact = "cast(1000 * a as decimal(18,0)) * cast(n as decimal(18,0)) div (cast(l as decimal(18,0)) * cast(r as decimal(18,0)))"
    scored = (
        parts.where(left | right).groupBy("lang", "phrase", "a", cut.alias("cut"))
        .agg(F.max(F.when(left, F.col("part_a"))).alias("l"), F.max(F.when(right, F.col("part_a"))).alias("r"))
        .join(totals, "lang").withColumn("score", F.expr(exact))
        .groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))
    )
    kept = written.join(contained, _KEY, "left_anti").select("lang", "phrase")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (
        scored.join(kept, ["lang", "phrase"]).select("lang", "phrase", "a", "best.l", "best.r", "n", "best.score")
        .withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    )


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 2,000 collocations of each language of the documents."""
    return collocations(spark.read.parquet(f"{tables_dir}/documents.parquet"))
