"""Quality rules: base counts, and distance from the usual text of a language.

A document passes when it is long enough, does not repeat itself, and its
histograms of character classes and of common words lie near those of some
language. Distance is the Jensen-Shannon distance (base 2, from 0 to 1).
Short documents have noisy histograms, so each histogram is judged only from
a minimum length on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StructField

from sonora.llm.words import hash_ranges, map_texts, split_words, text_steps

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
#: Common words kept for each language.
COMMON_WORDS = 40
#: Limits of the distances, and the lengths from which they are judged.
MAX_CLASS_DISTANCE, MIN_CLASS_CHARS = 0.25, 400
MAX_WORD_DISTANCE, MIN_WORD_WORDS = 0.38, 60

_SYMBOLS = b"#*$%&|<>"
CLASSES = ("lower", "upper", "digit", "space", "stop", "symbol", "control", "other")


def _class_table() -> np.ndarray:
    """Class of each UTF-8 byte; bytes inside a character have class 8."""
    table = np.full(256, CLASSES.index("symbol"))
    table[:32] = table[127] = CLASSES.index("control")
    table[[9, 10, 11, 12, 13, 32]] = CLASSES.index("space")
    table[ord("a") : ord("z") + 1] = CLASSES.index("lower")
    table[ord("A") : ord("Z") + 1] = CLASSES.index("upper")
    table[ord("0") : ord("9") + 1] = CLASSES.index("digit")
    table[list(b".,;:!?'\"()-")] = CLASSES.index("stop")
    table[0x80:0xC0] = len(CLASSES)
    table[0xC0:] = CLASSES.index("other")
    return table


_CLASS = _class_table()
_IS_SYMBOL = np.isin(np.arange(256), list(_SYMBOLS))


def _class_counts(words) -> np.ndarray:
    """Characters of each class in each text."""
    n, width = len(words.offsets) - 1, len(CLASSES) + 1
    text = np.repeat(np.arange(n), np.diff(words.offsets))
    counts = np.bincount(text * width + _CLASS[words.data[: len(text)]], minlength=n * width).reshape(n, width)
    counts[:, CLASSES.index("space")] -= 1  # the space between texts
    return counts[:, :-1]


def _repeated_words(hashes: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
    """Words of each text inside a window of words that occurs again in it."""
    size = len(hashes) - REPEAT_WINDOW + 1
    if size < 1:
        return np.zeros(n, np.int64)
    key = text[:size].astype(np.uint64)
    for i in range(REPEAT_WINDOW):
        key = key * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + size]
        key ^= key >> np.uint64(29)
    inside = np.flatnonzero(text[:size] == text[REPEAT_WINDOW - 1 :])
    order = inside[np.argsort(key[inside])]
    same = key[order[1:]] == key[order[:-1]]
    again = np.zeros(len(order), bool)
    again[1:] |= same
    again[:-1] |= same
    edges = np.zeros(len(hashes) + 1, np.int64)
    edges[order[again]] += 1
    edges[order[again] + REPEAT_WINDOW] -= 1
    return np.bincount(text[np.cumsum(edges)[:-1] > 0], minlength=n)


def _repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.split()]
    return len(lines) - len(set(lines))


def _base_counts(texts: list[bytes]) -> tuple:
    words = split_words(texts)
    n = len(texts)
    hashes = hash_ranges(words.data, words.start, words.end)
    classes = _class_counts(words)
    symbols = np.concatenate([[0], np.cumsum(_IS_SYMBOL[words.data])])
    base = {
        "n_words": np.bincount(words.text, minlength=n),
        "word_chars": classes.sum(1) - classes[:, CLASSES.index("space")],
        "n_symbols": symbols[words.offsets[1:]] - symbols[words.offsets[:-1]],
        "n_dup_lines": np.array([_repeated_lines(t) for t in texts], np.int64),
        "n_repeat_words": _repeated_words(hashes, words.text, n),
    }
    failed = (base["n_words"] < MIN_WORDS) | (100 * base["n_repeat_words"] > MAX_REPEATED_PERCENT * base["n_words"])
    return words, hashes, classes, base, failed


def js_distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (base 2) of each row of ``p`` from ``q``.

    Rows are counts or shares. A row without counts is at distance 1.
    """
    p = p / np.maximum(p.sum(-1, keepdims=True), 1e-300)
    q = q / q.sum()
    m = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        left = np.where(p > 0, p * np.log2(p / m), 0).sum(-1)
        right = np.where(q > 0, q * np.log2(q / m), 0).sum(-1)
    return np.where(p.sum(-1) > 0, np.sqrt(np.clip((left + right) / 2, 0, 1)), 1.0)


def language_references(docs: DataFrame, lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """Reference histograms of each language: lang, kind (``class`` or
    ``word``), item, n and total.

    All documents with a language that pass the base rules are counted, and
    every word in them. Equal words are merged within each task before they
    are shuffled; only the most common ones are kept.
    """
    counted = docs.filter(F.col(lang_col).isNotNull()).select(
        F.col(lang_col).cast("string").alias("lang"), F.col(text_col).cast("binary").alias("text")
    )
    by_count = Window.partitionBy("lang", "kind").orderBy(F.desc("n"), "item")
    ranked = _count_items(counted).withColumn("place", F.row_number().over(by_count))
    return ranked.filter(F.col("place") <= COMMON_WORDS + 1).drop("place")


def _count_items(counted: DataFrame) -> DataFrame:
    """Number ``n`` of each ``lang``, ``kind`` and ``item``: characters by
    class, each word, and all words (item ``""``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = np.array(batch.column(0).to_pylist(), object)
            for part, texts in text_steps(batch.column(1)):
                words, hashes, classes, base, failed = _base_counts(texts)
                own = langs[part]
                for lang in sorted(set(own[~failed])):
                    good = (own == lang) & ~failed
                    where = np.flatnonzero(good[words.text])
                    _, first, n = np.unique(hashes[where], return_index=True, return_counts=True)
                    yield _items(lang, "word", _cut_out(words, where[first]), n)
                    yield _items(lang, "word", pa.array([b""]), np.array([len(where)]))
                    yield _items(lang, "class", pa.array([c.encode() for c in CLASSES]), classes[good].sum(0))

    rows = counted.mapInArrow(run, "lang string, kind string, item binary, n long").filter("n > 0")
    rows = rows.groupBy("lang", "kind", "item").agg(F.sum("n").alias("n"))
    return rows.withColumn("item", F.col("item").cast("string"))


def _items(lang: str, kind: str, items: pa.Array, n: np.ndarray) -> pa.RecordBatch:
    columns = [pa.repeat(lang, len(n)), pa.repeat(kind, len(n)), items, pa.array(n.astype(np.int64))]
    return pa.RecordBatch.from_arrays(columns, ["lang", "kind", "item", "n"])


def _cut_out(words, which: np.ndarray) -> pa.Array:
    """The bytes of some words as one Arrow array."""
    size = words.end[which] - words.start[which]
    ends = np.append(0, np.cumsum(size))
    at = np.arange(ends[-1]) + np.repeat(words.start[which] - ends[:-1], size)
    buffers = [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(words.data[at])]
    return pa.Array.from_buffers(pa.binary(), len(which), buffers)


def _hash_words(words: list[bytes]) -> np.ndarray:
    starts = np.cumsum([0, *(len(w) for w in words)])
    return hash_ranges(np.frombuffer(b"".join(words) + b" " * 8, np.uint8), starts[:-1], starts[1:])


class _Reference:
    """Histograms of one language, ready for comparison."""

    def __init__(self, rows: list) -> None:
        classes = {r.item: r.n for r in rows if r.kind == "class"}
        words = {r.item: r.n for r in rows if r.kind == "word"}
        total = words.pop("", 0)
        hashes = _hash_words([w.encode() for w in words])
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        counts = np.array([*words.values()], float)[order]
        self.words = np.append(counts, max(total - counts.sum(), 0))
        self.classes = np.array([classes.get(c, 0) for c in CLASSES], float)

    def word_counts(self, hashes: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        item = np.where(self.hashes[at] == hashes, at, len(self.hashes))
        width = len(self.hashes) + 1
        return np.bincount(text * width + item, minlength=n * width).reshape(n, width)


def judge_quality(docs: DataFrame, references: DataFrame, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """One row per document: its columns as the struct ``row``, the base
    counts, ``base_failed``, the distances from the nearest language
    (``class_distance``, ``word_distance``; null where the text is too short)
    and ``kept``.

    ``references`` is the result of ``language_references``: a few dozen rows
    for each language, which are collected and sent to the tasks. Without any
    reference only the base rules decide. A null or empty text fails the base
    rules. Repeated rows are judged alike, and extra columns stay in ``row``.
    """
    by_lang: dict[str, list] = {}
    for r in references.collect():
        by_lang.setdefault(r.lang, []).append(r)
    known = [_Reference(rows) for _, rows in sorted(by_lang.items())]
    known = [r for r in known if len(r.hashes)]

    def compute(texts: list[bytes]) -> dict:
        words, hashes, classes, base, failed = _base_counts(texts)
        n = len(texts)
        best = np.full((3, n), np.inf)  # the larger of both distances as shares of their limits, and both
        long_classes = classes.sum(1) >= MIN_CLASS_CHARS
        long_words = base["n_words"] >= MIN_WORD_WORDS
        for ref in known:
            near = np.where(long_classes, js_distance(classes, ref.classes), np.nan)
            usual = np.where(long_words, js_distance(ref.word_counts(hashes, words.text, n), ref.words), np.nan)
            worst = np.fmax(np.fmax(near / MAX_CLASS_DISTANCE, usual / MAX_WORD_DISTANCE), 0)
            best = np.where(worst < best[0], [worst, near, usual], best)
        strange = (best[0] > 1) & bool(known)
        distances = [pa.array(np.where(np.isfinite(d), d, np.nan), from_pandas=True) for d in best[1:]]
        return base | {
            "base_failed": failed,
            "class_distance": distances[0],
            "word_distance": distances[1],
            "kept": ~failed & ~strange,
        }

    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    fields = [StructField(c, LongType()) for c in counts]
    fields += [StructField("base_failed", BooleanType())]
    fields += [StructField(c, DoubleType()) for c in ("class_distance", "word_distance")]
    fields += [StructField("kept", BooleanType())]
    return map_texts(docs, compute, fields, text_col, keep)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base counts and verdict of the quality rules for every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return judge_quality(docs, language_references(docs), keep=["doc_id"]).select("row.doc_id", "*").drop("row")
