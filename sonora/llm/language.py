"""Language identification by rank-order profiles.

A profile lists the most frequent letter n-grams of a language by rank. A text
is compared with each profile by the sum of the distances by which its own
frequent n-grams are out of place; the nearest profile names the language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.types import DoubleType, StringType, StructField

from sonora.llm.words import map_texts

#: n-grams of one to three characters; this many make a profile.
PROFILE_SIZE = 400
#: About so many documents of each language make its profile, chosen by a hash.
TRAINING_DOCS = 1000
UNKNOWN = "und"

_LETTER = np.array([chr(c).isalpha() for c in range(0x110000)])
_SPACE = 32


def ngram_counts(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of a text as numbers, and their counts.

    Letters are lower-cased; everything between them counts as one space. A
    text without letters has no n-grams.
    """
    codes = np.frombuffer(text.decode("utf-8", "replace").lower().encode("utf-32-le", "replace"), "<u4").astype(np.int64)
    letter = _LETTER[codes]
    if not letter.any():
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    codes = np.where(letter, codes, _SPACE)
    codes = np.concatenate([[_SPACE], codes, [_SPACE]])
    codes = codes[np.append(True, (codes[1:] != _SPACE) | (codes[:-1] != _SPACE))]
    two = codes[:-1] | codes[1:] << 21
    three = two[:-1] | codes[2:] << 42
    return np.unique(np.concatenate([codes[codes != _SPACE], two, three]), return_counts=True)


def _ranked(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The most frequent n-grams in order of rank; equal counts by number."""
    if len(grams) > PROFILE_SIZE:
        least = np.partition(counts, -PROFILE_SIZE)[-PROFILE_SIZE]
        grams, counts = grams[counts >= least], counts[counts >= least]
    return grams[np.argsort(-counts, kind="stable")][:PROFILE_SIZE]


def language_profiles(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``lang``, ``gram`` and ``rank`` (from 0) of each language's profile."""
    texts = labelled.filter(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(lang_col).alias("lang"), F.col(text_col).cast("binary").alias("text"), F.xxhash64(id_col, text_col).alias("hash")
    )
    # One row for each language, so the table is small whatever the number of documents.
    counts = F.broadcast(texts.groupBy("lang").agg(F.count("*").alias("docs")))
    chosen = F.pmod("hash", F.lit(1_000_000)) * F.col("docs") < TRAINING_DOCS * 1_000_000
    sample = texts.join(counts, "lang").filter(chosen).select("lang", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                grams, counts = ngram_counts(text)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams), pa.array(counts)], ["lang", "gram", "n"])

    by_count = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    counted = sample.mapInArrow(run, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    ranked = counted.select("lang", "gram", (F.row_number().over(by_count) - 1).alias("rank"))
    return ranked.filter(F.col("rank") < PROFILE_SIZE)


def identify_languages(docs: DataFrame, profiles: DataFrame, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``row`` (the columns of ``docs``), ``lang_pred`` and ``score`` of every
    document.

    The score is 1 where all n-grams are in place and 0 where the profile has
    none of them. Texts that are null or have no letter are ``und`` with score
    0, as is every text when there are no profiles. Equal distances go to the
    first language by name. Profiles have a few hundred rows for each language
    and are collected.
    """
    by_lang: dict[str, list] = {}
    for r in profiles.collect():
        by_lang.setdefault(r.lang, []).append((r.gram, r.rank))
    known = [(lang, *np.array(sorted(rows), np.int64).T) for lang, rows in sorted(by_lang.items())]

    def compute(texts: list[bytes]) -> dict:
        names, scores = [], []
        for text in texts:
            grams = _ranked(*ngram_counts(text))
            best, score = UNKNOWN, -1.0
            place = np.arange(len(grams))
            for lang, listed, rank in known if len(grams) else ():
                at = np.minimum(np.searchsorted(listed, grams), len(listed) - 1)
                off = np.where(listed[at] == grams, np.abs(rank[at] - place), PROFILE_SIZE)
                near = 1 - off.sum() / (PROFILE_SIZE * len(grams))
                if near > score:
                    best, score = lang, near
            names.append(best)
            scores.append(max(score, 0.0))
        return {"lang_pred": pa.array(names, pa.string()), "score": pa.array(scores, pa.float64())}

    fields = [StructField("lang_pred", StringType()), StructField("score", DoubleType())]
    return map_texts(docs, compute, fields, text_col, keep)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document. Profiles come from the labelled
    documents outside a held-out third."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    profiles = language_profiles(docs.filter(~held_out))
    found = identify_languages(docs.select("doc_id", "text"), profiles, keep=["doc_id"])
    return found.select("row.doc_id", "lang_pred", "score").select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
