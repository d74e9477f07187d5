"""Repeated lines, phrase collocations and hard negatives against plain Python
on small rows made for the tests. All texts and numbers are invented."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from sonora.llm import collocations, hard_negatives, line_dedup


def lowered(text: str) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


@pytest.fixture
def small_batches(spark):
    """Runs that cross Arrow batches and partitions."""
    old = {k: spark.conf.get(k, None) for k in ("spark.sql.execution.arrow.maxRecordsPerBatch", "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 97)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    for key, value in old.items():
        spark.conf.set(key, value) if value is not None else spark.conf.unset(key)


def lines_kept(rows, least, keep_first):
    """``(lines, dropped, kept text)`` for every row, by plain loops."""
    found = defaultdict(set)
    keyed = [[(lowered(line.strip(" \t\n\v\f\r")), line) for line in (text or "").split("\n")] for _, text in rows]
    for i, lines in enumerate(keyed):
        for key, _ in lines:
            found[key].add(rows[i])
    seen, out = set(), []
    for (doc_id, _), lines in zip(rows, keyed):
        kept = []
        for key, line in lines:
            if not key or len(found[key]) < least or (keep_first and key not in seen):
                kept.append(line)
            seen.add(key)
        out.append((doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return out


@pytest.mark.parametrize("keep_first", [False, True])
def test_repeated_lines_equal_plain_loops(spark, small_batches, keep_first):
    rng = random.Random(1)
    choices = ["hot ", " HOT", "x%d", "y%d", "", " \t", "É", " "]
    texts = [None, "", "\n", "hot\n" * 500] + [
        "\n".join(c % rng.randint(0, 900) if "%" in (c := rng.choice(choices)) else c for _ in range(rng.randint(0, 12)))
        for _ in range(1500)
    ]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("place", F.lit("p")).withColumn("kept", F.lit(1))
    found = line_dedup.drop_repeated_lines(docs, 5, keep_first=keep_first)
    got = [(r["row"]["doc_id"], r["n_lines"], r["n_dropped"], r["kept"]) for r in found.collect()]
    assert sorted(got) == lines_kept(rows, 5, keep_first)
    assert found.schema["row"].dataType.names == ["doc_id", "text", "place", "kept"]


def test_repeated_rows_count_as_one_document(spark):
    docs = spark.createDataFrame([(1, "a\nb")] * 5 + [(None, "a"), (None, "c")], "doc_id long, text string")
    kept = Counter(r["kept"] for r in line_dedup.drop_repeated_lines(docs, 2).collect())
    assert kept == {"b": 5, "": 1, "c": 1}
    assert line_dedup.drop_repeated_lines(docs.limit(0)).count() == 0


def collocations_by_loops(rows, least, top):
    counts, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered(text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts[lang].update(tuple(words[i : i + n]) for n in range(1, 6) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {p[i : i + n] for p, a in candidates.items() for n in range(2, len(p)) for i in range(len(p) - n + 1) if a >= f[p[i : i + n]]}
        ranked = []
        for p in candidates.keys() - inside:
            score, _, left, right = min((1000 * f[p] * total[lang] // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            ranked.append((-score, -f[p], " ".join(p).encode(), left, right))
        out += [(lang, i, p.decode(), -a, left, right, total[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("table_bits", [26, 10])
def test_collocations_equal_plain_loops(spark, small_batches, table_bits):
    """With few table bits most n-grams are marked by chance, which must not show."""
    rng = random.Random(3)
    vocabulary = ["the", "of", "a", "Ünï", "rare%d", "x", "x", "new york city", "New  York\tcity"]

    def word():
        w = rng.choice(vocabulary)
        return w % rng.randint(0, 99) if "%" in w else w

    texts = ["".join(word() + rng.choice([" ", " ", " ", "  ", ",", ". ", "\n"]) for _ in range(rng.randint(0, 60))) for _ in range(400)]
    rows = [(t, rng.choice(["en", "fr", None])) for t in [*texts, None, "", " .", *texts[:1] * 30]]
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "text string, lang string, words int, a int")
    found = collocations.collocations(docs, min_count=5, top=150, table_bits=table_bits)
    assert sorted(tuple(r) for r in found.collect()) == collocations_by_loops(rows, 5, 150)


def test_frequent_words_are_marked_by_short_fingerprints(spark):
    """Half as wide in the shuffle, they still mark every frequent word."""
    words = [f"w{i}" for i in range(200)]
    docs = spark.createDataFrame([(" ".join(words[: 100 + i % 2]).encode(),) for i in range(6)], "text binary")
    frequent = collocations._frequent_prints(docs, [1], 6)
    assert dict(frequent.dtypes)["print"] == "int" and frequent.count() == 100
    table = collocations._mark(frequent, "print", 26)
    grams = collocations._Grams([" ".join(words).encode()])
    assert collocations._marked(table.value, grams.prints(grams.starts(1), 1)[0]).tolist() == [True] * 100 + [False] * 100


def test_collocations_without_frequent_phrases(spark):
    docs = spark.createDataFrame([("a b c", "en")], "text string, lang string")
    assert collocations.collocations(docs).count() == 0
    assert collocations.collocations(docs.limit(0)).count() == 0


def negatives_by_loops(rows, every):
    """``rows``: id to (label, whole-number vector)."""
    ids = np.array(sorted(rows))
    labels, vectors = np.array([rows[i][0] for i in ids]), np.array([rows[i][1] for i in ids])
    out = []
    for i in np.flatnonzero(ids % every == 0):
        scores = vectors @ vectors[i]
        order = np.lexsort((ids, -scores))
        for p in [j for j in order if labels[j] == labels[i] and j != i][:5]:
            near = [j for j in order if labels[j] != labels[i] and 50 * scores[p] <= 100 * scores[j] <= 95 * scores[p]]
            out += [(ids[i], ids[p], k, ids[j], scores[p], scores[j]) for k, j in enumerate(near[:3], 1)]
    return sorted(tuple(int(x) for x in r) for r in out)


def test_hard_negatives_equal_plain_loops(spark, monkeypatch):
    """Clustered vectors of different lengths, so that buckets and coordinate
    lists leave rows out; copies, ties and unusable rows among them."""
    monkeypatch.setattr(hard_negatives, "BUCKET_ROWS", 64)
    monkeypatch.setattr(hard_negatives, "CELL_ROWS", 300)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 8))
    vectors = [(centres[i % 12] + rng.normal(size=8) * 0.2) * rng.choice([0.2, 1, 3]) for i in range(900)]
    vectors[100:160] = [vectors[100]] * 60
    rows = [(i, v.tolist(), int(rng.integers(4)) if i % 5 == 0 else i % 12 % 4) for i, v in enumerate(vectors)]
    wanted = {i: (label, [math.floor(256 * x) for x in v]) for i, v, label in rows}
    odd = [(2000, None, 1), (2010, [1.0] * 8, None), (2020, [1.0, None] * 4, 1), (2030, [float("nan")] * 8, 1), (2040, [float("inf")] * 8, 1), (None, [1.0] * 8, 1), rows[20], rows[20]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int").withColumn("score", F.lit("x"))
    found = hard_negatives.hard_negatives(hard_negatives.scaled_vectors(table), F.col("id") % 10 == 0)
    assert sorted(tuple(r) for r in found.collect()) == negatives_by_loops(wanted, 10)


def test_hard_negatives_of_an_empty_table(spark):
    table = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert hard_negatives.hard_negatives(hard_negatives.scaled_vectors(table), F.col("id") % 10 == 0).count() == 0
