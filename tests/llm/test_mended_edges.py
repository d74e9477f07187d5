"""Inputs that are rare but valid: other file splits, very long words, pages
with omitted tags, long URLs with small changes. All of them are made up."""

from __future__ import annotations

import hashlib
import random
import re
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sonora.llm import fingerprints, html_text, mixing, near_duplicates, personal_data, quality, url_filter


def test_the_mix_does_not_depend_on_file_splits(spark, tmp_path):
    rng = random.Random(1)
    rows = [(i, " ".join(["w"] * rng.randint(0, 700)), rng.choice(["a", "b", "c", None])) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = []
    for parts in (1, 7):
        docs.repartition(parts, F.rand(parts)).write.parquet(f"{tmp_path}/{parts}/documents.parquet")
        found.append(sorted(tuple(r) for r in mixing.mixed_words(spark, f"{tmp_path}/{parts}").select("doc_id", "taken").collect()))
    assert found[0] == found[1] and sum(n for _, n in found[0]) > 0


@pytest.mark.parametrize("kind,pattern", [
    ("email", rb"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
    ("ip", rb"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
])
def test_matches_equal_the_plain_pattern(kind, pattern):
    rng = random.Random(2)
    for _ in range(20_000):
        text = bytes(rng.choice(b"aZ1234@@..-%_ ,") for _ in range(rng.randint(0, 40)))
        assert list(personal_data.matches(kind, text)) == [m.span() for m in re.finditer(pattern, text)]


def test_very_long_words_take_linear_time():
    model = personal_data.trained_tagger()
    for word in (b"a" * 1_000_000 + b"@", b"1" * 1_000_000, b"1." * 500_000, b"a.b@" * 250_000):
        began = time.perf_counter()
        personal_data.find_spans([word], model)
        assert time.perf_counter() - began < 5


@pytest.mark.parametrize("page", [
    "<html><head><title>t</title>{}",
    "<title>t</title><body>{}",
    "<html><head><meta charset=utf-8><link rel=x href=y><article>{}</article>",
    "<html><head></head><body><div><button>Menu</div><article>{}</article></body>",
    "<html><head></head><body><div><select><option>One</div><article>{}</article></body>",
])
def test_pages_with_omitted_tags_keep_their_text(page):
    text = "The river ran past the old mill, and nobody knew why it had stopped. " * 5
    blocks = [b for _, b in html_text.Page(page.format(f"<p>{text}<p>{text}")).blocks]
    assert blocks[-2:] == [text.strip()] * 2
    assert "t" not in blocks and "Menu" not in blocks


def test_common_words_are_counted_exactly(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(3000)]
    texts = [" ".join(rng.choices(words, range(3000, 0, -1), k=400)) for _ in range(60)]
    docs = spark.createDataFrame([(t, "xx") for t in texts], "text string, lang string").repartition(5)
    found = {r["item"]: r["n"] for r in quality.language_references(docs).filter("kind = 'word'").collect()}
    counts = Counter(w for t in texts for w in t.split())
    best = sorted(counts.items(), key=lambda c: (-c[1], c[0]))[: quality.COMMON_WORDS]
    assert found == dict(best) | {"": 60 * 400}


def test_long_urls_with_small_changes_do_not_multiply_rules(spark):
    letters = "abcdefghijklmnopqrstuvwxyz"
    words = [a + b for a in letters[:6] for b in letters[:5]]
    tokens = [(sorted([*words, f"bad{letters[i]}"]), True) for i in range(5)] + [([w, "good"], False) for w in words for _ in range(9)]
    labelled = spark.createDataFrame(tokens, "tokens array<string>, bad boolean")
    rules = url_filter.mine_rules(labelled).collect()
    assert [r["tokens"] for r in rules] == [sorted(words)]
    assert url_filter.mine_rules(labelled.limit(0)).count() == 0


def test_columns_named_like_keys_survive_deduplication(spark):
    rows = [(1, "a b c d", 5, "x"), (1, "a b c d", 5, "x"), (2, "a b c d", 6, "y"), (3, "other words are here", 7, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _row_key long, key string")
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(tuple(r) for r in kept.collect()) == [rows[0], rows[3]]


@pytest.mark.parametrize("bucket_rows", [1, 4096])
def test_edited_texts_with_the_largest_and_smallest_ids(spark, monkeypatch, bucket_rows):
    monkeypatch.setattr(fingerprints, "_BUCKET_ROWS", bucket_rows)
    rng = random.Random(8)
    ids = {2**63 - 1, 2**63 - 2, -(2**63), 0, -1, *(rng.randint(0, 3000) for _ in range(300)), *(2**62 + i for i in range(20))}
    texts = {i: "".join(rng.choices("ab é\U0001f600", k=rng.choice([0, 1, 2, 9, 40]))) for i in ids}
    found = fingerprints.compare_edited(spark.createDataFrame([*texts.items()], "doc_id long, text string")).collect()
    order = sorted(ids, reverse=True)
    expected = {}
    for i, following in zip(order, order[1:] + order[:1]):
        half = len(texts[i]) // 2
        edited = texts[i][: len(texts[i]) - half] + texts[following][:half]
        expected[i] = (len(texts[i]), hashlib.sha256(edited.encode()).hexdigest())
    assert {r.doc_id: (r.n_chars, r.edited_sha256) for r in found} == expected and len(found) == len(ids)


def broadcasts(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("BroadcastHashJoin")


def test_cells_of_fingerprints_are_never_broadcast(spark):
    prints = spark.createDataFrame([(0,), (3,), (1 << 40,)], "fingerprint long")
    found = near_duplicates.linked_fingerprints(prints)
    assert broadcasts(found) == 0
    assert sorted(map(tuple, found.collect())) == [(3, 0), (1 << 40, 0)]


def test_entries_of_the_fingerprint_search_are_never_broadcast(spark):
    prints = spark.createDataFrame([(0, 0), (0, 7), (-1, 5)], "high long, low long")
    found = fingerprints.find_near(prints, prints.filter("low = 0"))
    assert broadcasts(found) == 0
    assert sorted(r.near_low for r in found.collect()) == [0, 7]


def test_slots_of_the_mix_are_never_broadcast(spark):
    docs = spark.createDataFrame([(i, "w " * 300, "ab"[i % 2]) for i in range(20)], "doc_id long, text string, source string")
    sized = mixing.number_and_size(docs, ["source"])
    mixed = mixing.mix_blocks(sized, mixing.source_targets(sized))
    assert "SortMergeJoin [place" in mixed._jdf.queryExecution().executedPlan().toString()
    assert mixed.agg(F.sum("words")).first()[0] > 6000
