"""Corpus operators against plain Python on small rows made for the tests.

All texts, addresses and numbers below are invented.
"""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from sonora.llm import (
    fingerprints,
    html_text,
    language,
    mixing,
    near_duplicates,
    packing,
    personal_data,
    quality,
    sharding,
    url_filter,
)
from sonora.llm.words import hash_ranges

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, row string, size string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(["the", "of", "and", "river", "stone", "quiet", "morning", "garden", "winter", "paper"]) + rng.choice(["", str(rng.randint(1, 99))]) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with nulls, odd white space, copies, repeated rows, a very
    long text, and columns named like the operators' results."""
    texts = [None, "", " \n\t ", "one", "two words", "É\x0bÇ\x0cß\u00a0x", prose(1, 9000), "a " * 400]
    texts += [prose(i, 60) for i in range(20)] + [prose(3, 60)] * 4
    rows = [(i, t, [None, "en", "fr"][i % 3], [None, "b", "a", "a"][i % 4], len(t or ""), "x", "y", "z") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[9], (None, "no id", None, None, 5, None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_hashes_equal_the_library():
    data = np.frombuffer(bytes(range(97, 123)) * 4 + b" " * 8, np.uint8)
    start, end = np.zeros(80, np.int64), np.arange(80)
    assert hash_ranges(data, start, end).tolist() == [xxhash.xxh64_intdigest(data[:n].tobytes(), 42) for n in range(80)]


def test_quality_counts_and_verdicts(docs, empty):
    out = quality.judge_quality(docs, quality.language_references(docs)).select("row.doc_id", "row.text", "*").toPandas()
    assert len(out) == docs.count()
    for r in out.itertuples():
        words = WORD.findall(r.text or "")
        seen: dict[tuple, list[int]] = {}
        for i in range(len(words) - 7):
            seen.setdefault(tuple(words[i : i + 8]), []).append(i)
        again = {j for at in seen.values() if len(at) > 1 for i in at for j in range(i, i + 8)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(again))
        assert r.base_failed == (len(words) < 20 or 100 * len(again) > 30 * len(words)) and not (r.kept and r.base_failed)
    assert quality.judge_quality(empty, quality.language_references(empty)).count() == 0


def test_reference_counts_cover_all_documents(spark):
    """"rare" is frequent in one document only, but counts in both."""
    common = [f"w{i}" for i in range(30)]
    mixed = lambda n, rare: " ".join(random.Random(n).sample(common * n + ["rare"] * rare, 30 * n + rare))
    texts = [mixed(200, 2), mixed(10, 90)]
    docs = spark.createDataFrame([("en", t) for t in texts], "lang string, text string")
    counts = {r.item: r.n for r in quality.language_references(docs).filter("kind = 'word'").collect()}
    assert counts == {"": 6392, "rare": 92} | dict.fromkeys(common, 210)


def test_distance_bounds():
    rows = np.array([[1, 1, 0], [0, 0, 5], [0, 0, 0]])
    assert quality.js_distance(rows, np.array([2.0, 2.0, 0.0])).tolist() == [0.0, 1.0, 1.0]


def test_near_duplicates_are_the_components(docs, empty):
    out = near_duplicates.near_duplicate_groups(docs).toPandas()
    prints = out["fingerprint"].to_numpy().view(np.uint64)
    group = np.arange(len(out))
    for _ in range(len(out)):
        near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= near_duplicates.MAX_BITS
        group = np.where(near, group[None, :], len(out)).min(1)
    for g in set(group):
        members = out[group == g]
        assert (members["first_id"].dropna() == members["row_id"].min()).all()
    assert near_duplicates.drop_near_duplicates(docs).count() == len(set(group))
    assert near_duplicates.drop_near_duplicates(empty).count() == 0


def test_page_model_on_pages_it_has_not_seen(spark):
    model, rng = html_text.fit_node_model(spark, pages=200), random.Random(99)
    right = 0
    for _ in range(100):
        page = html_text.Page(html_text.training_page(rng))
        right += page.main_text(model.log_odds(page.features())) == "\n".join(b for _, b in page.blocks if html_text._MARK in b)
    assert right >= 90
    page = '<nav><a href="/">x</a></nav><article><p>A &amp;  b<script>"</p>"</script><p>c</article><footer>f</footer>'
    rows = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<<p")], "page_id long, html string")
    found = {r.page_id: r.text for r in html_text.extract_main_text(rows, model).select("row.page_id", "text").collect()}
    assert found[1] == "A & b\nc" and found[2] == found[3] == ""


def test_listed_rules_and_mined_rules(spark):
    urls = ["http://A.Example.NET/en/1", "http://b.net/", "http://b.net", "x://m.example.com/de/", "http://q.org/fr/x?y", "no url", None]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate([*urls, "http://lucky-dice.org/en/1", "http://fine.org/en/2"])], "page_id long, url string")
    labelled = spark.createDataFrame([(f"http://lucky-dice.org/{i}", True) for i in range(9)] + [(f"http://fine{'ab'[i % 2]}.org/", False) for i in range(30)], "url string, bad boolean")
    out = [(r.rule, r.verdict) for r in url_filter.judge_urls(pages, labelled).orderBy("row.page_id").collect()]
    assert out == [("example.net/en/", "allow"), ("net/", "block"), (None, "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"), (None, "allow"), (None, "allow"), (None, "block"), (None, "allow")]


def test_few_bad_urls_make_a_rule_among_very_many(spark):
    hosts = [("good.org", False, 20_000), ("spoilt.org", True, 4), ("rare.org", True, 3), ("red-fox.org", True, 9), ("red.org", False, 50), ("fox.org", False, 50)]
    hosts += [("old-owl.org", True, 8), ("old-owl.org", False, 1), ("old.org", False, 9), ("owl.org", False, 9)]
    labelled = spark.createDataFrame([(f"http://{host}/{i}", bad) for host, bad, n in hosts for i in range(n)], "url string, bad boolean")
    pages = spark.createDataFrame([(f"http://{host}/x",) for host in sorted({h for h, _, _ in hosts})], "url string")
    out = url_filter.judge_urls(pages, labelled, rules=())
    assert {r.host for r in out.filter("verdict = 'block'").collect()} == {"spoilt.org", "red-fox.org"}


def test_mix_meets_targets_and_limits(spark, docs, empty):
    sized = mixing.number_and_size(docs, ["source"])
    targets = {r.source: r for r in mixing.source_targets(sized).collect()}
    total = sum(r.source_size for r in targets.values())
    assert sum(r.target for r in targets.values()) == pytest.approx(1.5 * total)
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    taken: dict = {}
    for r in mixed.collect():
        taken[r.source] = taken.get(r.source, 0) + len(WORD.findall(r.text))
    for source, r in targets.items():
        assert taken.get(source, 0) <= 2 * r.source_size and taken.get(source, 0) == pytest.approx(r.target, rel=0.1, abs=256)
    assert sorted(map(tuple, mixed.collect()), key=str) == sorted(map(tuple, mixing.mix_documents(docs).collect()), key=str)
    assert mixing.mix_documents(empty).count() == 0


def test_packed_pieces_restore_the_tokens(docs, empty):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(TOKENIZER)
    out = packing.pack_documents(docs, TOKENIZER).toPandas().sort_values(["sequence_id", "offset"])
    lengths = out.groupby("sequence_id")["length"]
    assert (lengths.cumsum() - out["length"] == out["offset"]).all() and lengths.sum().max() <= packing.WINDOW
    for r in docs.filter("doc_id not in (9)").collect():
        pieces = out[out["doc_id"] == r.doc_id].sort_values("start")
        ids = np.frombuffer(b"".join(pieces["ids"]), "<u4").tolist()
        assert ids == [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, packing.END_ID]
    assert packing.pack_documents(empty, TOKENIZER).count() == 0


def test_languages_of_held_out_texts(spark, docs, empty):
    lines = {"en": "the quick brown fox jumps over the lazy dog and runs with them", "de": "der schnelle braune fuchs springt über den faulen hund und läuft mit"}
    rows = [(i, " ".join(random.Random(i).sample(t.split(), 8)), lang) for i, (lang, t) in enumerate(list(lines.items()) * 40)]
    made = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    profiles = language.language_profiles(made.filter("doc_id < 60"))
    found = language.identify_languages(made.filter("doc_id >= 60"), profiles)
    assert found.filter("row.lang <> lang_pred").count() == 0
    odd = {r.row.doc_id: (r.lang_pred, r.score) for r in language.identify_languages(docs, profiles).collect()}
    assert odd[0] == odd[1] == odd[2] == ("und", 0.0) and len(odd) == docs.select("doc_id").distinct().count()
    pictures = spark.createDataFrame([(1, "\U0001f600 \U0001f680 12")], "doc_id long, text string")
    assert [r.lang_pred for r in language.identify_languages(pictures, profiles).collect()] == ["und"]
    assert language.identify_languages(empty, language.language_profiles(empty)).count() == 0


def test_shards_are_gapless_and_move_only_where_weights_change(spark, empty):
    keys = spark.range(4000).select(F.col("id").alias("doc_id"))
    out = sharding.shard_documents(keys, sharding.even_tree(8)).toPandas()
    for _, slots in out.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))
    heavier = sharding.even_tree(8)
    heavier["region 0"]["rack 0"][0] = 2.0
    moved = keys.select(sharding.shard_of(F.col("doc_id"), sharding.even_tree(8)).alias("a"), sharding.shard_of(F.col("doc_id"), heavier).alias("b"), sharding.shard_of(F.col("doc_id"), sharding.even_tree(9)).alias("c"))
    assert moved.filter("a <> b and a >= 4 and b >= 4").count() == 0  # nothing moves inside the other region
    assert moved.filter("a <> c and c <> 8").count() == 0 and moved.filter("c = 8").count() > 300
    assert sharding.shard_documents(empty.select("doc_id"), sharding.even_tree(8)).count() == 0


def test_personal_data_by_pattern_and_by_model(docs, empty):
    text = "é mail a.b@mail.example.com or 10.0.0.1, card 4111 1111 1111 1111, +1 (255) 555-0100. Call (255) 555-0199 in 1998".encode()
    base, added = personal_data.find_spans([text, b"", b"pages 12 to 40 of 2001"], personal_data.trained_tagger())
    assert [text[a:b] for a, _, b in base[0]] == [b"a.b@mail.example.com", b"10.0.0.1", b"4111 1111 1111 1111", b"+1 (255) 555-0100"]
    assert [text[a:b] for a, _, b in added[0]] == [b"(255) 555-0199"] and base[1:] == added[1:] == [[], []]
    masked = personal_data.mask_personal_data(docs)
    assert masked.columns == docs.columns and masked.filter("text is null").count() == docs.filter("text is null").count()
    assert personal_data.find_personal_data(empty).count() == 0


def test_fingerprints_of_equal_and_edited_texts(docs, empty):
    out = fingerprints.compare_edited(docs.filter("doc_id is not null").dropDuplicates(["doc_id"])).toPandas()
    rows = {r.doc_id: r.text or "" for r in docs.collect() if r.doc_id is not None}
    assert sorted(out["doc_id"]) == sorted(rows)
    same = out.assign(text=[rows[i] for i in out["doc_id"]]).groupby("text")[["high", "low"]].nunique()
    assert (same == 1).all().all()
    long = out[out["n_chars"] > 200]
    assert long["near_edited"].mean() > long["near_next"].mean()
    assert fingerprints.compare_edited(docs).count() == docs.count() and fingerprints.compare_edited(empty).count() == 0


def test_block_tables_find_every_near_fingerprint(spark):
    rng = random.Random(5)
    base = [rng.getrandbits(128) for _ in range(40)]
    near = [b ^ sum(1 << i for i in rng.sample(range(128), rng.randint(0, 5))) for b in base]
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    rows = sorted({*base, *near})
    prints = spark.createDataFrame([(signed(x >> 64), signed(x & (1 << 64) - 1)) for x in rows], "high long, low long")
    wanted = sum((a ^ b).bit_count() <= fingerprints.RADIUS for a in rows for b in rows)
    assert fingerprints.find_near(prints, prints).count() == wanted


@pytest.mark.parametrize("radius", [0, 1, 7, fingerprints.RADIUS])
def test_pairs_of_blocks_find_every_near_fingerprint(spark, radius):
    rng = random.Random(6)
    base = [rng.getrandbits(128) for _ in range(60)]
    rows = sorted({*base, *(b ^ sum(1 << i for i in rng.sample(range(128), rng.randint(0, radius + 2))) for b in base)})
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    prints = spark.createDataFrame([(signed(x >> 64), signed(x & (1 << 64) - 1)) for x in rows], "high long, low long")
    assert fingerprints.find_near(prints, prints, radius).count() == sum((a ^ b).bit_count() <= radius for a in rows for b in rows)


def test_lightly_edited_copies_are_near(spark):
    """Words are as uneven in frequency as in prose; 2 % of them are replaced."""
    rng = random.Random(7)
    vocabulary = [f"{rng.choice('abcdefgh')}{i}" * rng.randint(1, 3) for i in range(5000)]
    words = lambda n: rng.choices(vocabulary, [1 / (i + 1) for i in range(5000)], k=n)
    texts = [words(300) for _ in range(100)]
    edited = [list(t) for t in texts]
    for t in edited:
        for i, w in zip(rng.sample(range(300), 6), words(6)):
            t[i] = w
    prints = [fingerprints.fingerprint_texts(spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(ts)], "id long, text string"), ["id"]) for ts in (texts, edited)]
    high, low = F.col("high"), F.col("low")
    own = prints[0].join(prints[1].select("id", high.alias("near_high"), low.alias("near_low")), "id")
    found = fingerprints.find_near(prints[1], prints[0])
    assert own.join(found, ["high", "low", "near_high", "near_low"]).count() >= 80
