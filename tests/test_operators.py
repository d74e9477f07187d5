"""Operators on small rows built by the tests, including odd rows: golden
cases of the scoring rules, the packed-list unpacker, dictionaries and
numbering, and the catalog CSV round trip."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from sonora.functions.expressions import half_up, md5_bucket, scaled_confidence
from sonora.functions.features import content_vector, genre_vector, legacy_scoring_vector, tag_vector
from sonora.operators import catalog, indexing, ranking, similarity
from sonora.sources import schemas
from sonora.sources.tables import read_song_details_csv, write_song_details


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_half_up_rounds_halves_toward_positive_infinity(spark):
    df = spark.createDataFrame([(2.5,), (-2.5,), (-2.6,), (0.49,), (None,)], "x double")
    got = [r[0] for r in df.select(half_up("x")).collect()]
    assert got == [3.0, -2.0, -3.0, 0.0, None]


def test_scaled_confidence_rules(spark):
    df = spark.createDataFrame([(5.0, 10.0), (33.0, 44.0), (0.0, 0.0), (-1.0, 2.0), (1.0, -1.0)], "v double, top double")
    got = [r[0] for r in df.select(scaled_confidence("v", "top")).collect()]
    # 33 / (44 / 10) is just below 7.5 in floating point, so it gives 7 (the
    # form 10 * 33 / 44 would give 8); top <= 0 gives 0; negatives stay.
    assert got == [5, 7, 0, -5, 0]


def test_md5_bucket_matches_python(spark):
    import hashlib

    ids = ["TRA", "TRB", "", "TRé"]
    df = spark.createDataFrame([(i,) for i in ids], "track_id string")
    got = [r[0] for r in df.select(md5_bucket("track_id")).collect()]
    expected = [int(hashlib.md5(f"42:{i}".encode()).hexdigest()[:8], 16) % 100 for i in ids]
    assert got == expected


def test_feature_vectors_golden(spark):
    df = spark.createDataFrame(
        [(0.25, 0.75, 7, -6.5, 120.5, 5, 1)],
        "danceability double, energy double, key int, loudness double, tempo double, time_signature int, artist_int int",
    )
    r = df.select(
        content_vector().alias("c"), legacy_scoring_vector().alias("l"), tag_vector().alias("t")
    ).first()
    assert r["c"] == [3.0, 8.0, 7.0, -6.0, 120.5]
    assert r["l"] == [3.0, 8.0, 120.5, 7.0, 5.0]
    assert r["t"] == [3.0, 8.0, 120.5, 7.0, 1.0, 1.0]


def test_legacy_genre_layout_reads_repeated_and_skipped_fields(spark):
    names = schemas.GENRE_AUDIO_FIELDS
    df = spark.createDataFrame([tuple(float(i + 4) for i in range(30))], ", ".join(f"{n} double" for n in names))
    got = df.select(genre_vector("legacy").alias("v")).first()["v"]
    assert got == [4, 5, 6, 7, 8, 9, 9, 20, 10, 21, 11, 22, 12, 23, 13, 24, 14, 25, 15, 26, 16, 28, 17, 29, 18, 30, 19, 31]
    assert df.select(genre_vector("full").alias("v")).first()["v"] == [float(i + 4) for i in range(30)]


def test_unpack_similar_handles_odd_lists(spark):
    lists = spark.createDataFrame(
        [
            ("tr1", "tr6,1,tr7,0.5,tr3,0.25"),
            ("tr2", "tr7,1,tr8"),  # odd length: the last id has no score
            ("tr3", ""),
            ("tr4", None),
            ("tr5", "tr1,x,tr1,0.5"),  # bad score, repeated neighbour
        ],
        "tid string, target string",
    )
    edges = similarity.unpack_similar(lists)
    assert rows(edges, "track_id", "pos", "similar_track_id", "similarity") == [
        ("tr1", 0, "tr6", 1.0), ("tr1", 1, "tr7", 0.5), ("tr1", 2, "tr3", 0.25),
        ("tr2", 0, "tr7", 1.0),
        ("tr5", 0, "tr1", None), ("tr5", 1, "tr1", 0.5),
    ]


@pytest.fixture
def golden(spark):
    catalog_rows = spark.createDataFrame(
        [("tr1", "so1", 2001), ("tr2", "so2", 0), ("tr3", "so2", 2005), ("tr4", "so3", 2009),
         ("tr5", "so4", None), ("tr6", "so5", 1999), ("tr7", "so6", 2010)],
        "track_id string, song_id string, year int",
    )
    plays = spark.createDataFrame(
        [("ub", "so2", 3), ("ua", "so1", 8), ("ua", "so2", 2), ("ua", "so3", 9), ("ua", "so4", 1), ("ua", "so9", 4)],
        "user_id string, song_id string, play_count int",
    )
    lists = spark.createDataFrame(
        [("tr1", "tr6,1,tr7,0.5,tr3,0.25"), ("tr2", "tr7,1,tr8,0.75"), ("tr4", "tr5,1")],
        "tid string, target string",
    )
    for col in ["title", "release", "artist_name"]:
        catalog_rows = catalog_rows.withColumn(col, F.concat(F.lit(col + " of "), "track_id"))
    catalog_rows = catalog_rows.withColumn("duration", F.lit(200.0))
    return catalog_rows, plays, similarity.unpack_similar(lists)


def test_history_is_back_catalog_with_fan_out(spark, golden):
    details, plays, _ = golden
    history = catalog.listening_history(plays.where("user_id = 'ua'"), details)
    assert rows(history, "track_id", "play_count") == [("tr1", 8), ("tr2", 2), ("tr3", 2)]


def test_profile_keeps_unknown_songs(spark, golden):
    details, plays, _ = golden
    profile = catalog.user_profile(plays.where("user_id = 'ua'"), details)
    got = rows(profile.fillna("NULL", ["track_id"]), "track_id", "play_count")
    assert got == [("NULL", 4), ("tr1", 8), ("tr2", 2), ("tr3", 2), ("tr4", 9), ("tr5", 1)]


def test_similarity_scores_default_and_as_written(spark, golden):
    details, plays, edges = golden
    seeds = catalog.listening_history(plays.where("user_id = 'ua'"), details).select("user_id", "track_id", "play_count")
    default = similarity.similar_track_scores(seeds, edges)
    assert rows(default, "track_id", "score") == [("tr3", 3), ("tr6", 10), ("tr7", 5), ("tr8", 2)]
    written = similarity.similar_track_scores(seeds, edges, truncate=True, combine="last")
    assert rows(written, "track_id", "score") == [("tr3", 0), ("tr6", 10), ("tr7", 3), ("tr8", 0)]


def test_scaled_ratings_and_candidates(spark, golden):
    details, _, _ = golden
    ratings = spark.createDataFrame([("ua", "so5", 1.0), ("ua", "so2", 0.5), ("ua", "so1", 0.03125)],
                                    "user_id string, song_id string, rating double")
    scaled = ranking.scale_top_ratings(ratings)
    assert rows(scaled, "song_id", "score") == [("so1", 0), ("so2", 5), ("so5", 10)]
    cands = ranking.collaborative_candidates(scaled, details)
    assert rows(cands, "track_id", "confidence") == [("tr2", 5), ("tr3", 5), ("tr6", 10)]


def test_empty_and_all_zero_scores(spark):
    empty = spark.createDataFrame([], "user_id string, song_id string, rating double")
    assert ranking.scale_top_ratings(empty).count() == 0
    zeros = spark.createDataFrame([("u", "s1", 0.0), ("u", "s2", 0.0)], "user_id string, song_id string, rating double")
    assert [r["score"] for r in ranking.scale_top_ratings(zeros).collect()] == [0, 0]


def test_global_row_number_across_partitions(spark):
    df = spark.range(0, 5000, numPartitions=7).select((F.col("id") * 7919 % 5000).alias("v"))
    numbered = indexing.with_global_row_number(df, [F.desc("v")], "n")
    got = sorted((r["n"], r["v"]) for r in numbered.collect())
    assert got == [(i + 1, 4999 - i) for i in range(5000)]


def test_dictionary_encode_decode_round_trip(spark):
    keys = spark.createDataFrame([("b",), ("a",), ("b",), ("C",), (None,)], "k string")
    d = indexing.build_dictionary(keys, "k", "id")
    assert rows(d, "k", "id") == [("C", 1), ("a", 2), ("b", 3)]
    encoded = indexing.encode_ids(keys.where("k IS NOT NULL"), "k", d, "id")
    decoded = indexing.decode_ids(encoded, "id", d, "k")
    assert rows(decoded, "k") == [("C",), ("a",), ("b",), ("b",)]
    unknown = indexing.decode_ids(spark.createDataFrame([(99,)], "id int"), "id", d, "k")
    assert [r["k"] for r in unknown.collect()] == ["-1"]


def test_dictionary_in_order_of_first_sight(spark):
    keys = spark.createDataFrame([("b", 2), ("a", 5), ("c", 1), ("a", 3), (None, 0), ("b", 9)], "k string, line int")
    assert rows(indexing.build_dictionary(keys, "k", "id", order_by="line"), "k", "id") == [("a", 3), ("b", 2), ("c", 1)]


def test_stored_dictionary_grows_once(spark, scratch):
    path = f"{scratch}/stored-dictionary"
    frame = lambda *keys: spark.createDataFrame([(k,) for k in keys], "k string")
    first = indexing.grow_stored_dictionary(path, frame("b", "d", None, "b"), "k", "id")
    assert rows(first, "k", "id") == [("b", 1), ("d", 2)]
    for _ in range(2):
        grown = indexing.grow_stored_dictionary(path, frame("a", "d", "c"), "k", "id")
        assert rows(grown, "k", "id") == [("a", 3), ("b", 1), ("c", 4), ("d", 2)]


def test_extend_dictionary_keeps_ids_and_is_idempotent(spark):
    existing = spark.createDataFrame([("m", 1), ("x", 2)], "k string, id int")
    keys = spark.createDataFrame([("a",), ("m",), ("z",), ("a",)], "k string")
    extended = indexing.extend_dictionary(existing, keys, "k", "id")
    assert rows(extended, "k", "id", "is_new") == [("a", 3, True), ("m", 1, False), ("x", 2, False), ("z", 4, True)]
    again = indexing.extend_dictionary(extended.drop("is_new"), keys, "k", "id")
    assert rows(again, "k", "id") == rows(extended, "k", "id")
    assert not any(r["is_new"] for r in again.collect())


def test_details_in_order_keeps_first_position(spark, golden):
    details, _, _ = golden
    ids = spark.createDataFrame([(0, "tr3"), (1, "zz"), (2, "tr1"), (3, "tr3")], "pos int, track_id string")
    got = catalog.details_in_order(details, ids, ["track_id", "year"])
    assert rows(got, "pos", "track_id") == [(0, "tr3"), (2, "tr1")]
    assert catalog.details_in_order(details, ids.limit(0), ["track_id"]).count() == 0


def test_song_details_csv_round_trip(spark, scratch):
    # Titles made up for the test: commas, quotes, line breaks, padding,
    # non-ASCII text, empty text and nulls.
    titles = ['a, "quoted" title', "  padded  ", "line\nbreak", "東京 Łódź", "", None]
    base = {c: None for c in schemas.SONG_DETAILS_COLUMNS}
    data = []
    for i, t in enumerate(titles):
        row = dict(base, track_id=f"TR{i}", title=t, song_id=f"SO{i}", artist_id="AR", artist_name="n",
                   shs_perf=-1, shs_work=0, duration=1.0 / 3, loudness=-7.5, year=i)
        data.append(tuple(row[c] for c in schemas.SONG_DETAILS_COLUMNS))
    from pyspark.sql import types as T

    schema = T.StructType(schemas.TRACK_METADATA.fields + schemas.SONG_ATTRIBUTES.fields[1:])
    df = spark.createDataFrame(data, schema)
    out = os.path.join(scratch, "details")
    write_song_details(df, out)
    back = read_song_details_csv(spark, out)
    assert sorted(back.collect()) == sorted(df.collect())
    with pytest.raises(Exception):
        write_song_details(df, out)


def test_views_answer_sql_like_the_jobs(spark):
    from table_folders import tables_dir
    from sonora.plans import listening
    from sonora.plans.tables import register_views

    folder = tables_dir("sf0.001")
    names = register_views(spark, folder)
    assert {"plays", "clean_plays", "song_details", "similar_edges"} <= set(names)
    via_sql = spark.sql("SELECT song_id, count(*) AS n FROM clean_plays GROUP BY song_id")
    via_job = listening.song_popularity(spark, folder)
    assert rows(via_sql, "song_id", "n") == rows(via_job, "song_id", "listeners")


def test_point_lookup_and_scores_frame(spark):
    from table_folders import tables_dir
    from sonora.plans.tables import ListeningTables

    details = ListeningTables(spark, tables_dir("sf0.001")).song_details
    some = details.select("track_id", "song_id").orderBy("track_id").first()
    got = catalog.track_details(details, some["track_id"])
    assert rows(got, "track_id", "song_id") == [(some["track_id"], some["song_id"])]
    assert len(got.columns) == 10
    assert catalog.track_details(details, "TR-unknown").count() == 0
    frame = ranking.scores_frame(spark, {"tr6": 10, "tr7": 5})
    assert rows(frame, "track_id", "score") == [("tr6", 10), ("tr7", 5)]


def test_rank_within_groups_spreads_a_hot_group(spark):
    # One group holds most rows, as a very active listener would.
    df = spark.range(0, 3000, numPartitions=5).select(
        F.when(F.col("id") % 10 < 8, F.lit("hot")).otherwise(F.concat(F.lit("u"), (F.col("id") % 7).cast("string"))).alias("g"),
        ((F.col("id") * 7919) % 1000).alias("v"),
        F.col("id"),
    )
    ranked = indexing.rank_within_groups(df, "g", [F.desc("v"), F.asc("id")])
    got = {}
    for r in ranked.collect():
        got.setdefault(r["g"], []).append((r["rank"], -r["v"], r["id"]))
    for members in got.values():
        members.sort()
        assert [m[0] for m in members] == list(range(1, len(members) + 1))
        assert [m[1:] for m in members] == sorted(m[1:] for m in members)


def test_delimited_exports_round_trip(spark, scratch):
    from table_folders import tables_dir
    from sonora.plans.tables import ListeningTables
    from sonora.sources import tables as sources

    t = ListeningTables(spark, tables_dir("sf0.001"))
    plays_dir = os.path.join(scratch, "plays_tsv")
    t.plays.write.option("sep", "\t").csv(plays_dir)
    back = sources.read_plays_tsv(spark, plays_dir)
    assert sorted(back.collect()) == sorted(t.plays.collect())

    tags_dir = os.path.join(scratch, "tags_tsv")
    clean_tags = t.track_tags.where(~F.col("tag").contains("\t") & ~F.col("tag").contains("\n") & (F.col("tag") != ""))
    clean_tags.write.option("sep", "\t").option("quote", "").option("ignoreLeadingWhiteSpace", False).option(
        "ignoreTrailingWhiteSpace", False
    ).csv(tags_dir)
    back_tags = sources.read_track_tags_tsv(spark, tags_dir)
    assert sorted(back_tags.collect()) == sorted(clean_tags.collect())

    genre_file = os.path.join(scratch, "genre.txt")
    lines = [r["line"] for r in t.genre_lines.orderBy("line_no").collect()]
    with open(genre_file, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    parsed = sources.read_genre_text(spark, genre_file)
    assert [(r["line_no"], r["line"]) for r in parsed.orderBy("line_no").collect()] == [
        (i + 1, line) for i, line in enumerate(lines)
    ]


def test_recommend_from_sources_equals_merge_then_rank(spark, golden):
    details, _, _ = golden
    similar = spark.createDataFrame([("ua", "tr6", 10), ("ua", "tr7", 5), ("ua", "tr3", 3), ("ua", "tr8", 2), ("ub", "tr1", 4)],
                                    "user_id string, track_id string, score int")
    collab = spark.createDataFrame([("ua", "tr6", 10), ("ua", "tr2", 5), ("ua", "tr3", 5)],
                                   "user_id string, track_id string, confidence int")
    contents = spark.createDataFrame([("ua", "tr4", 4), ("ua", "tr7", 0), ("ub", "tr7", 9), ("ub", "tr4", 9)],
                                     "user_id string, track_id string, confidence int")
    cols = ["user_id", "rank", "track_id", "confidence", "source"]
    for k in (1, 2, 3, 100):
        merged = ranking.top_recommendations(ranking.merge_candidates(similar, collab, contents), details, k)
        direct = ranking.recommend_from_sources(similar, collab, contents, details, k)
        assert rows(direct, *cols) == rows(merged, *cols)
    top = ranking.recommend_from_sources(similar, collab, contents, details, 100).where("user_id = 'ua'")
    assert [(r["track_id"], r["confidence"], r["source"]) for r in top.orderBy("rank").collect()] == [
        ("tr6", 10, "collaborative"), ("tr6", 10, "similar"), ("tr2", 5, "collaborative"), ("tr3", 5, "collaborative"),
        ("tr7", 5, "similar"), ("tr4", 4, "content"), ("tr3", 3, "similar"), ("tr7", 0, "content"),
    ]


def test_tag_track_counts_match_brute_force(spark):
    from table_folders import data_root
    from sonora.operators import tags

    # Tags made up for the test: padding, case, tabs, no-break spaces, empty.
    extra = spark.createDataFrame(
        [("TRX1", "  Rock\t"), ("TRX1", "rock"), ("TRX2", "\u00a0ROCK"), ("TRX3", "   "), ("TRX3", ""), ("TRX4", "Ärger")],
        "track_id string, tag string",
    )
    base = spark.read.parquet(os.path.join(data_root(), "odd", "track_tags.parquet"))
    df = base.unionByName(extra)
    expected = {}
    for r in df.collect():
        norm = r["tag"].strip().lower()
        if norm:
            e = expected.setdefault(norm, (set(), set()))
            e[0].add(r["track_id"])
            e[1].add(r["tag"])
    got = {r["tag"]: (r["tracks"], r["spellings"]) for r in tags.tag_track_counts(df).collect()}
    assert got == {k: (len(v[0]), len(v[1])) for k, v in expected.items()}


def test_connected_components_on_a_long_chain(spark):
    # A made-up graph: a 40-node chain in shuffled order, a self loop, a
    # separate pair and an edge with no similarity score.
    import random

    ids = [f"T{i:03d}" for i in range(40)]
    order = list(range(39))
    random.Random(5).shuffle(order)
    rows = [(ids[i + 1], 0, ids[i], 0.5) for i in order]
    rows += [("S1", 0, "S1", 1.0), ("P1", 0, "P2", None)]
    edges = spark.createDataFrame(rows, "track_id string, pos int, similar_track_id string, similarity double")
    got = {r["track_id"]: (r["component_id"], r["component_size"]) for r in similarity.connected_components(edges).collect()}
    assert all(got[i] == ("T000", 40) for i in ids)
    assert got["S1"] == ("S1", 1)
    assert got["P1"] == ("P1", 2) and got["P2"] == ("P1", 2)
    assert len(got) == 43


def test_numbering_and_ranks_of_empty_input(spark):
    empty = spark.createDataFrame([], "g string, v int")
    assert indexing.with_global_row_number(empty, [F.col("v")], "n").count() == 0
    assert indexing.rank_within_groups(empty, "g", [F.col("v")]).count() == 0
    assert indexing.build_dictionary(empty, "g", "id").count() == 0


def test_sources_without_repeats_are_merged_without_a_shuffle(spark, capsys):
    one = spark.createDataFrame([("u", "t", 3), ("u", "t", 3)], "user_id string, track_id string, confidence int")
    scores, contents = one.withColumnRenamed("confidence", "score"), one.limit(1)
    once = ranking.merge_candidates(scores, one, contents, content_once=True)
    checked = ranking.merge_candidates(scores, one, one)
    shuffles = []
    for merged in (once, checked):
        merged.explain()
        shuffles.append(capsys.readouterr().out.count("Exchange hashpartitioning"))
        assert sorted(map(tuple, merged.collect())) == [("u", "t", 3, s) for s in ("collaborative", "content", "similar")]
    assert shuffles == [1, 2]
