"""Edges of the operators: empty cells, extreme numbers, odd text, order of arrival."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from sonora.functions.expressions import decimal_or_null
from sonora.operators import tags
from sonora.operators.indexing import rank_within_groups
from sonora.plans import listening
from sonora.sources import schemas, tables
from sonora.streaming import catalog_upsert


def test_upper_tail_at_large_degrees_of_freedom():
    assert tags._upper_gamma_regularized(1e8, 1e8) == pytest.approx(0.5, abs=1e-3)


def test_decimal_text_is_finite_and_whole(spark):
    rows = spark.createDataFrame([("1e999",), ("1.5\n",), ("-2.5e1",), ("nan",)], "x string")
    assert [r[0] for r in rows.select(decimal_or_null("x")).collect()] == [None, None, -25.0, None]


def test_text_like_the_null_marker_round_trips(spark, scratch):
    fields = schemas.TRACK_METADATA.fields + schemas.SONG_ATTRIBUTES.fields[1:]
    row = {f.name: None for f in fields} | {"track_id": "T1", "title": "\\N", "release": "\\\\N"}
    from pyspark.sql import types as T

    tables.write_song_details(spark.createDataFrame([row], T.StructType(fields)), f"{scratch}/details")
    back = tables.read_song_details_csv(spark, f"{scratch}/details").first()
    assert (back.title, back.release, back.artist_name) == ("\\N", "\\\\N", None)


def test_a_large_group_is_ranked_in_several_partitions(spark):
    rows = spark.range(4000).select(F.when(F.col("id") % 5 == 0, F.col("id") % 7).otherwise(99).alias("g"), "id")
    ranked = rank_within_groups(rows, "g", [F.desc("id")]).toPandas()
    wanted = ranked.groupby("g")["id"].rank(ascending=False).astype(int)
    assert (ranked["rank"] == wanted).all() and len(ranked) == 4000


def test_later_catalog_rows_replace_earlier_ones(spark, scratch):
    def send(name: str, title: str) -> None:
        row = {f.name: None for f in schemas.TRACK_METADATA.fields} | {"track_id": "T1", "title": title}
        spark.createDataFrame([row], schemas.TRACK_METADATA).coalesce(1).write.mode("append").parquet(f"{scratch}/{name}")

    attributes = {f.name: None for f in schemas.SONG_ATTRIBUTES.fields} | {"track_id": "T1"}
    spark.createDataFrame([attributes], schemas.SONG_ATTRIBUTES).write.parquet(f"{scratch}/attributes")
    send("meta", "old")
    import time

    time.sleep(1.1)  # file times may have whole seconds
    send("meta", "new")
    title = lambda: [r.title for r in catalog_upsert.read_song_details(spark, f"{scratch}/state").collect()]
    catalog_upsert.run_catalog_upsert(spark, f"{scratch}/meta", f"{scratch}/attributes", f"{scratch}/state")
    assert title() == ["new"]
    send("meta", "newest")
    catalog_upsert.run_catalog_upsert(spark, f"{scratch}/meta", f"{scratch}/attributes", f"{scratch}/state")
    assert title() == ["newest"]


def test_ranks_need_no_second_shuffle_and_count_over_partitions(spark):
    rows = [("big", i) for i in range(3000)] + [(f"u{i % 7}", i) for i in range(50)] + [(None, 1)]
    df = spark.createDataFrame(rows, "user_id string, n int").repartition(5)
    old = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.coalescePartitions.enabled")}
    try:
        for k, v in zip(old, ("-1", "false")):
            spark.conf.set(k, v)
        ranked = rank_within_groups(df, "user_id", [F.desc("n")])
        assert "SortMergeJoin" not in ranked._jdf.queryExecution().executedPlan().toString()
        got = {(r.user_id, r.n): r["rank"] for r in ranked.collect()}
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    for user in {u for u, _ in rows if u}:
        places = sorted((n for u, n in rows if u == user), reverse=True)
        assert [got.pop((user, n)) for n in places] == list(range(1, len(places) + 1))
    assert not got


def test_only_plays_of_unknown_songs_are_cleaned(spark, scratch):
    """With a catalog too large to be sent to the plays, made up for the test."""
    played = [(f"u{i % 50}", f"s{i % 400}", 1 + i % 3) for i in range(2000)] + [("u1", "lost", 2), ("u1", "lost", 5), ("u2", "lost", 0), ("u3", "lost", 1)]
    spark.createDataFrame(played, schemas.PLAYS).write.parquet(f"{scratch}/plays.parquet")
    songs = spark.range(400).select(F.format_string("t%d", "id").alias("track_id"), F.format_string("s%d", "id").alias("song_id"))
    songs.write.parquet(f"{scratch}/track_metadata.parquet")
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", 1500)
    try:
        found = listening.unknown_song_plays(spark, str(scratch))
        assert [tuple(r) for r in found.collect()] == [("lost", 2, 6)]
        plan = found._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert any("BroadcastHashJoin" in line and "LeftSemi" in line for line in plan.splitlines())
