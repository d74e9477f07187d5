"""Streaming jobs survive restarts: files arriving across several runs of the
stream, with the same checkpoint, give the same final table as one run, and a
rerun with nothing new changes nothing."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from table_folders import tables_dir
from oracle import rows_of, spark_rows
from sonora.plans.tables import ListeningTables
from sonora.streaming import catalog_upsert, play_totals


def _split_into_files(df, folder, parts):
    df.withColumn("_part", (F.abs(F.xxhash64(*df.columns)) % parts).cast("int")).write.partitionBy("_part").parquet(folder)
    return sorted(os.path.join(folder, d) for d in os.listdir(folder) if d.startswith("_part="))


def _link(files, source):
    os.makedirs(source, exist_ok=True)
    for part in files:
        for name in os.listdir(part):
            if name.endswith(".parquet"):
                os.symlink(os.path.join(part, name), os.path.join(source, f"{os.path.basename(part)}-{name}"))


def test_play_totals_restart_counts_once(spark, scratch):
    t = ListeningTables(spark, tables_dir("sf0.001"))
    files = _split_into_files(t.plays, os.path.join(scratch, "parts"), 3)
    source = os.path.join(scratch, "source")
    state = os.path.join(scratch, "state")
    _link(files[:2], source)
    play_totals.run_play_totals(spark, source, state, max_files_per_trigger=1)
    _link(files[2:], source)
    play_totals.run_play_totals(spark, source, state, max_files_per_trigger=1)
    play_totals.run_play_totals(spark, source, state, max_files_per_trigger=1)

    expected = t.clean_plays.groupBy("song_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("listeners"),
        F.sum("play_count").cast("bigint").alias("total_plays"),
    )
    got = play_totals.read_play_totals(spark, state)
    cols = ["song_id", "listeners", "total_plays"]
    assert rows_of(spark_rows(got.select(cols)), cols) == rows_of(spark_rows(expected.select(cols)), cols)


def test_catalog_upsert_restart_matches_batch_join(spark, scratch):
    t = ListeningTables(spark, tables_dir("sf0.001"))
    meta_files = _split_into_files(t.track_metadata, os.path.join(scratch, "mparts"), 2)
    attr_files = _split_into_files(t.song_attributes, os.path.join(scratch, "aparts"), 2)
    msrc, asrc = os.path.join(scratch, "msrc"), os.path.join(scratch, "asrc")
    state = os.path.join(scratch, "state")
    _link(meta_files[:1], msrc)
    _link(attr_files[1:], asrc)
    catalog_upsert.run_catalog_upsert(spark, msrc, asrc, state, max_files_per_trigger=1)
    _link(meta_files[1:], msrc)
    _link(attr_files[:1], asrc)
    catalog_upsert.run_catalog_upsert(spark, msrc, asrc, state, max_files_per_trigger=1)
    got = catalog_upsert.read_song_details(spark, state)
    cols = list(t.song_details.columns)
    assert rows_of(spark_rows(got.select(cols)), cols) == rows_of(spark_rows(t.song_details), cols)
