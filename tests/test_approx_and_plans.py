"""Sketch-based estimates stay within their stated errors, and the physical
plans of the main jobs keep work in the JVM with pruned, filtered scans."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from table_folders import tables_dir
from sonora.plans import listening
from sonora.plans.tables import ListeningTables


@pytest.fixture(scope="module")
def tables(spark):
    return ListeningTables(spark, tables_dir("sf0.01"))


def _exact_listeners(t):
    return {r["song_id"]: r["n"] for r in t.clean_plays.groupBy("song_id").agg(F.count(F.lit(1)).alias("n")).collect()}


def test_approx_listeners_within_error(spark, tables):
    exact = _exact_listeners(tables)
    approx = {r["song_id"]: r["approx_listeners"] for r in listening.approx_song_listeners(spark, tables.tables_dir).collect()}
    assert set(approx) == set(exact)
    errors = [abs(approx[s] - n) / n for s, n in exact.items()]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.98 * len(errors)


def test_approx_listeners_ignore_repeated_rows(spark, tables):
    from sonora.operators.plays import approx_listeners

    once = {r[0]: r[1] for r in approx_listeners(tables.plays).collect()}
    twice = {r[0]: r[1] for r in approx_listeners(tables.plays.unionAll(tables.plays)).collect()}
    assert once == twice


def test_approx_top_songs(spark, tables):
    exact = _exact_listeners(tables)
    ranked = sorted(exact.values(), reverse=True)
    cutoff = ranked[min(100, len(ranked)) - 1]
    got = listening.approx_top_songs(spark, tables.tables_dir).collect()
    assert len(got) == min(100, len(exact)) == len({r["song_id"] for r in got})
    hot = max(exact, key=exact.get)
    assert hot in {r["song_id"] for r in got}
    for r in got:
        assert exact[r["song_id"]] >= 0.95 * cutoff
        assert abs(r["approx_listeners"] - exact[r["song_id"]]) <= 0.05 * exact[r["song_id"]]


def test_play_count_quantiles_within_rank_error(spark, tables):
    values = {}
    for r in tables.clean_plays.collect():
        values.setdefault(r["song_id"], []).append(r["play_count"])
    got = listening.approx_play_count_quantiles(spark, tables.tables_dir).collect()
    assert len(got) == len(values)
    for r in got:
        vs = values[r["song_id"]]
        n = len(vs)
        for q, v in ((0.5, r["median"]), (0.9, r["p90"])):
            assert v in vs
            below = sum(x < v for x in vs) / n
            at_most = sum(x <= v for x in vs) / n
            assert below <= q + 0.01 and at_most >= q - 0.01


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    listening.song_popularity, listening.user_top_history,
])
def test_no_row_at_a_time_python_in_plans(spark, tables, job):
    plan = _plan(job(spark, tables.tables_dir))
    assert "BatchEvalPython" not in plan


def test_scans_are_pruned_and_filtered(spark, tables):
    df = listening.user_back_catalog_history(spark, tables.tables_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    # Only the columns the job uses are read from the metadata file, and the
    # year filter reaches the scan.
    assert "ReadSchema: struct<track_id:string,song_id:string,year:int>" in plan
    assert "LessThan(year,2009)" in plan
