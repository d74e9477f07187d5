"""Nearest-sounding tracks, listener segments and duplicate tracks against
plain loops. All tracks, listeners and titles are made up."""

from __future__ import annotations

import numpy as np
import pytest

from sonora.operators import catalog, segments, sound

ATTRIBUTES = "track_id string, danceability double, energy double, key int, loudness double, tempo double"


@pytest.mark.parametrize("leaf_tracks", [2048, 16])
def test_sound_alikes_equal_the_full_comparison(spark, leaf_tracks):
    rng = np.random.default_rng(4)
    rows = [(f"t{i:03}", *rng.random(2).round(2).tolist(), int(rng.integers(12)), -7.5, float(rng.normal(120, 20))) for i in range(240)]
    rows += [(f"same{i:02}", 0.5, 0.5, 3, -7.5, 100.0) for i in range(60)]
    odd = [("none", None, 0.1, 1, -7.5, 90.0), ("nan", float("nan"), 0.1, 1, -7.5, 90.0), ("inf", 0.1, float("inf"), 1, -7.5, 90.0)]
    tracks = spark.createDataFrame(rows + odd, ATTRIBUTES)
    seekers = tracks.where("track_id not like 't%5'").select("track_id")
    found = {}
    for r in sound.sound_alikes(tracks, seekers, 10, leaf_tracks).orderBy("track_id", "rank").collect():
        found.setdefault(r.track_id, []).append((r.distance, r.similar_track_id))
    values = np.array([r[1:] for r in rows], float)
    values /= np.where(values.std(axis=0) > 1e-9, values.std(axis=0), np.inf)
    names = [r[0] for r in rows]
    assert found.keys() == {n for n in names if not (n[0] == "t" and n.endswith("5"))}
    for name, listed in found.items():
        distance = np.sqrt(((values - values[names.index(name)]) ** 2).sum(axis=1)).round(6)
        expected = sorted((d, n) for d, n in zip(distance.tolist(), names) if n != name)[:10]
        assert [n for _, n in listed] == [n for _, n in expected]
        np.testing.assert_allclose([d for d, _ in listed], [d for d, _ in expected], atol=2e-6)


def test_sound_alikes_of_few_tracks(spark):
    tracks = spark.createDataFrame([("a", 0.1, 0.1, 1, -5.0, 90.0), ("b", 0.2, 0.1, 1, -5.0, 90.0)], ATTRIBUTES)
    found = sound.sound_alikes(tracks, tracks).collect()
    assert sorted((r.track_id, r.rank, r.similar_track_id, r.distance) for r in found) == [("a", 1, "b", 2.0), ("b", 1, "a", 2.0)]
    assert sound.sound_alikes(tracks.limit(0), tracks).count() == 0


def test_profiles_weigh_every_track_by_plays(spark):
    details = spark.createDataFrame(
        [("x", 0.0, 0.1, -5.0, 100.0), ("x", 1.0, 0.1, -5.0, 100.0), ("y", 0.2, 0.4, -8.0, 50.0), ("y", None, 0.9, -1.0, 50.0)],
        "song_id string, danceability double, energy double, loudness double, tempo double",
    )
    clean = spark.createDataFrame([("u", "x", 3), ("u", "y", 2), ("v", "unknown", 1)], "user_id string, song_id string, play_count int")
    (row,) = segments.listener_profiles(clean, details).collect()
    np.testing.assert_allclose(row[1:], [(3 + 2 * 0.2) / 8, (6 * 0.1 + 2 * 0.4) / 8, -46 / 8, 700 / 8])


def test_segments_centre_on_their_listeners(spark):
    rng = np.random.default_rng(5)
    values = np.column_stack([rng.random((3000, 2)), rng.normal(-8, 3, 3000), np.full(3000, 120.0)])
    profiles = spark.createDataFrame(
        [(f"u{i}", *row.tolist()) for i, row in enumerate(values)], "user_id string, " + ", ".join(f"{c} double" for c in segments.PROFILE)
    )
    placed, centres = segments.fit_segments(profiles)
    rows = {r.user_id: r for r in placed.collect()}
    points = (values - values.mean(axis=0)) / np.array([*values[:, :3].std(axis=0), 1.0])
    segment = np.array([rows[f"u{i}"].segment for i in range(3000)])
    assert set(segment) == set(range(1, 9))
    middle = np.array([points[segment == s].mean(axis=0) for s in range(1, 9)])
    distance = np.linalg.norm(points[:, None] - middle, axis=2)
    np.testing.assert_allclose([rows[f"u{i}"].distance for i in range(3000)], distance[np.arange(3000), segment - 1], atol=1e-9)
    assert (distance.argmin(axis=1) + 1 != segment).mean() <= 0.01
    again = {r.user_id: r.segment for r in segments.place_listeners(profiles, centres).collect()}
    assert [again[f"u{i}"] for i in range(3000)] == (distance.argmin(axis=1) + 1).tolist()
    alike, _ = segments.fit_segments(profiles.limit(5).withColumns({c: profiles.tempo * 0 + 0.3 for c in segments.PROFILE}))
    assert [r.distance for r in alike.collect()] == [0.0] * 5
    assert segments.fit_segments(profiles.limit(0))[0].count() == 0


def test_duplicate_tracks_equal_merged_sets(spark):
    rows = [
        ("t1", "s1", "a1", "Blue  Sky"), ("t2", "s2", "a1", " blue\tSKY "), ("t3", "s2", "a2", "Other"), ("t4", "s3", "a2", " OTHER"),
        ("t5", "s4", "a1", None), ("t6", "s5", "a1", None), ("t7", "s6", "a1", "  "), ("t8", "s7", "a1", ""), ("t9", "s8", "a3", "Blue Sky"),
        ("u1", "s9", "a4", "ÉTÉ"), ("u0", "s10", "a4", "été"),
    ] + [(f"v{i:02}", "hit", f"a{i}", f"title {i}") for i in range(50)]
    meta = spark.createDataFrame(rows, "track_id string, song_id string, artist_id string, title string")
    group = {r[0]: {r[0]} for r in rows}
    for a in rows:
        for b in rows:
            same_title = a[3] and b[3] and a[3].split() and a[2] == b[2] and a[3].lower().split() == b[3].lower().split()
            if (a[1] == b[1] or same_title) and group[a[0]] is not group[b[0]]:
                merged = group[a[0]] | group[b[0]]
                group.update(dict.fromkeys(merged, merged))
    duplicates = catalog.duplicate_tracks(meta)
    assert {r.track_id: (r.kept_track_id, r.copies) for r in duplicates.collect()} == {t: (min(g), len(g)) for t, g in group.items()}
    kept = catalog.without_duplicates(meta, duplicates)
    assert {tuple(r) for r in kept.collect()} == {r for r in rows if r[0] == min(group[r[0]])}
    assert catalog.duplicate_tracks(kept).where("copies > 1").count() == 0
    assert catalog.duplicate_tracks(meta.limit(0)).count() == 0
