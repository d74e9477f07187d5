"""SQL building blocks shared by the jobs' SQL statements.

Each is a common table expression over the raw tables (registered as views
under their table names) that states one derived input in plain SQL: clean
plays, song details, unpacked similarity edges and back-catalog seeds.
"""

# One trusted play count per (listener, song): usable rows only, largest count.
CLEAN_PLAYS_CTE = (
    "clean AS (SELECT user_id, song_id, CAST(max(play_count) AS INTEGER) AS play_count "
    "FROM plays WHERE play_count >= 1 GROUP BY user_id, song_id)"
)

# Inner join of metadata and attributes: 14 metadata columns, then 6 attributes.
SONG_DETAILS_CTE = (
    "details AS (SELECT m.track_id, m.title, m.song_id, m.release, m.artist_id, m.artist_mbid, "
    "m.artist_name, m.duration, m.artist_familiarity, m.artist_hotttnesss, m.year, "
    "m.track_7digitalid, m.shs_perf, m.shs_work, a.danceability, a.energy, a.key, a.loudness, "
    "a.tempo, a.time_signature FROM track_metadata m JOIN song_attributes a ON m.track_id = a.track_id)"
)

# Requested listeners: distinct request ids that are listeners of clean plays.
REQUESTED_CTE = (
    "requested AS (SELECT DISTINCT user_id FROM reco_requests "
    "WHERE user_id IN (SELECT user_id FROM clean))"
)

# Packed similarity lists unpacked into (track_id, pos, similar_track_id, similarity).
EDGES_CTE = (
    "tokens AS (SELECT tid, string_split(target, ',') AS t FROM similar_lists "
    "WHERE target IS NOT NULL AND target <> ''), "
    "positions AS (SELECT tid, t, unnest(range(0, len(t) // 2)) AS p FROM tokens), "
    "edges AS (SELECT tid AS track_id, CAST(p AS INTEGER) AS pos, t[2 * p + 1] AS similar_track_id, "
    "CASE WHEN regexp_full_match(t[2 * p + 2], '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') "
    "THEN CAST(t[2 * p + 2] AS DOUBLE) END AS similarity FROM positions)"
)

# Back-catalog seeds of the requested listeners (needs clean and details).
REQUESTED_SEEDS_CTE = (
    "seeds AS (SELECT c.user_id, d.track_id, c.play_count FROM clean c "
    "JOIN details d ON c.song_id = d.song_id "
    "WHERE d.year < 2009 AND c.user_id IN (SELECT user_id FROM reco_requests))"
)

# Back-catalog seeds of every listener (needs clean and details).
ALL_SEEDS_CTE = (
    "seeds AS (SELECT c.user_id, d.track_id, c.play_count FROM clean c "
    "JOIN details d ON c.song_id = d.song_id WHERE d.year < 2009)"
)


def similarity_scores_sql(seeds_cte: str, truncate: bool = False, combine: str = "max") -> str:
    """Scores of the neighbours of each listener's seeds (see the similarity
    scoring job); ``truncate`` and ``combine='last'`` give the legacy rules."""
    sim = "trunc(e.similarity)" if truncate else "e.similarity"
    if combine == "max":
        weights = (
            f"w AS (SELECT s.user_id, e.similar_track_id AS track_id, max(s.play_count * {sim}) AS weight "
            "FROM seeds s JOIN edges e ON s.track_id = e.track_id WHERE e.similarity IS NOT NULL "
            "GROUP BY s.user_id, e.similar_track_id)"
        )
    else:
        weights = (
            f"wl AS (SELECT s.user_id, e.similar_track_id AS track_id, s.play_count * {sim} AS weight, "
            "row_number() OVER (PARTITION BY s.user_id, e.similar_track_id ORDER BY s.track_id DESC, e.pos DESC) AS rn "
            "FROM seeds s JOIN edges e ON s.track_id = e.track_id WHERE e.similarity IS NOT NULL), "
            "w AS (SELECT user_id, track_id, weight FROM wl WHERE rn = 1)"
        )
    return (
        f"WITH {CLEAN_PLAYS_CTE}, {SONG_DETAILS_CTE}, {EDGES_CTE}, {seeds_cte}, {weights}, "
        "topped AS (SELECT *, max(weight) OVER (PARTITION BY user_id) AS top FROM w), "
        "scored AS (SELECT user_id, track_id, weight, CAST(CASE WHEN top > 0 "
        "THEN floor(weight / (top / 10) + 0.5) ELSE 0 END AS INTEGER) AS score FROM topped) "
        "SELECT user_id, track_id, weight, score, CAST(row_number() OVER "
        "(PARTITION BY user_id ORDER BY score DESC, track_id) AS INTEGER) AS rank FROM scored"
    )
