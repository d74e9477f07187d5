"""Listening-data jobs: feed validation, popularity, listener profiles and
catalog coverage.

Each job takes a session and the folder holding the listening tables and
returns its result as a DataFrame. The ``*_SQL`` constants state the same
results as plain SQL over the raw tables (registered as views under their
table names); the tests run them in DuckDB as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sonora.operators import catalog, plays, segments
from sonora.operators.collaborative import ratings_matrix as encode_ratings
from sonora.operators.collaborative import song_dictionary as build_song_dictionary
from sonora.operators.collaborative import user_dictionary as build_user_dictionary
from sonora.operators.indexing import grow_stored_dictionary, rank_within_groups
from sonora.plans.shared_sql import CLEAN_PLAYS_CTE, SONG_DETAILS_CTE
from sonora.plans.tables import ListeningTables
from sonora.session import materialize, scratch_path


def clean_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation job: one trusted play count per (listener, song).

    Writes the clean table and the quarantine of unusable rows (each with its
    reason) to a fresh folder below the checkpoint folder and returns the
    clean table as written."""
    out_dir = scratch_path(spark, "clean_plays")
    write_clean_plays(spark, tables_dir, out_dir)
    return spark.read.parquet(f"{out_dir}/clean_plays")


CLEAN_PLAYS_SQL = f"WITH {CLEAN_PLAYS_CTE} SELECT user_id, song_id, play_count FROM clean"


def play_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unusable play rows, each with the reason it was set aside."""
    return plays.quarantine_plays(ListeningTables(spark, tables_dir).plays)


def write_clean_plays(spark: SparkSession, tables_dir: str, out_dir: str, mode: str = "errorifexists") -> None:
    """Validation job: write the clean table and the quarantine side by side."""
    t = ListeningTables(spark, tables_dir)
    t.clean_plays.write.mode(mode).parquet(f"{out_dir}/clean_plays")
    plays.quarantine_plays(t.plays).write.mode(mode).parquet(f"{out_dir}/quarantine")


def dataset_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ListeningTables(spark, tables_dir)
    return catalog.dataset_stats(t.song_details, t.plays)


DATASET_STATS_SQL = f"""
WITH {SONG_DETAILS_CTE}
SELECT CAST((SELECT count(*) FROM details) AS BIGINT) AS catalog_tracks,
       CAST((SELECT count(DISTINCT user_id) FROM plays) AS BIGINT) AS listeners,
       CAST((SELECT count(*) FROM plays) AS BIGINT) AS play_rows
"""


def song_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ListeningTables(spark, tables_dir)
    return catalog.song_popularity(t.clean_plays, t.song_details)


SONG_POPULARITY_SQL = f"""
WITH {CLEAN_PLAYS_CTE}, {SONG_DETAILS_CTE},
totals AS (SELECT song_id, count(*) AS listeners, sum(play_count) AS total_plays FROM clean GROUP BY song_id)
SELECT song_id, CAST(listeners AS BIGINT) AS listeners, CAST(total_plays AS BIGINT) AS total_plays,
       song_id IN (SELECT song_id FROM details) AS in_catalog,
       CAST(row_number() OVER (ORDER BY listeners DESC, total_plays DESC, song_id) AS BIGINT) AS rank
FROM totals
"""


def artist_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ListeningTables(spark, tables_dir)
    return catalog.artist_popularity(t.clean_plays, t.track_metadata)


ARTIST_POPULARITY_SQL = f"""
WITH {CLEAN_PLAYS_CTE},
song_artists AS (SELECT DISTINCT song_id, artist_id FROM track_metadata),
names AS (SELECT artist_id, min(artist_name) AS artist_name FROM track_metadata GROUP BY artist_id)
SELECT s.artist_id, n.artist_name, CAST(count(DISTINCT c.user_id) AS BIGINT) AS listeners,
       CAST(sum(c.play_count) AS BIGINT) AS total_plays
FROM clean c JOIN song_artists s ON c.song_id = s.song_id JOIN names n ON s.artist_id = n.artist_id
GROUP BY s.artist_id, n.artist_name
"""


def top_songs_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ListeningTables(spark, tables_dir)
    return catalog.top_songs_per_year(t.clean_plays, t.track_metadata)


TOP_SONGS_PER_YEAR_SQL = f"""
WITH {CLEAN_PLAYS_CTE},
totals AS (SELECT song_id, sum(play_count) AS total_plays FROM clean GROUP BY song_id),
song_years AS (SELECT DISTINCT song_id, year FROM track_metadata WHERE year > 0),
ranked AS (SELECT y.year, t.song_id, t.total_plays,
                  row_number() OVER (PARTITION BY y.year ORDER BY t.total_plays DESC, t.song_id) AS rk
           FROM totals t JOIN song_years y ON t.song_id = y.song_id)
SELECT year, CAST(rk AS INTEGER) AS rank, song_id, CAST(total_plays AS BIGINT) AS total_plays
FROM ranked WHERE rk <= 10
"""


def plays_by_release_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ListeningTables(spark, tables_dir)
    return catalog.plays_by_release_year(t.clean_plays, t.track_metadata)


PLAYS_BY_RELEASE_YEAR_SQL = f"""
WITH {CLEAN_PLAYS_CTE},
tracks AS (SELECT year, count(*) AS tracks FROM track_metadata GROUP BY year),
song_years AS (SELECT DISTINCT song_id, year FROM track_metadata),
played AS (SELECT y.year, count(DISTINCT c.user_id) AS listeners, sum(c.play_count) AS total_plays
           FROM clean c JOIN song_years y ON c.song_id = y.song_id GROUP BY y.year)
SELECT t.year, CAST(t.tracks AS BIGINT) AS tracks,
       CAST(coalesce(p.listeners, 0) AS BIGINT) AS listeners,
       CAST(coalesce(p.total_plays, 0) AS BIGINT) AS total_plays
FROM tracks t LEFT JOIN played p ON t.year IS NOT DISTINCT FROM p.year
"""


def listener_activity_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plays.activity_histogram(ListeningTables(spark, tables_dir).clean_plays)


LISTENER_ACTIVITY_HISTOGRAM_SQL = f"""
WITH {CLEAN_PLAYS_CTE},
per_user AS (SELECT user_id, count(*) AS n, sum(play_count) AS plays FROM clean GROUP BY user_id),
buckets AS (SELECT * FROM (VALUES ('1', 1, 1), ('2-4', 2, 4), ('5-9', 5, 9), ('10-49', 10, 49),
                                  ('50-99', 50, 99), ('100+', 100, 2147483647)) v(bucket, lo, hi))
SELECT b.bucket, CAST(count(u.user_id) AS BIGINT) AS listeners,
       CAST(coalesce(sum(u.plays), 0) AS BIGINT) AS total_plays
FROM buckets b LEFT JOIN per_user u ON u.n BETWEEN b.lo AND b.hi
GROUP BY b.bucket
"""


def approx_song_listeners(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plays.approx_listeners(ListeningTables(spark, tables_dir).plays)


def approx_top_songs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plays.approx_top_songs(ListeningTables(spark, tables_dir).plays, k=100)


def approx_play_count_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plays.approx_play_count_quantiles(ListeningTables(spark, tables_dir).clean_plays)


def unknown_song_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Played songs missing from the catalog, with their listeners and plays.

    The songs are found first, so that only their plays are cleaned. They are
    written as hashes, small enough for Spark to send them to the plays; a
    known song of the same hash drops out in the end."""
    t = ListeningTables(spark, tables_dir)
    unknown = catalog.unknown_songs(t.plays, t.track_metadata).select(F.xxhash64("song_id").alias("_song"))
    unknown = materialize(unknown, "unknown_songs")
    clean = plays.clean_plays(t.plays.join(unknown, F.xxhash64("song_id") == F.col("_song"), "left_semi"))
    return catalog.unknown_song_plays(clean, t.track_metadata)


UNKNOWN_SONG_PLAYS_SQL = f"""
WITH {CLEAN_PLAYS_CTE}
SELECT song_id, CAST(count(*) AS BIGINT) AS listeners, CAST(sum(play_count) AS BIGINT) AS total_plays
FROM clean WHERE song_id NOT IN (SELECT song_id FROM track_metadata) GROUP BY song_id
"""


def user_listening_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ListeningTables(spark, tables_dir)
    return plays.listener_summary(t.clean_plays, t.song_details)


USER_LISTENING_SUMMARY_SQL = f"""
WITH {CLEAN_PLAYS_CTE}, {SONG_DETAILS_CTE},
known AS (SELECT DISTINCT song_id FROM details)
SELECT c.user_id, CAST(count(*) AS BIGINT) AS songs, CAST(sum(c.play_count) AS BIGINT) AS total_plays,
       CAST(max(c.play_count) AS INTEGER) AS max_play_count, CAST(count(k.song_id) AS BIGINT) AS known_songs
FROM clean c LEFT JOIN known k ON c.song_id = k.song_id GROUP BY c.user_id
"""


def user_play_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ListeningTables(spark, tables_dir)
    return plays.user_play_list(t.clean_plays, t.requested_users)


USER_PLAY_LIST_SQL = f"""
WITH {CLEAN_PLAYS_CTE}
SELECT user_id, song_id, play_count,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY play_count DESC, song_id) AS INTEGER) AS rank
FROM clean WHERE user_id IN (SELECT user_id FROM reco_requests)
"""


def user_top_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pyspark.sql import Window

    t = ListeningTables(spark, tables_dir)
    history = catalog.listening_history(t.requested_clean_plays, t.song_details)
    w = Window.partitionBy("user_id").orderBy(F.desc("play_count"), F.asc("track_id"))
    return (
        history.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= 10)
        .select("user_id", "rank", "track_id", "title", "release", "artist_name", "duration", "year", "play_count")
    )


USER_TOP_HISTORY_SQL = f"""
WITH {CLEAN_PLAYS_CTE}, {SONG_DETAILS_CTE},
history AS (SELECT c.user_id, d.track_id, d.title, d.release, d.artist_name, d.duration, d.year, c.play_count,
                   row_number() OVER (PARTITION BY c.user_id ORDER BY c.play_count DESC, d.track_id) AS rk
            FROM clean c JOIN details d ON c.song_id = d.song_id
            WHERE c.user_id IN (SELECT user_id FROM reco_requests) AND d.year < 2009)
SELECT user_id, CAST(rk AS INTEGER) AS rank, track_id, title, release, artist_name, duration, year, play_count
FROM history WHERE rk <= 10
"""


def user_back_catalog_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ListeningTables(spark, tables_dir)
    return t.back_catalog_seeds(t.clean_plays)


USER_BACK_CATALOG_HISTORY_SQL = f"""
WITH {CLEAN_PLAYS_CTE}, {SONG_DETAILS_CTE}
SELECT c.user_id, d.track_id, c.play_count
FROM clean c JOIN details d ON c.song_id = d.song_id WHERE d.year < 2009
"""


def user_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ListeningTables(spark, tables_dir)
    return catalog.user_profile(t.requested_clean_plays, t.song_details)


USER_PROFILE_SQL = f"""
WITH {CLEAN_PLAYS_CTE}, {SONG_DETAILS_CTE}
SELECT c.user_id, c.song_id, d.track_id, c.play_count, d.title, d.artist_name, d.year
FROM clean c LEFT JOIN details d ON c.song_id = d.song_id
WHERE c.user_id IN (SELECT user_id FROM reco_requests)
"""


def user_profile_with_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ListeningTables(spark, tables_dir)
    attrs = t.song_details.select("song_id", "track_id", "danceability", "energy", "key", "loudness", "tempo", "time_signature")
    ranked = rank_within_groups(
        t.requested_clean_plays.join(attrs, "song_id"), "user_id", [F.desc("play_count"), F.asc("track_id")]
    )
    return ranked.select("user_id", "track_id", "play_count", "danceability", "energy", "key", "loudness", "tempo",
                         "time_signature", "rank")


USER_PROFILE_WITH_ATTRIBUTES_SQL = f"""
WITH {CLEAN_PLAYS_CTE}, {SONG_DETAILS_CTE}
SELECT c.user_id, d.track_id, c.play_count, d.danceability, d.energy, d.key, d.loudness, d.tempo, d.time_signature,
       CAST(row_number() OVER (PARTITION BY c.user_id ORDER BY c.play_count DESC, d.track_id) AS INTEGER) AS rank
FROM clean c JOIN details d ON c.song_id = d.song_id
WHERE c.user_id IN (SELECT user_id FROM reco_requests)
"""


def unknown_user_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ListeningTables(spark, tables_dir)
    return t.reco_requests.join(t.plays.select("user_id"), "user_id", "left_anti").select(
        "request_id", "user_id", "requested_at"
    )


UNKNOWN_USER_REQUESTS_SQL = """
SELECT request_id, user_id, requested_at FROM reco_requests
WHERE user_id NOT IN (SELECT user_id FROM plays)
"""


def user_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_user_dictionary(ListeningTables(spark, tables_dir).clean_plays)


USER_DICTIONARY_SQL = f"""
WITH {CLEAN_PLAYS_CTE}
SELECT user_id, CAST(row_number() OVER (ORDER BY user_id) AS INTEGER) AS user_int
FROM (SELECT DISTINCT user_id FROM clean)
"""


def listener_registry(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """The stored listener dictionary after the requests have been taken in.

    It starts with the listeners of the plays. Request ids that it lacks are
    numbered on in the order of their first request. ``path`` keeps the
    dictionary between runs (a fresh folder by default)."""
    t, path = ListeningTables(spark, tables_dir), path or scratch_path(spark, "listener_registry")
    grow_stored_dictionary(path, t.clean_plays, "user_id", "user_int")
    return grow_stored_dictionary(path, t.reco_requests, "user_id", "user_int", order_by="request_id")


LISTENER_REGISTRY_SQL = f"""
WITH {CLEAN_PLAYS_CTE},
known AS (SELECT user_id, row_number() OVER (ORDER BY user_id) AS user_int FROM (SELECT DISTINCT user_id FROM clean)),
newcomers AS (SELECT user_id, min(request_id) AS first_request FROM reco_requests
              WHERE user_id NOT IN (SELECT user_id FROM known) GROUP BY user_id)
SELECT user_id, CAST(user_int AS INTEGER) AS user_int FROM known
UNION ALL
SELECT user_id, CAST((SELECT count(*) FROM known) + row_number() OVER (ORDER BY first_request) AS INTEGER) FROM newcomers
"""


def listener_segments(spark: SparkSession, tables_dir: str, centres_path: str | None = None) -> DataFrame:
    """Every listener's segment, one of eight by how their music sounds.

    Stores the segment centres at ``centres_path`` (a fresh folder by default);
    ``segments.place_listeners`` puts new listeners into these segments."""
    t = ListeningTables(spark, tables_dir)
    placed, centres = segments.fit_segments(segments.listener_profiles(t.clean_plays, t.song_details))
    centres.write.parquet(centres_path or scratch_path(spark, "segments"))
    return placed


def song_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_song_dictionary(ListeningTables(spark, tables_dir).clean_plays)


SONG_DICTIONARY_SQL = f"""
WITH {CLEAN_PLAYS_CTE}
SELECT song_id, CAST(row_number() OVER (ORDER BY song_id) AS INTEGER) AS song_int
FROM (SELECT DISTINCT song_id FROM clean)
"""


def ratings_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean = ListeningTables(spark, tables_dir).clean_plays
    return encode_ratings(clean, build_user_dictionary(clean), build_song_dictionary(clean))


RATINGS_MATRIX_SQL = f"""
WITH {CLEAN_PLAYS_CTE},
users AS (SELECT user_id, row_number() OVER (ORDER BY user_id) AS user_int FROM (SELECT DISTINCT user_id FROM clean)),
songs AS (SELECT song_id, row_number() OVER (ORDER BY song_id) AS song_int FROM (SELECT DISTINCT song_id FROM clean))
SELECT CAST(u.user_int AS INTEGER) AS user_int, CAST(s.song_int AS INTEGER) AS song_int, c.play_count
FROM clean c JOIN users u ON c.user_id = u.user_id JOIN songs s ON c.song_id = s.song_id
"""
