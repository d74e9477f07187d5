"""Catalog jobs: the song-details table, catalog slices, feature tables,
neighbour lookups and catalog integrity reports.

Each job takes a session and the folder holding the listening tables. The
``*_SQL`` constants state the same results in plain SQL over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sonora.functions.features import legacy_scoring_complete, legacy_scoring_vector
from sonora.operators import catalog, content
from sonora.plans.shared_sql import EDGES_CTE, SONG_DETAILS_CTE
from sonora.plans.tables import ListeningTables
from sonora.session import materialize, scratch_path
from sonora.sources import tables as sources


def build_catalog(spark: SparkSession, tables_dir: str, out_path: str, mode: str = "errorifexists") -> DataFrame:
    """Catalog job: join metadata to attributes, write the song-details CSV
    folder (refusing to overwrite unless ``mode`` says so), and return the
    written table as read back with its declared types."""
    t = ListeningTables(spark, tables_dir)
    sources.write_song_details(t.song_details, out_path, mode=mode)
    return sources.read_song_details_csv(spark, out_path)


def build_song_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalog job writing to a fresh folder below the checkpoint folder."""
    return build_catalog(spark, tables_dir, scratch_path(spark, "song_details"))


BUILD_SONG_DETAILS_SQL = f"WITH {SONG_DETAILS_CTE} SELECT * FROM details"


def catalog_duplicates(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Tracks that hold the same song twice, each with the track kept instead.

    Writes the kept tracks' metadata to ``out_path`` (a fresh folder by
    default), from which ``catalog.build_song_details`` makes a catalog without
    duplicates."""
    t = ListeningTables(spark, tables_dir)
    duplicates = materialize(catalog.duplicate_tracks(t.track_metadata), "duplicates")
    kept = catalog.without_duplicates(t.track_metadata, duplicates)
    kept.write.parquet(out_path or scratch_path(spark, "distinct_metadata"))
    return duplicates


def new_release_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.new_releases(ListeningTables(spark, tables_dir).song_details)


NEW_RELEASE_TRACKS_SQL = f"""
WITH {SONG_DETAILS_CTE}
SELECT track_id, danceability, energy, key, loudness, tempo, time_signature FROM details WHERE year >= 2009
"""


def new_release_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return content.new_release_features(new_release_tracks(spark, tables_dir))


NEW_RELEASE_FEATURES_SQL = f"""
WITH {SONG_DETAILS_CTE},
n AS (SELECT *, (danceability IS NOT NULL AND energy IS NOT NULL AND key IS NOT NULL
                 AND loudness IS NOT NULL AND tempo IS NOT NULL) AS complete
      FROM details WHERE year >= 2009)
SELECT track_id, complete,
       CASE WHEN complete THEN [floor(10 * danceability + 0.5), floor(10 * energy + 0.5), CAST(key AS DOUBLE),
                                floor(loudness + 0.5), tempo] END AS features
FROM n
"""


def legacy_scoring_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    complete = legacy_scoring_complete()
    return new_release_tracks(spark, tables_dir).select(
        "track_id", complete.alias("complete"), F.when(complete, legacy_scoring_vector()).alias("features")
    )


LEGACY_SCORING_FEATURES_SQL = f"""
WITH {SONG_DETAILS_CTE},
n AS (SELECT *, (danceability IS NOT NULL AND energy IS NOT NULL AND tempo IS NOT NULL
                 AND key IS NOT NULL AND time_signature IS NOT NULL) AS complete
      FROM details WHERE year >= 2009)
SELECT track_id, complete,
       CASE WHEN complete THEN [floor(10 * danceability + 0.5), floor(10 * energy + 0.5), tempo,
                                CAST(key AS DOUBLE), CAST(time_signature AS DOUBLE)] END AS features
FROM n
"""


def multi_track_songs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.multi_track_songs(ListeningTables(spark, tables_dir).track_metadata)


MULTI_TRACK_SONGS_SQL = """
SELECT song_id, CAST(count(*) AS BIGINT) AS tracks, list_sort(list(track_id)) AS track_ids
FROM track_metadata GROUP BY song_id HAVING count(*) >= 2
"""


def attribute_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.attribute_completeness(ListeningTables(spark, tables_dir).song_attributes)


ATTRIBUTE_COMPLETENESS_SQL = """
WITH missing AS (
  SELECT 'danceability' AS attribute, count(*) FILTER (WHERE danceability IS NULL) AS missing FROM song_attributes
  UNION ALL SELECT 'energy', count(*) FILTER (WHERE energy IS NULL) FROM song_attributes
  UNION ALL SELECT 'key', count(*) FILTER (WHERE key IS NULL) FROM song_attributes
  UNION ALL SELECT 'loudness', count(*) FILTER (WHERE loudness IS NULL) FROM song_attributes
  UNION ALL SELECT 'tempo', count(*) FILTER (WHERE tempo IS NULL) FROM song_attributes
  UNION ALL SELECT 'time_signature', count(*) FILTER (WHERE time_signature IS NULL) FROM song_attributes
  UNION ALL SELECT 'all', count(*) FILTER (WHERE danceability IS NULL OR energy IS NULL OR key IS NULL
                                           OR loudness IS NULL OR tempo IS NULL OR time_signature IS NULL)
            FROM song_attributes)
SELECT attribute, CAST((SELECT count(*) FROM song_attributes) AS BIGINT) AS tracks, CAST(missing AS BIGINT) AS missing
FROM missing
"""


def similar_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ListeningTables(spark, tables_dir).edges


SIMILAR_EDGES_SQL = f"WITH {EDGES_CTE} SELECT track_id, pos, similar_track_id, similarity FROM edges"


def dangling_similar_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ListeningTables(spark, tables_dir)
    known = t.track_metadata.select(F.col("track_id").alias("similar_track_id"))
    return t.edges.join(known, "similar_track_id", "left_anti").select("track_id", "pos", "similar_track_id", "similarity")


DANGLING_SIMILAR_EDGES_SQL = f"""
WITH {EDGES_CTE}
SELECT track_id, pos, similar_track_id, similarity FROM edges
WHERE similar_track_id NOT IN (SELECT track_id FROM track_metadata)
"""


def _neighbours_in_order(t: ListeningTables, columns: list[str]) -> DataFrame:
    first = t.edges.groupBy("track_id", "similar_track_id").agg(F.min("pos").cast("int").alias("pos"))
    neighbour = t.song_details.select(F.col("track_id").alias("similar_track_id"), *columns)
    return first.join(neighbour, "similar_track_id").select("track_id", "similar_track_id", "pos", *columns)


def neighbour_details_in_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _neighbours_in_order(ListeningTables(spark, tables_dir), ["title", "release", "artist_name", "duration", "year"])


NEIGHBOUR_DETAILS_IN_ORDER_SQL = f"""
WITH {SONG_DETAILS_CTE}, {EDGES_CTE},
first AS (SELECT track_id, similar_track_id, CAST(min(pos) AS INTEGER) AS pos FROM edges GROUP BY track_id, similar_track_id)
SELECT f.track_id, f.similar_track_id, f.pos, d.title, d.release, d.artist_name, d.duration, d.year
FROM first f JOIN details d ON f.similar_track_id = d.track_id
"""


def neighbour_attributes_in_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _neighbours_in_order(
        ListeningTables(spark, tables_dir),
        ["danceability", "energy", "key", "loudness", "tempo", "time_signature"],
    )


NEIGHBOUR_ATTRIBUTES_IN_ORDER_SQL = f"""
WITH {SONG_DETAILS_CTE}, {EDGES_CTE},
first AS (SELECT track_id, similar_track_id, CAST(min(pos) AS INTEGER) AS pos FROM edges GROUP BY track_id, similar_track_id)
SELECT f.track_id, f.similar_track_id, f.pos, d.danceability, d.energy, d.key, d.loudness, d.tempo, d.time_signature
FROM first f JOIN details d ON f.similar_track_id = d.track_id
"""


def track_details_lookup(spark: SparkSession, tables_dir: str, ids: DataFrame) -> DataFrame:
    """Catalog details for a caller's ordered id list ``ids(pos, track_id)``,
    in the caller's order: a repeated id keeps its first position and
    unknown ids drop out."""
    details = ListeningTables(spark, tables_dir).song_details
    columns = ["track_id", "title", "song_id", "release", "artist_id", "artist_name", "duration",
               "artist_familiarity", "artist_hotttnesss", "year"]
    return catalog.details_in_order(details, ids, columns)


def ordered_ids(spark: SparkSession, ids: list[str]) -> DataFrame:
    """A caller's id list as ``(pos, track_id)`` rows."""
    return spark.createDataFrame([(i, v) for i, v in enumerate(ids)], "pos int, track_id string")
