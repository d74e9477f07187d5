"""The track catalog: song details, catalog slices and catalog statistics.

Plays are keyed by song, the catalog by track, and a song can have several
tracks. Joins that bridge the two keep that fan-out on purpose. Where a
statistic must count a play once per song, songs are reduced to distinct
(song, group) pairs before the join, so the fan-out never multiplies plays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sonora.operators.indexing import with_global_row_number
from sonora.operators.similarity import connected_components
from sonora.session import materialize
from sonora.sources.schemas import ATTRIBUTE_COLUMNS, SONG_DETAILS_COLUMNS

NEW_RELEASE_YEAR = 2009

DISPLAY_COLUMNS = ["title", "release", "artist_name", "duration", "year"]


def build_song_details(meta: DataFrame, attrs: DataFrame) -> DataFrame:
    """Inner join of metadata and audio attributes on the exact track id:
    the 14 metadata columns, then the 6 attribute columns."""
    return meta.join(attrs, "track_id").select(*SONG_DETAILS_COLUMNS)


def duplicate_tracks(meta: DataFrame) -> DataFrame:
    """``track_id, kept_track_id, copies`` for every track.

    Tracks are duplicates when they share the song, or the artist and the title
    (ignoring case and extra white space; a missing or blank title matches
    none), and so are duplicates of duplicates. The smallest track id of a
    group is kept.

    Each track is linked to the first track of its song and of its title, so a
    group of n tracks has about 2n links, and only tracks that share something
    enter the search for connected groups.
    """
    spaced = F.regexp_replace("title", r"(?U)\s+", " ")
    title = F.lower(F.regexp_replace(spaced, "^ | $", ""))
    tracks = meta.select("track_id", "song_id", "artist_id", F.nullif(title, F.lit("")).alias("_title"))

    def links(rows: DataFrame, keys: list[str]) -> DataFrame:
        first = rows.groupBy(*keys).agg(F.min("track_id").alias("_first"), F.count("*").alias("_n")).where("_n > 1")
        joined = rows.join(materialize(first, "first_tracks"), keys)
        return joined.select("track_id", F.col("_first").alias("similar_track_id"))

    titled = tracks.where(F.col("_title").isNotNull())
    groups = connected_components(links(tracks, ["song_id"]).union(links(titled, ["artist_id", "_title"])))
    return meta.select("track_id").join(groups, "track_id", "left").select(
        "track_id",
        F.coalesce("component_id", "track_id").alias("kept_track_id"),
        F.coalesce("component_size", F.lit(1).cast("bigint")).alias("copies"),
    )


def without_duplicates(meta: DataFrame, duplicates: DataFrame) -> DataFrame:
    """The metadata rows of the tracks that :func:`duplicate_tracks` keeps."""
    return meta.join(duplicates.where(F.col("track_id") == F.col("kept_track_id")), "track_id", "left_semi")


def song_metadata(details: DataFrame) -> DataFrame:
    return details.select(
        "track_id", "title", "song_id", "release", "artist_id", "artist_name",
        "duration", "artist_familiarity", "artist_hotttnesss", "year",
    )


def audio_attributes(details: DataFrame) -> DataFrame:
    return details.select("track_id", "song_id", *ATTRIBUTE_COLUMNS)


def new_releases(details: DataFrame, cutoff: int = NEW_RELEASE_YEAR) -> DataFrame:
    """Tracks from ``cutoff`` on (null year excluded) with their attributes."""
    return details.where(F.col("year") >= cutoff).select("track_id", *ATTRIBUTE_COLUMNS)


def back_catalog(df: DataFrame, cutoff: int = NEW_RELEASE_YEAR) -> DataFrame:
    """Rows before ``cutoff``; year 0 (unknown) counts as old, null is dropped."""
    return df.where(F.col("year") < cutoff)


def listening_history(clean: DataFrame, details: DataFrame, cutoff: int = NEW_RELEASE_YEAR) -> DataFrame:
    """Back-catalog tracks of each listener with the play count of its song;
    a song with two tracks gives two rows."""
    tracks = back_catalog(details, cutoff).select("song_id", "track_id", *DISPLAY_COLUMNS)
    return clean.join(tracks, "song_id")


def user_profile(clean: DataFrame, details: DataFrame) -> DataFrame:
    """Every play left-joined to its tracks, with no year filter; a song
    unknown to the catalog keeps one row with null track columns."""
    tracks = details.select("song_id", "track_id", "title", "artist_name", "year")
    return clean.join(tracks, "song_id", "left").select(
        "user_id", "song_id", "track_id", "play_count", "title", "artist_name", "year"
    )


def dataset_stats(details: DataFrame, plays: DataFrame) -> DataFrame:
    """Catalog tracks, distinct listeners and delivered play rows, one row.

    The two sides are single-row aggregates, combined through scalar
    subqueries rather than a join.
    """
    play_stats = plays.agg(
        F.count_distinct("user_id").alias("listeners"), F.count(F.lit(1)).alias("play_rows")
    )
    tracks = details.agg(F.count(F.lit(1))).scalar()
    return play_stats.select(
        tracks.cast("bigint").alias("catalog_tracks"),
        F.col("listeners").cast("bigint"),
        F.col("play_rows").cast("bigint"),
    )


def multi_track_songs(meta: DataFrame) -> DataFrame:
    """Songs with two or more catalog tracks, with their sorted track ids."""
    return (
        meta.groupBy("song_id")
        .agg(F.count(F.lit(1)).alias("tracks"), F.sort_array(F.collect_list("track_id")).alias("track_ids"))
        .where(F.col("tracks") >= 2)
    )


def attribute_completeness(attrs: DataFrame) -> DataFrame:
    """Missing values per audio attribute, plus the rows missing any of them."""
    counts = [F.count(F.lit(1)).alias("tracks")]
    counts += [F.count_if(F.col(c).isNull()).alias(c) for c in ATTRIBUTE_COLUMNS]
    any_null = F.lit(False)
    for c in ATTRIBUTE_COLUMNS:
        any_null = any_null | F.col(c).isNull()
    counts.append(F.count_if(any_null).alias("all"))
    wide = attrs.agg(*counts)
    names = ATTRIBUTE_COLUMNS + ["all"]
    stacked = ", ".join(f"'{n}', `{n}`" for n in names)
    return wide.selectExpr(
        "tracks", f"stack({len(names)}, {stacked}) AS (attribute, missing)"
    ).select("attribute", F.col("tracks").cast("bigint"), F.col("missing").cast("bigint"))


def unknown_songs(plays: DataFrame, meta: DataFrame) -> DataFrame:
    """Ids of the played songs that are absent from the metadata."""
    return plays.select("song_id").distinct().join(meta.select("song_id"), "song_id", "left_anti")


def unknown_song_plays(clean: DataFrame, meta: DataFrame) -> DataFrame:
    """Played songs absent from the metadata, with their listeners and plays."""
    totals = clean.groupBy("song_id").agg(
        F.count(F.lit(1)).alias("listeners"), F.sum("play_count").cast("bigint").alias("total_plays")
    )
    return totals.join(meta.select("song_id"), "song_id", "left_anti")


def song_popularity(clean: DataFrame, details: DataFrame) -> DataFrame:
    """Listeners and plays of every played song, whether the catalog knows it,
    and its global rank (listeners, then plays, descending; then song id)."""
    totals = clean.groupBy("song_id").agg(
        F.count(F.lit(1)).alias("listeners"), F.sum("play_count").cast("bigint").alias("total_plays")
    )
    known = details.select("song_id").distinct().withColumn("in_catalog", F.lit(True))
    scored = totals.join(known, "song_id", "left").withColumn(
        "in_catalog", F.coalesce("in_catalog", F.lit(False))
    )
    ranked = with_global_row_number(
        scored, [F.desc("listeners"), F.desc("total_plays"), F.asc("song_id")], "rank"
    )
    return ranked.select(
        "song_id", F.col("listeners").cast("bigint"), "total_plays", "in_catalog",
        F.col("rank").cast("bigint"),
    )


def artist_popularity(clean: DataFrame, meta: DataFrame) -> DataFrame:
    """Listeners and plays per artist, each play counted once per artist even
    when its song has several tracks by that artist."""
    song_artists = meta.select("song_id", "artist_id").distinct()
    names = meta.groupBy("artist_id").agg(F.min("artist_name").alias("artist_name"))
    per_artist = (
        clean.join(song_artists, "song_id")
        .groupBy("artist_id")
        .agg(
            F.count_distinct("user_id").alias("listeners"),
            F.sum("play_count").cast("bigint").alias("total_plays"),
        )
    )
    return per_artist.join(names, "artist_id").select(
        "artist_id", "artist_name", F.col("listeners").cast("bigint"), "total_plays"
    )


def plays_by_release_year(clean: DataFrame, meta: DataFrame) -> DataFrame:
    """Tracks, listeners and plays per release year; year 0 and null are
    groups of their own, and a song counts once per year."""
    tracks = meta.groupBy("year").agg(F.count(F.lit(1)).alias("tracks"))
    song_years = meta.select("song_id", "year").distinct()
    played = (
        clean.join(song_years, "song_id")
        .groupBy("year")
        .agg(
            F.count_distinct("user_id").alias("listeners"),
            F.sum("play_count").cast("bigint").alias("total_plays"),
        )
    )
    return tracks.join(played, tracks["year"].eqNullSafe(played["year"]), "left").select(
        tracks["year"],
        F.col("tracks").cast("bigint"),
        F.coalesce("listeners", F.lit(0)).cast("bigint").alias("listeners"),
        F.coalesce("total_plays", F.lit(0)).cast("bigint").alias("total_plays"),
    )


def top_songs_per_year(clean: DataFrame, meta: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most played songs of each known release year."""
    totals = clean.groupBy("song_id").agg(F.sum("play_count").cast("bigint").alias("total_plays"))
    song_years = meta.where(F.col("year") > 0).select("song_id", "year").distinct()
    w = Window.partitionBy("year").orderBy(F.desc("total_plays"), F.asc("song_id"))
    return (
        totals.join(song_years, "song_id")
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("year", F.col("rank").cast("int"), "song_id", "total_plays")
    )


def track_details(details: DataFrame, track_id: str) -> DataFrame:
    """Point lookup of one track's metadata (no rows for an unknown id)."""
    return song_metadata(details.where(F.col("track_id") == F.lit(track_id)))


def details_in_order(details: DataFrame, ids: DataFrame, columns: list[str]) -> DataFrame:
    """Catalog rows for a caller's ordered id list ``ids(pos, track_id)``.

    A repeated id keeps its first position; unknown ids drop out.
    """
    first = ids.groupBy("track_id").agg(F.min("pos").cast("int").alias("pos"))
    return first.join(details, "track_id").select("pos", "track_id", *[c for c in columns if c != "track_id"])
