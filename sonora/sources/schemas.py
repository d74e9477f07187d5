"""Declared schemas of the listening tables.

Every reader applies one of these, so column types are fixed at the scan and
no job relies on inference.
"""

from pyspark.sql import types as T

PLAYS = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("song_id", T.StringType()),
    T.StructField("play_count", T.IntegerType()),
])

TRACK_METADATA = T.StructType([
    T.StructField("track_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("song_id", T.StringType()),
    T.StructField("release", T.StringType()),
    T.StructField("artist_id", T.StringType()),
    T.StructField("artist_mbid", T.StringType()),
    T.StructField("artist_name", T.StringType()),
    T.StructField("duration", T.DoubleType()),
    T.StructField("artist_familiarity", T.DoubleType()),
    T.StructField("artist_hotttnesss", T.DoubleType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("track_7digitalid", T.LongType()),
    T.StructField("shs_perf", T.LongType()),
    T.StructField("shs_work", T.LongType()),
])

SONG_ATTRIBUTES = T.StructType([
    T.StructField("track_id", T.StringType()),
    T.StructField("danceability", T.DoubleType()),
    T.StructField("energy", T.DoubleType()),
    T.StructField("key", T.IntegerType()),
    T.StructField("loudness", T.DoubleType()),
    T.StructField("tempo", T.DoubleType()),
    T.StructField("time_signature", T.IntegerType()),
])

SIMILAR_LISTS = T.StructType([
    T.StructField("tid", T.StringType()),
    T.StructField("target", T.StringType()),
])

TRACK_TAGS = T.StructType([
    T.StructField("track_id", T.StringType()),
    T.StructField("tag", T.StringType()),
])

GENRE_LINES = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

RECO_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
])

TABLES = {
    "plays": PLAYS,
    "track_metadata": TRACK_METADATA,
    "song_attributes": SONG_ATTRIBUTES,
    "similar_lists": SIMILAR_LISTS,
    "track_tags": TRACK_TAGS,
    "genre_lines": GENRE_LINES,
    "reco_requests": RECO_REQUESTS,
}

METADATA_COLUMNS = [f.name for f in TRACK_METADATA.fields]
ATTRIBUTE_COLUMNS = [f.name for f in SONG_ATTRIBUTES.fields if f.name != "track_id"]
SONG_DETAILS_COLUMNS = METADATA_COLUMNS + ATTRIBUTE_COLUMNS

# Fields of one line of the raw genre file, by position.
GENRE_AUDIO_FIELDS = (
    ["loudness", "tempo", "time_signature", "key", "mode", "duration"]
    + [f"avg_timbre{i}" for i in range(1, 13)]
    + [f"var_timbre{i}" for i in range(1, 13)]
)
GENRE_FIELDS = ["track_id", "genre", "artist_name", "title"] + GENRE_AUDIO_FIELDS
