"""Scaling, merging and ranking of recommendation candidates.

Candidates from the three sources share one shape,
``(user_id, track_id, confidence int, source)``. Per-listener top-k uses
``row_number`` filtered at k, which Spark turns into a partial
``WindowGroupLimit`` before the shuffle, so at most k rows per listener and
partition cross the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sonora.functions.expressions import scaled_confidence

SOURCE_SIMILAR = "similar"
SOURCE_COLLABORATIVE = "collaborative"
SOURCE_CONTENT = "content"


def scores_frame(spark, scores, key: str = "track_id", value: str = "score") -> DataFrame:
    """Caller-supplied ``(id, score)`` pairs (a mapping or a list of pairs) as
    a table ready to join."""
    pairs = list(scores.items()) if hasattr(scores, "items") else list(scores)
    return spark.createDataFrame([(str(k), int(v)) for k, v in pairs], f"{key} string, {value} int")


def top_k_per_group(df: DataFrame, group: str, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """Keep ranks 1..k of each group under a total order."""
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= k)


def scale_top_ratings(ratings: DataFrame, k: int = 10) -> DataFrame:
    """Each listener's ``k`` highest song ratings scaled to integer scores.

    ``ratings(user_id, song_id, rating)``; ties by song id. With ``top`` the
    listener's best kept rating, ``score = floor(rating / (top / 10) + 0.5)``
    when ``top > 0``, else 0; negatives are not clamped.
    """
    kept = top_k_per_group(ratings, "user_id", [F.desc("rating"), F.asc("song_id")], k)
    return kept.withColumn(
        "score", scaled_confidence("rating", F.max("rating").over(Window.partitionBy("user_id")))
    ).select("user_id", F.col("rank").cast("int"), "song_id", F.col("rating").cast("double"), "score")


def collaborative_candidates(scaled: DataFrame, details: DataFrame) -> DataFrame:
    """Positively scored songs expanded to all their catalog tracks (no year
    filter); songs absent from the catalog drop out."""
    tracks = details.select("song_id", "track_id")
    return (
        scaled.where(F.col("score") > 0)
        .join(tracks, "song_id")
        .select("user_id", "track_id", "song_id", F.col("score").cast("int").alias("confidence"))
    )


def as_candidates(df: DataFrame, confidence: str, source: str) -> DataFrame:
    return df.select("user_id", "track_id", F.col(confidence).cast("int").alias("confidence"), F.lit(source).alias("source"))


def merge_candidates(similar: DataFrame, collaborative: DataFrame, content: DataFrame, content_once: bool = False) -> DataFrame:
    """Union of the three sources, distinct over (user, track, confidence,
    source), so a track may appear once per source.

    Sources never share a row. ``content_once`` says that ``content`` holds no
    row twice, as the product of listeners and releases does; this largest
    source is then not shuffled to look for repeats.
    """
    others = as_candidates(similar, "score", SOURCE_SIMILAR).unionByName(
        as_candidates(collaborative, "confidence", SOURCE_COLLABORATIVE)
    )
    contents = as_candidates(content, "confidence", SOURCE_CONTENT)
    return others.distinct().unionByName(contents if content_once else contents.distinct())


def top_recommendations(merged: DataFrame, details: DataFrame, k: int = 100) -> DataFrame:
    """Each listener's ``k`` best candidates among tracks of the catalog, with
    display details; ranked by confidence, then track id, then source.

    Each source is first cut to its own top ``k`` per listener. Within one
    source a listener's tracks are distinct, so the final order restricted to
    a source is (confidence, track id); a row outside its source's top ``k``
    has ``k`` rows ahead of it and cannot reach the final list. The cut is a
    ranking filter, which Spark applies partially before the shuffle.
    """
    display = details.select("track_id", "title", "artist_name", "release", "duration", "year")
    described = merged.join(display, "track_id")
    per_source = Window.partitionBy("user_id", "source").orderBy(F.desc("confidence"), F.asc("track_id"))
    cut = described.withColumn("_source_rank", F.row_number().over(per_source)).where(F.col("_source_rank") <= k)
    ranked = top_k_per_group(cut, "user_id", [F.desc("confidence"), F.asc("track_id"), F.asc("source")], k)
    return ranked.select(
        "user_id", "rank", "track_id", "title", "artist_name", "release", "duration", "year",
        "confidence", "source",
    )


def recommend_from_sources(
    similar: DataFrame, collaborative: DataFrame, content: DataFrame, details: DataFrame, k: int = 100
) -> DataFrame:
    """The same list as ``top_recommendations(merge_candidates(...))``,
    without merging whole sources.

    Each source is restricted to catalog tracks and cut to its own top ``k``
    per listener first. Within a source a listener's tracks are distinct, so
    this cut is exact, and the partial ranking filter runs before any
    shuffle; only the cut rows are merged, made distinct and ranked.
    """
    catalog_tracks = details.select("track_id")
    order = [F.desc("confidence"), F.asc("track_id")]
    cut = [
        top_k_per_group(as_candidates(df, conf, source).join(catalog_tracks, "track_id", "left_semi"), "user_id", order, k)
        .drop("rank")
        for df, conf, source in (
            (similar, "score", SOURCE_SIMILAR),
            (collaborative, "confidence", SOURCE_COLLABORATIVE),
            (content, "confidence", SOURCE_CONTENT),
        )
    ]
    merged = cut[0].unionByName(cut[1]).unionByName(cut[2]).distinct()
    return top_recommendations(merged, details, k)


def scores_with_details(scores: DataFrame, details: DataFrame) -> DataFrame:
    """Similarity scores left-joined to display details; the score's own
    track id is kept, so unknown tracks keep their score with null details."""
    display = details.select("track_id", "title", "artist_name", "release", "duration", "year")
    return scores.join(display, "track_id", "left").select(
        "user_id", "track_id", F.col("score").cast("int").alias("reco_conf"), "rank",
        "title", "artist_name", "release", "duration", "year",
    )
