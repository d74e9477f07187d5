"""Listener segments: k-means over the average sound of what each listener plays."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sonora.operators.sound import all_finite
from sonora.session import materialize

PROFILE = ["danceability", "energy", "loudness", "tempo"]
#: Spread below this share of an attribute's size comes from rounding, not from listeners.
_ROUNDING = 1e-12


def listener_profiles(clean: DataFrame, details: DataFrame) -> DataFrame:
    """``user_id`` and the mean of each attribute over the tracks of their
    songs, weighted by play count. Tracks lacking an attribute are left out,
    and so are listeners without any usable track.

    Tracks are summed by song and written first, so plays are never multiplied
    by the tracks of a song and the join can split a song that everyone plays.
    """
    songs = details.where(all_finite(PROFILE)).groupBy("song_id").agg(
        F.count("*").alias("_tracks"), *[F.sum(F.col(c).cast("double")).alias(c) for c in PROFILE]
    )
    plays = clean.select("user_id", "song_id", F.col("play_count").cast("double").alias("_plays"))
    joined = plays.join(materialize(songs, "song_sounds"), "song_id")
    weight = F.sum(F.col("_plays") * F.col("_tracks"))
    return joined.groupBy("user_id").agg(*[(F.sum(F.col("_plays") * F.col(c)) / weight).alias(c) for c in PROFILE])


def _standardised(means: list[float], deviations: list[float]) -> list[Column]:
    """The profile in standard deviations from the mean; 0 where all are equal."""
    return [(F.col(c) - m) / d if d else F.lit(0.0) for c, m, d in zip(PROFILE, means, deviations)]


def _distance(point: Column, centre: Column) -> Column:
    return F.sqrt(sum(F.pow(point[i] - centre[i], F.lit(2.0)) for i in range(len(PROFILE))))


def fit_segments(profiles: DataFrame, segments: int = 8, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """Divide listeners into segments that sound alike.

    Returns ``user_id, segment, distance`` (from the listener's standardised
    profile to the segment's centre) and the segments themselves: ``segment,
    listeners, centre`` and the ``means`` and ``deviations`` that profiles are
    standardised by. A centre is the mean of exactly its own listeners. Fewer
    different profiles than segments give fewer segments; none give none.
    """
    profiles = materialize(profiles, "profiles")
    stats = profiles.agg(
        F.count("*").alias("n"), *[F.avg(c).alias(f"mean_{c}") for c in PROFILE], *[F.stddev_pop(c).alias(f"dev_{c}") for c in PROFILE]
    ).first()
    means = [stats[f"mean_{c}"] or 0.0 for c in PROFILE]
    deviations = [stats[f"dev_{c}"] or 0.0 for c in PROFILE]
    deviations = [d if d > _ROUNDING * abs(m) else 0.0 for m, d in zip(means, deviations)]
    points = profiles.select("user_id", F.array(*_standardised(means, deviations)).alias("point"))
    if stats["n"]:
        # The tight tolerance leaves hardly any listener nearer to another centre.
        features = points.withColumn("features", array_to_vector("point"))
        model = KMeans(k=segments, seed=seed, maxIter=300, tol=1e-5).fit(features)
        points = model.transform(features).select("user_id", "point", (F.col("prediction") + 1).alias("segment"))
    else:
        points = points.withColumn("segment", F.lit(1))
    points = materialize(points, "segmented")
    centres = materialize(
        points.groupBy("segment").agg(
            F.count("*").alias("listeners"), F.array(*[F.avg(F.col("point")[i]) for i in range(len(PROFILE))]).alias("centre")
        ).withColumns({"means": F.array(*map(F.lit, means)), "deviations": F.array(*map(F.lit, deviations))}),
        "segment_centres",
    )
    # At most one row per segment, so the broadcast is small for any number of listeners.
    placed = points.join(F.broadcast(centres.select("segment", "centre")), "segment")
    return placed.select("user_id", "segment", _distance(F.col("point"), F.col("centre")).alias("distance")), centres


def place_listeners(profiles: DataFrame, centres: DataFrame) -> DataFrame:
    """``user_id, segment, distance`` of listeners in segments fitted earlier:
    the nearest centre, of equally near ones the lowest number."""
    rows = centres.collect()  # one row per segment
    point = F.array(*_standardised(rows[0]["means"], rows[0]["deviations"]))
    choices = [
        F.struct(_distance(F.col("point"), F.array(*map(F.lit, r["centre"]))).alias("distance"), F.lit(r["segment"]).alias("segment"))
        for r in rows
    ]
    best = F.least(*choices) if len(choices) > 1 else choices[0]
    return profiles.select("user_id", point.alias("point")).select("user_id", best.alias("best")).select(
        "user_id", "best.segment", "best.distance"
    )
