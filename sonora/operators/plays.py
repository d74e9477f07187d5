"""Play-count feed: validation, requested listeners and listening statistics.

``plays`` is the largest table and one song can hold a large share of its
rows. Every aggregation here is keyed so that Spark's partial (map-side)
aggregation collapses the hot song before the shuffle, and no operator
collects a group into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sonora.operators.indexing import rank_within_groups
from sonora.session import materialize


def usable():
    """A play row is usable when its count is present and at least 1."""
    return F.col("play_count").isNotNull() & (F.col("play_count") >= 1)


def clean_plays(plays: DataFrame) -> DataFrame:
    """One trusted play count per (user_id, song_id).

    Rows with a null, zero or negative count are unusable. Among usable rows
    the largest count wins, so exact repeats and redelivered rows collapse.
    Ids are compared exactly as stored.
    """
    return (
        plays.where(usable() & F.col("user_id").isNotNull() & F.col("song_id").isNotNull())
        .groupBy("user_id", "song_id")
        .agg(F.max("play_count").cast("int").alias("play_count"))
    )


def quarantine_plays(plays: DataFrame) -> DataFrame:
    """Rows that cannot be used, each with the reason it was set aside."""
    reason = (
        F.when(F.col("user_id").isNull(), "missing user_id")
        .when(F.col("song_id").isNull(), "missing song_id")
        .when(F.col("play_count").isNull(), "missing play_count")
        .when(F.col("play_count") == 0, "zero play_count")
        .when(F.col("play_count") < 0, "negative play_count")
    )
    return plays.withColumn("reason", reason).where(F.col("reason").isNotNull())


def requested_listeners(requests: DataFrame, clean: DataFrame) -> DataFrame:
    """Distinct requested user ids that match a listener of the clean plays
    exactly. Upper-cased or padded ids match nothing."""
    listeners = clean.select("user_id").distinct()
    return requests.select("user_id").distinct().join(listeners, "user_id", "left_semi")


def plays_of(clean: DataFrame, users: DataFrame) -> DataFrame:
    """Clean plays of the given users (semi-join; the users side is small and
    is broadcast by adaptive execution when its measured size allows)."""
    return clean.join(users.select("user_id").distinct(), "user_id", "left_semi")


def user_play_list(clean: DataFrame, users: DataFrame) -> DataFrame:
    """Every clean play of the users, ranked most played first (ties by song).

    Ranks come from :func:`rank_within_groups`, so a listener with a very
    long history is spread over many tasks."""
    ranked = rank_within_groups(plays_of(clean, users), "user_id", [F.desc("play_count"), F.asc("song_id")])
    return ranked.select("user_id", "song_id", "play_count", "rank")


def song_totals(clean: DataFrame) -> DataFrame:
    """Listeners (one clean play each) and summed plays per song."""
    return clean.groupBy("song_id").agg(
        F.count(F.lit(1)).alias("listeners"),
        F.sum("play_count").cast("bigint").alias("total_plays"),
    )


def listener_summary(clean: DataFrame, details: DataFrame) -> DataFrame:
    """Breadth and depth of each listener's history, and catalog coverage.

    The known songs are written first: both sides of the join then come
    straight from a shuffle, and adaptive execution can split a hot song."""
    known = materialize(details.select("song_id").distinct().withColumn("_known", F.lit(1)), "known_songs")
    return (
        clean.join(known, "song_id", "left")
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("songs"),
            F.sum("play_count").cast("bigint").alias("total_plays"),
            F.max("play_count").cast("int").alias("max_play_count"),
            F.count("_known").alias("known_songs"),
        )
    )


ACTIVITY_BUCKETS = [("1", 1, 1), ("2-4", 2, 4), ("5-9", 5, 9), ("10-49", 10, 49), ("50-99", 50, 99), ("100+", 100, None)]


def activity_histogram(clean: DataFrame) -> DataFrame:
    """Listeners and their plays by number of distinct songs played.

    All six buckets are present, empty ones with zeros.
    """
    per_user = clean.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("play_count").alias("plays")
    )
    bucket = None
    for label, lo, hi in ACTIVITY_BUCKETS:
        cond = F.col("n") >= lo if hi is None else F.col("n").between(lo, hi)
        bucket = F.when(cond, label) if bucket is None else bucket.when(cond, label)
    counted = per_user.groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("listeners"), F.sum("plays").alias("total_plays")
    )
    spark = clean.sparkSession
    labels = spark.createDataFrame([(b[0], i) for i, b in enumerate(ACTIVITY_BUCKETS)], "bucket string, _order int")
    return (
        labels.join(counted, "bucket", "left")
        .select(
            "bucket",
            F.coalesce("listeners", F.lit(0)).cast("bigint").alias("listeners"),
            F.coalesce("total_plays", F.lit(0)).cast("bigint").alias("total_plays"),
        )
    )


def listener_sketches(plays: DataFrame, lg_config_k: int = 14, salts: int = 16) -> DataFrame:
    """A mergeable sketch of each song's distinct listeners over usable rows.

    Uses DataSketches HLL sketches: small songs stay in the sketch's exact
    coupon-list mode, large ones use 2^lg_config_k registers (relative
    standard error about 1.04 / 2^(lg_config_k / 2), 0.8% at 14). Rows are
    first sketched per (song, hash of listener mod ``salts``), which splits
    a hot song over several groups before the shuffle, and the partial
    sketches are then unioned per song. No exact distinct is shuffled.
    """
    salt = (F.abs(F.xxhash64("user_id")) % F.lit(salts)).cast("int")
    partial = (
        plays.where(usable() & F.col("user_id").isNotNull())
        .groupBy("song_id", salt.alias("_salt"))
        .agg(F.hll_sketch_agg("user_id", lg_config_k).alias("sketch"))
    )
    return merge_sketches(partial)


def merge_sketches(sketches: DataFrame) -> DataFrame:
    """One sketch per song from any number of them."""
    return sketches.groupBy("song_id").agg(F.hll_union_agg("sketch").alias("sketch"))


def sketched_listeners(sketch: str = "sketch"):
    """The number of distinct listeners that a sketch stands for.

    The estimate is read from the union of the sketch with itself, which makes
    it depend on the register values alone rather than on the insertion
    history: not on row order, partitioning or repeated rows.
    """
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch)).cast("bigint")


def approx_listeners(plays: DataFrame, lg_config_k: int = 14, salts: int = 16) -> DataFrame:
    """Estimated distinct listeners per song over usable rows."""
    sketches = listener_sketches(plays, lg_config_k, salts)
    return sketches.select("song_id", sketched_listeners().alias("approx_listeners"))


def approx_top_songs(plays: DataFrame, k: int = 100, lg_config_k: int = 14) -> DataFrame:
    """The ``k`` songs with the most listeners by sketch estimate.

    The final ordering touches one row per song (already aggregated), and the
    top-k is a bounded-size ``TakeOrderedAndProject``.
    """
    return (
        approx_listeners(plays, lg_config_k)
        .orderBy(F.desc("approx_listeners"), F.asc("song_id"))
        .limit(k)
    )


def approx_play_count_quantiles(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of each song's clean play counts.

    ``percentile_approx`` keeps a bounded Greenwald-Khanna summary per song
    (relative rank error 1 / accuracy) that merges across partitions, so the
    hot song never gathers its rows in one task.
    """
    q = F.percentile_approx("play_count", [0.5, 0.9], accuracy)
    return (
        clean.groupBy("song_id")
        .agg(q.alias("_q"))
        .select(
            "song_id",
            F.col("_q")[0].cast("int").alias("median"),
            F.col("_q")[1].cast("int").alias("p90"),
        )
    )
