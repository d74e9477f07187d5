"""Track-similarity graph: unpacking, scoring and graph statistics.

The packed lists are unpacked once into an edge table
``(track_id, pos, similar_track_id, similarity)``. Scoring joins a listener's
seed tracks to their edges and aggregates straight away, so the one-hop
fan-out is never carried further than the aggregation that consumes it. A hub
track that appears in many lists is a skewed join key; adaptive execution
splits skewed join partitions, and every aggregation has a partial,
map-side phase.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sonora.functions.expressions import decimal_or_null, scaled_confidence
from sonora.operators.indexing import rank_within_groups, with_global_row_number
from sonora.operators.ranking import top_k_per_group
from sonora.session import materialize


def unpack_similar(similar: DataFrame) -> DataFrame:
    """Split packed ``id,score,id,score,...`` lists into one edge per position.

    Token 2j is the neighbour id and token 2j+1 its score; an odd trailing id
    gives no edge, an empty or null list gives none, and a score that is not a
    decimal number gives a null similarity. Tokens are used as stored.
    """
    tokens = F.split(F.col("target"), ",", -1)
    pairs = F.floor(F.size(tokens) / 2).cast("int")
    positions = F.when(pairs > 0, F.sequence(F.lit(0), pairs - 1)).otherwise(F.array().cast("array<int>"))
    exploded = (
        similar.where(F.col("target").isNotNull() & (F.col("target") != ""))
        .select(F.col("tid").alias("track_id"), tokens.alias("_tokens"), F.explode(positions).alias("pos"))
    )
    return exploded.select(
        "track_id",
        F.col("pos").cast("int").alias("pos"),
        F.get(F.col("_tokens"), F.col("pos") * 2).alias("similar_track_id"),
        decimal_or_null(F.get(F.col("_tokens"), F.col("pos") * 2 + 1)).alias("similarity"),
    )


def weighted_neighbours(seeds: DataFrame, edges: DataFrame, truncate: bool = False) -> DataFrame:
    """One row per (listener, seed, position): the neighbour reached and its
    weight, the seed's play count times the edge similarity. A column ``top``
    of the seeds is kept.

    With ``truncate`` the similarity is first cut toward zero to an integer,
    the legacy scoring rule, which weighs any similarity below 1 as 0.
    """
    similarity = F.col("similarity")
    if truncate:
        similarity = F.when(similarity >= 0, F.floor(similarity)).otherwise(F.ceil(similarity)).cast("double")
    e = edges.where(F.col("similarity").isNotNull()).select(
        F.col("track_id").alias("seed_track_id"), "pos", "similar_track_id", similarity.alias("_sim")
    )
    carried = [c for c in ("top",) if c in seeds.columns]
    s = seeds.select("user_id", F.col("track_id").alias("seed_track_id"), "play_count", *carried)
    return s.join(e, "seed_track_id").select(
        "user_id",
        "seed_track_id",
        "pos",
        F.col("similar_track_id").alias("track_id"),
        (F.col("play_count").cast("double") * F.col("_sim")).alias("weight"),
        *carried,
    )


def collapse_neighbours(weighted: DataFrame, combine: str = "max") -> DataFrame:
    """One weight per (listener, neighbour).

    ``max`` keeps the largest weight and is independent of order. ``last``
    keeps the weight of the last (seed track id, position) reaching the
    neighbour, the overwrite order of the legacy scoring.
    """
    if combine == "max":
        agg = F.max("weight")
    elif combine == "last":
        agg = F.max_by("weight", F.struct("seed_track_id", "pos"))
    else:
        raise ValueError(f"unknown combine rule: {combine}")
    carried = [F.max(c).alias(c) for c in ("top",) if c in weighted.columns]
    return weighted.groupBy("user_id", "track_id").agg(agg.alias("weight"), *carried)


def scale_and_rank(weights: DataFrame) -> DataFrame:
    """Scale each listener's weights to 0-10 (``top``, their best weight, is
    10) and rank them by score descending, then track id.

    The rank comes from :func:`rank_within_groups`, which splits a listener
    with a very large neighbourhood over many tasks.
    """
    scored = weights.select("user_id", "track_id", "weight", scaled_confidence("weight", "top").alias("score"))
    ranked = rank_within_groups(scored, "user_id", [F.desc("score"), F.asc("track_id")])
    return ranked.select("user_id", "track_id", "weight", "score", "rank")


def similar_track_scores(
    seeds: DataFrame, edges: DataFrame, truncate: bool = False, combine: str = "max"
) -> DataFrame:
    """Score the neighbours of each listener's seed tracks on a 0-10 scale.

    ``seeds`` has ``user_id, track_id, play_count`` (back-catalog history).
    Neighbours are kept even when unknown to the catalog or already played.

    With ``max`` a listener's best weight is known before the neighbours are
    collapsed. It then travels with the seeds, which are far fewer, instead of
    being joined to every neighbour.
    """
    if combine == "max":
        seeds = materialize(seeds.select("user_id", "track_id", "play_count"), "seeds")
        top = weighted_neighbours(seeds, edges, truncate=truncate).groupBy("user_id").agg(F.max("weight").alias("top"))
        # Written first, so that adaptive execution can split a listener with very many seeds.
        seeds = seeds.join(materialize(top, "best_weights"), "user_id")
        weights = collapse_neighbours(weighted_neighbours(seeds, edges, truncate=truncate), combine)
    else:
        weights = materialize(collapse_neighbours(weighted_neighbours(seeds, edges, truncate=truncate), combine), "weights")
        top = materialize(weights.groupBy("user_id").agg(F.max("weight").alias("top")), "best_weights")
        weights = weights.join(top, "user_id")
    return scale_and_rank(weights)


def seed_contributions(seeds: DataFrame, edges: DataFrame) -> DataFrame:
    """How many of each listener's scored neighbours each seed wins.

    A seed wins a neighbour when its weight equals the neighbour's final
    (largest) weight; among tied seeds the smallest seed id wins.
    """
    weighted = weighted_neighbours(seeds, edges)
    winners = weighted.groupBy("user_id", "track_id").agg(
        F.min_by("seed_track_id", F.struct(-F.col("weight"), F.col("seed_track_id"))).alias("seed_track_id")
    )
    per_seed = winners.groupBy("user_id", "seed_track_id").agg(F.count(F.lit(1)).alias("neighbours"))
    per_user = winners.groupBy("user_id").agg(F.count(F.lit(1)).alias("_scored"))
    return per_seed.join(per_user, "user_id").select(
        "user_id", "seed_track_id", F.col("neighbours").cast("bigint"),
        (F.col("neighbours") / F.col("_scored")).cast("double").alias("share"),
    )


#: Songs of one listener paired in one task; a longer list is cut into parts.
LISTED_TOGETHER = 1000


def songs_by_shared_listeners(clean: DataFrame, k: int = 100, listed_together: int = LISTED_TOGETHER) -> DataFrame:
    """For each song the ``k`` songs that share most of its audience:
    ``song_id, rank, similar_song_id, common_listeners, similarity``.

    Similarity is the number of listeners of both songs divided by that of
    either; ties by song id. Songs travel as integers together with their
    number of listeners. Each listener's list gives the pairs of its songs,
    which are counted within the task before anything is shuffled, so a song
    that everyone plays costs one count per pair and task, not one row per
    listener. The list of a very active listener is cut into parts by a hash
    of the song, and each pair of parts is a join key of its own: all pairs
    count, and no task meets the whole list.
    """
    listeners = clean.groupBy("song_id").agg(F.count(F.lit(1)).cast("int").alias("n"))
    numbered = with_global_row_number(listeners, ["song_id"], "song")
    songs = materialize(numbered.select("song_id", F.struct(F.col("song").cast("int").alias("song"), "n").alias("song")), "songs")
    active = clean.groupBy("user_id").agg(F.count(F.lit(1)).alias("_songs")).where(F.col("_songs") > listed_together)
    active = materialize(active.select("user_id", F.ceil(F.col("_songs") / listed_together).alias("_parts")), "active_listeners")
    part = F.pmod(F.xxhash64("song_id"), F.coalesce("_parts", F.lit(1))).cast("int")
    lists = materialize(
        clean.join(songs, "song_id").join(active, "user_id", "left")
        .groupBy("user_id", part.alias("part")).agg(F.collect_list("song").alias("songs")),
        "song_lists",
    )
    within = (
        lists.select("songs", F.explode("songs").alias("a")).select("a", F.explode("songs").alias("b"))
        .where(F.col("a.song") < F.col("b.song"))
    )
    # Parts of one listener's list meet in pairs, the lower part on the left.
    parts = lists.join(active, "user_id")
    other = F.explode(F.sequence(F.lit(0), F.col("_parts").cast("int") - 1))
    lower = parts.select("user_id", F.col("part").alias("low"), other.alias("high"), F.col("songs").alias("low_songs"))
    upper = parts.select("user_id", other.alias("low"), F.col("part").alias("high"), F.col("songs").alias("high_songs"))
    across = (
        lower.where("low < high").join(upper.where("low < high"), ["user_id", "low", "high"])
        .select("high_songs", F.explode("low_songs").alias("a")).select("a", F.explode("high_songs").alias("b"))
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    )
    counted = within.union(across).groupBy("a", "b").agg(F.count(F.lit(1)).alias("common_listeners"))
    both_ways = counted.select(
        "common_listeners", F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
    )
    either = F.col("a.n") + F.col("b.n") - F.col("common_listeners")
    scored = both_ways.select(
        F.col("a.song").alias("song"), F.col("b.song").alias("similar"), "common_listeners",
        (F.col("common_listeners") / either).alias("similarity"),
    )
    # Numbers of songs follow their ids, so they break ties alike.
    top = top_k_per_group(scored, "song", [F.desc("similarity"), F.asc("similar")], k)
    names = songs.select("song_id", F.col("song.song").alias("song"))
    similar_names = names.select(F.col("song_id").alias("similar_song_id"), F.col("song").alias("similar"))
    return top.join(names, "song").join(similar_names, "similar").select(
        "song_id", "rank", "similar_song_id", "common_listeners", "similarity"
    )


def strongest_edges(edges: DataFrame) -> DataFrame:
    """``s(x, y)``: the largest non-null similarity of x's edges to y."""
    return (
        edges.where(F.col("similarity").isNotNull())
        .groupBy("track_id", "similar_track_id")
        .agg(F.max("similarity").alias("similarity"))
    )


def similarity_degrees(edges: DataFrame) -> DataFrame:
    """Distinct out- and in-neighbours of every track in the graph."""
    out_deg = edges.groupBy("track_id").agg(F.count_distinct("similar_track_id").alias("out_degree"))
    in_deg = (
        edges.groupBy(F.col("similar_track_id").alias("track_id"))
        .agg(F.count_distinct(F.col("track_id")).alias("in_degree"))
    )
    return out_deg.join(in_deg, "track_id", "full").select(
        "track_id",
        F.coalesce("out_degree", F.lit(0)).cast("bigint").alias("out_degree"),
        F.coalesce("in_degree", F.lit(0)).cast("bigint").alias("in_degree"),
    )


def mutual_pairs(edges: DataFrame) -> DataFrame:
    """Unordered pairs a < b where each lists the other, with both scores."""
    s = strongest_edges(edges)
    ab = s.where(F.col("track_id") < F.col("similar_track_id")).select(
        F.col("track_id").alias("track_a"), F.col("similar_track_id").alias("track_b"),
        F.col("similarity").alias("similarity_ab"),
    )
    ba = s.where(F.col("track_id") > F.col("similar_track_id")).select(
        F.col("similar_track_id").alias("track_a"), F.col("track_id").alias("track_b"),
        F.col("similarity").alias("similarity_ba"),
    )
    return ab.join(ba, ["track_a", "track_b"])


def two_hop(edges: DataFrame) -> DataFrame:
    """Tracks reached through one intermediate track, with the best path
    strength ``max over b of s(a, b) * s(b, c)``.

    The join is bounded by in-degree times out-degree of each intermediate
    track, and out-degree is bounded by the list length.
    """
    s = strongest_edges(edges)
    first = s.select(F.col("track_id").alias("a"), F.col("similar_track_id").alias("b"), F.col("similarity").alias("s_ab"))
    second = s.select(F.col("track_id").alias("b"), F.col("similar_track_id").alias("c"), F.col("similarity").alias("s_bc"))
    return (
        first.where(F.col("a") != F.col("b"))
        .join(second.where(F.col("b") != F.col("c")), "b")
        .where(F.col("a") != F.col("c"))
        .groupBy(F.col("a").alias("track_id"), F.col("c").alias("similar_track_id"))
        .agg(F.max(F.col("s_ab") * F.col("s_bc")).alias("strength"))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node with the smallest track id of its undirected component.

    Min-label propagation with pointer jumping: each round a node takes the
    smallest label among itself and its neighbours, then the label of its
    label. Rounds grow with the logarithm of the component diameter in
    practice. Each round's labels are checkpointed, so lineage stays short and
    a lost executor recomputes one round only. Rounds continue until no label
    changes; every earlier round lowers at least one label, so this ends.
    """
    pairs = edges.where(F.col("similar_track_id").isNotNull()).select(
        F.col("track_id").alias("src"), F.col("similar_track_id").alias("dst")
    )
    links = pairs.union(pairs.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    links = materialize(links.where(F.col("src") != F.col("dst")).distinct())
    nodes = pairs.select(F.col("src").alias("node")).union(pairs.select(F.col("dst").alias("node"))).distinct()
    labels = materialize(nodes.select("node", F.col("node").alias("label")))
    while True:
        from_neighbours = (
            links.join(labels.withColumnRenamed("node", "src"), "src")
            .groupBy(F.col("dst").alias("node"))
            .agg(F.min("label").alias("_nlabel"))
        )
        # Written first, so that both sides of the next join come straight from
        # a shuffle and adaptive execution can split a label of very many nodes.
        stepped = materialize(labels.join(from_neighbours, "node", "left").select(
            "node", F.least("label", F.coalesce("_nlabel", "label")).alias("label")
        ))
        jumped = stepped.alias("n").join(
            stepped.select(F.col("node").alias("_l"), F.col("label").alias("_ll")),
            F.col("n.label") == F.col("_l"),
            "left",
        ).select("node", F.least("label", F.coalesce("_ll", "label")).alias("label"))
        jumped = materialize(jumped)
        changed = jumped.join(labels.withColumnRenamed("label", "_old"), "node").where(
            F.col("label") != F.col("_old")
        ).limit(1).count()
        labels = jumped
        if changed == 0:
            break
    sizes = materialize(labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size")))
    return labels.join(sizes, "label").select(
        F.col("node").alias("track_id"),
        F.col("label").alias("component_id"),
        F.col("component_size").cast("bigint"),
    )
