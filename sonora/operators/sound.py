"""Tracks that sound alike: exact nearest neighbours over audio attributes.

Tracks with the same attributes are handled as one sound, so a value shared by
very many tracks costs no more than a rare one. Sounds are dealt to the leaves
of a median tree. Each sound first searches its own leaf, which bounds how far
its neighbours can be, and then visits only the leaves whose boxes lie within
that distance. No pair of far leaves ever meets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sonora.operators.ranking import top_k_per_group
from sonora.session import materialize

SOUND = ["danceability", "energy", "key", "loudness", "tempo"]
#: Tracks that a leaf of the tree holds on average.
LEAF_TRACKS = 2048
#: Sampled tracks per leaf from which the tree is made. They only decide how even the leaves are.
_SAMPLED = 20
#: Tracks compared with a whole leaf at a time.
_ROWS = 512
#: Distances are compared after rounding, so a box may lie this much farther out.
_ROUNDING = 2e-6


def all_finite(columns: list[str]) -> Column:
    """True where every column holds a number: not null, NaN or infinite."""
    finite = F.lit(True)
    for c in columns:
        finite = finite & F.coalesce(F.abs(F.col(c).cast("double")) < F.lit(float("inf")), F.lit(False))
    return finite


def median_tree(points: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Axis and cut of every inner node, in heap order: each node halves its
    points at the median of their widest axis."""
    axes, cuts = np.zeros(2**depth - 1, int), np.zeros(2**depth - 1)
    held = {0: points}
    for node in range(2**depth - 1):
        own = held.pop(node)
        if len(own):
            axes[node] = np.argmax(np.ptp(own, axis=0))
            cuts[node] = np.median(own[:, axes[node]])
        right = own[:, axes[node]] > cuts[node]
        held[2 * node + 1], held[2 * node + 2] = own[~right], own[right]
    return axes, cuts


def leaves_of(points: np.ndarray, axes: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """The leaf number of each point."""
    node = np.zeros(len(points), int)
    for _ in range(int(np.log2(len(axes) + 1))):
        node = 2 * node + 1 + (points[np.arange(len(points)), axes[node]] > cuts[node])
    return node - len(axes)


def nearest(seekers: np.ndarray, points: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``seeker, point, distance`` of each seeker's ``k`` nearest points by
    distance rounded to 6 decimals, then by place in ``points``."""
    found = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0))]
    for start in range(0, len(seekers), _ROWS):
        some = seekers[start : start + _ROWS]
        squares = np.zeros((len(some), len(points)))
        for axis in range(points.shape[1]):
            squares += np.subtract.outer(some[:, axis], points[:, axis]) ** 2
        distance = np.sqrt(squares).round(6)
        if len(points) > k:
            limit = np.partition(distance, k - 1, axis=1)[:, k - 1 : k]
        else:
            limit = np.inf
        seeker, point = np.nonzero(distance <= limit)
        order = np.lexsort((point, distance[seeker, point], seeker))
        seeker, point = seeker[order], point[order]
        kept = np.arange(len(seeker)) - np.searchsorted(seeker, seeker) < k
        seeker, point = seeker[kept], point[kept]
        found.append((seeker + start, point, distance[seeker, point]))
    return tuple(np.concatenate(part) for part in zip(*found))


def _deal(axes: np.ndarray, cuts: np.ndarray) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield pdf.assign(leaf=leaves_of(pdf[SOUND].to_numpy(float), axes, cuts))

    return deal


def _visits(leaves: np.ndarray, low: np.ndarray, high: np.ndarray, k: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """For the sounds of one leaf, the leaves where their neighbours can be."""

    def visits(pdf: pd.DataFrame) -> pd.DataFrame:
        seekers = pdf[pdf["wanted"] & (pdf["track_id"] == pdf["sound"])]
        at, points = seekers[SOUND].to_numpy(float), pdf[SOUND].to_numpy(float)
        reach = np.full(len(at), np.inf)
        if len(points) >= k and len(at):
            seeker, _, distance = nearest(at, points, k)
            reach = distance.reshape(len(at), k)[:, -1] + _ROUNDING
        rows, boxes = [np.zeros(0, int)], [np.zeros(0, int)]
        for start in range(0, len(at), _ROWS):
            some, far = at[start : start + _ROWS], reach[start : start + _ROWS]
            # Boxes near the block as a whole, then those near each sound of it.
            gap = np.maximum(np.maximum(low - some.max(axis=0), some.min(axis=0) - high), 0)
            near = np.flatnonzero(np.sqrt((gap**2).sum(axis=1)) <= far.max())
            for box in near:
                gap = np.maximum(np.maximum(low[box] - some, some - high[box]), 0)
                row = np.flatnonzero(np.sqrt((gap**2).sum(axis=1)) <= far)
                rows.append(row + start)
                boxes.append(np.full(len(row), box))
        out = seekers[["sound", *SOUND]].iloc[np.concatenate(rows)]
        return out.assign(leaf=leaves[np.concatenate(boxes)])

    return visits


def _search(k: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    def search(visitors: pd.DataFrame, tracks: pd.DataFrame) -> pd.DataFrame:
        tracks = tracks.sort_values("track_id")  # code points, the order of UTF-8 bytes
        seeker, point, distance = nearest(visitors[SOUND].to_numpy(float), tracks[SOUND].to_numpy(float), k)
        return pd.DataFrame({
            "sound": visitors["sound"].to_numpy()[seeker],
            "similar_track_id": tracks["track_id"].to_numpy()[point],
            "distance": distance,
        })

    return search


def sound_alikes(attributes: DataFrame, seekers: DataFrame, k: int = 10, leaf_tracks: int = LEAF_TRACKS) -> DataFrame:
    """``track_id, rank, similar_track_id, distance``: the ``k`` other tracks
    nearest to each track of ``seekers``, ties by track id.

    ``attributes`` has a row per track; tracks lacking one of the five
    attributes neither have nor are neighbours. Each attribute is divided by its
    population standard deviation, and left out where that is 0.
    """
    spark = attributes.sparkSession
    usable = attributes.where(all_finite(SOUND)).select("track_id", *[(F.col(c).cast("double") + 0.0).alias(c) for c in SOUND])
    seeking = seekers.select("track_id").distinct().withColumn("_seeks", F.lit(True))
    usable = materialize(
        usable.join(seeking, "track_id", "left").withColumn("_seeks", F.col("_seeks").isNotNull()), "sounds"
    )
    spread = usable.agg(F.count("*").alias("n"), *[F.stddev_pop(c).alias(c) for c in SOUND]).first()
    scaled = [(F.col(c) / spread[c] if spread[c] else F.lit(0.0)).alias(c) for c in SOUND]
    # One sound for all tracks with the same attributes, named by the first of them.
    # Of equally far tracks only the first k + 1 can be listed (one may be the seeker itself).
    sounds = materialize(
        usable.groupBy(*SOUND).agg(F.min("track_id").alias("sound"), F.max("_seeks").alias("wanted")), "distinct_sounds"
    )
    first = top_k_per_group(usable, SOUND, [F.asc("track_id")], k + 1)
    tracks = materialize(first.join(sounds, SOUND).select("track_id", "sound", "wanted", *scaled), "first_tracks")

    n = tracks.count()
    depth = max(0, int(np.ceil(np.log2(max(n, 1) / leaf_tracks))))
    share = min(1.0, _SAMPLED * 2**depth / max(n, 1))
    axes, cuts = median_tree(tracks.select(*SOUND).sample(share, seed=42).toPandas().to_numpy(float), depth)
    schema = "track_id string, sound string, wanted boolean, " + ", ".join(f"{c} double" for c in SOUND)
    dealt = materialize(tracks.mapInPandas(_deal(axes, cuts), schema + ", leaf long"), "leaves")
    boxes = dealt.groupBy("leaf").agg(*[F.min(c).alias(f"low_{c}") for c in SOUND], *[F.max(c).alias(f"high_{c}") for c in SOUND]).toPandas()
    low, high = (boxes[[f"{end}_{c}" for c in SOUND]].to_numpy(float) for end in ("low", "high"))

    visitors = dealt.groupBy("leaf").applyInPandas(
        _visits(boxes["leaf"].to_numpy(), low, high, k + 1),
        "sound string, " + ", ".join(f"{c} double" for c in SOUND) + ", leaf long",
    )
    found = visitors.groupBy("leaf").cogroup(dealt.groupBy("leaf")).applyInPandas(
        _search(k + 1), "sound string, similar_track_id string, distance double"
    )
    order = [F.asc("distance"), F.asc("similar_track_id")]
    near = materialize(top_k_per_group(found, "sound", order, k + 1).drop("rank"), "near_sounds")
    named = usable.where("_seeks").join(sounds, SOUND).select("track_id", "sound")
    others = named.join(near, "sound").where(F.col("track_id") != F.col("similar_track_id"))
    return top_k_per_group(others, "track_id", order, k).select("track_id", "rank", "similar_track_id", "distance")
