"""Hard negatives: vectors of other labels that score nearly as high as an
anchor's positives.

An anchor's positives are its best partners of the same label. Its negatives
must score within a range below each positive. Both are searches for high
inner products and share one method. Rows and anchors meet on a grid of cells.
In a cell, rows lie in buckets of similar length, longest first, and every
bucket keeps each coordinate's values as a sorted list. A score in reach needs a least
cosine with the anchor, which bounds the values that a partner can have in the
anchor's largest coordinates, its focus. The lists give the rows within these
ranges; what all of them leave is verified with exact inner products. As
partners are found, the score in reach rises and later buckets yield less.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from sonora.session import materialize

POSITIVES = 5
NEGATIVES = 3
#: Bounds of a negative's score, in percent of the positive's.
LOW_PERCENT, HIGH_PERCENT = 50, 95
#: Components are multiplied by this and rounded down, so that scores are exact.
SCALE = 256

FOCUS = 3
BUCKET_ROWS = 2048
#: Rows, and anchors, of a cell at most.
CELL_ROWS = 65536
#: A cell is split for parallelism only while it keeps about this many rows.
_LEAST_ROWS = 4096
_BLOCK = 512  # anchors scored together
_LARGEST = float(1 << 28)  # of a scaled component; larger ones are cut to it
_NONE = np.iinfo(np.int64).min


class _Bucket:
    """Rows of similar length, by ascending id, with sorted coordinate lists."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, lengths: np.ndarray) -> None:
        order = np.argsort(ids)
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.longest = lengths.max()
        unit = self.vectors / np.maximum(lengths[order], 1e-300)[:, None]
        self.order = np.argsort(unit, axis=0)
        self.values = np.take_along_axis(unit, self.order, axis=0)

    def scores(self, anchors: np.ndarray, lengths: np.ndarray, least: np.ndarray) -> np.ndarray:
        """Inner products of anchors and rows; pairs that cannot reach the
        anchor's ``least`` score may be left out as ``_NONE``."""
        out = np.full((len(anchors), len(self.ids)), _NONE)
        reach = lengths * self.longest
        with np.errstate(divide="ignore", invalid="ignore"):
            cosine = np.where(least > 0, least / reach, -1.0) - 1e-9
        open_ = np.flatnonzero(~(cosine > 1))
        if not len(open_):
            return out
        # A partner lies within the angle acos(cosine) of the anchor, which bounds its coordinates.
        unit = anchors[open_] / np.maximum(lengths[open_], 1e-300)[:, None]
        focus = np.argsort(-np.abs(unit), axis=1)[:, :FOCUS]
        own = np.arccos(np.clip(np.take_along_axis(unit, focus, axis=1), -1, 1))
        angle = np.arccos(np.clip(cosine[open_], -1, 1))[:, None]
        low = np.cos(np.minimum(own + angle, np.pi)) - 1e-9
        high = np.cos(np.maximum(own - angle, 0)) + 1e-9
        first, last = np.zeros(focus.shape, np.int64), np.zeros(focus.shape, np.int64)
        for coordinate in np.unique(focus):
            at = focus == coordinate
            first[at] = np.searchsorted(self.values[:, coordinate], low[at], "left")
            last[at] = np.searchsorted(self.values[:, coordinate], high[at], "right")
        found = last - first
        # Where even the shortest list holds much of the bucket, all of it is verified at once.
        few = found.min(axis=1) < len(self.ids) / 8
        rest = open_[~few]
        out[rest] = _products(anchors[rest], self.vectors)
        for i in np.flatnonzero(few):
            rows = None
            for j in np.argsort(found[i]):
                listed = self.order[first[i, j] : last[i, j], focus[i, j]]
                rows = listed if rows is None else np.intersect1d(rows, listed, assume_unique=True)
            out[open_[i], rows] = _products(anchors[open_[i] : open_[i] + 1], self.vectors[rows])[0]
        return out


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of integers held as doubles."""
    largest = np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1]
    if largest < 2**53:
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


def _first(owner: np.ndarray, score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of each owner's first ``k`` by score descending, then id."""
    order = np.lexsort((ids, -score, owner))
    own = owner[order]
    heads = np.flatnonzero(np.append(True, own[1:] != own[:-1])) if len(own) else np.zeros(0, np.int64)
    place = np.arange(len(own)) - np.repeat(heads, np.diff(np.append(heads, len(own))))
    return order[place < k]


def _matrix(column: pa.ChunkedArray, rows: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def _search_cell(k: int, same_label: bool) -> Callable[[pa.Table, pa.Table], pa.Table]:
    names = ["anchor_id", "range", "id", "score"]

    def search(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = [np.zeros(0, np.int64)] * 4
        if len(anchors) and len(rows):
            ids, labels, vectors = rows["id"].to_numpy(), rows["label"].to_numpy(), _matrix(rows["vector"], len(rows))
            lengths = np.sqrt((vectors**2).sum(axis=1))
            order = np.argsort(-lengths, kind="stable")
            buckets = [_Bucket(ids[o], labels[o], vectors[o], lengths[o]) for o in np.split(order, range(BUCKET_ROWS, len(order), BUCKET_ROWS))]
            all_found = [_search_block(anchors.slice(i, _BLOCK), buckets, k, same_label) for i in range(0, len(anchors), _BLOCK)]
            found = [np.concatenate(c) for c in zip(*all_found)]
        found[1] = found[1].astype(np.int32)
        return pa.table(dict(zip(names, found)))

    return search


def _search_block(anchors: pa.Table, buckets: list[_Bucket], k: int, same_label: bool) -> list[np.ndarray]:
    n = len(anchors)
    ids, labels, vectors = anchors["id"].to_numpy(), anchors["label"].to_numpy(), _matrix(anchors["vector"], n)
    low, high = _matrix(anchors["low"], n), _matrix(anchors["high"], n)
    ranges = low.shape[1]
    lengths = np.sqrt((vectors**2).sum(axis=1))
    owner, score, partner = (np.zeros(0, np.int64) for _ in range(3))
    low = low.copy()  # rises to the k-th best score found
    for bucket in buckets:
        scores = bucket.scores(vectors, lengths, low.min(axis=1))
        fits = (labels[:, None] == bucket.labels) == same_label
        scores[~fits | (ids[:, None] == bucket.ids)] = _NONE
        for r in range(ranges):
            ranged = np.where((scores >= low[:, r, None]) & (scores <= high[:, r, None]), scores, _NONE)
            if ranged.shape[1] > k:
                least = np.partition(ranged, -k, axis=1)[:, -k, None]
                ranged[ranged < least] = _NONE
            a, b = np.nonzero(ranged != _NONE)
            owner, score, partner = np.append(owner, a * ranges + r), np.append(score, ranged[a, b]), np.append(partner, bucket.ids[b])
        best = _first(owner, score, partner, k)
        owner, score, partner = owner[best], score[best], partner[best]
        full = np.flatnonzero(np.bincount(owner, minlength=n * ranges) == k)
        last = np.searchsorted(owner, full, "right") - 1
        low.reshape(-1)[full] = score[last]
    return [ids[owner // ranges], owner % ranges, partner, score]


def _search(anchors: DataFrame, rows: DataFrame, k: int, same_label: bool) -> DataFrame:
    """``anchor_id, range, id, score, place``: for each anchor and each of its
    score ranges (arrays ``low`` and ``high``) the first ``k`` rows within."""
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_rows, n_anchors = rows.count(), anchors.count()
    slices = max(-(-n_rows // CELL_ROWS), min(tasks, -(-n_rows // _LEAST_ROWS)), 1)
    chunks = max(-(-n_anchors // CELL_ROWS), 1)

    def copies(n: int, name: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(name)

    def part(n: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")

    cell = ["slice", "chunk"]
    left = anchors.select("*", part(chunks).alias("chunk"), copies(slices, "slice")).repartition(slices * chunks, *cell)
    right = rows.select("*", part(slices).alias("slice"), copies(chunks, "chunk")).repartition(slices * chunks, *cell)
    found = left.groupBy(*cell).cogroup(right.groupBy(*cell)).applyInArrow(
        _search_cell(k, same_label), "anchor_id long, range int, id long, score long"
    )
    order = Window.partitionBy("anchor_id", "range").orderBy(F.desc("score"), "id")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)


def scaled_vectors(vectors: DataFrame, id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding") -> DataFrame:
    """``id, label, vector`` of the rows that take part, with whole numbers as
    components. Rows without id, label or vector, or with a component that is
    null or not finite, do not. Shorter vectors are filled up with zeros; of rows with the same id
    the one with the smallest label, then vector, counts."""
    x = F.col(vector_col)
    usable = F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & x.isNotNull() & F.forall(
        x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))
    )

    def whole(v: Column) -> Column:
        cut = F.greatest(F.least(v.cast("double") * SCALE, F.lit(_LARGEST)), F.lit(-_LARGEST))
        return F.floor(cut).cast("double")

    row = F.struct(F.col(label_col).cast("long").alias("label"), F.transform(x, whole).alias("vector"))
    rows = vectors.where(usable).select(F.col(id_col).cast("long").alias("id"), row.alias("row"))
    rows = materialize(rows.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*"), "vectors")
    longest = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    fill = F.array_repeat(F.lit(0.0), F.lit(max(longest, 1)) - F.size("vector"))
    return rows.withColumn("vector", F.concat("vector", fill))


def hard_negatives(
    rows: DataFrame, anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
    low_percent: int = LOW_PERCENT, high_percent: int = HIGH_PERCENT,
) -> DataFrame:
    """Hard negatives of each anchor and positive: ``anchor_id, positive_id,
    rank, negative_id, positive_score, negative_score``.

    ``rows`` come from :func:`scaled_vectors`; those where ``anchor`` holds
    are anchors. A score is the inner product; higher ones come first, ties by
    smaller id. An anchor's positives are its first partners of the same
    label; the negatives of a positive are the first rows of other labels that
    score ``low_percent`` to ``high_percent`` percent of it. An anchor without such rows gives none.
    """
    whole = [F.array(F.lit(v)).alias(name) for name, v in (("low", _NONE + 1), ("high", -_NONE - 1))]
    anchors = rows.where(anchor)
    best = materialize(_search(anchors.select("*", *whole), rows, positives, True), "positives").select(
        F.col("anchor_id").alias("id"), "place", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")
    )
    # Below a negative score, no score is this near: the range is empty.
    low = F.expr(f"({low_percent} * positive_score + 99) div 100").alias("low")
    high = F.expr(f"{high_percent} * positive_score div 100").alias("high")
    ranges = (
        best.where("positive_score >= 0").groupBy("id")
        .agg(F.sort_array(F.collect_list(F.struct("place", low, high))).alias("r"))
    )
    out_of_reach = F.struct(F.lit(0).alias("place"), F.lit(1 << 62).alias("low"), F.lit(0).cast("long").alias("high"))
    missing = F.array_repeat(out_of_reach, F.lit(positives) - F.size("r"))
    ranged = anchors.join(ranges.select("id", F.concat("r", missing).alias("r")), "id").select("id", "label", "vector", "r.low", "r.high")
    found = _search(materialize(ranged, "anchors"), rows, negatives, False).select(
        F.col("anchor_id").alias("anchor"), (F.col("range") + 1).alias("place"), F.col("place").alias("rank"), F.col("id").alias("negative_id"), "score"
    )
    return found.join(best.withColumnRenamed("id", "anchor"), ["anchor", "place"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", "negative_id", "positive_score", F.col("score").alias("negative_score")
    )
