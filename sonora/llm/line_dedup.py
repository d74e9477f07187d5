"""Lines repeated across documents, found in one sorted pass over line hashes.

Each line is reduced to a 128-bit hash of its key. The hashes are range
partitioned and sorted by document and position, so a line that a third of all
documents share is spread over many tasks, and each task streams through its
runs of equal hashes while it holds no more than the few documents that decide
a run. Runs that continue in the next partition are settled by one or two
marker rows for each partition. What comes back for a document is no text but
a compressed bitmap of the lines to keep.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from sonora.session import materialize

MIN_DOCUMENTS = 10
MIN_CHARS = 1

_LINES = "row_id long, row_key long, place int, high long, low long"
_RUNS = f"{_LINES}, part int, docs int, first boolean"
_BATCH_ROWS = 100_000


def _row_key(id_col: str, text_col: str) -> Column:
    return F.xxhash64(id_col, text_col)


def _hash_lines(min_chars: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owner, place, hashes = [], [], []

            def rows() -> pa.RecordBatch:
                halves = np.frombuffer(b"".join(hashes), "<i8").reshape(-1, 2)
                own = pa.array(owner, pa.int64())
                columns = [batch.column(0).take(own), batch.column(1).take(own), pa.array(place, pa.int32()),
                           pa.array(halves[:, 0]), pa.array(halves[:, 1])]
                return pa.RecordBatch.from_arrays(columns, _names(_LINES))

            for i, text in enumerate(batch.column(2)):
                for at, line in enumerate(text.as_py().split(b"\n")):
                    key = line.strip().lower()  # of bytes: the six ASCII white-space characters, A-Z
                    if key and (min_chars <= 1 or len(key.decode("utf-8", "replace")) >= min_chars):
                        owner.append(i)
                        place.append(at)
                        hashes.append(xxhash.xxh3_128_digest(key))
                if len(hashes) >= _BATCH_ROWS:
                    yield rows()
                    owner, place, hashes = [], [], []
            if hashes:
                yield rows()

    return run


class _Run:
    """Lines of one partition with equal hashes. They are held back only until
    ``enough`` documents are known to share them."""

    def __init__(self, enough: int, is_first: bool) -> None:
        self.enough, self.is_first = enough, is_first
        self.docs, self.last_doc, self.held, self.passed = 0, None, [], False

    def add(self, rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        doc = rows.column("row_key").to_numpy()
        self.docs += int((doc[1:] != doc[:-1]).sum()) + (self.last_doc is None or self.last_doc != doc[0])
        self.last_doc, self.key = doc[-1], (rows.column("high")[0].as_py(), rows.column("low")[0].as_py())
        self.held.append(rows)
        if self.docs >= self.enough:
            yield from self.release()

    def release(self) -> Iterator[pa.RecordBatch]:
        for rows in self.held:
            first = np.zeros(len(rows), bool)
            first[0] = not self.passed
            self.passed = True
            yield _found(rows, min(self.docs, self.enough), first)
        self.held = []

    def close(self, at_edge: bool) -> Iterator[pa.RecordBatch]:
        """End the run. At a partition's edge it may go on beside it, so its
        lines are passed on in any case, with a marker row (no place)."""
        if at_edge:
            yield from self.release()
            none = pa.nulls(1, pa.int64())
            marker = [none, none, pa.nulls(1, pa.int32()), *(pa.array([k], pa.int64()) for k in self.key)]
            yield _found(pa.RecordBatch.from_arrays(marker, _names(_LINES)), self.docs, np.zeros(1, bool))


def _names(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(", ")]


def _found(rows: pa.RecordBatch, docs: int, first: np.ndarray) -> pa.RecordBatch:
    part = np.full(len(rows), TaskContext.get().partitionId(), np.int32)
    more = [pa.array(part), pa.array(np.full(len(rows), docs, np.int32)), pa.array(first)]
    return pa.RecordBatch.from_arrays([*rows.select(_names(_LINES)).columns, *more], _names(_RUNS))


def _find_runs(min_documents: int):
    """Stream through a sorted partition; pass on the lines that
    ``min_documents`` documents share, and its first and last run."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            if not len(batch):
                continue
            high, low, doc = (batch.column(n).to_numpy() for n in ("high", "low", "row_key"))
            new = np.append(True, (high[1:] != high[:-1]) | (low[1:] != low[:-1]))
            heads = np.flatnonzero(new)
            ends = np.append(heads[1:], len(batch))
            if last is None or last.key != (high[0], low[0]):
                if last is not None:
                    yield from last.close(last.is_first)
                last = _Run(min_documents, last is None)
            yield from last.add(batch.slice(0, ends[0]))
            if len(heads) == 1:
                continue
            yield from last.close(last.is_first)
            # Runs that begin and end within this batch.
            docs = np.add.reduceat(new | np.append(True, doc[1:] != doc[:-1]), heads, dtype=np.int64)
            shared = np.repeat(docs >= min_documents, ends - heads)
            shared[: ends[0]] = shared[heads[-1] :] = False
            if shared.any():
                yield _found(batch.filter(pa.array(shared)), min_documents, new[shared])
            last = _Run(min_documents, False)
            yield from last.add(batch.slice(heads[-1]))
        if last is not None:
            yield from last.close(True)

    return run


def _pack_bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        maps = []
        for places in batch.column(2):
            dropped = np.asarray(places.as_py())
            keep = np.ones(dropped.max() // 8 * 8 + 8, bool)  # whole bytes; lines past the end stay
            keep[dropped] = False
            maps.append(zlib.compress(np.packbits(keep).tobytes()))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(maps, pa.binary())], ["row_id", "row_key", "keep"])


def keep_bitmaps(
    docs: DataFrame, min_documents: int = MIN_DOCUMENTS, min_chars: int = MIN_CHARS, keep_first: bool = False,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """``row_id, row_key, keep`` for every document that loses a line.

    A line's key is the line without ASCII white space at both ends, A-Z
    lower-cased. Lines whose key has ``min_chars`` characters and stands in
    ``min_documents`` documents go; with ``keep_first`` the first such line,
    by document id (null first) and position, stays. ``keep`` is a zlib-compressed bitmap with
    one bit a line, highest bit first, 1 to keep; lines after its end are
    kept. ``row_key`` hashes id and text: rows equal in both are one document.
    """
    rows = docs.select(
        F.col(id_col).cast("long").alias("row_id"), _row_key(id_col, text_col).alias("row_key"),
        F.coalesce(F.col(text_col).cast("binary"), F.lit(b"")).alias("text"),
    )
    lines = materialize(rows.mapInArrow(_hash_lines(min_chars), _LINES), "lines")
    # A document's repeats of a line stay together, so that partitions count different documents.
    order = ["high", "low", "row_id", "row_key"]
    runs = materialize(
        lines.repartitionByRange(*order).sortWithinPartitions(*order, "place").mapInArrow(_find_runs(min_documents), _RUNS),
        "line-runs",
    )
    # At most two runs a partition, whatever the number of lines.
    across = (
        runs.where("place is null").groupBy("high", "low", "part").agg(F.max("docs").alias("docs"))
        .groupBy("high", "low").agg(F.sum("docs").alias("all_docs"), F.min("part").alias("first_part"))
    )
    goes = F.greatest(F.coalesce("all_docs", "docs"), "docs") >= min_documents
    if keep_first:
        goes = goes & ~(F.col("first") & (F.col("part") == F.coalesce("first_part", "part")))
    return (
        runs.where("place is not null").join(F.broadcast(across), ["high", "low"], "left").where(goes)
        .groupBy("row_id", "row_key").agg(F.collect_set("place").alias("places"))
        .mapInArrow(_pack_bitmaps, "row_id long, row_key long, keep binary")
    )


def _apply_bitmaps(names: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, lines, dropped = [], [], []
            for text, keep in zip(batch.column(1), batch.column(2)):
                text = text.as_py()
                count = text.count(b"\n") + 1
                gone = 0
                if keep.is_valid:
                    bits = np.unpackbits(np.frombuffer(zlib.decompress(keep.as_py()), np.uint8))[:count]
                    gone = int(len(bits) - bits.sum())
                    parts = text.split(b"\n")
                    text = b"\n".join([p for p, bit in zip(parts, bits) if bit] + parts[len(bits) :])
                texts.append(text)
                lines.append(count)
                dropped.append(gone)
            columns = [batch.column(0), pa.array(texts, pa.binary()), pa.array(lines, pa.int64()), pa.array(dropped, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names)

    return run


def drop_repeated_lines(
    docs: DataFrame, min_documents: int = MIN_DOCUMENTS, min_chars: int = MIN_CHARS, keep_first: bool = False,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Every row of ``docs`` as the struct ``row``, with ``kept`` (its text
    without the lines that :func:`keep_bitmaps` drops), ``n_lines`` and
    ``n_dropped``.

    Texts are split at line feeds; a null or empty text is one empty line,
    and empty lines always stay. A table without rows gives none.
    """
    bitmaps = keep_bitmaps(docs, min_documents, min_chars, keep_first, id_col, text_col)
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
        F.coalesce(F.col(text_col).cast("binary"), F.lit(b"")).alias("text"),
        F.col(id_col).cast("long").alias("_id"), _row_key(id_col, text_col).alias("_key"),
    )
    same = (F.col("_key") == F.col("row_key")) & F.col("_id").eqNullSafe(F.col("row_id"))
    joined = rows.join(bitmaps, same, "left").select("row", "text", "keep")
    names = ["row", "kept", "n_lines", "n_dropped"]
    schema = f"row {joined.schema['row'].dataType.simpleString()}, kept binary, n_lines long, n_dropped long"
    return joined.mapInArrow(_apply_bitmaps(names), schema).withColumn("kept", F.col("kept").cast("string"))


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document keeps when lines of ten or more documents go."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return drop_repeated_lines(docs).select(
        "row.doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256")
    )
