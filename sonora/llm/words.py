"""Words of many texts at once, as byte ranges of one NumPy buffer.

Words are maximal runs of characters other than the six ASCII white-space
characters. Texts are handled as UTF-8 bytes, so no text is decoded, and a
batch costs a few array operations instead of one Python step per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import StringType, StructField, StructType

#: Texts handed to one NumPy step together; a longer text is a step of its own.
STEP_BYTES = 2_000_000

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True

_P1, _P2, _P3, _P4, _P5 = (
    np.uint64(p)
    for p in (
        11400714785074694791,
        14029467366897019727,
        1609587929392839161,
        9650029242287828579,
        2870177450012600261,
    )
)


class Words(NamedTuple):
    """``data``: the texts' bytes, each text followed by a space; word ``i``
    is ``data[start[i]:end[i]]`` and belongs to text ``text[i]``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    offsets: np.ndarray  # where each text starts, and the end of the last


def split_words(texts: Sequence[bytes]) -> Words:
    data = np.frombuffer(b" ".join(texts) + b" " * 9, np.uint8)
    offsets = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(t) + 1 for t in texts], out=offsets[1:])
    space = _SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    if not space[0]:
        edges = np.concatenate([[0], edges])
    start, end = edges[0::2], edges[1::2]
    per_text = np.diff(np.searchsorted(start, offsets))
    return Words(data, start, end, np.repeat(np.arange(len(texts)), per_text), offsets)


def _rotate(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))


def hash_ranges(data: np.ndarray, start: np.ndarray, end: np.ndarray, seed: int = 42) -> np.ndarray:
    """XXH64 of ``data[start[i]:end[i]]`` for every i, as uint64.

    Ranges of less than 32 bytes, nearly all words and short shingles, are
    hashed together, eight bytes of each range in a step. Longer ranges go
    through the xxhash library. ``data`` needs 8 bytes after the last range.
    """
    length = end - start
    out = np.empty(len(start), np.uint64)
    far = length >= 32
    if far.any():
        view = memoryview(data)
        where = np.flatnonzero(far)
        out[where] = [
            xxhash.xxh64_intdigest(view[a:b], seed) for a, b in zip(start[where].tolist(), end[where].tolist())
        ]
        near = np.flatnonzero(~far)
        at, left = start[near], length[near]
    else:
        near, at, left = slice(None), start.copy(), length.copy()
    eight = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    four = np.ndarray((len(data) - 3,), "<u4", data, strides=(1,))
    h = np.uint64(seed) + _P5 + left.astype(np.uint64)
    for _ in range(3):
        i = np.flatnonzero(left >= 8)
        if not len(i):
            break
        lane = _rotate(eight[at[i]] * _P2, 31) * _P1
        h[i] = _rotate(h[i] ^ lane, 27) * _P1 + _P4
        at[i] += 8
        left[i] -= 8
    i = np.flatnonzero(left >= 4)
    h[i] = _rotate(h[i] ^ (four[at[i]].astype(np.uint64) * _P1), 23) * _P2 + _P3
    at[i] += 4
    left[i] -= 4
    for _ in range(3):
        i = np.flatnonzero(left > 0)
        if not len(i):
            break
        h[i] = _rotate(h[i] ^ (data[at[i]].astype(np.uint64) * _P5), 11) * _P1
        at[i] += 1
        left[i] -= 1
    h = (h ^ (h >> np.uint64(33))) * _P2
    h = (h ^ (h >> np.uint64(29))) * _P3
    out[near] = h ^ (h >> np.uint64(32))
    return out


def steps(texts: Sequence[bytes], size: int = STEP_BYTES) -> Iterator[slice]:
    """Ranges of consecutive texts of about ``size`` bytes together."""
    first = total = 0
    for i, text in enumerate(texts):
        if total and total + len(text) > size:
            yield slice(first, i)
            first, total = i, 0
        total += len(text)
    if len(texts) > first:
        yield slice(first, len(texts))


def text_steps(texts: pa.Array, size: int = STEP_BYTES) -> Iterator[tuple[slice, list[bytes]]]:
    """Each range of rows that :func:`steps` would give, with its texts (null:
    no bytes). Only the texts of one step are copied out of Arrow at a time."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    first = 0
    while first < len(texts):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + size, side="right")))
        part = texts.slice(first, last - first).cast(pa.binary())
        yield slice(first, last), [t or b"" for t in part.to_pylist()]
        first = last


def map_texts(
    df: DataFrame,
    compute: Callable[[list[bytes]], dict[str, np.ndarray | list | pa.Array]],
    fields: list[StructField],
    text_col: str = "text",
    keep: list[str] | None = None,
) -> DataFrame:
    """One row per row of ``df``: its columns as the struct ``row`` and the
    ``fields`` that ``compute`` returns for its text (null text: no bytes).

    The struct keeps input columns apart from results of the same name.
    ``keep`` names the columns to carry; others are not read.
    """
    keep = df.columns if keep is None else keep
    row = F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row")
    # A text that is carried along anyway is read from there and sent only once.
    carries = text_col in keep and df.schema[text_col].dataType == StringType()
    rows = df.select(row) if carries else df.select(row, F.col(text_col).cast("binary").alias("text"))
    place = keep.index(text_col) if carries else None
    names = [f.name for f in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_steps(batch.column(1) if place is None else batch.column(0).field(place)):
                found = compute(texts)
                columns = [c if isinstance(c := found[n], (pa.Array, pa.ChunkedArray)) else pa.array(c) for n in names]
                carried = batch.column(0).slice(part.start, part.stop - part.start)
                yield pa.RecordBatch.from_arrays([carried, *columns], ["row", *names])

    return rows.mapInArrow(run, StructType([rows.schema["row"], *fields]))
