"""Packing documents into training sequences of several context sizes.

Documents are routed to tiers by their number of tokens. A document longer
than the window is cut into whole windows and a rest. Tiers are packed from
the longest down: a piece opens a window, and the gap behind it is filled with
the longest pieces of shorter tiers that fit; a piece is cut only where none
fits. Each task packs the documents that it reads, so no token is shuffled,
and at most one sequence a task is padded for want of documents. Sequences are
dealt to training steps so that steps cost about the same attention work.
"""

from __future__ import annotations

import os
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from sonora.llm.tokens import encoder

TIERS = (256, 512, 1024, 2048)
WINDOW = TIERS[-1]
END_ID = 1
#: A gap of up to this many tokens is padded rather than filled by cutting a document.
PADDED_GAP = 8
STEP_SEQUENCES = 8
#: Steps balanced against each other.
STEPS_TOGETHER = 16
#: Texts encoded together, in bytes.
_ENCODE_BYTES = 5_000_000


class _Piece:
    __slots__ = ("doc", "start", "total", "ids")

    def __init__(self, doc: int | None, start: int, total: int, ids: np.ndarray) -> None:
        self.doc, self.start, self.total, self.ids = doc, start, total, ids

    def cut(self, size: int) -> tuple[_Piece, _Piece]:
        rest = _Piece(self.doc, self.start + size, self.total, self.ids[size:])
        return _Piece(self.doc, self.start, self.total, self.ids[:size]), rest


class _Packer:
    """Pieces that wait, by length, and the sequences made of them."""

    def __init__(self) -> None:
        self.waiting: list[list[_Piece]] = [[] for _ in range(WINDOW + 1)]
        self.lengths = 0  # bit n is set while a piece of length n waits
        self.tokens = 0
        self.sequences: list[list[_Piece]] = []

    def add(self, piece: _Piece) -> None:
        while len(piece.ids) > WINDOW:
            whole, piece = piece.cut(WINDOW)
            self.sequences.append([whole])
        self.waiting[len(piece.ids)].append(piece)
        self.lengths |= 1 << len(piece.ids)
        self.tokens += len(piece.ids)

    def _take(self, most: int) -> _Piece | None:
        """The longest waiting piece of at most ``most`` tokens."""
        length = (self.lengths & ((2 << most) - 1)).bit_length() - 1
        if length < 0:
            return None
        piece = self.waiting[length].pop()
        if not self.waiting[length]:
            self.lengths &= ~(1 << length)
        self.tokens -= length
        return piece

    def _fill(self, window: int) -> None:
        opener = self._take(window)
        if opener is None:
            opener, rest = self._take(WINDOW).cut(window)
            self.add(rest)
        sequence, gap = [opener], window - len(opener.ids)
        tier = bisect_left(TIERS, len(opener.ids))
        while gap:
            # Pieces of the shorter tiers first, so that long documents open windows of their own.
            piece = self._take(min(gap, TIERS[tier - 1] if tier else gap)) or self._take(gap)
            if piece is None:
                if gap <= PADDED_GAP and window == WINDOW or not self.lengths:
                    break
                shortest = (self.lengths & -self.lengths).bit_length() - 1
                piece, rest = self._take(shortest).cut(gap)
                self.add(rest)
            sequence.append(piece)
            gap -= len(piece.ids)
        self.sequences.append(sequence)

    def pack(self, leave: int) -> None:
        """Fill windows until fewer than ``leave`` tokens wait."""
        while self.tokens >= max(leave, WINDOW):
            self._fill(WINDOW)

    def finish(self) -> None:
        """Pack the rest: full windows of ever shorter tiers, then a padded one."""
        self.pack(0)
        for window in reversed(TIERS[:-1]):
            while self.tokens >= window:
                self._fill(window)
        if self.tokens:
            self._fill(WINDOW)

    def steps(self, all_of_them: bool) -> Iterator[list[_Piece]]:
        """Finished sequences, so ordered that every run of STEP_SEQUENCES
        costs about the same attention work."""
        size = STEP_SEQUENCES * STEPS_TOGETHER
        while len(self.sequences) >= (1 if all_of_them else size):
            now, self.sequences = self.sequences[:size], self.sequences[size:]
            now.sort(key=lambda s: -sum(len(p.ids) ** 2 for p in s))
            steps = -(-len(now) // STEP_SEQUENCES)
            rows = [now[i : i + steps] for i in range(0, len(now), steps)]
            rows = [r[::-1] if i % 2 else r for i, r in enumerate(rows)]
            for step in range(steps):
                yield from (r[step] for r in rows if step < len(r))


_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def pack_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of a document in a training sequence.

    ``start`` and ``length`` give the range of the document's tokens, ``ids``
    the tokens (unsigned 32-bit, little endian), ``doc_tokens`` the document's
    number of tokens with the end token. ``sequence_id`` and ``offset`` say
    where the piece lies; sequences of one ``sequence_id div 8`` form a
    training step. A sequence holds at most 2048 tokens; those whose number is
    no power of two are padded to 2048 by the reader.

    ``tokenizer`` is the path of a ``tokenizers`` file on the driver. Null and
    empty texts give the end token alone. Ids may be null or repeated. Extra
    columns are not read.
    """
    with open(tokenizer, encoding="utf-8") as f:
        definition = f.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encode, packer = encoder(definition), _Packer()
        number = TaskContext.get().partitionId() << 33

        def written(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal number
            rows = []
            for sequence in packer.steps(last):
                offset = 0
                for p in sequence:
                    rows.append((p.doc, p.start, len(p.ids), p.total, number, offset, p.ids.tobytes()))
                    offset += len(p.ids)
                number += 1
            names = [x.split()[0] for x in _SCHEMA.split(", ")]
            types = [pa.int64()] * 6 + [pa.binary()]
            for i in range(0, len(rows), 5000):
                columns = zip(*rows[i : i + 5000])
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

        for batch in batches:
            share = np.cumsum(pc.binary_length(batch.column(1)).to_numpy()) // _ENCODE_BYTES
            cuts = np.flatnonzero(np.diff(share, prepend=-1)).tolist()
            for first, last in zip(cuts, [*cuts[1:], len(batch)]):
                part = batch.slice(first, last - first)
                ids, bounds = encode.texts(part.column(1))
                for doc, a, b in zip(part.column(0).to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist()):
                    packer.add(_Piece(doc, 0, b - a + 1, np.append(ids[a:b], np.uint32(END_ID))))
                packer.pack(64 * WINDOW)
                yield from written(False)
        packer.finish()
        yield from written(True)

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return texts.mapInArrow(run, _SCHEMA)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place, length and checksum of every piece of every document, with the
    tokenizer ``word_bpe_49k.json`` of the folder TOKENIZER_DIR."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(docs, tokenizer).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
