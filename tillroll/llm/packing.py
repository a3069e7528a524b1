"""Pack tokenised documents into as few fixed-length sequences as possible.

How pieces are combined depends only on how many there are of each length, a
table of at most one row per length.  Combinations are planned on it: for the
longest piece left, single lengths and sums of two and three lengths are looked
up that fill the gap exactly, and used as often as the counts allow; what finds
no exact partner takes the longest piece that fits.  Spark then gives every
piece its place by its position among all pieces ordered by length.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.textbytes import slices, utf8
from tillroll.llm.word_ids import encoder
from tillroll.operators.ranking import with_position

END_OF_TEXT = 0
_SLICE = 6 << 20
_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def cut_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 2048) -> DataFrame:
    """Documents as token pieces: doc_id, piece, start, length and CRC-32 of its ids.

    Each document's ids end with id 0; a null text is that id alone.  Only
    documents longer than ``capacity`` are cut.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(tokenizer_file)
        for batch in batches:
            _, ends = utf8(batch.column("text"))
            for first, last in slices(ends, _SLICE):
                part = batch.slice(first, last - first)
                rows = []
                encoded = words.encode(part.column("text"))
                for doc_id, found in zip(part.column("doc_id").to_pylist(), encoded, strict=True):
                    ids = found.tobytes() + END_OF_TEXT.to_bytes(4, "little")
                    for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                        own = ids[at:at + 4 * capacity]
                        rows.append((doc_id, k, at // 4, len(own) // 4, zlib.crc32(own)))
                columns = zip(*rows, strict=True)
                types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
                names = ("doc_id", "piece", "start", "length", "ids_crc32")
                yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    return docs.select("doc_id", "text").mapInArrow(run, _PIECES)


class _Stock:
    """Counts of pieces by length, and which lengths fill a gap exactly."""

    def __init__(self, counts: np.ndarray) -> None:
        self.left, self._pairs = counts.astype(np.int64), None

    def take(self, length: int, n: int = 1) -> None:
        self.left[length] -= n
        if not self.left[length]:
            self._pairs = None

    def _pair(self, gap: int) -> list[int] | None:
        low = np.arange(1, gap // 2 + 1)
        fits = (self.left[low] > 0) & (self.left[gap - low] > (low == gap - low))
        return [gap - int(low[fits][0]), int(low[fits][0])] if fits.any() else None

    def exact(self, gap: int) -> list[int] | None:
        """One, two or three available lengths that sum to ``gap``."""
        if self.left[gap] > 0:
            return [gap]
        if pair := self._pair(gap):
            return pair
        if self._pairs is None:
            there = (self.left > 0).astype(np.float64)
            wide = 2 * len(there)
            self._pairs = np.fft.irfft(np.fft.rfft(there, wide) ** 2, wide) > 0.5
        third = np.arange(gap - 2, 0, -1)
        for c in third[(self.left[third] > 0) & self._pairs[gap - third]].tolist():
            self.left[c] -= 1
            pair = self._pair(gap - c)
            self.left[c] += 1
            if pair:
                return [c, *pair]
        return None

    def longest(self, gap: int) -> int:
        fits = np.flatnonzero(self.left[1:gap + 1])
        return int(fits[-1]) + 1 if len(fits) else 0


def plan_sequences(counts: np.ndarray) -> list[tuple[list[int], int]]:
    """Combinations of lengths and how often each is used, for counts by length.

    ``counts[n]`` is the number of pieces of length n; the last index is the
    capacity of a sequence.
    """
    stock, capacity, plan = _Stock(counts), len(counts) - 1, []
    for top in range(capacity, 0, -1):
        while stock.left[top] > 0:
            chosen, gap = [top], capacity - top
            stock.take(top)
            while gap:
                more = stock.exact(gap) or [n for n in [stock.longest(gap)] if n]
                if not more:
                    break
                for n in more:
                    stock.take(n)
                    gap -= n
                chosen += more
            need = Counter(chosen)
            again = min(int(stock.left[n]) // k for n, k in need.items())
            for n, k in need.items():
                stock.take(n, k * again)
            plan.append((chosen, again + 1))
    return plan


def place_slots(counts: np.ndarray, plan: list[tuple[list[int], int]]) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring positions that share a place: first position, sequence, offset.

    Positions number all pieces ordered by length.
    """
    cursor = np.concatenate([[0], np.cumsum(counts)[:-1]])
    slots, sequence = [], 0
    for lengths, times in plan:
        offset = 0
        for n in lengths:
            slots.append((int(cursor[n]), sequence, offset))
            cursor[n] += times
            offset += n
        sequence += times
    table = np.array(sorted(slots), np.int64).reshape(-1, 3)
    return table[:, 0], table[:, 1], table[:, 2]


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 2048) -> DataFrame:
    """One row per piece with its ``sequence_id`` and gapless ``offset`` there.

    Every row of ``docs`` is packed, repeated ones too; an empty table gives
    no rows.
    """
    pieces = cut_pieces(docs, tokenizer_file, capacity).checkpoint()
    counts = np.zeros(capacity + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():  # at most one row per length
        counts[row["length"]] = row["count"]
    first, sequence, offset = place_slots(counts, plan_sequences(counts))
    ordered = with_position(pieces, [F.col("length"), F.col("doc_id"), F.col("piece")], "_pos")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column("_pos").to_numpy()
            slot = np.searchsorted(first, at, "right") - 1
            kept = [batch.column(i) for i in range(batch.num_columns - 1)]
            yield pa.record_batch([*kept, pa.array(sequence[slot] + at - first[slot]), pa.array(offset[slot])],
                                  [*batch.schema.names[:-1], "sequence_id", "offset"])

    return ordered.select(*pieces.columns, "_pos").mapInArrow(place, f"{_PIECES}, sequence_id long, offset long")
