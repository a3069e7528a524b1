"""How often hashed tokens occur, as a table of fixed size.

All tokens are counted exactly, but what is kept is one byte for each of 2**25
groups of tokens, at every size of the corpus.  That is small enough to send to
all tasks.  It may rate a token higher than its own count, never lower, so it
can say which tokens need no partner search.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_CLASS_BITS = 25


def _pack(tokens: np.ndarray) -> bytes:
    """Sorted 32-bit numbers as differences, stored byte plane by byte plane."""
    gaps = np.diff(tokens, prepend=np.uint32(0)).astype("<u4")
    return gaps.view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(4, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view("<u4").ravel(), dtype=np.uint32)


def class_of(tokens: np.ndarray, table: np.ndarray) -> np.ndarray:
    """The size classes of 64-bit tokens."""
    return table[tokens >> np.uint64(64 - _CLASS_BITS)]


def count_classes(rows: DataFrame, tokens_of: Callable[[pa.RecordBatch], Iterable[np.ndarray]]) -> np.ndarray:
    """Per group of tokens, how often its most frequent one occurs, as a power of two.

    ``tokens_of`` gives a batch's 64-bit tokens.  0 stands for tokens that
    occur once.
    """
    parts = max(1, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    width = -(-(1 << 32) // parts)

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0

        def blocks() -> pa.RecordBatch:
            every = np.sort(np.concatenate(held))
            cuts = np.searchsorted(every, np.arange(1, parts, dtype=np.uint64) * np.uint64(width))
            own = [_pack(x) for x in np.split(every, cuts)]
            return pa.record_batch({"part": pa.array(range(parts), pa.int32()), "tokens": pa.array(own, pa.binary())})

        for batch in batches:
            for own in tokens_of(batch):
                held.append((own >> np.uint64(32)).astype(np.uint32))
                count += len(own)
                if count > 1 << 23:
                    yield blocks()
                    held, count = [], 0
        if held:
            yield blocks()

    def classes(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        every = np.concatenate([_unpack(t) for b in batches for t in b.column("tokens").to_pylist()])
        found, counts = np.unique(every, return_counts=True)
        found, counts = found[counts > 1], counts[counts > 1]
        groups = found >> np.uint32(32 - _CLASS_BITS)
        first = np.flatnonzero(np.append(True, np.diff(groups) != 0)[:len(groups)])
        top = np.maximum.reduceat(np.log2(counts).astype(np.uint8), first) if len(first) else counts[:0]
        out = np.zeros((width >> (32 - _CLASS_BITS)) + 2, np.uint8)
        start = key[0].as_py() * width >> (32 - _CLASS_BITS)
        out[groups[first] - start] = top
        yield pa.record_batch({"start": pa.array([start], pa.int64()),
                               "classes": pa.array([zlib.compress(out.tobytes(), 1)], pa.binary())})

    found = (rows.mapInArrow(tokens, "part int, tokens binary")
             .groupBy("part").applyInArrow(classes, "start long, classes binary"))
    table = np.zeros((1 << _CLASS_BITS) + (1 << _CLASS_BITS) // parts + 4, np.uint8)
    for row in found.collect():  # 2**25 bytes in all, before compression
        own = np.frombuffer(zlib.decompress(row.classes), np.uint8)
        at = table[row.start:row.start + len(own)]
        np.maximum(at, own, out=at)
    return table
