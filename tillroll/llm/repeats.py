"""Which hashed tokens occur more than once, as one bit for each group of tokens.

The table has more groups the more text there is, so that its bits stay mostly
unset and a token that occurs once is seldom taken for a repeated one.  It may
rate a token as repeated that isn't, never the other way round, so it can say
which tokens need no partner search.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_BITS, MOST_BITS = 22, 31  # the largest table has 256 MB
_BYTES_PER_GROUP = 16
_HELD = 1 << 22  # tokens that a task sorts at a time


def group_bits(rows: DataFrame, column: str = "text") -> int:
    """How many leading bits of a token name its group, from the size of the text."""
    size = rows.agg(F.sum(F.octet_length(column).cast("long"))).first()[0] or 0
    return min(MOST_BITS, max(LEAST_BITS, (size // _BYTES_PER_GROUP).bit_length()))


def are_repeated(tokens: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Whether the groups of 64-bit tokens hold any token that occurs more than once."""
    group = tokens >> np.uint64(64 - (len(table) * 8).bit_length() + 1)
    return (table[group >> np.uint64(3)] >> (group & np.uint64(7)).astype(np.uint8)) & 1 > 0


def _pack(tokens: np.ndarray) -> bytes:
    """Sorted 32-bit numbers as differences, stored byte plane by byte plane."""
    return np.diff(tokens, prepend=np.uint32(0)).view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(4, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.uint32).ravel(), dtype=np.uint32)


def find_repeated(rows: DataFrame, tokens_of: Callable[[pa.RecordBatch], Iterable[np.ndarray]], bits: int) -> np.ndarray:
    """A table of ``2**bits`` groups for ``are_repeated``; ``tokens_of`` gives a batch's 64-bit tokens.

    Tokens are dealt out by their leading bits, and the next 32 tell them apart.
    """
    split = max(5, bits - 20, (int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) - 1).bit_length())
    starts = np.arange(1, 1 << split, dtype=np.uint64) << np.uint64(32)

    def deal(held: list[np.ndarray]) -> pa.RecordBatch:
        every = np.sort(np.concatenate(held) >> np.uint64(32 - split))
        third = np.zeros(len(every), bool)
        third[2:] = every[2:] == every[:-2]  # two of a kind say that it is repeated
        every = every[~third]
        own = [_pack(x.astype(np.uint32)) for x in np.split(every, np.searchsorted(every, starts))]
        return pa.record_batch({"part": pa.array(range(1 << split), pa.int32()), "tokens": pa.array(own, pa.binary())})

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for batch in batches:
            for own in tokens_of(batch):
                held.append(own)
                count += len(own)
                if count > _HELD:
                    yield deal(held)
                    held, count = [], 0
        if count:
            yield deal(held)

    def groups(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        every = np.sort(np.concatenate([_unpack(t) for b in batches for t in b.column("tokens").to_pylist()]))
        found = every[1:][every[1:] == every[:-1]] >> np.uint32(32 + split - bits)
        own = np.zeros(1 << (bits - split), bool)
        own[found] = True
        yield pa.record_batch({"part": pa.array([key[0].as_py()], pa.int32()), "groups": pa.array(
            [zlib.compress(np.packbits(own, bitorder="little").tobytes(), 1)], pa.binary())})

    found = (rows.mapInArrow(tokens, "part int, tokens binary")
             .groupBy("part").applyInArrow(groups, "part int, groups binary"))
    table, width = np.zeros(1 << (bits - 3), np.uint8), 1 << (bits - split - 3)
    for row in found.collect():  # one bit for each group
        table[row.part * width:(row.part + 1) * width] = np.frombuffer(zlib.decompress(row.groups), np.uint8)
    return table
