"""Text columns as byte arrays, and fast hashes of their words and word runs.

Words are maximal runs of characters other than space and the control
characters from tab to carriage return; only A-Z are lower-cased.  Both rules
touch single bytes only, so UTF-8 text can be handled as bytes throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_LOWER = np.frombuffer(LOWER, np.uint8)
_SPACE = np.array([b == 32 or 9 <= b <= 13 for b in range(256)])
_BASE = np.uint64(0x9E3779B97F4A7C15)
_SPREAD = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F,
                    0xE7037ED1A0B428DB], np.uint64)
SLICE_BYTES = 1 << 21


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column, null as empty, and each row's start and end in them."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data or b"", np.uint8), ends


def slices(ends: np.ndarray, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``most`` bytes each; a longer row stands alone."""
    start, rows = 0, len(ends) - 1
    while start < rows:
        stop = int(np.searchsorted(ends, ends[start] + most, "right")) - 1
        stop = min(rows, max(stop, start + 1))
        yield start, stop
        start = stop


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all bits depend on each other."""
    x = (x ^ (x >> np.uint64(30))) * _SPREAD[0]
    x = (x ^ (x >> np.uint64(27))) * _SPREAD[1]
    return x ^ (x >> np.uint64(31))


def hash_words(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash per word, and where each row's words start and end among them.

    ``ends`` are the rows' ends in ``data``, from the first row's start on.  A
    word never spans two rows.
    """
    low, high = int(ends[0]), int(ends[-1])
    text, rows = _LOWER[data[low:high]], ends - low
    inside = ~_SPACE[text]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    first = rows[:-1][rows[:-1] < rows[1:]]
    starts[first] = inside[first]
    at = np.flatnonzero(starts)
    bounds = np.searchsorted(at, rows)
    if not len(at):
        return np.zeros(0, np.uint64), bounds
    spans = np.diff(np.append(at, len(text)))
    place = np.arange(at[0], len(text)) - np.repeat(at, spans)
    powers = np.cumprod(np.full(int(spans.max()) + 1, _BASE))
    values = (text[at[0]:].astype(np.uint64) + np.uint64(1)) * powers[place]
    values[~inside[at[0]:]] = 0
    return mix(np.add.reduceat(values, at - at[0])), bounds


def hash_runs(words: np.ndarray, bounds: np.ndarray, size: int) -> list[np.ndarray]:
    """Per row, the sorted distinct hashes of its runs of ``size`` words.

    A row with fewer words has its whole sequence as the only run; a row
    without words has none.
    """
    many = max(0, len(words) - size + 1)
    runs = np.zeros(many, np.uint64)
    for k in range(size):
        runs += words[k:k + many] * (_SPREAD[k % 5] + np.uint64(2 * k))
    runs = mix(runs)
    out = []
    for start, stop in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if stop - start >= size:
            out.append(np.unique(runs[start:stop - size + 1]))
        elif stop > start:
            whole = np.array([stop - start], np.uint64)
            for word in words[start:stop]:
                whole = mix(whole * _BASE + word)
            out.append(whole)
        else:
            out.append(np.zeros(0, np.uint64))
    return out
