"""Burrows-Wheeler transforms of string collections, merged without sorting again.

Every string ends with a mark that sorts first, and its suffixes are ordered as
rotations, by as many letters as the merge will look at.  Two transforms merge
by refining an interleave: it starts in the order of the first letters, and each
pass deals the entries out by the ``STEP`` letters before them, keeping their
order.  After k more passes the suffixes of both stand in the order of their
first k times ``STEP`` further letters.  The passes also carry where neighbours
differ, which gives the groups of suffixes that share these letters.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

STEP, _LETTER_BITS = 7, 9  # as many letters as a 64-bit number holds


@dataclass
class Transform:
    """Sorted rotations: first letters, the entry that starts ``STEP`` letters earlier, and string and place of the start."""

    letters: np.ndarray
    before: np.ndarray
    string: np.ndarray
    place: np.ndarray


def _numbered(new: np.ndarray) -> np.ndarray:
    """Numbers of the groups, given where the second and later entries start a new one."""
    return np.concatenate([np.zeros(1, np.int64), np.cumsum(new)])


def _ranks(values: np.ndarray) -> np.ndarray:
    """The place of each value among the distinct ones."""
    order = np.argsort(values)
    values = values[order]
    ranks = np.empty(len(values), np.int64)
    ranks[order] = _numbered(values[1:] != values[:-1])
    return ranks


def transform(texts: np.ndarray, lengths: np.ndarray, depth: int) -> Transform:
    """The transform of the rows of a byte matrix, each used up to its length, ordered by ``depth`` letters at least."""
    rows, width = texts.shape
    letters = np.zeros((rows, width + 1), np.int16)
    letters[:, :-1] = texts + np.int16(1)
    inside = np.arange(width + 1) <= lengths[:, None]
    letters[np.arange(rows), lengths] = 0
    flat = letters[inside].astype(np.int64)
    ends = np.cumsum(lengths + 1)
    starts = ends - lengths - 1
    after = np.arange(1, len(flat) + 1)
    after[ends - 1] = starts
    # The first letters make the first rank, then ranks double their reach.
    key, jump = flat, after
    for _ in range(STEP - 1):
        key = (key << _LETTER_BITS) + flat[jump]
        jump = after[jump]
    rank, ahead, reach = key, jump, STEP
    while reach < depth:
        rank = _ranks(rank)
        rank = rank * np.int64(len(flat)) + rank[ahead]
        ahead, reach = ahead[ahead], 2 * reach
    order = np.argsort(rank)
    entry, before = np.empty(len(flat), np.int64), np.empty(len(flat), np.int64)
    entry[order] = np.arange(len(flat))
    before[entry[jump]] = entry
    string = np.repeat(np.arange(rows), lengths + 1)
    return Transform(key[order], before, string[order], (np.arange(len(flat)) - starts[string])[order])


def _by_number(numbers: np.ndarray) -> np.ndarray:
    """The stable order of numbers below 2**32, sorted by their halves, for which numpy has a radix sort."""
    order = np.argsort((numbers & 0xFFFF).astype(np.uint16), kind="stable")
    high = (numbers >> 16).astype(np.uint16)
    return order[np.argsort(high[order], kind="stable")] if high.any() else order


def merge(left: Transform, right: Transform, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Interleave two transforms by their suffixes' first ``depth`` letters.

    Returns which entries come from the right one, and where a group of
    suffixes with the same letters starts.
    """
    letters = np.concatenate([left.letters, right.letters])
    order = np.argsort(letters, kind="stable")  # two sorted stretches, which are only merged
    from_right = order >= len(left.letters)
    letters = letters[order]
    number = np.empty(len(order), np.int64)
    number[order] = _numbered(letters[1:] != letters[:-1])
    dealt_left = number[:len(left.letters)][left.before]
    dealt_right = number[len(left.letters):][right.before]
    passes = (depth - 1) // STEP
    first = letters >> (_LETTER_BITS * (STEP - depth + passes * STEP))
    group = _numbered(first[1:] != first[:-1])
    for _ in range(passes):
        number[~from_right], number[from_right] = dealt_left, dealt_right
        order = _by_number(number)
        numbers, groups = number[order], group[order]
        from_right = from_right[order]
        group = _numbered((numbers[1:] != numbers[:-1]) | (groups[1:] != groups[:-1]))
    return from_right, np.flatnonzero(np.append(True, group[1:] != group[:-1]))


def first_owners(texts: np.ndarray, lengths: np.ndarray, owners: np.ndarray, size: int) -> np.ndarray:
    """For every run of ``size`` bytes in the rows of a matrix, the smallest owner of an equal run.

    ``texts`` has at least two rows.  The result has a column per start; starts
    without a whole run hold the largest number.
    """
    half = len(texts) // 2
    parts = [transform(texts[:half], lengths[:half], size), transform(texts[half:], lengths[half:], size)]
    from_right, starts = merge(*parts, size)
    string, place = np.empty(len(from_right), np.int64), np.empty(len(from_right), np.int64)
    for part, own, shift in zip(parts, (~from_right, from_right), (0, half), strict=True):
        string[own], place[own] = part.string + shift, part.place
    least = np.minimum.reduceat(owners[string], starts)
    every = np.repeat(least, np.diff(np.append(starts, len(string))))
    whole = place + size <= lengths[string]
    out = np.full((len(texts), texts.shape[1] - size + 1), np.iinfo(np.int64).max)
    out[string[whole], place[whole]] = every[whole]
    return out
