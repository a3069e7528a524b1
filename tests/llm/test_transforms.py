"""Merged transforms against a search through all runs."""

import numpy as np
import pytest

from tillroll.llm.bwt import STEP, first_owners, merge, transform


def _sample(seed, letters):
    draw = np.random.default_rng(seed)
    texts = draw.integers(0, letters, (40, 3 * STEP)).astype(np.uint8)
    return texts, draw.integers(1, 3 * STEP + 1, 40), draw.integers(0, 9, 40)


@pytest.mark.parametrize("size", [1, STEP - 1, STEP, STEP + 1, 2 * STEP, 2 * STEP + 3])
@pytest.mark.parametrize("letters", [2, 256])
def test_first_owners_equal_a_search(size, letters):
    texts, lengths, owners = _sample(size, letters)
    runs = {(i, at): texts[i, at:at + size].tobytes() for i in range(40) for at in range(lengths[i] - size + 1)}
    first = {}
    for (i, _), run in runs.items():
        first[run] = min(first.get(run, 9), owners[i])
    found = first_owners(texts, lengths, owners, size)
    whole = found < np.iinfo(np.int64).max
    assert {(i, at): found[i, at] for i, at in zip(*np.nonzero(whole), strict=True)} == {
        place: first[run] for place, run in runs.items()}


def test_an_order_by_the_merged_letters_is_enough():
    texts, lengths, _ = _sample(3, 2)
    size = STEP + 2
    shallow, deep = [merge(transform(texts[:20], lengths[:20], d), transform(texts[20:], lengths[20:], d), size)
                     for d in (size, 3 * STEP + 1)]
    assert (shallow[1] == deep[1]).all()
    rights = [np.add.reduceat(from_right.astype(int), starts) for from_right, starts in (shallow, deep)]
    assert (rights[0] == rights[1]).all()
