"""CRC-32C of many byte strings at once, and the masked form that record files use.

Advancing a checksum over zero bytes is a linear map, given here by four tables
of 256 entries.  Strings are laid out in blocks, and the checksums of neighbouring
words are combined pair by pair for all blocks together.
"""

from __future__ import annotations

import numpy as np

_POLYNOMIAL = 0x82F63B78
_BLOCK = 512


def _apply(tables: np.ndarray, state: np.ndarray) -> np.ndarray:
    out = tables[0][state & 255]
    for k in range(1, 4):
        out ^= tables[k][(state >> (8 * k)) & 255]
    return out


def _zero_bytes() -> dict[int, np.ndarray]:
    """Tables that advance a checksum over 4, 8, 16 ... zero bytes, up to a block."""
    step = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        step = np.where(step & 1, (step >> 1) ^ np.uint32(_POLYNOMIAL), step >> 1)
    tables = np.arange(256, dtype=np.uint32)[None, :] << (8 * np.arange(4, dtype=np.uint32))[:, None]
    for _ in range(4):
        tables = step[tables & 255] ^ (tables >> 8)
    found, size = {4: tables}, 4
    while size < _BLOCK:
        tables, size = _apply(tables, tables), 2 * size
        found[size] = tables
    return found


_ZEROS = _zero_bytes()
_STEP = [t.tolist() for t in _ZEROS[_BLOCK]]


def _fold(words: np.ndarray) -> np.ndarray:
    """Checksums, from state 0, of rows of 32-bit words, whose number is a power of two."""
    state, size = _apply(_ZEROS[4], words), 4
    while state.shape[1] > 1:
        state = _apply(_ZEROS[size], state[:, 0::2]) ^ state[:, 1::2]
        size *= 2
    return state[:, 0]


def crc32c(strings: list[bytes]) -> np.ndarray:
    """CRC-32C of each string; each must have at least four bytes."""
    sizes = np.fromiter(map(len, strings), np.int64, len(strings))
    blocks = -(-sizes // _BLOCK)
    ends = np.cumsum(blocks)
    # Zeros before a string don't count while the state is 0; the start value goes into its first word.
    data = np.zeros(int(blocks.sum()) * _BLOCK, np.uint8)
    for string, size, end in zip(strings, sizes.tolist(), (ends * _BLOCK).tolist(), strict=True):
        data[end - size:end] = np.frombuffer(string, np.uint8)
        data[end - size:end - size + 4] ^= 255
    parts = _fold(data.view("<u4").reshape(-1, _BLOCK // 4)).tolist()
    found, (a, b, c, d), at = [], _STEP, 0
    for end in ends.tolist():
        state = parts[at]
        for part in parts[at + 1:end]:
            state = a[state & 255] ^ b[state >> 8 & 255] ^ c[state >> 16 & 255] ^ d[state >> 24] ^ part
        found.append(state)
        at = end
    return np.array(found, np.uint32) ^ np.uint32(0xFFFFFFFF)


def masked(crc: np.ndarray) -> np.ndarray:
    """Checksums rotated and shifted, so that checksums of data holding checksums stay sound."""
    return ((crc >> np.uint32(15)) | (crc << np.uint32(17))) + np.uint32(0xA282EAD8)
