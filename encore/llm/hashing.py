"""Hashes of all words of a text at once, with numpy."""

from __future__ import annotations

import numpy as np

_STEP = 0x9E3779B97F4A7C15 | 1
_BLOCK = 1 << 16
_BYTE = np.random.default_rng(7).integers(0, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)


def _powers(base: int) -> np.ndarray:
    out = np.full(_BLOCK, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_POWER, _INVERSE = _powers(_STEP), _powers(pow(_STEP, -1, 1 << 64))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all 64 bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def word_hashes(data: bytes) -> np.ndarray:
    """A 64-bit hash of each run of bytes other than space (0x20), in order.

    Two runs have equal hashes if and, but for chance, only if they are equal.
    """
    raw = np.frombuffer(data, dtype=np.uint8)
    if not len(raw):
        return np.zeros(0, dtype=np.uint64)
    edges = np.flatnonzero(np.diff(raw != 32, prepend=False, append=False))
    begin, end = edges[::2], edges[1::2]
    if len(raw) <= _BLOCK:
        return _of_block(raw, begin, end)
    parts = [_of_block(raw[a:b], begin[i:j] - a, end[i:j] - a) for a, b, i, j in _blocks(begin, end)]
    return np.concatenate(parts) if parts else np.zeros(0, dtype=np.uint64)


def _blocks(begin: np.ndarray, end: np.ndarray):
    """Cuts between runs so that each block is short enough; a longer run stands alone."""
    i = 0
    while i < len(begin):
        j = max(i + 1, int(np.searchsorted(end, begin[i] + _BLOCK, side="right")))
        yield int(begin[i]), int(end[j - 1]), i, j
        i = j


def _of_block(raw: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Each run's hash: a polynomial in its bytes, read off as a difference of running sums."""
    if len(raw) > _BLOCK:  # one run longer than a block: hash its parts in a chain
        total = np.uint64(0)
        for at in range(0, len(raw), _BLOCK):
            part = raw[at : at + _BLOCK]
            total = mixed(np.array([total + (_BYTE[part] * _POWER[: len(part)]).sum(dtype=np.uint64)]))[0]
        return mixed(np.array([total]))
    sums = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum(_BYTE[raw] * _POWER[: len(raw)], out=sums[1:])
    return mixed((sums[end] - sums[begin]) * _INVERSE[begin])
