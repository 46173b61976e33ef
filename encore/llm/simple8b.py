"""Simple-8b: integers packed into 64-bit words, encoded and decoded with numpy.

The upper 4 bits of a word select how many values share its lower 60 bits.
Selector 15 is an escape: the next word holds one value of up to 64 bits.
"""

from __future__ import annotations

import numpy as np

#: Values in a word, by selector 1 to 14; each gets 60 // count bits.
COUNTS = (60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1)
ESCAPE = 15
_PAYLOAD = np.uint64((1 << 60) - 1)


def encode(values: np.ndarray) -> bytes:
    """Pack non-negative integers into little-endian 64-bit words."""
    values = np.asarray(values, dtype=np.uint64)
    n = len(values)
    if not n:
        return b""
    most = int(values.max())
    selector = np.full(n, 14, dtype=np.uint8)
    selector[values > _PAYLOAD] = ESCAPE
    fits = np.flatnonzero(values <= _PAYLOAD) if most >> 60 else np.arange(n)
    for code in range(13, 0, -1):  # more and more values in a word, where fewer fitted
        count = COUNTS[code - 1]
        if not most >> (60 // count):  # all values are that short
            fits = fits[: max(0, n - count + 1)]
            selector[fits] = code
            continue
        wide = np.zeros(n + 1, dtype=np.int32)
        np.cumsum(values >> np.uint64(60 // count) != 0, out=wide[1:])
        fits = fits[fits + count <= n]
        fits = fits[wide[fits + count] == wide[fits]]
        if not len(fits):
            break
        selector[fits] = code
    step = np.array((0, *COUNTS, 1), dtype=np.int64)[selector].tolist()
    starts, at = [], 0
    while at < n:
        starts.append(at)
        at += step[at]
    starts = np.array(starts)
    chosen = selector[starts]
    place = np.arange(len(starts)) + np.cumsum(chosen == ESCAPE) - (chosen == ESCAPE)
    words = np.zeros(len(starts) + int((chosen == ESCAPE).sum()), dtype="<u8")
    for code in np.unique(chosen):
        mine = chosen == code
        head = np.uint64(int(code) << 60)
        if code == ESCAPE:
            words[place[mine]] = head
            words[place[mine] + 1] = values[starts[mine]]
            continue
        count = COUNTS[code - 1]
        word = np.full(int(mine.sum()), head, dtype=np.uint64)
        for i in range(count):
            word |= values[starts[mine] + i] << np.uint64(i * (60 // count))
        words[place[mine]] = word
    return words.tobytes()


def decode(data: bytes) -> np.ndarray:
    """The values that :func:`encode` packed."""
    words = np.frombuffer(data, dtype="<u8")
    code = (words >> np.uint64(60)).astype(np.int64)
    raw = np.zeros(len(words), dtype=bool)  # words that follow an escape
    maybe = np.flatnonzero(code == ESCAPE)
    last = -2
    for i in maybe.tolist():  # a raw word may itself look like an escape
        if i != last + 1:
            raw[i + 1] = True
            last = i
    per = np.array((0, *COUNTS, 0), dtype=np.int64)[code]
    per[raw] = 1
    begin = np.cumsum(per) - per
    out = np.empty(int(per.sum()), dtype=np.uint64)
    out[begin[raw]] = words[raw]
    for selector in np.unique(code[~raw]):
        if selector == ESCAPE:
            continue
        count = COUNTS[selector - 1]
        width = 60 // count
        mine = ~raw & (code == selector)
        word, at = words[mine], begin[mine]
        mask = np.uint64((1 << width) - 1)
        for i in range(count):
            out[at + i] = (word >> np.uint64(i * width)) & mask
    return out
