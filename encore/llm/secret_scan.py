"""Finding credentials in text, also inside encoded and compressed parts.

A worklist starts with the text itself. Every part that decodes (percent
signs, ``\\u`` escapes, base64, compressed data) becomes a new layer that is
scanned and searched in turn, until no layer gives a new one.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Callable, Iterator
from itertools import accumulate, chain
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kinds in order, with the pattern of a candidate, the group that holds the secret and its least length.
KINDS = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]{24,}"), 0, 24),
)
_ORDER = {kind: i for i, (kind, *_) in enumerate(KINDS)}
_TOKEN = re.compile(r"\S+")
# Signs that are themselves encoded any number of times (%2541, \u0041) are decoded in one step.
_PERCENT = re.compile(r"%(?:25)*([0-9A-Fa-f]{2})")
_ESCAPE = re.compile(r"\\(?:u005[cC])*(?:u([0-9A-Fa-f]{4})|x([0-9A-Fa-f]{2}))")
_BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
#: Base64 between slashes, such as a part of a URL's path.
_SEGMENT = re.compile(r"(?<=/)[A-Za-z0-9+_-]{16,}={0,2}")
#: Base64 that is wrapped into long lines.
_WRAPPED = re.compile(r"(?<![A-Za-z0-9+/])(?:[A-Za-z0-9+/]{40,}+\r?\n)++[A-Za-z0-9+/]+={0,2}")
#: What a decoded part must hold to be worth a look.
_READABLE = re.compile(r"[\t\n\r\x20-\x7E]{8}")
#: Unpacked data is searched in pieces of about this many bytes, each beginning with the end of the last.
PIECE, OVERLAP = 1 << 20, 1 << 12


class Layer(NamedTuple):
    """Decoded text, and for each of its characters the span of the original that it came from."""

    text: str
    start: list[int]
    end: list[int]


def _decode_percent(part: str) -> Iterator[Layer]:
    starts, ends, data, at = [], [], bytearray(), 0
    for m in _PERCENT.finditer(part):
        _copy(part, at, m.start(), data, starts, ends)
        data.append(int(m[1], 16))
        starts.append(m.start()), ends.append(m.end())
        at = m.end()
    _copy(part, at, len(part), data, starts, ends)
    yield from _from_bytes(bytes(data), starts, ends)


def _copy(part: str, begin: int, end: int, data: bytearray, starts: list[int], ends: list[int]) -> None:
    """Add characters that stand for themselves, as UTF-8."""
    for i in range(begin, end):
        raw = part[i].encode("utf-8", "surrogatepass")
        data += raw
        starts += [i] * len(raw)
        ends += [i + 1] * len(raw)


def _decode_escapes(part: str) -> Iterator[Layer]:
    text, starts, ends, at = [], [], [], 0
    for m in _ESCAPE.finditer(part):
        for i in range(at, m.start()):
            text.append(part[i]), starts.append(i), ends.append(i + 1)
        text.append(chr(int(m[1] or m[2], 16))), starts.append(m.start()), ends.append(m.end())
        at = m.end()
    for i in range(at, len(part)):
        text.append(part[i]), starts.append(i), ends.append(i + 1)
    yield Layer("".join(text), starts, ends)


def _decode_base64(part: str) -> Iterator[Layer]:
    at = [i for i, c in enumerate(part) if c not in "\r\n="]
    at = at[:-1] if len(at) % 4 == 1 else at
    body = "".join(map(part.__getitem__, at)).replace("-", "+").replace("_", "/")
    data = base64.b64decode(body + "=" * (-len(body) % 4))
    if _unpacker(data) is None:
        yield from _from_bytes(data, [at[i * 4 // 3] for i in range(len(data))], [at[min(len(at) - 1, i * 4 // 3 + 1)] + 1 for i in range(len(data))])
    else:
        for piece in _overlapping(_unpacked(data)):
            yield from _from_bytes(piece, [0] * len(piece), [len(part)] * len(piece))


def _unpacker(data: bytes) -> Callable[[Iterator[bytes]], Iterator[bytes]] | None:
    """How to unpack data that starts like this; None if it is not compressed."""
    if data[:2] == b"\x1f\x8b" or data[:1] == b"\x78" and len(data) > 2 and (data[0] << 8 | data[1]) % 31 == 0:
        return _inflated
    return _zstd_content if data[:4] == b"\x28\xb5\x2f\xfd" else None


def _inflated(packed: Iterator[bytes]) -> Iterator[bytes]:
    """Content of gzip or zlib data in pieces, up to its end or first damage."""
    stream = zlib.decompressobj(47)
    for data in packed:
        while data and not stream.eof:
            try:
                yield stream.decompress(data, PIECE)
            except zlib.error:
                return
            data = stream.unconsumed_tail


def _zstd_content(packed: Iterator[bytes]) -> Iterator[bytes]:
    """Content of zstd data in pieces, up to its end or first damage."""
    import zstandard

    stream = zstandard.ZstdDecompressor().decompressobj()
    for data in packed:
        for at in range(0, len(data), 1 << 10):  # little at a time, as each step returns all it can
            try:
                yield stream.decompress(data[at : at + (1 << 10)])
            except zstandard.ZstdError:
                return
            if stream.eof:
                return


def _unpacked(data: bytes) -> Iterator[bytes]:
    """Content of compressed data in pieces, through every further layer of compression.

    All layers are read as streams, so their size and number do not matter. Data
    that unpacks to itself ends the search.
    """
    pieces, seen = iter([data]), set()
    while True:
        first = next((p for p in pieces if p), b"")
        pieces = chain([first], pieces)
        unpack, mark = _unpacker(first), hashlib.blake2b(first).digest()
        if unpack is None:
            return pieces
        if mark in seen:
            return iter(())
        seen.add(mark)
        pieces = unpack(pieces)


def _overlapping(pieces: Iterator[bytes]) -> Iterator[bytes]:
    """Pieces of a useful size. Each begins before the last white space of the one before it, so no word is cut."""
    held, fresh = b"", 0
    for piece in pieces:
        held, fresh = held + piece, fresh + len(piece)
        if fresh >= PIECE:
            yield held
            cut = max(held.rfind(b" "), held.rfind(b"\n"), len(held) - PIECE // 2)
            held, fresh = held[max(0, cut - OVERLAP) :], 0
    if fresh:
        yield held


def _from_bytes(data: bytes, starts: list[int], ends: list[int]) -> Iterator[Layer]:
    """The text of UTF-8 data with its spans; bytes that are none part its readable runs."""
    text = data.decode("utf-8", "surrogateescape")
    if not _READABLE.search(text):
        return
    if len(text) == len(data):
        yield Layer(text, starts, ends)
        return
    at = [0, *accumulate(len(c.encode("utf-8", "surrogateescape")) for c in text)]
    yield Layer(text, [starts[i] for i in at[:-1]], [ends[i - 1] for i in at[1:]])


#: For each encoding: what shows that a part may be encoded, where such parts lie, and how to decode one.
_DECODERS: tuple[tuple[re.Pattern[str], re.Pattern[str], Callable[[str], Iterator[Layer]]], ...] = (
    (_PERCENT, _TOKEN, _decode_percent),
    (_ESCAPE, _TOKEN, _decode_escapes),
    (_BASE64, _BASE64, _decode_base64),
    (_SEGMENT, _SEGMENT, _decode_base64),
    (_WRAPPED, _WRAPPED, _decode_base64),
)


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    """Secrets that stand in the text as they are: (kind, start, end) in code points."""
    return [
        (kind, *m.span()) for kind, pattern, group, least in KINDS for m in pattern.finditer(text) if len(m[group]) >= least
    ]


def _decoded_layers(layer: Layer) -> Iterator[Layer]:
    for sign, pattern, decode in _DECODERS:
        if not sign.search(layer.text):
            continue
        for m in pattern.finditer(layer.text):
            at = m.start()
            for inner in decode(m[0]) if pattern is not _TOKEN or sign.search(m[0]) else ():
                if inner.text == m[0]:
                    continue
                yield Layer(
                    inner.text,
                    [layer.start[at + i] for i in inner.start] if layer.start else [at + i for i in inner.start],
                    [layer.end[at + i - 1] for i in inner.end] if layer.end else [at + i for i in inner.end],
                )


def _digest(text: str) -> bytes:
    return hashlib.blake2b(text.encode("utf-8", "surrogatepass"), digest_size=16).digest()


def all_spans(text: str) -> tuple[list[tuple[str, int, int]], list[tuple[str, int, int]]]:
    """Plain secrets, and these with those of all decoded layers, each by start and kind.

    A secret inside an encoded part gets the span of the characters that encode
    it. A layer is worked on once for each place it stands in, so text that
    decodes to itself ends the search.
    """
    order = lambda s: (s[1], _ORDER[s[0]], s[2])
    plain = sorted(plain_spans(text), key=order)
    found, seen, work = set(plain), set(), [Layer(text, [], [])]
    while work:
        for layer in _decoded_layers(work.pop()):
            if not layer.text or (known := (_digest(layer.text), layer.start[0])) in seen:
                continue
            seen.add(known)
            found.update((kind, layer.start[a], layer.end[b - 1]) for kind, a, b in plain_spans(layer.text))
            work.append(layer)
    return plain, sorted(found, key=order)


SPAN = "struct<kind:string,start:int,end:int>"


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id, ``plain`` and ``spans`` of every whole text.

    Both are arrays of (kind, start, end) in code points, by start, then by the
    order of :data:`KINDS`. ``plain`` holds what stands in the text itself,
    ``spans`` also what its encoded parts hide. A NULL or empty text has none;
    repeated rows are each searched.
    """
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    names = ("kind", "start", "end")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [all_spans(text.as_py() or "") for text in batch.column(1)]
            columns = [pa.array([[dict(zip(names, s)) for s in f[i]] for f in found], span) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["id", "plain", "spans"])

    rows = docs.select(F.col(id_col).cast("long"), F.col(text_col))
    return rows.mapInArrow(scan, f"id long, plain array<{SPAN}>, spans array<{SPAN}>").withColumnRenamed("id", id_col)
