"""Removing repeated passages by a distributed merge sort of suffixes.

Every passage holds an anchor: the short string in it with the least hash. Equal
passages have equal anchors at the same place, so it is enough to sort the
suffixes that start at anchors, each followed by the text before it, read
backwards. Anchors that occur once in the corpus cannot lie in a repeat and are
set aside first. Tasks sort the suffixes of their documents, front-code them and
exchange them. Each part is merged with a loser tree that remembers how much of
each suffix is known to equal the last one put out, so no known prefix is
compared again. Neighbours in that order tell which passages are equal; all but
the first of them in the corpus are repeats.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.hashing import mixed
from encore.llm.staging import staged

#: Suffixes that a task sorts at a time.
RUN = 1 << 16
#: Bytes of text whose suffixes are merged by one task.
PART = 1 << 24
RUN_SCHEMA = "part int, lcp binary, tails binary, docs binary, starts binary"
#: Stands for the text beyond a document's edge; no UTF-8 text holds this byte.
EDGE = 0xFF


def _extreme(values: np.ndarray, width: int, of: np.ufunc) -> np.ndarray:
    """Least or greatest value of each run of ``width`` neighbours."""
    have = 1
    while have * 2 <= width:
        values = of(values[:-have], values[have:])
        have *= 2
    rest = width - have
    return of(values[: len(values) - rest], values[rest:]) if rest else values


def _anchor_size(length: int) -> int:
    """Length of anchors: the power of two from a quarter to half of a passage."""
    return 1 << max(length.bit_length() - 2, 0)


def _anchors(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of all anchors in a text, and their hashes."""
    if len(data) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    hashes, size = mixed(np.frombuffer(data, np.uint8).astype(np.uint64) + np.uint64(1)), 1
    while size < _anchor_size(length):
        hashes = hashes[:-size] * np.uint64(0x9E3779B97F4A7C15) + hashes[size:]
        hashes ^= hashes >> np.uint64(29)
        size *= 2
    width = length - size + 1
    edge = np.zeros(width - 1, np.uint64)
    least = np.concatenate([edge, _extreme(hashes, width, np.minimum), edge])
    places = np.flatnonzero(_extreme(least, width, np.maximum) == hashes)
    return places, hashes[places]


def _anchor_counter(length: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                if doc is None:
                    continue
                found, n = np.unique(_anchors((text.as_py() or "").encode("utf-8", "surrogatepass"), length)[1], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(found), doc, np.int64)), pa.array(found.view(np.int64)), pa.array(n.astype(np.int64))], names=["doc", "anchor", "n"]
                )

    return count


def _suffixes(data: bytes, places: np.ndarray, length: int) -> np.ndarray:
    """For each place the ``length`` bytes from there on, then those before it, backwards."""
    reach = length - _anchor_size(length)
    padded = np.concatenate([np.full(reach, EDGE, np.uint8), np.frombuffer(data, np.uint8), np.full(length, EDGE, np.uint8)])
    around = np.lib.stride_tricks.sliding_window_view(padded, reach + length)[places]
    return np.concatenate([around[:, reach:], around[:, :reach][:, ::-1]], axis=1)


def _order(strings: np.ndarray) -> np.ndarray:
    return np.argsort(np.ascontiguousarray(strings).view(f"S{strings.shape[1]}").ravel(), kind="stable")


def _common_prefixes(strings: np.ndarray) -> np.ndarray:
    """How much of each row equals the row before."""
    differs = strings[1:] != strings[:-1]
    return np.append(0, np.where(differs.any(axis=1), differs.argmax(axis=1), strings.shape[1]))[: len(strings)]


def _repeats(suffixes: np.ndarray, lcp: np.ndarray, docs: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Which of these sorted suffixes hold a passage first, and spans (doc, start, end) of the other passages.

    A passage is named by how far it reaches before its anchor, by the suffixes
    that share the rest of it and by those that share what lies before.
    """
    before = suffixes[:, length:]
    backwards = _order(before)
    shared_before = _common_prefixes(before[backwards])
    age = np.lexsort((starts, docs))
    first = np.zeros(len(docs), dtype=bool)
    repeated = np.zeros((len(docs), before.shape[1] + 3), dtype=np.int8)
    of_before = np.zeros(len(docs), dtype=np.int64)
    for reach in range(before.shape[1] + 1):
        inside = suffixes[:, length - reach - 1] != EDGE
        if reach:
            inside &= before[:, reach - 1] != EDGE
        of_before[backwards] = np.cumsum(shared_before < reach)
        passage = np.cumsum(lcp < length - reach) * (len(docs) + 1) + of_before
        at = age[inside[age]]
        _, index, same = np.unique(passage[at], return_index=True, return_inverse=True)
        first[at[index]] = True
        earliest = at[index[same]]
        repeated[at, reach + 1] = (docs[at] != docs[earliest]) | (starts[at] != starts[earliest])
    edges = np.diff(repeated, axis=1)
    row, nearest = np.nonzero(edges == 1)
    farthest = np.nonzero(edges == -1)[1] - 1
    return first, [docs[row], starts[row] - farthest, starts[row] - nearest + length]


def _packed(values: np.ndarray) -> bytes:
    return zstandard.compress(values.tobytes())


def _unpacked(values: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(values), np.int64)


def _sorted_run(suffixes: np.ndarray, docs: np.ndarray, starts: np.ndarray, parts: np.ndarray, length: int) -> list[tuple]:
    """Front-coded suffixes by part, without those that only repeat others of the run.

    The first row, without tails, holds the spans of repeats within the run.
    """
    order = _order(suffixes)
    suffixes, docs, starts, parts = suffixes[order], docs[order], starts[order], parts[order]
    first, (doc, start, end) = _repeats(suffixes, _common_prefixes(suffixes), docs, starts, length)
    rows = [(int(parts[0]), _packed(end), None, _packed(doc), _packed(start))]
    for part in np.unique(parts[first]):
        own = first & (parts == part)
        known = _common_prefixes(suffixes[own])
        tails = suffixes[own][np.arange(suffixes.shape[1]) >= known[:, None]]
        rows.append((int(part), _packed(known), _packed(tails), _packed(docs[own]), _packed(starts[own])))
    return rows


def _run_writer(length: int, parts: int):
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
        for batch in batches:
            for doc, text, repeated in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                if not repeated.is_valid:
                    continue
                data = (text.as_py() or "").encode("utf-8", "surrogatepass")
                places, hashes = _anchors(data, length)
                known = np.isin(hashes, repeated.values.to_numpy().view(np.uint64))
                places, part = places[known], (mixed(hashes[known]) % np.uint64(parts)).astype(np.int64)
                for at in range(0, len(places), RUN):
                    some = places[at : at + RUN]
                    yield _suffixes(data, some, length), np.full(len(some), doc, np.int64), some, part[at : at + RUN]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []
        size = 0

        def flush() -> pa.RecordBatch:
            rows = _sorted_run(*(np.concatenate(c) for c in zip(*held)), length)
            types = (pa.int32(), *[pa.binary()] * 4)
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=["part", "lcp", "tails", "docs", "starts"])

        for piece in pieces(batches):
            held.append(piece)
            size += len(piece[1])
            if size >= RUN:
                yield flush()
                held, size = [], 0
        if held:
            yield flush()

    return write


class _Run:
    """Reads the suffixes of one sorted run, one after another."""

    def __init__(self, lcp: bytes, tails: bytes, docs: bytes, starts: bytes, length: int) -> None:
        self.lcp, self.docs, self.starts = (_unpacked(c).tolist() for c in (lcp, docs, starts))
        self.tails, self.length, self.at, self.read, self.key = zstandard.decompress(tails), length, -1, 0, b""

    def next(self) -> int:
        """Go to the next suffix; how much of it equals the one before, or -1 at the end."""
        self.at += 1
        if self.at == len(self.lcp):
            return -1
        known = self.lcp[self.at]
        end = self.read + self.length - known
        self.key = self.key[:known] + self.tails[self.read : end]
        self.read = end
        return known


def _common(a: bytes, b: bytes, known: int, length: int) -> int:
    """Length of the common prefix, of which ``known`` bytes are known."""
    low, high = known, length
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def merged(runs: list[_Run], length: int) -> Iterator[tuple[int, _Run]]:
    """All suffixes in order: how much of each equals the one before, and the run that stands at it."""
    leaves = 1
    while leaves < len(runs):
        leaves *= 2
    known = [run.next() for run in runs] + [-1] * (leaves - len(runs))
    losers = [0] * leaves

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser; ``known`` is each one's common prefix with the last suffix put out."""
        if known[a] != known[b]:  # the one that shares more with the last suffix is smaller
            return (a, b) if known[a] > known[b] else (b, a)
        if known[a] < 0 or known[a] == length:
            return a, b
        x, y = runs[a].key, runs[b].key
        common = _common(x, y, known[a], length)
        if common < length and x[common] > y[common]:
            a, b = b, a
        known[b] = common
        return a, b

    winners = [*([0] * leaves), *range(leaves)]
    for node in range(leaves - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    best = winners[1] if leaves > 1 else 0
    while known[best] >= 0:
        run = runs[best]
        yield known[best], run
        known[best] = run.next()
        node = (best + leaves) // 2
        while node:
            best, losers[node] = play(best, losers[node])
            node //= 2


def _merge_part(length: int):
    size = 2 * length - _anchor_size(length)

    def merge(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        runs = [_Run(r["lcp"], r["tails"], r["docs"], r["starts"], size) for r in rows if r["tails"] is not None]
        within = [[_unpacked(r[c]) for c in ("docs", "starts", "lcp")] for r in rows if r["tails"] is None]
        suffixes, lcp, docs, starts = bytearray(), [], [], []
        for known, run in merged(runs, size):
            suffixes += run.key
            lcp.append(known)
            docs.append(run.docs[run.at])
            starts.append(run.starts[run.at])
        in_order = np.frombuffer(suffixes, np.uint8).reshape(-1, size)
        across = _repeats(in_order, np.array(lcp, np.int64), np.array(docs, np.int64), np.array(starts, np.int64), length)[1]
        return pa.table(dict(zip(("doc", "start", "end"), map(np.concatenate, zip(across, *within)))))

    return merge


def _without_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for doc, text, spans in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
            data = (text.as_py() or "").encode("utf-8", "surrogatepass")
            removed: list[list[int]] = []
            for start, end in sorted((s["start"], s["end"]) for s in spans or ()):
                if removed and start <= removed[-1][1]:
                    removed[-1][1] = max(removed[-1][1], end)
                else:
                    removed.append([start, end])
            edges = [0, *(x for span in removed for x in span), len(data)]
            kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
            out.append((doc, len(data), len(data) - len(kept), len(removed), kept, hashlib.sha256(kept).hexdigest()))
        types = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.string())
        columns = list(zip(*out)) or [()] * len(types)
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types)], names=["id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"]
        )


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 100) -> DataFrame:
    """Remove every byte inside a passage of ``length`` bytes that also starts earlier.

    Earlier means in a document with a smaller id, or before in the same one;
    passages may overlap, never cross documents, and are judged on the input.
    Returns per row the id, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of
    removed bytes), ``kept`` (what is left, as bytes) and ``kept_sha256``.

    A NULL text is empty; texts shorter than ``length`` and those with a NULL id
    stay whole. Copies of a row count as one document. Rows that share an id
    must be such copies.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = total // PART + 1

    anchors = staged(rows.mapInArrow(_anchor_counter(length), "doc long, anchor long, n long"), "passage-anchors")
    repeated = anchors.groupBy("anchor").agg(F.sum("n").alias("all")).where(F.col("all") > 1).select("anchor")
    of_text = anchors.join(repeated, "anchor").groupBy("doc").agg(F.collect_list("anchor").alias("anchors"))
    # Both joins take all rows by id, so Spark shuffles the texts once for the two.
    sortable = rows.join(of_text, rows["id"] == of_text["doc"], "left").select("id", "text", "anchors")
    runs = sortable.mapInArrow(_run_writer(length, parts), RUN_SCHEMA)
    merge = _merge_part(length)
    repeats = runs.groupBy("part").applyInArrow(lambda table: merge(table.drop(["part"])), "doc long, start long, end long")
    of_doc = repeats.groupBy("doc").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    joined = rows.join(of_doc, rows["id"] == of_doc["doc"], "left").select("id", "text", "spans")
    result = joined.mapInArrow(
        _without_spans, "id long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string"
    )
    return result.withColumnRenamed("id", id_col)
