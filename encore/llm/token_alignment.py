"""Aligning the tokens of two tokenizers over the same texts.

Both tokenizers read each whole text. Where a token with a leading space starts
in both at the same byte, both have just ended a token: such anchors cut the
text into short windows, mostly single words. A window's alignment depends on its
token ids alone, so each distinct window is aligned once and then looked up.
"""

from __future__ import annotations

import json
from array import array
from bisect import bisect_left
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.blocks import text_blocks
from encore.llm.staging import staged

#: Bytes of text that are tokenized at once.
BLOCK_BYTES = 1 << 18
#: Distinct windows that a worker remembers; the memory is emptied when full.
REMEMBERED_WINDOWS = 450_000
#: Byte-level vocabularies write each byte as a printable character: itself, or else the next one from 256 on.
_PRINTED = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTE_OF = {chr(b): b for b in _PRINTED} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(_PRINTED)))}
#: How byte-level vocabularies split a text into words before merging bytes.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Marks ids of the second tokenizer within a window.
_SECOND = 1 << 31

ALIGNED_SCHEMA = "id long, n_a long, n_b long, n_groups long, groups string, links array<bigint>"


class _Vocabulary:
    """The bytes of every token id, and which tokens start with a space."""

    def __init__(self, tokens: list[bytes]) -> None:
        self.flat = np.frombuffer(b"".join(tokens), dtype=np.uint8)
        self.sizes = [len(t) for t in tokens]
        self.size = np.array(self.sizes, dtype=np.int64)
        self.begin = np.cumsum(self.size) - self.size
        self.spaced = np.array([t.startswith(b" ") for t in tokens])

    def joined(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of all tokens in a row."""
        size = self.size[ids]
        ends = np.cumsum(size)
        return self.flat[np.repeat(self.begin[ids] - ends + size, size) + np.arange(ends[-1] if len(ends) else 0)]


def _in_a_row(lists: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([np.zeros(0, dtype=np.uint32), *lists])


class _Numbered(dict):
    """Numbers keys in the order in which they are first looked up, and passes each new one on."""

    def __init__(self, on_new: Callable[[bytes], None]) -> None:
        self.on_new = on_new

    def __missing__(self, key: bytes) -> int:
        number = self[key] = len(self)
        self.on_new(key)
        return number


class Aligner:
    """Aligns a byte-level tokenizer (a ``tokenizers`` file) with a SentencePiece model.

    The second puts a space before every text, so the first reads one there
    too. The first is run by ``tiktoken``, which yields the same ids faster, for
    a vocabulary that is numbered in the order of its merges.
    """

    def __init__(self, byte_file: str, piece_file: str) -> None:
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        with open(byte_file, encoding="utf-8") as file:
            source = json.load(file)
        special = {t["content"] for t in source["added_tokens"]}  # ordinary text here
        ranks = {bytes(map(_BYTE_OF.get, t)): i for t, i in source["model"]["vocab"].items() if t not in special}
        self.first = Encoding("bytes", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.second = SentencePieceProcessor(model_file=piece_file)
        by_id = {i: t for t, i in ranks.items()}
        self.a = _Vocabulary([by_id.get(i, b"") for i in range(max(by_id) + 1)])
        self.b = _Vocabulary([self._piece(i) for i in range(self.second.get_piece_size())])
        self._clear()

    def _piece(self, token: int) -> bytes:
        piece = self.second.id_to_piece(token)
        return bytes([int(piece[3:5], 16)]) if self.second.is_byte(token) else piece.replace("\u2581", " ").encode()

    def _clear(self) -> None:
        self.known = _Numbered(self._learn)
        self.groups: list[str] = []
        self.links, self.link_ends = array("q"), array("q", [0])

    def _tokens(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """The ids of both tokenizers for every text; none where their bytes are not those of the text."""
        first = [self.first.encode_to_numpy(f" {t}", disallowed_special=()) for t in texts]
        second = [np.array(ids, dtype=np.uint32) for ids in self.second.encode(texts, num_threads=1)]
        for at, text in enumerate(texts):
            data = np.frombuffer(f" {text}".encode(), dtype=np.uint8)
            if not text or not np.array_equal(self.b.joined(second[at]), data):  # the first keeps every byte by design
                first[at] = second[at] = np.zeros(0, dtype=np.uint32)
        return first, second

    def _learn(self, window: bytes) -> None:
        """Align a new window: the first's ids, then the second's with the highest bit set."""
        ids = memoryview(window).cast("I").tolist()
        half = bisect_left(ids, _SECOND)  # all of the first come before all of the second
        a, b = ids[:half], [t - _SECOND for t in ids[half:]]
        cuts = {end: at for at, end in enumerate(accumulate(map(self.b.sizes.__getitem__, b)), 1)}
        groups, i, j = [], 0, 0
        for at, end in enumerate(accumulate(map(self.a.sizes.__getitem__, a)), 1):
            if end in cuts:
                until = cuts[end]
                groups.append(f"{a[i]}|{b[j]}" if at - i == until - j == 1 else f"{','.join(map(str, a[i:at]))}|{','.join(map(str, b[j:until]))}")
                i, j = at, until
                self.links.append(a[i - 1] << 32 | b[j - 1])
        self.groups.append(";".join(groups))
        self.link_ends.append(len(self.links))

    def _windows(self, a: np.ndarray, b: np.ndarray) -> tuple[list[bytes], np.ndarray]:
        """The windows between anchors, as their ids in a row, and the first's tokens before each."""
        starts = []
        for known, ids in ((self.a, a), (self.b, b)):
            size = known.size[ids]
            at = np.flatnonzero(known.spaced[ids])
            starts.append((at, (np.cumsum(size) - size)[at]))
        (at_a, bytes_a), (at_b, bytes_b) = starts
        cuts_a, cuts_b = at_a[np.isin(bytes_a, bytes_b, True)], at_b[np.isin(bytes_b, bytes_a, True)]
        mixed = np.empty(len(a) + len(b), dtype=np.uint32)
        # Each window holds its tokens of the first, then those of the second.
        mixed[np.arange(len(a)) + np.repeat(cuts_b, np.diff(cuts_a, append=len(a)))] = a
        mixed[np.arange(len(b)) + np.repeat(np.append(cuts_a, len(a))[1:], np.diff(cuts_b, append=len(b)))] = b | np.uint32(_SECOND)
        data, cuts = mixed.tobytes(), (4 * np.append(cuts_a + cuts_b, len(mixed))).tolist()
        return [data[i:j] for i, j in zip(cuts, cuts[1:])], cuts_a

    def align(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, list[str], np.ndarray, np.ndarray]:
        """Per text: tokens of both tokenizers, groups as text, and number of links; then all links in a row."""
        if len(self.known) > REMEMBERED_WINDOWS:
            self._clear()
        first, second = self._tokens([t or "" for t in texts])
        n_a, n_b = np.array([len(ids) for ids in first]), np.array([len(ids) for ids in second])
        windows, cuts_a = self._windows(_in_a_row(first), _in_a_row(second))  # every text starts with an anchor
        known = np.fromiter(map(self.known.__getitem__, windows), dtype=np.int64, count=len(windows))
        text_ends = np.searchsorted(cuts_a, np.cumsum(n_a))
        say = list(map(self.groups.__getitem__, known.tolist()))
        groups = [";".join(say[i:j]) for i, j in zip([0, *text_ends.tolist()], text_ends.tolist())]
        ends = np.array(self.link_ends)
        size = np.diff(ends)[known]
        until = np.concatenate([[0], np.cumsum(size)])
        links = np.array(self.links)[np.repeat(ends[known] - until[:-1], size) + np.arange(until[-1])]
        return n_a, n_b, groups, np.diff(until[text_ends], prepend=0), links


@lru_cache(maxsize=1)
def _aligner(byte_file: str, piece_file: str) -> Aligner:
    """One aligner for all tasks of a Python worker, so that its memory of windows stays warm."""
    return Aligner(byte_file, piece_file)


def align_tokens(docs: DataFrame, byte_file: str, piece_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How the tokens of two tokenizers fit together in every text.

    Bytes at which tokens of both end cut a text into groups. Returns per row of
    ``docs``: ``id``, ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``groups`` (ids of
    each, as ``a1,a2|b1;a3|b2,b3``) and ``links``: the pairs of tokens that end
    together, as the first's id times 2**32 plus the second's.

    NULL and empty texts, and texts that either tokenizer changes, have no tokens.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(byte_file, piece_file)
        for block in text_blocks(batches, BLOCK_BYTES):
            n_a, n_b, groups, n_links, links = aligner.align(block.column(1).to_pylist())
            ends = np.concatenate([[0], np.cumsum(n_links)])
            yield pa.RecordBatch.from_arrays(
                [
                    block.column(0), pa.array(n_a, pa.int64()), pa.array(n_b, pa.int64()), pa.array(n_links, pa.int64()),
                    pa.array(groups, pa.string()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(links, pa.int64())),
                ],
                names=[c.split()[0] for c in ALIGNED_SCHEMA.split(", ")],
            )

    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(align, ALIGNED_SCHEMA)


def link_counts(aligned: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """All distinct links, ascending, and how often each occurs.

    Two tokens end together only if one's bytes end the other's, so there are
    at most as many pairs as both vocabularies have token endings (about a
    million for 50,000 and 32,000 tokens), however large the corpus is.
    """
    counted = aligned.select(F.explode("links").alias("link")).groupBy("link").agg(F.count("*").alias("n")).toArrow()
    link, n = (counted.column(c).to_numpy().astype(np.int64) for c in ("link", "n"))
    order = np.argsort(link)
    return link[order], n[order]


def score_links(aligned: DataFrame, carried: list[str]) -> DataFrame:
    """Each row's ``carried`` columns with ``n_best`` and ``count_sum`` over its ``links``.

    A link counts as often as it occurs in all rows together; ``count_sum`` adds
    these counts, and ``n_best`` is the number of links that are the most frequent
    ones of their second token, ties included.
    """
    link, n = link_counts(aligned)
    partner = link & 0xFFFFFFFF
    most = np.zeros(int(partner.max(initial=0)) + 1, dtype=np.int64)
    np.maximum.at(most, partner, n)
    known = aligned.sparkSession.sparkContext.broadcast((link, n, n == most[partner]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links, counts, best = known.value
        for batch in batches:
            own = batch.column(batch.num_columns - 1)
            ends = np.concatenate([[0], np.cumsum(own.value_lengths().to_numpy())])
            at = np.searchsorted(links, own.flatten().to_numpy())
            sums = [np.concatenate([[0], np.cumsum(v[at])])[ends] for v in (best.astype(np.int64), counts)]
            columns = [*batch.columns[:-1], *(pa.array(np.diff(s), pa.int64()) for s in sums)]
            yield pa.RecordBatch.from_arrays(columns, names=[*carried, "n_best", "count_sum"])

    kept = aligned.select(*carried, "links")
    fields = ", ".join(f"{name} {kind}" for name, kind in kept.dtypes[:-1])
    return kept.mapInArrow(score, f"{fields}, n_best long, count_sum long")


def alignment_report(docs: DataFrame, byte_file: str, piece_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: tokens, groups and links, how usual the links are, and a digest of the groups.

    The digest is the SHA-256 of ``groups`` (see :func:`align_tokens`), and the
    empty string for a text without tokens. Texts are tokenized once.
    """
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = align_tokens(docs, byte_file, piece_file, id_col, text_col).withColumn("groups_sha256", digest).drop("groups")
    scored = score_links(staged(aligned, "aligned-tokens"), ["id", "n_a", "n_b", "n_groups", "groups_sha256"])
    return scored.select(F.col("id").alias(id_col), "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups_sha256")
