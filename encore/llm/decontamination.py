"""Removing benchmark text from training documents with a suffix automaton of words.

The automaton is built once from all benchmark items. Reading a document word by
word, it knows at every word the longest run of words that also occurs in an item.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.shingles import FOLD

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

REPORT_SCHEMA = (
    "id long, n_words long, n_hit long, items array<bigint>, contaminated boolean, spans array<struct<start:int,end:int>>"
)


def words_of(text: str) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and non-ASCII characters, as UTF-8."""
    return text.encode("utf-8", "surrogatepass").translate(FOLD).split()


class ItemAutomaton:
    """Generalised suffix automaton over the words of benchmark items.

    ``window`` consecutive words of an item count as a hit; an item with fewer
    words counts as a whole.
    """

    def __init__(self, items: Iterable[tuple[int, str | None]], window: int) -> None:
        self.window = window
        self.word_ids: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        ends: list[tuple[int, list[int]]] = []
        for item, text in items:
            last, words = 0, [self.word_ids.setdefault(w, len(self.word_ids) + 1) for w in words_of(text or "")]
            for word in words:
                last = self._extend(last, word)
            if words:
                ends.append((item, words))
        self.shortest = min((min(window, len(words)) for _, words in ends), default=window)
        #: By state: items with that window, and by state: (length, items) of whole short items that end there.
        self.items: dict[int, set[int]] = {}
        self.whole: dict[int, dict[int, set[int]]] = {}
        for item, words in ends:
            for state, _ in self._walk(words, only_windows=True):
                self.items.setdefault(state, set()).add(item)
            if len(words) < window:
                state = 0
                for word in words:
                    state = self.next[state][word]
                self.whole.setdefault(state, {}).setdefault(len(words), set()).add(item)
        # The nearest state with a whole short item, at the state itself or along its suffix links.
        self.near = [-1] * len(self.next)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            self.near[state] = state if state in self.whole else self.near[self.link[state]]

    def _new(self, length: int, follow: dict[int, int], link: int) -> int:
        self.next.append(follow)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, at: int, word: int, target: int) -> int:
        """A copy of ``target`` for the strings that reach it from ``at`` or shorter ones."""
        copy = self._new(self.length[at] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = copy
        while at >= 0 and self.next[at].get(word) == target:
            self.next[at][word] = copy
            at = self.link[at]
        return copy

    def _extend(self, last: int, word: int) -> int:
        target = self.next[last].get(word)
        if target is not None:  # the item so far also occurs in an earlier item
            return target if self.length[target] == self.length[last] + 1 else self._split(last, word, target)
        state, at = self._new(self.length[last] + 1, {}, 0), last
        while at >= 0 and word not in self.next[at]:
            self.next[at][word] = state
            at = self.link[at]
        if at >= 0:
            target = self.next[at][word]
            self.link[state] = target if self.length[target] == self.length[at] + 1 else self._split(at, word, target)
        return state

    def _walk(self, words: list[int], only_windows: bool = False) -> Iterator[tuple[int, int]]:
        """At each word the state and length of the longest match that ends there.

        With ``only_windows``, the state of the last ``window`` words, where that many match.
        """
        follow, link, length, window = self.next, self.link, self.length, self.window
        state = matched = 0
        for word in words:
            while state and word not in follow[state]:
                state = link[state]
                matched = length[state]
            if word in follow[state]:
                state, matched = follow[state][word], matched + 1
            if not only_windows:
                yield state, matched
            elif matched >= window:
                at = state
                while length[link[at]] >= window:
                    at = link[at]
                yield at, window

    def hits(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[int]]:
        """Merged runs of hit words (start, end) and the items whose windows occur."""
        ids = np.fromiter(map(self.word_ids.get, words, repeat(0)), dtype=np.int32, count=len(words))
        edges = np.flatnonzero(np.diff(ids != 0, prepend=False, append=False))
        runs: list[tuple[int, int]] = []
        items: set[int] = set()
        for begin, end in edges.reshape(-1, 2)[edges[1::2] - edges[::2] >= self.shortest].tolist():
            for at, (state, matched) in enumerate(self._walk(ids[begin:end].tolist()), begin + 1):
                start = at
                if matched >= self.window:
                    start, window = at - self.window, state
                    while self.length[self.link[window]] >= self.window:
                        window = self.link[window]
                    items |= self.items[window]
                near = self.near[state]
                while near > 0:
                    for size, whole in self.whole[near].items():
                        if size <= matched:
                            start = min(start, at - size)
                            items |= whole
                    near = self.near[self.link[near]]
                if start < at:
                    while runs and runs[-1][1] >= start:
                        start = min(start, runs.pop()[0])
                    runs.append((start, at))
        return runs, items


def _char_spans(text: str, runs: list[tuple[int, int]]) -> list[dict[str, int]]:
    """Code-point spans of runs of words."""
    if not runs:
        return []
    at = [m.span() for m in _WORD.finditer(text)]
    return [{"start": at[a][0], "end": at[b - 1][1]} for a, b in runs]


def _shared_automaton(benchmark: DataFrame, item_col: str, text_col: str, window: int) -> Broadcast[ItemAutomaton]:
    """The automaton of all items with an id, for every task. Test sets are small and do not grow with the corpus."""
    rows = benchmark.select(item_col, text_col).where(F.col(item_col).isNotNull()).toLocalIterator()
    return benchmark.sparkSession.sparkContext.broadcast(ItemAutomaton([(r[0], r[1]) for r in rows], window))


def contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = 13,
    min_hit: int = 1,
    min_share: float = 0.05,
) -> DataFrame:
    """Which words of each document stand in a benchmark item.

    Returns per row of ``docs``: the id, ``n_words``, ``n_hit`` (words inside a
    shared window), ``items`` (benchmark ids, ascending), ``contaminated`` (at
    least ``min_hit`` hit words that make up ``min_share`` of all), and
    ``spans``, the hit passages as code points.

    NULL and wordless texts have no words and no hits, as documents and as
    items; repeated rows are judged each for itself.
    """
    automaton = _shared_automaton(benchmark, item_col, item_text_col, window)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = automaton.value
        for batch in batches:
            out = []
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py() or ""
                words = words_of(text)
                runs, found = known.hits(words) if words else ([], set())
                n_hit = sum(b - a for a, b in runs)
                bad = bool(n_hit) and n_hit >= min_hit and n_hit / len(words) >= min_share
                out.append((key, len(words), n_hit, sorted(found), bad, _char_spans(text, runs)))
            types = (pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.bool_(), pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))
            columns = list(zip(*out)) or [()] * len(types)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["id", "n_words", "n_hit", "items", "contaminated", "spans"])

    rows = docs.select(F.col(id_col).cast("long"), F.col(text_col))
    return rows.mapInArrow(judge, REPORT_SCHEMA).withColumnRenamed("id", id_col)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """``docs`` without contaminated documents; all others stay as they are.

    Rows that repeat an id go together; rows without an id stay.
    """
    bad = contamination(docs, benchmark, id_col=id_col, **options).where("contaminated")
    return docs.alias("docs").join(bad.alias("bad"), F.col(f"docs.{id_col}") == F.col(f"bad.{id_col}"), "left_anti")


def cut_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = 13,
    longest: int = 12,
    max_share: float = 0.3,
) -> DataFrame:
    """``docs`` with benchmark passages cut out of their texts.

    A passage is a run of words that windows of benchmark items cover without a
    gap. Passages of more than ``longest`` words go. A document goes as a whole
    if more than ``max_share`` of its words stand in passages of any length.

    All other rows stay, repeated ones and those without text included, and so
    do all other columns, whatever their names. One pass, without a shuffle.
    """
    automaton = _shared_automaton(benchmark, item_col, item_text_col, window)
    column = docs.columns.index(text_col)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = automaton.value
        for batch in batches:
            stays, texts = [], []
            for value in batch.column(column):
                text = value.as_py()
                words = words_of(text or "")
                runs = known.hits(words)[0] if words else []
                stays.append(sum(b - a for a, b in runs) <= max_share * len(words))
                for span in reversed(_char_spans(text, [(a, b) for a, b in runs if b - a > longest]) if stays[-1] else []):
                    text = text[: span["start"]] + text[span["end"] :]
                texts.append(text)
            cleaned = batch.set_column(column, batch.schema.field(column), pa.array(texts, batch.schema.field(column).type))
            yield cleaned.filter(pa.array(stays, pa.bool_()))

    return docs.mapInArrow(cut, docs.schema)
