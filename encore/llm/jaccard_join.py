"""Near-duplicate documents by a chosen-path join on word shingles.

Each distinct shingle set is represented by min-hash tokens. A run of the join
starts with all sets in one node and splits nodes by tokens that are drawn for
the node: sets that share a drawn token move on together. Small nodes are
compared in full. A large node whose sets are mostly alike is one group; any
other is split again until its nodes are small. One run finds a similar pair
with a fair chance; repeated runs bring the chance to the target recall. Links
found by comparing tokens only gather sets into loose groups. Inside a group,
all pairs are then compared on the full shingle sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.components import components
from encore.llm.hashing import mixed
from encore.llm.shingles import shingle_set, sketch
from encore.llm.staging import staged

TOKENS = 128
#: A node with more sets than this is split further.
NODE_LIMIT = 128
#: A large node is one group if this share of its sets is like one of them.
DENSE = 0.5
#: Sets and shingles in a block of texts that are compared at once, and shingles looked at in one step.
BLOCK = 512
BLOCK_SHINGLES = 4_000_000
COLUMNS = 4096
_MAX = float(1 << 64)


def _sketches(width: int):
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, tokens = [], []
            for text in batch.column(1):
                shingles = shingle_set(text.as_py(), width)
                keys.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                tokens.append(sketch(shingles, TOKENS).tobytes())
            both = np.frombuffer(b"".join(keys), dtype="<i8").reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(both[:, 0]), pa.array(both[:, 1]), pa.array(tokens, pa.binary())], names=["id", "k1", "k2", "tokens"]
            )

    return of


def _drawn(path: np.uint64, similarity: float) -> np.ndarray:
    """Token positions drawn for a node: each with a chance of 1 / (similarity * TOKENS)."""
    chance = mixed(path + np.arange(1, TOKENS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return np.flatnonzero(chance < np.uint64(_MAX / (similarity * TOKENS)))


def _matrix(tokens: pa.Array) -> np.ndarray:
    """One row of tokens per set."""
    return np.frombuffer(b"".join(tokens.to_pylist()), dtype=np.uint32).reshape(-1, TOKENS)


def _child(path: np.uint64, at: int, tokens: np.ndarray) -> np.ndarray:
    """The nodes below ``path`` that sets with these tokens at position ``at`` move on to."""
    return mixed((tokens.astype(np.uint64) << np.uint64(8) | np.uint64(at)) ^ path).view(np.int64)


def _first_nodes(similarity: float, runs: int):
    """Nodes below the roots of all runs: (path, id)."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        drawn = [(root, at) for root in mixed(np.arange(runs, dtype=np.uint64) + np.uint64(77)) for at in _drawn(root, similarity)]
        for batch in batches:
            tokens = _matrix(batch.column(1))
            for root, at in drawn:
                yield pa.RecordBatch.from_arrays([pa.array(_child(root, at, tokens[:, at])), batch.column(0)], names=["path", "id"])

    return split


def _next_nodes(similarity: float):
    """Nodes below those of the rows (path, id, tokens), in the same columns."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        drawn: dict[np.uint64, np.ndarray] = {}
        for batch in batches:
            paths, tokens = batch.column(0).to_numpy(), _matrix(batch.column(2))
            order = np.argsort(paths, kind="stable")
            node, row = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for rows in np.split(order, np.flatnonzero(np.diff(paths[order])) + 1) if len(order) else []:
                path = paths[rows[:1]].view(np.uint64)[0]
                if path not in drawn:
                    drawn[path] = _drawn(path, similarity)
                for at in drawn[path]:
                    node.append(_child(path, at, tokens[rows, at]))
                    row.append(rows)
            moved = batch.take(pa.array(np.concatenate(row)))
            yield moved.set_column(0, "path", pa.array(np.concatenate(node)))

    return split


def _like_pivot(least: float):
    """Whether the sets of the rows (path, tokens, pivot tokens) are like the pivot: (path, alike)."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alike = (_matrix(batch.column(1)) == _matrix(batch.column(2))).mean(axis=1) >= least
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(alike.astype(np.int32))], names=["path", "alike"])

    return compare


def _group_starts(alike: np.ndarray) -> np.ndarray:
    """For each row of a symmetric yes/no matrix, the first row that it is linked with, directly or through others."""
    start = np.full(len(alike), -1)
    for first in range(len(alike)):
        if start[first] < 0:
            start[first], reached = first, [first]
            while len(reached):
                new = np.flatnonzero(alike[reached].any(axis=0) & (start < 0))
                start[new], reached = first, new
    return start


def _linked(least: float):
    """Links (a, b) that hold together the sets of each node whose tokens agree often enough (rows come sorted by path)."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: tuple | None = None
        for batch in _with_last(batches):
            if batch is not None and batch.num_rows:
                part = (batch.column(0).to_numpy(), batch.column(1).to_numpy(), _matrix(batch.column(2)))
                held = part if held is None else tuple(np.concatenate([a, b]) for a, b in zip(held, part))
            if held is None:
                continue
            path, ids, tokens = held
            ends = [*(np.flatnonzero(np.diff(path)) + 1).tolist(), *([len(path)] if batch is None else [])]
            at, out_a, out_b = 0, [], []
            for end in ends:
                own, of = ids[at:end], tokens[at:end]
                if len(own) == 2:
                    if (of[0] == of[1]).mean() >= least:
                        out_a.append(own[:1]), out_b.append(own[1:])
                elif len(own) > 2:
                    start = _group_starts(np.stack([(of == row).mean(axis=1) >= least for row in of]))
                    others = start != np.arange(len(own))
                    out_a.append(own[start[others]]), out_b.append(own[others])
                at = end
            held = tuple(x[at:] for x in held)
            columns = [pa.array(np.concatenate(out) if out else [], pa.int64()) for out in (out_a, out_b)]
            yield pa.RecordBatch.from_arrays(columns, names=["a", "b"])

    return compare


def _with_last(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def _loose_links(sets: DataFrame, similarity: float, runs: int) -> DataFrame:
    """Links (a, b) that join all sets which may be as similar as ``similarity`` asks into one group.

    A group may hold sets that are less similar, but no similar pair of a node
    is parted, unless their sketches agree too little: one case in 4,000 at the
    threshold. Sets that share much text with many others but are not similar
    to them part with each split.
    """
    least = similarity - 3.5 * (similarity * (1 - similarity) / TOKENS) ** 0.5

    def shared(level: DataFrame) -> DataFrame:
        sizes = level.groupBy("path").agg(F.count("*").alias("n"))
        return level.join(sizes.where("n > 1"), "path")

    tokens = sets.select("id", "tokens")
    roots = staged(tokens.mapInArrow(_first_nodes(similarity, runs), "path long, id long"), "paths")
    nodes = staged(shared(roots).join(tokens.hint("merge"), "id"), "nodes")
    small, links = [nodes.where(F.col("n") <= NODE_LIMIT)], []
    while not (large := nodes.where(F.col("n") > NODE_LIMIT).select("path", "id", "tokens")).isEmpty():
        pivots = large.groupBy("path").agg(F.min_by(F.struct("id", "tokens"), F.xxhash64("path", "id")).alias("pivot"))
        pairs = large.join(pivots, "path").select("path", "tokens", F.col("pivot.tokens").alias("pivot_tokens"))
        alike = pairs.mapInArrow(_like_pivot(least), "path long, alike int").groupBy("path").agg(F.avg("alike").alias("share"))
        dense = staged(alike.where(F.col("share") >= DENSE).join(pivots, "path").select("path", F.col("pivot.id").alias("a")), "dense-nodes")
        links.append(large.join(dense, "path").select("a", F.col("id").alias("b")).where("a != b"))
        rest = large.join(dense, "path", "left_anti")
        level = staged(rest.mapInArrow(_next_nodes(similarity), "path long, id long, tokens binary"), "paths")
        nodes = staged(shared(level), "nodes")
        small.append(nodes.where(F.col("n") <= NODE_LIMIT))
    rows = reduce(DataFrame.unionByName, small).select("path", "id", "tokens").repartition("path").sortWithinPartitions("path", "id")
    return reduce(DataFrame.unionByName, links, rows.mapInArrow(_linked(least), "a long, b long")).distinct()


def _sets_of(width: int):
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text.as_py(), width).view(np.int64) for text in batch.column(1)]
            ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
            flat = pa.array(np.concatenate(sets)) if sets else pa.array([], pa.int64())
            lists = pa.ListArray.from_arrays(pa.array(ends), flat)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.diff(ends)), lists], names=["id", "size", "shingles"])

    return of


def _shared_counts(sets: pa.ListArray, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Number of shingles that each set of ``first`` shares with each set of ``second``."""
    owner = np.repeat(np.arange(len(sets)), np.diff(sets.offsets.to_numpy()))
    _, code, times = np.unique(sets.flatten().to_numpy(), return_inverse=True, return_counts=True)
    common = times[code] > 1
    order = np.argsort(code[common], kind="stable")
    owner, code = owner[common][order], code[common][order]
    code = np.cumsum(np.diff(code, prepend=code[:1]) != 0)
    total = np.zeros((len(first), len(second)))
    for at in range(0, int(code[-1]) + 1 if len(code) else 0, COLUMNS):
        low, high = np.searchsorted(code, [at, at + COLUMNS])
        has = np.zeros((len(sets), min(COLUMNS, int(code[-1]) + 1 - at)), dtype=np.float32)
        has[owner[low:high], code[low:high] - at] = 1
        total += has[first] @ has[second].T
    return total


def _verified(similarity: float):
    """Compare the full sets of two blocks of a group, or of one with itself (rows come sorted by group, i, j and id).

    Returns for each set with a similar one how many it has here (``links``) and
    the least id that it is linked with, directly or through others (``least``).
    """

    def of_blocks(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        ids, block = rows.column(3).to_numpy(), rows.column(4).to_numpy()
        sets = rows.column(5)
        size = np.diff(sets.offsets.to_numpy())
        i, j = rows.column(1)[0].as_py(), rows.column(2)[0].as_py()
        first, second = np.flatnonzero(block == i), np.flatnonzero(block == j)
        both = _shared_counts(sets, first, second)
        alike = np.zeros((len(ids), len(ids)), dtype=bool)
        alike[np.ix_(first, second)] = both >= similarity * (size[first][:, None] + size[second] - both)
        alike |= alike.T
        np.fill_diagonal(alike, False)
        links = alike.sum(axis=1)
        found = links > 0
        return ids[found], links[found], ids[_group_starts(alike)][found]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        last = None
        for batch in _with_last(batches):
            ready = []
            if batch is None:
                ready += [held] if held else []
            elif batch.num_rows:
                keys = np.stack([batch.column(k).to_numpy() for k in range(3)], axis=1)
                cuts = [0, *(np.flatnonzero((np.diff(keys, axis=0) != 0).any(axis=1)) + 1).tolist(), len(keys)]
                for at, end in zip(cuts, cuts[1:]):
                    key = tuple(keys[at])
                    if held and key != last:
                        ready.append(held)
                        held = []
                    held.append(batch.slice(at, end - at))
                    last = key
            out = [of_blocks(pa.concat_batches(parts) if len(parts) > 1 else parts[0]) for parts in ready]
            columns = [pa.array(np.concatenate(c), pa.int64()) for c in zip(*out)] or [pa.array([], pa.int64())] * 3
            yield pa.RecordBatch.from_arrays(columns, names=["text_id", "links", "least"])

    return compare


def _exact_links(groups: DataFrame, shingles: DataFrame, similarity: float) -> DataFrame:
    """All similar pairs inside each group, as counts per text and block pair: (text_id, links, least).

    Groups (``node``, ``component``) larger than a block are compared block by
    block in separate tasks, so that no task and no table holds all their pairs.
    """
    n = F.ceil(F.greatest(F.count("*") / BLOCK, F.sum("size") / BLOCK_SHINGLES)).cast("long")
    sizes = shingles.select(F.col("id").alias("node"), "size")
    blocks = groups.join(sizes, "node").groupBy("component").agg(F.greatest(n, F.lit(1)).alias("n"))
    block = F.pmod(F.xxhash64("node"), F.col("n")).alias("block")
    placed = groups.join(blocks, "component").select(F.col("node").alias("id"), "component", "n", block)
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1)).alias("other")
    pairs = placed.select("id", "component", "block", other).select(
        "component", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "id", "block"
    )
    rows = pairs.join(shingles.hint("merge"), "id").select("component", "i", "j", "id", "block", "shingles")
    rows = rows.repartition("component", "i", "j").sortWithinPartitions("component", "i", "j", "id")
    return rows.mapInArrow(_verified(similarity), "text_id long, links long, least long")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, similarity: float = 0.8, runs: int = 12
) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles have a Jaccard similarity of ``similarity`` or more.

    Returns one row per row of ``docs``: the id, ``text_id`` (smallest id with
    the same shingle set), ``class_id`` (smallest id of all documents linked
    with it, directly or through others) and ``n_links``: how many different
    texts are similar to its text, plus its copies.

    A NULL text and a row without an id are alone. Empty texts are copies of
    each other. Rows that repeat an id count as one document; should their texts
    differ, one of them speaks for all. With 12 runs a pair at the threshold is found with a
    chance of over 99 %, more similar ones almost surely.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    known = rows.where("id IS NOT NULL AND text IS NOT NULL")
    sketches = staged(known.mapInArrow(_sketches(width), "id long, k1 long, k2 long, tokens binary"), "sketches")
    keys = sketches.groupBy("id").agg(F.min("k1").alias("k1"), F.min_by("k2", "k1").alias("k2"))
    texts = keys.groupBy("k1", "k2").agg(F.min("id").alias("text_id"), F.count("*").alias("copies"))
    member = staged(keys.join(texts, ["k1", "k2"]).select("id", "text_id", "copies"), "text-copies")
    # Joins that move texts, sketches or sets are hinted, so that their plan is the same for any amount of links.
    first = member.where("id = text_id").select("id").hint("merge")
    sets = staged(sketches.select("id", "tokens").join(first, "id", "left_semi").dropDuplicates(["id"]), "sets")

    loose = components(_loose_links(sets, similarity, runs))
    linked = loose.select(F.col("node").alias("id")).hint("merge")
    of_linked = known.join(linked, "id", "left_semi").dropDuplicates(["id"])
    shingles = staged(of_linked.mapInArrow(_sets_of(width), "id long, size int, shingles array<bigint>"), "shingles")
    counts = staged(_exact_links(loose, shingles, similarity), "verified-links")

    degree = counts.groupBy("text_id").agg(F.sum("links").alias("links"))
    links = counts.where("text_id > least").select(F.col("text_id").alias("a"), F.col("least").alias("b"))
    group = components(links).select(F.col("node").alias("text_id"), "component")
    of_text = group.join(degree, "text_id")
    return (
        rows.select("id").join(member, "id", "left").withColumn("text_id", F.coalesce("text_id", "id")).join(of_text, "text_id", "left")
        .select(
            F.col("id").alias(id_col), "text_id", F.coalesce("component", "text_id").alias("class_id"),
            (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
        )
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """``docs`` with one document of each group: the one with the smallest id.

    Rows that repeat an id stay or go together; rows without an id stay.
    """
    gone = near_duplicates(docs, id_col=id_col, **options).where(F.col(id_col) != F.col("class_id"))
    return docs.alias("docs").join(gone.alias("gone"), F.col(f"docs.{id_col}") == F.col(f"gone.{id_col}"), "left_anti")
