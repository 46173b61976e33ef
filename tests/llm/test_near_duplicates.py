"""The chosen-path join against comparing all pairs of documents."""

from __future__ import annotations

import random
import re

from encore.llm import jaccard_join
from encore.llm.components import components
from encore.llm.jaccard_join import drop_near_duplicates, near_duplicates

from tests.llm.rows import documents, words


def _edited(text: str, changes: int, seed: int) -> str:
    rng, out = random.Random(seed), text.split()
    for _ in range(changes):
        out[rng.randrange(len(out))] = f"new{rng.randrange(10**6)}"
    return " ".join(out)


def _shingles(text: str) -> frozenset:
    own = re.findall(r"[a-z0-9]+", text.lower())
    return frozenset(tuple(own[i : i + 5]) for i in range(max(1, len(own) - 4))) if own else frozenset([text])


def _classes(texts: list[str | None], similarity: float = 0.8) -> list[int]:
    sets = [None if t is None else _shingles(t) for t in texts]
    parent = list(range(len(texts)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a is not None and b is not None and len(a & b) >= similarity * len(a | b):
                x, y = sorted((root(i), root(j)))
                parent[y] = x
    return [root(i) for i in range(len(texts))]


def test_groups_equal_those_of_all_pairs(spark):
    passage = words(60, 999)
    texts = [None, None, "", "", "!!", "one two", "One, two!", "one two three"]
    for i in range(60):
        base = words(80 + i, i, 10**6)
        texts += [base, base.upper(), *(_edited(base, k, k) for k in (1, 2, 3, 4, 9))]
    texts += [passage + " " + words(100, 5000 + i, 10**6) for i in range(300)]  # share a passage, not similar
    texts += [_edited(words(200, 7777, 10**6), 1 + i % 3, i) for i in range(400)]  # one large group of near copies
    random.Random(4).shuffle(texts)
    rows = {r["doc_id"]: r for r in near_duplicates(documents(spark, texts).repartition(5)).collect()}
    want = _classes(texts)
    assert [rows[i]["class_id"] for i in range(len(texts))] == want
    sizes = {c: want.count(c) for c in set(want)}
    assert all((rows[i]["n_links"] > 0) == (sizes[want[i]] > 1) for i in range(len(texts)))
    kept = drop_near_duplicates(documents(spark, texts))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(want))


def test_pairs_among_documents_of_one_template(spark):
    template = words(300, 31, 10**6)
    texts = []
    for i in range(250):  # most are less similar to each other than asked, each to one other just enough
        own = _edited(template, 5, i)
        texts += [own, _edited(own, 5, 1000 + i)]
    rows = {r["doc_id"]: r for r in near_duplicates(documents(spark, texts)).collect()}
    sets = [_shingles(t) for t in texts]
    links = [sum(len(a & b) >= 0.8 * len(a | b) for b in sets) - 1 for a in sets]
    assert [rows[i]["class_id"] for i in range(len(texts))] == _classes(texts)
    assert [rows[i]["n_links"] for i in range(len(texts))] == links


def test_every_link_of_near_copies_counts(spark, monkeypatch):
    text = words(400, 5, 10**6)
    texts = [_edited(text, 1, i) for i in range(10)] + [_edited(text, 1, 3)]
    assert {r["n_links"] for r in near_duplicates(documents(spark, texts)).collect()} == {9, 10}
    monkeypatch.setattr(jaccard_join, "BLOCK", 3)
    got = {r["doc_id"]: r["n_links"] for r in near_duplicates(documents(spark, texts[:10])).collect()}
    assert got == dict.fromkeys(range(10), 9)


def test_tables_without_links(spark):
    assert near_duplicates(documents(spark, []).limit(0)).count() == 0
    assert [r["class_id"] for r in near_duplicates(documents(spark, [None])).collect()] == [0]


def test_components_of_a_long_chain(spark):
    order = list(range(300))
    random.Random(1).shuffle(order)
    chain = spark.createDataFrame(list(zip(order[:-1], order[1:])) + [(1000, 1001)], "a long, b long")
    got = {r["node"]: r["component"] for r in components(chain).collect()}
    assert got == {**dict.fromkeys(range(300), 0), 1000: 1000, 1001: 1000}


def test_repeated_rows_and_rows_without_an_id(spark):
    text = words(50, 8)
    rows = [(1, text), (1, text), (2, text), (None, text), (None, None), (3, words(50, 9))]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, got), key=str) == [(1, 1, 1, 1), (1, 1, 1, 1), (2, 1, 1, 1), (3, 3, 3, 0), (None, None, None, 0), (None, None, None, 0)]
