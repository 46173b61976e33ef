"""Removing repeated passages against a table of all earlier passages."""

from __future__ import annotations

import random

from encore.llm import suffix_dedup
from encore.llm.suffix_dedup import remove_repeats

from tests.llm.rows import documents, words


def test_removed_bytes_equal_those_of_a_plain_search(spark):
    rng = random.Random(2)
    passages = [words(40, i) + " é\0" for i in range(6)]
    texts = [None, "", "short", "a" * 250, "a" * 99, "a" * 100, passages[0], passages[0]]
    for i in range(80):
        parts = [words(rng.randrange(30), 100 + i), rng.choice(passages)[rng.randrange(80) :], words(9, i), rng.choice(passages)]
        texts.append("".join(parts))
    got = {r["doc_id"]: r for r in remove_repeats(documents(spark, texts).repartition(6)).collect()}
    seen: set[bytes] = set()
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            window = data[at : at + 100]
            if window in seen:
                gone[at : at + 100] = b"\1" * 100
            seen.add(window)
        row = got[i]
        assert row["kept"] == bytes(b for b, x in zip(data, gone) if not x), i
        assert (row["n_bytes"], row["n_removed"]) == (len(data), sum(gone))
        assert row["n_spans"] == sum(x and not y for x, y in zip(gone, b"\0" + gone))


def test_many_small_runs_and_ranges(spark, monkeypatch):
    texts = [words(60, i % 7) for i in range(50)]
    whole = {r["doc_id"]: r["kept"] for r in remove_repeats(documents(spark, texts)).collect()}
    monkeypatch.setattr(suffix_dedup, "RUN", 2000)
    assert {r["doc_id"]: r["kept"] for r in remove_repeats(documents(spark, texts)).collect()} == whole
    assert remove_repeats(documents(spark, texts).limit(0)).count() == 0


def test_copies_of_a_row_are_one_document_and_rows_without_an_id_stay_whole(spark):
    text = words(60, 1)
    docs = spark.createDataFrame([(1, text, 0), (1, text, 0), (2, text, 1), (None, text, 2)], "doc_id long, text string, part int")
    got = sorted((r["doc_id"] or 0, r["n_removed"]) for r in remove_repeats(docs).collect())
    assert got == [(0, 0), (1, 0), (1, 0), (2, len(text))]
