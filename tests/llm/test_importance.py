"""Importance resampling against a plain version that counts every feature. All texts are made up."""

from __future__ import annotations

import hashlib
import math
import re
import zlib

import pytest

from encore.llm.importance import features, importance_sample

from tests.llm.rows import documents, words

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _features(text, longest):
    have = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(have[i : i + n]) for n in range(1, longest + 1) for i in range(len(have) - n + 1)]
    return len(have), [zlib.crc32(run.encode()) for run in runs]


TEXTS = [None, "", "?!", "One two-THREE  two", "Été ÉTÉ 日本語 é", words(20_000, 1), "a", "x" * 70_000 + " y", *[words(5 + i, i) for i in range(200)]]


@pytest.mark.parametrize("longest", [1, 2, 4])
def test_runs_have_the_checksum_of_their_text(longest):
    crc, owner, n_words = features(TEXTS, longest)
    for i, text in enumerate(TEXTS):
        n, want = _features(text, longest)
        assert n_words[i] == n
        assert sorted(crc[owner == i].tolist()) == sorted(want)
    assert [len(a) for a in features([], longest)] == [0, 0, 0]


@pytest.mark.parametrize("longest", [1, 2])
def test_draw_equals_a_plain_version(spark, longest):
    target = [words(30, 7), words(3, 8), None, "", "One two"]
    docs = documents(spark, TEXTS).repartition(5)
    got = importance_sample(docs, spark.createDataFrame([(t,) for t in target], "text string"), buckets=500, longest=longest).collect()

    count = lambda texts: [sum(f % 500 == b for f in all_) for all_ in [[f for t in texts for f in _features(t, longest)[1]]] for b in range(500)]
    s, t = count(TEXTS), count(target)
    gain = [math.floor(1000 * math.log((t[b] + 1) * (sum(s) + 500) / ((s[b] + 1) * (sum(t) + 500)))) for b in range(500)]
    want, able = {}, []
    for i, text in enumerate(TEXTS):
        n, own = _features(text, longest)
        weight = sum(gain[f % 500] for f in own) // len(own) if own else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        want[i] = [len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
        if n >= 20:
            able.append(i)
    best = sorted(able, key=lambda i: (-want[i][2], i))[: len(able) // 10]
    for rank, i in enumerate(best, 1):
        want[i][3] = rank
    assert {r["doc_id"]: list(r)[1:] for r in got} == want


def test_documents_like_the_target_are_drawn_more_often(spark):
    docs = documents(spark, [f"{words(40, i)} {words(40, i, 20) if i % 4 == 0 else words(40, i)}" for i in range(2000)])
    target = spark.createDataFrame([(words(5000, 1, 20),)], "text string")
    drawn = [r["doc_id"] for r in importance_sample(docs, target).where("rank IS NOT NULL").collect()]
    assert len(drawn) == 200
    assert sum(i % 4 == 0 for i in drawn) > 80  # 50 by chance


def test_odd_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, words(30, 1))] * 10 + [(5, words(30, 2))] * 10 + [(6, None)], "doc_id long, text string")
    none = docs.limit(0).select("text")
    got = importance_sample(docs, none).collect()
    assert len(got) == 21 and sorted(r["rank"] for r in got if r["rank"]) == [1, 2]
    assert importance_sample(docs.limit(0), docs).count() == 0
    assert importance_sample(docs, docs, percent=0).where("rank IS NOT NULL").count() == 0
