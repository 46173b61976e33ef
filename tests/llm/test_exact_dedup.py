"""Exact duplicates against plain grouping of the texts. All texts are made up."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from encore.llm.exact_dedup import EQUAL_TEXTS_SQL, drop_exact_duplicates, exact_duplicates
from encore.llm.queries import equal_texts

from tests.compare import assert_matches_sql, duckdb_views
from tests.llm.rows import documents, words


def _folded(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def _texts():
    rng = random.Random(4)
    long = words(30_000, 1)
    pool = ["", None, "Same words", "same WORDS", "same words ", "Été", "été", "ÉTÉ", "\x00", "İI", long, long.upper(), long + "x"]
    return [rng.choice(pool) if i % 3 else "Hot text" for i in range(300)] + [words(9, i) for i in range(50)]


def _check(got, texts):
    groups = {}
    for i, text in enumerate(texts):
        groups.setdefault(_folded(text), []).append(i)
    assert len(got) == len(texts)
    for row in got:
        own = groups[_folded(texts[row["doc_id"]])]
        assert (row["keep_id"], row["group_size"], row["kept"]) == (max(own), len(own), row["doc_id"] == max(own))


def test_groups_equal_plain_grouping(spark):
    texts = _texts()
    got = exact_duplicates(documents(spark, texts).repartition(7)).collect()
    _check(got, texts)
    for row in got:
        assert row["digest"] == hashlib.sha256(_folded(texts[row["doc_id"]]).encode()).hexdigest()


def test_texts_that_only_share_a_digest_stay_apart(spark):
    texts = _texts()
    first_digit = lambda text: F.substring(F.sha2(text, 256), 1, 1)
    _check(exact_duplicates(documents(spark, texts).repartition(7), digest=first_digit).collect(), texts)


def test_one_whole_row_stays_per_text(spark):
    texts = _texts()
    docs = documents(spark, texts).withColumnsRenamed({"id": "digest", "label": "mark"})
    kept = drop_exact_duplicates(docs.unionByName(docs.where("doc_id % 5 = 0")))  # some rows twice
    assert kept.columns == docs.columns
    last = {_folded(t): i for i, t in enumerate(texts)}
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(last.values())


def test_rows_without_an_id_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a"), (None, "A"), (1, "b"), (None, "b"), (2, None)], "doc_id long, text string")
    got = sorted((tuple(r)[:4] for r in exact_duplicates(docs).collect()), key=repr)
    assert got == [(1, 1, 2, True), (2, 2, 1, True), (None, 1, 2, False), (None, None, 2, True), (None, None, 2, True)]
    left = sorted((tuple(r) for r in drop_exact_duplicates(docs).collect()), key=repr)
    assert len(left) == 3 and left[:2] == [(1, "b"), (2, None)] and left[2][0] is None
    assert exact_duplicates(docs.limit(0)).count() == drop_exact_duplicates(docs.limit(0)).count() == 0


def test_query_matches_sql(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        assert_matches_sql(equal_texts(spark, folder), duckdb_views(folder, ["documents"]), EQUAL_TEXTS_SQL)
