"""Filters on documents with odd rows and columns of any name, and the classifier on held-out labels."""

from __future__ import annotations

from pyspark.sql import functions as F

from encore.llm.decontamination import cut_contaminated, drop_contaminated
from encore.llm.jaccard_join import drop_near_duplicates
from encore.llm.mixing import take_mix
from encore.llm.quality import drop_low_quality, train
from encore.llm.queries import table, text_quality

from tests.llm.rows import words

SCHEMA = "doc_id long, text string, source string, _id string, _bad string, _kept string, _n string, label string, id string"


def _docs(spark):
    texts = [words(60, 1), words(60, 1) + " end", words(50, 2), None, "", words(40, 3)]
    rows = [(i, t, "a", *"uvwxyz") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[2], (None, words(30, 9), None, *"uvwxyz")], SCHEMA)  # one row twice, one without an id


def _ids(df):
    assert df.columns == [c.split()[0] for c in SCHEMA.split(", ")]
    return sorted((r["doc_id"] for r in df.collect()), key=str)


def test_filters_account_for_every_row(spark):
    docs = _docs(spark)
    everything = _ids(docs)
    item = spark.createDataFrame([(1, words(40, 3))], "item_id long, text string")
    assert _ids(drop_contaminated(docs, item)) == [i for i in everything if i != 5]
    model = train(docs, spark.createDataFrame([(0, 1), (2, 0)], "doc_id long, quality int"))
    assert set(everything) - set(_ids(drop_low_quality(docs, model, threshold=0.0))) == set()
    assert _ids(drop_low_quality(docs, model, threshold=1.1)) == [None]
    assert None in _ids(take_mix(docs))
    left = _ids(drop_near_duplicates(docs))
    assert left.count(None) == 1 and 0 in left and 1 not in left and {2, 5} <= set(left)


def test_held_out_documents_are_told_apart(spark, sf_dir):
    scored = text_quality(spark, sf_dir).where("held_out").join(table(spark, sf_dir, "labels"), "doc_id")
    rows = scored.where(F.col("quality").isNotNull()).select("quality", "score").collect()
    good, poor = ([r["score"] for r in rows if r["quality"] == label] for label in (1, 0))
    pairs = [(a > b) + (a == b) / 2 for a in good for b in poor]
    assert sum(pairs) / len(pairs) > 0.9


def test_benchmark_passages_are_cut_out(spark):
    item, short = words(40, 3), "only three words"
    own, tail = words(100, 11, 10**6), words(100, 12, 10**6)
    texts = [
        f"{own}. {item.upper()}! {tail}",  # a passage in a longer text
        f"{own} {short} {tail}",  # a short item stays
        f"{words(20, 13, 10**6)} {item}",  # mostly benchmark text
        own, None, "", "?!",
    ]
    docs = spark.createDataFrame([(i, t, "a", *"uvwxyz", None) for i, t in enumerate([*texts, texts[0]])], SCHEMA.replace(", id string", ", id string, more string"))
    items = spark.createDataFrame([(1, item), (2, short), (3, None), (None, own)], "item_id long, text string")
    got = cut_contaminated(docs, items)
    assert got.schema == docs.schema
    rows = {r["doc_id"]: r["text"] for r in got.collect()}
    assert rows == {0: f"{own}. ! {tail}", 7: f"{own}. ! {tail}", **{i: texts[i] for i in (1, 3, 4, 5, 6)}}
    assert cut_contaminated(docs.limit(0), items).count() == 0
    assert cut_contaminated(docs, items.limit(0)).count() == docs.count()
