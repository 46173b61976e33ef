"""The whole chain of stages on made-up documents, odd rows included."""

from __future__ import annotations

import os
from collections import Counter

import corpus_pipeline
from encore.session import shared_dir

from tests.llm.rows import words

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _poor(seed: int) -> str:
    return words(60, seed, 10**6).replace("w", "buy now ")


def test_every_document_is_accounted_for(spark, tmp_path):
    texts = {i: words(60, i, 10**6) for i in range(60)} | {i: _poor(i) for i in range(60, 120)}
    item = words(40, 500, 10**6)
    texts |= {200: texts[0] + " end", 201: f"{words(60, 201, 10**6)} {item}", 202: words(3000, 202, 10**6)}
    rows = [(i, t, "en", "a", len(t)) for i, t in texts.items()]
    rows += [rows[1], (None, words(60, 300, 10**6), None, "a", None)]  # one row twice, one without an id
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i < 60)) for i in range(120)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(7, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    runs = os.path.join(shared_dir(spark).removeprefix("file:").rsplit("/", 1)[0], "encore-runs")
    earlier = set(os.listdir(runs)) if os.path.isdir(runs) else set()  # other jobs of this session keep theirs
    left = Counter(r["doc_id"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect())
    assert left == Counter([None, 1, 202, *range(60)])  # each row of the repeated document
    written = set(os.listdir(runs)) - earlier
    assert not [f for f in written if f.startswith(("quality-classifier", "sketches", "source-mixing"))]
    assert [f for f in written if f.startswith("corpus-token-ids")]
