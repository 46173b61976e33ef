"""Small document tables for the tests, odd rows included. All texts are made up."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

DOC_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, label string"


def documents(spark: SparkSession, texts: list[str | None], sources: list[str | None] | None = None) -> DataFrame:
    """A table like ``documents``, with extra columns whose names operators use themselves."""
    sources = sources or ["a"] * len(texts)
    rows = [(i, t, "en", s, len(t or ""), "x", "y") for i, (t, s) in enumerate(zip(texts, sources))]
    return spark.createDataFrame(rows, DOC_SCHEMA)


def words(n: int, seed: int, vocabulary: int = 400) -> str:
    """``n`` random words."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))
