"""The corpus operators with production settings, over the tables of one folder.

Each function takes the session and the folder that holds ``documents.parquet``,
``pages.parquet``, ``labels.parquet``, ``benchmark.parquet`` and
``embeddings.parquet``, and returns its operator's full result as one row per
input row (for searches: per query and rank).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.decontamination import contamination
from encore.llm.exact_dedup import exact_duplicates
from encore.llm.exact_topk import nearest
from encore.llm.html_extraction import extract_text
from encore.llm.importance import importance_sample
from encore.llm.jaccard_join import near_duplicates
from encore.llm.mixing import mix_sources
from encore.llm.quality import QualityModel, score_quality, train
from encore.llm.secret_scan import KINDS, find_secrets
from encore.llm.suffix_dedup import remove_repeats
from encore.llm.token_alignment import alignment_report
from encore.llm.token_output import read_token_index, write_token_ids
from encore.session import run_dir

TOKENIZER = "word_bpe_49k.json"
END_ID = 1
ALIGNED_TOKENIZERS = ("byte_bpe_50k.json", "piece_bpe_32k.model")


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table of the folder."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_file() -> str:
    """The tokenizer in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def _held_out(doc_id: Column) -> Column:
    """One document in five, kept out of training."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def quality_model(spark: SparkSession, root: str, docs: DataFrame) -> QualityModel:
    """The classifier trained on the labelled documents that are not held out."""
    return train(docs, table(spark, root, "labels").where(~_held_out(F.col("doc_id"))))


def text_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score and verdict of every document, and whether it was kept out of training."""
    docs = table(spark, root, "documents")
    return score_quality(docs, quality_model(spark, root, docs)).select(
        "doc_id", _held_out(F.col("doc_id")).alias("held_out"), "score", "predicted"
    )


def page_text(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page and its length."""
    return extract_text(table(spark, root, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def document_links(spark: SparkSession, root: str) -> DataFrame:
    """Group of near duplicates of every document, and how many links it has."""
    return near_duplicates(table(spark, root, "documents"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Bytes of every document that repeat an earlier passage, and a digest of the rest."""
    return remove_repeats(table(spark, root, "documents")).drop("kept")


def equal_texts(spark: SparkSession, root: str) -> DataFrame:
    """The group of equal texts of every document, and which one stays."""
    return exact_duplicates(table(spark, root, "documents")).withColumnRenamed("digest", "text_sha256")


def target_like_draw(spark: SparkSession, root: str) -> DataFrame:
    """A tenth of all documents, drawn by their likeness to the benchmark texts."""
    return importance_sample(table(spark, root, "documents"), table(spark, root, "benchmark"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of all sources takes of every document."""
    return mix_sources(table(spark, root, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in every document, with a digest of their ids."""
    found = contamination(table(spark, root, "documents"), table(spark, root, "benchmark"))
    ids = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(ids, 256).alias("items_sha256"), "contaminated",
    )


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write the token ids of every document and describe them from the files."""
    path = run_dir(spark, "token-ids")
    write_token_ids(table(spark, root, "documents"), path, tokenizer_file(), END_ID)
    return read_token_index(spark, path)


def token_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece tokenizer fit together in every document."""
    folder = os.environ["TOKENIZER_DIR"]
    files = [os.path.join(folder, name) for name in ALIGNED_TOKENIZERS]
    return alignment_report(table(spark, root, "documents"), *files)


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    vectors = table(spark, root, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 100 = 0"), k=10).select(
        "query_id", "rank", "vec_id", "score"
    )


def _span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts and digest of plain ones, and all spans."""
    counts = [_count(F.col("plain"), kind).alias(f"n_{kind}") for kind, *_ in KINDS]
    return find_secrets(table(spark, root, "documents")).select(
        "doc_id", *counts, F.sha2(_span_text(F.col("plain")), 256).alias("base_sha256"), _span_text(F.col("spans")).alias("spans")
    )
