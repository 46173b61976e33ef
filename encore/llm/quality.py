"""A text quality classifier: averaged subword embeddings under a softmax.

A document's features are its hashed character 4-grams, words and word pairs.
Each has a learned vector; the mean over the document goes through a softmax.
Word pairs are hashed by the difference of the two words' hashes, so a repeated
word gives one feature whatever the word is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.hashing import mixed, word_hashes

CHAR_BUCKETS = 1 << 15
WORD_BUCKETS = 1 << 15
BUCKETS = CHAR_BUCKETS + WORD_BUCKETS
_SPACES = bytes(32 if c in b"\t\n\v\f\r" else c for c in range(256))


def features(text: str | None) -> list[np.ndarray]:
    """Feature buckets of a whole text: one array for characters and one for words."""
    data = (text or "").encode("utf-8", "surrogatepass").translate(_SPACES)
    raw = np.frombuffer(data, dtype=np.uint8).astype(np.uint32)
    grams = raw[:-3] | raw[1:-2] << 8 | raw[2:-1] << 16 | raw[3:] << 24 if len(raw) > 3 else raw[:0]
    chars = (grams * np.uint32(2654435761)) >> np.uint32(17)
    words = word_hashes(data)
    pairs = mixed(words[1:] - words[:-1] + np.uint64(1))
    both = np.concatenate([words, pairs]) >> np.uint64(49)
    return [chars.astype(np.int32), both.astype(np.int32) + CHAR_BUCKETS]


@dataclass
class QualityModel:
    """What training learned, folded into one number per feature bucket."""

    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        """Probability that the text is of quality 1."""
        logit = self.bias + sum(float(self.weights[part].mean()) for part in features(text) if len(part))
        return float(1 / (1 + np.exp(-np.clip(logit, -30, 30))))


def _sparse_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for label, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            buckets, shares = [], []
            for part in features(text.as_py()):
                bucket, n = np.unique(part, return_counts=True)
                buckets.append(bucket)
                shares.append(n / max(len(part), 1))
            rows.append((label, np.concatenate(buckets).astype("<i4").tobytes(), np.concatenate(shares).astype("<f4").tobytes()))
        columns = list(zip(*rows)) or [(), (), ()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.binary(), pa.binary()))], names=["label", "buckets", "shares"]
        )


def train(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    sample_per_class: int = 2500,
    size: int = 8,
    epochs: int = 12,
    rate: float = 2.0,
    seed: int = 5,
) -> QualityModel:
    """Fit the classifier on a bounded sample of labelled documents.

    Of each class the ``sample_per_class`` documents with the smallest id hash
    are used, whole. Their features are counted on the executors (at most one
    entry per bucket and document) and the vectors are trained on the driver by
    stochastic gradient descent. Rows with a NULL label are ignored. With no
    labelled document every score is 0.5.
    """
    sample = None
    for label in (0, 1):
        part = labels.where(F.col(label_col) == label).select(F.col(id_col).alias("_id"), F.lit(label).alias("label"))
        part = part.orderBy(F.xxhash64("_id"), "_id").limit(sample_per_class)
        sample = part if sample is None else sample.unionByName(part)
    # The sample has at most two short rows per ``sample_per_class``.
    texts = docs.select(F.col(id_col).alias("_doc"), F.col(text_col).alias("_text"))
    known = texts.join(F.broadcast(sample), F.col("_doc") == F.col("_id")).select("label", "_text")
    rows = known.mapInArrow(_sparse_features, "label int, buckets binary, shares binary").collect()
    data = [(r["label"], np.frombuffer(r["buckets"], "<i4"), np.frombuffer(r["shares"], "<f4")) for r in rows]
    data.sort(key=lambda x: (x[0], len(x[1]), x[1].tobytes()[:64]))  # the order of arrival varies
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.1, (BUCKETS, size)).astype(np.float32)
    out, bias = np.zeros((size, 2), dtype=np.float32), np.zeros(2, dtype=np.float32)
    out += rng.normal(0, 0.3, out.shape)
    for epoch in range(epochs):
        step = np.float32(rate * (1 - epoch / epochs))
        for i in rng.permutation(len(data)):
            label, bucket, share = data[i]
            mean = share @ vectors[bucket]
            logits = mean @ out + bias
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[label] -= 1
            back = out @ error
            out -= np.float32(0.1) * step * np.outer(mean, error)
            bias -= np.float32(0.02) * step * error
            vectors[bucket] -= step * np.float32(10) * share[:, None] * back
    return QualityModel(vectors @ (out[:, 1] - out[:, 0]), float(bias[1] - bias[0]))


def score_quality(
    docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.3
) -> DataFrame:
    """The id, ``score`` (0 to 1) and ``predicted`` (1 from ``threshold``) of every whole text.

    A NULL or empty text has no features; its score comes from the bias alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.score(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], names=["id", "score"])

    rows = docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(judge, "id long, score double")
    return rows.select(F.col("id").alias(id_col), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def drop_low_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", **options) -> DataFrame:
    """``docs`` without the documents that the model rejects.

    Rows that repeat an id go together; rows without an id stay.
    """
    bad = score_quality(docs, model, id_col=id_col, **options).where("predicted = 0")
    return docs.alias("docs").join(bad.alias("bad"), F.col(f"docs.{id_col}") == F.col(f"bad.{id_col}"), "left_anti")
