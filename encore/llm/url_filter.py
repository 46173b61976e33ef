"""Judging URLs: host and path rules first, else a logistic regression on character n-grams."""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 14


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; NULL if none does.

    A rule like ``example.org/news/`` fits that host and its subdomains where
    the path starts with ``/news/``.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r), r)):  # later, so longer, rules win
        of, slash, start = rule.partition("/")
        fits = ((host == of) | host.endswith("." + of)) & path.startswith(slash + start)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(rules[rule]).alias("verdict"))).otherwise(found)
    return found


def ngram_buckets(host: str, path: str) -> np.ndarray:
    """Hashed 3- to 5-grams of the host and of the path, kept apart."""
    out = []
    for mark, text in ((b"h", host), (b"p", path)):
        data = b"^" + text.encode("utf-8", "surrogatepass") + b"$"
        for n in (3, 4, 5):
            out += [zlib.crc32(mark + data[i : i + n]) % BUCKETS for i in range(len(data) - n + 1)]
    return np.unique(np.array(out, dtype=np.int64))


@dataclass
class UrlModel:
    """Learned weight of each n-gram bucket."""

    weights: np.ndarray
    bias: float

    def probability(self, host: str, path: str) -> float:
        """How likely the URL is one to block."""
        grams = ngram_buckets(host, path)
        logit = self.bias + self.weights[grams].sum() / max(len(grams), 1) ** 0.5
        return float(1 / (1 + np.exp(-np.clip(logit, -30, 30))))


def train(labelled: DataFrame, url_col: str = "url", block_col: str = "block", epochs: int = 60, decay: float = 1e-4) -> UrlModel:
    """Fit the regression on a small table of URLs labelled 1 (block) or 0 (allow).

    The table is labelled by hand, so it fits on the driver. Rows with a NULL
    label are ignored.
    """
    rows = labelled.where(F.col(block_col).isNotNull()).select(host_of(F.col(url_col)), path_of(F.col(url_col)), block_col).collect()
    data = sorted((host, path, int(block)) for host, path, block in rows)
    grams = [ngram_buckets(host, path) for host, path, _ in data]
    model, order = UrlModel(np.zeros(BUCKETS), 0.0), np.random.default_rng(3)
    for epoch in range(epochs):
        rate = 1.0 / (1 + 0.1 * epoch)
        for i in order.permutation(len(data)):
            error = model.probability(*data[i][:2]) - data[i][2]
            model.weights[grams[i]] -= rate * (error / len(grams[i]) ** 0.5 + decay * model.weights[grams[i]])
            model.bias -= 0.1 * rate * error
    return model


def judge_urls(
    pages: DataFrame, rules: Mapping[str, str], model: UrlModel, id_col: str = "page_id", url_col: str = "url", threshold: float = 0.5
) -> DataFrame:
    """Each row's id, ``host``, ``path``, ``rule``, ``verdict`` and ``block_score``.

    ``rules`` maps host and path prefixes to ``allow`` or ``block``; the longest
    that fits decides. Where none fits, the model does. A NULL URL or one
    without ``://`` has an empty host and path and is judged by the model.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.probability(h, p) for h, p in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.float64())], names=["id", "host", "path", "block_score"])

    parts = pages.select(F.col(id_col).cast("long").alias("id"), host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"))
    scored = parts.mapInArrow(score, "id long, host string, path string, block_score double")
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    by_model = F.when(F.col("block_score") >= threshold, "block").otherwise("allow")
    return scored.withColumn("_rule", rule).select(
        F.col("id").alias(id_col), "host", "path", F.col("_rule.rule").alias("rule"),
        F.coalesce(F.col("_rule.verdict"), by_model).alias("verdict"), "block_score",
    )
