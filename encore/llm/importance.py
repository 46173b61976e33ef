"""Choosing documents that resemble target texts, by importance resampling.

Texts become counts of hashed features, the runs of consecutive words. A
feature's bucket is the CRC-32 of its text. Each distinct word of a block of
texts is entered once into an Aho-Corasick automaton, between two spaces, with
its CRC-32 and length. One scan of a text then yields the payloads of its words in
order, and the CRC-32 of a longer run follows from the payloads of its words.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import chain
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.blocks import text_blocks
from encore.llm.shingles import FOLD
from encore.llm.staging import staged

#: Bytes of text that share one automaton.
BLOCK_BYTES = 1 << 22
SCORED_SCHEMA = "id long, n_words long, n_features long, weight long"


def _moved(images: np.ndarray, crc: np.ndarray) -> np.ndarray:
    """A linear map of 32-bit values, given by the image of each bit."""
    out = np.zeros_like(crc)
    for bit, image in enumerate(images):
        out ^= image * ((crc >> np.uint32(bit)) & np.uint32(1))
    return out


def _bit_images() -> np.ndarray:
    """What one more zero byte makes of each bit of a CRC-32."""
    images = np.uint32(1) << np.arange(32, dtype=np.uint32)
    for _ in range(8):
        images = (images >> np.uint32(1)) ^ (np.uint32(0xEDB88320) * (images & np.uint32(1)))
    return images


def joined_crc(first: np.ndarray, second: np.ndarray, size: np.ndarray) -> np.ndarray:
    """CRC-32 of two joined strings from those of both and the second's ``size`` in bytes."""
    images, size = _bit_images(), size.copy()
    while size.any():
        first = np.where(size & 1, _moved(images, first), first)
        images, size = _moved(images, images), size >> 1
    return first ^ second


def _word_payloads(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """CRC-32 and length of every word of all texts in a row, and how many words each text has."""
    known = ahocorasick.Automaton()
    for word in set(chain.from_iterable(map(str.split, texts))):
        data = word.encode("utf-8", "surrogatepass")
        known.add_word(f" {word} ", len(data) << 32 | zlib.crc32(data))
    if not len(known):
        return np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(len(texts), np.int64)
    known.make_automaton()
    payloads: list[int] = []
    ends = []
    for text in texts:
        payloads.extend(map(itemgetter(1), known.iter(f" {text} ")))
        ends.append(len(payloads))
    packed = np.array(payloads, dtype=np.int64)
    return packed.astype(np.uint32), packed >> 32, np.diff(ends, prepend=0)


def features(texts: list[str | None], longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """CRC-32 of every run of 1 to ``longest`` words, each run's text (its index), and each text's words.

    Words are lower-cased runs of ASCII letters, digits and non-ASCII
    characters; those of a run are joined by one space.
    """
    folded = [(t or "").encode("utf-8", "surrogatepass").translate(FOLD).decode("utf-8", "surrogatepass") for t in texts]
    crc, size, n_words = _word_payloads(folded)
    text = np.repeat(np.arange(len(texts)), n_words)
    runs, owners = [crc], [text]
    if longest > 1:
        spaced = joined_crc(np.full_like(crc, zlib.crc32(b" ")), crc, size)
    for more in range(1, min(longest, len(crc))):
        run = joined_crc(runs[-1][:-1], spaced[more:], size[more:] + 1)  # also across texts, left out below
        runs.append(run)
        owners.append(np.where(text[:-more] == text[more:], text[:-more], -1))
    inside = np.concatenate(owners) >= 0
    return np.concatenate(runs)[inside], np.concatenate(owners)[inside], n_words


def bucket_counts(docs: DataFrame, text_col: str = "text", buckets: int = 10_000, longest: int = 1) -> np.ndarray:
    """How many features of all texts fall into each bucket.

    Each task sums its own texts first, so at most ``buckets`` rows a task are
    shuffled and at most ``buckets`` rows reach the driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for block in text_blocks(batches, BLOCK_BYTES):
            crc, _, _ = features(block.column(0).to_pylist(), longest)
            total += np.bincount(crc % np.uint32(buckets), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(total[used], pa.int64())], names=["bucket", "n"])

    out = np.zeros(buckets, dtype=np.int64)
    for bucket, n in docs.select(text_col).mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to that in the corpus, rounded down.

    One is added to every count, so an empty bucket has a gain as well.
    """
    size = len(corpus)
    ratio = (target + 1.0) * (corpus.sum() + float(size)) / ((corpus + 1.0) * (target.sum() + float(size)))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def text_weights(docs: DataFrame, gains: np.ndarray, id_col: str = "doc_id", text_col: str = "text", longest: int = 1) -> DataFrame:
    """Per row ``id``, ``n_words``, ``n_features`` and ``weight``, the mean gain of the features, rounded down.

    A text without words weighs 0.
    """
    known = docs.sparkSession.sparkContext.broadcast(gains)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gain = known.value
        for block in text_blocks(batches, BLOCK_BYTES):
            crc, owner, n_words = features(block.column(1).to_pylist(), longest)
            n = np.bincount(owner, minlength=len(n_words))
            total = np.bincount(owner, gain[crc % np.uint32(len(gain))], minlength=len(n_words)).astype(np.int64)
            columns = (block.column(0), n_words, n, total // np.maximum(n, 1))
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["id", "n_words", "n_features", "weight"])

    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(weigh, SCORED_SCHEMA)


def _luck(id_col: Column, seed: int) -> Column:
    """Thousandths of a Gumbel variate that depends on the id and seed only, rounded down."""
    digits = F.substring(F.sha2(F.concat_ws(":", F.lit(str(seed)), id_col.cast("string")), 256), 1, 8)
    share = (F.conv(digits, 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.log(-F.log(share))).cast("long")


def importance_sample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    target_text_col: str = "text",
    buckets: int = 10_000,
    longest: int = 1,
    min_words: int = 20,
    seed: int = 2024,
) -> DataFrame:
    """Draw ``percent`` of the documents, likelier the more they resemble ``target``.

    Returns per row of ``docs`` the id, ``n_features``, ``weight``, ``score``
    (weight plus a random part fixed by id and ``seed``) and ``rank``: 1, 2, 3
    and so on for the drawn ones by falling score and rising id, else NULL. Only
    documents of ``min_words`` words or more can be drawn.

    NULL and wordless texts weigh 0. Rows that repeat an id are drawn each for
    itself; NULL ids come first among ties. An empty target draws at random but
    for the commonness of words.
    """
    gains = bucket_gains(
        bucket_counts(docs, text_col, buckets, longest), bucket_counts(target, target_text_col, buckets, longest)
    )
    weighed = text_weights(docs, gains, id_col, text_col, longest)
    scored = staged(weighed.withColumn("score", F.col("weight") + _luck(F.col("id"), seed)), "importance")
    able = F.col("n_words") >= min_words
    # Scores are whole thousandths within a range set by the logarithm of the counts: few values at any size.
    counts = sorted(scored.where(able).groupBy("score").count().collect(), reverse=True)
    draw = sum(n for _, n in counts) * percent // 100
    places, before = [], 0
    for score, n in counts:
        if before >= draw:
            break
        places.append((score, before))
        before += n
    drawn = able & (F.col("score") >= places[-1][0]) if places else F.lit(False)
    # No score is held by more than one document in 2,000, as the random part spreads equal weights.
    place = F.row_number().over(Window.partitionBy("score").orderBy("id")) + F.col("before")
    ahead = F.broadcast(docs.sparkSession.createDataFrame(places, "score long, before long"))
    ranked = scored.where(drawn).join(ahead, "score").withColumn("rank", place.cast("long"))
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= draw, F.col("rank")))
    columns = [F.col("id").alias(id_col), "n_features", "weight", "score", "rank"]
    return ranked.select(columns).unionByName(scored.where(~drawn).withColumn("rank", F.lit(None).cast("long")).select(columns))
