"""Token ids of whole documents in a compact binary block format.

A dataset is a Parquet table of blocks. A block holds the ids of consecutive
documents, packed by :mod:`encore.llm.simple8b`, with the id and token count of
each document, so a reader decodes a block in a few array operations and can
skip to any document. Shards hold ascending ranges of document ids.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, repeat
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm import simple8b

#: A block is closed once it holds this many ids; it always holds whole documents.
BLOCK_IDS = 1 << 16
#: Distinct words whose ids a task remembers; the memory is emptied when full.
REMEMBERED_WORDS = 700_000

#: A full stop or comma between an ASCII letter and a space.
_MARK = re.compile(r"[.,](?<=[a-zA-Z].)(?=[ \n])")

#: Byte-level vocabularies write each byte as a printable character: itself, or else the next one from 256 on.
_PRINTED = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTE_SIGNS = {b: 256 + i for i, b in enumerate(sorted(set(range(256)) - set(_PRINTED)))}

BLOCK_SCHEMA = "shard int, block int, shard_start long, n_ids long, doc_ids array<bigint>, doc_sizes array<bigint>, payload binary"
DOC_SCHEMA = "shard int, shard_start long, doc_id long, n_tokens long, ids_crc32 long"


class WordEncoder:
    """Token ids of texts, with the ids of each word looked up once.

    Only for byte-level tokenizers that ignore case, drop white space, read a word and the
    full stop or comma after it apart. Texts can then be cut at spaces, and words
    that differ in case or such a mark share an entry.
    """

    def __init__(self, tokenizer_file: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.model = self.tokenizer.model
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self._clear()

    def _clear(self) -> None:
        self.at: dict[str, int] = {"": 0}
        self.ids = np.zeros(0, dtype=np.uint32)
        self.begin = np.zeros(1, dtype=np.int64)
        self.size = np.zeros(1, dtype=np.int64)

    def _words(self, text: str) -> list[str]:
        folded = text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")  # ASCII letters only
        if not any(sign in folded for sign in self.special):  # special tokens are told apart by case
            text = folded
        return _MARK.sub(r" \g<0>", text).replace("\n", " ").split(" ")

    def _learn(self, words: set[str]) -> None:
        # A lower-case word of letters needs no normalising or splitting, so the model can read its bytes directly.
        plain = [w for w in words if w.isalpha() and w.lower() == w and is_normalized("NFC", w)]
        other = list(words.difference(plain))
        read, spell = self.model.tokenize, _BYTE_SIGNS
        found = [[t.id for t in read(w if w.isascii() else w.encode().decode("latin-1").translate(spell))] for w in plain]
        found += [own.ids for own in self.tokenizer.encode_batch_fast(other, add_special_tokens=False)]
        size = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
        self.at.update(zip(plain + other, range(len(self.size), len(self.size) + len(found))))
        self.begin = np.concatenate([self.begin, len(self.ids) + np.cumsum(size) - size])
        self.size = np.concatenate([self.size, size])
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), dtype=np.uint32, count=int(size.sum()))])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each text has."""
        if len(self.at) > REMEMBERED_WORDS:
            self._clear()
        split = [self._words(t) for t in texts]
        said = list(chain.from_iterable(split))
        words = np.fromiter(map(self.at.get, said, repeat(-1)), dtype=np.int64, count=len(said))
        unknown = np.flatnonzero(words < 0).tolist()
        if unknown:
            new = [said[i] for i in unknown]
            self._learn(set(new))
            words[unknown] = list(map(self.at.__getitem__, new))
        size = self.size[words]
        until = np.cumsum(size)
        ids = self.ids[np.repeat(self.begin[words] - until + size, size) + np.arange(until[-1] if len(until) else 0)]
        ends = np.cumsum([len(s) for s in split])
        total = np.concatenate([[0], until])[ends]
        return ids, np.diff(total, prepend=0)


@lru_cache(maxsize=1)
def _encoder(tokenizer_file: str) -> WordEncoder:
    """One encoder for all tasks of a Python worker, so that its memory of words stays warm."""
    return WordEncoder(tokenizer_file)


def _with_end(ids: np.ndarray, sizes: np.ndarray, end_id: int) -> np.ndarray:
    return np.insert(ids, np.cumsum(sizes), end_id)


def _block_writer(tokenizer_file: str, end_id: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard = _encoder(tokenizer_file), TaskContext.get().partitionId()
        block = start = 0
        doc_ids: list[int | None] = []
        sizes: list[int] = []
        parts: list[np.ndarray] = []
        held = 0

        def close() -> pa.RecordBatch:
            row = (shard, block, start, held, doc_ids, sizes, simple8b.encode(np.concatenate(parts)))
            types = (pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary())
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], names=[c.split()[0] for c in BLOCK_SCHEMA.split(", ")])

        for batch in batches:
            keys, texts = batch.column(0), batch.column(1)
            at = 0
            while at < len(texts):  # a few documents at a time, by their length
                upto, chars = at, 0
                while upto < len(texts) and (chars < 4 * BLOCK_IDS):
                    chars += len(texts[upto].as_buffer() or b"") if texts[upto].is_valid else 0
                    upto += 1
                ids, n = encoder.encode([t or "" for t in texts[at:upto].to_pylist()])
                parts.append(_with_end(ids, n, end_id))
                doc_ids += keys[at:upto].to_pylist()
                sizes += (n + 1).tolist()
                held += len(parts[-1])
                at = upto
                if held >= BLOCK_IDS:
                    yield close()
                    block, start, held, doc_ids, sizes, parts = block + 1, start + held, 0, [], [], []
        if doc_ids:
            yield close()

    return write


def write_token_ids(
    docs: DataFrame, path: str, tokenizer_file: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode every whole text and write the ids to ``path`` in ascending id order.

    ``end_id`` follows each document. A NULL or empty text has only that id. Rows
    with a NULL id come first; rows with equal ids are ordered by their text's
    hash. ``tokenizer_file`` must be readable on every executor, and the
    tokenizer must drop white space (see :class:`WordEncoder`).
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    order = ["doc_id", F.xxhash64("text")]
    (
        rows.repartitionByRange(*order).sortWithinPartitions(*order)
        .mapInArrow(_block_writer(tokenizer_file, end_id), BLOCK_SCHEMA)
        .write.parquet(path)
    )


def _read_docs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids = simple8b.decode(row["payload"]).astype("<u4")
            ends = np.cumsum(row["doc_sizes"])
            starts = ends - row["doc_sizes"]
            crc = [zlib.crc32(ids[a:b]) for a, b in zip(starts.tolist(), ends.tolist())]
            n = len(crc)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([row["shard"]] * n, pa.int32()), pa.array(starts + row["shard_start"], pa.int64()),
                    pa.array(row["doc_ids"], pa.int64()), pa.array(row["doc_sizes"], pa.int64()), pa.array(crc, pa.int64()),
                ],
                names=[c.split()[0] for c in DOC_SCHEMA.split(", ")],
            )


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of a written dataset, from its decoded blocks.

    ``start`` counts the ids of all documents before it, ``n_tokens`` its own
    with the end id, and ``ids_crc32`` is the CRC-32 of those ids as
    little-endian unsigned 32-bit integers.
    """
    blocks = spark.read.parquet(path)
    before = (
        blocks.groupBy("shard").agg(F.sum("n_ids").alias("n"))
        .selectExpr("shard", "sum(n) OVER (ORDER BY shard) - n AS before")  # one short row per shard
    )
    return (
        blocks.select("payload", "doc_sizes", "doc_ids", "shard", "shard_start")
        .mapInArrow(_read_docs, DOC_SCHEMA)
        .join(before, "shard")
        .select("doc_id", (F.col("before") + F.col("shard_start")).alias("start"), "n_tokens", "ids_crc32")
    )


def read_token_ids(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of a written dataset with its token ids, end id included."""

    def ids_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ends = np.concatenate([[0], np.cumsum(row["doc_sizes"])]).astype(np.int32)
                ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(simple8b.decode(row["payload"]).astype(np.int64)))
                yield pa.RecordBatch.from_arrays([pa.array(row["doc_ids"], pa.int64()), ids], names=["doc_id", "ids"])

    return spark.read.parquet(path).select("doc_ids", "doc_sizes", "payload").mapInArrow(ids_of, "doc_id long, ids array<bigint>")
