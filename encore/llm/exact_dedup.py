"""Exact duplicates of whole texts, found with Spark's own functions only.

Equal texts are combined in three steps, each of which groups by the digest and
the full text: within a partition, then by digest and salt, so that a text that
many documents share meets in many tasks, and last the few winners of all salts.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.staging import staged

#: Tasks among which the copies of one text are dealt.
SALTS = 64
#: A text held by at least one document in so many is common; there are at most so many such texts.
COMMON = 1000


def same_text(text: Column) -> Column:
    """The form in which texts are compared: A-Z in lower case, NULL as the empty text."""
    plain = F.octet_length(text) == F.char_length(text)  # ASCII only, where lower() changes A-Z alone
    folded = F.when(plain, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return F.coalesce(folded, F.lit(""))


def _sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def _combined(rows: DataFrame) -> DataFrame:
    """One row per distinct text of ``rows`` (``id, digest, content``): its largest id and its number of rows."""
    salted = rows.withColumn("salt", F.spark_partition_id() % SALTS)  # one partition's copies share a salt
    winners = salted.groupBy("digest", "salt", "content").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
    return winners.repartition("digest").groupBy("digest", "content").agg(
        F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")
    )


def _attached(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """``rows`` with their group's columns, by digest.

    The groups of common texts, at most ``COMMON`` short rows, are broadcast, so
    that no task receives all copies of one text.
    """
    common = F.col("group_size") * COMMON >= groups.agg(F.sum("group_size")).scalar()
    hot = F.broadcast(groups.where(common))
    rest = rows.join(hot.select("digest"), "digest", "left_anti").join(groups.where(~common), "digest")
    return rows.join(hot, "digest").unionByName(rest)


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", digest: Callable[[Column], Column] = _sha256
) -> DataFrame:
    """The group of equal texts of every row of ``docs``.

    Texts are equal when they are identical but for the case of A-Z; NULL counts
    as the empty text. Of equal texts the row with the largest id stays. Returns
    per row: the id, ``keep_id`` (the id that stays), ``group_size``, ``kept``
    and ``digest`` (of the compared text).

    A row without an id stays only if no row of its group has one. Rows that
    repeat both id and text cannot be told apart: each counts in
    ``group_size``, and all are marked alike. Texts that only share a digest
    stay apart, whatever function ``digest`` is.
    """
    content = same_text(F.col(text_col))
    rows = docs.select(F.col(id_col).alias("id"), digest(content).alias("digest"), content.alias("content"))
    groups = staged(_combined(rows).drop("content"), "equal-texts")
    marks = staged(rows.drop("content"), "text-digests")
    several = staged(groups.groupBy("digest").count().where("count > 1").select("digest"), "shared-digests")
    if several.isEmpty():
        found = _attached(marks, groups)
    else:  # different texts with one digest: only these need their texts to find their group
        unclear = rows.join(several, "digest", "left_semi")
        clear = _attached(marks.join(several, "digest", "left_anti"), groups.join(several, "digest", "left_anti"))
        found = clear.unionByName(unclear.join(_combined(unclear), ["digest", "content"]).drop("content"))
    return found.select(
        F.col("id").alias(id_col), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest"
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of ``docs`` for each distinct text, the one with the largest id, with all its columns.

    Of rows that repeat both id and text, any one stays.
    """
    kept = exact_duplicates(docs, id_col, text_col).where("kept").select(F.struct(id_col, "digest").alias("stays")).distinct()
    mark = F.struct(F.col(id_col), _sha256(same_text(F.col(text_col))).alias("digest"))
    marked = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), mark.alias("mark"))
    whole = marked.join(kept, F.col("mark").eqNullSafe(F.col("stays")), "left_semi")
    return whole.groupBy("mark").agg(F.any_value("row").alias("row")).select("row.*")


# Reference SQL (DuckDB): the group of equal texts of every document.
EQUAL_TEXTS_SQL = """
WITH t AS (SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS content
           FROM documents),
g AS (SELECT *, MAX(doc_id) OVER w AS keep_id, COUNT(*) OVER w AS group_size FROM t WINDOW w AS (PARTITION BY content))
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, sha256(content) AS text_sha256 FROM g
"""
