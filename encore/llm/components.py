"""Connected components of a large graph, by rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.staging import staged


def _towards_least(edges: DataFrame, only_smaller: bool) -> DataFrame:
    """Link a node's neighbours to the least of them (``a`` > ``b`` in and out).

    With ``only_smaller``, each node links its smaller neighbours and itself;
    otherwise its larger neighbours.
    """
    pairs = edges if only_smaller else edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = pairs.groupBy("a").agg(F.min("b").alias("least")).select(F.col("a").alias("node"), F.least("a", "least").alias("least"))
    joined = pairs.join(least, pairs["a"] == least["node"])
    if only_smaller:
        moved = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(least.toDF("a", "b"))
    else:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.where("a > b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """Each linked ``node`` with the least node of its ``component``.

    ``edges`` has columns ``a`` and ``b``. Rounds alternate until all nodes
    point straight at their component's least node; their number grows with the
    logarithm of a component's size. Each round is written to the shared folder.
    """
    now = staged(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "links")
    mark = lambda df: df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    before = None
    while (after := mark(now)) != before:
        before = after
        now = staged(_towards_least(_towards_least(now, False), True), "links")
    roots = now.select(F.col("b").alias("node")).distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots.withColumn("component", F.col("node")))
