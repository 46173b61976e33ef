"""Mixing sources to target weights with hash thresholds, without sorting documents.

Every document gets a fixed 60-bit hash. A source's mix is the set of documents
whose hash lies below a threshold, so a larger budget always keeps what a
smaller one took. The threshold is found from histograms of words by hash
bucket: the first histogram covers the whole source, each further one only the
bucket in which the budget runs out.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from encore.llm.staging import staged

HASH_BITS = 60
#: Bits resolved by one histogram: 4096 buckets a source.
ROUND_BITS = 12
ROUNDS = 4


def word_count(text: Column) -> Column:
    """Number of runs of anything but ASCII white space; 0 for NULL."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    return F.coalesce(F.size(words), F.lit(0)).cast("long")


def cycling_weights(sources: Sequence[str | None]) -> list[float]:
    """Weights 1, 2, 3, 1, 2, 3, ... in the order given."""
    return [float(i % 3 + 1) for i in range(len(sources))]


def share_targets(sizes: Sequence[int], weights: Sequence[float], cap: float) -> list[float]:
    """Share the sum of ``sizes`` by weight; no share exceeds ``cap`` times its size.

    What a capped source cannot take is shared again among the others.
    """
    targets = [0.0] * len(sizes)
    open_ = [i for i, size in enumerate(sizes) if size > 0 and weights[i] > 0]
    left = float(sum(sizes))
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if unit * weights[i] > cap * sizes[i]]
        if not full:
            for i in open_:
                targets[i] = unit * weights[i]
            break
        for i in full:
            targets[i] = cap * sizes[i]
            left -= targets[i]
        open_ = [i for i in open_ if i not in set(full)]
    return targets


_PLAN = StructType([
    StructField("_source", StringType()),
    StructField("source_size", LongType()),
    StructField("target", DoubleType()),
    StructField("_copies", IntegerType()),
    StructField("_prefix", LongType()),
    StructField("_left", DoubleType()),
])


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weigh: Callable[[Sequence[str | None]], Sequence[float]] = cycling_weights,
    cap: float = 3.0,
    seed: int = 17,
) -> DataFrame:
    """How many words of each document the mix takes.

    Returns one row per row of ``docs``: the id, ``source``, ``size`` (words),
    ``source_size``, ``target`` (words wanted from its source), ``copies`` (how
    often the document is taken) and ``taken`` (``size * copies``).

    ``weigh`` gets the sources by code point, NULL last, and returns a weight
    for each. A source wanted more than once over is repeated as a whole, at
    most ``cap`` times; the rest of its target is met by a hash threshold.

    A NULL or blank text has size 0. A NULL source is a source of its own.
    Equal ids share a hash, so repeated rows are taken together. An empty table
    gives an empty result. The driver holds one short row per source; nothing
    else leaves the executors.
    """
    rows = staged(
        docs.select(
            F.col(id_col).alias(id_col),
            F.col(source_col).cast("string").alias("source"),
            word_count(F.col(text_col)).alias("size"),
            F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col)), 64 - HASH_BITS).alias("_key"),
        ),
        "mix-sizes",
    )
    spark = docs.sparkSession
    totals = {r["source"]: r["size"] for r in rows.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    sources = sorted((s for s in totals if s is not None)) + ([None] if None in totals else [])
    sizes = [totals[s] for s in sources]
    plan = {}
    for source, size, target in zip(sources, sizes, share_targets(sizes, weigh(sources), cap)):
        copies = int(target // size) if size else 0
        plan[source] = (source, size, target, copies, 0, target - copies * size)

    def joined() -> DataFrame:
        # One row per source, made on the driver just above: small by construction.
        of = F.broadcast(spark.createDataFrame(list(plan.values()), _PLAN))
        return rows.join(of, rows["source"].eqNullSafe(of["_source"]), "left")

    for done in range(1, ROUNDS + 1):
        shift = HASH_BITS - done * ROUND_BITS
        inside = joined().where(F.shiftright("_key", shift + ROUND_BITS) == F.col("_prefix")) if done > 1 else joined()
        histogram = (
            inside.where("_left > 0 AND size > 0")
            .groupBy("source", F.shiftright("_key", shift).alias("cell"))
            .agg(F.sum("size").alias("words"), F.first("_left").alias("left"))
        )
        boundary = histogram.selectExpr(
            "source", "cell", "words", "left",
            "sum(words) OVER (PARTITION BY source ORDER BY cell) AS until",
        ).where("until > left").groupBy("source").agg(
            F.min_by(F.struct("cell", "words", "until"), "cell").alias("at")
        )
        for source, at in boundary.collect():
            name, size, target, copies, _, left = plan[source]
            left -= at["until"] - at["words"]
            last = done == ROUNDS and 2 * left >= at["words"]  # the nearer side of the last cell
            # A budget met at the start of the cell needs no further histogram: its threshold gets the full number of bits.
            bits = 0 if left > 0 else (ROUNDS - done) * ROUND_BITS
            plan[source] = (name, size, target, copies, (at["cell"] + last) << bits, left)
    shift = HASH_BITS - ROUNDS * ROUND_BITS
    below = (F.shiftright("_key", shift) < F.col("_prefix")).cast("int")
    return joined().select(
        id_col, "source", "size", "source_size", "target",
        (F.col("_copies") + below).alias("copies"),
        (F.col("size") * (F.col("_copies") + below)).alias("taken"),
    )


def take_mix(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: each document as many times as the mix takes it.

    Keeps the columns of ``docs``. Rows that repeat an id are each taken as often
    as one of them; rows without an id are taken once. Options are those of
    :func:`mix_sources`.
    """
    key = options.get("id_col", "doc_id")
    taken = mix_sources(docs, **options).where("copies > 0").groupBy(key).agg(F.max("copies").alias("copies"))
    times = taken.select(key, F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("time"))
    known = docs.alias("docs").join(times.alias("times"), F.col(f"docs.{key}") == F.col(f"times.{key}")).select("docs.*")
    return known.unionAll(docs.where(F.col(key).isNull()))
