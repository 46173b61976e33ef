"""A merge-on-read upsert table for streaming sinks, in plain Parquet.

Each micro-batch is appended as its own ``batch_id=<n>`` partition, with at
most one row per key.  Readers keep, per key, the row of the highest batch.
Writing a batch is therefore O(batch) however large the table grows, and
replaying a batch after a failure (the sink is called again with the same
id) only adds identical rows that the read collapses, so a restart never
loses or doubles a key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

BATCH = "batch_id"


class UpsertTable:
    """Rows keyed by ``keys`` at ``path``; a later batch replaces a key's earlier row."""

    def __init__(self, path: str, keys: Sequence[str], schema: StructType) -> None:
        self.path = path
        self.keys = list(keys)
        self.schema = schema

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        """Append one micro-batch; within it, one row per key is kept."""
        rows = df.dropDuplicates(self.keys).select(
            *[F.col(f.name).cast(f.dataType) for f in self.schema.fields], F.lit(int(batch_id)).alias(BATCH)
        )
        rows.write.mode("append").partitionBy(BATCH).parquet(self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        """The current table: the row of the latest batch for every key."""
        stored = StructType([*self.schema.fields, StructField(BATCH, LongType(), True)])
        try:
            log = spark.read.schema(stored).parquet(self.path)
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            return spark.createDataFrame([], self.schema)
        cols = [f.name for f in self.schema.fields]
        latest = log.groupBy(*self.keys).agg(F.max_by(F.struct(*cols), F.col(BATCH)).alias("row"))
        return latest.select([F.col(f"row.{c}").alias(c) for c in cols])
