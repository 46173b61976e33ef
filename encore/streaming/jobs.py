"""Streaming jobs over the store's invoice and line tables.

Sources are read as file streams with the declared schemas.  Ingestion
upserts by id into an :class:`UpsertTable`; running aggregates deduplicate ids
in the state store (RocksDB by default, so state lives on executor disks and
is checkpointed incrementally), aggregate with a partial aggregate before the
state shuffle, and upsert updated groups.  Progress lives in the query's
checkpoint folder, so a restart with the same folders resumes where the last
committed batch ended.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DecimalType, LongType, StringType, StructField, StructType

from encore.functions.dates import month_label
from encore.functions.money import line_revenue
from encore.sources.schemas import SCHEMAS
from encore.streaming.upsert import UpsertTable

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

MONTHLY_SCHEMA = StructType(
    [
        StructField("month", StringType(), True),
        StructField("num_invoices", LongType(), True),
        StructField("total_revenue", DecimalType(38, 2), True),
    ]
)

TRACK_SALES_SCHEMA = StructType(
    [
        StructField("track_id", LongType(), True),
        StructField("units", LongType(), True),
        StructField("revenue", DecimalType(38, 2), True),
        StructField("line_count", LongType(), True),
    ]
)


def table_stream(spark: SparkSession, source: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of one store table read with its declared schema.

    ``source`` is the store folder; the table is ``<source>/<name>.parquet``,
    either a folder of Parquet files or a single file (then the folder is
    watched with a name filter).
    """
    path = os.path.join(source, f"{name}.parquet")
    reader = spark.readStream.format("parquet").schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if os.path.isfile(path):
        return reader.option("pathGlobFilter", f"{name}.parquet").load(source)
    return reader.load(path)


def _use_state_store(spark: SparkSession, provider: str | None) -> None:
    if provider:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", provider)


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def upsert_stream(
    stream: DataFrame, table: UpsertTable, checkpoint: str, available_now: bool = True, output_mode: str = "append"
) -> StreamingQuery:
    """Start a query that upserts every micro-batch of ``stream`` into ``table``."""
    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: table.write_batch(df, batch_id))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def ingest_table(
    spark: SparkSession,
    source: str,
    name: str,
    key: str,
    target: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream a store table into an upsert table keyed by ``key`` and return the table.

    Every arriving row is applied, late or not; a repeated key replaces the
    earlier row.  Runs until the source has been read, then returns.
    """
    table = UpsertTable(target, [key], SCHEMAS[name])
    _run(upsert_stream(table_stream(spark, source, name, max_files_per_trigger), table, checkpoint))
    return table.read(spark)


def monthly_revenue_stream(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    state_store: str | None = ROCKSDB,
) -> DataFrame:
    """Invoice count and header revenue per month from the invoice stream.

    Each invoice id counts once however often it arrives (ids are kept in the
    state store); late invoices update their own month when they arrive.
    """
    _use_state_store(spark, state_store)
    monthly = (
        table_stream(spark, source, "invoice", max_files_per_trigger)
        .where(F.col("invoice_date").isNotNull())
        .dropDuplicates(["invoice_id"])
        .groupBy(month_label(F.col("invoice_date")).alias("month"))
        .agg(F.count(F.lit(1)).alias("num_invoices"), F.sum("total").alias("total_revenue"))
    )
    table = UpsertTable(target, ["month"], MONTHLY_SCHEMA)
    _run(upsert_stream(monthly, table, checkpoint, output_mode="update"))
    return table.read(spark)


def track_sales_stream(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    state_store: str | None = ROCKSDB,
) -> DataFrame:
    """Units, line revenue and line count per track id from the line stream, each line id once.

    Every track id seen in a line counts, known to the catalogue or not;
    revenue is 0 when none of a track's lines has a price.
    """
    _use_state_store(spark, state_store)
    sales = (
        table_stream(spark, source, "invoice_line", max_files_per_trigger)
        .dropDuplicates(["invoice_line_id"])
        .groupBy("track_id")
        .agg(
            F.sum("quantity").cast("bigint").alias("units"),
            F.coalesce(F.sum(line_revenue()), F.lit(0)).alias("revenue"),
            F.count(F.lit(1)).alias("line_count"),
        )
    )
    table = UpsertTable(target, ["track_id"], TRACK_SALES_SCHEMA)
    _run(upsert_stream(sales, table, checkpoint, output_mode="update"))
    return table.read(spark)


# Reference SQL (DuckDB) for the final tables.

INVOICE_STREAM_INGEST_SQL = "SELECT DISTINCT * FROM invoice"
INVOICE_LINE_STREAM_INGEST_SQL = "SELECT DISTINCT * FROM invoice_line"

MONTHLY_REVENUE_STREAM_SQL = """
SELECT strftime(invoice_date, '%Y-%m') AS month, COUNT(*) AS num_invoices, CAST(SUM(total) AS DECIMAL(38,2)) AS total_revenue
FROM (SELECT DISTINCT * FROM invoice) WHERE invoice_date IS NOT NULL GROUP BY 1
"""

TRACK_SALES_STREAM_SQL = """
SELECT track_id, CAST(SUM(quantity) AS BIGINT) AS units,
       CAST(coalesce(SUM(unit_price * quantity), 0) AS DECIMAL(38,2)) AS revenue, COUNT(*) AS line_count
FROM (SELECT DISTINCT * FROM invoice_line) GROUP BY track_id
"""
