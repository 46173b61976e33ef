"""Estimates with bounded error: distinct buyers, monthly actives, heavy tracks, quantiles.

Distinct counts use HyperLogLog++ sketches (``approx_count_distinct``), which
merge partially on every partition, so no shuffle carries customer ids.
Quantiles use Spark's mergeable percentile sketch.  Heavy tracks are counted
exactly: after the partial aggregate there is one row per (partition, track),
which is already small, and exact counts leave no threshold to guess.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.dates import month_label
from encore.operators.basics import invoices, lines
from encore.sources.store import Store

# Relative standard deviation of the distinct-count sketches: 1%, so the
# allowed 5% error is five standard deviations.
DISTINCT_RSD = 0.01


def approx_distinct_buyers_by_country(store: Store, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct buying customers per billing country (NULL a group)."""
    return (
        store.invoice.where(F.col("customer_id").isNotNull())
        .groupBy("billing_country")
        .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("buyers"))
    )


def approx_monthly_active_customers(store: Store, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct buying customers per calendar month."""
    return (
        store.invoice.where(F.col("customer_id").isNotNull() & F.col("invoice_date").isNotNull())
        .groupBy(month_label(F.col("invoice_date")).alias("month"))
        .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("active_customers"))
    )


def approx_top_tracks(store: Store, min_share: float = 0.01) -> DataFrame:
    """Tracks holding at least ``min_share`` of all distinct invoice lines, with their share."""
    per = lines(store).groupBy("track_id").agg(F.count(F.lit(1)).alias("n"))
    total = per.agg(F.sum("n")).scalar()
    return (
        per.select("track_id", (F.col("n").cast("double") / total.cast("double")).alias("line_share"))
        .where(F.col("line_share") >= min_share)
    )


def approx_invoice_total_quantiles(store: Store, accuracy: int = 1000) -> DataFrame:
    """Estimated median, 90th and 99th percentile invoice total per billing country.

    ``accuracy`` bounds the rank error by ``n / accuracy``.
    """
    q = F.percentile_approx("total", [0.5, 0.9, 0.99], accuracy)
    return (
        invoices(store)
        .where(F.col("total").isNotNull())
        .groupBy("billing_country")
        .agg(q.alias("q"))
        .select(
            "billing_country",
            F.col("q")[0].cast("decimal(10,2)").alias("p50"),
            F.col("q")[1].cast("decimal(10,2)").alias("p90"),
            F.col("q")[2].cast("decimal(10,2)").alias("p99"),
        )
    )


# Exact SQL (DuckDB) that the estimates are checked against.

EXACT_DISTINCT_BUYERS_BY_COUNTRY_SQL = """
SELECT billing_country, CAST(COUNT(DISTINCT customer_id) AS DOUBLE) AS buyers
FROM invoice WHERE customer_id IS NOT NULL GROUP BY billing_country
"""

EXACT_MONTHLY_ACTIVE_CUSTOMERS_SQL = """
SELECT strftime(invoice_date, '%Y-%m') AS month, CAST(COUNT(DISTINCT customer_id) AS DOUBLE) AS active_customers
FROM invoice WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL GROUP BY 1
"""

EXACT_TRACK_SHARES_SQL = """
WITH il AS (SELECT DISTINCT * FROM invoice_line)
SELECT track_id, CAST(COUNT(*) AS DOUBLE) / (SELECT COUNT(*) FROM il) AS line_share
FROM il GROUP BY track_id
"""

INVOICE_TOTALS_SQL = """
SELECT billing_country, total FROM (SELECT DISTINCT * FROM invoice) WHERE total IS NOT NULL
"""
