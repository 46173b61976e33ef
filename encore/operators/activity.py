"""What every customer did when: purchases month by month, and scores of recency, frequency and spend."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.dates import month_index
from encore.functions.money import as_money
from encore.operators.basics import customer_ids, invoices
from encore.sources.store import Store

#: Microseconds of a day.
DAY = 86_400_000_000
#: What a score rates, and the width of the bins in which its values are counted first.
SCORED = {"recency": DAY, "frequency": 1, "monetary": 10_000}


def customer_month_history(store: Store) -> DataFrame:
    """One row per buying customer and month, from their first purchase to the latest of anyone.

    Invoices without a customer or date are left out. An invoice without a total
    counts, but adds nothing to the revenue.
    """
    bought = invoices(store).where("customer_id IS NOT NULL AND invoice_date IS NOT NULL")
    months = bought.groupBy("customer_id", month_index(F.col("invoice_date")).alias("bought")).agg(
        F.count("*").alias("n"), F.coalesce(F.sum("total"), F.lit(0)).alias("spent")
    )
    latest = store.invoice.where("customer_id IS NOT NULL").agg(F.max(month_index(F.col("invoice_date")))).scalar()
    # A customer has at most one row per calendar month here. Each is repeated for the months without purchases after it.
    own = Window.partitionBy("customer_id").orderBy("bought")
    filled = months.select(
        "*",
        F.sum("n").over(own).alias("invoices_to_date"),
        as_money(F.sum("spent").over(own)).alias("revenue_to_date"),
        F.lead("bought").over(own).alias("next"),
    ).withColumn("at", F.explode(F.sequence("bought", F.coalesce(F.col("next") - 1, latest))))
    first = F.col("at") == F.col("bought")
    return filled.select(
        "customer_id",
        F.format_string("%04d-%02d", F.floor(F.col("at") / 12), F.col("at") % 12 + 1).alias("month"),
        F.when(first, F.col("n")).otherwise(0).alias("invoices"),
        as_money(F.when(first, F.col("spent")).otherwise(0)).alias("revenue"),
        "invoices_to_date",
        "revenue_to_date",
        (F.col("at") - F.col("bought")).alias("months_since_purchase"),
    )


def _micros(ts: Column) -> Column:
    """Microseconds since 1970 of a ``timestamp_ntz``, whatever the session's time zone."""
    minutes = F.hour(ts) * 60 + F.minute(ts)
    seconds = F.date_part(F.lit("SECOND"), ts) * 1_000_000  # with its fraction
    return F.unix_date(F.to_date(ts)).cast("long") * DAY + minutes.cast("long") * 60_000_000 + seconds.cast("long")


def _score_limits(values: DataFrame, scores: int) -> DataFrame:
    """One row: for each scored figure, the least value that earns each score from 2 on.

    Distinct values are counted, then placed among all others by the customers in
    lower bins and those below in their own bin, so no task sorts all customers.
    """
    counted = values.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("name"), F.col(name).alias("value"), F.floor(F.col(name) / width).alias("bin")) for name, width in SCORED.items()
    ])).alias("v")).groupBy("v.name", "v.bin", "v.value").agg(F.count("*").alias("n"))
    lower = Window.orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = counted.groupBy("name", "bin").agg(F.sum("n").alias("in_bin")).select(
        "name", "bin",
        F.coalesce(F.sum("in_bin").over(lower.partitionBy("name")), F.lit(0)).alias("in_lower_bins"),
        F.sum("in_bin").over(Window.partitionBy("name")).alias("all"),
    )
    inside = F.sum("n").over(Window.partitionBy("name", "bin").orderBy("value").rowsBetween(Window.unboundedPreceding, -1))
    placed = counted.withColumn("inside", F.coalesce(inside, F.lit(0))).join(bins, ["name", "bin"])
    score = 1 + F.floor((F.col("in_lower_bins") + F.col("inside")) * scores / F.col("all"))
    return placed.withColumn("score", score).agg(*[
        F.array(*[F.min(F.when((F.col("name") == name) & (F.col("score") >= s), F.col("value"))) for s in range(2, scores + 1)]).alias(name)
        for name in SCORED
    ])


def customer_rfm_scores(store: Store, scores: int = 5) -> DataFrame:
    """Scores from 1 to ``scores`` (best) of every stored customer's last purchase, invoices and spend.

    A score tells how large a share of the customers has a strictly lower value, so
    equal values share a score. Invoices without a date are left out; a customer
    without any total spent 0.
    """
    buyers = invoices(store).where("invoice_date IS NOT NULL").join(customer_ids(store), "customer_id", "left_semi").groupBy("customer_id").agg(
        F.max("invoice_date").alias("last_purchase"),
        F.count("*").alias("purchase_count"),
        as_money(F.coalesce(F.sum("total"), F.lit(0))).alias("total_spent"),
    )
    values = buyers.withColumns({
        "recency": _micros(F.col("last_purchase")), "frequency": F.col("purchase_count"), "monetary": (F.col("total_spent") * 100).cast("long"),
    })
    limits = _score_limits(values, scores).select(F.struct(*SCORED)).scalar()
    reached = lambda name: F.size(F.filter(F.col("limits")[name], lambda least: F.col(name) >= least))
    return values.withColumn("limits", limits).select(
        "customer_id", "last_purchase", "purchase_count", "total_spent", *[(1 + reached(name)).alias(f"{name}_score") for name in SCORED]
    )


# Reference SQL (DuckDB): purchases of every customer month by month, months without any included.
CUSTOMER_MONTH_HISTORY_SQL = """
WITH i AS (SELECT DISTINCT * FROM invoice WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL),
m AS (SELECT customer_id, date_trunc('month', invoice_date)::DATE AS m, COUNT(*) AS n, coalesce(SUM(total), 0) AS r FROM i GROUP BY ALL),
g AS (SELECT customer_id, unnest(generate_series(MIN(m)::TIMESTAMP, (SELECT MAX(m) FROM m)::TIMESTAMP, INTERVAL 1 MONTH))::DATE AS m FROM m GROUP BY customer_id)
SELECT g.customer_id, strftime(g.m, '%Y-%m') AS month, coalesce(n, 0) AS invoices, coalesce(r, 0) AS revenue,
       SUM(n) OVER w AS invoices_to_date, SUM(r) OVER w AS revenue_to_date,
       date_diff('month', MAX(CASE WHEN n IS NOT NULL THEN g.m END) OVER w, g.m) AS months_since_purchase
FROM g LEFT JOIN m ON m.customer_id = g.customer_id AND m.m = g.m
WINDOW w AS (PARTITION BY g.customer_id ORDER BY g.m)
"""

# Reference SQL (DuckDB): scores from 1 to 5 by the share of customers with a strictly lower value.
CUSTOMER_RFM_SCORES_SQL = """
WITH b AS (SELECT customer_id, MAX(invoice_date) AS l, COUNT(*) AS n, coalesce(SUM(total), 0) AS s
           FROM (SELECT DISTINCT * FROM invoice WHERE invoice_date IS NOT NULL)
           WHERE customer_id IN (SELECT customer_id FROM store_customer) GROUP BY customer_id)
SELECT customer_id, l AS last_purchase, n AS purchase_count, s AS total_spent,
       1 + 5 * (rank() OVER (ORDER BY l) - 1) // COUNT(*) OVER () AS recency_score,
       1 + 5 * (rank() OVER (ORDER BY n) - 1) // COUNT(*) OVER () AS frequency_score,
       1 + 5 * (rank() OVER (ORDER BY s) - 1) // COUNT(*) OVER () AS monetary_score
FROM b
"""
