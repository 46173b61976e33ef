"""Customers who stopped buying or buy less: their traits, and who they are."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.dates import months_before
from encore.functions.money import as_money, percent, rounded_ratio
from encore.operators.basics import invoices, lines, tracks_with_genre
from encore.operators.retention import latest_invoice
from encore.sources.store import Store

#: A customer's mean days between invoices are reported in steps of this many days.
GAP_STEP = 30


def _bought_before(store: Store, months: int) -> DataFrame:
    """Invoices of customers before the cutoff, ``months`` before the latest invoice, and whether the customer lapsed.

    A customer lapsed who has no invoice on or after the cutoff.
    """
    dated = invoices(store).where("customer_id IS NOT NULL AND invoice_date IS NOT NULL").select("invoice_id", "customer_id", "invoice_date")
    cutoff = months_before(latest_invoice(store), months)
    last = dated.groupBy("customer_id").agg((F.max("invoice_date") < cutoff).alias("lapsed"))
    return dated.where(F.col("invoice_date") < cutoff).join(last, "customer_id")


def customer_traits(store: Store, months: int = 6) -> DataFrame:
    """Traits of every stored customer who bought before the cutoff, from those purchases only.

    ``country``; ``first_genres``, the genres of the earliest invoice (ties: smallest
    id), each as a struct; ``basket_size``, units per invoice that has lines;
    ``order_gap``, mean calendar days between invoices in steps of ``GAP_STEP``; and
    ``lapsed``.
    """
    bought = _bought_before(store, months)
    units = lines(store).groupBy("invoice_id").agg(F.sum("quantity").alias("units"))
    day = F.to_date("invoice_date")
    per_customer = bought.join(units, "invoice_id", "left").groupBy("customer_id", "lapsed").agg(
        F.min(F.struct("invoice_date", "invoice_id")).alias("first"),
        F.datediff(F.max(day), F.min(day)).alias("days"),
        (F.count("*") - 1).alias("gaps"),
        rounded_ratio(F.sum("units"), F.count("units"), 0).alias("basket_size"),
    )
    # Only the lines of first invoices meet the catalogue.
    opening = per_customer.select(F.col("first.invoice_id").alias("invoice_id"))
    sold = store.invoice_line.select("invoice_id", "track_id").join(opening, "invoice_id", "left_semi")
    genres = sold.join(tracks_with_genre(store), "track_id").groupBy("invoice_id").agg(F.collect_set(F.struct("genre_name")).alias("first_genres"))
    gap = F.floor(F.try_divide(F.col("days"), F.col("gaps") * GAP_STEP)) * GAP_STEP
    return (
        store.store_customer.select("customer_id", "country")
        .join(per_customer, "customer_id")
        .join(genres, F.col("first.invoice_id") == F.col("invoice_id"), "left")
        .select("customer_id", "country", "first_genres", "basket_size", gap.alias("order_gap"), "lapsed")
    )


def lapsed_customer_traits(store: Store, months: int = 6) -> DataFrame:
    """How many customers with each trait lapsed: one row per ``trait`` and ``trait_value``.

    See :func:`customer_traits`. A customer counts once per value, so those whose
    first invoice holds several genres count in each of them.
    """
    value = lambda trait, column: F.struct(F.lit(trait).alias("trait"), column.cast("string").alias("trait_value"))
    genres = F.transform("first_genres", lambda genre: value("first_genre", genre["genre_name"]))
    traits = F.concat(
        F.array(*[value(name, F.col(name)) for name in ("country", "basket_size", "order_gap")]),
        F.coalesce(genres, F.array(value("first_genre", F.lit(None)))),
    )
    counted = customer_traits(store, months).select(F.explode(traits).alias("t"), "lapsed").groupBy("t.trait", "t.trait_value")
    return counted.agg(F.count("*").alias("customers"), F.count_if("lapsed").alias("lapsed_customers")).withColumn(
        "lapsed_pct", percent(F.col("lapsed_customers"), F.col("customers"))
    )


def period_spending(store: Store, months: int = 6) -> DataFrame:
    """Spending of stored customers in the ``months`` up to the latest invoice and in those before.

    The recent period includes both its ends. Customers with an invoice in
    either period appear; ``bought_before`` says whether they have one in the first.
    """
    latest = latest_invoice(store)
    middle, start = months_before(latest, months), months_before(latest, 2 * months)
    recent = F.col("invoice_date") >= middle
    spent = invoices(store).where(F.col("customer_id").isNotNull() & (F.col("invoice_date") >= start)).groupBy("customer_id").agg(
        as_money(F.coalesce(F.sum(F.when(~recent, F.col("total"))), F.lit(0))).alias("previous_spend"),
        as_money(F.coalesce(F.sum(F.when(recent, F.col("total"))), F.lit(0))).alias("recent_spend"),
        F.bool_or(~recent).alias("bought_before"),
    )
    return store.store_customer.select("customer_id", "country", "support_rep_id").join(spent, "customer_id")


def reduced_spending(spending: DataFrame) -> DataFrame:
    """Customers of :func:`period_spending` who spent less than before, those who stopped buying included."""
    decline = F.col("previous_spend") - F.col("recent_spend")
    return spending.where(decline > 0).select(
        "customer_id", "country", "support_rep_id", "previous_spend", "recent_spend",
        as_money(decline).alias("decline"), percent(decline, F.col("previous_spend")).alias("decline_pct"),
    )


def reduced_spending_by_country(spending: DataFrame) -> DataFrame:
    """Per country, the first period's buyers and how many of them spend less now."""
    return spending.where("bought_before").groupBy("country").agg(
        F.count("*").alias("previous_buyers"), F.count_if(F.col("recent_spend") < F.col("previous_spend")).alias("spending_less")
    ).withColumn("spending_less_pct", percent(F.col("spending_less"), F.col("previous_buyers")))


# Reference SQL (DuckDB): lapsed share by country, first genres, basket size and gap between orders.
LAPSED_CUSTOMER_TRAITS_SQL = """
WITH i AS (SELECT DISTINCT invoice_id, customer_id, invoice_date FROM invoice WHERE invoice_date IS NOT NULL),
c AS (SELECT MAX(invoice_date) - INTERVAL 6 MONTH AS cutoff FROM i),
u AS (SELECT invoice_id, SUM(quantity) AS units FROM (SELECT DISTINCT * FROM invoice_line) GROUP BY invoice_id),
p AS (SELECT sc.customer_id, any_value(sc.country) AS country, arg_min(i.invoice_id, (i.invoice_date, i.invoice_id)) AS first_id,
             date_diff('day', MIN(i.invoice_date)::DATE, MAX(i.invoice_date)::DATE) AS days, COUNT(*) AS n,
             (2 * SUM(units) + COUNT(units)) // (2 * COUNT(units)) AS basket,
             NOT EXISTS (SELECT 1 FROM i x, c WHERE x.customer_id = sc.customer_id AND x.invoice_date >= cutoff) AS lapsed
      FROM store_customer sc JOIN i ON i.customer_id = sc.customer_id JOIN c ON i.invoice_date < cutoff LEFT JOIN u USING (invoice_id)
      GROUP BY sc.customer_id),
g AS (SELECT DISTINCT invoice_id, genre.name FROM invoice_line JOIN track USING (track_id) JOIN genre USING (genre_id)),
t AS (SELECT 'country' AS trait, country AS trait_value, lapsed FROM p UNION ALL
      SELECT 'first_genre', g.name, lapsed FROM p LEFT JOIN g ON g.invoice_id = first_id UNION ALL
      SELECT 'basket_size', basket::BIGINT::VARCHAR, lapsed FROM p UNION ALL
      SELECT 'order_gap', CASE WHEN n > 1 THEN (days // (30 * (n - 1)) * 30)::VARCHAR END, lapsed FROM p)
SELECT trait, trait_value, COUNT(*) AS customers, COUNT(*) FILTER (WHERE lapsed) AS lapsed_customers,
       100.0::DOUBLE * COUNT(*) FILTER (WHERE lapsed) / COUNT(*) AS lapsed_pct
FROM t GROUP BY trait, trait_value
"""

# Reference SQL (DuckDB): customers who spent less in the last six months than in the six months before.
REDUCED_SPENDING_CUSTOMERS_SQL = """
WITH i AS (SELECT DISTINCT * FROM invoice),
a AS (SELECT MAX(invoice_date) AS latest FROM i),
s AS (SELECT customer_id, coalesce(SUM(total) FILTER (WHERE invoice_date < latest - INTERVAL 6 MONTH), 0) AS previous_spend,
             coalesce(SUM(total) FILTER (WHERE invoice_date >= latest - INTERVAL 6 MONTH), 0) AS recent_spend
      FROM i, a WHERE invoice_date >= latest - INTERVAL 12 MONTH GROUP BY customer_id)
SELECT customer_id, country, support_rep_id, previous_spend, recent_spend, previous_spend - recent_spend AS decline,
       100.0::DOUBLE * (previous_spend - recent_spend)::DOUBLE / nullif(previous_spend, 0)::DOUBLE AS decline_pct
FROM store_customer JOIN s USING (customer_id) WHERE recent_spend < previous_spend
"""
