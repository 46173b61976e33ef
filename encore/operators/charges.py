"""What customers really paid per line, and how tracks rise and fall by what they earn each week."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.money import as_money, line_revenue
from encore.operators.basics import by_invoice, invoices, lines, revenue_lines
from encore.sources.store import Store


def charged_revenue_by_line(store: Store) -> DataFrame:
    """Each invoice's total spread over its lines in proportion to price times quantity.

    Without any priced line the lines share equally. Shares are rounded down to
    cents; the cents then missing go one each to the lines that lost most, ties to
    the smallest line id. ``charged_amount`` is NULL where the invoice is unknown or
    has no total.
    """
    list_cents = F.coalesce(line_revenue() * 100, F.lit(0)).cast("decimal(19,0)")
    columns = ["invoice_line_id", "invoice_id", "track_id", list_cents.alias("listed")]
    total = invoices(store).select("invoice_id", (F.col("total") * 100).cast("decimal(12,0)").alias("total"))
    # One shuffle by invoice removes copies, finds the total and shares it. Lines without an invoice id take no part.
    keyed = by_invoice(store, store.invoice_line.where("invoice_id IS NOT NULL")).dropDuplicates(["invoice_id", "invoice_line_id"])
    joined = keyed.select(*columns).join(total, "invoice_id", "left")
    own = Window.partitionBy("invoice_id")
    shares = (
        joined.withColumns({"all": F.sum("listed").over(own).cast("decimal(25,0)"), "n": F.count("*").over(own).cast("decimal(25,0)")})
        .withColumn("weight", F.when(F.col("all") == 0, 1).otherwise(F.col("listed")).cast("decimal(19,0)"))
        .withColumn("weights", F.when(F.col("all") == 0, F.col("n")).otherwise(F.col("all")))
        .withColumn("part", F.col("total") * F.col("weight"))
        .withColumn("cut", F.pmod("part", "weights"))
        .withColumn("cents", F.expr("(part - cut) div weights"))
    )
    missing = F.col("total") - F.sum("cents").over(own)
    place = F.row_number().over(own.orderBy(F.desc("cut"), "invoice_line_id"))
    charged = F.col("cents") + (place <= missing).cast("int")
    result = shares.select(
        "invoice_line_id", "invoice_id", "track_id", as_money(F.col("listed") / 100).alias("list_amount"), as_money(charged.cast("decimal(20,0)") / 100).alias("charged_amount")
    )
    loose = store.invoice_line.where("invoice_id IS NULL").dropDuplicates(["invoice_line_id"]).select(*columns)
    return result.unionByName(
        loose.select("invoice_line_id", "invoice_id", "track_id", as_money(F.col("listed") / 100).alias("list_amount"), as_money(F.lit(None)).alias("charged_amount"))
    )


def invoices_without_lines(store: Store) -> DataFrame:
    """Invoices whose total reaches no track, such as gift cards."""
    return invoices(store).join(lines(store).select("invoice_id"), "invoice_id", "left_anti")


def weekly_track_chart(store: Store) -> DataFrame:
    """Every track sold in a week (from Monday on), with its place by revenue and its way there.

    Equal revenue shares a position. ``previous_position`` is that of the week
    directly before. Lines without a price add nothing; those whose invoice is
    unknown or undated, or whose track is unknown, are left out.
    """
    week = F.date_trunc("week", "invoice_date").cast("date")
    dated = invoices(store).where("invoice_date IS NOT NULL").select("invoice_id", week.alias("week"))
    sold = revenue_lines(store).join(dated, "invoice_id").groupBy("week", "track_id").agg(
        as_money(F.coalesce(F.sum("revenue"), F.lit(0))).alias("revenue")
    )
    ranked = sold.join(store.track.select("track_id", F.col("name").alias("track_name")), "track_id").withColumn(
        "position", F.rank().over(Window.partitionBy("week").orderBy(F.desc("revenue")))
    )
    track = Window.partitionBy("track_id").orderBy("week")  # at most one row per week
    follows = F.lag("week").over(track) == F.date_sub("week", 7)
    return ranked.select(
        "week", "track_id", "track_name", "revenue", "position",
        F.when(follows, F.lag("position").over(track)).alias("previous_position"),
        F.min("position").over(track).alias("peak_position"),
        F.row_number().over(track).alias("weeks_on_chart"),
    )


# Reference SQL (DuckDB): every invoice's total shared among its lines, whole cents by largest remainder.
CHARGED_REVENUE_BY_LINE_SQL = """
WITH l AS (SELECT invoice_line_id, invoice_id, track_id, coalesce(unit_price * quantity * 100, 0)::HUGEINT AS c FROM (SELECT DISTINCT * FROM invoice_line)),
i AS (SELECT DISTINCT invoice_id, (total * 100)::HUGEINT AS t FROM invoice),
w AS (SELECT l.*, t, CASE WHEN SUM(c) OVER o = 0 THEN 1 ELSE c END AS w, CASE WHEN SUM(c) OVER o = 0 THEN COUNT(*) OVER o ELSE SUM(c) OVER o END::HUGEINT AS a
      FROM l LEFT JOIN i USING (invoice_id) WINDOW o AS (PARTITION BY l.invoice_id)),
s AS (SELECT *, ((t * w) % a + a) % a AS cut, (t * w - ((t * w) % a + a) % a) // a AS cents FROM w)
SELECT invoice_line_id, invoice_id, track_id, (c::DECIMAL(30,0) * 0.01)::DECIMAL(38,2) AS list_amount,
       ((cents + CASE WHEN row_number() OVER (PARTITION BY invoice_id ORDER BY cut DESC, invoice_line_id) <= t - SUM(cents) OVER (PARTITION BY invoice_id)
                      THEN 1 ELSE 0 END)::DECIMAL(30,0) * 0.01)::DECIMAL(38,2) AS charged_amount
FROM s
"""

# Reference SQL (DuckDB): all tracks sold in a week by revenue, with last week's and the best position.
WEEKLY_TRACK_CHART_SQL = """
WITH r AS (SELECT date_trunc('week', invoice_date)::DATE AS week, track_id, t.name AS track_name, coalesce(SUM(l.unit_price * quantity), 0) AS revenue
           FROM (SELECT DISTINCT * FROM invoice_line) l JOIN (SELECT DISTINCT * FROM invoice WHERE invoice_date IS NOT NULL) i USING (invoice_id)
           JOIN track t USING (track_id) GROUP BY ALL),
p AS (SELECT *, rank() OVER (PARTITION BY week ORDER BY revenue DESC) AS position FROM r)
SELECT p.*, q.position AS previous_position, MIN(p.position) OVER w AS peak_position, COUNT(*) OVER w AS weeks_on_chart
FROM p LEFT JOIN p q ON q.track_id = p.track_id AND q.week = p.week - 7
WINDOW w AS (PARTITION BY p.track_id ORDER BY p.week)
"""
