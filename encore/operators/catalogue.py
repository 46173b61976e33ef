"""Catalogue health: playlist reach of each genre, sales by media type, realised track prices.

Every analysis reduces the line table to one row per track (or per track and
billing country, or per track and charged price) with a partial aggregate
before it meets the catalogue, so the largest table is shuffled once, already
combined on each partition, and the joins run on catalogue-sized inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.money import as_money, line_revenue, percent
from encore.operators.basics import country_lines, lines, revenue_lines
from encore.sources.store import Store


def playlisted_tracks(store: Store) -> DataFrame:
    """Distinct track ids that sit on at least one stored playlist."""
    playlists = store.playlist.select("playlist_id")
    return store.playlist_track.join(playlists, "playlist_id", "left_semi").select("track_id").distinct()


def playlist_coverage(store: Store) -> DataFrame:
    """Per genre: catalogue tracks, how many are on a playlist, how many sold, and their revenue.

    A track counts under its genre when the genre row exists.  It is on a
    playlist when a playlist entry of a stored playlist names it, and sold
    when any stored line names it; revenue counts each line once.  The share
    is the percentage of the genre's line revenue earned by playlisted tracks
    (NULL when the genre earned nothing).
    """
    sold = revenue_lines(store).groupBy("track_id").agg(
        F.count(F.lit(1)).alias("line_count"), F.sum("revenue").alias("revenue")
    )
    on_list = playlisted_tracks(store).withColumn("on_playlist", F.lit(True))
    genre = store.genre.select("genre_id", F.col("name").alias("genre_name"))
    tracks = (
        store.track.select("track_id", "genre_id")
        .join(genre, "genre_id")
        .join(on_list, "track_id", "left")
        .join(sold, "track_id", "left")
    )
    listed = F.col("on_playlist").isNotNull()
    was_sold = F.col("line_count").isNotNull()
    revenue = F.coalesce(F.sum("revenue"), F.lit(0))
    listed_revenue = F.coalesce(F.sum(F.when(listed, F.col("revenue"))), F.lit(0))
    return tracks.groupBy("genre_id", "genre_name").agg(
        F.count(F.lit(1)).alias("catalogue_tracks"),
        F.count_if(listed).alias("playlisted_tracks"),
        F.count_if(was_sold).alias("sold_tracks"),
        F.count_if(listed & was_sold).alias("sold_playlisted_tracks"),
        as_money(revenue).alias("line_revenue"),
        as_money(listed_revenue).alias("playlisted_revenue"),
        percent(listed_revenue, revenue).alias("playlisted_revenue_pct"),
    )


def media_type_revenue(store: Store) -> DataFrame:
    """Lines, units and line revenue per media type and billing country.

    Lines count once each and need a stored invoice (for its billing country,
    NULL countries forming their own group) and a track whose media type row
    exists.
    """
    per_track = country_lines(store).groupBy("billing_country", "track_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"), F.sum("revenue").alias("revenue")
    )
    media = store.media_type.select("media_type_id", F.col("name").alias("media_type"))
    return (
        per_track.join(store.track.select("track_id", "media_type_id"), "track_id")
        .join(media, "media_type_id")
        .groupBy("media_type_id", "media_type", "billing_country")
        .agg(
            F.sum("lines").alias("lines"),
            F.sum("units").alias("units"),
            as_money(F.sum("revenue")).alias("line_revenue"),
        )
    )


def track_price_realization(store: Store) -> DataFrame:
    """Per sold track: charged against list price, with the lines sold below and above list.

    Lines count once each; a line with no unit price is left out.  Charged
    revenue is what the lines billed, list revenue what the same units cost at
    the track's catalogue price, and the difference is charged minus list.
    Lines are first combined per (track, charged price), which keeps the
    shuffle small however many lines a popular track has.
    """
    priced = (
        lines(store)
        .where(F.col("unit_price").isNotNull())
        .groupBy("track_id", "unit_price")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("quantity").alias("units"))
    )
    catalogue = store.track.select("track_id", F.col("name").alias("track_name"), F.col("unit_price").alias("list_price"))
    joined = priced.join(catalogue, "track_id")
    charged = F.sum(line_revenue("unit_price", "units"))
    listed = F.sum(line_revenue("list_price", "units"))
    return joined.groupBy("track_id", "track_name", "list_price").agg(
        F.sum("n").alias("lines"),
        F.sum(F.when(F.col("unit_price") < F.col("list_price"), F.col("n")).otherwise(0)).alias("lines_below_list"),
        F.sum(F.when(F.col("unit_price") > F.col("list_price"), F.col("n")).otherwise(0)).alias("lines_above_list"),
        F.sum("units").alias("units"),
        as_money(charged).alias("charged_revenue"),
        as_money(listed).alias("list_revenue"),
        as_money(charged - listed).alias("revenue_difference"),
    )


# Reference SQL (DuckDB): the same results from the stored tables directly.

PLAYLIST_COVERAGE_SQL = """
WITH il AS (SELECT DISTINCT * FROM invoice_line),
sold AS (SELECT track_id, SUM(unit_price * quantity) AS revenue FROM il GROUP BY track_id),
pl AS (SELECT DISTINCT track_id FROM playlist_track WHERE playlist_id IN (SELECT playlist_id FROM playlist)),
t AS (
  SELECT g.genre_id, g.name AS genre_name, pl.track_id IS NOT NULL AS listed,
         s.track_id IS NOT NULL AS sold, s.revenue
  FROM track t JOIN genre g ON g.genre_id = t.genre_id
  LEFT JOIN pl ON pl.track_id = t.track_id
  LEFT JOIN sold s ON s.track_id = t.track_id)
SELECT genre_id, genre_name,
       COUNT(*) AS catalogue_tracks,
       COUNT(*) FILTER (WHERE listed) AS playlisted_tracks,
       COUNT(*) FILTER (WHERE sold) AS sold_tracks,
       COUNT(*) FILTER (WHERE sold AND listed) AS sold_playlisted_tracks,
       CAST(COALESCE(SUM(revenue), 0) AS DECIMAL(38,2)) AS line_revenue,
       CAST(COALESCE(SUM(revenue) FILTER (WHERE listed), 0) AS DECIMAL(38,2)) AS playlisted_revenue,
       CASE WHEN COALESCE(SUM(revenue), 0) <> 0
            THEN CAST(COALESCE(SUM(revenue) FILTER (WHERE listed), 0) AS DOUBLE) * 100.0
                 / CAST(SUM(revenue) AS DOUBLE) END AS playlisted_revenue_pct
FROM t
GROUP BY genre_id, genre_name
"""

MEDIA_TYPE_REVENUE_SQL = """
WITH il AS (SELECT DISTINCT * FROM invoice_line),
inv AS (SELECT DISTINCT invoice_id, billing_country FROM invoice)
SELECT m.media_type_id, m.name AS media_type, inv.billing_country,
       COUNT(*) AS lines, SUM(il.quantity) AS units,
       CAST(SUM(il.unit_price * il.quantity) AS DECIMAL(38,2)) AS line_revenue
FROM il JOIN inv ON inv.invoice_id = il.invoice_id
JOIN track t ON t.track_id = il.track_id
JOIN media_type m ON m.media_type_id = t.media_type_id
GROUP BY 1, 2, 3
"""

TRACK_PRICE_REALIZATION_SQL = """
WITH il AS (SELECT DISTINCT * FROM invoice_line WHERE unit_price IS NOT NULL)
SELECT t.track_id, t.name AS track_name, t.unit_price AS list_price,
       COUNT(*) AS lines,
       COUNT(*) FILTER (WHERE il.unit_price < t.unit_price) AS lines_below_list,
       COUNT(*) FILTER (WHERE il.unit_price > t.unit_price) AS lines_above_list,
       SUM(il.quantity) AS units,
       CAST(SUM(il.unit_price * il.quantity) AS DECIMAL(38,2)) AS charged_revenue,
       CAST(SUM(t.unit_price * il.quantity) AS DECIMAL(38,2)) AS list_revenue,
       CAST(SUM(il.unit_price * il.quantity) - SUM(t.unit_price * il.quantity) AS DECIMAL(38,2)) AS revenue_difference
FROM il JOIN track t ON t.track_id = il.track_id
GROUP BY 1, 2, 3
"""
