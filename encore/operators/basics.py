"""Shared building blocks: each stored invoice and line once, market lines, labelled lines.

Copies of an invoice (or line) are identical rows, so one row per id is kept.
Both tables are first dealt by invoice id, into as many parts as their size asks
for: few rows are copies, so an aggregate before the shuffle would hold nearly
every id of a large file in memory.  Later joins and aggregates on the invoice id
find the rows in place and need no further shuffle.  Catalog tables (artist, album, track, genre,
...) hold each id once, so they are joined as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.money import line_revenue
from encore.sources.store import Store


#: Parts among which rows without a key are dealt in a join.
KEYLESS_PARTS = 4096


def looked_up(rows: DataFrame, parent: DataFrame, key: str, parent_key: str | None = None) -> DataFrame:
    """Every row of ``rows``, once, with the other columns of its ``parent`` row, or NULLs.

    ``parent`` holds each key once. Rows with a NULL key match nothing; they are dealt
    among many tasks instead of all meeting in one.
    """
    part = F.when(F.col(key).isNull(), 1 + F.pmod(F.xxhash64(*rows.columns), F.lit(KEYLESS_PARTS))).otherwise(F.lit(0))
    # Always 0, but no constant: Spark would drop a constant from the keys by which it deals rows to tasks.
    keyed = parent.withColumnRenamed(parent_key or key, "_key").withColumn("_part", F.col("_key") % 1)
    dealt = rows.withColumn("_dealt", part)
    return dealt.join(keyed, (F.col(key) == F.col("_key")) & (F.col("_dealt") == F.col("_part")), "left").drop("_key", "_part", "_dealt")


#: Stored invoices in one part of the sales tables, with their lines; bounds what one task holds.
INVOICES_PER_PART = 50_000


def by_invoice(store: Store, rows: DataFrame) -> DataFrame:
    """``rows`` dealt by ``invoice_id``, into equally many parts for every table of the store."""
    return rows.repartition(store.row_count("invoice") // INVOICES_PER_PART + 1, "invoice_id")


def invoices(store: Store) -> DataFrame:
    """Each stored invoice once (rows sharing an ``invoice_id`` are copies)."""
    return store.invoice if "invoice" in store.unique else by_invoice(store, store.invoice).dropDuplicates(["invoice_id"])


def lines(store: Store) -> DataFrame:
    """Each stored invoice line once (rows sharing an ``invoice_line_id`` are copies)."""
    if "invoice_line" in store.unique:
        return store.invoice_line
    return by_invoice(store, store.invoice_line).dropDuplicates(["invoice_id", "invoice_line_id"])


def invoice_keys(store: Store) -> DataFrame:
    """The distinct invoice ids: the parent side of line-to-invoice checks."""
    return by_invoice(store, store.invoice.select("invoice_id")).distinct()


def customer_ids(store: Store) -> DataFrame:
    """Distinct stored customer ids, for semi-joins."""
    return store.store_customer.select("customer_id").distinct()


def revenue_lines(store: Store) -> DataFrame:
    """Distinct lines with their revenue: ``invoice_id, track_id, quantity, revenue``."""
    return lines(store).select(
        "invoice_line_id", "invoice_id", "track_id", "quantity", line_revenue().alias("revenue")
    )


def market_lines(store: Store, country: str | None) -> DataFrame:
    """Revenue lines whose invoice is billed to ``country`` (all lines when None).

    The market filter is pushed into the invoice scan; the line side keeps
    only lines of those invoices through a semi-join, which never multiplies
    lines however many copies an invoice has.
    """
    out = revenue_lines(store)
    if country is not None:
        market = store.invoice.where(F.col("billing_country") == country).select("invoice_id")
        out = out.join(market, "invoice_id", "left_semi")
    return out


def country_lines(store: Store) -> DataFrame:
    """Revenue lines with the billing country of their invoice (inner join on the invoice)."""
    inv = invoices(store).select("invoice_id", "billing_country")
    return revenue_lines(store).join(inv, "invoice_id")


def customer_lines(store: Store) -> DataFrame:
    """Revenue lines of invoices whose customer is stored, with ``customer_id``."""
    inv = invoices(store).select("invoice_id", "customer_id").join(
        customer_ids(store), "customer_id", "left_semi"
    )
    return revenue_lines(store).join(inv, "invoice_id")


def tracks_with_genre(store: Store) -> DataFrame:
    """Tracks whose genre row exists: ``track_id, genre_id, genre_name``.

    Spark broadcasts ``genre`` when its measured size is under
    ``spark.sql.autoBroadcastJoinThreshold`` and shuffles both sides otherwise.
    """
    genre = store.genre.select("genre_id", F.col("name").alias("genre_name"))
    return store.track.select("track_id", "genre_id").join(genre, "genre_id")


def tracks_with_artist(store: Store) -> DataFrame:
    """Tracks whose album exists and whose album's artist exists.

    Columns: ``track_id, track_name, album_id, album_title, artist_id, artist_name``.
    """
    album = store.album.select("album_id", F.col("title").alias("album_title"), "artist_id")
    artist = store.artist.select("artist_id", F.col("name").alias("artist_name"))
    return (
        store.track.select("track_id", F.col("name").alias("track_name"), "album_id")
        .join(album, "album_id")
        .join(artist, "artist_id")
    )


def tracks_labelled(store: Store) -> DataFrame:
    """Tracks with a genre row and an album row whose artist exists, with all labels."""
    return tracks_with_artist(store).join(tracks_with_genre(store), "track_id")
