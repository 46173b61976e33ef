"""Making a store's ids unique and its relationships hold, so that keys can be declared on a copy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.operators.basics import by_invoice, invoices, lines, looked_up
from encore.sources.store import Store

#: Per table, parents first: its foreign keys with their parent tables. A broken key is emptied, or costs the row where it is needed.
EMPTIED = {
    "employee": {"reports_to": "employee"},
    "album": {"artist_id": "artist"},
    "track": {"album_id": "album", "genre_id": "genre"},
    "store_customer": {"support_rep_id": "employee"},
    "invoice": {"customer_id": "store_customer"},
}
NEEDED = {
    "track": {"media_type_id": "media_type"},
    "playlist_track": {"playlist_id": "playlist", "track_id": "track"},
    "invoice_line": {"invoice_id": "invoice", "track_id": "track"},
}
LOAD_ORDER = (
    "employee", "genre", "media_type", "artist", "album", "track", "playlist", "playlist_track", "store_customer", "invoice", "invoice_line",
)


def _keys(name: str) -> dict[str, str]:
    return {**EMPTIED.get(name, {}), **NEEDED.get(name, {})}


def _distinct(store: Store, table: DataFrame, key: str) -> DataFrame:
    """The distinct values of a column. Invoice ids seldom repeat within a file, so they are dealt before they are compared."""
    ids = table.select(key)
    return (by_invoice(store, ids) if key == "invoice_id" else ids).distinct().withColumnRenamed(key, "value")


def dangling_values(store: Store, copy: Store, name: str) -> DataFrame:
    """The values of a table's foreign keys that name no row of ``copy``: ``key``, ``value``, each once.

    ``copy`` holds the parent tables as already loaded, without their rejected rows.
    NULL is not dangling. There are usually few values, so that, stored by
    themselves, Spark can send them to every task and the table's rows stay in place.
    """
    found = store.spark.createDataFrame([], "key string, value bigint")
    for key, parent in _keys(name).items():
        parents = store.table(name) if parent == name else copy.table(parent)
        values = _distinct(store, store.table(name), key).where("value IS NOT NULL")
        missing = values.join(_distinct(store, parents, parents.columns[0]), "value", "left_anti")
        found = found.unionByName(missing.select(F.lit(key).alias("key"), "value"))
    return found


def checked_rows(store: Store, dangling: DataFrame, name: str) -> DataFrame:
    """Each row of a table once, with ``broken``: the names of its keys whose value is among the :func:`dangling_values`.

    Copies of an invoice or a line yield one row.
    """
    rows = {"invoice": invoices, "invoice_line": lines}.get(name, lambda s: s.table(name))(store)
    columns, broken = rows.columns, []
    for key in _keys(name):
        values = dangling.where(F.col("key") == key).select("value", F.lit(True).alias(f"{key}_dangling"))
        rows = looked_up(rows, values, key, "value")
        broken.append(F.when(F.col(f"{key}_dangling"), F.lit(key)))
    return rows.select(*columns, F.array_compact(F.array(*broken)).cast("array<string>").alias("broken"))


def _rejected(name: str):
    return F.arrays_overlap("broken", F.array(*map(F.lit, NEEDED.get(name, {}))).cast("array<string>"))


def kept_rows(name: str, checked: DataFrame) -> DataFrame:
    """The rows to load, with their broken keys emptied."""
    kept = checked.where(~_rejected(name))
    return kept.withColumns({key: F.when(~F.array_contains("broken", key), F.col(key)) for key in EMPTIED.get(name, {})}).drop("broken")


def rejected_rows(name: str, checked: DataFrame) -> DataFrame:
    """Rows left out, with the keys that failed in ``broken``."""
    return checked.where(_rejected(name))


def emptied_keys(name: str, checked: DataFrame) -> DataFrame:
    """One row per emptied key of a kept row: ``table_name``, ``row_id``, ``key`` and ``old_value``."""
    keys = F.array(*[F.struct(F.lit(key).alias("key"), F.col(key).alias("old_value")) for key in EMPTIED[name]])
    lost = F.filter(keys, lambda k: F.array_contains("broken", k["key"]))
    return checked.where(~_rejected(name)).select(F.lit(name).alias("table_name"), F.col(checked.columns[0]).alias("row_id"), F.inline(lost))


def load_counts(store: Store, name: str, checked: DataFrame) -> DataFrame:
    """One row: how many rows of a table are stored, repeated, rejected and kept, and how many keys were emptied."""
    stored = store.table(name).agg(F.count("*")).scalar()
    counts = checked.agg(
        F.count("*").alias("distinct_rows"), F.count_if(_rejected(name)).alias("rejected_rows"),
        F.coalesce(F.sum(F.when(~_rejected(name), F.size("broken"))), F.lit(0)).alias("cleared_keys"),
    )
    return counts.select(
        F.lit(name).alias("table_name"), stored.alias("stored_rows"), (stored - F.col("distinct_rows")).alias("repeated_rows"),
        "rejected_rows", (F.col("distinct_rows") - F.col("rejected_rows")).alias("kept_rows"), "cleared_keys",
    )


# Reference SQL (DuckDB): what a load that enforces all keys keeps, rejects and empties in each table.
CONSTRAINED_STORE_LOAD_SQL = """
WITH t AS (SELECT *, media_type_id IS NOT NULL AND media_type_id NOT IN (SELECT media_type_id FROM media_type) AS bad FROM track),
ok AS (SELECT track_id FROM t WHERE NOT bad),
i AS (SELECT DISTINCT * FROM invoice), l AS (SELECT DISTINCT * FROM invoice_line),
c AS (
  SELECT 'employee' AS table_name, COUNT(*) AS unique_rows, 0 AS rejected_rows,
         COUNT(*) FILTER (WHERE reports_to NOT IN (SELECT employee_id FROM employee)) AS cleared_keys FROM employee
  UNION ALL SELECT 'genre', COUNT(*), 0, 0 FROM genre UNION ALL SELECT 'media_type', COUNT(*), 0, 0 FROM media_type
  UNION ALL SELECT 'artist', COUNT(*), 0, 0 FROM artist UNION ALL SELECT 'playlist', COUNT(*), 0, 0 FROM playlist
  UNION ALL SELECT 'album', COUNT(*), 0, COUNT(*) FILTER (WHERE artist_id NOT IN (SELECT artist_id FROM artist WHERE artist_id IS NOT NULL)) FROM album
  UNION ALL SELECT 'track', COUNT(*), COUNT(*) FILTER (WHERE bad),
         COUNT(*) FILTER (WHERE NOT bad AND album_id NOT IN (SELECT album_id FROM album)) + COUNT(*) FILTER (WHERE NOT bad AND genre_id NOT IN (SELECT genre_id FROM genre)) FROM t
  UNION ALL SELECT 'playlist_track', COUNT(*), COUNT(*) FILTER (WHERE coalesce(playlist_id NOT IN (SELECT playlist_id FROM playlist), FALSE)
         OR coalesce(track_id NOT IN (SELECT track_id FROM ok), FALSE)), 0 FROM playlist_track
  UNION ALL SELECT 'store_customer', COUNT(*), 0, COUNT(*) FILTER (WHERE support_rep_id NOT IN (SELECT employee_id FROM employee)) FROM store_customer
  UNION ALL SELECT 'invoice', COUNT(*), 0, COUNT(*) FILTER (WHERE customer_id NOT IN (SELECT customer_id FROM store_customer)) FROM i
  UNION ALL SELECT 'invoice_line', COUNT(*), COUNT(*) FILTER (WHERE coalesce(invoice_id NOT IN (SELECT invoice_id FROM i), FALSE)
         OR coalesce(track_id NOT IN (SELECT track_id FROM ok), FALSE)), 0 FROM l),
s AS (SELECT 'invoice' AS table_name, COUNT(*) AS n FROM invoice UNION ALL SELECT 'invoice_line', COUNT(*) FROM invoice_line)
SELECT table_name, coalesce(n, unique_rows) AS stored_rows, coalesce(n, unique_rows) - unique_rows AS repeated_rows, rejected_rows,
       unique_rows - rejected_rows AS kept_rows, cleared_keys
FROM c LEFT JOIN s USING (table_name)
"""
