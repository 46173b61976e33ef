"""Declared schemas and relationships of the eleven store tables.

Every table is read with these schemas, never by inference.  Money is
``decimal(10,2)``, times are ``timestamp_ntz`` and ids are ``bigint``.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(10, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, StructType] = {
    "employee": _schema(
        ("employee_id", LongType()),
        ("last_name", StringType()),
        ("first_name", StringType()),
        ("title", StringType()),
        ("reports_to", LongType()),
        ("hire_date", TimestampNTZType()),
        ("country", StringType()),
        ("email", StringType()),
    ),
    "genre": _schema(("genre_id", LongType()), ("name", StringType())),
    "media_type": _schema(("media_type_id", LongType()), ("name", StringType())),
    "artist": _schema(("artist_id", LongType()), ("name", StringType())),
    "album": _schema(("album_id", LongType()), ("title", StringType()), ("artist_id", LongType())),
    "track": _schema(
        ("track_id", LongType()),
        ("name", StringType()),
        ("album_id", LongType()),
        ("media_type_id", LongType()),
        ("genre_id", LongType()),
        ("composer", StringType()),
        ("milliseconds", IntegerType()),
        ("bytes", LongType()),
        ("unit_price", MONEY),
    ),
    "playlist": _schema(("playlist_id", LongType()), ("name", StringType())),
    "playlist_track": _schema(("playlist_id", LongType()), ("track_id", LongType())),
    "store_customer": _schema(
        ("customer_id", LongType()),
        ("first_name", StringType()),
        ("last_name", StringType()),
        ("company", StringType()),
        ("address", StringType()),
        ("city", StringType()),
        ("state", StringType()),
        ("country", StringType()),
        ("postal_code", StringType()),
        ("phone", StringType()),
        ("email", StringType()),
        ("support_rep_id", LongType()),
    ),
    "invoice": _schema(
        ("invoice_id", LongType()),
        ("customer_id", LongType()),
        ("invoice_date", TimestampNTZType()),
        ("billing_address", StringType()),
        ("billing_city", StringType()),
        ("billing_state", StringType()),
        ("billing_country", StringType()),
        ("billing_postal_code", StringType()),
        ("total", MONEY),
    ),
    "invoice_line": _schema(
        ("invoice_line_id", LongType()),
        ("invoice_id", LongType()),
        ("track_id", LongType()),
        ("unit_price", MONEY),
        ("quantity", IntegerType()),
    ),
}

# The order in which the tables are listed and reported.
TABLES: tuple[str, ...] = tuple(SCHEMAS)

# Declared relationships: (child table, child column, parent table, parent column).
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("store_customer", "support_rep_id", "employee", "employee_id"),
    ("employee", "reports_to", "employee", "employee_id"),
    ("album", "artist_id", "artist", "artist_id"),
    ("track", "album_id", "album", "album_id"),
    ("track", "genre_id", "genre", "genre_id"),
    ("track", "media_type_id", "media_type", "media_type_id"),
    ("invoice", "customer_id", "store_customer", "customer_id"),
    ("invoice_line", "invoice_id", "invoice", "invoice_id"),
    ("invoice_line", "track_id", "track", "track_id"),
    ("playlist_track", "playlist_id", "playlist", "playlist_id"),
    ("playlist_track", "track_id", "track", "track_id"),
)
