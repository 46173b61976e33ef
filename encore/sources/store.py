"""Loading the store: the eleven tables of one database, read with declared schemas.

A :class:`Store` binds one location (a folder holding ``<table>.parquet`` or a
catalog database) and hands out lazy DataFrames.  Nothing is read until an
action runs, so Catalyst can push filters and column pruning into every scan.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, IntegerType, LongType, StructType

from encore.sources.schemas import SCHEMAS, TABLES


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with an unreadable type."""


def _readable_as(stored: DataType, declared: DataType) -> bool:
    """Whether a stored column type can be read losslessly as the declared type."""
    if stored == declared:
        return True
    if isinstance(declared, LongType) and isinstance(stored, IntegerType):
        return True
    if isinstance(declared, DecimalType) and isinstance(stored, DecimalType):
        return stored.scale == declared.scale and stored.precision <= declared.precision
    return False


def check_schema(name: str, stored: StructType, declared: StructType) -> None:
    """Raise :class:`SchemaMismatch` unless every declared column is stored readably."""
    by_name = {f.name: f.dataType for f in stored.fields}
    problems = []
    for field in declared.fields:
        if field.name not in by_name:
            problems.append(f"missing column {field.name}")
        elif not _readable_as(by_name[field.name], field.dataType):
            problems.append(
                f"column {field.name} is {by_name[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems))


def table_path(root: str, name: str) -> str:
    """Location of a table inside a store folder."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one table with its declared schema, failing on a missing or mistyped column.

    The stored schema comes from file metadata only (no data is scanned), and
    the data is then read with the declared schema, so no inference happens.
    """
    declared = SCHEMAS[name]
    stored = spark.read.format(fmt).load(path).schema
    check_schema(name, stored, declared)
    df = spark.read.format(fmt).schema(_stored_subset(stored, declared)).load(path)
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in declared.fields])


def _stored_subset(stored: StructType, declared: StructType) -> StructType:
    by_name = {f.name: f for f in stored.fields}
    return StructType([by_name[f.name] for f in declared.fields])


class Store:
    """The store's tables, bound to one location and read lazily.

    ``source`` is a folder of ``<table>.parquet`` paths, or ``catalog:<db>`` for
    tables of a catalog database.  ``frames`` supplies tables directly, which is
    how callers hand in DataFrames they already have.  ``unique`` names tables
    known to hold no repeated rows, so that nothing removes them again.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str | None = None,
        fmt: str = "parquet",
        frames: Mapping[str, DataFrame] | None = None,
        unique: Iterable[str] = (),
    ) -> None:
        self.spark = spark
        self.source = source
        self.fmt = fmt
        self._frames: dict[str, DataFrame] = dict(frames or {})
        self.unique = frozenset(unique)
        self._row_counts: dict[str, int] = {}

    def table(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise KeyError(f"unknown store table {name}")
        if name not in self._frames:
            if self.source is None:
                raise KeyError(f"table {name} was not supplied")
            if self.source.startswith("catalog:"):
                db = self.source.split(":", 1)[1]
                df = self.spark.table(f"{db}.{name}")
                check_schema(name, df.schema, SCHEMAS[name])
                df = df.select([F.col(f.name).cast(f.dataType) for f in SCHEMAS[name].fields])
            else:
                df = read_table(self.spark, table_path(self.source, name), name, self.fmt)
            self._frames[name] = df
        return self._frames[name]

    def row_count(self, name: str) -> int:
        """Stored rows of a table, repeats included, counted once per store (Parquet keeps them in its footers)."""
        if name not in self._row_counts:
            self._row_counts[name] = self.table(name).count()
        return self._row_counts[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self.table(name)

    def with_table(self, name: str, df: DataFrame) -> "Store":
        """A copy of this store with one table replaced."""
        frames = dict(self._frames)
        frames[name] = df
        return Store(self.spark, self.source, self.fmt, frames, self.unique - {name})


def load_store(spark: SparkSession, source: str | Store, fmt: str = "parquet") -> Store:
    """Bind the store at ``source``; every table is validated when first used.

    A :class:`Store` is returned as it is, so that a report also runs on tables
    that a job has prepared.
    """
    return source if isinstance(source, Store) else Store(spark, source, fmt)


def table_row_counts(store: Store) -> DataFrame:
    """One row per store table: its name and stored row count, repeats included.

    Every table is read with its declared schema, so a missing or mistyped
    column fails here.  The counts come from one small aggregate per table.
    """
    parts = [
        store.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name in TABLES
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# Reference SQL (DuckDB): stored row counts of the eleven tables.
LOAD_STORE_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, COUNT(*) AS row_count FROM {name}" for name in TABLES
)
