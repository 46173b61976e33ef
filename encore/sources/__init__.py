"""Table schemas and loading."""

from encore.sources.schemas import FOREIGN_KEYS, SCHEMAS, TABLES
from encore.sources.store import Store, load_store, read_table, table_row_counts

__all__ = ["FOREIGN_KEYS", "SCHEMAS", "TABLES", "Store", "load_store", "read_table", "table_row_counts"]
