"""Input tables and stored outputs."""

from marketmart.sources.store import (
    IncompleteOutputError,
    dataset_root,
    is_complete,
    read_stored,
    storage_root,
    store_and_reload,
    write_table,
)
from marketmart.sources.tables import (
    SCHEMAS,
    TABLE_FILES,
    TABLE_KEYS,
    SchemaError,
    Tables,
    conform,
    load_tables,
    read_table,
    tables_from,
)

__all__ = [
    "SCHEMAS", "TABLE_FILES", "TABLE_KEYS", "IncompleteOutputError", "SchemaError", "Tables",
    "conform", "dataset_root", "is_complete", "load_tables",
    "read_stored", "read_table",
    "storage_root", "store_and_reload", "tables_from", "write_table",
]
