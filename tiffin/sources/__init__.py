"""Declared schemas, readers, writers and the table store."""

from tiffin.sources.schemas import RAW_SCHEMAS, TABLE_NAMES, TYPED_SCHEMAS
from tiffin.sources.tables import (
    Tables,
    conform_types,
    read_csv,
    money_text,
    profile_table,
    read_table,
    read_tables,
    save_table,
    scoped_store,
    store_root,
)

__all__ = [
    "RAW_SCHEMAS",
    "TABLE_NAMES",
    "TYPED_SCHEMAS",
    "Tables",
    "conform_types",
    "read_csv",
    "money_text",
    "profile_table",
    "read_table",
    "read_tables",
    "save_table",
    "scoped_store",
    "store_root",
]
