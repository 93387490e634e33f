"""Sources: raw extract loading, reseller CSV feeds and JDBC range reads."""

from velomart.sources.schemas import RAW_TABLE_NAMES, RAW_TABLES, TableSpec
from velomart.sources.tables import RawTables, SchemaMismatch, dedupe, load_table, load_tables

__all__ = ["RAW_TABLES", "RAW_TABLE_NAMES", "TableSpec", "RawTables", "SchemaMismatch",
           "dedupe", "load_table", "load_tables"]
