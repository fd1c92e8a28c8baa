"""Sources: the report's input tables from files or a JDBC database."""

from shelfwise.sources.files import (
    InventoryTables,
    MissingColumnError,
    conform,
    ledger_scan,
    read_tables,
    tables_from_frames,
)
from shelfwise.sources.jdbc import JdbcConnection, read_jdbc_table, read_jdbc_tables

__all__ = [
    "InventoryTables",
    "JdbcConnection",
    "MissingColumnError",
    "conform",
    "ledger_scan",
    "read_jdbc_table",
    "read_jdbc_tables",
    "read_tables",
    "tables_from_frames",
]
