"""Table schemas, loading with checks, and snapshot writing."""

from engagekit.sources.network import (
    Network,
    SchemaMismatch,
    check_files,
    check_schema,
    read_network,
    read_table,
    table_path,
    write_snapshot,
)
from engagekit.sources.schemas import KEYS, SCHEMAS, TABLES

__all__ = [
    "KEYS",
    "SCHEMAS",
    "TABLES",
    "Network",
    "SchemaMismatch",
    "check_files",
    "check_schema",
    "read_network",
    "read_table",
    "table_path",
    "write_snapshot",
]
