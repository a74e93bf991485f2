"""Table scans, the staging snapshot, pre-load checks and typed table writes."""

from starloom.sources.tables import (
    SOURCE_TABLE,
    Layer,
    MissingColumnsError,
    checked_length,
    conform,
    read_source,
    read_table,
    select_source_columns,
    table_path,
)

__all__ = [
    "SOURCE_TABLE",
    "Layer",
    "MissingColumnsError",
    "checked_length",
    "conform",
    "read_source",
    "read_table",
    "select_source_columns",
    "table_path",
]
