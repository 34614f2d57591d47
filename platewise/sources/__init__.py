"""Sources and sinks: typed reads of the exports, ingestion with quarantine, publishing."""

from platewise.sources.tables import (
    Marketplace,
    read_csv_export,
    read_table,
    register_views,
    table_path,
    write_csv_export,
    write_parquet_export,
)

__all__ = [
    "Marketplace",
    "read_csv_export",
    "read_table",
    "register_views",
    "table_path",
    "write_csv_export",
    "write_parquet_export",
]
