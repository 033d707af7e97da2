"""Sources and sinks: Parquet tables, CSV master and state files, report files."""

from stockroom.sources.tables import read_feed, read_table, table_path

__all__ = ["read_feed", "read_table", "table_path"]
