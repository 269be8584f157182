"""Readers and writers: source snapshots, JDBC, JSON staging, CSV export."""

from starloom.sources.tables import SourceTables, read_parquet_table

__all__ = ["SourceTables", "read_parquet_table"]
