"""Readers and writers: Parquet tables, CSV files under a declared schema."""

from tessera.sources.tables import read_table, table_path

__all__ = ["read_table", "table_path"]
