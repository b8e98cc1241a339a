"""Readers for the service's tables, in batch and as streams."""

from encore.sources.tables import read_table, read_table_stream, table_path

__all__ = ["read_table", "read_table_stream", "table_path"]
