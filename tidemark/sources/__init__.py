"""Readers of the raw inputs (batch and stream) with declared schemas."""

from tidemark.sources.tables import SCHEMAS, read_table, stream_table, table_path

__all__ = ["SCHEMAS", "read_table", "stream_table", "table_path"]
