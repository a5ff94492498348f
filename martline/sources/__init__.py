"""Readers for stream archives, live streams, snapshots and source databases."""

from martline.sources.tables import read_stream_table, read_table

__all__ = ["read_table", "read_stream_table"]
