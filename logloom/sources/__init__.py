"""Readers and writers: Parquet tables, delimited logs, text files."""
from logloom.sources.tables import load_table, scratch_path, store_bucketed
from logloom.sources.text import read_lines

__all__ = [
    "load_table",
    "scratch_path",
    "store_bucketed",
    "read_lines",
]
