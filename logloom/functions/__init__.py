"""Column expressions built from Spark's own functions (no Python UDFs)."""

from logloom.functions.time import epoch_seconds, zone_offset_minutes
from logloom.functions.text import python_tuple_text, split_lines, split_words

__all__ = [
    "epoch_seconds",
    "zone_offset_minutes",
    "split_words",
    "split_lines",
    "python_tuple_text",
]
