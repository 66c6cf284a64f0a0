"""DataFrame-to-DataFrame operators of the request reduction and word count."""

from logloom.operators.joins import left_join_spread_nulls
from logloom.operators.keyed import count_by_key, drop_heavy_keys, heavy_keys, sum_by_key
from logloom.operators.layout import cached, cluster_by, sort_within, spread_narrow_input
from logloom.operators.requests import (
    attach_metadata,
    filter_requests,
    project_output,
    project_requests,
)
from logloom.operators.text import tokenize, with_unit_count, word_count

__all__ = [
    "count_by_key",
    "heavy_keys",
    "drop_heavy_keys",
    "sum_by_key",
    "cluster_by",
    "sort_within",
    "cached",
    "spread_narrow_input",
    "left_join_spread_nulls",
    "filter_requests",
    "project_requests",
    "project_output",
    "attach_metadata",
    "tokenize",
    "with_unit_count",
    "word_count",
]
