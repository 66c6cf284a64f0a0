"""Keyed counting and exclusion of over-active keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.sources.tables import materialize

# Largest heavy-key set that is broadcast to every task.  Beyond it the
# exclusion is a shuffled anti join, with AQE splitting skewed partitions.
BROADCAST_MAX_KEYS = 1_000_000


def count_by_key(df: DataFrame, key: str, group=()) -> DataFrame:
    """Rows per key, as ``<key>_count``; the null key forms its own group counting 0.

    ``group`` adds leading grouping columns (for example a day).  Counting is
    partial on the map side, so a key holding a large share of the rows
    never concentrates raw rows in one task.
    """
    return df.groupBy(*group, key).agg(F.count(F.col(key)).alias(f"{key}_count"))


def heavy_keys(df: DataFrame, key: str, max_count: int = 10000, group=()) -> DataFrame:
    """Keys whose count is strictly above ``max_count``; the null key never qualifies."""
    return count_by_key(df, key, group).where(F.col(f"{key}_count") > max_count)


def drop_heavy_keys(
    df: DataFrame,
    key: str,
    max_count: int = 10000,
    group=(),
    broadcast_max_keys: int = BROADCAST_MAX_KEYS,
) -> DataFrame:
    """Remove every row of a heavy key; rows with a null key always stay.

    Removal is total, not capping: exactly ``max_count`` rows all stay,
    ``max_count + 1`` all go.  The heavy set is materialised once in the
    shared checkpoint folder, so its exact size is known before the join is
    planned.  It holds at most ``rows / (max_count + 1)`` keys; when it fits
    ``broadcast_max_keys`` it is broadcast and the big side is filtered in
    place, so a heavy key's rows are dropped before anything moves.
    Otherwise the anti join is shuffled on the key.
    """
    keys = [*group, key]
    heavy = materialize(heavy_keys(df, key, max_count, group).select(*keys))
    if heavy.count() <= broadcast_max_keys:
        heavy = F.broadcast(heavy)
    return df.join(heavy, keys, "left_anti").select(*df.columns)


def sum_by_key(df: DataFrame, key: str, value: str) -> DataFrame:
    """Sum ``value`` per ``key``, combined on the map side before the shuffle."""
    return df.groupBy(key).agg(F.sum(value).alias(value))
