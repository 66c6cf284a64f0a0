"""Join helpers that keep null keys from piling into one task."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Null join keys are spread over this many shuffle partitions.
NULL_KEY_SPREAD = 64

_MATCHABLE = "\u0001"
_UNMATCHABLE = "\u0000"


def spread_key(df: DataFrame, key: str, spread: int = NULL_KEY_SPREAD) -> Column:
    """A join key equal across sides for non-null keys and unmatchable for null ones.

    A non-null key becomes its text behind a marker byte; a null key
    becomes a different marker followed by a row-hash bucket (1..spread), so
    null-key rows hash to many shuffle partitions instead of one and still
    match nothing.  The hash is deterministic: a recomputed task routes its
    rows exactly as the first attempt did.
    """
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(spread)).cast("string")
    return F.when(F.col(key).isNull(), F.concat(F.lit(_UNMATCHABLE), bucket)).otherwise(
        F.concat(F.lit(_MATCHABLE), F.col(key).cast("string"))
    )


def matchable_key(key: str) -> Column:
    """The right-hand side of :func:`spread_key` for a column without nulls."""
    return F.concat(F.lit(_MATCHABLE), F.col(key).cast("string"))


def left_join_spread_nulls(
    left: DataFrame, right: DataFrame, key: str, group=(), spread: int = NULL_KEY_SPREAD
) -> DataFrame:
    """``left`` left-outer-joined to ``right`` on ``group + key``.

    Right rows with a null key are dropped (they match nothing); left rows
    with a null key keep nulls for the right columns.  Output columns are the
    left columns followed by the right's non-key columns.
    """
    keys = [*group, key]
    extra = [c for c in right.columns if c not in keys]
    r = right.where(F.col(key).isNotNull()).select(*group, matchable_key(key).alias("_jk"), *extra)
    l = left.withColumn("_jk", spread_key(left, key, spread))
    return l.join(r, [*group, "_jk"], "left").select(*left.columns, *extra)
