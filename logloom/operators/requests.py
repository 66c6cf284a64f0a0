"""Row operators of the request reduction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.functions.time import epoch_seconds
from logloom.operators.joins import left_join_spread_nulls
from logloom.schemas import CARRIED_COLUMNS, REDUCED_COLUMNS

def filter_requests(df: DataFrame, source: int = 4, id_method: int = 150) -> DataFrame:
    """Keep one traffic class: both codes must match; a null in either drops the row.

    Written as a plain predicate, so it reaches the scan as pushed filters.
    """
    return df.where((F.col("request_source") == source) & (F.col("consumer_id_method") == id_method))


def project_requests(df: DataFrame, extra=()) -> DataFrame:
    """Narrow to ``time_stamp`` and the 13 carried columns (plus ``extra``)."""
    return df.select(epoch_seconds("request_time").alias("time_stamp"), *CARRIED_COLUMNS, *extra)


def project_output(df: DataFrame, extra=()) -> DataFrame:
    """The 15 reduced columns in their fixed order (plus ``extra``), join helpers dropped."""
    return df.select(*REDUCED_COLUMNS, *extra)


def attach_metadata(
    df: DataFrame,
    meta: DataFrame,
    on: str = "request_id",
    columns=("iab_category",),
    group=(),
    bucketed: bool = False,
) -> DataFrame:
    """Left outer equi join to a projection of the metadata log.

    Each row gets one output row per metadata row with an equal non-null key
    (duplicates multiply) or one row with nulls.  Nothing is deduplicated.
    ``group`` adds equality columns, such as the log day.  Null-key rows are
    spread across partitions rather than hashed into one
    (:func:`logloom.operators.joins.left_join_spread_nulls`).  Where both
    sides are tables ``bucketed`` by ``on``
    (:func:`logloom.sources.tables.store_bucketed`), rows already lie where they
    match, and neither side is shuffled.
    """
    right = meta.select(*group, on, *columns)
    if bucketed:
        return df.join(right, [*group, on], "left").select(*df.columns, *columns)
    return left_join_spread_nulls(df, right, on, group)
