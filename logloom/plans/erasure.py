"""Erasing consumers from stored reduced output."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.plans.audiences import SHARED_ID
from logloom.plans.daily import day_layout, read_reduced
from logloom.sources.days import among, empty_replaced, replace_days
from logloom.sources.tables import materialize


def plain_id(consumer_id: Column) -> Column:
    """An id without the differences in case and outer spaces that its spellings show."""
    return F.lower(F.trim(consumer_id))


def opted_out(requests: DataFrame, id_method: int = 160) -> DataFrame:
    """Ids of consumers whose requests carry the opt-out method."""
    return requests.where((F.col("consumer_id_method") == id_method) & F.col("consumer_id").isNotNull()).select("consumer_id").distinct()


def erase_consumers(spark: SparkSession, root: str, consumers: DataFrame, partitions: int | None = None) -> list:
    """Rewrite the days under ``root`` that hold any of ``consumers`` (consumer_id) without their rows.

    Ids match whatever their case and outer spaces.  The id that untracked
    devices share is never erased.  Other days' files stay untouched.  A day's
    remaining rows are written in full before its old ones go, and no replaced
    file keeps its rows.  Returns the rewritten days; a second run finds none.
    """
    listed = materialize(consumers.select(plain_id(F.col("consumer_id")).alias("erased")).where(F.col("erased") != SHARED_ID).distinct())
    stored = read_reduced(spark, root)
    match = plain_id(F.col("consumer_id")) == F.col("erased")
    days = [r.log_day for r in stored.join(listed, match, "left_semi").select("log_day").distinct().collect()]
    if days:
        replace_days(day_layout(stored.where(among(F.col("log_day"), days)).join(listed, match, "left_anti"), partitions), root, days)
    else:
        empty_replaced(spark, root, stored.schema)
    return days


# Equivalent SQL: the stored rows of consumers who did not opt out.
ERASE_OPTED_OUT_CONSUMERS_SQL = f"""
SELECT * FROM reduced_history WHERE consumer_id IS NULL OR trim(consumer_id) = '{SHARED_ID}' OR lower(trim(consumer_id)) NOT IN (
  SELECT lower(trim(consumer_id)) FROM ad_requests WHERE consumer_id_method = 160 AND consumer_id IS NOT NULL
)
"""
