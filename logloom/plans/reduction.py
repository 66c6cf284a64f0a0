"""The request reduction.

Keep one traffic class, turn the request time into epoch seconds, drop every
request of a consumer with more than ``max_count`` kept requests in the run,
and attach the content category from the metadata log.  The heavy-consumer
limit is counted after filtering and before enriching; null consumers are
never heavy; duplicate metadata multiplies rows and unmatched requests get a
null category.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions.time import duckdb_epoch_seconds
from logloom.operators.keyed import drop_heavy_keys
from logloom.operators.layout import cluster_by, sort_within
from logloom.operators.requests import (
    attach_metadata,
    filter_requests,
    project_output,
    project_requests,
)
from logloom.schemas import CARRIED_COLUMNS
from logloom.sources.tables import load_table


def reduce_requests(
    requests: DataFrame,
    metadata: DataFrame,
    source: int = 4,
    id_method: int = 150,
    max_count: int = 10000,
    by_day: bool = False,
    carry=(),
    bucketed: bool = False,
) -> DataFrame:
    """The 15 reduced columns for one run of requests.

    With ``by_day`` every ``log_day`` is its own run: the limit is counted
    per day, a metadata row joins only requests of its own day, and
    ``log_day`` is kept as a 16th column.  ``carry`` names further request
    columns to keep after the reduced ones.  ``bucketed`` says that both logs
    are tables bucketed by request_id, which saves shuffling them.
    """
    day = ("log_day",) if by_day else ()
    kept = filter_requests(requests, source, id_method)
    projected = project_requests(kept, extra=(*day, *carry))
    remaining = drop_heavy_keys(projected, "consumer_id", max_count, group=day)
    enriched = attach_metadata(remaining, metadata, group=day, bucketed=bucketed)
    return project_output(enriched, extra=(*day, *carry))


def consumer_layout(df: DataFrame, partitions: int | None = 3000) -> DataFrame:
    """Per-consumer time series: one partition per consumer, sorted by time inside."""
    return sort_within(cluster_by(df, "consumer_id", partitions), "consumer_id", "time_stamp")


def reduce_requests_tables(spark: SparkSession, root: str, max_count: int = 10000) -> DataFrame:
    """Reduce the whole request and metadata tables under ``root`` as one run."""
    return reduce_requests(
        load_table(spark, root, "ad_requests"),
        load_table(spark, root, "request_metadata"),
        max_count=max_count,
    )


def reduce_requests_by_day_tables(spark: SparkSession, root: str, max_count: int = 10000) -> DataFrame:
    """Reduce every log day of the tables under ``root`` as its own run."""
    return reduce_requests(
        load_table(spark, root, "ad_requests"),
        load_table(spark, root, "request_metadata"),
        max_count=max_count,
        by_day=True,
    )


def category_daily_counts(reduced_by_day: DataFrame) -> DataFrame:
    """Reduced rows per (log_day, iab_category); a null category is its own group."""
    return reduced_by_day.groupBy("log_day", "iab_category").agg(F.count(F.lit(1)).alias("requests"))


def iab_category_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    """Reduced requests per content category per day, as the daily reduced output carries them."""
    return category_daily_counts(reduce_requests_by_day_tables(spark, root))


_CARRIED_SQL = ", ".join(f"r.{c}" for c in CARRIED_COLUMNS)

# Equivalent SQL of the whole-run reduction with the default limit of 10000.
REDUCE_REQUESTS_SQL = f"""
WITH kept AS (
  SELECT * FROM ad_requests WHERE request_source = 4 AND consumer_id_method = 150
), heavy AS (
  SELECT consumer_id FROM kept WHERE consumer_id IS NOT NULL
  GROUP BY consumer_id HAVING count(*) > 10000
), remaining AS (
  SELECT * FROM kept WHERE consumer_id IS NULL OR consumer_id NOT IN (SELECT consumer_id FROM heavy)
)
SELECT {duckdb_epoch_seconds('r.request_time')} AS time_stamp, {_CARRIED_SQL}, m.iab_category
FROM remaining r LEFT JOIN request_metadata m ON r.request_id = m.request_id
"""

# Equivalent SQL of the per-day reduction: limit and metadata join within each log day.
REDUCE_REQUESTS_BY_DAY_SQL = f"""
WITH kept AS (
  SELECT * FROM ad_requests WHERE request_source = 4 AND consumer_id_method = 150
), heavy AS (
  SELECT log_day, consumer_id FROM kept WHERE consumer_id IS NOT NULL
  GROUP BY log_day, consumer_id HAVING count(*) > 10000
), remaining AS (
  SELECT k.* FROM kept k ANTI JOIN heavy h ON k.log_day = h.log_day AND k.consumer_id = h.consumer_id
)
SELECT {duckdb_epoch_seconds('r.request_time')} AS time_stamp, {_CARRIED_SQL}, m.iab_category,
       r.log_day
FROM remaining r LEFT JOIN request_metadata m
  ON r.request_id = m.request_id AND r.log_day = m.log_day
"""

# Equivalent SQL: reduced rows per day and category.
IAB_CATEGORY_DAILY_COUNTS_SQL = (
    f"SELECT log_day, iab_category, count(*) AS requests FROM ({REDUCE_REQUESTS_BY_DAY_SQL}) GROUP BY 1, 2"
)
