"""Data-quality jobs over the request and metadata tables."""

from pyspark.sql import DataFrame, SparkSession

from logloom.functions.time import duckdb_epoch_seconds, duckdb_zone_offset_minutes
from logloom.operators import quality
from logloom.schemas import REQUEST_CORE_COLUMNS
from logloom.sources.tables import load_table


def _requests(spark, root):
    return load_table(spark, root, "ad_requests")


def _metadata(spark, root):
    return load_table(spark, root, "request_metadata")


def request_validation_report(spark: SparkSession, root: str) -> DataFrame:
    """Daily data-quality counts of the request log."""
    return quality.validation_report(_requests(spark, root))


def dedupe_requests(spark: SparkSession, root: str) -> DataFrame:
    """The request log with exact re-deliveries removed."""
    return quality.dedupe_requests(_requests(spark, root))


def duplicate_request_ids(spark: SparkSession, root: str) -> DataFrame:
    """Request ids carried by several rows, and whether the copies are identical."""
    return quality.duplicate_request_ids(_requests(spark, root))


def late_requests(spark: SparkSession, root: str) -> DataFrame:
    """Requests delivered in a later day's log than their UTC date."""
    return quality.late_requests(_requests(spark, root))


def unmatched_requests(spark: SparkSession, root: str) -> DataFrame:
    """Daily count of requests that find no metadata row."""
    return quality.unmatched_requests(_requests(spark, root), _metadata(spark, root))


def orphan_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Metadata rows describing no known request."""
    return quality.orphan_metadata(_metadata(spark, root), _requests(spark, root))


def metadata_multiplicity(spark: SparkSession, root: str) -> DataFrame:
    """Request ids with several metadata rows."""
    return quality.metadata_multiplicity(_metadata(spark, root))


def zone_offset_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Requests whose written zone disagrees with the recorded offset."""
    return quality.zone_offset_mismatch(_requests(spark, root))


def late_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Metadata rows per day by whether their request arrived the same day, another day, or never."""
    return quality.metadata_day_alignment(_metadata(spark, root), _requests(spark, root))


_TS = duckdb_epoch_seconds("request_time")

# Equivalent SQL: daily quality counts.
REQUEST_VALIDATION_REPORT_SQL = f"""
SELECT log_day, count(*) AS rows,
       count(*) FILTER (WHERE consumer_id IS NULL) AS null_consumer,
       count(*) FILTER (WHERE request_id IS NULL) AS null_request_id,
       count(*) FILTER (WHERE {_TS} IS NULL) AS bad_time,
       count(*) FILTER (WHERE latitude = 0 AND longitude = 0) AS zero_location,
       count(*) FILTER (WHERE latitude IS NULL OR longitude IS NULL) AS missing_location,
       count(*) FILTER (WHERE request_source = 4 AND consumer_id_method = 150) AS kept
FROM ad_requests GROUP BY log_day
"""

# Equivalent SQL: distinct request rows.
DEDUPE_REQUESTS_SQL = f"SELECT {', '.join(REQUEST_CORE_COLUMNS)} FROM (SELECT DISTINCT * FROM ad_requests)"

# Equivalent SQL: request ids on several rows.
DUPLICATE_REQUEST_IDS_SQL = """
WITH d AS (
  SELECT DISTINCT * FROM ad_requests WHERE request_id IS NOT NULL
), per_distinct AS (
  SELECT request_id, count(*) AS distinct_rows, count(DISTINCT log_day) AS log_days FROM d GROUP BY request_id
), per_id AS (
  SELECT request_id, count(*) AS rows FROM ad_requests WHERE request_id IS NOT NULL
  GROUP BY request_id HAVING count(*) >= 2
)
SELECT i.request_id, i.rows, d.distinct_rows, d.log_days FROM per_id i JOIN per_distinct d USING (request_id)
"""

# Equivalent SQL: late deliveries.
LATE_REQUESTS_SQL = f"""
SELECT request_id, consumer_id, log_day, ts AS time_stamp,
       CAST(log_day - utc_day AS INTEGER) AS days_late
FROM (SELECT *, DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER) AS utc_day
      FROM (SELECT *, {_TS} AS ts FROM ad_requests))
WHERE ts IS NOT NULL AND log_day > utc_day
"""

# Equivalent SQL: unmatched requests per day.
UNMATCHED_REQUESTS_SQL = """
SELECT log_day, count(request_id) AS requests,
       count(*) FILTER (WHERE request_id IS NOT NULL AND request_id NOT IN
                        (SELECT request_id FROM request_metadata WHERE request_id IS NOT NULL)) AS unmatched,
       count(*) FILTER (WHERE request_id IS NULL) AS null_ids
FROM ad_requests GROUP BY log_day
"""

# Equivalent SQL: metadata rows with an unknown request id.
ORPHAN_METADATA_SQL = """
SELECT * FROM request_metadata m WHERE m.request_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM ad_requests r WHERE r.request_id = m.request_id)
"""

# Equivalent SQL: request ids with several metadata rows.
METADATA_MULTIPLICITY_SQL = """
SELECT request_id, count(*) AS rows, count(DISTINCT iab_category) AS categories
FROM request_metadata WHERE request_id IS NOT NULL GROUP BY request_id HAVING count(*) >= 2
"""

# Equivalent SQL: zone and recorded offset disagree.
ZONE_OFFSET_MISMATCH_SQL = f"""
SELECT request_id, log_day, request_time, CAST(text_offset AS INTEGER) AS text_offset, timezone_offset
FROM (SELECT *, {duckdb_zone_offset_minutes('request_time')} AS text_offset, {_TS} AS ts FROM ad_requests)
WHERE ts IS NOT NULL AND timezone_offset IS NOT NULL AND text_offset <> timezone_offset
"""

# Equivalent SQL: metadata rows by alignment with their requests' delivery days.
LATE_METADATA_SQL = """
WITH days AS (SELECT DISTINCT request_id, log_day FROM ad_requests WHERE request_id IS NOT NULL),
tagged AS (
  SELECT m.log_day, m.request_id,
         EXISTS (SELECT 1 FROM days d WHERE d.request_id = m.request_id) AS matched,
         EXISTS (SELECT 1 FROM days d WHERE d.request_id = m.request_id AND d.log_day = m.log_day) AS same
  FROM request_metadata m
)
SELECT log_day, count(*) AS metadata_rows,
       count(*) FILTER (WHERE request_id IS NOT NULL AND matched AND same) AS same_day,
       count(*) FILTER (WHERE request_id IS NOT NULL AND matched AND NOT same) AS other_day,
       count(*) FILTER (WHERE request_id IS NOT NULL AND NOT matched) AS unmatched,
       count(*) FILTER (WHERE request_id IS NULL) AS null_ids
FROM tagged GROUP BY log_day
"""
