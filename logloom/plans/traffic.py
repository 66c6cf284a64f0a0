"""Traffic reports over the whole request table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions.time import duckdb_epoch_seconds
from logloom.operators import traffic
from logloom.operators.forecast import forecast_counts
from logloom.sources.tables import load_table, materialize


def _requests(spark, root):
    return load_table(spark, root, "ad_requests")


def app_daily_reach(spark: SparkSession, root: str) -> DataFrame:
    """Daily requests and distinct consumers per app."""
    return traffic.app_daily_reach(_requests(spark, root))


def top_apps_by_requests(spark: SparkSession, root: str) -> DataFrame:
    """The twenty apps with most requests, ranked, with their usual names."""
    return traffic.top_apps_by_requests(_requests(spark, root))


def device_os_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Requests and consumers per device OS and version."""
    return traffic.device_os_breakdown(_requests(spark, root))


def geo_cell_counts(spark: SparkSession, root: str) -> DataFrame:
    """Requests and consumers per one-degree cell."""
    return traffic.geo_cell_counts(_requests(spark, root))


def hourly_local_volume(spark: SparkSession, root: str) -> DataFrame:
    """Request volume by the consumer's local hour of day."""
    return traffic.hourly_local_volume(_requests(spark, root))


def source_method_mix(spark: SparkSession, root: str) -> DataFrame:
    """Daily rows per traffic-code combination."""
    return traffic.source_method_mix(_requests(spark, root))


def serve_time_stats_by_app(spark: SparkSession, root: str) -> DataFrame:
    """Ad-serving latency statistics per app."""
    return traffic.serve_time_stats_by_app(_requests(spark, root))


def bid_floor_by_placement(spark: SparkSession, root: str) -> DataFrame:
    """Bid price floors per placement."""
    return traffic.bid_floor_by_placement(_requests(spark, root))


def approx_serve_time_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate daily latency quantiles."""
    return traffic.approx_serve_time_quantiles(_requests(spark, root))


def forecast_requests_by_app(spark: SparkSession, root: str) -> DataFrame:
    """Expected requests of each app on each of the seven days after the log's last."""
    return forecast_app_requests(_requests(spark, root))


def forecast_app_requests(requests: DataFrame, days: int = 7) -> DataFrame:
    """``(app_id, log_day, expected_requests)`` for the days after the last one in ``requests``."""
    counts = materialize(requests.groupBy("app_id", "log_day").agg(F.count(F.lit(1)).alias("requests")))
    return forecast_counts(counts, "app_id", "log_day", "requests", days).withColumnRenamed("expected", "expected_requests")


# Equivalent SQL: daily reach per app.
APP_DAILY_REACH_SQL = """
SELECT log_day, app_id, count(*) AS requests, count(DISTINCT consumer_id) AS consumers
FROM ad_requests WHERE app_id IS NOT NULL GROUP BY log_day, app_id
"""

# Equivalent SQL: the twenty busiest apps with their most frequent names.
TOP_APPS_BY_REQUESTS_SQL = """
WITH counts AS (
  SELECT app_id, count(*) AS requests FROM ad_requests WHERE app_id IS NOT NULL GROUP BY app_id
), names AS (
  SELECT app_id, app_name, row_number() OVER (PARTITION BY app_id ORDER BY count(*) DESC, app_name) AS k
  FROM ad_requests WHERE app_id IS NOT NULL AND app_name IS NOT NULL GROUP BY app_id, app_name
), ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY requests DESC, app_id) AS INTEGER) AS rank, app_id, requests
  FROM counts
)
SELECT r.rank, r.app_id, n.app_name, r.requests
FROM ranked r LEFT JOIN names n ON n.app_id = r.app_id AND n.k = 1
WHERE r.rank <= 20
"""

# Equivalent SQL: requests and consumers per OS and version.
DEVICE_OS_BREAKDOWN_SQL = """
SELECT lower(mobile_device_os) AS os, mobile_device_os_version AS os_version,
       count(*) AS requests, count(DISTINCT consumer_id) AS consumers
FROM ad_requests GROUP BY 1, 2
"""

# Equivalent SQL: requests and consumers per one-degree cell.
GEO_CELL_COUNTS_SQL = """
SELECT CAST(floor(latitude) AS INTEGER) AS cell_lat, CAST(floor(longitude) AS INTEGER) AS cell_lon,
       count(*) AS requests, count(DISTINCT consumer_id) AS consumers
FROM ad_requests
WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT (latitude = 0 AND longitude = 0)
GROUP BY 1, 2
"""

# Equivalent SQL: volume by local hour.
HOURLY_LOCAL_VOLUME_SQL = f"""
WITH t AS (
  SELECT {duckdb_epoch_seconds('request_time')} AS ts, timezone_offset, consumer_id FROM ad_requests
)
SELECT CAST(((ts + 60 * timezone_offset) // 3600) % 24 + 24 AS INTEGER) % 24 AS local_hour,
       count(*) AS requests, count(DISTINCT consumer_id) AS consumers
FROM t WHERE ts IS NOT NULL AND timezone_offset IS NOT NULL GROUP BY 1
"""

# Equivalent SQL: rows per day and traffic-code combination.
SOURCE_METHOD_MIX_SQL = """
SELECT log_day, request_source, consumer_id_method, count(*) AS rows
FROM ad_requests GROUP BY 1, 2, 3
"""

# Equivalent SQL: latency per app.
SERVE_TIME_STATS_BY_APP_SQL = """
SELECT app_id, count(*) AS requests, avg(total_ad_serve_time) AS mean_ms,
       min(total_ad_serve_time) AS min_ms, max(total_ad_serve_time) AS max_ms,
       CAST(quantile_disc(total_ad_serve_time, 0.5) AS INTEGER) AS median_ms
FROM ad_requests WHERE app_id IS NOT NULL AND total_ad_serve_time IS NOT NULL GROUP BY app_id
"""

# Equivalent SQL: bid floors per placement.
BID_FLOOR_BY_PLACEMENT_SQL = """
SELECT placement_id, count(*) AS requests, count(bid_price_floor) AS priced,
       avg(bid_price_floor) AS mean_floor, max(bid_price_floor) AS max_floor
FROM ad_requests WHERE placement_id IS NOT NULL GROUP BY placement_id
"""
