"""Per-consumer reports over the whole request table."""

from pyspark.sql import DataFrame, SparkSession

from logloom.functions.time import duckdb_epoch_seconds
from logloom.operators import consumers
from logloom.plans.reduction import reduce_requests_tables
from logloom.schemas import REQUEST_CORE_COLUMNS
from logloom.sources.tables import load_table


def _requests(spark, root):
    return load_table(spark, root, "ad_requests")


def consumer_activity_span(spark: SparkSession, root: str) -> DataFrame:
    """Requests, active days, first and last request time per consumer."""
    return consumers.consumer_activity_span(_requests(spark, root))


def requests_per_consumer_day(spark: SparkSession, root: str) -> DataFrame:
    """Kept requests per consumer per delivery day."""
    return consumers.requests_per_consumer_day(_requests(spark, root))


def top_consumers_by_day(spark: SparkSession, root: str) -> DataFrame:
    """The ten busiest consumers of each delivery day."""
    return consumers.top_consumers_by_day(_requests(spark, root))


def consumer_request_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Spacing of each consumer's requests in time."""
    return consumers.consumer_request_gaps(_requests(spark, root))


def consumer_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Sessions of each consumer, split at silences above thirty minutes."""
    return consumers.consumer_sessions(_requests(spark, root))


def category_mix_per_consumer(spark: SparkSession, root: str) -> DataFrame:
    """Each consumer's content-category mix in the reduced requests."""
    return consumers.category_mix(reduce_requests_tables(spark, root))


def top_category_per_consumer(spark: SparkSession, root: str) -> DataFrame:
    """Each consumer's most frequent content category in the reduced requests."""
    return consumers.top_category(consumers.category_mix(reduce_requests_tables(spark, root)))


def home_location_per_consumer(spark: SparkSession, root: str) -> DataFrame:
    """Each consumer's mean at-home position."""
    return consumers.home_location(_requests(spark, root))


def consumer_profile_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """One settled gender and birth year per consumer."""
    return consumers.profile_snapshot(_requests(spark, root))


def consumer_id_variants(spark: SparkSession, root: str) -> DataFrame:
    """Consumer ids that differ only by case or surrounding spaces."""
    return consumers.consumer_id_variants(_requests(spark, root))


def sample_requests_by_consumer(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """Up to ``k`` random requests of every consumer."""
    return consumers.sample_per_consumer(_requests(spark, root), k, columns=REQUEST_CORE_COLUMNS)


_TS = duckdb_epoch_seconds("request_time")

# Equivalent SQL: activity span per consumer.
CONSUMER_ACTIVITY_SPAN_SQL = f"""
SELECT consumer_id, count(*) AS requests, count(DISTINCT log_day) AS days,
       min({_TS}) AS first_seen, max({_TS}) AS last_seen
FROM ad_requests WHERE consumer_id IS NOT NULL GROUP BY consumer_id
"""

# Equivalent SQL: kept requests per consumer and day.
REQUESTS_PER_CONSUMER_DAY_SQL = """
SELECT consumer_id, log_day, count(*) AS requests FROM ad_requests
WHERE request_source = 4 AND consumer_id_method = 150 AND consumer_id IS NOT NULL
GROUP BY consumer_id, log_day
"""

# Equivalent SQL: top ten consumers per day.
TOP_CONSUMERS_BY_DAY_SQL = """
SELECT log_day, CAST(rank AS INTEGER) AS rank, consumer_id, requests FROM (
  SELECT log_day, consumer_id, count(*) AS requests,
         row_number() OVER (PARTITION BY log_day ORDER BY count(*) DESC, consumer_id) AS rank
  FROM ad_requests WHERE consumer_id IS NOT NULL GROUP BY log_day, consumer_id
) WHERE rank <= 10
"""

# Equivalent SQL: gaps between consecutive requests, row by row.
CONSUMER_REQUEST_GAPS_SQL = f"""
WITH t AS (
  SELECT consumer_id, {_TS} AS ts FROM ad_requests WHERE consumer_id IS NOT NULL
), g AS (
  SELECT consumer_id, ts, ts - lag(ts) OVER (PARTITION BY consumer_id ORDER BY ts) AS gap
  FROM t WHERE ts IS NOT NULL
)
SELECT consumer_id, count(gap) AS gaps, min(gap) AS min_gap, max(gap) AS max_gap,
       (max(ts) - min(ts)) / count(gap) AS mean_gap
FROM g GROUP BY consumer_id HAVING count(gap) >= 1
"""

# Equivalent SQL: sessions split at silences above 1800 seconds, row by row.
CONSUMER_SESSIONS_SQL = f"""
WITH t AS (
  SELECT consumer_id, {_TS} AS ts FROM ad_requests WHERE consumer_id IS NOT NULL
), s AS (
  SELECT consumer_id, ts,
         CASE WHEN ts - lag(ts) OVER (PARTITION BY consumer_id ORDER BY ts) <= 1800 THEN 0 ELSE 1 END AS st
  FROM t WHERE ts IS NOT NULL
), n AS (
  SELECT consumer_id, ts, sum(st) OVER (PARTITION BY consumer_id ORDER BY ts
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
  FROM s
)
SELECT consumer_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS requests
FROM n GROUP BY consumer_id, session
"""

_REDUCED = """
WITH kept AS (
  SELECT * FROM ad_requests WHERE request_source = 4 AND consumer_id_method = 150
), heavy AS (
  SELECT consumer_id FROM kept WHERE consumer_id IS NOT NULL GROUP BY consumer_id HAVING count(*) > 10000
), reduced AS (
  SELECT r.consumer_id, m.iab_category
  FROM kept r LEFT JOIN request_metadata m ON r.request_id = m.request_id
  WHERE r.consumer_id IS NULL OR r.consumer_id NOT IN (SELECT consumer_id FROM heavy)
), mix AS (
  SELECT consumer_id, iab_category, count(*) AS requests
  FROM reduced WHERE consumer_id IS NOT NULL AND iab_category IS NOT NULL
  GROUP BY consumer_id, iab_category
)
"""

# Equivalent SQL: category mix of reduced requests.
CATEGORY_MIX_PER_CONSUMER_SQL = _REDUCED + """
SELECT consumer_id, iab_category, requests,
       requests / sum(requests) OVER (PARTITION BY consumer_id) AS share
FROM mix
"""

# Equivalent SQL: top category of reduced requests.
TOP_CATEGORY_PER_CONSUMER_SQL = _REDUCED + """
SELECT consumer_id, iab_category, requests, total FROM (
  SELECT consumer_id, iab_category, requests, sum(requests) OVER (PARTITION BY consumer_id) AS total,
         row_number() OVER (PARTITION BY consumer_id ORDER BY requests DESC, iab_category) AS k
  FROM mix
) WHERE k = 1
"""

# Equivalent SQL: mean at-home position.
HOME_LOCATION_PER_CONSUMER_SQL = """
SELECT consumer_id, count(*) AS home_rows, avg(latitude) AS home_lat, avg(longitude) AS home_lon
FROM ad_requests
WHERE consumer_id IS NOT NULL AND at_home_or_away = 1 AND latitude IS NOT NULL
  AND longitude IS NOT NULL AND NOT (latitude = 0 AND longitude = 0)
GROUP BY consumer_id
"""

# Equivalent SQL: settled gender and birth year.
CONSUMER_PROFILE_SNAPSHOT_SQL = """
WITH base AS (
  SELECT consumer_id, upper(trim(gender)) AS g,
         CASE WHEN birth_year BETWEEN 1910 AND 2015 THEN birth_year END AS y
  FROM ad_requests WHERE consumer_id IS NOT NULL
), years AS (
  SELECT consumer_id, y, row_number() OVER (PARTITION BY consumer_id ORDER BY count(*) DESC, y) AS k
  FROM base WHERE y IS NOT NULL GROUP BY consumer_id, y
), per AS (
  SELECT consumer_id, count(*) AS rows, count(*) FILTER (WHERE g = 'M') AS m,
         count(*) FILTER (WHERE g = 'F') AS f
  FROM base GROUP BY consumer_id
)
SELECT p.consumer_id, CASE WHEN m > f THEN 'M' WHEN f > m THEN 'F' END AS gender,
       CAST(y.y AS INTEGER) AS birth_year, p.rows
FROM per p LEFT JOIN years y ON y.consumer_id = p.consumer_id AND y.k = 1
"""

# Equivalent SQL: ids written in several spellings.
CONSUMER_ID_VARIANTS_SQL = """
SELECT lower(trim(consumer_id)) AS norm_id, count(DISTINCT consumer_id) AS variants, count(*) AS rows
FROM ad_requests WHERE consumer_id IS NOT NULL GROUP BY 1 HAVING count(DISTINCT consumer_id) >= 2
"""
