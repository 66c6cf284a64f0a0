"""The reduction's stages as stand-alone jobs over the request tables.

Each job reads the tables kept under ``root`` and runs one stage of the
reduction over the whole table, so a stage can be inspected on its own.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions.time import duckdb_epoch_seconds, epoch_seconds
from logloom.operators.keyed import count_by_key, drop_heavy_keys, heavy_keys
from logloom.operators.requests import attach_metadata, filter_requests, project_requests
from logloom.operators.text import tokenize
from logloom.schemas import CARRIED_COLUMNS, REQUEST_CORE_COLUMNS
from logloom.sources.tables import load_table

SELECT_DAY = "2026-03-09"


def _requests(spark, root):
    return load_table(spark, root, "ad_requests")


def filter_requests_job(spark: SparkSession, root: str) -> DataFrame:
    """Requests of the traffic class the reduction works on (source 4, id method 150)."""
    return filter_requests(_requests(spark, root)).select(*REQUEST_CORE_COLUMNS)


def project_requests_job(spark: SparkSession, root: str) -> DataFrame:
    """Kept requests narrowed to ``time_stamp`` and the 13 carried columns."""
    return project_requests(filter_requests(_requests(spark, root)))


def request_epoch_seconds_job(spark: SparkSession, root: str) -> DataFrame:
    """Every request's time string with its epoch seconds, whatever its traffic class."""
    return _requests(spark, root).select(
        "request_id", "request_time", epoch_seconds("request_time").alias("time_stamp")
    )


def consumer_request_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Kept requests per consumer; the null consumer forms a row counting 0."""
    return count_by_key(filter_requests(_requests(spark, root)), "consumer_id")


def heavy_consumers_job(spark: SparkSession, root: str, max_count: int = 10000) -> DataFrame:
    """Consumers with more than ``max_count`` kept requests over the whole table."""
    return heavy_keys(filter_requests(_requests(spark, root)), "consumer_id", max_count)


def drop_heavy_consumers_job(spark: SparkSession, root: str, max_count: int = 10000) -> DataFrame:
    """Kept requests without any row of a heavy consumer; null consumers stay."""
    kept = filter_requests(_requests(spark, root)).select(*REQUEST_CORE_COLUMNS)
    return drop_heavy_keys(kept, "consumer_id", max_count)


def attach_metadata_job(spark: SparkSession, root: str) -> DataFrame:
    """Every request with the category of each matching metadata row, or null."""
    requests = _requests(spark, root).select("request_id", "consumer_id", "log_day")
    return attach_metadata(requests, load_table(spark, root, "request_metadata"))


def select_day(requests: DataFrame, day: str) -> DataFrame:
    """Rows delivered in ``day``'s log.

    The predicate is on the delivery-day column only, so on a day-partitioned
    dataset it prunes to that day's folder, and on a flat Parquet table it
    is pushed to the scan and skips row groups of other days.
    """
    return requests.where(F.col("log_day") == F.lit(day).cast("date"))


def select_day_job(spark: SparkSession, root: str, day: str = SELECT_DAY) -> DataFrame:
    """The request log restricted to one delivery day."""
    return select_day(_requests(spark, root), day).select(*REQUEST_CORE_COLUMNS)


def tokenize_lines_job(spark: SparkSession, root: str) -> DataFrame:
    """One row per space-separated token of every text line, with its 1-based position."""
    lines = load_table(spark, root, "text_files")
    return tokenize(lines, "line", keep=("path", "line_no"), position=True)


_CORE = ", ".join(REQUEST_CORE_COLUMNS)
_KEPT = "request_source = 4 AND consumer_id_method = 150"

# Equivalent SQL: kept requests.
FILTER_REQUESTS_SQL = f"SELECT {_CORE} FROM ad_requests WHERE {_KEPT}"

# Equivalent SQL: kept requests projected to the 14 reduction columns.
PROJECT_REQUESTS_SQL = (
    f"SELECT {duckdb_epoch_seconds('request_time')} AS time_stamp, {', '.join(CARRIED_COLUMNS)} "
    f"FROM ad_requests WHERE {_KEPT}"
)

# Equivalent SQL: epoch seconds of every request time.
REQUEST_EPOCH_SECONDS_SQL = (
    f"SELECT request_id, request_time, {duckdb_epoch_seconds('request_time')} AS time_stamp "
    "FROM ad_requests"
)

# Equivalent SQL: kept requests per consumer, the null consumer counting 0.
CONSUMER_REQUEST_COUNTS_SQL = (
    f"SELECT consumer_id, count(consumer_id) AS consumer_id_count FROM ad_requests WHERE {_KEPT} "
    "GROUP BY consumer_id"
)

# Equivalent SQL: consumers above the limit of 10000 kept requests.
HEAVY_CONSUMERS_SQL = f"SELECT * FROM ({CONSUMER_REQUEST_COUNTS_SQL}) WHERE consumer_id_count > 10000"

# Equivalent SQL: kept requests of consumers within the limit, null consumers included.
DROP_HEAVY_CONSUMERS_SQL = (
    f"SELECT {_CORE} FROM ad_requests WHERE {_KEPT} AND (consumer_id IS NULL OR consumer_id NOT IN "
    f"(SELECT consumer_id FROM ({HEAVY_CONSUMERS_SQL})))"
)

# Equivalent SQL: every request joined to its metadata rows.
ATTACH_METADATA_SQL = """
SELECT r.request_id, r.consumer_id, r.log_day, m.iab_category
FROM ad_requests r LEFT JOIN request_metadata m ON r.request_id = m.request_id
"""

# Equivalent SQL: the rows of one delivery day.
SELECT_DAY_SQL = f"SELECT {_CORE} FROM ad_requests WHERE log_day = DATE '{SELECT_DAY}'"

# Equivalent SQL: tokens of every text line with their positions.
TOKENIZE_LINES_SQL = """
SELECT path, line_no, CAST(pos AS INTEGER) AS position, words[pos] AS word
FROM (SELECT path, line_no, string_split(line, ' ') AS words FROM text_files),
     LATERAL (SELECT unnest(range(1, len(words) + 1)) AS pos)
"""
