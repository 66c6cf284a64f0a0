"""Streaming jobs over the tables under a folder, run until all available input is consumed.

Each job streams the table files as they arrive in ``root``, keeps its
progress in a fresh checkpoint folder under the shared checkpoint root, and
returns the final state once the available input has been processed.
"""

from pyspark.sql import DataFrame, SparkSession

from logloom.plans.daily import read_reduced
from logloom.sources.tables import scratch_path
from logloom.streaming import jobs
from logloom.streaming.sources import stream_table


def stream_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Running word counts over the text lines."""
    work = scratch_path(spark, "stream-words")
    return jobs.run_word_count(spark, stream_table(spark, root, "text_files"), f"{work}/out", f"{work}/_ck")


def stream_requests_per_minute(spark: SparkSession, root: str) -> DataFrame:
    """Requests and consumers per event-time minute, late arrivals included."""
    work = scratch_path(spark, "stream-minutes")
    return jobs.run_requests_per_minute(spark, stream_table(spark, root, "ad_requests"), work)


def stream_new_consumers(spark: SparkSession, root: str) -> DataFrame:
    """Each consumer's first delivery day and first request time."""
    work = scratch_path(spark, "stream-first")
    return jobs.run_first_sightings(spark, stream_table(spark, root, "ad_requests"), f"{work}/out", f"{work}/_ck")


def stream_enrich_requests(spark: SparkSession, root: str) -> DataFrame:
    """Requests joined with metadata as both streams arrive."""
    work = scratch_path(spark, "stream-enrich")
    return jobs.run_enrichment(
        spark, stream_table(spark, root, "ad_requests"), stream_table(spark, root, "request_metadata"), work
    )


def stream_reduce_requests(spark: SparkSession, root: str) -> DataFrame:
    """Day-by-day reduction of the arriving requests, every completed day emitted once."""
    work = scratch_path(spark, "stream-reduce")
    jobs.run_stream_reduction(
        spark, stream_table(spark, root, "ad_requests"), stream_table(spark, root, "request_metadata"), work, close_all=True
    )
    return read_reduced(spark, f"{work}/reduced")
