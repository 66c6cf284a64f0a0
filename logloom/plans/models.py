"""Learned estimates: missing demographics and categories, home clusters, segments, bots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.operators import bots, models
from logloom.operators.consumers import home_location, profile_snapshot
from logloom.operators.requests import attach_metadata
from logloom.plans.reduction import reduce_requests
from logloom.sources.tables import load_table

HOME_CLUSTERS = 12
SEGMENTS = 8


def _requests(spark, root):
    return load_table(spark, root, "ad_requests")


def _categories(spark, root, requests):
    return attach_metadata(
        requests.select("request_id", "consumer_id"), load_table(spark, root, "request_metadata")
    ).where(F.col("iab_category").isNotNull())


def consumer_labels(requests: DataFrame) -> DataFrame:
    """Settled gender and birth year of every known consumer (nulls where unknown)."""
    return models.known_consumers(profile_snapshot(requests))


def predict_consumer_gender(spark: SparkSession, root: str) -> DataFrame:
    """Gender of consumers who never report it, learned from apps and categories of those who do."""
    requests = _requests(spark, root)
    bags = models.consumer_bags(requests, _categories(spark, root, requests))
    return models.predict_gender(bags, consumer_labels(requests))


def predict_birth_decade(spark: SparkSession, root: str) -> DataFrame:
    """Birth decade of consumers who never report a year, from apps, categories and devices."""
    requests = _requests(spark, root)
    bags = models.consumer_bags(requests, _categories(spark, root, requests), devices=True)
    return models.predict_decade(bags, consumer_labels(requests))


def predict_missing_category(spark: SparkSession, root: str) -> DataFrame:
    """Top-level category of reduced requests that found no metadata."""
    reduced = reduce_requests(
        _requests(spark, root), load_table(spark, root, "request_metadata"), carry=("request_category",)
    )
    return models.predict_category(reduced)


def cluster_home_locations(spark: SparkSession, root: str, k: int = HOME_CLUSTERS) -> DataFrame:
    """Consumers' home positions grouped into ``k`` geographic clusters."""
    home = home_location(_requests(spark, root))
    clustered = models.cluster_points(home, ["home_lat", "home_lon"], k)
    return clustered.select(
        "consumer_id",
        "cluster",
        "home_rows",
        "home_lat",
        "home_lon",
        F.col("center_home_lat").alias("center_lat"),
        F.col("center_home_lon").alias("center_lon"),
    )


def consumer_segments(spark: SparkSession, root: str, k: int = SEGMENTS) -> DataFrame:
    """Behaviour segments of consumers by the mix of their apps and content categories."""
    requests = _requests(spark, root)
    bags = models.consumer_bags(requests, _categories(spark, root, requests))
    return models.segment_bags(bags, k)


def detect_bot_consumers(spark: SparkSession, root: str) -> DataFrame:
    """Consumers whose request timing looks automated, with the reasons."""
    return bots.flag_bots(bots.timing_profile(_requests(spark, root)))
