"""Approximate reports over the request table, cheap at very large scale."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.operators.sketches import approx_distinct_by, common_members, heavy_hitters, minhash_signatures, similar_sets
from logloom.operators.models import known_consumers
from logloom.schemas import ZERO_CONSUMER_ID
from logloom.sources.tables import load_table


def approx_distinct_consumers_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct consumers per day, with exact row counts."""
    est = approx_distinct_by(load_table(spark, root, "ad_requests"), "log_day", "consumer_id")
    return est.select("log_day", F.col("distinct").alias("consumers"), "rows")


def approx_heavy_consumers(spark: SparkSession, root: str) -> DataFrame:
    """Consumers carrying at least 1% of all requests (none under 0.5%), in one bounded pass."""
    return heavy_hitters(load_table(spark, root, "ad_requests"), "consumer_id")


def app_audiences(requests: DataFrame) -> DataFrame:
    """``(app_id, consumer_id)`` usage rows, the tracking-disabled id left out."""
    return requests.where(
        F.col("app_id").isNotNull()
        & F.col("consumer_id").isNotNull()
        & (F.col("consumer_id") != ZERO_CONSUMER_ID)
    ).select("app_id", "consumer_id")


def approx_app_similarity(spark: SparkSession, root: str) -> DataFrame:
    """App pairs whose audiences overlap strongly, by estimated Jaccard similarity."""
    sigs = minhash_signatures(app_audiences(load_table(spark, root, "ad_requests")), "app_id", "consumer_id")
    pairs = similar_sets(sigs, "app_id")
    return pairs.select(F.col("set_a").alias("app_a"), F.col("set_b").alias("app_b"), "est_jaccard")


def consumer_app_pairs_approx(spark: SparkSession, root: str) -> DataFrame:
    """App pairs that many consumers share, with their estimated number.

    Every pair shared by at least 2% of all consumers is reported, and none under 1%.
    """
    users = known_consumers(load_table(spark, root, "ad_requests")).select("app_id", "consumer_id")
    pairs = common_members(users, "app_id", "consumer_id")
    return pairs.select(F.col("set_a").alias("app_a"), F.col("set_b").alias("app_b"), F.col("est_common").alias("est_consumers"))
