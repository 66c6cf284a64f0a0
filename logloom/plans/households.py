"""Household grouping of consumer ids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.operators.graph import component_sizes, components
from logloom.schemas import ZERO_CONSUMER_ID
from logloom.sources.tables import load_table


def household_links(requests: DataFrame) -> DataFrame:
    """Consumers grouped into households through chains of shared household ids."""
    known = requests.where(F.col("consumer_id").isNotNull() & (F.col("consumer_id") != ZERO_CONSUMER_ID))
    nodes = known.select("consumer_id")
    edges = known.where(F.col("assigned_household_id").isNotNull()).select("consumer_id", "assigned_household_id")
    labels = components(nodes, edges, "consumer_id", "assigned_household_id")
    return component_sizes(labels, "consumer_id")


def household_consumer_links(spark: SparkSession, root: str) -> DataFrame:
    """Household groups of every consumer id in the request table."""
    return household_links(load_table(spark, root, "ad_requests"))
