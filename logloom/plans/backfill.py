"""Repairing stored reduced output with categories that arrived late."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.plans.daily import day_layout, read_reduced
from logloom.sources.days import among, replace_days
from logloom.sources.tables import materialize


def late_categories(rows: DataFrame, metadata: DataFrame) -> DataFrame:
    """``(request_id, log_day, late_category)`` for the ``rows`` without a category that a later day's metadata names.

    The earliest such day counts, with one row for each of its metadata rows.
    """
    asked = rows.where(F.col("iab_category").isNull() & F.col("request_id").isNotNull()).select("request_id", "log_day").distinct()
    known = metadata.where(F.col("iab_category").isNotNull()).select("request_id", F.col("log_day").alias("late_day"), F.col("iab_category").alias("late_category"))
    first = asked.join(known, "request_id").where("late_day > log_day").groupBy("request_id", "log_day").agg(F.min("late_day").alias("late_day"))
    return first.join(known, ["request_id", "late_day"]).select("request_id", "log_day", "late_category")


def backfill_categories(spark: SparkSession, root: str, metadata: DataFrame, partitions: int | None = None) -> list:
    """Give stored requests without a category the one that ``metadata`` of a later day holds.

    Where that day has several metadata rows for a request, the stored row
    repeats for each.  Only days that gain a category are rewritten, all in one
    pass; they are returned.  A second call with the same inputs writes nothing.
    """
    stored = read_reduced(spark, root)
    found = materialize(late_categories(stored, metadata))
    days = [r.log_day for r in found.select("log_day").distinct().collect()]  # as many as the calendar has
    if days:
        rows = stored.where(among(F.col("log_day"), days))
        open_rows = F.col("iab_category").isNull() & F.col("request_id").isNotNull()
        filled = rows.where(open_rows).join(found, ["request_id", "log_day"], "left").withColumn("iab_category", F.col("late_category"))
        replace_days(day_layout(rows.where(~open_rows).unionByName(filled.select(*rows.columns)), partitions), root, days)
    return days
