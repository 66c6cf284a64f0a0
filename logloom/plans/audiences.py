"""Who uses which app, who comes back, and where they last were."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logloom.operators.consumers import profile_snapshot
from logloom.operators.lookalike import lookalikes, widest_app
from logloom.plans.consumers import CONSUMER_PROFILE_SNAPSHOT_SQL
from logloom.sources.tables import load_table, materialize

# The id that devices send when tracking is off; it stands for many people.
SHARED_ID = "00000000-0000-0000-0000-000000000000"


def is_person(consumer_id: Column) -> Column:
    """Whether an id stands for a single consumer."""
    return F.coalesce(consumer_id != SHARED_ID, F.lit(False))


def retention_cohorts(requests: DataFrame) -> DataFrame:
    """For consumers first seen on a day, how many are seen again on each later day."""
    days = requests.where(is_person(F.col("consumer_id")) & F.col("log_day").isNotNull()).select("consumer_id", "log_day").distinct()
    first = F.min("log_day").over(Window.partitionBy("consumer_id"))
    active = (
        days.select(first.alias("cohort_day"), "log_day")
        .groupBy("cohort_day", F.date_diff("log_day", "cohort_day").alias("days_after"))
        .agg(F.count(F.lit(1)).alias("active"))
    )
    size = F.max(F.when(F.col("days_after") == 0, F.col("active"))).over(Window.partitionBy("cohort_day"))
    return active.select("cohort_day", "days_after", size.alias("cohort_size"), "active").withColumn("retention", F.col("active") / F.col("cohort_size"))


def app_demographics(requests: DataFrame) -> DataFrame:
    """Each app's consumers by gender and birth year; an index of 100 is the share of men in the whole log."""
    requests = requests.where(is_person(F.col("consumer_id")))
    profiles = materialize(profile_snapshot(requests).select("consumer_id", "gender", "birth_year"))
    male, female = F.count_if(F.col("gender") == "M"), F.count_if(F.col("gender") == "F")
    overall = profiles.agg(F.try_divide(male, male + female)).first()[0]
    users = requests.where(F.col("app_id").isNotNull()).select("app_id", "consumer_id").distinct()
    apps = users.join(profiles, "consumer_id").groupBy("app_id")
    counted = apps.agg(F.count(F.lit(1)).alias("consumers"), male.alias("male"), female.alias("female"), F.avg("birth_year").alias("mean_birth_year"))
    share = F.try_divide("male", F.col("male") + F.col("female"))
    index = F.try_divide(100 * F.col("male_share"), F.lit(overall).cast("double"))
    return counted.withColumn("male_share", share).select("app_id", "consumers", "male", "female", "male_share", index.alias("male_index"), "mean_birth_year")


def fill_positions(reduced: DataFrame) -> DataFrame:
    """Rows without a position take their consumer's last known one, with its age in seconds.

    Of several positions at one time the smallest latitude, then longitude, counts.
    Rows that cannot look back (no consumer, no time, the shared id) skip the shuffle.
    """
    placed = F.coalesce((F.col("latitude") != 0) | (F.col("longitude") != 0), F.lit(False)) & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    rows = reduced.select("consumer_id", "time_stamp", "request_id", "latitude", "longitude", placed.alias("placed"))
    traced = is_person(F.col("consumer_id")) & F.col("time_stamp").isNotNull()
    # The largest of these is the latest, and the smallest position among equals.
    known = F.when(F.col("placed"), F.struct("time_stamp", (-F.col("latitude")).alias("south"), (-F.col("longitude")).alias("west")))
    so_far = Window.partitionBy("consumer_id").orderBy("time_stamp").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    past = rows.where(traced).withColumn("last", F.max(known).over(so_far))
    keys = ["consumer_id", "time_stamp", "request_id"]

    def result(frame: DataFrame, latitude: Column, longitude: Column, age: Column) -> DataFrame:
        own = lambda mine, other: F.when(F.col("placed"), mine).otherwise(other)
        return frame.select(
            *keys, own(F.col("latitude"), latitude).alias("latitude"), own(F.col("longitude"), longitude).alias("longitude"), own(F.lit(0), age).cast("long").alias("position_age")
        )

    missing = F.lit(None)
    return result(past, -F.col("last.south"), -F.col("last.west"), F.col("time_stamp") - F.col("last.time_stamp")).union(
        result(rows.where(~traced), missing, missing, missing)
    )


def consumer_retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Retention of the request log's consumers by the day they first appeared."""
    return retention_cohorts(load_table(spark, root, "ad_requests"))


def app_audience_demographics(spark: SparkSession, root: str) -> DataFrame:
    """Gender and age of every app's audience against the whole log's."""
    return app_demographics(load_table(spark, root, "ad_requests"))


def fill_missing_positions(spark: SparkSession, root: str) -> DataFrame:
    """The stored reduced rows with gaps in their positions filled."""
    return fill_positions(load_table(spark, root, "reduced_history"))


def lookalike_consumers(spark: SparkSession, root: str) -> DataFrame:
    """How much every other consumer resembles those who use the most widely used app."""
    requests = load_table(spark, root, "ad_requests")
    return lookalikes(requests, widest_app(requests))


# Equivalent SQL: consumers seen again after their first day.
CONSUMER_RETENTION_COHORTS_SQL = f"""
WITH days AS (
  SELECT DISTINCT consumer_id, log_day FROM ad_requests WHERE consumer_id <> '{SHARED_ID}' AND log_day IS NOT NULL
), firsts AS (SELECT consumer_id, min(log_day) AS cohort_day FROM days GROUP BY 1
), sizes AS (SELECT cohort_day, count(*) AS cohort_size FROM firsts GROUP BY 1)
SELECT cohort_day, CAST(log_day - cohort_day AS INTEGER) AS days_after, cohort_size, count(*) AS active, count(*) / cohort_size AS retention
FROM days JOIN firsts USING (consumer_id) JOIN sizes USING (cohort_day) GROUP BY cohort_day, log_day, cohort_size
"""

# Equivalent SQL: the last known position at or before each row's time.
FILL_MISSING_POSITIONS_SQL = f"""
WITH rows AS (
  SELECT *, latitude IS NOT NULL AND longitude IS NOT NULL AND NOT (latitude = 0 AND longitude = 0) AS placed FROM reduced_history
), known AS (
  SELECT DISTINCT ON (consumer_id, time_stamp) consumer_id, time_stamp, latitude, longitude FROM rows
  WHERE placed AND consumer_id <> '{SHARED_ID}' AND time_stamp IS NOT NULL ORDER BY consumer_id, time_stamp, latitude, longitude
)
SELECT r.consumer_id, r.time_stamp, r.request_id, CASE WHEN placed THEN r.latitude ELSE k.latitude END AS latitude,
       CASE WHEN placed THEN r.longitude ELSE k.longitude END AS longitude,
       CASE WHEN placed THEN 0 ELSE r.time_stamp - k.time_stamp END AS position_age
FROM rows r ASOF LEFT JOIN known k ON r.consumer_id = k.consumer_id AND r.time_stamp >= k.time_stamp
"""

# Equivalent SQL: audiences by settled gender and birth year.
APP_AUDIENCE_DEMOGRAPHICS_SQL = f"""
WITH profiles AS (SELECT * FROM ({CONSUMER_PROFILE_SNAPSHOT_SQL}) WHERE consumer_id <> '{SHARED_ID}'),
overall AS (SELECT count(*) FILTER (gender = 'M') / nullif(count(gender), 0) AS share FROM profiles),
apps AS (
  SELECT app_id, count(*) AS consumers, count(*) FILTER (gender = 'M') AS male, count(*) FILTER (gender = 'F') AS female, avg(birth_year) AS mean_birth_year
  FROM (SELECT DISTINCT app_id, consumer_id FROM ad_requests WHERE app_id IS NOT NULL) JOIN profiles USING (consumer_id) GROUP BY app_id
)
SELECT app_id, consumers, male, female, male / nullif(male + female, 0) AS male_share,
       100 * (male / nullif(male + female, 0)) / nullif(share, 0) AS male_index, mean_birth_year
FROM apps, overall
"""
