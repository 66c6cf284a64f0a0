"""Stored output made fit for partners: no row tells apart fewer than ten consumers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.plans.audiences import is_person
from logloom.plans.erasure import plain_id
from logloom.sources.tables import load_table, materialize, scratch_path

MIN_CONSUMERS = 10
#: Cell sizes in degrees, tried one after another; null stands for no cell at all.
CELL_DEGREES = (1, 10, None)


def anonymous_rows(rows: DataFrame, min_consumers: int = MIN_CONSUMERS) -> DataFrame:
    """``rows`` with gender, decade of birth and area, each as exact as ``min_consumers`` consumers allow.

    Groups of rows equal in all three are released when they hold enough
    consumers.  The rest is grouped anew in larger cells, then without any, and
    what is too rare even then is withheld.  Which group a row belongs to is settled
    on the distinct one-degree cells, of which there are few, and joined once.
    """
    gender = F.upper(F.trim("gender"))
    placed = F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180) & ~((F.col("latitude") == 0) & (F.col("longitude") == 0))
    cell = F.struct(
        F.when(gender.isin("M", "F"), gender).alias("gender"),
        F.when(F.col("birth_year").between(1910, 2015), F.floor(F.col("birth_year") / 10) * 10).cast("int").alias("birth_decade"),
        F.when(placed, F.floor("latitude")).cast("int").alias("lat"),
        F.when(placed, F.floor("longitude")).cast("int").alias("lon"),
    )

    def group(degrees: int | None):
        wide = lambda c: (F.floor(F.col(f"cell.{c}") / degrees) * degrees if degrees else F.lit(None)).cast("int")
        return F.struct("cell.gender", "cell.birth_decade", F.lit(degrees).cast("int").alias("cell_degrees"), wide("lat").alias("cell_lat"), wide("lon").alias("cell_lon"))

    consumer = plain_id(F.col("consumer_id"))
    left, released = materialize(rows.select(cell.alias("cell"), F.when(is_person(consumer), consumer).alias("consumer")).distinct()), None
    for degrees in CELL_DEGREES:
        grouped = left.withColumn("group", group(degrees))
        large = grouped.groupBy("group").agg(F.count_distinct("consumer").alias("n")).where(F.col("n") >= min_consumers).select("group")
        fit = materialize(grouped.select("cell", "group").distinct().join(large, "group").select("cell", "group"))
        released = fit if released is None else released.union(fit)
        left = left.join(fit, "cell", "left_anti")
    return rows.withColumn("cell", cell).join(released, "cell").select("log_day", "group.*", "app_id", "iab_category")


def share_anonymous_history(spark: SparkSession, root: str) -> DataFrame:
    """The stored reduced rows as partners get them, written to an output of their own in the work folder."""
    path = scratch_path(spark, "shared")
    anonymous_rows(load_table(spark, root, "reduced_history")).write.parquet(path)
    return spark.read.parquet(path)


# Equivalent SQL: groups of at least ten consumers in cells of one degree, then ten degrees, then anywhere.
SHARE_ANONYMOUS_HISTORY_SQL = """
WITH coarse AS (
  SELECT row_number() OVER () AS place, log_day, app_id, iab_category,
         CASE WHEN upper(trim(gender)) IN ('M', 'F') THEN upper(trim(gender)) END AS gender,
         CASE WHEN birth_year BETWEEN 1910 AND 2015 THEN CAST(birth_year // 10 * 10 AS INTEGER) END AS birth_decade,
         latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND NOT (latitude = 0 AND longitude = 0) AS placed, latitude, longitude,
         nullif(lower(trim(consumer_id)), '00000000-0000-0000-0000-000000000000') AS consumer
  FROM reduced_history
), one AS (
  SELECT *, CASE WHEN placed THEN CAST(floor(latitude) AS INTEGER) END AS lat, CASE WHEN placed THEN CAST(floor(longitude) AS INTEGER) END AS lon FROM coarse
), one_n AS (SELECT gender, birth_decade, lat, lon, count(DISTINCT consumer) AS n FROM one GROUP BY ALL
), one_out AS (
  SELECT o.* FROM one o JOIN one_n g ON n >= 10 AND o.gender IS NOT DISTINCT FROM g.gender AND o.birth_decade IS NOT DISTINCT FROM g.birth_decade
   AND o.lat IS NOT DISTINCT FROM g.lat AND o.lon IS NOT DISTINCT FROM g.lon
), ten AS (
  SELECT * REPLACE (CAST(floor(lat / 10) * 10 AS INTEGER) AS lat, CAST(floor(lon / 10) * 10 AS INTEGER) AS lon) FROM one WHERE place NOT IN (SELECT place FROM one_out)
), ten_n AS (SELECT gender, birth_decade, lat, lon, count(DISTINCT consumer) AS n FROM ten GROUP BY ALL
), ten_out AS (
  SELECT o.* FROM ten o JOIN ten_n g ON n >= 10 AND o.gender IS NOT DISTINCT FROM g.gender AND o.birth_decade IS NOT DISTINCT FROM g.birth_decade
   AND o.lat IS NOT DISTINCT FROM g.lat AND o.lon IS NOT DISTINCT FROM g.lon
), rest AS (SELECT * FROM ten WHERE place NOT IN (SELECT place FROM ten_out)
), rest_n AS (SELECT gender, birth_decade, count(DISTINCT consumer) AS n FROM rest GROUP BY ALL)
SELECT log_day, gender, birth_decade, 1 AS cell_degrees, lat AS cell_lat, lon AS cell_lon, app_id, iab_category FROM one_out
UNION ALL SELECT log_day, gender, birth_decade, 10, lat, lon, app_id, iab_category FROM ten_out
UNION ALL SELECT log_day, r.gender, r.birth_decade, NULL, NULL, NULL, app_id, iab_category
FROM rest r JOIN rest_n g ON n >= 10 AND r.gender IS NOT DISTINCT FROM g.gender AND r.birth_decade IS NOT DISTINCT FROM g.birth_decade
"""
