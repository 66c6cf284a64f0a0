"""Planning and feeding campaigns: which apps to book, and who belongs to an interest segment."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logloom.plans.audiences import SHARED_ID, is_person
from logloom.plans.reduction import REDUCE_REQUESTS_BY_DAY_SQL, reduce_requests_by_day_tables
from logloom.sources.tables import load_table, materialize, scratch_path

SEGMENT_DAYS = 7


def apps_for_reach(requests: DataFrame, apps: int = 20) -> DataFrame:
    """Up to ``apps`` apps, each adding the most consumers whom those before it don't reach.

    Consumers with the same set of apps are counted together once, and every
    choice is one pass over these counts.  Ties go to the smallest app_id.
    """
    spark = requests.sparkSession
    people = requests.where(is_person(F.col("consumer_id"))).select("consumer_id", "app_id").distinct()
    sets = people.groupBy("consumer_id").agg(F.sort_array(F.collect_set("app_id")).alias("apps"))
    sets = materialize(sets.groupBy("apps").agg(F.count(F.lit(1)).alias("consumers")))
    total, chosen, reached = sets.agg(F.sum("consumers")).first()[0], [], 0
    while len(chosen) < apps:
        taken = F.array(*(F.lit(row[1]) for row in chosen)).cast("array<string>")
        open_sets = sets.where(~F.arrays_overlap("apps", taken)).select(F.explode("apps").alias("app_id"), "consumers")
        best = open_sets.groupBy("app_id").agg(F.sum("consumers").alias("added")).orderBy(F.desc("added"), "app_id").first()
        if best is None:
            break
        reached += best.added
        chosen.append((len(chosen) + 1, best.app_id, best.added, reached, reached / total))
    return spark.createDataFrame(chosen, "rank int, app_id string, added long, reached long, share double")


def segment_changes(reduced: DataFrame, last_day, days: int = SEGMENT_DAYS) -> DataFrame:
    """Who enters or leaves the segment of a category on which day, up to ``last_day``.

    A consumer belongs to it on the day of a request of that category and the
    ``days - 1`` days after.  Only pauses between a consumer's days matter, so
    nothing is spread over the days in between.
    """
    keys = ["iab_category", "consumer_id"]
    seen = reduced.where(is_person(F.col("consumer_id")) & F.col("iab_category").isNotNull() & F.col("log_day").isNotNull()).select(*keys, "log_day").distinct()
    own = Window.partitionBy(*keys).orderBy("log_day")
    paused = lambda a, b: F.coalesce(F.date_diff(b, a) > days, F.lit(True))
    change = lambda day, kind, when: F.when(when, F.struct(day.alias("log_day"), F.lit(kind).alias("change")))
    day, before, after = F.col("log_day"), F.col("before"), F.col("after")
    changes = F.array_compact(F.array(change(day, "enter", paused(before, day)), change(F.date_add(day, days), "leave", paused(day, after))))
    spans = seen.withColumns({"before": F.lag("log_day").over(own), "after": F.lead("log_day").over(own)})
    return spans.select(*keys, F.inline(changes)).where(F.col("log_day") <= F.lit(last_day)).select("log_day", *keys, "change")


def choose_apps_for_reach(spark: SparkSession, root: str) -> DataFrame:
    """The twenty apps that a campaign should book to reach many different consumers."""
    return apps_for_reach(load_table(spark, root, "ad_requests"))


def interest_segment_changes(spark: SparkSession, root: str) -> DataFrame:
    """Daily changes of the interest segments, written to one folder per day in the work folder."""
    last_day = load_table(spark, root, "ad_requests").agg(F.max("log_day")).first()[0]
    changes = segment_changes(reduce_requests_by_day_tables(spark, root), last_day)
    path = scratch_path(spark, "segments")
    changes.repartition("log_day", F.pmod(F.xxhash64("consumer_id"), F.lit(16))).write.partitionBy("log_day").parquet(path)
    return spark.read.schema(changes.schema).parquet(path).select(*changes.columns)


# Equivalent SQL: membership of every day compared with that of the day before.
INTEREST_SEGMENT_CHANGES_SQL = f"""
WITH seen AS (
  SELECT DISTINCT log_day, iab_category, consumer_id FROM ({REDUCE_REQUESTS_BY_DAY_SQL}) WHERE iab_category IS NOT NULL AND consumer_id <> '{SHARED_ID}'
), days AS (SELECT CAST(unnest(generate_series(min(log_day), max(log_day), INTERVAL 1 DAY)) AS DATE) AS log_day FROM ad_requests
), members AS (
  SELECT DISTINCT d.log_day, iab_category, consumer_id FROM days d JOIN seen s ON s.log_day BETWEEN d.log_day - 6 AND d.log_day
)
SELECT m.log_day, m.iab_category, m.consumer_id, 'enter' AS change FROM members m
ANTI JOIN members p ON p.log_day = m.log_day - 1 AND p.iab_category = m.iab_category AND p.consumer_id = m.consumer_id
UNION ALL
SELECT m.log_day + 1, m.iab_category, m.consumer_id, 'leave' FROM members m
ANTI JOIN members n ON n.log_day = m.log_day + 1 AND n.iab_category = m.iab_category AND n.consumer_id = m.consumer_id
WHERE m.log_day < (SELECT max(log_day) FROM ad_requests)
"""
