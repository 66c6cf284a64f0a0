"""Day-by-day processing: select a day, replace a day's output, catch up on pending days.

Reduced output is a table kept by day (:mod:`logloom.sources.days`), so a day is
replaced as a whole or not at all.  A completion table (Parquet, appended after
the days are written) records which days are done; output rows alone cannot prove
that, since a day may be empty.
"""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logloom.operators.layout import cached, sort_within
from logloom.operators.requests import filter_requests
from logloom.plans.reduction import REDUCE_REQUESTS_BY_DAY_SQL, reduce_requests
from logloom.schemas import REDUCED_SCHEMA, REQUEST_CORE_COLUMNS
from logloom.sources.days import among, read_days, read_or_empty, replace_days
from logloom.sources.delimited import (
    METADATA_PREFIX,
    REQUESTS_PREFIX,
    day_from_path,
    delimited_days,
    parse_metadata_lines,
    parse_request_lines,
    read_metadata,
    read_requests,
)
from logloom.sources.sinks import output_location
from logloom.sources.tables import load_table

START_DAY = "2026-03-02"
REPLACE_DAY = "2026-03-06"
MAX_DAY_FILES = 3000

DAY_REDUCED_SCHEMA = T.StructType(REDUCED_SCHEMA.fields + [T.StructField("log_day", T.DateType(), True)])

COMPLETION_SCHEMA = T.StructType(
    [T.StructField("log_day", T.DateType(), True), T.StructField("completed_at", T.TimestampType(), True)]
)


def pending_days(
    requests: DataFrame,
    metadata: DataFrame,
    completed: DataFrame,
    start_day: str = START_DAY,
    require_metadata: bool = True,
) -> DataFrame:
    """Days on or after ``start_day`` with both inputs present and no completion record.

    Without ``require_metadata`` a day with requests but no metadata is
    pending too (its rows then carry null categories).
    """
    start = F.lit(start_day).cast("date")
    req = requests.where(F.col("log_day") >= start).groupBy("log_day").agg(F.count(F.lit(1)).alias("request_rows"))
    meta = metadata.where(F.col("log_day") >= start).groupBy("log_day").agg(
        F.count(F.lit(1)).alias("metadata_rows")
    )
    done = completed.select("log_day").distinct()
    both = req.join(meta, "log_day", "inner" if require_metadata else "left")
    return both.join(done, "log_day", "left_anti")


def day_layout(rows: DataFrame, partitions: int | None = None) -> DataFrame:
    """All rows of a consumer and day in one partition, sorted by time within the consumer."""
    keys = ("log_day", "consumer_id")
    spread = rows.repartition(*keys) if partitions is None else rows.repartition(partitions, *keys)
    return sort_within(spread, *keys, "time_stamp")


def reduce_days(requests: DataFrame, metadata: DataFrame, out_root: str, days, max_count: int = 10000, partitions: int | None = None) -> str:
    """Reduce all of ``days`` in one pass, each as its own run, and replace their stored output.

    The heavy-consumer limit counts within a day, and metadata joins only
    requests of its day.  Each consumer's rows of a day lie in one file, sorted by
    time.  A day without fresh rows becomes empty; other days keep their files.
    Returns the folder of the new rows.
    """
    own = among(F.col("log_day"), days)
    rows = reduce_requests(requests.where(own), metadata.where(own), max_count=max_count, by_day=True)
    return replace_days(day_layout(rows, partitions), out_root, days)


def replace_day(spark: SparkSession, root: str, requests: DataFrame, metadata: DataFrame, day, max_count: int = 10000, partitions: int | None = None) -> str:
    """Rebuild one day of the reduced output from fresh inputs and return its folder."""
    return f"{reduce_days(requests, metadata, root, [datetime.date.fromisoformat(str(day))], max_count, partitions)}/log_day={day}"


def record_complete(spark: SparkSession, completion_path: str, *days) -> None:
    """Append ``days`` to the completion table; done only after they were written."""
    stamp = datetime.datetime.now(datetime.timezone.utc)
    rows = [(datetime.date.fromisoformat(str(day)), stamp) for day in days]
    spark.createDataFrame(rows, COMPLETION_SCHEMA).coalesce(1).write.mode("append").parquet(output_location(completion_path))


def read_completion(spark: SparkSession, completion_path: str) -> DataFrame:
    return read_or_empty(spark, output_location(completion_path), COMPLETION_SCHEMA)


def reduce_pending(
    spark: SparkSession,
    requests: DataFrame,
    metadata: DataFrame,
    out_root: str,
    completion_path: str,
    start_day: str = START_DAY,
    max_count: int = 10000,
    partitions: int | None = None,
    require_metadata: bool = True,
) -> list:
    """Incremental catch-up: reduce, write and record all pending days in one pass; return them.

    The logs are read once for all days, however many are pending.  Days that
    were written but not recorded (an interrupted run) are pending again and
    redone in full.  With unchanged inputs a second call finds no pending day
    and writes nothing.
    """
    todo = pending_days(requests, metadata, read_completion(spark, completion_path), start_day, require_metadata)
    return _reduce_pending(spark, todo, requests, metadata, out_root, completion_path, max_count, partitions)


def _reduce_pending(spark, todo, requests, metadata, out_root, completion_path, max_count, partitions) -> list:
    days = sorted(r.log_day for r in todo.select("log_day").collect())  # as many as the calendar has
    if days:
        reduce_days(requests, metadata, out_root, days, max_count, partitions)
        record_complete(spark, completion_path, *days)
    return days


def reduce_pending_files(
    spark: SparkSession,
    requests_path: str,
    metadata_path: str,
    out_root: str,
    completion_path: str,
    start_day: str = START_DAY,
    max_count: int = 10000,
    partitions: int | None = None,
) -> list:
    """The same catch-up from raw delimited logs kept in ``log_day=...`` folders.

    The names of the folders tell which days are pending, and only their files are read.
    """
    first = F.lit(start_day).cast("date")
    todo = delimited_days(spark, requests_path).join(delimited_days(spark, metadata_path), "log_day").where(F.col("log_day") >= first)
    todo = todo.join(read_completion(spark, completion_path), "log_day", "left_anti")
    days = sorted(r.log_day for r in todo.collect())
    if days:
        requests, metadata = read_requests(spark, requests_path, days), read_metadata(spark, metadata_path, days)
        with cached(filter_requests(requests).select(*REQUEST_CORE_COLUMNS)) as kept:
            reduce_days(kept, metadata, out_root, days, max_count, partitions)
        record_complete(spark, completion_path, *days)
    return days


def pending_log_days(lines: DataFrame, completed: DataFrame, start_day: str = START_DAY) -> DataFrame:
    """Days on or after ``start_day`` with files of both logs among ``lines`` and no completion record.

    A file counts even when it holds nothing but its header line.
    """
    path = F.col("path")
    log = F.when(path.startswith(REQUESTS_PREFIX), "requests").when(path.startswith(METADATA_PREFIX), "metadata")
    found = lines.select(day_from_path(path).alias("log_day"), log.alias("log")).where(
        F.col("log").isNotNull() & (F.col("log_day") >= F.lit(start_day).cast("date"))
    )
    both = found.groupBy("log_day").agg(F.countDistinct("log").alias("logs")).where(F.col("logs") == 2)
    return both.join(completed.select("log_day").distinct(), "log_day", "left_anti").select("log_day")


def reduce_pending_lines(
    spark: SparkSession,
    lines: DataFrame,
    out_root: str,
    completion_path: str,
    start_day: str = START_DAY,
    max_count: int = 10000,
    partitions: int | None = None,
) -> list:
    """The same catch-up from archived lines of raw delimited logs (``path, line_no, line``).

    Each day's output has at most ``MAX_DAY_FILES`` files unless
    ``partitions`` says otherwise.
    """
    todo = pending_log_days(lines, read_completion(spark, completion_path), start_day)
    files = partitions or min(int(spark.conf.get("spark.sql.shuffle.partitions")), MAX_DAY_FILES)
    requests = filter_requests(parse_request_lines(lines)).select(*REQUEST_CORE_COLUMNS)
    with cached(requests.join(F.broadcast(todo), "log_day", "left_semi")) as kept:
        return _reduce_pending(spark, todo, kept, parse_metadata_lines(lines), out_root, completion_path, max_count, files)


def read_reduced(spark: SparkSession, out_root: str, days=None) -> DataFrame:
    """The reduced output of ``days``, or of every day, under ``out_root``, with ``log_day``."""
    return read_days(spark, out_root, DAY_REDUCED_SCHEMA, days)


def output_drift(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Per log day of ``stored``: its rows, the fresh rows, and rows found on one side only.

    Rows compare over all 16 columns as multisets (a row stored twice but
    produced once counts once in ``only_stored``).  Both sides meet in one
    grouped count by full row content, combined before the shuffle.
    """
    columns = stored.columns
    fresh = fresh.join(stored.select("log_day").distinct(), "log_day", "left_semi").select(*columns)
    tagged = stored.withColumn("_stored", F.lit(1)).union(fresh.withColumn("_stored", F.lit(0)))
    rows = tagged.groupBy(*columns).agg(F.sum("_stored").alias("_old"), F.sum(1 - F.col("_stored")).alias("_new"))
    extra = F.col("_old") - F.col("_new")
    return rows.groupBy("log_day").agg(
        F.sum("_old").alias("stored_rows"),
        F.sum("_new").alias("fresh_rows"),
        F.sum(F.greatest(extra, F.lit(0))).alias("only_stored"),
        F.sum(F.greatest(-extra, F.lit(0))).alias("only_fresh"),
    )


def reduced_history_drift(spark: SparkSession, root: str) -> DataFrame:
    """How far each stored day of reduced output is from a fresh per-day reduction of the logs."""
    fresh = reduce_requests(
        load_table(spark, root, "ad_requests"), load_table(spark, root, "request_metadata"), by_day=True
    )
    return output_drift(load_table(spark, root, "reduced_history"), fresh)


def pending_days_job(spark: SparkSession, root: str, start_day: str = START_DAY) -> DataFrame:
    """The days the incremental job still has to reduce, with their input row counts."""
    return pending_days(
        load_table(spark, root, "ad_requests"),
        load_table(spark, root, "request_metadata"),
        load_table(spark, root, "completed_days"),
        start_day,
    )


# Equivalent SQL: pending days from the given completion table.
PENDING_DAYS_SQL = """
WITH r AS (SELECT log_day, count(*) AS request_rows FROM ad_requests WHERE log_day >= DATE '2026-03-02' GROUP BY 1),
m AS (SELECT log_day, count(*) AS metadata_rows FROM request_metadata WHERE log_day >= DATE '2026-03-02' GROUP BY 1)
SELECT r.log_day, r.request_rows, m.metadata_rows FROM r JOIN m USING (log_day)
WHERE r.log_day NOT IN (SELECT log_day FROM completed_days)
"""

# Equivalent SQL: stored reduced days against a fresh per-day reduction.
REDUCED_HISTORY_DRIFT_SQL = f"""
WITH fresh AS (
  SELECT * FROM ({REDUCE_REQUESTS_BY_DAY_SQL}) WHERE log_day IN (SELECT log_day FROM reduced_history)
), only_stored AS (SELECT * FROM reduced_history EXCEPT ALL SELECT * FROM fresh),
only_fresh AS (SELECT * FROM fresh EXCEPT ALL SELECT * FROM reduced_history)
SELECT s.log_day, s.n AS stored_rows, coalesce(f.n, 0) AS fresh_rows, coalesce(a.n, 0) AS only_stored,
       coalesce(b.n, 0) AS only_fresh
FROM (SELECT log_day, count(*) AS n FROM reduced_history GROUP BY 1) s
LEFT JOIN (SELECT log_day, count(*) AS n FROM fresh GROUP BY 1) f USING (log_day)
LEFT JOIN (SELECT log_day, count(*) AS n FROM only_stored GROUP BY 1) a USING (log_day)
LEFT JOIN (SELECT log_day, count(*) AS n FROM only_fresh GROUP BY 1) b USING (log_day)
"""
