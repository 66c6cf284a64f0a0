"""Streaming versions of the word count, traffic counts, first sightings, enrichment and reduction."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions.text import split_words
from logloom.functions.time import epoch_seconds
from logloom.operators.requests import filter_requests
from logloom.plans import daily
from logloom.sources.days import is_missing, read_or_empty
from logloom.sources.sinks import output_location
from logloom.streaming.sources import read_summaries, run_summaries


def word_counts(lines: DataFrame, col: str = "line") -> DataFrame:
    """Word counts of some lines: tokens split at single spaces, empty pieces kept."""
    return lines.select(F.explode(split_words(col)).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def minute_requests(requests: DataFrame) -> DataFrame:
    """Requests per UTC minute of the request time and consumer; rows without a valid time are left out."""
    minute = F.date_trunc("minute", F.timestamp_seconds(epoch_seconds("request_time")))
    timed = requests.select(minute.alias("window_start"), "consumer_id").where(F.col("window_start").isNotNull())
    return timed.groupBy("window_start", "consumer_id").agg(F.count(F.lit(1)).alias("requests"))


def first_sightings(requests: DataFrame) -> DataFrame:
    """Per consumer: the first delivery day and the first request time."""
    return (
        requests.where(F.col("consumer_id").isNotNull())
        .select("consumer_id", "log_day", epoch_seconds("request_time").alias("time_stamp"))
        .groupBy("consumer_id")
        .agg(F.min("log_day").alias("first_log_day"), F.min("time_stamp").alias("first_seen"))
    )


def sum_words(counts: DataFrame) -> DataFrame:
    return counts.groupBy("word").agg(F.sum("count").alias("count"))


def sum_minutes(minutes: DataFrame) -> DataFrame:
    return minutes.groupBy("window_start", "consumer_id").agg(F.sum("requests").alias("requests"))


def earliest_sightings(sightings: DataFrame) -> DataFrame:
    return sightings.groupBy("consumer_id").agg(F.min("first_log_day").alias("first_log_day"), F.min("first_seen").alias("first_seen"))


def run_word_count(spark: SparkSession, lines: DataFrame, out: str, checkpoint: str) -> DataFrame:
    run_summaries(lines, word_counts, sum_words, out, checkpoint)
    return read_summaries(spark, out, "word string, count bigint", sum_words)


def run_requests_per_minute(spark: SparkSession, requests: DataFrame, root: str) -> DataFrame:
    """Requests and distinct consumers per minute of all input so far, in whatever order it arrived."""
    run_summaries(requests, minute_requests, sum_minutes, f"{root}/minutes", f"{root}/_ck_minutes")
    pairs = read_summaries(spark, f"{root}/minutes", "window_start timestamp, consumer_id string, requests bigint", sum_minutes)
    return pairs.groupBy("window_start").agg(F.sum("requests").alias("requests"), F.count("consumer_id").alias("consumers"))


def run_first_sightings(spark: SparkSession, requests: DataFrame, out: str, checkpoint: str) -> DataFrame:
    run_summaries(requests, first_sightings, earliest_sightings, out, checkpoint)
    return read_summaries(spark, out, "consumer_id string, first_log_day date, first_seen bigint", earliest_sightings)


def land(stream: DataFrame, out: str, checkpoint: str, partition_by=("log_day",), available_now: bool = True):
    """Append arriving rows to a Parquet table with Spark's exactly-once file sink."""
    writer = (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("path", output_location(out))
        .partitionBy(*partition_by)
        .outputMode("append")
    )
    query = (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()
    if available_now:
        query.awaitTermination()
    return query


def run_enrichment(
    spark: SparkSession,
    requests: DataFrame,
    metadata: DataFrame,
    root: str,
    match_within_days: int | None = None,
) -> DataFrame:
    """Land the request stream and the joined matches; the final state is read from both.

    Each request row carries a unique row id from landing onwards.  A
    request row with matches contributes its matched rows; one with none
    (or a null id) contributes a single row with a null category.

    Without ``match_within_days`` a metadata row of any day matches, so the
    join keeps every row of both streams as state.  With it, both streams
    get a watermark on their delivery day and a metadata row matches only
    requests delivered at most that many days before or after it, which lets
    Spark drop join state older than the bound.
    """
    tagged = requests.select("request_id", "consumer_id", "log_day").withColumn("_row", F.expr("uuid()"))
    land(tagged, f"{root}/requests", f"{root}/_ck_requests", partition_by=())
    landed = spark.readStream.schema(spark.read.parquet(f"{root}/requests").schema).parquet(f"{root}/requests")
    m = metadata.where(F.col("request_id").isNotNull()).select(
        F.col("request_id").alias("meta_request_id"), "iab_category", F.col("log_day").alias("meta_day")
    )
    condition = F.col("request_id") == F.col("meta_request_id")
    if match_within_days is not None:
        delay = f"{match_within_days} days"
        landed = landed.withColumn("_req_time", F.col("log_day").cast("timestamp")).withWatermark("_req_time", delay)
        m = m.withColumn("_meta_time", F.col("meta_day").cast("timestamp")).withWatermark("_meta_time", delay)
        bound = F.expr(f"INTERVAL {match_within_days} DAYS")
        condition = condition & F.col("_meta_time").between(F.col("_req_time") - bound, F.col("_req_time") + bound)
    matches = landed.join(m, condition).select("request_id", "consumer_id", "log_day", "_row", "iab_category")
    land(matches, f"{root}/matches", f"{root}/_ck_matches", partition_by=())
    return enriched_state(spark, root)


def enriched_state(spark: SparkSession, root: str) -> DataFrame:
    req = spark.read.parquet(f"{root}/requests")
    try:
        matched = spark.read.parquet(f"{root}/matches")
    except AnalysisException as err:
        if not is_missing(err):
            raise
        matched = spark.createDataFrame([], "request_id string, consumer_id string, log_day date, _row string, iab_category string")
    unmatched = req.join(matched.select("_row").distinct(), "_row", "left_anti").withColumn(
        "iab_category", F.lit(None).cast("string")
    )
    cols = ["request_id", "consumer_id", "log_day", "iab_category"]
    return matched.select(*cols).unionByName(unmatched.select(*cols))


def run_stream_reduction(
    spark: SparkSession,
    requests: DataFrame,
    metadata: DataFrame,
    root: str,
    close_all: bool = False,
    close_after_days: int = 3,
    max_count: int = 10000,
):
    """Land both streams by day, then reduce and emit every day whose input is complete.

    A day is complete once a day ``close_after_days`` later has arrived in
    both streams.  A caller who knows that all input has arrived sets
    ``close_all`` to close every day.  Rows that arrive for a closed day are
    not reduced; :func:`rows_after_close` returns them.  Emission goes through the daily completion table, so
    a day is written once, a restart redoes only an unrecorded day, and no
    row is emitted twice.  Returns the days emitted by this call.
    """
    requests = filter_requests(requests)
    land(requests, f"{root}/landed/requests", f"{root}/_ck/requests")
    land(metadata, f"{root}/landed/metadata", f"{root}/_ck/metadata")
    req = read_or_empty(spark, f"{root}/landed/requests", requests.schema)
    meta = read_or_empty(spark, f"{root}/landed/metadata", metadata.schema)
    if not close_all:
        latest = [x.agg(F.max("log_day")).first()[0] for x in (req, meta)]
        if None in latest:
            return []
        horizon = min(latest)
        cutoff = F.date_sub(F.lit(horizon), close_after_days)
        req = req.where(F.col("log_day") <= cutoff)
    return daily.reduce_pending(
        spark, req, meta, f"{root}/reduced", f"{root}/completed", start_day="0001-01-01",
        max_count=max_count, require_metadata=False,
    )


def rows_after_close(spark: SparkSession, root: str) -> DataFrame:
    """Landed requests that arrived after their day was reduced, with ``completed_at`` of that day.

    :func:`logloom.plans.daily.replace_day` rebuilds such a day.
    """
    landed = spark.read.parquet(f"{root}/landed/requests").select("*", F.col("_metadata.file_modification_time").alias("landed_at"))
    closed = daily.read_completion(spark, f"{root}/completed").groupBy("log_day").agg(F.max("completed_at").alias("completed_at"))
    return landed.join(closed, "log_day").where(F.col("landed_at") > F.col("completed_at")).drop("landed_at")
