"""Traffic reports over the request log: apps, devices, places, hours, codes, latency."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logloom.functions.time import epoch_seconds

# Rank error of approximate quantiles is at most 1 / QUANTILE_ACCURACY of the rows.
QUANTILE_ACCURACY = 10000


def app_daily_reach(requests: DataFrame) -> DataFrame:
    """Requests and distinct consumers per (log_day, app_id)."""
    return (
        requests.where(F.col("app_id").isNotNull())
        .groupBy("log_day", "app_id")
        .agg(F.count(F.lit(1)).alias("requests"), F.countDistinct("consumer_id").alias("consumers"))
    )


def top_apps_by_requests(requests: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` apps with most requests, ranked, with each app's most frequent name.

    The top ``k`` is taken with a bounded ordered take over the per-app
    counts (each partition keeps only its best ``k``), so no single task
    sorts all apps.  Names are looked up for those ``k`` apps only.
    """
    apps = requests.where(F.col("app_id").isNotNull())
    counts = apps.groupBy("app_id").agg(F.count(F.lit(1)).alias("requests"))
    top = counts.orderBy(F.col("requests").desc(), F.col("app_id").asc()).limit(k)
    names = (
        apps.where(F.col("app_name").isNotNull())
        .join(F.broadcast(top.select("app_id")), "app_id", "left_semi")
        .groupBy("app_id", "app_name")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("app_id")
        .agg(F.min(F.struct((-F.col("n")).alias("neg"), F.col("app_name"))).alias("best"))
        .select("app_id", F.col("best.app_name").alias("app_name"))
    )
    ranked = top.join(F.broadcast(names), "app_id", "left").withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("requests").desc(), F.col("app_id")))
    )
    return ranked.select(F.col("rank").cast("int"), "app_id", "app_name", "requests")


def device_os_breakdown(requests: DataFrame) -> DataFrame:
    """Requests and consumers per lower-cased OS and OS version; nulls are own groups."""
    return (
        requests.select(
            F.lower("mobile_device_os").alias("os"),
            F.col("mobile_device_os_version").alias("os_version"),
            "consumer_id",
        )
        .groupBy("os", "os_version")
        .agg(F.count(F.lit(1)).alias("requests"), F.countDistinct("consumer_id").alias("consumers"))
    )


def _cell(col: str) -> "F.Column":
    """Whole-degree cell of a coordinate; null for NaN or values beyond the integer range."""
    return F.when(~F.isnan(col), F.floor(col).try_cast("int"))


def geo_cell_counts(requests: DataFrame) -> DataFrame:
    """Requests and consumers per one-degree cell; missing and 0/0 positions are left out."""
    located = requests.where(
        F.col("latitude").isNotNull()
        & F.col("longitude").isNotNull()
        & ~((F.col("latitude") == 0) & (F.col("longitude") == 0))
    )
    return (
        located.select(
            _cell("latitude").alias("cell_lat"),
            _cell("longitude").alias("cell_lon"),
            "consumer_id",
        )
        .groupBy("cell_lat", "cell_lon")
        .agg(F.count(F.lit(1)).alias("requests"), F.countDistinct("consumer_id").alias("consumers"))
    )


def local_hour(time_stamp, offset_minutes) -> "F.Column":
    """Hour of day (0-23) of the instant shifted by the consumer's offset; pure arithmetic."""
    shifted = F.col(time_stamp) + F.col(offset_minutes).cast("long") * 60
    return F.pmod(F.floor(shifted / 3600), F.lit(24)).cast("int")


def hourly_local_volume(requests: DataFrame) -> DataFrame:
    """Requests and consumers per local hour of day."""
    timed = requests.select(
        epoch_seconds("request_time").alias("time_stamp"), "timezone_offset", "consumer_id"
    ).where(F.col("time_stamp").isNotNull() & F.col("timezone_offset").isNotNull())
    return (
        timed.select(local_hour("time_stamp", "timezone_offset").alias("local_hour"), "consumer_id")
        .groupBy("local_hour")
        .agg(F.count(F.lit(1)).alias("requests"), F.countDistinct("consumer_id").alias("consumers"))
    )


def source_method_mix(requests: DataFrame) -> DataFrame:
    """Rows per (log_day, request_source, consumer_id_method); nulls are own groups."""
    return requests.groupBy("log_day", "request_source", "consumer_id_method").agg(
        F.count(F.lit(1)).alias("rows")
    )


def serve_time_stats_by_app(requests: DataFrame) -> DataFrame:
    """Latency per app: count, mean, extremes and the lower median.

    The median is the smallest value with at least half of the values at or
    below it (``percentile_disc``); its buffer holds one counter per distinct
    latency value of the app, which is small for millisecond timings.
    """
    timed = requests.where(F.col("app_id").isNotNull() & F.col("total_ad_serve_time").isNotNull())
    return timed.groupBy("app_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.avg("total_ad_serve_time").alias("mean_ms"),
        F.min("total_ad_serve_time").alias("min_ms"),
        F.max("total_ad_serve_time").alias("max_ms"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY total_ad_serve_time)")
        .cast("int")
        .alias("median_ms"),
    )


def bid_floor_by_placement(requests: DataFrame) -> DataFrame:
    """Rows, priced rows, mean and largest bid floor per placement."""
    return (
        requests.where(F.col("placement_id").isNotNull())
        .groupBy("placement_id")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count("bid_price_floor").alias("priced"),
            F.avg("bid_price_floor").alias("mean_floor"),
            F.max("bid_price_floor").alias("max_floor"),
        )
    )


def approx_serve_time_quantiles(requests: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate p50, p90 and p99 of ad-serving latency per day, with the exact row count.

    Greenwald-Khanna summaries merged across tasks; each returned value is an
    input value whose rank is within ``n / accuracy`` of the exact rank.
    """
    timed = requests.where(F.col("total_ad_serve_time").isNotNull())
    q = F.percentile_approx("total_ad_serve_time", [0.5, 0.9, 0.99], accuracy)
    return (
        timed.groupBy("log_day")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select(
            "log_day",
            "n",
            F.col("q")[0].cast("int").alias("p50"),
            F.col("q")[1].cast("int").alias("p90"),
            F.col("q")[2].cast("int").alias("p99"),
        )
    )
