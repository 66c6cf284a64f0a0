"""Automated-traffic detection from request timing, beyond the plain request-count limit."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logloom.operators.consumers import seconds_per_consumer
from logloom.sources.tables import materialize

BURST_PER_SECOND = 5
MIN_GAPS_FOR_RHYTHM = 20
RHYTHM_SHARE = 0.8
RATE_Z = 4.0


def timing_profile(requests: DataFrame) -> DataFrame:
    """Per consumer: requests, busiest second, most common gap and its share, hourly rate.

    Built from one row per (consumer, second), so the busiest consumer's
    work is bounded by the seconds in the period, not by its request count.
    """
    secs = seconds_per_consumer(requests)
    w = Window.partitionBy("consumer_id").orderBy("time_stamp")
    gaps = secs.withColumn("gap", F.col("time_stamp") - F.lag("time_stamp").over(w))
    per_gap = (
        gaps.where(F.col("gap").isNotNull())
        .groupBy("consumer_id", "gap")
        .agg(F.count(F.lit(1)).alias("times"))
        .groupBy("consumer_id")
        .agg(F.sum("times").alias("gaps"), F.max("times").alias("most_common_gap_times"))
    )
    per = secs.groupBy("consumer_id").agg(
        F.sum("n").alias("requests"),
        F.max("n").alias("max_per_second"),
        F.min("time_stamp").alias("first"),
        F.max("time_stamp").alias("last"),
    )
    return per.join(per_gap, "consumer_id", "left").select(
        "consumer_id",
        F.col("requests").cast("long"),
        F.col("max_per_second").cast("long"),
        F.coalesce("gaps", F.lit(0)).cast("long").alias("gaps"),
        F.when(F.col("gaps") > 0, F.col("most_common_gap_times") / F.col("gaps")).otherwise(0.0).alias("rhythm_share"),
        (F.col("requests") / F.greatest((F.col("last") - F.col("first")) / 3600.0, F.lit(1.0))).alias("rate_per_hour"),
    )


def flag_bots(profile: DataFrame) -> DataFrame:
    """Flag bursts, machine-regular rhythm, or a rate far above the typical consumer's.

    The rate test uses a robust z-score of the log rate (median and median
    absolute deviation, both from approximate percentiles over all
    consumers, computed as one small aggregate).
    """
    profile = materialize(profile)  # read by both medians and the result
    log_rate = F.log10(F.col("rate_per_hour"))
    median = profile.agg(F.percentile_approx(log_rate, 0.5, 10000)).first()[0] or 0.0
    mad = profile.agg(F.percentile_approx(F.abs(log_rate - F.lit(median)), 0.5, 10000)).first()[0] or 0.0
    z = (log_rate - F.lit(median)) / F.lit(max(mad * 1.4826, 1e-6))
    burst = F.col("max_per_second") >= BURST_PER_SECOND
    rhythm = (F.col("gaps") >= MIN_GAPS_FOR_RHYTHM) & (F.col("rhythm_share") >= RHYTHM_SHARE)
    fast = z >= RATE_Z
    reasons = F.concat_ws(
        ",",
        F.when(burst, F.lit("burst")),
        F.when(rhythm, F.lit("rhythm")),
        F.when(fast, F.lit("rate")),
    )
    return profile.select(
        "*",
        z.alias("rate_z"),
        (burst | rhythm | fast).alias("is_bot"),
        reasons.alias("reasons"),
    )
