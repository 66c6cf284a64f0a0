"""Per-consumer reports: activity, timing, sessions, categories, home, profile, samples.

Consumer activity is heavily skewed (one tracking-disabled id can carry a
large share of all rows), so every report aggregates partially before it
shuffles.  Reports that need time order first collapse a consumer's rows to
one row per distinct second, which bounds the work of any one consumer by
the length of the period rather than by its number of requests.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logloom.functions.time import epoch_seconds
from logloom.operators.requests import filter_requests

SESSION_GAP_SECONDS = 1800


def _timed(requests: DataFrame) -> DataFrame:
    return requests.select("consumer_id", epoch_seconds("request_time").alias("time_stamp"))


def consumer_activity_span(requests: DataFrame) -> DataFrame:
    """Requests, distinct active days and first/last request time per consumer."""
    rows = requests.where(F.col("consumer_id").isNotNull()).select(
        "consumer_id", "log_day", epoch_seconds("request_time").alias("time_stamp")
    )
    return rows.groupBy("consumer_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.countDistinct("log_day").alias("days"),
        F.min("time_stamp").alias("first_seen"),
        F.max("time_stamp").alias("last_seen"),
    )


def requests_per_consumer_day(requests: DataFrame, source: int = 4, id_method: int = 150) -> DataFrame:
    """Kept requests per (consumer_id, log_day), the volume the daily limit works on."""
    kept = filter_requests(requests, source, id_method).where(F.col("consumer_id").isNotNull())
    return kept.groupBy("consumer_id", "log_day").agg(F.count(F.lit(1)).alias("requests"))


def top_consumers_by_day(requests: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest consumers of each log day, ranked by rows then id.

    A ``row_number() <= k`` filter lets Spark keep only each day's best ``k``
    in every task before the shuffle (a partial window group limit).
    """
    counts = (
        requests.where(F.col("consumer_id").isNotNull())
        .groupBy("log_day", "consumer_id")
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    w = Window.partitionBy("log_day").orderBy(F.col("requests").desc(), F.col("consumer_id").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("log_day", F.col("rank").cast("int"), "consumer_id", "requests")
    )


def seconds_per_consumer(requests: DataFrame) -> DataFrame:
    """``(consumer_id, time_stamp, n)``: rows per consumer per distinct second."""
    return (
        _timed(requests)
        .where(F.col("consumer_id").isNotNull() & F.col("time_stamp").isNotNull())
        .groupBy("consumer_id", "time_stamp")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def consumer_request_gaps(requests: DataFrame) -> DataFrame:
    """Count, smallest, largest and mean gap between a consumer's consecutive requests.

    Repeated seconds contribute gaps of 0; consumers with fewer than two
    timed requests are left out.
    """
    secs = seconds_per_consumer(requests)
    w = Window.partitionBy("consumer_id").orderBy("time_stamp")
    stepped = secs.withColumn("gap", F.col("time_stamp") - F.lag("time_stamp").over(w))
    per = stepped.groupBy("consumer_id").agg(
        (F.sum("n") - 1).alias("gaps"),
        F.min("gap").alias("min_step"),
        F.max("gap").alias("max_step"),
        F.max("n").alias("most_in_one_second"),
        F.min("time_stamp").alias("first"),
        F.max("time_stamp").alias("last"),
    )
    has_zero = F.col("most_in_one_second") > 1
    return per.where(F.col("gaps") >= 1).select(
        "consumer_id",
        F.col("gaps").cast("long"),
        F.when(has_zero, F.lit(0).cast("long")).otherwise(F.col("min_step")).alias("min_gap"),
        F.coalesce(F.col("max_step"), F.lit(0).cast("long")).alias("max_gap"),
        ((F.col("last") - F.col("first")) / F.col("gaps")).alias("mean_gap"),
    )


def consumer_sessions(requests: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sessions: maximal runs of a consumer's requests with no silence above ``gap_seconds``."""
    secs = seconds_per_consumer(requests)
    w = Window.partitionBy("consumer_id").orderBy("time_stamp")
    starts = secs.withColumn(
        "starts",
        F.when(
            (F.col("time_stamp") - F.lag("time_stamp").over(w)) <= gap_seconds, F.lit(0)
        ).otherwise(F.lit(1)),
    )
    numbered = starts.withColumn(
        "session", F.sum("starts").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return numbered.groupBy("consumer_id", "session").agg(
        F.min("time_stamp").alias("session_start"),
        F.max("time_stamp").alias("session_end"),
        F.sum("n").alias("requests"),
    ).select("consumer_id", "session_start", "session_end", F.col("requests").cast("long"))


def category_mix(reduced: DataFrame) -> DataFrame:
    """Rows per (consumer, category) of reduced requests and their share of the consumer's rows."""
    pairs = (
        reduced.where(F.col("consumer_id").isNotNull() & F.col("iab_category").isNotNull())
        .groupBy("consumer_id", "iab_category")
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    total = F.sum("requests").over(Window.partitionBy("consumer_id"))
    return pairs.withColumn("share", F.col("requests") / total)


def top_category(mix: DataFrame) -> DataFrame:
    """Each consumer's most frequent category (ties to the smallest), its count and the total."""
    best = mix.groupBy("consumer_id").agg(
        F.min(F.struct((-F.col("requests")).alias("neg"), F.col("iab_category"))).alias("best"),
        F.sum("requests").alias("total"),
    )
    return best.select(
        "consumer_id",
        F.col("best.iab_category").alias("iab_category"),
        (-F.col("best.neg")).alias("requests"),
        "total",
    )


def home_location(requests: DataFrame) -> DataFrame:
    """Mean position of each consumer's at-home requests with a real position."""
    home = requests.where(
        F.col("consumer_id").isNotNull()
        & (F.col("at_home_or_away") == 1)
        & F.col("latitude").isNotNull()
        & F.col("longitude").isNotNull()
        & ~((F.col("latitude") == 0) & (F.col("longitude") == 0))
    )
    return home.groupBy("consumer_id").agg(
        F.count(F.lit(1)).alias("home_rows"),
        F.avg("latitude").alias("home_lat"),
        F.avg("longitude").alias("home_lon"),
    )


def profile_snapshot(requests: DataFrame, min_year: int = 1910, max_year: int = 2015) -> DataFrame:
    """One settled gender and birth year per consumer.

    Gender is the more frequent of M and F after trimming and upper-casing
    (a tie or no value gives null).  Birth year is the most frequent
    plausible year, ties to the smaller.  Counting runs in two partial
    aggregations, per (consumer, year) then per consumer; no join.
    """
    g = F.upper(F.trim("gender"))
    year = F.when(F.col("birth_year").between(min_year, max_year), F.col("birth_year"))
    per_year = (
        requests.where(F.col("consumer_id").isNotNull())
        .select("consumer_id", year.alias("year"), g.alias("g"))
        .groupBy("consumer_id", "year")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(F.when(F.col("g") == "M", 1).otherwise(0)).alias("m"),
            F.sum(F.when(F.col("g") == "F", 1).otherwise(0)).alias("f"),
        )
    )
    per = per_year.groupBy("consumer_id").agg(
        F.sum("n").alias("rows"),
        F.sum("m").alias("m"),
        F.sum("f").alias("f"),
        F.min(F.when(F.col("year").isNotNull(), F.struct((-F.col("n")).alias("neg"), F.col("year")))).alias(
            "best"
        ),
    )
    gender = F.when(F.col("m") > F.col("f"), F.lit("M")).when(F.col("f") > F.col("m"), F.lit("F"))
    return per.select(
        "consumer_id",
        gender.alias("gender"),
        F.col("best.year").cast("int").alias("birth_year"),
        F.col("rows").cast("long"),
    )


def consumer_id_variants(requests: DataFrame) -> DataFrame:
    """Normalised ids (trimmed, lower-cased) written in two or more raw spellings."""
    norm = F.lower(F.trim("consumer_id"))
    return (
        requests.where(F.col("consumer_id").isNotNull())
        .select(norm.alias("norm_id"), "consumer_id")
        .groupBy("norm_id")
        .agg(F.countDistinct("consumer_id").alias("variants"), F.count(F.lit(1)).alias("rows"))
        .where(F.col("variants") >= 2)
    )


def sample_per_consumer(requests: DataFrame, k: int = 100, seed: int = 17, columns=None) -> DataFrame:
    """Up to ``k`` rows of each consumer drawn uniformly without replacement.

    Rows are ordered by a seeded hash of their content plus their position
    in the input and the first ``k`` per consumer are kept, which Spark
    evaluates as a partial per-task top-``k`` before the shuffle, so a hot
    consumer ships at most ``k`` rows per task.  The hash is deterministic,
    so a recomputed task draws the same rows.
    """
    cols = columns or requests.columns
    keyed = requests.where(F.col("consumer_id").isNotNull()).select(*cols).withColumn(
        "_draw", F.xxhash64(F.lit(seed), *[F.col(c) for c in cols], F.monotonically_increasing_id())
    )
    w = Window.partitionBy("consumer_id").orderBy("_draw")
    return keyed.withColumn("_n", F.row_number().over(w)).where(F.col("_n") <= k).select(*cols)
