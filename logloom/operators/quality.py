"""Data-quality checks over the request and metadata logs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.functions.time import epoch_seconds, zone_offset_minutes
from logloom.operators.joins import left_join_spread_nulls
from logloom.operators.keyed import BROADCAST_MAX_KEYS
from logloom.sources.tables import materialize
from logloom.schemas import REQUEST_CORE_COLUMNS


def _flag(cond) -> "F.Column":
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def validation_report(requests: DataFrame, source: int = 4, id_method: int = 150) -> DataFrame:
    """Daily counts of missing keys, unreadable times, bogus positions and kept traffic."""
    lat, lon = F.col("latitude"), F.col("longitude")
    return (
        requests.select(
            "log_day",
            "consumer_id",
            "request_id",
            epoch_seconds("request_time").alias("time_stamp"),
            "latitude",
            "longitude",
            "request_source",
            "consumer_id_method",
        )
        .groupBy("log_day")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            _flag(F.col("consumer_id").isNull()).alias("null_consumer"),
            _flag(F.col("request_id").isNull()).alias("null_request_id"),
            _flag(F.col("time_stamp").isNull()).alias("bad_time"),
            _flag((lat == 0) & (lon == 0)).alias("zero_location"),
            _flag(lat.isNull() | lon.isNull()).alias("missing_location"),
            _flag((F.col("request_source") == source) & (F.col("consumer_id_method") == id_method)).alias(
                "kept"
            ),
        )
    )


def dedupe_requests(requests: DataFrame, columns=REQUEST_CORE_COLUMNS) -> DataFrame:
    """One row per distinct request row over all columns (nulls equal), then ``columns``.

    A digest stands for the whole row, so the shuffle carries only that and
    ``columns``.  Copies collapse on the map side first, so a huge group of
    copies never reaches one task as raw rows.
    """
    # Adding zero makes -0.0 equal to 0.0, as in any comparison.
    whole = [(F.col(n) + F.lit(0.0)).alias(n) if t in ("double", "float") else F.col(n) for n, t in requests.dtypes]
    text = F.to_json(F.struct(*whole), {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"})
    return requests.select(F.sha2(text, 256).alias("_row"), *columns).dropDuplicates().select(*columns)


def repeated_request_ids(requests: DataFrame) -> DataFrame:
    """Request ids on two or more rows, from an id-only count, materialised so their number is known."""
    return materialize(
        requests.where(F.col("request_id").isNotNull())
        .groupBy("request_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select("request_id", F.lit(True).alias("_repeated"))
    )


def duplicate_request_ids(requests: DataFrame, broadcast_max_keys: int = BROADCAST_MAX_KEYS) -> DataFrame:
    """Request ids on two or more rows, with distinct-row and log-day counts.

    Only rows of repeated ids can matter, so they are picked out first with
    a broadcast semi join when the repeated ids fit ``broadcast_max_keys``
    (otherwise with a shuffled one).  Those rows are then grouped by their
    full content, which collapses copies on the map side, so even a huge
    group of identical copies never reaches a task as raw rows; the per-id
    counts aggregate the distinct rows.
    """
    cols = requests.columns
    repeated = repeated_request_ids(requests).select("request_id")
    if repeated.count() <= broadcast_max_keys:
        repeated = F.broadcast(repeated)
    rows = requests.join(repeated, "request_id", "left_semi").select(*cols)
    distinct_rows = rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    return (
        distinct_rows.groupBy("request_id")
        .agg(
            F.sum("copies").alias("rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.countDistinct("log_day").alias("log_days"),
        )
        .select("request_id", F.col("rows").cast("long"), "distinct_rows", "log_days")
    )


def utc_date(seconds) -> "F.Column":
    """UTC calendar date of epoch seconds, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.col(seconds) / 86400).cast("int"))


def late_requests(requests: DataFrame) -> DataFrame:
    """Requests whose UTC request date lies before the day whose log delivered them."""
    timed = requests.select(
        "request_id", "consumer_id", "log_day", epoch_seconds("request_time").alias("time_stamp")
    ).where(F.col("time_stamp").isNotNull())
    late = timed.withColumn("days_late", F.datediff("log_day", utc_date("time_stamp")).cast("int"))
    return late.where(F.col("days_late") >= 1)


def unmatched_requests(requests: DataFrame, metadata: DataFrame) -> DataFrame:
    """Per log day: requests with an id, those matching no metadata row, and null ids."""
    ids = (
        metadata.select("request_id")
        .where(F.col("request_id").isNotNull())
        .distinct()
        .withColumn("matched", F.lit(True))
    )
    # With this flag the join shuffles an id only as its key, not a second time as a column.
    rows = requests.select("log_day", "request_id", F.col("request_id").isNotNull().alias("has_id"))
    tagged, has_id = left_join_spread_nulls(rows, ids, "request_id"), F.col("has_id")
    return tagged.groupBy("log_day").agg(
        _flag(has_id).alias("requests"),
        _flag(has_id & F.col("matched").isNull()).alias("unmatched"),
        _flag(~has_id).alias("null_ids"),
    )


def orphan_metadata(metadata: DataFrame, requests: DataFrame) -> DataFrame:
    """Metadata rows with a non-null id that no request carries.

    Request ids are deduplicated (combined on the map side) before the anti
    join, so repeated deliveries of one id never pile up in one task.
    """
    ids = requests.select("request_id").where(F.col("request_id").isNotNull()).distinct()
    return metadata.where(F.col("request_id").isNotNull()).join(ids, "request_id", "left_anti").select(
        *metadata.columns
    )


def metadata_multiplicity(metadata: DataFrame) -> DataFrame:
    """Request ids with several metadata rows and how many distinct categories they carry."""
    return (
        metadata.where(F.col("request_id").isNotNull())
        .groupBy("request_id")
        .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("iab_category").alias("categories"))
        .where(F.col("rows") >= 2)
    )


def zone_offset_mismatch(requests: DataFrame) -> DataFrame:
    """Rows whose time-string zone differs from the server's recorded offset."""
    rows = requests.select(
        "request_id",
        "log_day",
        "request_time",
        zone_offset_minutes("request_time").alias("text_offset"),
        epoch_seconds("request_time").alias("time_stamp"),
        "timezone_offset",
    )
    return rows.where(
        F.col("time_stamp").isNotNull()
        & F.col("timezone_offset").isNotNull()
        & (F.col("text_offset") != F.col("timezone_offset"))
    ).select("request_id", "log_day", "request_time", "text_offset", "timezone_offset")


def metadata_day_alignment(metadata: DataFrame, requests: DataFrame) -> DataFrame:
    """Per metadata log day: rows matching a request of the same day, only of other days, or none.

    The per-day reduction joins metadata only to requests of its own day, so
    ``other_day`` rows are the categories that a day-by-day run loses and a
    whole-run reduction keeps.  Each request id's delivery days are first
    reduced to a small set (bounded by the calendar), so the join carries
    one row per id.
    """
    days = (
        requests.where(F.col("request_id").isNotNull())
        .groupBy("request_id")
        .agg(F.collect_set("log_day").alias("request_days"))
    )
    tagged = left_join_spread_nulls(metadata.select("log_day", "request_id"), days, "request_id")
    has_id = F.col("request_id").isNotNull()
    matched = F.col("request_days").isNotNull()
    same = F.array_contains(F.col("request_days"), F.col("log_day"))
    return tagged.groupBy("log_day").agg(
        F.count(F.lit(1)).alias("metadata_rows"),
        _flag(has_id & matched & same).alias("same_day"),
        _flag(has_id & matched & ~same).alias("other_day"),
        _flag(has_id & ~matched).alias("unmatched"),
        _flag(~has_id).alias("null_ids"),
    )
