"""Tables kept by day, whose days are replaced as a whole.

A table lies in folders ``log_day=<day>`` under its root.  New content of a day
goes to a folder of its own, ``_versions/version=<id>/log_day=<day>``, and only then does
a row in the small table ``_valid`` make it count.  Until that row is written,
readers see the old content, whatever becomes of the writer.  What is replaced is
emptied last.
"""

import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logloom.sources.sinks import output_location

VALID = "log_day date, version string, valid_from timestamp"
NO_DAY = "__HIVE_DEFAULT_PARTITION__"


def is_missing(error: AnalysisException) -> bool:
    """Whether a read failed because nothing has been written yet."""
    return error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The Parquet table at ``path``, or no rows where nothing has been written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if is_missing(err):
            return spark.createDataFrame([], schema)
        raise


def among(day: Column, days: Iterable) -> Column:
    """Whether ``day`` is one of ``days``, of which one may be null."""
    days = list(days)
    known = F.coalesce(day.isin([d for d in days if d is not None]), F.lit(False))
    return known | day.isNull() if None in days else known


def valid_versions(spark: SparkSession, root: str) -> dict:
    """The version that counts for each day that was ever replaced; there are as many as days."""
    latest = read_or_empty(spark, f"{root}/_valid", VALID).groupBy("log_day").agg(F.max_by("version", "valid_from").alias("version"))
    return {row.log_day: row.version for row in latest.collect()}


def _stored(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """All content under ``root``, replaced or not, with its version (null for folders directly under the root)."""
    versioned = T.StructType([*schema.fields, T.StructField("version", T.StringType())])
    plain = read_or_empty(spark, root, schema).withColumn("version", F.lit(None).cast("string"))
    return plain.unionByName(read_or_empty(spark, f"{root}/_versions", versioned))


def _counts(versions: dict) -> Column:
    """Whether content of ``version`` and ``log_day`` counts; it only names partitions, so other folders aren't read."""
    days: dict = {}
    for day, version in versions.items():
        days.setdefault(version, []).append(day)
    valid = F.col("version").isNull() & ~among(F.col("log_day"), versions)
    for version, own in days.items():
        valid |= (F.col("version") == version) & among(F.col("log_day"), own)
    return F.coalesce(valid, F.lit(False))


def read_days(spark: SparkSession, root: str, schema: T.StructType, days: Iterable | None = None) -> DataFrame:
    """The valid content of ``days``, or of every day; ``schema`` ends with ``log_day``."""
    root = output_location(root).rstrip("/")
    rows = _stored(spark, root, schema).where(_counts(valid_versions(spark, root)))
    return (rows if days is None else rows.where(among(F.col("log_day"), days))).drop("version")


def replace_days(rows: DataFrame, root: str, days: Iterable) -> str:
    """Make ``rows`` the content of ``days`` and return their folder; a day without rows becomes empty.

    ``rows`` lie in files as they are partitioned and sorted, so ``log_day`` must lead their order.
    """
    spark, schema, days = rows.sparkSession, rows.schema, list(days)
    root, version = output_location(root).rstrip("/"), uuid.uuid4().hex
    folder = f"{root}/_versions/version={version}"
    rows.write.partitionBy("log_day").parquet(folder)
    valid = spark.createDataFrame([(day, version) for day in days], "log_day date, version string").withColumn("valid_from", F.current_timestamp())
    valid.coalesce(1).write.mode("append").parquet(f"{root}/_valid")
    empty_replaced(spark, root, schema)
    return folder


def empty_replaced(spark: SparkSession, root: str, schema: T.StructType) -> None:
    """Replace content that no longer counts by empty files, also what an interrupted run has left."""
    root = output_location(root).rstrip("/")
    stale = _stored(spark, root, schema).where(~_counts(valid_versions(spark, root))).select("version", "log_day").distinct().collect()
    nothing = spark.createDataFrame([], T.StructType([f for f in schema.fields if f.name != "log_day"]))
    for version, day in stale:
        folder = root if version is None else f"{root}/_versions/version={version}"
        nothing.write.mode("overwrite").parquet(f"{folder}/log_day={NO_DAY if day is None else day}")
