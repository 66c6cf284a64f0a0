"""Parquet tables and the shared work folder."""

import uuid

from pyspark.sql import DataFrame, SparkSession


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` kept under ``root`` as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def store_bucketed(df: DataFrame, name: str, path: str, key: str, buckets: int) -> DataFrame:
    """Store ``df`` as the catalog table ``name`` under ``path``, dealt into ``buckets`` by ``key``, and return it.

    Tables with equally many buckets join on ``key`` without a shuffle.  An
    existing table is an error.  One task writes each bucket.
    """
    df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key).option("path", path).saveAsTable(name)
    return df.sparkSession.table(name)


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared folder for intermediate tables, as the session names it.

    That is ``spark.checkpoint.dir``; without one this is an error.  Jobs cut long lineages and stage intermediate tables there, so that a lost
    executor never loses data that only lived on its local disk.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return root.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/logloom-{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into shared storage and cut its lineage."""
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
    return df.checkpoint(eager=True)
