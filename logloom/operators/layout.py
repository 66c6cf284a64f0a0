"""Output layout and reuse of intermediates."""

from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cluster_by(df: DataFrame, key: str, partitions: int | None = 3000) -> DataFrame:
    """Hash-partition on ``key`` so that all rows of a key share one partition.

    ``partitions=None`` leaves the count to adaptive execution.
    """
    if partitions is None:
        return df.repartition(F.col(key))
    return df.repartition(partitions, F.col(key))


def sort_within(df: DataFrame, *columns: str) -> DataFrame:
    """Ascending sort inside each partition, nulls first; no global order."""
    return df.sortWithinPartitions(*[F.col(c).asc_nulls_first() for c in columns])


def spread_narrow_input(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin ``df`` over the cluster's cores when its scan yields fewer partitions.

    Unsplittable inputs (a single compressed text file, a Parquet file with
    one row group) arrive as one task.  For CPU-heavy row work such as
    tokenizing, spreading them first is cheaper than running on one core.
    Inputs that already have enough partitions, as large datasets do, are left
    as they are, so no extra shuffle is added at scale.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df


@contextmanager
def cached(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK):
    """Keep ``df`` for reuse inside the ``with`` block and release it afterwards."""
    kept = df.persist(level)
    try:
        yield kept
    finally:
        kept.unpersist()
