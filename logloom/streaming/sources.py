"""Streaming readers, and summaries of batches that are merged in levels."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.sources.days import read_or_empty

Summary = Callable[[DataFrame], DataFrame]

#: So many summaries of one level are merged into one of the next.
FAN_IN = 4
LEVEL, SLOT, FIRST, LAST = "merge_level", "merge_slot", "first_batch", "last_batch"


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet table ``<root>/<name>.parquet``, one file or a folder to which files are added."""
    root = root.rstrip("/")
    schema = spark.read.parquet(f"{root}/{name}.parquet").schema
    # Spark streams no path that is a single file, but a pattern may match one; the base path keeps partition columns.
    reader = spark.readStream.schema(schema).option("basePath", root)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{root}/{{{name}.parquet}}")


def run_summaries(stream: DataFrame, summarise: Summary, merge: Summary, out_path: str, checkpoint: str) -> None:
    """Keep ``summarise(batch)`` of every micro-batch under ``out_path``, merged in levels.

    ``merge`` turns the rows of several summaries into one summary.  Whenever
    ``FAN_IN`` summaries of a level are full they become one of the next, so
    their number grows with the logarithm of the batches, and a batch costs as
    many rewrites at most.  Each summary names the batches that it covers and
    replaces one that a higher level has long taken in.  A batch that runs again
    after a stop therefore ends up where it was.  Late rows need no state.
    Returns when all available input is summarised.
    """
    root = out_path.rstrip("/")

    def store(rows: DataFrame, level: int, block: int) -> None:
        width = FAN_IN**level
        covered = rows.withColumn(FIRST, F.lit(block * width).cast("long")).withColumn(LAST, F.lit((block + 1) * width - 1).cast("long"))
        covered.write.mode("overwrite").parquet(f"{root}/{LEVEL}={level}/{SLOT}={block % FAN_IN}")

    def write(batch: DataFrame, block: int) -> None:
        summary, level = summarise(batch), 0
        schema = summary.schema
        store(summary, level, block)
        while block % FAN_IN == FAN_IN - 1:
            parts = batch.sparkSession.read.schema(schema).parquet(*(f"{root}/{LEVEL}={level}/{SLOT}={slot}" for slot in range(FAN_IN)))
            level, block = level + 1, block // FAN_IN
            store(merge(parts), level, block)

    stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def read_summaries(spark: SparkSession, out_path: str, schema: str, merge: Summary) -> DataFrame:
    """One summary of all batches so far; those that a higher level has taken in are not read."""
    stored = read_or_empty(spark, out_path, f"{schema}, {FIRST} bigint, {LAST} bigint, {LEVEL} int, {SLOT} int")
    found = stored.select(LEVEL, SLOT, FIRST, LAST).distinct().collect()  # FAN_IN a level at most
    inside = lambda a, b: a[LEVEL] < b[LEVEL] and b[FIRST] <= a[FIRST] and a[LAST] <= b[LAST]
    counts = F.lit(False)
    for part in found:
        if not any(inside(part, other) for other in found):
            counts |= (F.col(LEVEL) == part[LEVEL]) & (F.col(SLOT) == part[SLOT])
    return merge(stored.where(counts).drop(FIRST, LAST, LEVEL, SLOT))
