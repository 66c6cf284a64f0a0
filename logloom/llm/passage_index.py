"""A kept index of passages, which each new batch of documents is checked against.

The index is a logarithmic family of sorted tables.  A batch becomes a sorted
table of its own, is merge-joined with the tables so far to find the long
passages that it shares with them, and then joins the family: tables that are
not clearly larger merge with it, so an entry is rewritten a logarithmic number
of times.  An entry is a run of neighbouring passages with one anchor (see
:mod:`logloom.llm.repeats`), so a text has one per hundred bytes or two and not
one per byte, and still no repeated passage is missed.
"""

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.llm import repeats
from logloom.sources.days import read_or_empty
from logloom.sources.tables import materialize

ENTRY = "anchor long, whole long, quote binary"
FAMILY = "batch long, name string, entries long"
# Runs of earlier batches start here, before any place in a text.
ELSEWHERE = -(1 << 40)


def _quoted_runs(length: int, anchor: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            refs = batch.column("ref").to_numpy()
            for first, data, offsets, shift in repeats.pieces(batch.column("text"), length - 1):
                rows, heads, counts, anchors, wholes = repeats.anchored_runs(data, offsets, length, anchor)
                quotes = pa.array([data[a:b].tobytes() for a, b in zip(heads, heads + counts + length - 1)], pa.binary())
                columns = [refs[first + rows], heads - offsets[rows] + shift, anchors.view(np.int64), wholes.view(np.int64)]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns), quotes], names=["ref", "start", "anchor", "whole", "quote"])

    return run


def _keyed(length: int):
    """Runs keyed by their anchor, or by single passages where the anchor is spread over tasks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 4096):
                part = batch.slice(start, 4096)
                spread = part.column("spread").to_numpy(zero_copy_only=False)
                for apart in np.unique(spread):
                    own = part.filter(pa.array(spread == apart))
                    refs, begins, anchors = (own.column(name).to_numpy() for name in ("ref", "start", "anchor"))
                    if apart:
                        yield from repeats._spread(refs, begins, own.column("quote"), length, False)
                    else:
                        yield repeats._rows(refs, begins, begins, anchors, False, own.column("quote"))

    return run


def _shared_spans(runs: DataFrame, family: DataFrame, length: int, anchor_runs: int) -> DataFrame:
    """Where ``runs`` hold passages that stand in ``family`` or in another place among ``runs``."""
    earlier = materialize(family.join(runs.select("anchor").distinct(), "anchor", "left_semi").dropDuplicates(["anchor", "whole"]))
    kinds = runs.groupBy("anchor", "whole").agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("ref", "start")).alias("sample"))
    kinds = kinds.join(earlier.select("anchor", "whole", F.lit(True).alias("old")), ["anchor", "whole"], "left")
    variety = kinds.select("anchor", "whole").union(earlier.select("anchor", "whole")).distinct().groupBy("anchor").count()
    variety = variety.where("count > 1").select("anchor", (F.col("count") > anchor_runs).alias("spread"))
    marked = runs.join(kinds, ["anchor", "whole"])
    stop = F.col("start") + F.octet_length("quote")
    equal = marked.where("old or copies > 1").select("ref", "start", stop.alias("stop"))
    fresh = marked.where(F.col("old").isNull() & (F.struct("ref", "start") == F.col("sample"))).select("ref", "start", "anchor", "quote")
    old = earlier.select(F.lit(0).cast("long").alias("ref"), F.lit(ELSEWHERE).cast("long").alias("start"), "anchor", "quote")
    compared = (
        fresh.union(old)
        .join(variety, "anchor")
        .mapInArrow(_keyed(length), repeats.QUOTES)
        .repartition("key")
        .mapInArrow(repeats._compare_passages(length, False), "ref long, start long, stop long")
    )
    return equal.union(compared.where("start >= 0"))


def add_batch(texts: DataFrame, folder: str, length: int = repeats.REPEAT_BYTES, anchor: int = repeats.ANCHOR_BYTES, anchor_runs: int = repeats.ANCHOR_RUNS) -> DataFrame:
    """Add ``texts`` (ref, text) to the index in ``folder`` and return ``(ref, start, stop)`` of what they repeat.

    These are byte ranges of passages of ``length`` bytes that also stand in an
    earlier batch or in another place of this one; they may touch or overlap.
    ``ref`` is unique in a batch; null text counts as empty.  An index keeps one
    ``length`` and ``anchor``.  The last thing written is the list of tables that
    count, so a call that fails changes nothing and can be repeated.  Tables
    that were merged stay in ``folder`` but are not read again.  One batch is
    added at a time.
    """
    spark, name, folder = texts.sparkSession, uuid.uuid4().hex, folder.rstrip("/")
    listed = read_or_empty(spark, f"{folder}/family", FAMILY)
    latest = listed.agg(F.max("batch")).first()[0]
    family = sorted(listed.where(F.col("batch") == latest).collect(), key=lambda level: -level.entries) if latest is not None else []
    read = lambda names: spark.read.schema(ENTRY).parquet(*(f"{folder}/levels/{x}" for x in names)) if names else spark.createDataFrame([], ENTRY)

    texts.select("ref", "text").mapInArrow(_quoted_runs(length, anchor), f"ref long, start long, {ENTRY}").write.parquet(f"{folder}/runs/{name}")
    runs = spark.read.parquet(f"{folder}/runs/{name}")
    _shared_spans(runs, read([level.name for level in family]), length, anchor_runs).write.parquet(f"{folder}/spans/{name}")

    entries, merged = runs.count(), []
    while family and family[-1].entries <= 2 * entries:
        smaller = family.pop()
        merged.append(smaller.name)
        entries += smaller.entries
    level = runs.select("anchor", "whole", "quote").union(read(merged)).dropDuplicates(["anchor", "whole"])
    level.repartitionByRange("anchor", "whole").sortWithinPartitions("anchor", "whole").write.parquet(f"{folder}/levels/{name}")
    number = 0 if latest is None else latest + 1
    valid = [(number, level.name, level.entries) for level in family] + [(number, name, read([name]).count())]
    spark.createDataFrame(valid, FAMILY).coalesce(1).write.mode("append").parquet(f"{folder}/family")
    return spark.read.parquet(f"{folder}/spans/{name}")
