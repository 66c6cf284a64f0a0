"""Bounded-memory summaries: distinct counts, heavy hitters and set similarity.

* Distinct counts use HyperLogLog++ (``approx_count_distinct``), merged
  across tasks.
* Heavy hitters use mergeable Misra-Gries summaries: each task keeps at most
  ``k`` counters, and the summaries of all tasks are added up.  Every count is
  then an underestimate by at most ``rows / (k + 1)``.
* Common members of two sets are estimated by theta sketches, which keep the
  members with the smallest hashes and can be intersected.
* Similarity of audiences uses MinHash signatures and banded locality
  sensitive hashing to find candidate pairs without comparing every pair.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logloom.sources.tables import materialize


def approx_distinct_by(df: DataFrame, group: str, value: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-null ``value`` per ``group`` (as double) with the exact row count."""
    return df.groupBy(group).agg(
        F.approx_count_distinct(value, rsd).cast("double").alias("distinct"),
        F.count(F.lit(1)).alias("rows"),
    )


_SUMMARY_SCHEMA = T.StructType(
    [T.StructField("item", T.StringType(), True), T.StructField("count", T.LongType(), False)]
)


def _misra_gries(k: int):
    """Per-task summary: at most ``k`` (item, count) counters plus the task's row total.

    Each Arrow batch is counted with pandas and merged into the counters;
    when more than ``k`` remain, the (k+1)-th largest count is subtracted
    from all and the non-positive ones are dropped.  The row total is emitted
    with a null item.
    """

    def summarize(batches):
        counters = pd.Series(dtype="int64")
        total = 0
        for batch in batches:
            total += len(batch)
            items = batch["item"].dropna()
            if items.empty:
                continue
            counters = counters.add(items.value_counts(), fill_value=0).astype("int64")
            if len(counters) > k:
                cut = np.partition(counters.to_numpy(), len(counters) - k - 1)[len(counters) - k - 1]
                counters = counters[counters > cut] - cut
        out = pd.DataFrame({"item": counters.index.astype(object), "count": counters.to_numpy(dtype="int64")})
        yield pd.concat([out, pd.DataFrame({"item": [None], "count": [total]})], ignore_index=True)

    return summarize


def heavy_hitters(
    df: DataFrame, item: str, report: float = 0.01, ignore: float = 0.005, k: int | None = None
) -> DataFrame:
    """Items holding at least ``report`` of all rows, none below ``ignore``, with estimated counts.

    One pass over the data with at most ``k`` counters per task; only the
    summaries are shuffled.  ``k`` defaults to a size that keeps the
    estimation error at a fifth of ``report - ignore``, so the cut-off halfway
    between the two fractions separates the classes exactly.  Counts are
    estimated within ``rows / (k + 1)``.
    """
    k = k or int(np.ceil(5 / (report - ignore)))
    summaries = materialize(
        df.select(F.col(item).alias("item")).mapInPandas(_misra_gries(k), _SUMMARY_SCHEMA)
    )
    total = summaries.where(F.col("item").isNull()).agg(F.sum("count")).first()[0] or 0
    cut = (report + ignore) / 2 * total
    merged = summaries.where(F.col("item").isNotNull()).groupBy("item").agg(F.sum("count").alias("est"))
    return merged.where(F.col("est") >= F.lit(cut)).select(
        F.col("item").alias(item), F.col("est").cast("long").alias("est_requests")
    )


def minhash_signatures(
    pairs: DataFrame, set_col: str, member: str, hashes: int = 512, seed: int = 29, chunk: int = 64
) -> DataFrame:
    """``(set_col, sig)``: a MinHash signature of ``hashes`` independent hash minima per set.

    Repeated pairs are dropped first.  Each member is hashed once; position ``i`` of the signature is the
    minimum over members of a second hash keyed by ``i``.  Positions are
    computed ``chunk`` at a time (each row is repeated once per chunk), so
    every aggregation stays narrow enough for whole-stage code generation.
    The minima aggregate partially before the shuffle, so a large set never
    gathers its members in one task; only ``hashes`` values per set move.
    Any set size is estimated equally well: each position agrees with
    probability equal to the Jaccard similarity.
    """
    chunks = hashes // chunk
    base = F.xxhash64(F.lit(seed), F.col(member))
    rows = pairs.select(set_col, member).distinct().select(
        set_col, base.alias("_h"), F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))).alias("_chunk")
    )
    mins = rows.groupBy(set_col, "_chunk").agg(
        *[F.min(F.xxhash64(F.col("_chunk") * chunk + i, F.col("_h"))).alias(f"_m{i}") for i in range(chunk)]
    )
    packed = mins.select(set_col, "_chunk", F.array(*[f"_m{i}" for i in range(chunk)]).alias("_part"))
    return packed.groupBy(set_col).agg(
        F.flatten(
            F.transform(F.array_sort(F.collect_list(F.struct("_chunk", "_part"))), lambda e: e["_part"])
        ).alias("sig")
    )


def similar_sets(
    signatures: DataFrame,
    set_col: str,
    hashes: int = 512,
    rows_per_band: int = 4,
    min_estimate: float = 0.5,
) -> DataFrame:
    """Pairs ``a < b`` whose estimated Jaccard similarity is at least ``min_estimate``.

    Candidates share at least one band (``rows_per_band`` consecutive
    positions equal): a pair with similarity 0.6 is missed with probability
    ``(1 - 0.6 ** 4) ** 128``, about 2e-8, while pairs below 0.1 rarely meet.
    Each candidate's similarity is the fraction of equal positions, with
    standard error at most ``0.5 / sqrt(hashes)``.
    """
    bands = hashes // rows_per_band
    keyed = signatures.select(
        set_col,
        F.posexplode(
            F.transform(
                F.sequence(F.lit(0), F.lit(bands - 1)),
                lambda b: F.xxhash64(b, F.slice(F.col("sig"), b * rows_per_band + 1, rows_per_band)),
            )
        ).alias("band", "key"),
    )
    a, b = keyed.alias("a"), keyed.alias("b")
    candidates = (
        a.join(b, (F.col("a.band") == F.col("b.band")) & (F.col("a.key") == F.col("b.key")))
        .where(F.col(f"a.{set_col}") < F.col(f"b.{set_col}"))
        .select(F.col(f"a.{set_col}").alias("set_a"), F.col(f"b.{set_col}").alias("set_b"))
        .distinct()
    )
    sa = signatures.select(F.col(set_col).alias("set_a"), F.col("sig").alias("sig_a"))
    sb = signatures.select(F.col(set_col).alias("set_b"), F.col("sig").alias("sig_b"))
    scored = candidates.join(sa, "set_a").join(sb, "set_b").select(
        "set_a",
        "set_b",
        (
            F.size(F.filter(F.zip_with("sig_a", "sig_b", lambda x, y: x == y), lambda e: e)) / F.lit(hashes)
        ).alias("est_jaccard"),
    )
    return scored.where(F.col("est_jaccard") >= min_estimate)


def common_members(pairs: DataFrame, set_col: str, member: str, least_share: float = 0.015, log_entries: int = 15) -> DataFrame:
    """Pairs ``set_a < set_b`` that have at least ``least_share`` of all members in common, with ``est_common``.

    Two sets can't have more in common than the smaller one holds, so only
    sets above the threshold are compared.  There are at most
    ``m / least_share`` of them if a member is in ``m`` sets on average,
    however many members there are.  A share ``p`` of all members is estimated
    with a standard error of ``sqrt(p / 2 ** log_entries)``, exactly for up
    to ``2 ** log_entries`` members.
    """
    sketch = F.theta_sketch_agg(member, log_entries)
    total = pairs.agg(F.theta_sketch_estimate(sketch)).first()[0] or 0
    sets = pairs.where(F.col(set_col).isNotNull()).groupBy(set_col).agg(sketch.alias("sketch"))
    large = materialize(sets.where(F.theta_sketch_estimate("sketch") >= least_share * total))
    a, b = (large.select(F.col(set_col).alias(f"set_{x}"), F.col("sketch").alias(f"sketch_{x}")) for x in "ab")
    both = a.join(b, F.col("set_a") < F.col("set_b"))
    both = both.select("set_a", "set_b", F.theta_sketch_estimate(F.theta_intersection("sketch_a", "sketch_b")).cast("double").alias("est_common"))
    return both.where(F.col("est_common") >= least_share * total)
