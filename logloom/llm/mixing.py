"""Mixing document sources to target shares by pivotal rounding.

A source whose target is 1.4 times its size gives every document one copy and
four tenths of another.  Pivotal rounding turns those fractions into whole
copies: two documents at a time, words move from one to the other by a fair
draw until one of them has a whole number of copies.  The words taken from a
source never change, only who gives them.  Each group of documents leaves at
most one fraction, and those meet in further groups until one per source is
left.  That one is rounded to the nearest copy, and documents of the same
group that fit the error make up for it.
"""

import random

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logloom.sources.tables import load_table, materialize

WORD = r"[^\x20\x09-\x0D]+"
MOST_REPEATS = 3
WEIGHTS = (1, 2, 3)
# Documents that one task rounds together, and fractions that meet in one group.
GROUP_ROWS = 50_000
TREE_FANIN = 1_000
WHOLE = 1e-9


def ranked(rows: DataFrame, order: Column, name: str) -> DataFrame:
    """``rows`` with their position from 0 in the given order, without one task seeing all rows."""
    placed = materialize(rows.orderBy(order)).withColumn("_at", F.monotonically_increasing_id()).withColumn("_part", F.shiftright("_at", 33))
    parts = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))  # a row for each partition
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    position = F.col("_before") + F.col("_at").bitwiseAND((1 << 33) - 1)
    return placed.join(F.broadcast(parts), "_part").withColumn(name, position).drop("_at", "_part", "_before")


def share_targets(sources: DataFrame, most: float = MOST_REPEATS) -> DataFrame:
    """``sources`` (source, source_size, weight) with a target each; together they make up all sizes.

    No target exceeds ``most`` times its source.  What a capped source gives up
    is shared by weight among the others until none is above.
    """
    sources = materialize(sources)
    cap = F.col("source_size") * most
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level, capped = 0.0, -1
    while True:
        above = cap < F.col("weight") * level
        free, taken, count = sources.agg(
            F.sum(F.when(~above, F.col("weight"))), F.coalesce(F.sum(F.when(above, cap)), F.lit(0.0)), F.count(F.when(above, 1))
        ).first()
        if count == capped or not free:
            return sources.withColumn("target", F.least(cap.cast("double"), F.col("weight") * F.lit(float(level))))
        level, capped = (total - taken) / free, count


def transfer(shares: list[float], sizes: list[int], seed: int) -> list[float]:
    """Round ``shares`` to 0 or 1, but for one at most, keeping the sum of share times size.

    Every share keeps its expected value.
    """
    draw = random.Random(seed).random
    shares = list(shares)
    held = None
    for i, share in enumerate(shares):
        if share < WHOLE or share > 1 - WHOLE:
            shares[i] = float(round(share))
            continue
        if held is None:
            held = i
            continue
        a, b = shares[held] * sizes[held], share * sizes[i]
        up, down = min(sizes[held] - a, b), min(a, sizes[i] - b)  # words that can move either way
        moved = up if draw() * (up + down) < down else -down
        shares[held], shares[i] = (a + moved) / sizes[held], (b - moved) / sizes[i]
        for j in (held, i):
            if shares[j] < WHOLE or shares[j] > 1 - WHOLE:
                shares[j] = float(round(shares[j]))
        held = next((j for j in (held, i) if 0 < shares[j] < 1), None)
    return shares


def settle_last(shares: list[float], sizes: list[int]) -> list[float]:
    """Round the one fraction left and offset the words that this adds or drops.

    ``sizes`` descend; the error left is below the smallest document that could still change.
    """
    shares = list(shares)
    last = next((i for i, share in enumerate(shares) if 0 < share < 1), None)
    if last is None:
        return shares
    excess = (round(shares[last]) - shares[last]) * sizes[last]
    shares[last] = float(round(shares[last]))
    for i, size in enumerate(sizes):
        if i != last and size <= abs(excess) and shares[i] == (excess > 0):
            shares[i] = 1.0 - shares[i]
            excess -= size if excess > 0 else -size
    return shares


def _round_group(table: pa.Table) -> pa.Table:
    table = table.sort_by([("size", "descending"), ("ref", "ascending")])
    sizes = table["size"].to_pylist()
    shares = transfer(table["share"].to_pylist(), sizes, table["ref"][0].as_py())
    if table["groups"][0].as_py() == 1:
        shares = settle_last(shares, sizes)
    return table.set_column(table.column_names.index("share"), "share", pa.array(shares, pa.float64()))


def whole_copies(items: DataFrame) -> DataFrame:
    """Settle the fraction ``share`` of every item (ref, source, size over 0, group, groups) to 0 or 1.

    ``group`` numbers the parts of a source from 0 to ``groups`` - 1.
    """
    columns = items.columns
    most = items.agg(F.max("groups")).first()[0] or 1
    settled = None
    while True:
        items = materialize(items.groupBy("source", "group").applyInArrow(_round_group, items.schema))
        done = items.where(F.col("share").isin(0.0, 1.0))
        settled = done if settled is None else settled.union(done)
        if most == 1:
            return settled
        joined = {"group": F.floor(F.col("group") / TREE_FANIN), "groups": F.ceil(F.col("groups") / TREE_FANIN)}
        items = items.where(~F.col("share").isin(0.0, 1.0)).withColumns(joined).select(columns)
        most = -(-most // TREE_FANIN)


def mix(documents: DataFrame) -> DataFrame:
    """How many copies of each document the mix takes.

    Returns ref (a fingerprint of doc_id and text), doc_id, source, size in
    words, source_size, target, rows (equal rows that this row stands for) and
    copies (of each of them).  Null texts have no words.  A null source is a
    source of its own.  Rows with the same doc_id and text are taken alike.
    """
    sized = materialize(
        documents.select(
            F.col("doc_id"), F.col("source"), F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"), F.xxhash64("doc_id", "text").alias("ref")
        )
        .groupBy("ref", "source")
        .agg(F.first("doc_id").alias("doc_id"), F.max("size").alias("size"), F.count(F.lit(1)).alias("rows"))
    )
    sources = sized.groupBy("source").agg(F.sum(F.col("size") * F.col("rows")).alias("source_size"), F.count(F.lit(1)).alias("_documents"))
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.col("_rank") % len(WEIGHTS) + 1).cast("int"))
    targets = share_targets(ranked(sources, F.col("source").asc_nulls_last(), "_rank").withColumn("weight", weight).drop("_rank"))
    targets = targets.withColumnRenamed("source", "_source")
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    planned = (
        sized.join(targets, F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("_ratio", F.when(F.abs(ratio - F.round(ratio)) < WHOLE, F.round(ratio)).otherwise(ratio))
        .withColumn("_whole", F.floor("_ratio"))
        .withColumn("share", F.col("_ratio") - F.col("_whole"))
        .withColumn("groups", F.ceil(F.col("_documents") / GROUP_ROWS))
        .withColumn("group", F.pmod(F.xxhash64("ref"), F.col("groups")))
        .drop("_source", "_ratio", "_documents", "weight")
    )
    # Equal rows are rounded as one item of their joint size.
    fractions = planned.where((F.col("share") > 0) & (F.col("size") > 0)).withColumn("size", F.col("size") * F.col("rows"))
    rounded = whole_copies(fractions).withColumn("size", (F.col("size") / F.col("rows")).cast("long"))
    plain = planned.where((F.col("share") <= 0) | (F.col("size") <= 0))
    return plain.unionByName(rounded).select(
        "ref", "doc_id", "source", "size", "source_size", "target", "rows", (F.col("_whole") + F.round("share")).cast("int").alias("copies")
    )


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of all documents takes from each, sources weighing 1, 2 and 3 in turn."""
    taken = mix(load_table(spark, root, "documents")).withColumn("taken", F.col("copies") * F.col("size"))
    each = F.explode(F.array_repeat(F.lit(0), F.col("rows").cast("int")))
    return taken.select("doc_id", "source", "size", "source_size", "target", "taken", "copies", each.alias("_row")).drop("_row")


def mixed_documents(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """The rows of ``documents``, each as often as the mix takes it."""
    copies = mix(documents).where(F.col("copies") > 0).select("ref", F.col("source").alias("mixed_source"), "copies")
    rows = documents.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("ref"), "source")
    taken = rows.join(copies, "ref").where(F.col("source").eqNullSafe(F.col("mixed_source")))
    return taken.select("row", F.explode(F.expr("array_repeat(0, copies)"))).select("row.*")
