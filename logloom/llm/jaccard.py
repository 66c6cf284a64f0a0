"""Near-duplicate documents by exact Jaccard similarity of their word shingles.

Linked documents share almost all shingles, which gives three exact steps:

1. A set linked with another may miss only a few of its shingles elsewhere.
   Shingles of one region of the hash space are counted over all documents; a
   set with more unshared ones than that has no link and leaves.
2. Of two linked sets, each holds one of the other's first few shingles in any
   common order.  Sets that meet in such a shingle and have fitting sizes form
   families.  Frequent shingles come last in the order, so that a common
   passage does not tie families together.
3. Within a family an inverted index counts shared shingles.  Its lists are
   sorted by set size, and only the block that can reach the threshold is read.
   A set that resembles the one before derives its counts from that one's: it
   adds the lists it alone has and takes off those it lacks.

Documents with equal sets count as one set throughout, so copies cost nothing.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.llm import bytestext as bt
from logloom.operators.graph import components
from logloom.sources.tables import load_table, materialize

SHINGLE_WORDS = 5
PERCENT = 80
# One in so many shingles is counted over all documents.
REGION = 3
# Frequent shingles that every task gets, at eight bytes each.
FREQUENT_SHINGLES = 1 << 18
# Shingles that one task compares at a time; larger families are split.
GROUP_SHINGLES = 2 << 20
BLOCKS = "part int, shingles binary, owners binary, sets binary"


def shingle_sets(column: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For runs of texts: the first row, sorted distinct shingles row after row, and where each row's begin."""
    for first, data, offsets in bt.chunks(column):
        data = bt.ASCII_LOWER[data]
        starts, ends, rows = bt.word_spans(data, offsets)
        values, rows = bt.shingles(bt.Fingerprints(data).of(starts, ends), rows, len(offsets) - 1, width)
        cuts = np.searchsorted(rows, np.arange(len(offsets)))
        sets = [np.unique(values[a:b]) for a, b in zip(cuts, cuts[1:])]
        yield first, np.concatenate([np.zeros(0, np.uint64), *sets]), np.concatenate([[0], np.cumsum([len(x) for x in sets])])


def set_ids(values: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """A fingerprint of each set; equal sets have equal ones."""
    sums = np.append(np.uint64(0), np.cumsum(bt.mix(values ^ np.uint64(bt.BASE))))
    return bt.mix((sums[cuts[1:]] - sums[cuts[:-1]]) + np.diff(cuts).astype(np.uint64)).view(np.int64)


def spare(size: np.ndarray, percent: int) -> np.ndarray:
    """Shingles that a set of ``size`` may lack in a linked one."""
    return size - -(-size * percent // 100)


def _describe(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, values, cuts in shingle_sets(batch.column("text"), width):
                counted = np.append(0, np.cumsum(values % np.uint64(REGION) == 0))
                columns = [batch.column("ref").slice(first, len(cuts) - 1), set_ids(values, cuts), np.diff(cuts), np.diff(counted[cuts])]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["ref", "set_id", "size", "counted"])

    return run


def _region_blocks(width: int, parts: int):
    """The counted shingles with their sets, packed in one row per part of the hash space."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, values, cuts in shingle_sets(batch.column("text"), width):
                ids, firsts = np.unique(set_ids(values, cuts), return_index=True)
                sizes = np.diff(cuts)[firsts]
                values, owners = values[bt.ranges(cuts[firsts], sizes)], np.repeat(np.arange(len(ids)), sizes)
                kept = values % np.uint64(REGION) == 0
                values, owners = values[kept], owners[kept]
                part = (values >> np.uint64(40)) % np.uint64(parts)
                order = np.argsort(part, kind="stable")
                edges = np.searchsorted(part[order], np.arange(parts + 1))
                rows = []
                for p in np.flatnonzero(np.diff(edges)):
                    own = order[edges[p] : edges[p + 1]]
                    named, owner = np.unique(owners[own], return_inverse=True)
                    rows.append((p, values[own].tobytes(), owner.astype(np.uint32).tobytes(), ids[named].tobytes()))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), *[pa.binary()] * 3))], names=["part", "shingles", "owners", "sets"])

    return run


def _count_shared(most_frequent: int):
    """For every set its counted shingles that other sets hold too; and, with null for the count, frequent shingles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict[int, list] = {}
        for batch in batches:
            for part, shingles, owners, sets in zip(*(batch.column(i).to_pylist() for i in range(4))):
                parts.setdefault(part, []).append((np.frombuffer(shingles, np.uint64), np.frombuffer(sets, np.int64)[np.frombuffer(owners, np.uint32)]))
        for blocks in parts.values():
            shingles, sets = map(np.concatenate, zip(*blocks))
            order = np.lexsort((sets, shingles))
            shingles, sets = shingles[order], sets[order]
            new = np.append(True, (shingles[1:] != shingles[:-1]) | (sets[1:] != sets[:-1]))  # copies of a set count once
            shingles, sets = shingles[new], sets[new]
            begins = np.flatnonzero(np.append(True, shingles[1:] != shingles[:-1]))
            counts = np.diff(np.append(begins, len(shingles)))
            ids, shared = np.unique(sets[np.repeat(counts > 1, counts)], return_counts=True)
            often = np.flatnonzero(counts > 2)
            often = often[np.argsort(-counts[often], kind="stable")[:most_frequent]]
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(shared), pa.nulls(len(ids), pa.int64())], names=["set_id", "shared", "shingle"])
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(len(often), pa.int64()), pa.array(counts[often]), pa.array(shingles[begins[often]].view(np.int64))], names=["set_id", "shared", "shingle"]
            )

    return run


def _pack_sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, values, cuts in shingle_sets(batch.column("text"), width):
                packed = pa.array([values[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(set_ids(values, cuts)), pa.array(np.diff(cuts)), packed], names=["set_id", "size", "shingles"])

    return run


def _first_shingles(percent: int, frequent: np.ndarray, counts: np.ndarray):
    """The shingles of each set that a linked set must share one of: counted ones by rarity, others between."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sizes, found, owners = batch.column("set_id").to_numpy(), batch.column("size").to_numpy(), [], []
            for row, packed in enumerate(batch.column("shingles")):
                own = np.frombuffer(packed.as_buffer(), np.uint64)
                rank = np.where(own % np.uint64(REGION) == 0, 0, 1)
                if len(frequent):
                    at = np.minimum(np.searchsorted(frequent, own), len(frequent) - 1)
                    rank = np.where(frequent[at] == own, counts[at], rank)
                need = int(spare(sizes[row], percent)) + 1
                found.append(own[np.argsort(rank, kind="stable")[:need]])
                owners.append(np.full(len(found[-1]), row))
            if found:
                owners = np.concatenate(owners)
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).view(np.int64)), pa.array(ids[owners]), pa.array(sizes[owners])], names=["shingle", "set_id", "size"])

    return run


def connected(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ends of all pairs ``(a, b)`` and for each the smallest end that the pairs lead to."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a) :]
    labels = np.arange(len(nodes))
    while True:
        lowest = np.minimum(labels[a], labels[b])
        after = labels.copy()
        for side in (a, b):
            np.minimum.at(after, side, lowest)
            np.minimum.at(after, labels[side], lowest)
        after = after[after]
        if (after == labels).all():
            return nodes, nodes[labels]
        labels = after


def _families(percent: int):
    """Group sets that meet in a shingle, in chains of neighbours by size that a link could join."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        shingles, sets, sizes = (table[name].to_numpy() for name in ("shingle", "set_id", "size"))
        order = np.lexsort((sets, sizes, shingles))
        shingles, sets, sizes = shingles[order], sets[order], sizes[order]
        near = np.flatnonzero((shingles[1:] == shingles[:-1]) & (sets[1:] != sets[:-1]) & (100 * sizes[:-1] >= percent * sizes[1:]))
        members, leaders = connected(sets[near], sets[near + 1])
        for k in range(0, len(members), 10_000):
            yield pa.RecordBatch.from_arrays([pa.array(members[k : k + 10_000]), pa.array(leaders[k : k + 10_000])], names=["set_id", "leader"])

    return run


def linked_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """The label of each set: the first set that links lead to.  ``sets`` come in ascending size."""
    count = len(sets)
    labels = np.arange(count)
    sizes = np.array([len(x) for x in sets])
    _, tokens = np.unique(np.concatenate(sets), return_inverse=True)
    cuts = np.append(0, np.cumsum(sizes))
    # Index lists: for each shingle the sets that hold it, in order of size.
    entries = np.sort(tokens * count + np.repeat(np.arange(count), sizes))
    holders = entries % count

    def holding(own: np.ndarray, low: int, high: int) -> np.ndarray:
        """How many of the shingles ``own`` each set from ``low`` to ``high`` holds."""
        begins = np.searchsorted(entries, own * count + low)
        listed = holders[bt.ranges(begins, np.searchsorted(entries, own * count + high) - begins)]
        return np.bincount(listed - low, minlength=high - low)

    before, low, high, shared = None, 0, 0, np.zeros(0, np.int64)
    for i in range(count):
        own = np.sort(tokens[cuts[i] : cuts[i + 1]])
        if before is not None and i < high:
            gained, lost = np.setdiff1d(own, before, assume_unique=True), np.setdiff1d(before, own, assume_unique=True)
        if before is None or i >= high or len(gained) + len(lost) >= len(own):
            low = int(np.searchsorted(100 * sizes, percent * sizes[i]))
            high = int(np.searchsorted(percent * sizes, 100 * sizes[i], side="right"))
            shared = holding(own, low, high)
        else:
            shared = shared + holding(gained, low, high) - holding(lost, low, high)
        before = own
        linked = low + np.flatnonzero(100 * shared >= percent * (sizes[i] + sizes[low:high] - shared))
        met = np.unique(labels[linked])
        if len(met) > 1:
            labels[np.isin(labels, met)] = met[0]
    return labels


def _link_group(percent: int):
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("family", "ascending"), ("size", "ascending"), ("set_id", "ascending")])
        ids, families = table["set_id"].to_numpy(), table["family"].to_numpy()
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["shingles"]]
        edges = np.flatnonzero(np.concatenate([[True], families[1:] != families[:-1], [True]]))
        leaders = np.concatenate([ids[a + linked_sets(sets[a:b], percent)] for a, b in zip(edges, edges[1:])])
        return pa.table({"set_id": ids, "leader": leaders})

    return run


def component_labels(documents: DataFrame, width: int, percent: int) -> DataFrame:
    """For each row of ``documents`` (doc_id, text): doc_id, ref, n_shingles and label.

    ``ref`` is a fingerprint of doc_id and text, so rows that repeat an id with
    another text stay apart.  Rows share a label when links join them; a text
    without words has no shingles and a label without meaning.
    """
    spark = documents.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = documents.select("doc_id", F.xxhash64("doc_id", "text").alias("ref"), F.coalesce("text", F.lit("")).alias("text"))
    texts = rows.select("ref", "text")
    own = materialize(
        rows.select(F.struct("doc_id", "ref").alias("ref"), "text")
        .mapInArrow(_describe(width), "ref struct<doc_id: long, ref: long>, set_id long, size long, counted long")
    )
    # Step 1: sets that have enough shingles in common with others.
    counted = materialize(
        texts.select("text").mapInArrow(_region_blocks(width, parts), BLOCKS).repartition(parts, "part").mapInArrow(_count_shared(-(-FREQUENT_SHINGLES // parts)), "set_id long, shared long, shingle long")
    )
    shared = counted.where(F.col("set_id").isNotNull()).groupBy("set_id").agg(F.sum("shared").alias("shared"))
    allowed = F.col("size") - F.ceil(F.col("size") * percent / 100)
    sets = own.where(F.col("size") > 0).groupBy("set_id").agg(F.min("ref.ref").alias("ref"), F.first("size").alias("size"), F.first("counted").alias("counted"))
    alive = sets.join(shared, "set_id", "left").where(F.col("counted") - F.coalesce("shared", F.lit(0)) <= allowed)
    alive = materialize(texts.join(alive.select("ref"), "ref", "left_semi").select("text").mapInArrow(_pack_sets(width), "set_id long, size long, shingles binary").where("size > 0"))
    # Step 2: families.
    frequent = counted.where(F.col("shingle").isNotNull()).select("shingle", "shared").toArrow()
    shingles, counts = frequent["shingle"].to_numpy().view(np.uint64), frequent["shared"].to_numpy()
    order = np.argsort(shingles)
    firsts = alive.mapInArrow(_first_shingles(percent, shingles[order], counts[order]), "shingle long, set_id long, size long")
    meetings = firsts.repartition("shingle").mapInArrow(_families(percent), "set_id long, leader long")
    families = components(alive.select("set_id"), meetings, "set_id", "leader")
    # Step 3: links within families; a large one is split in blocks, and each pair of blocks meets.
    weights = alive.select("set_id", "size").join(families, "set_id").groupBy("label").agg(F.sum("size").alias("weight"), F.count(F.lit(1)).alias("members"))
    weights = weights.where("members > 1").select("label", F.ceil(F.col("weight") / GROUP_SHINGLES).alias("blocks"))
    total = alive.agg(F.sum("size")).first()[0] or 0
    shelf = F.pmod(F.xxhash64("label"), F.lit(total // GROUP_SHINGLES + parts))  # small families share groups
    block = F.pmod(F.xxhash64("set_id"), F.col("blocks"))
    meets = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda other: F.struct(F.least(other, block).alias("low"), F.greatest(other, block).alias("high")))
    grouped = alive.join(families, "set_id").join(weights, "label").select("set_id", "size", "shingles", F.col("label").alias("family"), F.when(F.col("blocks") > 1, F.col("label")).otherwise(shelf).alias("shelf"), F.explode(meets).alias("meet"))
    links = grouped.groupBy("shelf", "meet").applyInArrow(_link_group(percent), "set_id long, leader long")
    labels = components(alive.select("set_id"), links, "set_id", "leader")
    return own.join(labels, "set_id", "left").select("ref.doc_id", "ref.ref", F.col("size").alias("n_shingles"), F.coalesce("label", "set_id").alias("label"))


def near_duplicates(documents: DataFrame, width: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """For each row of ``documents`` (doc_id, text): doc_id, n_shingles and component_id.

    Two documents link when their distinct shingles of ``width`` words (A-Z
    lower-cased, split at ASCII white space) have a Jaccard similarity of at
    least ``percent``.  A text with fewer words is one shingle.  Texts without
    words link with nothing.  component_id is the smallest doc_id that links
    lead to; a null doc_id never names a component that has others.
    """
    rows = component_labels(documents, width, percent)
    smallest = rows.where("n_shingles > 0").groupBy("label").agg(F.min("doc_id").alias("_smallest"), F.count(F.lit(1)).alias("_rows")).where("_rows > 1").drop("_rows")
    return rows.join(smallest, "label", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("_smallest", "doc_id")).otherwise(F.col("doc_id")).alias("component_id")
    )


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Components of documents that share at least 85% of their four-word shingles."""
    return near_duplicates(load_table(spark, root, "documents"), width=4, percent=85)


def one_of_each(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """``documents`` without near duplicates: one row of each component stays.

    It is the one with the smallest doc_id; rows without a doc_id come last.
    Different texts under one doc_id are different documents.  Texts without
    words all stay, but each doc_id keeps only one of its equal rows.
    """
    linked = component_labels(documents, SHINGLE_WORDS, PERCENT).where("n_shingles > 0")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "ref")).alias("first")
    firsts = linked.groupBy("label").agg(first, F.count(F.lit(1)).alias("rows")).where("rows > 1").select("label", "first.ref")
    copies = linked.join(firsts.withColumnRenamed("ref", "kept"), "label").where("ref != kept").select("ref").distinct()
    rows = documents.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("ref"))
    return rows.join(copies, "ref", "left_anti").dropDuplicates(["ref"]).select("row.*")
