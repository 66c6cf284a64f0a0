"""Nearest neighbours by multi-index hashing of learned binary codes.

Vectors are centred, rotated and cut to their signs, with rotations learned so
that signs lose little.  A code of 512 bits splits into 32 substrings, each with
its own table.  Looking up a substring and all that differ from it in up to
``flips`` bits finds every code within ``32 * (flips + 1) - 1`` bits, since some
substring must differ by no more than the average, and most codes well beyond.
A sample tells how many flips and which search radius reach the true
neighbours.  What is found within the radius is ranked by true distance.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from itertools import combinations
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logloom.llm import bytestext as bt
from logloom.sources.tables import load_table

NEIGHBOURS = 10
CODE_BITS = 512
SUBSTRING_BITS = 16
SAMPLE_ROWS = 8_192
# Shares of a sample's true neighbours that the tables have to find and the radius has to hold.
FOUND, HELD = 0.95, 0.98
# A shard's tables take about 400 bytes a row; smaller ones than the second figure don't repay their lookups.
SHARD_ROWS, MIN_SHARD_ROWS = 200_000, 8_192


@dataclass(frozen=True)
class Codes:
    """A learned map from vectors to binary codes, the bits to flip in a substring and the search radius in bits."""

    centre: np.ndarray
    rotation: np.ndarray
    flips: int = 0
    radius: int = 0

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        return np.packbits((vectors - self.centre) @ self.rotation > 0, axis=1).view(np.uint16)


def learn_codes(sample: np.ndarray, k: int = NEIGHBOURS, rounds: int = 30) -> Codes:
    """Alternate between signs and the rotation that fits them best, from several starts; then measure flips and radius.

    The neighbours within a sample are farther off than those among all rows, so both err on the wide side.
    """
    centre, draw, rotations = sample.mean(axis=0), np.random.default_rng(7), []
    centred = sample - centre
    _, axes = np.linalg.eigh(centred.T @ centred)
    for _ in range(-(-CODE_BITS // len(centre))):
        rotation = axes @ np.linalg.qr(draw.normal(size=axes.shape))[0]
        for _ in range(rounds):
            left, _, right = np.linalg.svd(centred.T @ np.where(centred @ rotation > 0, 1.0, -1.0))
            rotation = left @ right
        rotations.append(rotation)
    codes = Codes(centre, np.hstack(rotations)[:, :CODE_BITS])
    packed, probes = codes.encode(sample), min(len(sample), 256)
    distances = (sample**2).sum(axis=1) - 2 * sample[:probes] @ sample.T
    distances[np.arange(probes), np.arange(probes)] = np.inf
    nearest = np.argsort(distances, axis=1)[:, : min(k, len(sample) - 1)]
    if not nearest.size:
        return codes
    bits = np.bitwise_count(packed[:probes, None] ^ packed[nearest])
    reach = lambda x, share: int(np.quantile(x, share, method="higher"))
    return replace(codes, flips=reach(bits.min(axis=2), FOUND), radius=reach(bits.sum(axis=2), HELD))


class MultiIndex:
    """One table per substring over some codes; a query may differ in ``flips`` bits of each, or in as many as each one's own entry says."""

    def __init__(self, packed: np.ndarray, flips: int | list[int], radius: int):
        flips = [flips] * packed.shape[1] if isinstance(flips, int) else flips
        self.packed, self.radius = packed, radius
        self.order = np.concatenate([np.argsort(column, kind="stable").astype(np.int32) for column in packed.T])
        self.cuts = np.zeros((packed.shape[1] << SUBSTRING_BITS) + 1, np.int64)
        for sizes, column in zip(self.cuts[1:].reshape(-1, 1 << SUBSTRING_BITS), packed.T):
            sizes[:] = np.bincount(column, minlength=1 << SUBSTRING_BITS)
        np.cumsum(self.cuts, out=self.cuts)
        masks = {most: [sum(1 << b for b in bits) for n in range(most + 1) for bits in combinations(range(SUBSTRING_BITS), n)] for most in set(flips)}
        self.columns = np.repeat(np.arange(len(flips)), [len(masks[most]) for most in flips])
        self.masks = np.array([mask for most in flips for mask in masks[most]], np.int64)

    def within(self, code: np.ndarray, at_least: int) -> np.ndarray:
        """The codes found within the radius; where they are fewer than ``at_least``, the nearest so many of all."""
        keys = (self.columns << SUBSTRING_BITS) + (code.astype(np.int64)[self.columns] ^ self.masks)
        found = np.zeros(len(self.packed), bool)
        found[self.order[bt.ranges(self.cuts[keys], self.cuts[keys + 1] - self.cuts[keys])]] = True
        candidates = np.flatnonzero(found)
        candidates = candidates[_distance(self.packed.take(candidates, axis=0), code) <= self.radius]
        at_least = min(at_least, len(self.packed))
        if len(candidates) >= at_least:
            return candidates
        bits = _distance(self.packed, code)
        return np.flatnonzero(bits <= np.partition(bits, at_least - 1)[at_least - 1])


def _distance(packed: np.ndarray, code: np.ndarray) -> np.ndarray:
    return np.bitwise_count(packed.view(np.uint64) ^ code.view(np.uint64)).sum(axis=1, dtype=np.int32)


def _vectors(column: pa.ChunkedArray, dimensions: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dimensions)


def search_shards(build: Callable[[pa.Table], Any], search: Callable[[Any, pa.Table], Iterator[pa.RecordBatch]]):
    """Search rows dealt by :func:`in_shards`: ``build`` indexes each shard, then its queries stream past."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, held, built = None, [], None
        for batch in batches:
            shards, asked = (batch.column(name).to_numpy(zero_copy_only=False) for name in ("shard", "asked"))
            cuts = np.flatnonzero((np.diff(shards) != 0) | (asked[1:] != asked[:-1])) + 1
            for start, end in zip([0, *cuts], [*cuts, len(shards)]):
                if start == end:
                    continue
                if shards[start] != shard:
                    shard, held, built = shards[start], [], None
                piece = batch.slice(start, end - start)
                if not asked[start]:
                    held.append(piece)
                elif held or built:
                    if not built:
                        built, held = build(pa.Table.from_batches(held)), []
                    yield from search(built, pa.Table.from_batches([piece]))

    return run


def in_shards(rows: DataFrame, queries: DataFrame, key: str, count: int, least: int = MIN_SHARD_ROWS) -> DataFrame:
    """Deal about ``count`` rows to shards by ``key`` and each query to all shards, where it comes after the rows.

    A shard has about ``least`` rows or more, if there are so many.
    """
    parallel = min(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), count // least)
    shards = max(parallel, count // SHARD_ROWS) + 1
    rows = rows.select("*", F.pmod(F.xxhash64(key), F.lit(shards)).cast("int").alias("shard"), F.lit(False).alias("asked"))
    queries = queries.select("*", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.lit(True).alias("asked"))
    return rows.union(queries).repartition(shards, "shard").sortWithinPartitions("shard", "asked")


def _vector_search(codes: Codes, k: int):
    def build(rows: pa.Table) -> tuple[MultiIndex, np.ndarray, np.ndarray]:
        vectors = _vectors(rows["vector"], len(codes.centre))
        return MultiIndex(codes.encode(vectors), codes.flips, codes.radius), rows["vec_id"].to_numpy(), vectors

    def search(built: tuple[MultiIndex, np.ndarray, np.ndarray], queries: pa.Table) -> Iterator[pa.RecordBatch]:
        index, ids, vectors = built
        found = []
        asked = _vectors(queries["vector"], len(codes.centre))
        for query, vector, code in zip(queries["vec_id"].to_numpy(), asked, codes.encode(asked)):
            near = index.within(code, k + 1)
            near = near[ids[near] != query]
            scores = np.sqrt(((vectors[near] - vector) ** 2).sum(axis=1))
            best = np.lexsort((ids[near], scores))[:k]
            found.append((np.full(len(best), query), ids[near[best]], scores[best]))
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], names=["query_id", "vec_id", "score"])

    return search_shards(build, search)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` for each of ``queries`` by Euclidean distance.

    Both have vec_id and embedding.  Vectors that are null or zero, hold a null
    or non-finite number or differ in length from most take no part.  Rows with
    the query's own vec_id are not its neighbours.  The codes are learned on
    ``SAMPLE_ROWS`` vectors; every row is indexed.
    """
    vector = F.col("embedding").cast("array<double>")
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    usable = lambda rows: rows.where(F.col("vec_id").isNotNull() & F.coalesce(sound, F.lit(False))).select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("vector"))
    rows, asked = usable(vectors), usable(queries)
    lengths = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if lengths is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows, asked = (x.where(F.size("vector") == lengths["n"]) for x in (rows, asked))
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).toArrow()
    codes = learn_codes(_vectors(sample["vector"], lengths["n"]), k)
    found = in_shards(rows, asked, "vec_id", lengths["count"]).mapInArrow(_vector_search(codes, k), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    embeddings = load_table(spark, root, "embeddings")
    return nearest(embeddings, embeddings.where(F.col("vec_id") % 100 == 0))
