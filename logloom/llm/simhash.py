"""SimHash fingerprints: documents that share most of their wording differ in few bits.

Every run of words in a text votes, by the bits of its hash, for or against
each bit of the fingerprint; repeated runs vote as often as they occur.  To
find fingerprints within a Hamming radius, each is cut into 16 substrings with
a table each.  The radius is shared out so that two fingerprints within it
must agree in some substring up to the few bits that its table is searched
for, so none is missed.
"""

import hashlib
from collections.abc import Callable, Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.llm import bytestext as bt
from logloom.llm.neighbours import MIN_SHARD_ROWS, SUBSTRING_BITS, MultiIndex, in_shards, search_shards
from logloom.sources.tables import load_table, materialize

BITS = 256
SHINGLE_WORDS = 5
RADIUS = 7
# Texts that share four fifths of their shingles differ in about 38 bits, unrelated ones in about 128.
NEAR_RADIUS = 50
# Each shingle is hashed once for every 64 bits of the fingerprint.
LANES = np.arange(BITS // 64, dtype=np.uint64) * np.uint64(7919)
FIRST_ID = -(1 << 63)


def simhash(column: pa.Array, width: int = SHINGLE_WORDS) -> np.ndarray:
    """One fingerprint per text, as rows of ``BITS / 8`` bytes.

    Case of A-Z and white space don't matter.  A text of fewer than ``width``
    words casts one vote as a whole; a null or empty text has the all-zero fingerprint.
    """
    result = np.zeros((len(column), BITS // 8), np.uint8)
    for first, data, offsets in bt.chunks(column):
        data = bt.ASCII_LOWER[data]
        starts, ends, rows = bt.word_spans(data, offsets)
        terms, rows = bt.shingles(bt.Fingerprints(data).of(starts, ends), rows, len(offsets) - 1, width)
        cuts = np.searchsorted(rows, np.arange(len(offsets)))
        for i in np.flatnonzero(np.diff(cuts)):
            own = terms[cuts[i] : cuts[i + 1], None]
            votes = np.zeros(BITS, np.int64)
            for k in range(0, len(own), 255):  # the votes of so many fit a byte
                hashes = bt.mix(own[k : k + 255] + LANES)
                votes += np.unpackbits(hashes.view(np.uint8), axis=1).sum(axis=0, dtype=np.uint8)
            result[first + i] = np.packbits(2 * votes > len(own))
    return result


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal bits, row by row."""
    return 1 - np.bitwise_count(a ^ b).sum(axis=1) / BITS


def _codes(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(len(column), -1)


def _search(fingerprints: DataFrame, queries: DataFrame, radius: int, answer: Callable[[MultiIndex, pa.Table], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """What ``answer`` says of the distinct queries in each shard of the distinct fingerprints."""
    substrings = BITS // SUBSTRING_BITS
    # A pair that differs in more bits than these in every substring differs in more than ``radius`` in all.
    flips = [(radius + 1 + i) // substrings - 1 for i in range(substrings)]
    distinct = lambda rows: rows.where("fingerprint is not null").select(F.unhex("fingerprint").alias("code")).distinct()
    count = fingerprints.count()
    # A query looks up thousands of keys in every shard, so a larger table gets larger shards and not only more of them.
    dealt = in_shards(distinct(fingerprints), distinct(queries), "code", count, max(MIN_SHARD_ROWS, 32 * isqrt(count)))
    return dealt.mapInArrow(search_shards(lambda rows: MultiIndex(_codes(rows["code"]), flips, radius), answer), schema)


def search(fingerprints: DataFrame, queries: DataFrame, radius: int = RADIUS) -> DataFrame:
    """All pairs (query, fingerprint, distance) at most ``radius`` bits apart, equal ones included.

    Both inputs hold hex fingerprints in the column fingerprint; each distinct
    value counts once and null takes no part.
    """

    def pairs(index: MultiIndex, asked: pa.Table) -> Iterator[pa.RecordBatch]:
        for code in _codes(asked["code"]):
            near = index.packed[index.within(code, 0)]
            distance = np.bitwise_count(near ^ code).sum(axis=1, dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array([code.tobytes()] * len(near), pa.binary()), pa.array([x.tobytes() for x in near], pa.binary()), pa.array(distance)], names=["query", "fingerprint", "distance"]
            )

    text = lambda name: F.lower(F.hex(name)).alias(name)
    return _search(fingerprints, queries, radius, pairs, "query binary, fingerprint binary, distance int").select(text("query"), text("fingerprint"), "distance")


def count_near(fingerprints: DataFrame, queries: DataFrame, radius: int = RADIUS) -> DataFrame:
    """How many pairs :func:`search` finds for each query, without a row for each pair."""

    def counts(index: MultiIndex, asked: pa.Table) -> Iterator[pa.RecordBatch]:
        sizes = [len(index.within(code, 0)) for code in _codes(asked["code"])]
        yield pa.RecordBatch.from_arrays([asked["code"].combine_chunks(), pa.array(sizes, pa.int64())], names=["query", "near"])

    return _search(fingerprints, queries, radius, counts, "query binary, near long").groupBy(F.lower(F.hex("query")).alias("query")).agg(F.sum("near").alias("near"))


def by_descending_id(documents: DataFrame, parts: int) -> DataFrame:
    """Deal (doc_id, text) to ranges of descending doc_id, each followed by the first row of the next.

    The last range is followed by the first row of all.  Rows come sorted in
    their partitions; such a following row has ``follows`` set.  A null doc_id
    counts as the smallest, and equal ids are ordered by a hash of their texts.
    """
    rows = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"), F.coalesce("doc_id", F.lit(FIRST_ID)).alias("_key"), F.xxhash64("text").alias("_tie")
    )
    bounds = rows.agg(F.percentile_approx("_key", [i / parts for i in range(1, parts)] or [1.0], F.lit(10_000))).first()[0] or []
    above: Column = F.size(F.filter(F.array(*[F.lit(b).cast("long") for b in sorted(set(bounds))]), lambda b: b > F.col("_key"))) if bounds else F.lit(0)
    rows = rows.withColumn("_range", above)
    heads = sorted(rows.groupBy("_range").agg(F.max(F.struct("_key", "_tie")).alias("head")).collect())  # a row for each range
    following = [(r["_range"], r["head"]["_key"], r["head"]["_tie"], heads[i - 1]["_range"]) for i, r in enumerate(heads)]
    heads = documents.sparkSession.createDataFrame(following, "_range int, _key long, _tie long, _before int")
    twice = F.when(F.col("_before").isNull(), F.array(F.struct(F.col("_range"), F.lit(False).alias("follows")))).otherwise(
        F.array(F.struct(F.col("_range"), F.lit(False).alias("follows")), F.struct(F.col("_before").alias("_range"), F.lit(True).alias("follows")))
    )
    return (
        rows.join(F.broadcast(heads), ["_range", "_key", "_tie"], "left")
        .select("doc_id", "text", "_key", "_tie", F.explode(twice).alias("_to"))
        .repartition(parts, F.col("_to._range"))
        .sortWithinPartitions("_to._range", "_to.follows", F.desc("_key"), F.desc("_tie"))
        .select("doc_id", "text", F.col("_to.follows").alias("follows"))
    )


def half_replaced(text: str, following: str) -> str:
    """``text`` whose last half gives way to as many first characters of ``following``."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held = None
    for batch in batches:
        for start in range(0, len(batch), 1024):
            rows = pa.Table.from_batches([batch.slice(start, 1024)])
            rows = rows if held is None else pa.concat_tables([held, rows])
            held = rows.slice(len(rows) - 1)
            if len(rows) < 2:
                continue
            texts = rows["text"].to_pylist()
            edited = [half_replaced(a, b) for a, b in zip(texts, texts[1:])]
            prints, edits = simhash(rows["text"]), simhash(pa.array(edited, pa.string()))
            own = pa.table(
                {
                    "doc_id": rows["doc_id"].slice(0, len(edited)),
                    "n_chars": pa.array(map(len, texts[:-1]), pa.int64()),
                    "edited_sha256": [hashlib.sha256(x.encode()).hexdigest() for x in edited],
                    "fingerprint": [x.tobytes().hex() for x in prints[:-1]],
                    "edited_fingerprint": [x.tobytes().hex() for x in edits],
                    "near_edited": likeness(prints[:-1], edits),
                    "near_next": likeness(prints[:-1], prints[1:]),
                }
            )
            yield from own.filter(pc.invert(rows["follows"].slice(0, len(edited)))).to_batches()


COMPARED = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """The fingerprint of every document, and how it holds up when half the text is replaced.

    For every fiftieth document, ``near_fingerprints`` counts all other
    distinct fingerprints within ``NEAR_RADIUS``; elsewhere it is null.
    """
    documents = load_table(spark, root, "documents")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    compared = materialize(by_descending_id(documents, parts).mapInArrow(_compare, COMPARED))
    asked = F.col("doc_id") % 50 == 0
    found = count_near(compared, compared.where(asked), NEAR_RADIUS).select("query", (F.col("near") - 1).alias("near_fingerprints"))
    matched = compared.where(asked).join(found, F.col("fingerprint") == F.col("query"), "left").drop("query")
    return matched.unionByName(compared.where(~F.coalesce(asked, F.lit(False))), allowMissingColumns=True)
