"""Ranked lexical search: the best documents for each of a set of queries.

A document scores by the terms it shares with a query, rare ones more, and by how
often they occur for its length.  All scores are whole numbers, so they don't
depend on how the documents are spread.

Each task indexes its documents shard by shard and answers every query on a
shard with a hybrid of two methods.  The short lists of a query are summed up term at a time.
Their sums then act as one more list with a known highest value, next to the long
lists, and documents are scored in order.  A list whose documents
can't reach the best scores found so far leads to no document; it is only looked
up for those that others lead to.
"""

import math
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logloom.llm import bytestext as bt
from logloom.sources.tables import load_table

# A term is a run of ASCII letters and digits and of any characters beyond ASCII.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
NOT_IN_TERM = np.zeros(256, bool)
NOT_IN_TERM[[*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]] = True
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BEST = 10
# Queries that are answered in one pass over the documents.
QUERY_BLOCK = 2000
# Postings that a task indexes at a time, and documents that are scored at a time.
SHARD_POSTINGS = 2 << 20
DOCUMENT_BLOCK = 4096


def count_terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all terms of a run of texts, and the text of each."""
    data = bt.ASCII_LOWER[data]
    starts, ends, rows = bt.word_spans(data, offsets, NOT_IN_TERM)
    return bt.Fingerprints(data).of(starts, ends), rows


def postings(texts: pa.Array, terms: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Per run of texts: their lengths in terms, and term, text and frequency of each posting of ``terms`` (ascending)."""
    for _, data, offsets in bt.chunks(texts):
        prints, rows = count_terms(data, offsets)
        lengths = np.bincount(rows, minlength=len(offsets) - 1)
        at = np.minimum(np.searchsorted(terms, prints), len(terms) - 1)
        asked = terms[at] == prints
        pairs, counts = np.unique(at[asked] * len(lengths) + rows[asked], return_counts=True)
        yield lengths, pairs // len(lengths), pairs % len(lengths), counts


class Shard:
    """Inverted lists of a few documents: for each term its documents, ascending, and what it adds to their scores."""

    def __init__(self, terms: np.ndarray, documents: np.ndarray, gains: np.ndarray, size: int):
        order = np.argsort(terms * size + documents)
        self.documents, self.gains, self.size = documents[order], gains[order], size
        self.terms, starts = np.unique(terms[order], return_index=True)
        self.spans = np.append(starts, len(order))

    def lists(self, query: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        at = np.searchsorted(self.terms, query)
        at = at[(at < len(self.terms)) & (self.terms[np.minimum(at, len(self.terms) - 1)] == query)] if len(self.terms) else at[:0]
        return [(self.documents[i:j], self.gains[i:j]) for i, j in zip(self.spans[at], self.spans[at + 1])]


def add_up(lists: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """One list with the sums of ``lists``."""
    documents, gains = map(np.concatenate, zip(*lists))
    order = np.argsort(documents, kind="stable")
    documents = documents[order]
    first = np.flatnonzero(np.append(True, documents[1:] != documents[:-1]))
    return documents[first], np.add.reduceat(gains[order], first)


def best_rows(scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Places of the highest scores, equal ones by ascending id."""
    return np.lexsort((ids, -scores))[:count]


def search(shard: Shard, query: np.ndarray, ids: np.ndarray, best: tuple[np.ndarray, np.ndarray], count: int = BEST, block: int = DOCUMENT_BLOCK) -> tuple[np.ndarray, np.ndarray]:
    """``best`` (scores and ids) brought up to date with the documents of ``shard``, whose ids are ``ids``.

    Exact: a document is passed over only when its score can't reach the
    ``count`` best ones.  Documents are scored ``block`` at a time.
    """
    lists = sorted(shard.lists(query), key=lambda x: len(x[0]))
    if not lists:
        return best
    lengths = np.cumsum([len(documents) for documents, _ in lists])
    short = max(1, int(np.searchsorted(lengths, shard.size // 4, side="right")))
    lists = [add_up(lists[:short]), *lists[short:]]
    lists.sort(key=lambda x: int(x[1].max()))
    tops = np.array([int(gains.max()) for _, gains in lists])
    reach = np.cumsum(tops)  # what this list and all lesser ones can add
    for begin in range(0, shard.size, block):
        least = int(best[0].min()) if len(best[0]) == count else 1
        leading = int(np.searchsorted(reach, least))
        if leading == len(lists):
            break
        cuts = [np.searchsorted(documents, (begin, begin + block)) for documents, _ in lists]
        found = np.unique(np.concatenate([documents[i:j] for (documents, _), (i, j) in zip(lists[leading:], cuts[leading:])]))
        scores = np.zeros(len(found), np.int64)
        for k in range(len(lists) - 1, -1, -1):
            keep = scores + reach[k] >= least
            found, scores = found[keep], scores[keep]
            (i, j), (documents, gains) = cuts[k], lists[k]
            if i == j or not len(found):
                continue
            at = np.minimum(np.searchsorted(documents[i:j], found), j - i - 1) + i
            scores += np.where(documents[at] == found, gains[at], 0)
        keep = scores >= least
        scores, own = np.append(best[0], scores[keep]), np.append(best[1], ids[found[keep]])
        chosen = best_rows(scores, own, count)
        best = scores[chosen], own[chosen]
    return best


def statistics(documents: DataFrame, terms: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Documents with a term, all their terms, and the documents that hold each of ``terms``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(terms) + 2, np.int64)
        for batch in batches:
            for lengths, asked, _, _ in postings(batch.column("text"), terms):
                totals[:-2] += np.bincount(asked, minlength=len(terms))
                totals[-2:] += np.count_nonzero(lengths), lengths.sum()
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(totals))), pa.array(totals)], names=["place", "total"])

    found = documents.select("text").mapInArrow(run, "place long, total long").groupBy("place").agg(F.sum("total").alias("total")).toArrow()
    totals = np.zeros(len(terms) + 2, np.int64)
    totals[found.column("place").to_numpy()] = found.column("total").to_numpy()
    return int(totals[-2]), int(totals[-1]), totals[:-2]


def search_block(documents: DataFrame, texts: list[list[str]], count: int) -> DataFrame:
    """``(query, score, doc_id)``: the best documents of every task for each of ``texts``, lists of terms."""
    words = sorted({term for text in texts for term in text})
    encoded = [word.encode() for word in words]
    ends = np.cumsum([len(word) for word in encoded], dtype=np.int64)
    prints = bt.Fingerprints(np.frombuffer(b"".join(encoded), np.uint8)).of(np.append(0, ends)[:-1], ends)
    terms, place = np.unique(prints, return_inverse=True)
    places = dict(zip(words, place.tolist()))
    queries = [np.array(sorted({places[term] for term in text}), np.int64) for text in texts]
    n_documents, n_terms, frequency = statistics(documents, terms)
    weights = np.array([math.floor(1000 * math.log((2 * n_documents + 2) / (2 * f + 1))) for f in frequency.tolist()], np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries)
        held, ids, size, stored = [], [], 0, 0

        def answer() -> None:
            nonlocal held, ids, size, stored
            shard = Shard(*map(np.concatenate, zip(*held)), size)
            own = np.concatenate(ids)
            for i, query in enumerate(queries):
                best[i] = search(shard, query, own, best[i], count, DOCUMENT_BLOCK)
            held, ids, size, stored = [], [], 0, 0

        for batch in batches:
            row, doc_ids = 0, batch.column("doc_id").to_numpy()
            for lengths, asked, rows, counts in postings(batch.column("text"), terms):
                damping = 10 + (90 * lengths * n_documents) // max(n_terms, 1)
                gains = weights[asked] * ((1_000_000_000 * counts) // (1000 * counts + 8 * damping[rows]))
                held.append((asked[gains > 0], rows[gains > 0] + size, gains[gains > 0]))
                ids.append(doc_ids[row : row + len(lengths)])
                row, size, stored = row + len(lengths), size + len(lengths), stored + len(asked)
                if stored >= SHARD_POSTINGS:
                    answer()
        if size:
            answer()
        numbers = np.repeat(np.arange(len(best)), [len(scores) for scores, _ in best])
        scores, found = (np.concatenate([x[k] for x in best]) if best else np.zeros(0, np.int64) for k in range(2))
        yield pa.RecordBatch.from_arrays([pa.array(numbers), pa.array(scores), pa.array(found)], names=["query", "score", "doc_id"])

    named = documents.where(F.col("doc_id").isNotNull())
    return named.mapInArrow(run, "query long, score long, doc_id long")


def rank(documents: DataFrame, queries: DataFrame, count: int = BEST) -> DataFrame:
    """The ``count`` best documents for each row of ``queries`` (item_id, text): item_id, rank, doc_id, score.

    Every document is searched, and its whole text; one without doc_id only
    counts in the statistics.  Scores are above 0, equal ones ranked by ascending
    doc_id.  Each row of ``queries`` is answered by itself, so repeated rows give
    repeated answers, and one without terms gives none.  Queries come in
    blocks of ``QUERY_BLOCK``, each a pass over the documents.
    """
    spark = documents.sparkSession
    documents = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    terms = F.array_distinct(F.regexp_extract_all(F.translate(F.coalesce("text", F.lit("")), UPPER, LOWER), F.lit(TERM), F.lit(0)))
    rows = queries.select(F.col("item_id").cast("long"), terms.alias("terms")).where(F.size("terms") > 0).toLocalIterator()
    schema = "item_id long, rank int, doc_id long, score long"
    ranked = spark.createDataFrame([], schema)
    while block := list(islice(rows, QUERY_BLOCK)):
        found = search_block(documents, [row.terms for row in block], count)
        order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
        names = spark.createDataFrame([(i, row.item_id) for i, row in enumerate(block)], "query long, item_id long")
        ranked = ranked.union(best.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))
    return ranked


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that best match each benchmark item."""
    return rank(load_table(spark, root, "documents"), load_table(spark, root, "benchmark"))
