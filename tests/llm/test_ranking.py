"""Ranked search against scoring every document for every query."""

import math
import random
import re
from collections import Counter

import pytest

from logloom.llm import ranking

ITEMS = "item_id long, text string"


def terms(text):
    lower = (text or "").translate(str.maketrans(ranking.UPPER, ranking.LOWER))
    return re.findall(ranking.TERM, lower)


def plain_ranks(texts, items):
    counts = {i: Counter(terms(t)) for i, t in texts.items()}
    n_documents, n_terms = sum(map(bool, counts.values())), sum(c.total() for c in counts.values())
    frequency = Counter(term for c in counts.values() for term in c)
    rows = []
    for item, text in items:
        scores = []
        for i, c in counts.items():
            m = 10 + 90 * c.total() * n_documents // max(n_terms, 1)
            weight = {t: math.floor(1000 * math.log((2 * n_documents + 2) / (2 * frequency[t] + 1))) for t in set(terms(text))}
            scores.append((-sum(w * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t, w in weight.items()), i))
        best = [s for s in sorted(scores) if s[0] < 0][: ranking.BEST]
        rows += [(item, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    return sorted(rows, key=str)


@pytest.mark.parametrize("small", [False, True])
def test_ranks_equal_scoring_every_document(spark, documents, monkeypatch, small):
    if small:  # many shards, blocks of documents and blocks of queries
        for name, value in (("SHARD_POSTINGS", 40), ("DOCUMENT_BLOCK", 4), ("QUERY_BLOCK", 3)):
            monkeypatch.setattr(ranking, name, value)
    draw = random.Random(7)
    words = [f"{a}{b}" for a in ("Re", "th", "é", "漢") for b in ("X", "y1", "z", "w", "")]

    def pick(n):
        return " ".join(draw.choices(words, [1 / k for k in range(1, len(words) + 1)], k=n))

    texts = {i: pick(draw.randrange(0, 30)) for i in range(300)} | {1000: None, 1001: "", 1002: "rex " * 5000, 1003: "... --", 1004: "same Text", 1005: "same text"}
    items = [(i, pick(6)) for i in range(8)] + [(8, None), (9, ""), (10, "none_of_these"), (11, "SAME text"), (11, "SAME text"), (None, "rex")]
    frame = documents(texts).withColumnRenamed("lang", "score").repartition(3)
    found = ranking.rank(frame, spark.createDataFrame(items, ITEMS)).collect()
    assert sorted(map(tuple, found), key=str) == plain_ranks(texts, items)


def test_empty_tables(spark, documents):
    items = spark.createDataFrame([(1, "a")], ITEMS)
    assert ranking.rank(documents([]), items).count() == 0
    assert ranking.rank(documents(["a b"]), items.limit(0)).columns == ["item_id", "rank", "doc_id", "score"]
