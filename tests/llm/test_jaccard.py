"""Near-duplicate components against all pairs of small made-up corpora."""

import random
import re

import numpy as np
import pytest

from logloom.llm import jaccard


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
    return {tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()


def brute(texts, width, percent):
    sets = {i: shingles(t, width) for i, t in texts.items()}
    label = {i: i for i in texts}
    for a in texts:
        for b in texts:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = {i: new if x == old else x for i, x in label.items()}
    return {i: (len(sets[i]), label[i]) for i in texts}


def corpus(seed):
    """Families of edited copies around the threshold, a common passage, and odd texts."""
    draw = random.Random(seed)
    words = [f"w{i}" for i in range(3000)]
    common = draw.choices(words, k=30)
    texts = []
    for _ in range(12):
        base = draw.choices(words, k=draw.choice([5, 12, 60, 150])) + (common if draw.random() < 0.5 else [])
        for _ in range(draw.choice([1, 2, 25])):
            copy = [draw.choice(words) if draw.random() < draw.choice([0, 0.01, 0.03]) else w for w in base]
            texts.append(" ".join(copy))
    texts += [None, "", " \t\n", "one", "One", "one two", "a " * 500, "A\ta\n" * 300, texts[0].upper(), texts[0]]
    draw.shuffle(texts)
    return dict(enumerate(texts))


@pytest.mark.parametrize("seed, width, percent", [(1, 4, 85), (2, 5, 80), (3, 2, 60)])
def test_components_match_all_pairs(documents, seed, width, percent, monkeypatch):
    texts = corpus(seed)
    if seed == 2:
        monkeypatch.setattr(jaccard, "GROUP_SHINGLES", 500)  # families are split over several tasks
    rows = jaccard.near_duplicates(documents(texts), width, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == brute(texts, width, percent)


def test_incremental_counts_link_like_full_ones():
    draw = np.random.default_rng(5)
    base = draw.integers(0, 1 << 40, 80, dtype=np.uint64)
    sets = sorted((np.unique(np.where(draw.random(80) < 0.06, draw.integers(0, 1 << 40, 80, dtype=np.uint64), base)[: draw.integers(60, 81)]) for _ in range(70)), key=len)
    labels = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            both = len(np.intersect1d(sets[a], sets[b]))
            if 100 * both >= 85 * (len(sets[a]) + len(sets[b]) - both):
                low, high = sorted((labels[a], labels[b]))
                labels = [low if x == high else x for x in labels]
    assert jaccard.linked_sets(sets, 85).tolist() == labels


def test_one_of_each_keeps_columns_and_odd_rows(spark, documents):
    text = " ".join(f"w{i}" for i in range(40))
    frame = documents({3: text, 5: text + " end", 7: "other words", 8: None, 9: None}).withColumnRenamed("lang", "label")
    frame = frame.union(frame.where("doc_id = 7")).union(frame.where("doc_id = 8").withColumn("doc_id", frame["doc_id"] * None))
    kept = jaccard.one_of_each(spark, frame, "")
    assert kept.columns == frame.columns
    assert sorted(kept.collect(), key=str) == sorted(frame.where("doc_id is null or doc_id not in (5)").distinct().collect(), key=str)
    assert jaccard.one_of_each(spark, frame.limit(0), "").count() == 0
