"""Fingerprints: order of documents, likeness, and the search against all pairs."""

import hashlib
import random

import numpy as np
import pyarrow as pa

from logloom.llm import simhash


def test_edited_copies_are_near_and_case_is_ignored():
    draw = random.Random(1)
    words = [f"w{draw.randrange(500)}" for _ in range(400)]
    other = " ".join(f"v{draw.randrange(500)}" for _ in range(400))
    edited = " ".join(words[:200] + ["new"] + words[201:])
    prints = simhash.simhash(pa.array([" ".join(words), edited, other, " ".join(words).upper(), None, "", "one"]))
    near = simhash.likeness(prints[:1], prints)
    assert near[3] == 1 and near[1] > 0.9 > 0.65 > near[2]
    assert not prints[4].any() and not prints[5].any() and prints[6].any()


def test_every_run_of_words_has_one_vote():
    draw = random.Random(6)
    texts = [" ".join(f"w{draw.randrange(40)}" for _ in range(n)) for n in (5, 6, 8, 258, 259, 260, 1500)] + ["again " * 1279]
    for text, whole in zip(texts, simhash.simhash(pa.array(texts))):
        words = text.split()
        votes = np.unpackbits(simhash.simhash(pa.array([" ".join(words[i : i + 5]) for i in range(len(words) - 4)])), axis=1)
        assert (np.unpackbits(whole) == (votes.mean(axis=0) > 0.5)).all()


def test_search_finds_all_within_the_radius(spark):
    draw = np.random.default_rng(3)
    base = draw.integers(0, 256, (6, 32), dtype=np.uint8)
    codes = []
    for code in base:
        for flips in (0, 3, 6, 7, 8, 12):
            bits = np.unpackbits(code)
            bits[draw.choice(256, flips, replace=False)] ^= 1
            codes.append(np.packbits(bits))
    texts = [c.tobytes().hex() for c in codes]
    frame = spark.createDataFrame([(t,) for t in texts + texts[:2] + [None]], "fingerprint string")
    got = {tuple(r) for r in simhash.search(frame, frame).collect()}
    distance = lambda a, b: int(np.bitwise_count(a ^ b).sum())
    assert got == {(s, t, distance(a, b)) for s, a in zip(texts, codes) for t, b in zip(texts, codes) if distance(a, b) <= 7}


def test_each_document_takes_the_head_of_the_next(spark, documents, write_table):
    texts = {i * 7 % 101: "".join(random.Random(i).choices("aé漢 b", k=i % 13)) for i in range(100)} | {200: None}
    rows = {r.doc_id: r for r in simhash.document_fingerprints(spark, write_table(documents=documents(texts))).collect()}
    order = sorted(texts, reverse=True)
    assert len(rows) == len(texts)
    for own, following in zip(order, order[1:] + order[:1]):
        text, head = texts[own] or "", texts[following] or ""
        half = len(text) // 2
        assert rows[own].n_chars == len(text)
        assert rows[own].edited_sha256 == hashlib.sha256((text[: len(text) - half] + head[:half]).encode()).hexdigest()
        assert (rows[own].near_next == 1) == (rows[own].fingerprint == rows[following].fingerprint)


def test_copies_with_a_fifth_of_the_wording_changed_are_counted(spark, documents, write_table):
    draw = random.Random(2)
    texts = {}
    for i in range(12):
        words = [f"w{draw.randrange(5000)}" for _ in range(400)]
        texts[50 * i] = " ".join(words)
        for place in range(20, 400, 50):
            words[place] = "new"
        texts[50 * i + 1] = " ".join(words)
    rows = simhash.document_fingerprints(spark, write_table(documents=documents(texts))).collect()
    found = [r.near_fingerprints for r in rows if r.doc_id % 50 == 0]
    assert len(found) == 12 and max(found) == 1 and sum(found) >= 11  # the farthest may lie outside the radius


def test_flipped_blocks_find_all_they_promise(spark):
    draw = np.random.default_rng(5)
    code = draw.integers(0, 256, 32, dtype=np.uint8)
    near = []
    for flips in range(36):
        bits = np.unpackbits(code)
        bits[draw.choice(256, flips, replace=False)] ^= 1
        near.append((np.packbits(bits).tobytes().hex(),))
    frame = spark.createDataFrame(near, "fingerprint string")
    found = simhash.search(frame, frame.limit(1), 35).collect()
    assert sorted((r.distance, r.fingerprint) for r in found) == [(i, text) for i, (text,) in enumerate(near)]


def test_every_near_fingerprint_is_counted(spark, documents, write_table):
    draw = random.Random(4)
    words = [f"w{draw.randrange(5000)}" for _ in range(300)]
    texts = {0: " ".join(words)}
    for i in range(1, 900):  # made-up copies with more and more changed words
        copy = list(words)
        for place in draw.sample(range(300), 4 + i % 16):
            copy[place] = f"new{i}"
        texts[50 * (i // 3) + 1 + i % 3] = " ".join(copy)
    rows = simhash.document_fingerprints(spark, write_table(documents=documents(texts))).collect()
    prints = {r.fingerprint for r in rows}
    [asked] = [r for r in rows if r.doc_id == 0]
    distances = [(int(asked.fingerprint, 16) ^ int(other, 16)).bit_count() for other in prints]
    assert sum(35 < d <= 50 for d in distances) > 200 and max(distances) > 50
    assert asked.near_fingerprints == sum(d <= 50 for d in distances) - 1
