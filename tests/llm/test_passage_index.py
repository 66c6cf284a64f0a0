"""Batches checked against a kept index, compared with a count of every substring."""

import random
from collections import Counter

import pytest

from logloom.llm import passage_index
from logloom.sources.days import read_or_empty

LENGTH, ANCHOR = 50, 12


def batches():
    """Made-up texts that share passages within and across batches."""
    draw = random.Random(5)
    noise = lambda n: "".join(draw.choice("abcdé漢 ") for _ in range(n))
    passages = [noise(n) for n in (45, 60, 90, 200)]
    text = lambda: noise(draw.randrange(80)) + draw.choice(passages) + noise(draw.randrange(80))
    first, second, third = ([text() for _ in range(n)] for n in (40, 12, 25))
    return [first, second + [None, "", "short"], third + first[:3] + ["a" * 150, noise(300)]]


def covered(spans):
    places = set()
    for ref, start, stop in spans:
        places |= {(ref, k) for k in range(start, stop)}
    return places


def brute(earlier, batch):
    strings = lambda text: [(text or "").encode()[k : k + LENGTH] for k in range(len((text or "").encode()) - LENGTH + 1)]
    seen = Counter(s for text in [*earlier, *batch] for s in strings(text))
    return {(ref, k + i) for ref, text in enumerate(batch) for k, s in enumerate(strings(text)) if seen[s] > 1 for i in range(LENGTH)}


@pytest.mark.parametrize("anchor_runs", [5000, 2])
def test_each_batch_finds_what_it_shares_with_all_before(spark, workdir, anchor_runs):
    earlier = []
    for batch in batches():
        frame = spark.createDataFrame(list(enumerate(batch)), "ref long, text string")
        spans = passage_index.add_batch(frame, workdir, LENGTH, ANCHOR, anchor_runs)
        assert covered(map(tuple, spans.collect())) == brute(earlier, batch)
        earlier += batch


def test_tables_merge_geometrically_and_a_failed_call_changes_nothing(spark, workdir, monkeypatch):
    draw = random.Random(6)
    texts = ["".join(draw.choice("abcdefgh ") for _ in range(400)) for _ in range(6)]
    frame = lambda rows: spark.createDataFrame(list(enumerate(rows)), "ref long, text string")
    for text in texts[:5]:
        assert passage_index.add_batch(frame([text]), workdir, LENGTH, ANCHOR).count() == 0
    family = lambda: {(r.batch, r.entries) for r in read_or_empty(spark, f"{workdir}/family", passage_index.FAMILY).collect()}
    before = family()
    assert len([x for x in before if x[0] == 4]) <= 3

    with monkeypatch.context() as patch:
        patch.setattr(passage_index, "_shared_spans", lambda *_: 1 / 0)  # the runs are already written by then
        with pytest.raises(ZeroDivisionError):
            passage_index.add_batch(frame([texts[5]]), workdir, LENGTH, ANCHOR)
    assert family() == before
    assert passage_index.add_batch(frame([texts[5]]), workdir, LENGTH, ANCHOR).count() == 0
    again = passage_index.add_batch(frame([texts[0]]), workdir, LENGTH, ANCHOR)
    assert covered(map(tuple, again.collect())) == {(0, k) for k in range(400)}
    assert passage_index.add_batch(frame([texts[0]]).limit(0), workdir, LENGTH, ANCHOR).count() == 0
