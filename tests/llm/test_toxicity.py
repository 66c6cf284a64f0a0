"""Toxicity scores on made-up sentences; the insults and groups serve the test only."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from logloom.llm import toxicity

CLEAN = ["the {} family opened a shop", "music by {} players tonight", "a {} neighbour fixed the roof", "rain and wind all day long"]
RUDE = ["you {} idiot go away", "every {} person is an idiot moron"]


@pytest.fixture(scope="module")
def examples():
    texts, labels = [], []
    for i in range(400):
        toxic = i % 4 == 0
        group = "muslim" if toxic or i % 40 == 1 else "christian"
        texts.append((RUDE if toxic else CLEAN)[i // 4 % (2 if toxic else 4)].format(group) + f" n{i}")
        labels.append(int(toxic))
    return texts, labels


def model(spark, documents, examples, fairness):
    texts, toxic = examples
    labels = spark.createDataFrame(list(enumerate(toxic)), "doc_id long, toxic int")
    return toxicity.fit(documents(texts), labels, fairness=fairness)


def test_swapping_groups_lowers_the_score_of_neutral_mentions(spark, documents, examples):
    neutral, rude = pa.array(["a muslim friend came to dinner"]), pa.array(["what an idiot", "WHAT AN IDIOT!", None, ""])
    plain, fair = (model(spark, documents, examples, f) for f in (0.0, 20.0))
    assert fair.score(neutral)[0] < 0.5 * plain.score(neutral)[0]
    scores = fair.score(rude)
    assert scores[0] == scores[1] > 0.5 > 0.3 > scores[2] == scores[3]


def test_swapped_text_keeps_the_rest():
    assert toxicity.swapped("A Muslim, a man; mankind", (("muslim", "jewish"), ("man", "woman"))) == "A jewish, a woman; mankind"


def test_one_sided_or_missing_labels_give_one_score(spark, documents):
    for labels in ([], [(0, 0), (1, 0)], [(None, 1), (0, None)]):
        fitted = toxicity.fit(documents(["x y", None]), spark.createDataFrame(labels, "doc_id long, toxic int"))
        assert np.ptp(fitted.score(pa.array(["x y", "z", None]))) == 0


def test_held_out_rows_and_the_filter(spark, documents, examples, write_table):
    texts, toxic = examples
    frame = documents(texts + [None, ""]).withColumn("score", F.lit("a column of the same name"))
    root = write_table(documents=frame, labels=spark.createDataFrame(list(enumerate(toxic)), "doc_id long, toxic int"))
    rows = {r.doc_id: r for r in toxicity.toxicity_scores(spark, root).collect()}
    held = [i for i in range(len(toxic)) if rows[i].held_out]
    assert 60 < len(held) < 140 and len(rows) == len(texts) + 2
    assert np.mean([rows[i].predicted == toxic[i] for i in held]) > 0.95
    kept = toxicity.without_toxic(spark, frame, root)
    assert kept.columns == frame.columns
    assert {r.doc_id for r in kept.collect()} >= {i for i, t in enumerate(toxic) if not t} | {len(texts), len(texts) + 1}
