"""Toxicity scores from a classifier that is indifferent to which group a text names.

The model is a logistic regression over the words of a text and their first
letters.  Each labelled text that names a group (a religion, an origin, an
orientation) is also read with the group's name swapped for a sibling's, and
training penalises the change of score.  A neutral mention of a group that
toxic texts often name then no longer raises a score.

Only features whose link with the label is beyond chance get a weight, so long
clean texts do not add up noise.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.llm import bytestext as bt
from logloom.sources.tables import load_table

# Names of groups; a counterfactual text replaces each by the next of its line.
IDENTITY_GROUPS = (
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino", "arab"),
    ("african", "european", "american", "chinese", "mexican", "indian"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("women", "men"),
    ("woman", "man"),
    ("immigrants", "citizens", "refugees", "foreigners"),
)
BUCKETS = 1 << 22
PREFIXES = (4, 5, 6)
SAMPLE_ROWS = 10_000
THRESHOLD = 0.3

SEPARATORS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def features(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct feature numbers of every text and the row of each, in row order, a bounded run of texts at a time."""
    for first, data, offsets in bt.chunks(column):
        data = bt.ASCII_LOWER[data]
        starts, ends, rows = bt.word_spans(data, offsets, SEPARATORS)
        prints = bt.Fingerprints(data)
        parts = [(prints.of(starts, ends), rows)]
        for size in PREFIXES:
            long = ends - starts > size
            parts.append((bt.mix(prints.of(starts[long], starts[long] + size) + np.uint64(size)), rows[long]))
        keys = np.concatenate([r * BUCKETS + (p % np.uint64(BUCKETS)).astype(np.int64) for p, r in parts])
        keys = np.unique(keys)
        yield keys % BUCKETS, keys // BUCKETS + first


def feature_lists(column: pa.Array) -> list[np.ndarray]:
    """The distinct feature numbers of each text."""
    lists = [np.zeros(0, np.int32)] * len(column)
    for numbers, rows in features(column):
        for row, own in zip(np.unique(rows), np.split(numbers.astype(np.int32), np.flatnonzero(np.diff(rows)) + 1)):
            lists[row] = own
    return lists


def swapped(text: str, groups: tuple[tuple[str, ...], ...]) -> str:
    """``text`` with every group name replaced by the next name of its line."""
    following = {name: line[(i + 1) % len(line)] for line in groups for i, name in enumerate(line)}
    pattern = r"\b(?:" + "|".join(map(re.escape, following)) + r")\b"
    return re.sub(pattern, lambda m: following[m[0].lower()], text, flags=re.IGNORECASE | re.ASCII) if following else text


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of the features that carry one, by ascending feature number."""

    numbers: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, column: pa.Array) -> np.ndarray:
        """Probability that each text is toxic; null and empty texts get the bias alone."""
        logits = np.full(len(column), self.bias)
        for numbers, rows in features(column) if len(self.numbers) else ():
            at = np.minimum(np.searchsorted(self.numbers, numbers), len(self.numbers) - 1)
            logits += np.bincount(rows, np.where(self.numbers[at] == numbers, self.weights[at], 0.0), minlength=len(column))
        return 1 / (1 + np.exp(-np.clip(logits, -500, 500)))


def _matrix(lists: list[np.ndarray], kept: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of every feature in ``lists``, all of which are among ``kept``."""
    rows = np.repeat(np.arange(len(lists)), [len(x) for x in lists])
    return rows, np.searchsorted(kept, np.concatenate([np.zeros(0, np.int32), *lists]))


def train(
    texts: list[np.ndarray], twins: list[np.ndarray | None], toxic: np.ndarray, fairness: float = 1.0, ridge: float = 1e-3, steps: int = 400
) -> ToxicityModel:
    """Fit on feature lists of texts and of their swapped twins (None where no group is named).

    Without labels of both kinds, every text gets the share of toxic rows.
    """
    share = float(np.clip(toxic.mean() if len(toxic) else 0.0, 1e-4, 1 - 1e-4))
    bias = float(np.log(share / (1 - share)))
    seen, hits = np.zeros(BUCKETS, np.float32), np.zeros(BUCKETS, np.float32)
    for own, label in zip(texts, toxic):
        seen[own] += 1
        hits[own] += label
    if not seen.any() or toxic.min() == toxic.max():
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), bias)
    limit = 2 * np.log(np.count_nonzero(seen))
    often = np.flatnonzero(seen > 2)
    expected = seen[often] * share
    chi_square = (hits[often] - expected) ** 2 / (expected * (1 - share) * np.maximum(1 - seen[often] / len(texts), 1e-9))
    kept = often[chi_square > limit]
    weighted = np.zeros(BUCKETS, bool)
    weighted[kept] = True

    rows, columns = _matrix([x[weighted[x]] for x in texts], kept)
    named = [i for i, twin in enumerate(twins) if twin is not None]
    own_rows, own_columns = _matrix([texts[i][weighted[texts[i]]] for i in named], kept)
    twin_rows, twin_columns = _matrix([twins[i][weighted[twins[i]]] for i in named], kept)
    n, m = len(texts), len(kept)

    def gradient(w: np.ndarray, b: float) -> tuple[np.ndarray, float]:
        error = 1 / (1 + np.exp(-np.clip(b + np.bincount(rows, w[columns], minlength=n), -500, 500))) - toxic
        slope = np.bincount(columns, error[rows], minlength=m) / n + ridge * w
        if named:
            change = np.bincount(own_rows, w[own_columns], minlength=len(named)) - np.bincount(twin_rows, w[twin_columns], minlength=len(named))
            pull = np.bincount(own_columns, change[own_rows], minlength=m) - np.bincount(twin_columns, change[twin_rows], minlength=m)
            slope += 2 * fairness * pull / n
        return slope, float(error.mean())

    # Step sizes follow each feature's largest possible curvature.
    widths = np.bincount(rows, minlength=n) + 1.0
    curvature = np.bincount(columns, widths[rows], minlength=m) / (4 * n) + ridge
    if named:
        spread = np.bincount(own_rows, minlength=len(named)) + np.bincount(twin_rows, minlength=len(named))
        curvature += 2 * fairness * (np.bincount(own_columns, spread[own_rows], minlength=m) + np.bincount(twin_columns, spread[twin_rows], minlength=m)) / n
    bias_curvature = widths.mean() / 4
    w, before, b, b_before = np.zeros(m), np.zeros(m), bias, bias
    for step in range(steps):
        momentum = step / (step + 3)
        ahead, b_ahead = w + momentum * (w - before), b + momentum * (b - b_before)
        slope, b_slope = gradient(ahead, b_ahead)
        before, w, b_before, b = w, ahead - slope / curvature, b, b_ahead - b_slope / bias_curvature
    return ToxicityModel(kept, w, b)


def fit(
    documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS, groups: tuple[tuple[str, ...], ...] = IDENTITY_GROUPS, fairness: float = 1.0
) -> ToxicityModel:
    """Train on up to ``sample_rows`` labelled documents.

    ``documents`` has doc_id and text, ``labels`` has doc_id and toxic (0 or 1).
    The sample is the same on every run.  Rows without an id or a label take
    no part; a document with several labels counts once for each.
    """
    chosen = (
        labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1))
        .select(F.col("doc_id").alias("_labelled"), F.col("toxic").cast("int").alias("_toxic"))
        .orderBy(F.xxhash64("_labelled"), "_labelled", "_toxic")
        .limit(sample_rows)
    )

    def read(batches):
        for batch in batches:
            text = batch.column("text").fill_null("")
            twins = [swapped(x, groups) for x in text.to_pylist()]
            changed = [i for i, (a, b) in enumerate(zip(text.to_pylist(), twins)) if a.lower() != b.lower()]
            pairs: list[np.ndarray | None] = [None] * len(text)
            for i, twin in zip(changed, feature_lists(pa.array([twins[i] for i in changed], pa.string()))):
                pairs[i] = twin
            as_bytes = lambda x: None if x is None else x.tobytes()
            yield pa.RecordBatch.from_arrays(
                [batch.column("_labelled"), batch.column("_toxic"), pa.array(map(as_bytes, feature_lists(text)), pa.binary()), pa.array(map(as_bytes, pairs), pa.binary())],
                names=["id", "toxic", "own", "twin"],
            )

    rows = (
        documents.select("doc_id", "text")
        .join(F.broadcast(chosen), F.col("doc_id") == F.col("_labelled"))
        .select("_labelled", "_toxic", "text")
        .mapInArrow(read, "id long, toxic int, own binary, twin binary")
        .toArrow()
        .sort_by([("id", "ascending"), ("toxic", "ascending"), ("own", "ascending")])
    )
    unpack = lambda x: None if x is None else np.frombuffer(x.as_buffer(), np.int32)
    return train(
        [unpack(x) for x in rows["own"]], [unpack(x if x.is_valid else None) for x in rows["twin"]], rows["toxic"].to_numpy().astype(float), fairness
    )


def toxicity(model: ToxicityModel, text: Column) -> Column:
    """The score of a text column under ``model``."""

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        return pa.array(model.score(column))

    return score(text)


def in_fold(doc_id: Column, folds: int = 4, fold: int = 2) -> Column:
    """Whether a document belongs to the fold that training leaves out."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """A score and a verdict for every document; every fourth is held out from training."""
    documents = load_table(spark, root, "documents")
    labels = load_table(spark, root, "labels")
    model = fit(documents, labels.where(~in_fold(F.col("doc_id"))))
    return documents.select("doc_id", in_fold(F.col("doc_id")).alias("held_out"), toxicity(model, F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int")
    )


def without_toxic(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """The documents whose score stays below the threshold, with all their columns.

    Labels too few to tell toxic texts from others reject nothing.
    """
    model = fit(documents, load_table(spark, root, "labels"))
    if not len(model.numbers):
        return documents
    return documents.where(toxicity(model, F.col("text")) < THRESHOLD)
