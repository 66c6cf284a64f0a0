"""Packing documents into fixed-length training sequences of even cost.

A document's attention cost grows with the square of its length, so sequences
with equal token counts can differ widely in work.  Documents are placed from
long to short, each in the sequence that is cheapest so far among those with
room.  What fits nowhere is cut over the remaining gaps, so that hardly any
padding is left.
"""

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from logloom.llm import bytestext as bt
from logloom.sources.tables import load_table

SEQUENCE_TOKENS = 2048
END_ID = 1
# Tokens that are packed together: a task holds so many at a time.
WINDOW_TOKENS = 4 << 20
# Pieces handed over at once, with up to 8 KB of ids each.
BATCH_PIECES = 512
CACHED_WORDS = 1 << 20
# A sign that stands between words that are encoded together, and how many those are.
MARK, JOINED_WORDS = "\x00", 256
PIECES = "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long"


class WordTokenizer:
    """Token ids of whole texts by looking each distinct word up once.

    It suits tokenizers that drop white space and never join over it.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        [self.mark] = self.tokenizer.encode(MARK, add_special_tokens=False).ids
        self.forget()

    def forget(self) -> None:
        self.words = bt.Numbering()
        self.starts, self.lengths, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def learn(self, words: list[str]) -> None:
        """Encode new words, many of them in one text with a mark between, since each text has a cost of its own."""
        runs: list[list[str]] = []
        for word in words:
            if runs and len(runs[-1]) < JOINED_WORDS and MARK not in word and MARK not in runs[-1][0]:
                runs[-1].append(word)
            else:
                runs.append([word])
        new, lengths = [self.ids], [self.lengths]
        for run in runs:  # one by one, since an encoded text takes far more memory than its ids
            ids = np.array(self.tokenizer.encode_batch_fast([f" {MARK} ".join(run)], add_special_tokens=False)[0].ids, np.uint32)
            marks = np.flatnonzero(ids == self.mark) if len(run) > 1 else np.zeros(0, np.int64)
            lengths.append(np.diff(np.concatenate([[-1], marks, [len(ids)]])) - 1)
            new.append(np.delete(ids, marks))
        self.ids, self.lengths = np.concatenate(new), np.concatenate(lengths)
        self.starts = np.cumsum(self.lengths) - self.lengths

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and how many each text has."""
        if len(self.words) > CACHED_WORDS:
            self.forget()
        starts, ends, rows = bt.word_spans(data, offsets)
        words, new = self.words.number(bt.Fingerprints(data).of(starts, ends))
        self.learn([data[starts[i] : ends[i]].tobytes().decode() for i in new])
        lengths = self.lengths[words]
        counts = np.bincount(rows, lengths, minlength=len(offsets) - 1).astype(np.int64)
        return self.ids[bt.ranges(self.starts[words], lengths)], counts


@lru_cache(maxsize=1)
def word_tokenizer(definition: str) -> WordTokenizer:
    """The tokenizer of this Python process, which keeps the words it knows from task to task."""
    return WordTokenizer(definition)


def assign(lengths: np.ndarray, capacity: int, quadratic: float = 1.0) -> list[tuple[int, int, int, int, int]]:
    """Pieces ``(document, start, length, sequence, offset)`` that hold every token once.

    A document longer than a sequence first fills whole sequences.  The cost of
    a piece of ``n`` tokens is ``n + quadratic * n * n / capacity``.
    """
    pieces, sequence = [], 0
    for document in np.flatnonzero(lengths >= capacity):
        for start in range(0, lengths[document] - capacity + 1, capacity):
            pieces.append((int(document), start, capacity, sequence, 0))
            sequence += 1
    rest = lengths % capacity
    count = -(-int(rest.sum()) // capacity)
    room, cost = np.full(count, capacity), np.zeros(count)

    def place(document: int, start: int, length: int, at: int) -> None:
        pieces.append((document, start, length, sequence + at, int(capacity - room[at])))
        room[at] -= length
        cost[at] += length + quadratic * length * length / capacity

    for document in np.argsort(-rest, kind="stable"):
        left = int(rest[document])
        if not left:
            break
        start = int(lengths[document]) - left
        at = int(np.where(room >= left, cost, np.inf).argmin())
        while room[at] < left:  # no sequence has room for all of it
            widest = int(room.argmax())
            size = min(int(room[widest]), left)
            place(int(document), start, size, widest)
            start, left = start + size, left - size
            at = int(np.where(room >= left, cost, np.inf).argmin()) if left else widest
        if left:
            place(int(document), start, left, at)
    return pieces


def pack(documents: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """One row per piece of a document, with its token ids (unsigned 32-bit, little-endian).

    ``documents`` has doc_id and text; other columns are ignored.  Every text,
    also an empty or null one, ends with ``end_id``.  Each task packs its own
    input, so nothing is shuffled; at most one sequence per task and window of
    ``WINDOW_TOKENS`` stays partly empty.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = documents.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = word_tokenizer(definition.value)
        next_sequence = TaskContext.get().partitionId() << 36
        doc_ids, streams, counts, held = [], [], [], 0

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal next_sequence, held
            lengths = np.concatenate(counts)
            ids, begins = np.concatenate(streams), np.cumsum(lengths) - lengths
            keys = pa.concat_arrays(doc_ids)
            doc_ids.clear(), streams.clear(), counts.clear()
            held = 0
            pieces = assign(lengths, capacity)
            pieces.sort(key=lambda p: p[3])
            for k in range(0, len(pieces), BATCH_PIECES):
                document, start, length, sequence, offset = np.array(pieces[k : k + BATCH_PIECES], np.int64).T
                spans = zip((begins[document] + start).tolist(), (begins[document] + start + length).tolist())
                yield pa.RecordBatch.from_arrays(
                    [keys.take(pa.array(document)), pa.array(start), pa.array([ids[a:b].tobytes() for a, b in spans], pa.binary()), pa.array(lengths[document]), pa.array(next_sequence + sequence), pa.array(offset)],
                    names=["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"],
                )
            next_sequence += pieces[-1][3] + 1

        for batch in batches:
            for first, data, offsets in bt.chunks(batch.column("text")):
                ids, sizes = tokenizer.encode(data, offsets)
                streams.append(np.insert(ids, np.cumsum(sizes), end_id).astype("<u4"))
                counts.append(sizes + 1)
                doc_ids.append(batch.column("doc_id").slice(first, len(sizes)))
                held += len(streams[-1])
                if held >= WINDOW_TOKENS:
                    yield from flush()
        if held:
            yield from flush()

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, PIECES)


def tokenizer_path(folder: str | None = None) -> str:
    """The word tokenizer in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of every document lies, with a checksum of its token ids."""
    pieces = pack(load_table(spark, root, "documents"), tokenizer_path())
    return pieces.select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def packed_documents(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """The packed pieces of ``documents`` with their token ids."""
    return pack(documents, tokenizer_path())
