"""Alignment of two tokenizers' tokens over the same text.

Both tokenizers cut the same bytes, so the offsets where a token of each ends
split a text into groups that say the same thing in either vocabulary.  Such
groups carry scores, labels or distilled probabilities from one model to another.

Neither tokenizer joins over a space between two words.  A text is therefore cut
there, each distinct piece is encoded and aligned once, and a text is put together
from its pieces.

Two tokens that end at one place cover the same bytes up to there, so one is a
suffix of the other.  The vocabularies thus bound the number of linked pairs,
whatever the size of the corpus.
"""

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from logloom.llm import bytestext as bt
from logloom.sources.tables import load_table, scratch_path

CACHED_PIECES = 1 << 19
# Pieces that are encoded as one text, since each text has a cost of its own.
JOINED_PIECES = 256
LEARNED_PIECES = 1 << 14
JUDGED_LINKS = 1 << 20
# After a space, these bytes may begin white space, over which a tokenizer may join.
MAYBE_WHITE = np.zeros(256, bool)
MAYBE_WHITE[[*range(0x21), 0x7F, 0xC2, 0xE1, 0xE2, 0xE3]] = True
ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, links array<int>, groups string"


def byte_level_alphabet() -> dict[str, int]:
    """The characters by which byte-level vocabularies write bytes: visible ones stand for themselves, others follow from 256 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(others)}


def common_ends(a: np.ndarray, b: np.ndarray, from_a: np.ndarray | int = 0, from_b: np.ndarray | int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Places ``(i, j)`` with ``a[i] == b[j]`` in two ascending lists with the same last value.

    The shorter list leads.  All its values gallop through the longer list at
    once: steps of doubling width lead to a place that isn't less, and a binary
    search ends within the last step.  ``from_a[j]`` names a place in ``a`` from which to look
    for ``b[j]``, and ``from_b[i]`` one in ``b`` for ``a[i]``.
    """
    if len(a) > len(b):
        j, i = common_ends(b, a, from_b, from_a)
        return i, j
    low = np.zeros(len(a), np.int64) + from_b
    high, going, width = low.copy(), np.arange(len(a)), 1
    while len(going):
        high[going] = np.minimum(low[going] + width, len(b) - 1)
        going = going[b[high[going]] < a[going]]
        low[going] = high[going] + 1
        width *= 2
    while (low < high).any():
        middle = (low + high) // 2
        less = b[middle] < a
        low, high = np.where(less, middle + 1, low), np.where(less, high, middle)
    found = np.flatnonzero(b[low] == a) if len(a) else low
    return found, low[found]


def vocabulary_bytes(a: Tokenizer, b: SentencePieceProcessor) -> tuple[list[bytes], list[bytes]]:
    """The bytes of every token of the byte-level tokenizer and of the piece tokenizer, by id."""
    alphabet = byte_level_alphabet()
    pieces = [b.id_to_piece(i) for i in range(b.get_piece_size())]
    return [bytes(alphabet.get(c, 0) for c in a.id_to_token(i)) for i in range(a.get_vocab_size())], [
        b"" if b.is_control(i) or b.is_unknown(i) else bytes([int(piece[3:5], 16)]) if b.is_byte(i) else piece.replace("▁", " ").encode()
        for i, piece in enumerate(pieces)
    ]


def possible_links(a_bytes: list[bytes], b_bytes: list[bytes]) -> np.ndarray:
    """Every pair of ids, ``a << 32 | b``, of which one token is a suffix of the other, ascending."""
    by_bytes: dict[bytes, tuple[list[int], list[int]]] = {}
    for side, tokens in enumerate((a_bytes, b_bytes)):
        for i, token in enumerate(tokens):
            if token:
                by_bytes.setdefault(token, ([], []))[side].append(i)
    pairs = set()
    for token, (own_a, own_b) in by_bytes.items():
        for k in range(len(token)):
            suffix_a, suffix_b = by_bytes.get(token[k:], ((), ()))
            pairs.update(a << 32 | b for a in own_a for b in suffix_b)
            pairs.update(a << 32 | b for a in suffix_a for b in own_b)
    return np.array(sorted(pairs), np.int64)


class Aligner:
    """Groups and links of whole texts, from those of their distinct pieces."""

    def __init__(self, byte_level: str, pieces: bytes, links: bytes):
        self.a = Tokenizer.from_str(byte_level)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=pieces)
        self.links = np.frombuffer(links, np.int64)
        self.a_bytes, self.b_bytes = vocabulary_bytes(self.a, self.b)
        self.a_lengths, self.b_lengths = (np.fromiter(map(len, tokens), np.int64) for tokens in (self.a_bytes, self.b_bytes))
        # Each id as text with the sign that follows it, within and at the end of its side of a group.
        self.spelled = [f"{i}{sign}".encode() for tokens, end in ((self.a_bytes, "|"), (self.b_bytes, ";")) for i in range(len(tokens)) for sign in (",", end)]
        self.forget()

    def forget(self) -> None:
        self.known = bt.Numbering()
        self.texts: list[bytes] = []
        # Per piece: tokens of A and of B, groups, and whether both give back its bytes.
        self.sizes = np.zeros((0, 4), np.int64)
        self.starts, self.linked = np.zeros(0, np.int64), np.zeros(0, np.int32)

    def encode(self, runs: list[list[bytes]]) -> Iterator[tuple[list[bytes], list[int], list[int]]]:
        """Ids of A and B for runs of pieces; none for a piece that one side doesn't give back."""
        texts = [b"".join(run) for run in runs]
        strings = [text.decode() for text in texts]
        of_a = self.a.encode_batch_fast(strings, add_special_tokens=False)
        of_b = self.b.encode([x[1:] for x in strings], num_threads=1)
        for run, text, a, b in zip(runs, texts, of_a, of_b):
            if b"".join([self.a_bytes[i] for i in a.ids]) == b"".join([self.b_bytes[i] for i in b]) == text:
                yield run, a.ids, b
            elif len(run) > 1:
                yield from self.encode([[piece] for piece in run])
            else:
                yield run, [], []

    def learn(self, pieces: list[bytes]) -> None:
        """Encode and align new pieces, many in one text.  Each begins with a space, which B adds by itself."""
        runs: list[list[bytes]] = []
        for piece in pieces:
            if runs and len(runs[-1]) < JOINED_PIECES and runs[-1][-1][-1] != 0x20 and not MAYBE_WHITE[piece[1]]:
                runs[-1].append(piece)
            else:
                runs.append([piece])
        encoded = list(self.encode(runs))
        whole = np.array([bool(a) for run, a, _ in encoded for _ in run], bool)
        a, b = (np.fromiter(chain.from_iterable(x[side] for x in encoded), np.int64) for side in (1, 2))
        # All whole pieces in a row make one text, in whose ends those of the pieces recur.
        ends = np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces)) * whole)
        ends_a, ends_b = np.cumsum(self.a_lengths[a]), np.cumsum(self.b_lengths[b])
        cuts_a, cuts_b = (np.append(0, np.searchsorted(x, ends, side="right")) for x in (ends_a, ends_b))
        n_a, n_b = np.diff(cuts_a), np.diff(cuts_b)
        i, j = common_ends(ends_a, ends_b, np.repeat(cuts_a[:-1], n_b), np.repeat(cuts_b[:-1], n_a))
        n_groups = np.diff(np.append(0, np.searchsorted(ends_a[i], ends, side="right")))
        # The tokens of a group, those of A first, in the words that spell them out.
        in_a, in_b = np.diff(i, prepend=-1), np.diff(j, prepend=-1)
        order = np.empty(len(a) + len(b), np.int64)
        last_a, last_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        last_a[i] = last_b[j] = 1
        order[np.arange(len(a)) + np.repeat(np.cumsum(in_b) - in_b, in_a)] = 2 * a + last_a
        order[np.arange(len(b)) + np.repeat(np.cumsum(in_a), in_b)] = 2 * (b + len(self.a_bytes)) + last_b
        spelled, cuts = [self.spelled[k] for k in order.tolist()], (cuts_a + cuts_b).tolist()
        self.texts += [b"".join(spelled[p:q]) for p, q in zip(cuts, cuts[1:])]
        self.sizes = np.concatenate([self.sizes, np.stack([n_a, n_b, n_groups, whole], axis=1)])
        self.starts = np.concatenate([self.starts, len(self.linked) + np.cumsum(n_groups) - n_groups])
        self.linked = np.concatenate([self.linked, np.searchsorted(self.links, a[i] << 32 | b[j]).astype(np.int32)])

    def align(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, pa.Array, pa.Array]]:
        """Per run of ``texts``, each with a space in front: sizes (tokens of A and B, groups), links by their place in ``self.links``, and groups as text."""
        for _, data, offsets in bt.chunks(texts, 1 << 20):
            if len(self.known) > CACHED_PIECES:
                self.forget()
            follows = np.append(data[1:], 0)
            cut = (data == 0x20) & ~MAYBE_WHITE[follows]
            cut[1:] &= data[:-1] != 0x20
            cut[offsets[:-1][np.diff(offsets) > 0]] = True
            starts = np.flatnonzero(cut)
            ends = np.append(starts[1:], len(data))[: len(starts)]
            pieces, new = self.known.number(bt.Fingerprints(data).of(starts, ends))
            for k in range(0, len(new), LEARNED_PIECES):
                self.learn([data[starts[i] : ends[i]].tobytes() for i in new[k : k + LEARNED_PIECES]])
            cuts = np.searchsorted(starts, offsets)
            rows = np.repeat(np.arange(len(offsets) - 1), np.diff(cuts))
            whole = np.bincount(rows, 1 - self.sizes[pieces, 3], minlength=len(offsets) - 1) == 0
            pieces, rows = pieces[whole[rows]], rows[whole[rows]]
            sizes = np.stack([np.bincount(rows, self.sizes[pieces, k], minlength=len(whole)) for k in range(3)]).astype(np.int64)
            links = pa.array(self.linked[bt.ranges(self.starts[pieces], self.sizes[pieces, 2])])
            ends = np.append(0, np.cumsum(sizes[2])).astype(np.int32)
            cuts, pieces = np.searchsorted(rows, np.arange(len(whole) + 1)).tolist(), pieces.tolist()
            groups = [b"".join([self.texts[p] for p in pieces[i:j]])[:-1] for i, j in zip(cuts, cuts[1:])]
            yield sizes, pa.ListArray.from_arrays(pa.array(ends), links), pa.array(groups, pa.binary()).cast(pa.string())


@lru_cache(maxsize=1)
def aligner(byte_level: str, pieces: bytes, links: bytes) -> Aligner:
    """The aligner of this Python process, which keeps the pieces it knows from task to task."""
    return Aligner(byte_level, pieces, links)


def read_tokenizers(byte_level_file: str, piece_file: str) -> tuple[str, bytes, bytes]:
    """What an aligner needs: both tokenizers, and the table of possible links between them."""
    with open(byte_level_file, encoding="utf-8") as a, open(piece_file, "rb") as b:
        byte_level, pieces = a.read(), b.read()
    links = possible_links(*vocabulary_bytes(Tokenizer.from_str(byte_level), SentencePieceProcessor(model_proto=pieces)))
    return byte_level, pieces, links.tobytes()


def align(documents: DataFrame, tokenizers: tuple[str, bytes, bytes]) -> DataFrame:
    """One row per document: token counts, groups, and links by their place in the table of possible ones.

    Tokenizer A (byte-level) encodes a space and the text, tokenizer B
    (pieces) the text, before which it puts that space.  ``groups`` reads
    ``a1,a2|b1;a3|b2,b3`` with the ids of A and B in order.  A link is a pair of
    tokens that end together, which are the last two of a group.  Null and empty
    texts, and texts that the tokens of one side don't give back byte for
    byte, have no tokens.  ``tokenizers`` comes from :func:`read_tokenizers`.  ``documents`` has doc_id and text; other columns are
    ignored, and repeated rows stay.
    """
    files = documents.sparkSession.sparkContext.broadcast(tokenizers)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        own = aligner(*files.value)
        for batch in batches:
            row = 0
            for (n_a, n_b, n_groups), links, groups in own.align(batch.column("text")):
                doc_ids = batch.column("doc_id").slice(row, len(groups))
                row += len(groups)
                yield pa.RecordBatch.from_arrays(
                    [doc_ids, pa.array(n_a), pa.array(n_b), pa.array(n_groups), links, groups], names=["doc_id", "n_a", "n_b", "n_groups", "links", "groups"]
                )

    text = F.col("text").cast("string")
    spaced = F.when(text != "", F.concat(F.lit(" "), text)).alias("text")
    return documents.select(F.col("doc_id").cast("long"), spaced).mapInArrow(run, ALIGNED)


def link_runs(links: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Runs of whole rows with about ``JUDGED_LINKS`` links: the links, and the offsets of their rows from 0.

    A row with more links makes a run of its own.
    """
    values, offsets = links.values.to_numpy(), links.offsets.to_numpy().astype(np.int64)
    row = 0
    while row < len(links):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + JUDGED_LINKS, side="right")) - 1)
        yield values[offsets[row] : offsets[last]], offsets[row : last + 1] - offsets[row]
        row = last


def sums_of_links(links: pa.ListArray, *tables: np.ndarray) -> list[np.ndarray]:
    """For each table of numbers by link, the sum over every row's links."""
    sums = [np.zeros(len(links), np.int64) for _ in tables]
    row = 0
    for values, offsets in link_runs(links):
        for own, table in zip(sums, tables):
            running = np.zeros(len(values) + 1, np.int64)
            np.cumsum(table[values], out=running[1:])
            own[row : row + len(offsets) - 1] = np.diff(running[offsets])
        row += len(offsets) - 1
    return sums


def link_counts(aligned: DataFrame, possible: int) -> DataFrame:
    """How often each of ``possible`` links occurs in all documents; each task adds up its own first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(possible, np.int64)
        for batch in batches:
            for values, _ in link_runs(batch.column("links")):
                counts += np.bincount(values, minlength=possible)
        links = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(links.astype(np.int32)), pa.array(counts[links])], names=["link", "count"])

    return aligned.select("links").mapInArrow(run, "link int, count long").groupBy("link").agg(F.sum("count").alias("count"))


def judge_links(aligned: DataFrame, links: np.ndarray) -> DataFrame:
    """``aligned`` with ``count_sum``, the corpus-wide counts of a document's links added up, and ``n_best``.

    ``n_best`` counts the links that are the most frequent ones of their token
    of B, ties included.  ``links`` is the table of possible links,
    whose size the vocabularies bound; its counts go to every task.
    """
    found = link_counts(aligned, len(links)).toArrow()
    counts = np.zeros(len(links), np.int64)
    counts[found.column("link").to_numpy()] = found.column("count").to_numpy()
    of_b = links & 0xFFFFFFFF
    most = np.zeros(int(of_b.max()) + 1, np.int64)
    np.maximum.at(most, of_b, counts)
    table = aligned.sparkSession.sparkContext.broadcast((counts, counts == most[of_b]))
    kept = [f for f in aligned.schema.fields if f.name != "links"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, best = table.value
        for batch in batches:
            n_best, total = sums_of_links(batch.column("links"), best, counts)
            columns = [batch.column(f.name) for f in kept]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(n_best), pa.array(total)], names=[f.name for f in kept] + ["n_best", "count_sum"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    return aligned.mapInArrow(run, f"{schema}, n_best long, count_sum long")


def tokenizer_files(folder: str | None = None) -> tuple[str, str]:
    """The byte-level and the piece tokenizer in ``folder``, by default the one that TOKENIZER_DIR names."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def aligned_documents(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, with a digest of its groups."""
    tokenizers = read_tokenizers(*tokenizer_files())
    path = scratch_path(spark, "aligned")
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    align(load_table(spark, root, "documents"), tokenizers).select("doc_id", "n_a", "n_b", "n_groups", "links", digest).write.parquet(path)
    judged = judge_links(spark.read.parquet(path), np.frombuffer(tokenizers[2], np.int64))
    return judged.select("doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups_sha256")
