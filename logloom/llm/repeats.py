"""Removing long passages that repeat anywhere in a corpus, to the byte.

A passage of ``length`` bytes is a suffix of its text cut to that length.  To
compare all of them without sorting all, each passage is filed under its
anchor: the short substring in it with the smallest hash.  Equal passages have
equal anchors, and neighbouring passages share theirs, so a text needs only
one entry per run of some hundred passages.  Runs whose anchor occurs once
are done.  Runs that are equal as a whole are repeated as a whole.  Only the
others, at the edges of copied text, are compared passage by passage.

That comparison keeps a logarithmic family of suffix arrays.  Each new batch
is sorted and merge-scanned against the arrays so far, and arrays of similar
size merge, so an entry moves only a logarithmic number of times.  Runs go to
tasks by anchor.  An anchor with very many different runs is spread instead:
each of its passages goes to a task by its own hash.

Passages are counted in bytes or in words; white space between words doesn't
matter then.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.llm import bytestext as bt
from logloom.sources.tables import load_table, materialize, scratch_path

REPEAT_BYTES = 400
ANCHOR_BYTES = 64
REPEAT_WORDS = 51
ANCHOR_WORDS = 8
# Different runs of one anchor that a single task may compare.
ANCHOR_RUNS = 5000
POSITION_BITS = 24
RUNS = "ref long, start long, size int, anchor long, whole long"
QUOTES = "ref long, start long, stop long, key long, known boolean, quote binary"


def pieces(column: pa.Array, overlap: int, size: int = bt.CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray, int]]:
    """Like :func:`bytestext.chunks`, with long texts in pieces that overlap; last comes the piece's place in its text."""
    for first, data, offsets in bt.chunks(column, size):
        if len(data) <= size + overlap:
            yield first, data, offsets, 0
            continue
        for start in range(0, len(data) - overlap, size):
            part = data[start : start + size + overlap]
            yield first, part, np.array([0, len(part)]), start


def word_pieces(column: pa.Array, overlap: int, size: int = bt.CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray, int]]:
    """Like :func:`pieces`, but cut between words and with ``overlap`` counted in words."""
    for first, data, offsets in bt.chunks(column, size):
        start, reach = 0, size
        while len(offsets) == 2 and len(data) - start > reach:
            part = data[start : start + reach]
            begins = bt.word_spans(part, np.array([0, len(part)]))[0]
            if len(begins) < overlap + 2:
                reach *= 2
                continue
            # The last word may go on behind the piece.
            yield first, part[: begins[-1]], np.array([0, begins[-1]]), start
            start, reach = start + int(begins[-1 - overlap]), size
        yield first, data[start:], np.maximum(offsets - start, 0), start


def units(data: np.ndarray, offsets: np.ndarray, words: bool) -> tuple[np.ndarray, ...]:
    """The bytes or words that passages are counted in: values, first bytes, ends, and offsets of the rows."""
    if words:
        starts, ends, rows = bt.word_spans(data, offsets)
        return bt.Fingerprints(data).of(starts, ends), starts, ends, np.searchsorted(rows, np.arange(len(offsets)))
    places = np.arange(len(data) + 1)
    return data, places[:-1], places[1:], offsets


def passages(quotes: pa.Array, length: int, words: bool) -> tuple[np.ndarray, ...]:
    """All passages of ``length`` units in binary ``quotes``: hash, row, start and stop in the quote."""
    _, offsets, data = quotes.cast(pa.large_binary()).buffers()
    offsets = np.frombuffer(offsets, np.int64)[quotes.offset :][: len(quotes) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    values, starts, ends, cuts = units(data, offsets, words)
    counts = np.maximum(np.diff(cuts) - length + 1, 0)
    heads, rows = bt.ranges(cuts[:-1], counts), np.repeat(np.arange(len(quotes)), counts)
    return bt.Fingerprints(values).windows(length)[heads], rows, starts[heads] - offsets[rows], ends[heads + length - 1] - offsets[rows]


def stretches(hits: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last of the neighbouring passages of one row among ``hits``."""
    new = np.flatnonzero((np.diff(hits) != 1) | (np.diff(rows[hits]) != 0)) + 1
    return hits[np.append(0, new)], hits[np.append(new, len(hits)) - 1]


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours, by the first of them."""
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:count], ahead[width - 1 : width - 1 + count])


def anchored_runs(data: np.ndarray, offsets: np.ndarray, length: int, anchor: int) -> tuple[np.ndarray, ...]:
    """Runs of passages with one anchor: row, first start, number, hashes of the anchor and of the whole run."""
    starts = bt.ranges(offsets[:-1], np.maximum(np.diff(offsets) - length + 1, 0))
    if not len(starts):
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    prints = bt.Fingerprints(data)
    hashes = prints.windows(anchor)
    low = np.uint64((1 << POSITION_BITS) - 1)
    # The place in the low bits settles ties for the leftmost.
    chosen = (sliding_minimum((hashes & ~low) | np.arange(len(hashes), dtype=np.uint64), length - anchor + 1) & low)[starts].astype(np.int64)
    begins = np.flatnonzero(np.concatenate([[True], chosen[1:] != chosen[:-1]]))
    counts = np.diff(np.append(begins, len(starts)))
    first = starts[begins]
    return np.searchsorted(offsets, first, side="right") - 1, first, counts, hashes[chosen[begins]], prints.of(first, first + counts + length - 1)


class SuffixArrays:
    """Sorted arrays of passage hashes whose sizes fall geometrically."""

    def __init__(self):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        self.repeated = np.zeros(0, bool)

    def add(self, hashes: np.ndarray) -> None:
        """Number the passages on and mark those, new or old, that now occur twice."""
        numbers = np.arange(len(self.repeated), len(self.repeated) + len(hashes))
        self.repeated = np.append(self.repeated, np.zeros(len(hashes), bool))
        order = np.argsort(hashes, kind="stable")
        hashes, numbers = hashes[order], numbers[order]
        same = hashes[1:] == hashes[:-1]
        self.repeated[numbers[1:][same]] = self.repeated[numbers[:-1][same]] = True
        for known, owners in self.levels:
            at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            match = known[at] == hashes
            self.repeated[numbers[match]] = self.repeated[owners[at[match]]] = True
        keep = np.append(True, ~same)[: len(hashes)]
        level = hashes[keep], numbers[keep]
        while self.levels and len(self.levels[-1][0]) <= 2 * len(level[0]):
            known, owners = self.levels.pop()
            merged = np.concatenate([known, level[0]])
            order = np.argsort(merged, kind="stable")
            level = merged[order], np.concatenate([owners, level[1]])[order]
        if len(level[0]):
            self.levels.append(level)


def _find_runs(length: int, anchor: int, words: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            refs = batch.column("ref").to_numpy()
            for first, data, offsets, shift in (word_pieces if words else pieces)(batch.column("text"), length - 1):
                values, begins, ends, cuts = units(data, offsets, words)
                rows, heads, counts, anchors, wholes = anchored_runs(values, cuts, length, anchor)
                starts, sizes = begins[heads], ends[heads + counts + length - 2] - begins[heads]
                columns = [refs[first + rows], starts - offsets[rows] + shift, sizes.astype(np.int32), anchors.view(np.int64), wholes.view(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["ref", "start", "size", "anchor", "whole"])

    return run


def _rows(ref, start, stop, key, known: bool, quote: pa.Array | None = None) -> pa.RecordBatch:
    quote = pa.nulls(len(ref), pa.binary()) if quote is None else quote
    return pa.RecordBatch.from_arrays([*map(pa.array, (ref, start, stop, key)), pa.array(np.full(len(ref), known)), quote], names=["ref", "start", "stop", "key", "known", "quote"])


def _spread(refs: np.ndarray, begins: np.ndarray, quotes: pa.Array, length: int, words: bool) -> Iterator[pa.RecordBatch]:
    """Single passages keyed by their hashes, each hash once, and the stretches already known to repeat."""
    hashes, rows, starts, stops = passages(quotes, length, words)
    _, firsts, which, copies = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
    owners = rows[firsts]
    yield _rows(refs[owners], begins[owners] + starts[firsts], begins[owners] + stops[firsts], hashes[firsts].view(np.int64), False)
    hits = np.flatnonzero(copies[which] > 1)
    if len(hits):
        a, b = stretches(hits, rows)
        owners = rows[a]
        yield _rows(refs[owners], begins[owners] + starts[a], begins[owners] + stops[b], refs[owners], True)


def _quote_runs(length: int, words: bool):
    """Text of the runs that have to be compared passage by passage, or their passages if the anchor is spread."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = bt.utf8_buffer(batch.column("text"))
            runs = batch.column("runs")
            owners = np.repeat(np.arange(len(batch)), runs.value_lengths().to_numpy())
            runs = runs.flatten()
            refs = batch.column("ref").to_numpy()[owners]
            begins, sizes, anchors = (runs.field(name).to_numpy() for name in ("start", "size", "anchor"))
            spread = runs.field("spread").to_numpy(zero_copy_only=False)
            for apart in (False, True):
                chosen = np.flatnonzero(spread == apart)
                for k in range(0, len(chosen), 4096):
                    own = chosen[k : k + 4096]
                    spans = zip((offsets[owners[own]] + begins[own]).tolist(), sizes[own].tolist())
                    quotes = pa.array([data[a : a + n].tobytes() for a, n in spans], pa.binary())
                    if apart:
                        yield from _spread(refs[own], begins[own], quotes, length, words)
                    else:
                        yield _rows(refs[own], begins[own], begins[own] + sizes[own], anchors[own], False, quotes)

    return run


def _compare_passages(length: int, words: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, found, n_rows = SuffixArrays(), [], 0
        for batch in batches:
            known = batch.filter(batch.column("known"))
            if len(known):
                yield known.select(["ref", "start", "stop"])
            batch = batch.filter(pc.invert(batch.column("known")))
            single = batch.filter(pc.is_null(batch.column("quote")))
            batch = batch.filter(pc.is_valid(batch.column("quote")))
            for part in (single, batch):
                if not len(part):
                    continue
                refs, begins = part.column("ref").to_numpy(), part.column("start").to_numpy()
                if part is single:
                    hashes, rows = part.column("key").to_numpy().view(np.uint64), np.arange(len(part))
                    starts, stops = begins, part.column("stop").to_numpy()
                else:
                    hashes, rows, starts, stops = passages(part.column("quote"), length, words)
                    starts, stops = begins[rows] + starts, begins[rows] + stops
                index.add(hashes)
                found.append((refs[rows], rows + n_rows, starts, (stops - starts).astype(np.int32)))
                n_rows += len(part)
        if not found:
            return
        refs, rows, starts, sizes = map(np.concatenate, zip(*found))
        hits = np.flatnonzero(index.repeated)
        if not len(hits):
            return
        begins, ends = stretches(hits, rows)
        for k in range(0, len(begins), 10_000):
            a, b = begins[k : k + 10_000], ends[k : k + 10_000]
            yield pa.RecordBatch.from_arrays([pa.array(refs[a]), pa.array(starts[a]), pa.array(starts[b] + sizes[b])], names=["ref", "start", "stop"])

    return run


def repeated_spans(texts: DataFrame, length: int = REPEAT_BYTES, anchor: int = ANCHOR_BYTES, words: bool = False, anchor_runs: int = ANCHOR_RUNS) -> DataFrame:
    """``(ref, start, stop)``: byte ranges of the UTF-8 texts (ref, text) that also stand in another place.

    They may touch or overlap.  ``length`` and ``anchor`` count bytes, or words with ``words``.
    """
    texts = texts.select("ref", "text")
    staged = scratch_path(texts.sparkSession, "runs")
    texts.mapInArrow(_find_runs(length, anchor, words), RUNS).write.parquet(staged)
    runs = texts.sparkSession.read.parquet(staged)
    shared = runs.groupBy("anchor").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select("anchor")
    shared = materialize(runs.join(shared, "anchor"))
    kinds = shared.groupBy("anchor", "whole").agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("ref", "start")).alias("sample"))
    mixed = kinds.groupBy("anchor").agg((F.count(F.lit(1)) > 1).alias("mixed"), (F.count(F.lit(1)) > anchor_runs).alias("spread"))
    marked = materialize(
        shared.join(kinds.join(mixed, "anchor"), ["anchor", "whole"]).select(
            "ref",
            "start",
            "size",
            "anchor",
            "spread",
            (F.col("copies") > 1).alias("equal"),
            (F.col("mixed") & ((F.col("copies") == 1) | (F.struct("ref", "start") == F.col("sample")))).alias("compare"),
        )
    )
    wanted = marked.where("compare").groupBy("ref").agg(F.collect_set(F.struct("start", "size", "anchor", "spread")).alias("runs"))
    compared = (
        texts.join(wanted, "ref")
        .mapInArrow(_quote_runs(length, words), QUOTES)
        .repartition("key")
        .mapInArrow(_compare_passages(length, words), "ref long, start long, stop long")
    )
    return marked.where("equal").select("ref", "start", (F.col("start") + F.col("size")).alias("stop")).union(compared)


def _cut(whole_characters: bool):
    """The bytes of each text outside its spans, and how many separate stretches went."""

    def cut(text: pa.Array, spans: pa.Array) -> pa.Array:
        data, offsets = bt.utf8_buffer(text)
        kept, counts = [], []
        for row, own in enumerate(spans):
            rest, stretches = data[offsets[row] : offsets[row + 1]], 0
            if own.is_valid:
                depth = np.zeros(len(rest) + 1, np.int64)
                np.add.at(depth, own.values.field("start").to_numpy(), 1)
                np.add.at(depth, own.values.field("stop").to_numpy(), -1)
                gone = np.cumsum(depth[:-1]) > 0
                rest = rest[~gone]
                stretches = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
            rest = rest.tobytes()
            kept.append(rest.decode(errors="ignore").encode() if whole_characters else rest)
            counts.append(stretches)
        return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(counts, pa.int64())], names=["kept", "n_spans"])

    return F.arrow_udf(cut, "struct<kept: binary, n_spans: long>")


def without_repeats(documents: DataFrame, length: int = REPEAT_BYTES, anchor: int = ANCHOR_BYTES, whole_characters: bool = False, words: int = 0) -> DataFrame:
    """Every ``row`` of ``documents`` with what is ``kept`` of its text (UTF-8) and ``n_spans``, the stretches removed.

    Every byte in a passage of ``length`` bytes that also starts elsewhere goes,
    in all its places; no copy is spared.  Null text counts as empty.  Rows with
    equal doc_id and text are separate places.  With ``whole_characters``, what
    a cut leaves of a character goes too.  With ``words``, passages of so many
    words go too, however few bytes they have.
    """
    rows = documents.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("ref"))
    text = F.coalesce("row.text", F.lit(""))
    texts = rows.select("ref", text.alias("text"))
    spans = repeated_spans(texts, length, anchor)
    if words:
        spans = spans.union(repeated_spans(texts, words, min(words, ANCHOR_WORDS), words=True))
    spans = spans.groupBy(F.col("ref").alias("_ref")).agg(F.collect_set(F.struct("start", "stop")).alias("spans"))
    cuts = rows.join(spans, F.col("ref") == F.col("_ref"), "left").select("row", _cut(whole_characters)(text, "spans").alias("cut"))
    return cuts.select("row", "cut.kept", "cut.n_spans")


def covered_bytes(spans: Column) -> Column:
    """How many bytes an array of ``(start, stop)`` covers; overlaps count once."""

    def add(state: Column, span: Column) -> Column:
        begin = F.greatest(span["start"], state["reach"])
        return F.struct((state["covered"] + F.greatest(span["stop"] - begin, F.lit(0))).alias("covered"), F.greatest(span["stop"], state["reach"]).alias("reach"))

    nothing = F.struct(F.lit(0).cast("long").alias("covered"), F.lit(0).cast("long").alias("reach"))
    return F.aggregate(F.array_sort(spans), nothing, add, lambda state: state["covered"])


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What removing repeated passages of 400 bytes leaves of every document.

    ``n_quoted`` counts the bytes in passages of 51 words that also stand
    elsewhere, which may be shorter and then stay.
    """
    documents = load_table(spark, root, "documents").select("doc_id", "text")
    kept = without_repeats(documents)
    texts = documents.select(F.xxhash64("doc_id", "text").alias("ref"), F.coalesce("text", F.lit("")).alias("text"))
    quoted = repeated_spans(texts, REPEAT_WORDS, min(REPEAT_WORDS, ANCHOR_WORDS), words=True).groupBy("ref")
    quoted = quoted.agg(covered_bytes(F.collect_set(F.struct("start", "stop"))).alias("n_quoted"))
    size = F.coalesce(F.octet_length("row.text"), F.lit(0)).cast("long")
    left = kept.select(
        F.xxhash64("row.doc_id", "row.text").alias("ref"),
        "row.doc_id",
        size.alias("n_bytes"),
        (size - F.octet_length("kept")).alias("n_removed"),
        "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
    )
    return left.join(quoted, "ref", "left").select(*left.columns[1:], F.coalesce("n_quoted", F.lit(0)).alias("n_quoted"))


def documents_without_repeats(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """``documents`` with their texts cut and n_chars counted anew.

    Passages of over 50 words go, and those of 400 bytes, which also covers
    scripts that put no spaces between words.
    A text that repeats throughout stays as an empty one; null stays null.
    """
    kept = without_repeats(documents, whole_characters=True, words=REPEAT_WORDS)
    text = F.when(F.col("row.text").isNotNull(), F.col("kept").cast("string"))
    fresh = {"text": text, "n_chars": F.length(text).cast("long")}
    return kept.select(*[fresh[c].alias(c) if c in fresh else F.col(f"row.`{c}`") for c in documents.columns])
