"""Secrets in text: credentials of known forms, and strings too random to be words.

Known forms are found by pattern.  A key without a known form still shows by its
characters: within a string of one character class (hex digits, or letters,
digits and the signs of base64), a window slides along and its Shannon entropy
follows from the counts of the character that enters and the one that leaves.
Strings on an allow-list, such as an alphabet in order, are as varied as keys but
harmless.

Everything is a column expression that works on one text at a time, so nothing is
shuffled and a text costs time in proportion to its length.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.sources.tables import load_table

# Kind, pattern, the group that must be long enough, and its least length.
FORMS = (
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
WINDOW = 24
# Kind, pattern of a candidate string, its characters, and the entropy in bits at which a window counts as random.
CLASSES = (
    ("random_hex", rf"[0-9A-Fa-f]{{{WINDOW},}}", "0123456789abcdefABCDEF", 3.3),
    ("random_text", rf"[0-9A-Za-z+/_=-]{{{WINDOW},}}", "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ+/_=-", 4.2),
)
# Strings that hold one of these are no secrets: characters in order, checksums of web resources, keys made for examples.
ALLOWED = r"(?i)0123456789abcdef|abcdefghijklmnop|nopqrstuvwxyz|^sha(256|384|512)-|EXAMPLE"
KINDS = [kind for kind, *_ in FORMS + CLASSES]
BLOCK = 512


def running_totals(sizes: Column) -> Column:
    """The sum of each element of a non-empty array and all before it.

    An array that grows by one element is copied each time, so totals are
    collected in blocks.
    """

    def last(totals: Column) -> Column:
        return F.element_at(totals, -1)

    def one_block(before: Column, block: Column) -> Column:
        return F.aggregate(block, F.array(before), lambda totals, size: F.array_append(totals, last(totals) + size))

    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(sizes) - 1) / BLOCK).cast("int")), lambda i: F.slice(sizes, i * BLOCK + 1, BLOCK))
    collected = F.aggregate(blocks, F.array(F.array(F.lit(0))), lambda done, block: F.array_append(done, one_block(last(last(done)), block)))
    # Each block starts with the total before it.
    return F.flatten(F.transform(F.slice(collected, 2, F.size(blocks)), lambda totals: F.slice(totals, 2, F.size(totals))))


def matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Non-overlapping matches from the left: ``start``, ``end``, and the text of ``group``, in code points."""
    found, gaps = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    ends = running_totals(F.zip_with(gaps, found, lambda gap, match: F.length(gap) + F.coalesce(F.length(match), F.lit(0))))
    parts = F.arrays_zip(found.alias("match"), F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("part"), ends.alias("end"))
    parts = F.filter(parts, lambda x: x["match"].isNotNull())  # what follows the last match
    spans = F.transform(parts, lambda x: F.struct((x["end"] - F.length(x["match"])).alias("start"), x["end"].alias("end"), x["part"].alias("value")))
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast("array<struct<start:int,end:int,value:string>>"))


def random_stretch(string: Column, characters: str, bits: float) -> Column:
    """``first`` and ``last`` window of ``string``, by their ends, whose entropy is at least ``bits``; null without one.

    A window of ``WINDOW`` characters with counts n has the entropy
    log2(WINDOW) - sum(n * log2(n)) / WINDOW, so each step only adjusts the sum
    for the character that enters and the one that leaves.
    """

    def weight(n: Column) -> Column:
        return n * F.log2(F.greatest(n, F.lit(1)))

    def slide(state: Column, step: Column) -> Column:
        entering, leaving, at = step["entering"], step["leaving"], state["at"] + 1
        count, old = F.get(state["counts"], entering), F.coalesce(F.get(state["counts"], leaving), F.lit(1))
        change = F.when(entering == leaving, 0.0).otherwise(weight(count + 1) - weight(count) + weight(old - 1) - weight(old))
        total = state["total"] + change
        counts = F.transform(state["counts"], lambda n, i: n + (i == entering).cast("int") - (i == leaving).cast("int"))
        hot = (at >= WINDOW) & (math.log2(WINDOW) - total / WINDOW >= bits)
        return F.struct(
            counts.alias("counts"),
            total.alias("total"),
            at.alias("at"),
            F.when(hot, F.coalesce(state["first"], at)).otherwise(state["first"]).alias("first"),
            F.when(hot, at).otherwise(state["last"]).alias("last"),
        )

    entering = F.transform(F.split(string, ""), lambda c: F.position(c, F.lit(characters)) - 1)
    leaving = F.concat(F.array_repeat(F.lit(-1), WINDOW), F.slice(entering, 1, F.length(string) - WINDOW))
    steps = F.zip_with(entering, leaving, lambda new, old: F.struct(new.alias("entering"), old.alias("leaving")))
    nothing = F.lit(None).cast("int")
    start = F.struct(
        F.array_repeat(F.lit(0), len(characters)).alias("counts"), F.lit(0.0).alias("total"), F.lit(0).alias("at"), nothing.alias("first"), nothing.alias("last")
    )
    return F.aggregate(steps, start, slide, lambda state: F.when(state["first"].isNotNull(), F.struct(state["first"], state["last"])))


def secrets(text: Column) -> Column:
    """Every secret in ``text`` as an array of ``(start, kind, end)``, by start and then in the order of ``KINDS``.

    Places count code points from 0, with an exclusive end.  ``kind`` is the
    place in ``KINDS``.  Spans of different kinds may overlap: a random string that a form
    already covers is reported by both.  A null or empty text has none.
    """
    text = F.coalesce(text, F.lit(""))

    def span(start: Column, kind: str, end: Column) -> Column:
        return F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"))

    kinds = []
    for kind, pattern, group, least in FORMS:
        kept = F.filter(matches(text, pattern, group), lambda x: F.length(x["value"]) >= least)
        kinds.append(F.transform(kept, lambda x: span(x["start"], kind, x["end"])))
    for kind, pattern, characters, bits in CLASSES:
        candidates = F.filter(matches(text, pattern), lambda x: ~x["value"].rlike(ALLOWED))
        judged = F.transform(candidates, lambda x: F.struct(x["start"].alias("start"), random_stretch(x["value"], characters, bits).alias("hot")))
        random = F.filter(judged, lambda x: x["hot"].isNotNull())
        kinds.append(F.transform(random, lambda x: span(x["start"] + x["hot"]["first"] - WINDOW, kind, x["start"] + x["hot"]["last"])))
    return F.array_sort(F.concat(*kinds))


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.get(names, x["kind"]), x["start"], x["end"])), ",")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """The secrets of every document: how many of each known form, a digest of those, and all spans."""
    found = load_table(spark, root, "documents").select("doc_id", secrets(F.col("text")).alias("spans"))
    of_kind = [F.size(F.filter("spans", lambda x: x["kind"] == i)).cast("long").alias(f"n_{kind}") for i, (kind, *_) in enumerate(FORMS)]
    known = F.filter("spans", lambda x: x["kind"] < len(FORMS))
    return found.select("doc_id", *of_kind, F.sha2(spans_text(known), 256).alias("base_sha256"), spans_text(F.col("spans")).alias("spans"))
