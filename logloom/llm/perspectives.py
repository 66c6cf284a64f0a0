"""Dialogues rendered from the perspective of each of their speakers.

A dialogue of several parties gives one training sample per party.  That
speaker's turns become the assistant's, and only they are trained on; everyone
else is a user with a name.  System turns stay what they are.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logloom.sources.tables import load_table

SYSTEM = "system"
NAMELESS = "unknown"
# Turns in one sample; a longer dialogue goes on in further parts, so that none outgrows a row.
PART_TURNS = 512
TURN_END = "<|end|>\n"


def _plain(text: Column) -> Column:
    """Text that can't be taken for a marker of the template."""
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|"), F.lit("< |"))


def with_parts(said: DataFrame, part_turns: int) -> DataFrame:
    """``said`` with ``part``, which numbers stretches of about ``part_turns`` turns of a dialogue.

    Turns are counted per number, and the counts before a number place its turns.  A
    number that more than ``part_turns`` turns bear is dealt out at random, so no part
    holds more than about twice as many.
    """
    counts = said.groupBy("conv_id", "turn").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("conv_id").orderBy("turn").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(F.col("conv_id").alias("_conv"), F.col("turn").alias("_turn"), "n", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    place = F.col("before") + F.when(F.col("n") > part_turns, F.floor(F.col("n") * F.col("draw"))).otherwise(0)
    same = F.col("conv_id").eqNullSafe(F.col("_conv")) & F.col("turn").eqNullSafe(F.col("_turn"))
    return said.join(counts, same).withColumn("part", F.floor(place / part_turns)).select(*said.columns, "part")


def rotate(turns: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """One row per dialogue, part and speaker in it: conv_id, speaker, part, text, trained.

    ``turns`` has conv_id, turn, role and text; other columns are ignored.
    ``trained`` lists the stretches of ``text`` (start and stop in characters)
    that the speaker said, each with its end marker.  Turns come by number, and
    those with equal numbers by role and text; repeated rows stay.  A null role
    is a speaker called unknown, a null text an empty turn, a null turn number
    comes first, and rows without conv_id form one dialogue.  A long dialogue goes
    on in further parts, each led by its first system turn.  A part
    of system turns alone gives no sample.
    """
    said = turns.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(NAMELESS)).alias("role"), _plain(F.col("text")).alias("said"), F.rand(7).alias("draw")
    )
    lines = F.array_sort(F.collect_list(F.struct("turn", "role", "said"))).alias("lines")
    parts = with_parts(said, part_turns).groupBy("conv_id", "part").agg(lines)
    opening = said.where(F.col("role") == SYSTEM).groupBy(F.col("conv_id").alias("_conv")).agg(F.min(F.struct("turn", "role", "said")).alias("opening"))
    parts = parts.join(opening, F.col("conv_id").eqNullSafe(F.col("_conv")), "left")
    led = F.when((F.col("part") > 0) & F.col("opening").isNotNull(), F.concat(F.array("opening"), "lines")).otherwise(F.col("lines"))
    speakers = F.array_distinct(F.transform(F.filter("lines", lambda x: x["role"] != SYSTEM), lambda x: x["role"]))

    def head(role: Column, speaker: Column) -> Column:
        named = F.concat(F.lit("<|user|>"), _plain(role), F.lit(": "))
        return F.when(role == speaker, "<|assistant|>").when(role == SYSTEM, "<|system|>").otherwise(named)

    seen = parts.select("conv_id", "part", led.alias("lines"), F.explode(speakers).alias("speaker"))
    marked = F.transform("lines", lambda x: F.struct(head(x["role"], F.col("speaker")).alias("head"), x["said"].alias("said"), (x["role"] == F.col("speaker")).alias("own")))
    parts = seen.select("conv_id", "speaker", "part", marked.alias("lines"))

    def add(state: Column, line: Column) -> Column:
        start = state["at"] + F.length(line["head"])
        stop = start + F.length(line["said"]) + len(TURN_END)
        span = F.array(F.struct(start.alias("start"), stop.alias("stop")))
        return F.struct(stop.alias("at"), F.when(line["own"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start: int, stop: int>>").alias("spans"))
    return parts.select(
        "conv_id",
        "speaker",
        "part",
        F.array_join(F.transform("lines", lambda x: F.concat(x["head"], x["said"], F.lit(TURN_END))), "").alias("text"),
        F.aggregate("lines", nothing, add, lambda state: state["spans"]).alias("trained"),
    )


def speaker_perspectives(spark: SparkSession, root: str) -> DataFrame:
    """Every conversation as each of its speakers would have it."""
    return rotate(load_table(spark, root, "conversations"))
