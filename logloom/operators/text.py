"""Word tokenizing and counting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.functions.text import split_words
from logloom.operators.keyed import sum_by_key


def tokenize(df: DataFrame, col: str = "value", keep=(), position: bool = False) -> DataFrame:
    """One row ``word`` per space-separated token of ``col``; ``keep`` columns ride along.

    With ``position`` a 1-based ``position`` of the token within its line is added.
    """
    if position:
        return df.select(*keep, F.posexplode(split_words(col)).alias("position", "word")).withColumn(
            "position", (F.col("position") + 1).cast("int")
        )
    return df.select(*keep, F.explode(split_words(col)).alias("word"))


def with_unit_count(df: DataFrame) -> DataFrame:
    """Pair each token with the count 1."""
    return df.withColumn("count", F.lit(1))


def word_count(lines: DataFrame, col: str = "value") -> DataFrame:
    """``(word, count)`` over all lines: tokens split at single spaces, summed per word."""
    return sum_by_key(with_unit_count(tokenize(lines, col)), "word", "count").withColumn(
        "count", F.col("count").cast("long")
    )
