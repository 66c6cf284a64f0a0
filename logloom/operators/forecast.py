"""Forecasts of daily counts per key that add up to the forecast of the total.

A key's level is its recent average once the days of the week are evened out.
Its own pattern over the week counts as far as its rows bear it out; small
keys follow the common one.  At last each day is scaled so that all keys add up
to what the totals alone foretell.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Days after which a day counts half as much.
HALF_LIFE = 7
# Rows of a key on one weekday at which its own pattern counts as much as the common one.
OWN_PATTERN_ROWS = 100


def forecast_counts(counts: DataFrame, key: str, day: str, count: str, days: int = 7) -> DataFrame:
    """``(key, day, expected)`` for the ``days`` days after the last one in ``counts``.

    ``counts`` has one row per key and day with rows, and also names days on which
    only the null key has some; a day without any row was not observed, and a key missing
    on an observed day had none.  The null key itself is not forecast.
    """
    weekday = F.weekday(day)
    known = F.when(F.col(key).isNotNull(), F.col(count)).otherwise(0)
    totals = counts.groupBy(day).agg(F.sum(known).alias("total"))  # as many rows as days
    last = totals.agg(F.max(day)).first()[0]
    weight: Column = F.pow(F.lit(0.5), F.date_diff(F.lit(last), F.col(day)) / HALF_LIFE)
    totals = totals.select(day, "total", weekday.alias("weekday"), weight.alias("recency"))
    mean = totals.agg(F.avg("total")).first()[0]
    if not mean:
        return counts.select(key, day, F.col(count).cast("double").alias("expected")).limit(0)
    pattern = totals.groupBy("weekday").agg((F.avg("total") / mean).alias("usual"), F.count(F.lit(1)).alias("seen"))
    # A weekday on which nothing came at all says nothing about a key's level.
    seen = totals.join(F.broadcast(pattern), "weekday").where("usual > 0")
    recency = seen.agg(F.sum("recency")).first()[0]

    rows = counts.where(F.col(key).isNotNull()).join(F.broadcast(seen.select(day, "weekday", "usual", "recency")), day)
    own_days = F.collect_list(F.struct("weekday", count))
    keys = rows.groupBy(key).agg((F.sum(F.col(count) / F.col("usual") * F.col("recency")) / recency).alias("level"), own_days.alias("own"))

    ahead = F.explode(F.transform(F.sequence(F.lit(1), F.lit(days)), lambda i: F.date_add(F.lit(last), i))).alias(day)
    coming = counts.sparkSession.range(1).select(ahead).withColumn("weekday", weekday).join(pattern, "weekday", "left").fillna({"usual": 1.0, "seen": 0})
    came = F.aggregate("own", F.lit(0).cast("long"), lambda s, x: s + F.when(x["weekday"] == F.col("weekday"), x[count]).otherwise(0))
    expected = F.col("level") * F.col("usual")
    prior = F.lit(OWN_PATTERN_ROWS)
    future = keys.join(F.broadcast(coming)).withColumn("expected", expected * (came + prior) / (expected * F.col("seen") + prior))
    level = seen.agg(F.sum(F.col("total") / F.col("usual") * F.col("recency")) / recency).first()[0]
    scale = future.groupBy(day).agg(F.try_divide(level * F.first("usual"), F.sum("expected")).alias("scale"))
    return future.join(F.broadcast(scale), day).select(key, day, F.coalesce(F.col("expected") * F.col("scale"), F.lit(0.0)).alias("expected"))
