"""Ranking consumers by their likeness to an app's audience, from positive examples alone.

Whoever sends more requests is more likely to have met any app, so each consumer
starts from the audience's share among consumers of equal activity.  Every trait
then moves that chance by how much more often, or less, its bearers are in the audience than
their activity explains.  Rare traits move it little.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.operators.models import code_tokens, known_consumers, value_token
from logloom.sources.tables import materialize

# Consumers that a share or a trait must outnumber to count for more than the average.
LEVEL_PRIOR = 5
TRAIT_PRIOR = 20


def audience_traits() -> list[Column]:
    """What describes a consumer: apps, publishers, request categories, gender and decade of birth."""
    decade = F.floor(F.col("birth_year") / 10).cast("string")
    return [
        value_token("app_id", "app="),
        value_token("publisher_id", "publisher="),
        code_tokens("request_category", "category="),
        F.when(F.col("gender").isNotNull(), F.array(F.concat(F.lit("gender="), F.upper("gender")))).otherwise(F.array().cast("array<string>")),
        F.when(decade.isNotNull(), F.array(F.concat(F.lit("decade="), decade))).otherwise(F.array().cast("array<string>")),
    ]


def widest_app(requests: DataFrame) -> str | None:
    """The app with the most distinct consumers, ties to the smallest id; null without any."""
    users = known_consumers(requests).where(F.col("app_id").isNotNull()).select("app_id", "consumer_id").distinct()
    first = users.groupBy("app_id").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "app_id").first()
    return first and first.app_id


def lookalikes(requests: DataFrame, seed_app: str) -> DataFrame:
    """``(consumer_id, score)`` of every consumer who never used ``seed_app``, between 0 and 1.

    The audience's own requests for the app teach nothing, since others have none.
    """
    of_seed = F.coalesce(F.col("app_id") == F.lit(seed_app), F.lit(False))
    rows = known_consumers(requests).withColumn("_seed", of_seed)
    members = rows.groupBy("consumer_id").agg(F.max("_seed").cast("int").alias("member"), F.count_if(~F.col("_seed")).alias("n"))
    members = materialize(members.where("n > 0").withColumn("level", F.floor(2 * F.log2("n"))))
    share = F.coalesce(F.lit(members.agg(F.avg("member")).first()[0]), F.lit(0.0))
    levels = members.groupBy("level").agg(((F.sum("member") + LEVEL_PRIOR * share) / (F.count(F.lit(1)) + LEVEL_PRIOR)).alias("chance"))
    members = members.join(F.broadcast(levels), "level").select("consumer_id", "member", "chance")  # a level per doubling and half of the busiest consumer's requests

    traits = rows.where(~F.col("_seed")).select("consumer_id", F.explode(F.concat(*audience_traits())).alias("trait")).distinct()
    traits = materialize(traits)
    weight = F.log((F.sum("member") + TRAIT_PRIOR) / (F.sum("chance") + TRAIT_PRIOR))
    weights = traits.join(members, "consumer_id").groupBy("trait").agg(weight.alias("weight"))
    moved = traits.join(weights, "trait").groupBy("consumer_id").agg(F.sum("weight").alias("weight"))
    odds = F.log(F.greatest("chance", F.lit(1e-9)) / F.greatest(1 - F.col("chance"), F.lit(1e-9))) + F.coalesce("weight", F.lit(0.0))
    others = members.where("member = 0").join(moved, "consumer_id", "left")
    return others.select("consumer_id", (1 / (1 + F.exp(-odds))).alias("score"))
