import os

import pytest
from pyspark.sql import functions as F

from logloom.operators import bots, models
from logloom.plans import models as model_jobs
from logloom.plans.reduction import reduce_requests
from tests.conftest import data_root


def _split(df, key):
    held = F.pmod(F.xxhash64(F.col(key)), F.lit(5)) == 0
    return df.where(~held), df.where(held)


def test_gender_held_out_accuracy(spark):
    root = os.path.join(data_root(), "sf0.1")
    requests = spark.read.parquet(f"{root}/ad_requests.parquet")
    bags = models.consumer_bags(requests, model_jobs._categories(spark, root, requests))
    labels = model_jobs.consumer_labels(requests)
    known = labels.where(F.col("gender").isNotNull())
    train, held = _split(known, "consumer_id")
    hidden = labels.join(held.select("consumer_id"), "consumer_id", "left_anti").unionByName(
        held.withColumn("gender", F.lit(None).cast("string"))
    ).join(labels.where(F.col("gender").isNull()).select("consumer_id"), "consumer_id", "left_anti")
    pred = models.predict_gender(bags, hidden)
    scored = pred.join(held.select("consumer_id", "gender"), "consumer_id")
    acc = scored.agg(F.avg((F.col("predicted_gender") == F.col("gender")).cast("double"))).first()[0]
    assert scored.count() == held.count()
    assert acc >= 0.65, acc


def test_gender_output_shape(spark):
    root = os.path.join(data_root(), "sf0.01")
    out = model_jobs.predict_consumer_gender(spark, root)
    requests = spark.read.parquet(f"{root}/ad_requests.parquet")
    labels = model_jobs.consumer_labels(requests)
    assert out.count() == labels.where(F.col("gender").isNull()).count()
    bad = out.where(~F.col("predicted_gender").isin("M", "F") | (F.col("p_male") < 0) | (F.col("p_male") > 1)
                    | ((F.col("p_male") >= 0.5) != (F.col("predicted_gender") == "M")))
    assert bad.count() == 0


def test_category_held_out_accuracy(spark):
    root = os.path.join(data_root(), "sf0.1")
    requests = spark.read.parquet(f"{root}/ad_requests.parquet")
    meta = spark.read.parquet(f"{root}/request_metadata.parquet")
    reduced = reduce_requests(requests, meta, carry=("request_category",))
    ids = reduced.where(F.col("iab_category").isNotNull() & F.col("request_id").isNotNull()).select("request_id").distinct()
    _, held = _split(ids, "request_id")
    truth = (
        reduced.join(held, "request_id")
        .where(F.col("iab_category").isNotNull())
        .groupBy("request_id")
        .agg(F.min(models.top_level_category("iab_category")).alias("truth"))
    )
    masked = reduced.join(held.withColumn("h", F.lit(True)), "request_id", "left").withColumn(
        "iab_category", F.when(F.col("h").isNull(), F.col("iab_category"))
    ).drop("h")
    pred = models.predict_category(masked).join(truth, "request_id")
    acc = pred.agg(F.avg((F.col("predicted_category") == F.col("truth")).cast("double"))).first()[0]
    assert acc >= 0.6, acc


def test_missing_category_rows(spark):
    root = os.path.join(data_root(), "sf0.01")
    out = model_jobs.predict_missing_category(spark, root)
    assert out.select("request_id").distinct().count() == out.count() > 0


@pytest.mark.parametrize("job", [model_jobs.predict_birth_decade, model_jobs.cluster_home_locations,
                                 model_jobs.consumer_segments, model_jobs.detect_bot_consumers])
def test_model_jobs_run(spark, job):
    root = os.path.join(data_root(), "sf0.01")
    out = job(spark, root)
    assert out.count() > 0
    assert out.select("consumer_id").distinct().count() == out.count()


def test_bot_flags_on_made_up_timing(spark):
    # Made-up consumers: "metronome" requests every 10 s, "burst" sends 6 in one second, "human" is irregular.
    rows = [("metronome", f"2024-01-01 00:{i // 6:02d}:{(i % 6) * 10:02d}.000 +0000") for i in range(60)]
    rows += [("burst", "2024-01-01 00:00:01.000 +0000")] * 6
    rows += [("human", f"2024-01-01 {h:02d}:{m:02d}:00.000 +0000") for h, m in [(1, 3), (1, 9), (2, 40), (5, 2), (9, 59)]]
    df = spark.createDataFrame(rows, "consumer_id string, request_time string")
    got = {r.consumer_id: (r.is_bot, r.reasons) for r in bots.flag_bots(bots.timing_profile(df)).collect()}
    assert got["metronome"] == (True, "rhythm")
    assert got["burst"][0] and "burst" in got["burst"][1]
    assert got["human"] == (False, "")
