"""Forecasts, lookalike audiences and shared audiences, held against withheld or exact figures."""

import datetime
import os
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from logloom.operators.forecast import forecast_counts
from logloom.operators.lookalike import lookalikes, widest_app
from logloom.operators.models import known_consumers
from logloom.operators.sketches import common_members
from logloom.plans import audiences, sketches, traffic
from tests.conftest import table_dir

COUNTS = "app_id string, log_day date, requests long"


def requests_of(spark, folder):
    return spark.read.parquet(os.path.join(table_dir(folder), "ad_requests.parquet"))


def test_forecast_of_a_withheld_week(spark):
    requests = requests_of(spark, "sf0.1")
    last = requests.agg(F.max("log_day")).first()[0] - datetime.timedelta(days=7)
    actual = {(r.app_id, r.log_day): r["count"] for r in requests.where((F.col("log_day") > last) & F.col("app_id").isNotNull()).groupBy("app_id", "log_day").count().collect()}
    rows = traffic.forecast_app_requests(requests.where(F.col("log_day") <= last)).collect()
    expected = {(r.app_id, r.log_day): r.expected_requests for r in rows}
    assert len(expected) == len(rows) == 7 * len({app for app, _ in expected}) and min(expected.values()) >= 0
    for i in range(1, 8):
        day = last + datetime.timedelta(days=i)
        total = sum(n for (_, d), n in actual.items() if d == day)
        assert abs(sum(n for (_, d), n in expected.items() if d == day) - total) <= 0.1 * total
    weeks = {app: sum(n for (a, _), n in actual.items() if a == app) for app, _ in actual}
    large = [app for app, n in weeks.items() if n >= 200]
    assert large
    for app in large:
        assert abs(sum(n for (a, _), n in expected.items() if a == app) - weeks[app]) <= 0.4 * weeks[app]


def test_forecast_of_steady_weeks_repeats_them(spark):
    first = datetime.date(2026, 3, 2)
    rows = [("a", first + datetime.timedelta(days=i), 2000 if i % 7 < 5 else 4000) for i in range(14)]
    rows += [("b", d, n // 2) for _, d, n in rows] + [(None, first, 99)]
    found = forecast_counts(spark.createDataFrame(rows, COUNTS), "app_id", "log_day", "requests").collect()
    assert len(found) == 14
    for r in found:
        usual = (2000 if r.log_day.weekday() < 5 else 4000) * (1 if r.app_id == "a" else 0.5)
        assert r.expected == pytest.approx(usual, rel=1e-6)


def test_forecast_of_odd_counts(spark):
    day = datetime.date(2026, 3, 2)
    assert forecast_counts(spark.createDataFrame([], COUNTS), "app_id", "log_day", "requests").count() == 0
    assert forecast_counts(spark.createDataFrame([(None, day, 5)], COUNTS), "app_id", "log_day", "requests").count() == 0
    # The log's last day has no row of an app; the week after it follows all the same.
    found = forecast_counts(spark.createDataFrame([("a", day, 7), (None, day + datetime.timedelta(days=1), 5)], COUNTS), "app_id", "log_day", "requests").collect()
    assert sorted(r.log_day for r in found) == [day + datetime.timedelta(days=i) for i in range(2, 9)]


def test_withheld_audience_scores_above_others(spark):
    requests = requests_of(spark, "sf0.1")
    seed = widest_app(requests)
    of_seed = F.coalesce(F.col("app_id") == seed, F.lit(False))
    held = known_consumers(requests).where(of_seed & (F.pmod(F.xxhash64("consumer_id"), F.lit(5)) == 2)).select("consumer_id").distinct()
    hidden = requests.where(~of_seed).unionByName(requests.where(of_seed).join(held, "consumer_id", "left_anti"))
    scored = lookalikes(hidden, seed).join(held.withColumn("held", F.lit(True)), "consumer_id", "left").toPandas()
    member, rank = scored.held.notna(), scored.score.rank()
    wins = (rank[member].sum() - member.sum() * (member.sum() + 1) / 2) / (member.sum() * (~member).sum())
    assert member.sum() > 100 and scored.score.between(0, 1).all()
    assert wins >= 0.7, wins


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_everyone_outside_the_audience_is_scored_once(spark, folder):
    requests = requests_of(spark, folder)
    seed = widest_app(requests)
    users = {(r.consumer_id, r.app_id) for r in known_consumers(requests).select("consumer_id", "app_id").collect()}
    audience = {c for c, app in users if app == seed}
    scored = [r.consumer_id for r in audiences.lookalike_consumers(spark, table_dir(folder)).collect()]
    assert sorted(scored) == sorted({c for c, _ in users} - audience)
    assert lookalikes(requests.limit(0), "a").count() == 0 and widest_app(requests.limit(0)) is None


@pytest.mark.parametrize("folder, entries", [("sf0.01", 15), ("sf0.1", 15), ("odd", 15), ("sf0.1", 11)])
def test_common_members_against_exact_counts(spark, folder, entries):
    rows = known_consumers(requests_of(spark, folder)).select("app_id", "consumer_id").distinct().collect()
    total, users = len({r.consumer_id for r in rows}), {}
    for r in rows:
        if r.app_id is not None:
            users.setdefault(r.app_id, set()).add(r.consumer_id)
    exact = {(a, b): len(users[a] & users[b]) for a, b in combinations(sorted(x for x in users if len(users[x]) >= 0.01 * total), 2)}
    frame = known_consumers(requests_of(spark, folder)).select("app_id", "consumer_id")
    found = {(r.set_a, r.set_b): r.est_common for r in common_members(frame, "app_id", "consumer_id", log_entries=entries).collect()}
    slack = 0.005 if entries == 15 else 0.01  # fewer entries than consumers make real estimates
    assert {p for p, n in exact.items() if n >= (0.015 + slack) * total} <= found.keys()
    for pair, estimate in found.items():
        assert exact[pair] >= (0.015 - slack) * total and abs(estimate - exact[pair]) <= max(slack * total, 0.1 * exact[pair])


def test_pairs_of_an_empty_log(spark):
    frame = spark.createDataFrame([], "app_id string, consumer_id string")
    assert common_members(frame, "app_id", "consumer_id").count() == 0
    assert sketches.consumer_app_pairs_approx(spark, table_dir("sf0.001")).columns == ["app_a", "app_b", "est_consumers"]
