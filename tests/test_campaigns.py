"""Choosing apps, segment changes and late categories by hand and by brute force."""

import datetime
import os

from pyspark.sql import functions as F

from logloom.plans import backfill, campaigns, daily, sharing
from logloom.plans.audiences import SHARED_ID
from tests.conftest import data_root, rows_of


def brute_apps(pairs, limit):
    people = {c for c, _ in pairs if c not in (None, SHARED_ID)}
    users = {a: {c for c, b in pairs if b == a and c in people} for a in {a for _, a in pairs} - {None}}
    reached, result = set(), []
    while len(result) < limit:
        added, app = max(((len(u - reached), a) for a, u in users.items()), key=lambda x: (x[0], [-b for b in x[1].encode()] + [1]), default=(0, ""))
        if not added:
            break
        reached |= users[app]
        result.append((len(result) + 1, app, added, len(reached), len(reached) / len(people)))
    return result


def test_apps_for_reach(spark):
    for scale in ("sf0.001", "odd"):
        requests = spark.read.parquet(os.path.join(data_root(), scale, "ad_requests.parquet"))
        pairs = set(rows_of(requests.select("consumer_id", "app_id").distinct()))
        assert rows_of(campaigns.apps_for_reach(requests)) == brute_apps(pairs, 20)
    assert campaigns.apps_for_reach(requests.limit(0)).count() == 0


def test_segment_changes_by_hand(spark):
    day = lambda n: datetime.date(2024, 1, n)
    # Made-up days on which one consumer asks for ads of one category: a pause of seven days keeps them in.
    rows = [("sport", "a", day(n)) for n in (1, 1, 8, 16)] + [(None, "a", day(2)), ("sport", None, day(2)), ("sport", SHARED_ID, day(2))]
    got = campaigns.segment_changes(spark.createDataFrame(rows, "iab_category string, consumer_id string, log_day date"), day(22))
    assert sorted(rows_of(got.select("log_day", "change"))) == [(day(1), "enter"), (day(15), "leave"), (day(16), "enter")]


def test_late_categories_are_filled_once(spark, workdir):
    day = lambda n: datetime.date(2024, 1, n)
    # Made-up stored rows: request, category, day.
    stored = [("r1", None, day(1)), ("r1", None, day(1)), ("r2", "news", day(1)), ("r3", None, day(2)), (None, None, day(1)), ("r1", None, day(3))]
    wanted = {"request_id": 0, "iab_category": 1, "log_day": 2}
    empty = spark.createDataFrame([], daily.DAY_REDUCED_SCHEMA)
    frame = spark.createDataFrame([tuple(r[wanted[c]] if c in wanted else None for c in empty.columns) for r in stored], daily.DAY_REDUCED_SCHEMA)
    frame.write.partitionBy("log_day").parquet(f"{workdir}/out")
    late = [("r1", "old", day(1)), ("r1", None, day(2)), ("r1", "x", day(3)), ("r1", "y", day(3)), ("r1", "z", day(4)), ("r2", "x", day(2)), (None, "x", day(2)), ("r3", "x", day(2))]
    metadata = spark.createDataFrame(late, "request_id string, iab_category string, log_day date")
    assert sorted(backfill.backfill_categories(spark, f"{workdir}/out", metadata)) == [day(1), day(3)]
    got = rows_of(daily.read_reduced(spark, f"{workdir}/out").select("request_id", "iab_category", F.dayofmonth("log_day")))
    expected = [("r1", "x", 1), ("r1", "y", 1)] * 2 + [("r2", "news", 1), ("r3", None, 2), (None, None, 1), ("r1", "z", 3)]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    assert backfill.backfill_categories(spark, f"{workdir}/out", metadata) == []


def test_rare_groups_are_widened_or_withheld(spark):
    schema = "log_day date, gender string, birth_year int, latitude double, longitude double, consumer_id string, app_id string, iab_category string"
    # Made-up rows: three men in one cell, two in a neighbouring one, one far off, and a woman alone.
    places = [("m ", 5.5, 5.5, x) for x in "abc"] + [("M", 6.5, 5.5, x) for x in "de"] + [("M", 60.0, 5.5, x) for x in "fA"] + [("F", 5.5, 5.5, "g"), ("M", 6.5, 5.5, None)]
    rows = spark.createDataFrame([(None, g, 1985, a, b, c, "app", None) for g, a, b, c in places], schema)
    count = lambda k: {tuple(r)[:-1]: r[-1] for r in sharing.anonymous_rows(rows, k).groupBy("gender", "cell_degrees", "cell_lat", "cell_lon").count().collect()}
    assert count(3) == {("M", 1, 5, 5): 3, ("M", None, None, None): 5}
    assert count(2) == {("M", 1, 5, 5): 3, ("M", 1, 6, 5): 3, ("M", 1, 60, 5): 2}
    assert count(5) == {("M", 10, 0, 0): 6}
    assert count(6) == {("M", None, None, None): 8} and count(7) == {}
