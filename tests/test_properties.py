"""Property checks with generated inputs."""

import datetime
import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from logloom.functions.time import epoch_seconds
from logloom.operators.keyed import drop_heavy_keys
from logloom.operators.text import word_count
from logloom.plans.reduction import reduce_requests_tables
from tests.conftest import data_root

ZONES = st.sampled_from(["Z", "UTC", "GMT", "+0000", "-0700", "+05:30", "-03:00", "GMT-04:00", "GMT+09:30", "+1345"])
INSTANTS = st.datetimes(min_value=datetime.datetime(1971, 1, 1), max_value=datetime.datetime(2099, 12, 31))


def _offset_minutes(zone):
    if zone in ("Z", "UTC", "GMT"):
        return 0
    z = zone[3:] if zone.startswith("GMT") else zone
    sign = -1 if z[0] == "-" else 1
    digits = z[1:].replace(":", "")
    return sign * (int(digits[:2]) * 60 + int(digits[2:]))


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(INSTANTS, ZONES), min_size=1, max_size=30))
def test_epoch_seconds_matches_python(spark, values):
    rows = [(wall.strftime("%Y-%m-%d %H:%M:%S.") + f"{wall.microsecond // 1000:03d} {zone}",) for wall, zone in values]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(epoch_seconds("s")).collect()]
    expected = [
        int(wall.replace(microsecond=0, tzinfo=datetime.timezone.utc).timestamp()) - 60 * _offset_minutes(zone)
        for wall, zone in values
    ]
    assert got == expected


TEXT = st.text(alphabet=st.sampled_from(["a", "B", " ", "\t", "é", "'", '"', "\\", "x"]), max_size=12)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(TEXT, min_size=1, max_size=25), st.integers(min_value=1, max_value=7))
def test_word_count_totals_and_partitioning(spark, lines, parts):
    df = spark.createDataFrame([(line,) for line in lines], "value string")
    counts = {r.word: r["count"] for r in word_count(df.repartition(parts)).collect()}
    assert sum(counts.values()) == sum(line.count(" ") for line in lines) + len(lines)
    expected = {}
    for line in lines:
        for w in line.split(" "):
            expected[w] = expected.get(w, 0) + 1
    assert counts == expected


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.sampled_from(["a", "b", "c", None]), max_size=40), st.integers(min_value=0, max_value=5))
def test_drop_heavy_keys_is_exact_and_idempotent(spark, keys, limit):
    df = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "k string, i int")
    once = drop_heavy_keys(df, "k", limit)
    twice = drop_heavy_keys(once, "k", limit)
    counts = {k: keys.count(k) for k in set(keys) if k is not None}
    expected = sorted(i for i, k in enumerate(keys) if k is None or counts[k] <= limit)
    assert sorted(r.i for r in once.collect()) == expected
    assert sorted(r.i for r in twice.collect()) == expected


def test_reduction_independent_of_zone_and_partitions(spark):
    root = os.path.join(data_root(), "odd")
    base = sorted(map(repr, reduce_requests_tables(spark, root).collect()))
    zone, parts = spark.conf.get("spark.sql.session.timeZone"), spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        assert sorted(map(repr, reduce_requests_tables(spark, root).collect())) == base
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
        spark.conf.set("spark.sql.shuffle.partitions", parts)
