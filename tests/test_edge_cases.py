"""Hand-built inputs with answers derived by hand."""

import pytest
from pyspark.sql import functions as F

from logloom.functions.text import python_tuple_text, split_lines, split_text_words, split_words
from logloom.functions.time import epoch_seconds, zone_offset_minutes
from logloom.operators.keyed import count_by_key, drop_heavy_keys, heavy_keys
from logloom.operators.layout import cached, spread_narrow_input
from logloom.operators.text import word_count
from logloom.plans.reduction import reduce_requests
from logloom.schemas import METADATA_SCHEMA, REQUEST_SCHEMA

BASE = "2024-01-01 12:00:00.999 "


@pytest.mark.parametrize(
    "suffix,expected",
    [
        ("+0000", 1704110400),
        ("UTC", 1704110400),
        ("GMT", 1704110400),
        ("Z", 1704110400),
        ("-0700", 1704135600),
        ("-07:00", 1704135600),
        ("GMT-07:00", 1704135600),
        ("+0530", 1704090600),
        ("+05:30", 1704090600),
        ("GMT+05:30", 1704090600),
    ],
)
def test_epoch_seconds_zone_spellings(spark, suffix, expected):
    df = spark.createDataFrame([(BASE + suffix,)], "s string")
    assert df.select(epoch_seconds("s")).first()[0] == expected


@pytest.mark.parametrize(
    "text",
    [
        "2024-01-01 12:00:00.999",
        "2024-01-01 12:00:00 +0000",
        "2024-01-01 12:00:00.999999 +0000",
        "2024-02-30 12:00:00.999 +0000",
        "2026-13-01 10:00:00.000 +0000",
        "junk",
        "null",
        "N/A",
        "1704110400",
        "",
        None,
        "2024-01-01 12:00:00.999 PST",
        "2024-01-01 12:00:00.999 +0000 ",
        "2024-01-01 12:00:00.999  +0000",
    ],
)
def test_epoch_seconds_rejects_to_null(spark, text):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(epoch_seconds("s")).first()[0] is None


def test_epoch_seconds_ignores_session_zone(spark):
    df = spark.createDataFrame([(BASE + "-0700",)], "s string")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert df.select(epoch_seconds("s")).first()[0] == 1704135600
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_zone_offset_minutes(spark):
    rows = [(BASE + z,) for z in ["Z", "UTC", "-05:00", "+0530", "GMT-04:00", "-0700"]] + [("bad",)]
    df = spark.createDataFrame(rows, "s string")
    got = [r[0] for r in df.select(zone_offset_minutes("s")).collect()]
    assert got == [0, 0, -300, 330, -240, -420, None]


def _request_rows(spark, rows):
    """Build requests with only the reduction's columns set; the rest are null."""
    names = [f.name for f in REQUEST_SCHEMA.fields]
    full = []
    for r in rows:
        d = dict.fromkeys(names)
        d.update(r)
        full.append(tuple(d[n] for n in names))
    return spark.createDataFrame(full, REQUEST_SCHEMA)


T0 = "2024-01-01 12:00"


def test_reduction_hand_case(spark):
    # Invented requests covering the limit boundary, filtering and nulls.
    spec = [
        ("q01", "hot", 4, 150, T0 + ":00.000 +0000"),
        ("q02", "hot", 4, 150, T0 + ":01.000 +0000"),
        ("q03", "hot", 4, 150, "bad"),
        ("q04", "edge", 4, 150, T0 + ":00.999 -0700"),
        ("q05", "edge", 4, 150, T0 + ":30.000 +0530"),
        ("q06", "edge", 3, 150, T0 + ":00.000 +0000"),
        ("q07", "edge", 4, 100, T0 + ":00.000 +0000"),
        ("q08", "edge", None, 150, T0 + ":00.000 +0000"),
        ("q09", None, 4, 150, T0 + ":00.000 +0000"),
        ("q10", None, 4, 150, T0 + ":01.000 +0000"),
        ("q11", None, 4, 150, T0 + ":02.000 +0000"),
        ("q12", "solo", 4, 150, "bad"),
        (None, "solo", 4, 150, T0 + ":00.000 +0000"),
    ]
    requests = _request_rows(
        spark,
        [
            dict(request_id=a, consumer_id=b, request_source=c, consumer_id_method=d, request_time=e)
            for a, b, c, d, e in spec
        ],
    )
    meta = spark.createDataFrame(
        [(None, k, None, None, v) for k, v in
         [("q01", "IAB1"), ("q04", "IAB2"), ("q04", "IAB3"), ("q09", "IAB4"), ("q99", "IAB5"), (None, "IAB6")]],
        METADATA_SCHEMA,
    )
    out = reduce_requests(requests, meta, max_count=2)
    got = sorted(
        ((r.consumer_id or "", r.time_stamp or 0, r.request_id or "", r.iab_category or "")
         for r in out.collect())
    )
    expected = sorted(
        [
            ("", 1704110400, "q09", "IAB4"),
            ("", 1704110401, "q10", ""),
            ("", 1704110402, "q11", ""),
            ("edge", 1704090630, "q05", ""),
            ("edge", 1704135600, "q04", "IAB2"),
            ("edge", 1704135600, "q04", "IAB3"),
            ("solo", 0, "q12", ""),
            ("solo", 1704110400, "", ""),
        ]
    )
    assert got == expected
    assert out.columns[0] == "time_stamp" and out.columns[-1] == "iab_category"


def test_counts_and_heavy_keys(spark):
    df = spark.createDataFrame([("a",), ("a",), ("a",), ("b",), (None,), (None,)], "k string")
    counts = {r.k: r.k_count for r in count_by_key(df, "k").collect()}
    assert counts == {"a": 3, "b": 1, None: 0}
    assert [r.k for r in heavy_keys(df, "k", 2).collect()] == ["a"]
    kept = sorted((r.k or "") for r in drop_heavy_keys(df, "k", 2).collect())
    assert kept == ["", "", "b"]
    assert sorted((r.k or "") for r in drop_heavy_keys(df, "k", 3).collect()) == ["", "", "a", "a", "a", "b"]


def test_drop_heavy_keys_shuffled_path_matches_broadcast(spark):
    df = spark.range(0, 2000).select((F.col("id") % 7).cast("string").alias("k"), "id")
    a = drop_heavy_keys(df, "k", 285, broadcast_max_keys=0)
    b = drop_heavy_keys(df, "k", 285)
    assert sorted(a.collect()) == sorted(b.collect())
    assert a.count() == 2000 - 286 * 5  # keys 0-4 hold 286 rows, 5 and 6 hold 285


def test_word_count_rules(spark):
    # Lines as a reader delivers them from the bytes of a small made-up file.
    lines = spark.createDataFrame([("a  b ",), ("",), ("A\ta a.",), ("it's �",), (" a",)], "value string")
    counts = {r.word: r["count"] for r in word_count(lines).collect()}
    assert counts == {"": 4, "a": 2, "b": 1, "A\ta": 1, "a.": 1, "it's": 1, "�": 1}


def test_python_tuple_text(spark):
    df = spark.createDataFrame(
        [("", 4), ("a", 2), ("it's", 1), ("A\ta", 1), ('say "hi"', 1), ("it's \"x\"", 1), ("back\\slash", 3), ("é😀", 1)],
        "word string, count long",
    )
    got = [r[0] for r in df.select(python_tuple_text("word", "count")).collect()]
    assert got == [str((w, c)) for w, c in [("", 4), ("a", 2), ("it's", 1), ("A\ta", 1), ('say "hi"', 1),
                                              ("it's \"x\"", 1), ("back\\slash", 3), ("é😀", 1)]]


def test_split_lines(spark):
    df = spark.createDataFrame([("a\r\nb\rc\nd\n",), ("",)], "t string")
    got = [r[0] for r in df.select(split_lines("t")).collect()]
    assert got == [["a", "b", "c", "d", ""], [""]]


def test_split_text_words_equals_lines_then_words(spark):
    # Made-up texts covering every line break, doubled and edge spaces, and empty lines.
    texts = ["a b\nc", "a\n\nb", "a \r\nb\r c\n", "", "  x\t y  ", "\r\n\r\n", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    one = [r[0] for r in df.select(split_text_words("t")).collect()]
    two = [
        None if r[0] is None else [w for line in r[0] for w in line]
        for r in df.select(F.transform(split_lines("t"), lambda x: split_words(x))).collect()
    ]
    assert one == two


def test_cached_releases_on_exit(spark):
    df = spark.range(10)
    with cached(df) as kept:
        assert kept.is_cached and kept.count() == 10
    assert not df.is_cached


def test_only_narrow_input_is_spread(spark):
    assert spread_narrow_input(spark.range(1000).coalesce(1), min_partitions=4).rdd.getNumPartitions() == 4
    assert spread_narrow_input(spark.range(1000).repartition(6), min_partitions=4).rdd.getNumPartitions() == 6
