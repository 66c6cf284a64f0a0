"""Reports whose output is bounded rather than fixed, checked against brute force."""

import bisect
import os
from collections import Counter

from logloom.plans import consumers, traffic, words
from logloom.schemas import REQUEST_CORE_COLUMNS
from tests.conftest import data_root, rows_of


def _requests(spark, root, cols):
    return rows_of(spark.read.parquet(f"{root}/ad_requests.parquet").select(*cols))


def test_quantiles_within_rank_tolerance(spark):
    root = os.path.join(data_root(), "sf0.01")
    by_day = {}
    for day, v in _requests(spark, root, ["log_day", "total_ad_serve_time"]):
        if v is not None:
            by_day.setdefault(day, []).append(v)
    got = rows_of(traffic.approx_serve_time_quantiles(spark, root))
    assert {r[0] for r in got} == set(by_day)
    for day, n, *qs in got:
        values = sorted(by_day[day])
        assert n == len(values)
        for q, v in zip([0.5, 0.9, 0.99], qs):
            lo, hi = bisect.bisect_left(values, v) + 1, bisect.bisect_right(values, v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (day, q, v)


def test_sample_counts_and_membership(spark):
    root = os.path.join(data_root(), "odd")
    rows = _requests(spark, root, REQUEST_CORE_COLUMNS)
    ci = REQUEST_CORE_COLUMNS.index("consumer_id")
    pool = Counter(rows)
    per = Counter(r[ci] for r in rows if r[ci] is not None)
    got = rows_of(consumers.sample_requests_by_consumer(spark, root, k=5))
    assert Counter(r[ci] for r in got) == Counter({c: min(n, 5) for c, n in per.items()})
    drawn = Counter(got)
    assert all(drawn[r] <= pool[r] for r in drawn)


def test_render_matches_python_repr(spark):
    root = os.path.join(data_root(), "sf0.01")
    counts = rows_of(words.word_count_files(spark, root))
    rendered = sorted(r[0] for r in rows_of(words.render_word_counts(spark, root)))
    assert rendered == sorted(str((w, c)) for w, c in counts if "\n" not in w and "\r" not in w)
