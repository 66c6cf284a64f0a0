import os

import duckdb
import pytest

from logloom.operators.sketches import heavy_hitters, minhash_signatures, similar_sets
from logloom.plans import sketches, words
from tests.conftest import data_root


def _duck(root, sql):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW ad_requests AS SELECT * FROM read_parquet('{root}/ad_requests.parquet')")
    con.execute(f"CREATE VIEW text_files AS SELECT * FROM read_parquet('{root}/text_files.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_distinct_consumers_within_five_percent(spark, scale):
    root = os.path.join(data_root(), scale)
    exact = {d: (c, n) for d, c, n in _duck(
        root, "SELECT log_day, count(DISTINCT consumer_id), count(*) FROM ad_requests GROUP BY 1")}
    got = sketches.approx_distinct_consumers_by_day(spark, root).collect()
    assert len(got) == len(exact)
    for r in got:
        c, n = exact[r.log_day]
        assert r.rows == n
        assert abs(r.consumers - c) <= 0.05 * c


def test_approx_distinct_words_within_five_percent(spark):
    root = os.path.join(data_root(), "sf0.01")
    exact = _duck(root, "SELECT count(DISTINCT w) FROM (SELECT unnest(string_split(line, ' ')) AS w FROM text_files)")[0][0]
    got = words.approx_distinct_words(spark, root).first()[0]
    assert abs(got - exact) <= 0.05 * exact


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_heavy_consumers_bounds(spark, scale):
    root = os.path.join(data_root(), scale)
    n = _duck(root, "SELECT count(*) FROM ad_requests")[0][0]
    exact = dict(_duck(root, "SELECT consumer_id, count(*) FROM ad_requests WHERE consumer_id IS NOT NULL GROUP BY 1"))
    got = {r.consumer_id: r.est_requests for r in sketches.approx_heavy_consumers(spark, root).collect()}
    for c, cnt in exact.items():
        if cnt >= 0.01 * n:
            assert c in got
    for c, est in got.items():
        assert exact[c] >= 0.005 * n
        assert abs(est - exact[c]) <= 0.005 * n


def test_heavy_hitters_many_partitions_small_k(spark):
    # Made-up stream: item "x" holds 30% of rows, "y" 2%, the rest are singletons.
    rows = [("x",)] * 3000 + [("y",)] * 200 + [(f"s{i}",) for i in range(6800)]
    df = spark.createDataFrame(rows, "item string").repartition(7)
    got = {r.item: r.est_requests for r in heavy_hitters(df, "item", k=300).collect()}
    assert set(got) == {"x", "y"}
    assert abs(got["x"] - 3000) <= 10000 / 301 and abs(got["y"] - 200) <= 10000 / 301


def test_minhash_similarity_finds_overlapping_sets(spark):
    # Made-up audiences: A and B share 80 of 100 members, C is disjoint, D is a copy of A.
    members = {
        "A": range(0, 100),
        "B": list(range(20, 100)) + list(range(1000, 1020)),
        "C": range(5000, 5100),
        "D": range(0, 100),
    }
    rows = [(s, f"m{m}") for s, ms in members.items() for m in ms]
    pairs = spark.createDataFrame(rows, "s string, m string")
    got = {(r.set_a, r.set_b): r.est_jaccard for r in similar_sets(minhash_signatures(pairs, "s", "m"), "s").collect()}
    assert set(got) == {("A", "B"), ("A", "D"), ("B", "D")}
    assert got[("A", "D")] == 1.0
    assert abs(got[("A", "B")] - 80 / 120) <= 0.1


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_app_similarity_bounds(spark, scale):
    root = os.path.join(data_root(), scale)
    sets = {}
    for app, c in _duck(root, "SELECT DISTINCT app_id, consumer_id FROM ad_requests WHERE app_id IS NOT NULL "
                              "AND consumer_id IS NOT NULL AND consumer_id <> '00000000-0000-0000-0000-000000000000'"):
        sets.setdefault(app, set()).add(c)
    got = {(r.app_a, r.app_b): r.est_jaccard for r in sketches.approx_app_similarity(spark, root).collect()}
    apps = sorted(sets)
    for i, a in enumerate(apps):
        for b in apps[i + 1:]:
            j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
            if j >= 0.6:
                assert (a, b) in got
            if (a, b) in got:
                assert j >= 0.4 and abs(got[(a, b)] - j) <= 0.1
