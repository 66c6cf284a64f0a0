import os

import duckdb
import pytest

from logloom.operators.graph import component_sizes, components
from logloom.plans import households
from tests.conftest import data_root


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_group = {}
    for n, g in edges:
        by_group.setdefault(g, []).append(n)
    for members in by_group.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = {}
    for n in nodes:
        comps.setdefault(find(n), []).append(n)
    out = {}
    for members in comps.values():
        for n in members:
            out[n] = (min(members), len(members))
    return out


def test_chain_components(spark):
    # Made-up ids: a-b share h1, b-c share h2, c-d share h3 (a chain); e is alone; f-g share h9.
    edges = [("a", "h1"), ("b", "h1"), ("b", "h2"), ("c", "h2"), ("c", "h3"), ("d", "h3"), ("f", "h9"), ("g", "h9")]
    nodes = spark.createDataFrame([(n,) for n in "abcdefg"], "n string")
    e = spark.createDataFrame(edges, "n string, g string")
    got = {r.n: (r.group_id, r.group_size) for r in component_sizes(components(nodes, e, "n", "g"), "n").collect()}
    assert got == _union_find(list("abcdefg"), edges)


def test_long_chain_settles(spark):
    # Made-up chain of 300 ids, each sharing one household id with the next, numbered from the far end.
    n = 300
    ids = [f"n{n - i:04d}" for i in range(n)]
    edges = [(ids[i], f"h{i}") for i in range(n - 1)] + [(ids[i + 1], f"h{i}") for i in range(n - 1)]
    nodes = spark.createDataFrame([(x,) for x in ids], "n string")
    e = spark.createDataFrame(edges, "n string, g string")
    got = {r.n: (r.group_id, r.group_size) for r in component_sizes(components(nodes, e, "n", "g"), "n").collect()}
    assert got == {x: (min(ids), n) for x in ids}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_household_links_match_union_find(spark, scale):
    root = os.path.join(data_root(), scale)
    con = duckdb.connect()
    rows = con.execute(
        f"SELECT consumer_id, assigned_household_id FROM read_parquet('{root}/ad_requests.parquet') "
        "WHERE consumer_id IS NOT NULL AND consumer_id <> '00000000-0000-0000-0000-000000000000'"
    ).fetchall()
    nodes = sorted({c for c, _ in rows})
    expected = _union_find(nodes, [(c, h) for c, h in rows if h is not None])
    got = {r.consumer_id: (r.group_id, r.group_size) for r in households.household_consumer_links(spark, root).collect()}
    assert got == expected
