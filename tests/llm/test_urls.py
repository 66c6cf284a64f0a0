"""URL rules by hand, and mined rules on made-up pages."""

import random
import time
from fractions import Fraction
from itertools import combinations

import pytest

from logloom.llm import urls

CASES = {
    "http://A.Example.ORG/es/1?x=1": ("a.example.org", "/es/1", "example.org/es/", "block"),
    "http://example.org/en/17": ("example.org", "/en/17", "example.org/en/1", "block"),
    "http://example.org/en/2#top": ("example.org", "/en/2", "org/", "allow"),
    "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
    "http://x.com/de/": ("x.com", "/de/", "com/de/", "block"),
    "http://example.org": ("example.org", "", None, None),
    "x?u=http://y.com/fr/": ("y.com", "/fr/", "com/fr/", "allow"),
    "http://h\n.net?q/p": ("h\n.net", "", None, None),
    "no-scheme.org/es/": ("", "", None, None),
    "": ("", "", None, None),
    None: ("", "", None, None),
}


def test_rules_and_parts(spark, write_table):
    pages = spark.createDataFrame([(i, url, "x") for i, url in enumerate(CASES)], "page_id long, url string, host string")
    rows = {r.page_id: r for r in urls.judged_pages(spark, write_table(pages=pages)).collect()}
    for i, (host, path, rule, verdict) in enumerate(CASES.values()):
        assert (rows[i].host, rows[i].path, rows[i].rule) == (host, path, rule)
        assert rows[i].verdict in ("allow", "block") and verdict in (None, rows[i].verdict)


def test_mined_combinations_judge_other_pages(spark, write_table):
    pages = [f"http://s{i}.com/{'de' if i % 2 else 'fr'}/{i}?{'spam' if i % 2 else 'page'}=1" for i in range(200)]
    pages += ["http://new.net/x?spam=2", "http://new.net/x?page=2"]
    frame = spark.createDataFrame(list(enumerate(pages)), "page_id long, url string")
    rows = {r.page_id: r.verdict for r in urls.judged_pages(spark, write_table(pages=frame)).collect()}
    assert (rows[200], rows[201]) == ("block", "allow")


def test_no_labelled_pages(spark, write_table):
    none = spark.createDataFrame([], "page_id long, url string")
    assert urls.judged_pages(spark, write_table(pages=none)).count() == 0


def plain_verdicts(labelled, pages, least):
    """Verdicts by every combination of telling tokens, counted one by one."""
    rows = [(set(tokens), verdict) for tokens, verdict in labelled]
    of = {t: [i for i, (tokens, _) in enumerate(rows) if t in tokens] for tokens, _ in rows for t in tokens}
    of = {t: own for t, own in of.items() if len(own) >= least}

    def share(own, verdict):
        return Fraction(sum(rows[i][1] == verdict for i in own), len(own))

    def needless(t):
        verdict = "block" if share(of[t], "block") >= Fraction(1, 2) else "allow"
        return any(
            u != t and set(of[t]) <= set(own) and share(own, verdict) >= share(of[t], verdict) and (len(own) > len(of[t]) or u < t) for u, own in of.items()
        )

    telling = [t for t in of if not needless(t)]
    rules = []
    for size in range(1, len(telling) + 1):
        found = False
        for combination in combinations(telling, size):
            own = set.intersection(*(set(of[t]) for t in combination))
            found |= len(own) >= least
            for verdict in ("allow", "block"):
                held = sum(rows[i][1] == verdict for i in own)
                if held >= least and held >= urls.LEAST_CONFIDENCE * len(own):
                    rules.append((held / len(own), held, size, verdict, set(combination)))
        if not found:
            break
    return [max((r[:4] for r in rules if r[4] <= set(tokens)), default=(None,))[-1] for tokens in pages]


@pytest.mark.parametrize("seed", range(3))
def test_mined_verdicts_equal_counting_every_combination(spark, seed):
    draw = random.Random(seed)
    bags = [sorted(set(draw.choices("abcdefgh", k=5)) | ({"x", "y", "z"} if draw.random() < 0.3 else set())) for _ in range(80)]
    labelled = [(bag, "block" if ("a" in bag and "b" in bag) or draw.random() < 0.2 else "allow") for bag in bags[:50]]
    mined = urls.mine_rules(spark.createDataFrame(labelled, "tokens array<string>, verdict string"), support=0.05)
    pages = spark.createDataFrame(list(enumerate(bags)), "page_id long, tokens array<string>")
    found = {r.page_id: r.mined_verdict for r in urls.judge(pages, mined).collect()}
    assert [found[i] for i in range(len(bags))] == plain_verdicts(labelled, bags, 3)


def test_deep_paths_make_few_rules(spark, write_table):
    deep = "/".join(f"f{i}" for i in range(40))
    pages = [f"http://a{i}.com/de/{deep}?x={'y' * 5000}" for i in range(3)] + ["http://b.com/de/" + "/".join(f"g{i}" for i in range(40))] * 2 + ["http://c.org/1", "http://d.net/f1"]
    frame = spark.createDataFrame(list(enumerate(pages)), "page_id long, url string")
    begin = time.monotonic()
    rows = {r.page_id: r.verdict for r in urls.judged_pages(spark, write_table(pages=frame)).collect()}
    assert len(rows) == 7 and rows[6] == "block" and time.monotonic() - begin < 60
