import datetime
import os
import re

import pytest

from logloom import cli
from logloom.schemas import  REQUEST_FIELDS
from tests import brute

KIND = {"IntegerType()": "int", "DoubleType()": "double", "StringType()": "string"}


def _kinds(fields):
    return [(n, KIND[repr(t)]) for n, t in fields]


def _expected(rows, fields, prefix, columns):
    kinds = _kinds(fields)
    out = []
    for path, _, line in brute.body_lines(rows, prefix):
        parts = brute.split_fields(line)
        parts = (parts + [None] * len(kinds))[: len(kinds)]
        rec = {n: brute.typed(p, k) for (n, k), p in zip(kinds, parts)}
        day = re.search(r"log_day=(\d{4}-\d{2}-\d{2})", path)
        rec["log_day"] = datetime.date.fromisoformat(day.group(1)) if day else None
        out.append(tuple(rec[c] for c in columns))
    return out


SAMPLE = "\n".join(
    [
        "z|y|x",
        "1|a|5",
        "2|b|bad",
        "3|c",
        "4|d|7|extra",
        "5||8",
        '6|""|9',
        '7|"p|q"|1',
        "",
        "8|e| 4",
        "9|f|4.0",
        "z|y|x",
        '10|"open|3',
        "11|g|2147483648",
    ]
)
SAMPLE_FIELDS = [(n, t) for n, t in zip(["k", "v", "n"], [REQUEST_FIELDS[1][1], REQUEST_FIELDS[0][1], REQUEST_FIELDS[1][1]])]
SAMPLE_ROWS = [
    (1, "a", 5), (2, "b", None), (3, "c", None), (4, "d", 7), (5, None, 8), (6, None, 9),
    (7, "p|q", 1), (8, "e", None), (9, "f", None), (None, "y", None), (10, '"open', 3),
    (11, "g", None),
]


def test_cli_reduce(spark, workdir):
    req_dir = os.path.join(workdir, "requests", "log_day=2024-01-01")
    meta_dir = os.path.join(workdir, "meta", "log_day=2024-01-01")
    os.makedirs(req_dir)
    os.makedirs(meta_dir)
    names = [n for n, _ in REQUEST_FIELDS]
    # Made-up requests: two kept rows of one consumer and one row of another traffic class.
    rows = [
        dict(request_time="2024-01-01 00:00:01.000 +0000", consumer_id="c1", request_id="r1", request_source=4, consumer_id_method=150),
        dict(request_time="2024-01-01 00:00:02.000 +0000", consumer_id="c1", request_id="r2", request_source=4, consumer_id_method=150),
        dict(request_time="2024-01-01 00:00:03.000 +0000", consumer_id="c2", request_id="r3", request_source=2, consumer_id_method=150),
    ]
    with open(os.path.join(req_dir, "part-0.psv"), "w") as fh:
        fh.write("|".join(names) + "\n" + "\n".join("|".join(str(r.get(n, "")) for n in names) for r in rows) + "\n")
    with open(os.path.join(meta_dir, "part-0.psv"), "w") as fh:
        fh.write("request_time|request_id|user_agent|bid_id|iab_category\n|r2|||IAB3\n")
    out = os.path.join(workdir, "out")
    args = ["reduce", "-i", os.path.join(workdir, "requests"), "-m", os.path.join(workdir, "meta"), "-o", out, "--partitions", "2"]
    cli.main(args)
    got = sorted((r.time_stamp, r.request_id, r.iab_category or "") for r in spark.read.parquet(out).collect())
    assert got == [(1704067201, "r1", ""), (1704067202, "r2", "IAB3")]
    cli.main(args + ["-f", "--max-count", "1"])
    assert spark.read.parquet(out).count() == 0
