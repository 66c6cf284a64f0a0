import datetime
import glob
import os
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logloom.plans import daily
from logloom.schemas import METADATA_SCHEMA, REQUEST_SCHEMA
from logloom.sources import days
from tests.conftest import assert_matches_sql, data_root


def _requests(spark, spec):
    """Made-up requests: (day, consumer, request id) with the kept traffic codes."""
    names = [f.name for f in REQUEST_SCHEMA.fields]
    rows = []
    for day, consumer, rid in spec:
        d = dict.fromkeys(names)
        d.update(request_time=f"{day} 10:00:00.000 +0000", consumer_id=consumer, request_id=rid,
                 request_source=4, consumer_id_method=150)
        rows.append(tuple(d[n] for n in names) + (datetime.date.fromisoformat(day),))
    return spark.createDataFrame(rows, T.StructType(REQUEST_SCHEMA.fields + [T.StructField("log_day", T.DateType())]))


def _metadata(spark, spec):
    rows = [(None, rid, None, None, cat, datetime.date.fromisoformat(day)) for day, rid, cat in spec]
    return spark.createDataFrame(rows, T.StructType(METADATA_SCHEMA.fields + [T.StructField("log_day", T.DateType())]))


D1, D2, D3, D4 = "2024-01-01", "2024-01-02", "2024-01-03", "2024-01-04"


def test_pending_days_matches_sql(spark):
    root = os.path.join(data_root(), "sf0.01")
    assert_matches_sql(daily.pending_days_job(spark, root), daily.PENDING_DAYS_SQL, root)


def test_reduce_pending_catch_up(spark, workdir):
    requests = _requests(spark, [(D1, "a", "r1"), (D2, "a", "r2"), (D3, "b", "r3"), (D4, "b", "r4")])
    metadata = _metadata(spark, [(D1, "r1", "IAB1"), (D2, "r2", "IAB2"), (D3, "r3", "IAB3")])
    out = os.path.join(workdir, "out")
    completion = os.path.join(workdir, "completion")
    daily.record_complete(spark, completion, D1)
    # Day 2 was written by an interrupted run and never recorded complete.
    daily.replace_day(spark, out, requests, metadata, D2)
    done = daily.reduce_pending(spark, requests, metadata, out, completion, start_day=D1)
    assert [str(d) for d in done] == [D2, D3]
    got = sorted((str(r.log_day), r.request_id, r.iab_category) for r in daily.read_reduced(spark, out).collect())
    assert got == [(D2, "r2", "IAB2"), (D3, "r3", "IAB3")]
    assert daily.reduce_pending(spark, requests, metadata, out, completion, start_day=D1) == []
    recorded = sorted(str(r.log_day) for r in daily.read_completion(spark, completion).collect())
    assert recorded == [D1, D2, D3]


def test_replace_day_leaves_other_days(spark, workdir):
    requests = _requests(spark, [(D1, "a", "r1"), (D2, "a", "r2"), (D3, "b", "r3")])
    metadata = _metadata(spark, [])
    out = os.path.join(workdir, "out")
    folders = {d: daily.replace_day(spark, out, requests, metadata, d) for d in (D1, D2, D3)}
    before = {d: sorted(os.listdir(folders[d])) for d in (D1, D3)}
    empty = requests.where(F.col("log_day") != F.lit(D2).cast("date"))
    daily.replace_day(spark, out, empty, metadata, D2)
    assert {d: sorted(os.listdir(folders[d])) for d in (D1, D3)} == before
    rows = sorted((str(r.log_day), r.request_id) for r in daily.read_reduced(spark, out).collect())
    assert rows == [(D1, "r1"), (D3, "r3")]
    daily.replace_day(spark, out, requests, metadata, D2)
    daily.replace_day(spark, out, requests, metadata, D2)
    assert daily.read_reduced(spark, out).count() == 3


def test_reduced_history_drift_matches_sql(spark):
    for scale in ("sf0.01", "odd"):
        root = os.path.join(data_root(), scale)
        assert_matches_sql(daily.reduced_history_drift(spark, root), daily.REDUCED_HISTORY_DRIFT_SQL, root)


def test_days_without_metadata_wait_unless_allowed(spark, workdir):
    requests = _requests(spark, [(D1, "a", "r1"), (D2, "b", "r2")])
    metadata = _metadata(spark, [(D1, "r1", "IAB1")])
    out, completion = os.path.join(workdir, "out"), os.path.join(workdir, "completion")
    assert [str(d) for d in daily.reduce_pending(spark, requests, metadata, out, completion, start_day=D1)] == [D1]
    done = daily.reduce_pending(spark, requests, metadata, out, completion, start_day=D1, require_metadata=False)
    assert [str(d) for d in done] == [D2]
    got = sorted((str(r.log_day), r.request_id, r.iab_category) for r in daily.read_reduced(spark, out).collect())
    assert got == [(D1, "r1", "IAB1"), (D2, "r2", None)]


# A day that the stored tables cover.
DAY = "2026-03-03"


def test_each_consumer_lies_in_one_sorted_file(spark, workdir):
    root = os.path.join(data_root(), "sf0.01")
    requests, metadata = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("ad_requests", "request_metadata"))
    target = daily.replace_day(spark, os.path.join(workdir, "out"), requests, metadata, DAY, partitions=5)
    files = [pq.read_table(os.path.join(target, f)) for f in os.listdir(target) if f.endswith(".parquet")]
    seen = [c for f in files for c in set(f["consumer_id"].to_pylist())]
    assert len(files) > 1 and len(seen) == len(set(seen))
    for f in files:
        rows = [(c or "", -1 if t is None else t) for c, t in zip(f["consumer_id"].to_pylist(), f["time_stamp"].to_pylist())]
        assert rows == sorted(rows)


def test_a_failed_rewrite_keeps_the_old_day(spark, workdir, monkeypatch):
    root = os.path.join(data_root(), "odd")
    requests, metadata = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("ad_requests", "request_metadata"))
    out = os.path.join(workdir, "out")
    daily.replace_day(spark, out, requests, metadata, DAY)
    before = sorted(map(repr, daily.read_reduced(spark, out).collect()))
    assert before
    broken = requests.withColumn("request_id", F.raise_error(F.lit("made to fail")).cast("string"))
    with pytest.raises(Exception, match="made to fail"):
        daily.replace_day(spark, out, broken, metadata, DAY)
    assert sorted(map(repr, daily.read_reduced(spark, out).collect())) == before

    def stop(*_):
        raise OSError("stopped after the rows were written")

    # Made to stop between the rows and the table that makes them valid, then before the old rows are emptied.
    write = DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda writer, path, *a, **k: stop() if path.endswith("_valid") else write(writer, path, *a, **k))
    with pytest.raises(OSError):
        daily.replace_day(spark, out, requests.limit(0), metadata, DAY)
    monkeypatch.undo()
    assert sorted(map(repr, daily.read_reduced(spark, out).collect())) == before
    monkeypatch.setattr(days, "empty_replaced", stop)
    with pytest.raises(OSError):
        daily.replace_day(spark, out, requests.limit(0), metadata, DAY)
    monkeypatch.undo()
    assert daily.read_reduced(spark, out).count() == 0
    days.empty_replaced(spark, out, daily.DAY_REDUCED_SCHEMA)
    files = glob.glob(f"{out}/**/*.parquet", recursive=True)
    assert sum(pq.read_metadata(f).num_rows for f in files if "_valid" not in f) == 0


def test_catch_up_from_raw_lines(spark, workdir):
    names = [f.name for f in REQUEST_SCHEMA.fields]
    header = {"requests": "|".join(names), "requests_metadata": "request_time|request_id|user_agent|bid_id|iab_category"}

    def file(log, day, *body):
        return [(f"logs/{log}/log_day={day}/p.psv", i, line) for i, line in enumerate((header[log], *body), 1)]

    def request(day, consumer, rid):
        values = dict(request_time=f"{day} 10:00:00.000 +0000", consumer_id=consumer, request_id=rid, request_source=4, consumer_id_method=150)
        return "|".join(str(values.get(n, "")) for n in names)

    # Made-up logs: day 1 is done, day 2 has both logs, day 3 only a metadata header, day 4 no metadata file.
    rows = file("requests", D1, request(D1, "a", "r1")) + file("requests_metadata", D1, "|r1|||IAB1")
    rows += file("requests", D2, request(D2, "a", "r2")) + file("requests_metadata", D2, "|r2|||IAB2", "|r3|||IAB9")
    rows += file("requests", D3, request(D3, "b", "r3")) + file("requests_metadata", D3)
    rows += file("requests", D4, request(D4, "b", "r4"))
    lines = spark.createDataFrame(rows, "path string, line_no long, line string")
    out, completion = os.path.join(workdir, "out"), os.path.join(workdir, "completion")
    daily.record_complete(spark, completion, D1)
    assert [str(d) for d in daily.reduce_pending_lines(spark, lines, out, completion, start_day=D1)] == [D2, D3]
    got = sorted((str(r.log_day), r.request_id, r.iab_category) for r in daily.read_reduced(spark, out).collect())
    assert got == [(D2, "r2", "IAB2"), (D3, "r3", None)]
    assert daily.reduce_pending_lines(spark, lines, out, completion, start_day=D1) == []


def test_drift_counts_rows_as_multisets(spark):
    columns = "consumer_id string, log_day date"
    day = datetime.date.fromisoformat
    # Made-up rows: one of two stored copies is new, a null consumer matches, day 3 was never stored.
    stored = spark.createDataFrame([("a", day(D1)), ("a", day(D1)), (None, day(D1)), ("b", day(D2))], columns)
    fresh = spark.createDataFrame([("a", day(D1)), (None, day(D1)), ("c", day(D1)), ("d", day(D3))], columns)
    got = sorted(tuple(r) for r in daily.output_drift(stored, fresh).collect())
    assert got == [(day(D1), 3, 3, 1, 1), (day(D2), 1, 0, 1, 0)]
