import os

import pyarrow as pa
import pyarrow.compute
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from logloom.functions.time import epoch_seconds
from logloom.plans import consumers, daily, reduction, stages, streams, words
from logloom.streaming import jobs, sources
from logloom.streaming.sources import stream_table
from tests.conftest import assert_same_rows, data_root, rows_of


def _rows(df, cols):
    return rows_of(df.select(*cols))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stream_word_count_final_state(spark, scale):
    root = os.path.join(data_root(), scale)
    assert_same_rows(rows_of(streams.stream_word_count(spark, root)), rows_of(words.word_count_files(spark, root)))


def test_stream_requests_per_minute(spark):
    root = os.path.join(data_root(), "sf0.01")
    got = streams.stream_requests_per_minute(spark, root)
    ts = stages.request_epoch_seconds_job(spark, root).where(F.col("time_stamp").isNotNull())
    req = spark.read.parquet(f"{root}/ad_requests.parquet").select("request_id", "request_time", "consumer_id")
    expected = (
        req.select(epoch_seconds("request_time").alias("t"), "consumer_id")
        .where(F.col("t").isNotNull())
        .groupBy(F.timestamp_seconds(F.col("t") - F.pmod("t", F.lit(60))).alias("window_start"))
        .agg(F.count(F.lit(1)).alias("requests"), F.countDistinct("consumer_id").alias("consumers"))
    )
    assert ts.count() > 0
    assert_same_rows(rows_of(got), rows_of(expected))


def test_stream_new_consumers(spark):
    root = os.path.join(data_root(), "odd")
    got = streams.stream_new_consumers(spark, root)
    span = consumers.consumer_activity_span(spark, root)
    req = spark.read.parquet(f"{root}/ad_requests.parquet")
    first_day = req.where(F.col("consumer_id").isNotNull()).groupBy("consumer_id").agg(F.min("log_day").alias("d"))
    expected = span.join(first_day, "consumer_id").select("consumer_id", "d", "first_seen")
    assert_same_rows(rows_of(got), rows_of(expected))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stream_enrich_equals_batch_join(spark, scale):
    root = os.path.join(data_root(), scale)
    assert_same_rows(rows_of(streams.stream_enrich_requests(spark, root)), rows_of(stages.attach_metadata_job(spark, root)))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stream_reduce_equals_daily_reduction(spark, scale):
    root = os.path.join(data_root(), scale)
    got = streams.stream_reduce_requests(spark, root)
    assert_same_rows(rows_of(got), rows_of(reduction.reduce_requests_by_day_tables(spark, root)))


@pytest.mark.parametrize("partition_by", [[], ["log_day"]])
def test_streams_read_tables_of_several_files(spark, workdir, partition_by):
    root = os.path.join(data_root(), "odd")
    for name in ("ad_requests", "request_metadata"):
        spark.read.parquet(f"{root}/{name}.parquet").repartition(3).write.partitionBy(*partition_by).parquet(f"{workdir}/{name}.parquet")
    assert_same_rows(rows_of(streams.stream_enrich_requests(spark, workdir)), rows_of(stages.attach_metadata_job(spark, root)))
    assert_same_rows(rows_of(streams.stream_reduce_requests(spark, workdir)), rows_of(reduction.reduce_requests_by_day_tables(spark, root)))
    assert_same_rows(rows_of(streams.stream_new_consumers(spark, workdir)), rows_of(streams.stream_new_consumers(spark, root)))


@pytest.mark.parametrize("empty", ["ad_requests", "request_metadata"])
def test_stream_reduce_takes_a_table_without_rows(spark, workdir, empty):
    root = os.path.join(data_root(), "odd")
    for name in ("ad_requests", "request_metadata"):
        table = pq.read_table(f"{root}/{name}.parquet")
        pq.write_table(table.slice(0, 0) if name == empty else table, f"{workdir}/{name}.parquet")
    got = rows_of(streams.stream_reduce_requests(spark, workdir))
    assert_same_rows(got, rows_of(reduction.reduce_requests_by_day_tables(spark, workdir)))
    assert bool(got) == (empty == "request_metadata")


def _drop_file(folder, name, rows):
    table = pa.table({"path": [r[0] for r in rows], "line_no": [r[1] for r in rows], "line": [r[2] for r in rows]})
    pq.write_table(table, os.path.join(folder, name))


def test_stream_word_count_resumes_without_double_counting(spark, workdir):
    src = os.path.join(workdir, "in")
    os.makedirs(src)
    _drop_file(src, "a.parquet", [("p", 1, "a b a")])
    out, ck = os.path.join(workdir, "out"), os.path.join(workdir, "ck")
    schema = "path string, line_no long, line string"

    def stream():
        return spark.readStream.schema(schema).parquet(src)

    state = jobs.run_word_count(spark, stream(), out, ck)
    assert sorted(rows_of(state)) == [("a", 2), ("b", 1)]
    state = jobs.run_word_count(spark, stream(), out, ck)
    assert sorted(rows_of(state)) == [("a", 2), ("b", 1)]
    _drop_file(src, "b.parquet", [("q", 1, "b c")])
    state = jobs.run_word_count(spark, stream(), out, ck)
    assert sorted(rows_of(state)) == [("a", 2), ("b", 2), ("c", 1)]


def test_batches_merge_in_levels_and_a_stop_while_merging_counts_nothing_twice(spark, workdir):
    src, out, ck = (os.path.join(workdir, x) for x in ("in", "out", "ck"))
    os.makedirs(src)
    stream = lambda: spark.readStream.schema("path string, line_no long, line string").option("maxFilesPerTrigger", 1).parquet(src)
    stops = [5]  # merges until the made-up failure, which strikes the second level

    def merge(counts):
        stops[0] -= 1
        if stops[0] == 0:
            raise RuntimeError("stopped while merging")
        return jobs.sum_words(counts)

    for batch in range(18):
        _drop_file(src, f"{batch:02}.parquet", [("p", 1, f"all w{batch}")] if batch % 5 else [])
        os.utime(f"{src}/{batch:02}.parquet", (1e9 + batch, 1e9 + batch))  # files stream in the order of their times
    with pytest.raises(StreamingQueryException):
        sources.run_summaries(stream(), jobs.word_counts, merge, out, ck)
    read = lambda: dict(rows_of(sources.read_summaries(spark, out, "word string, count bigint", jobs.sum_words)))
    full = [b for b in range(16) if b % 5]
    assert read() == {"all": len(full), **{f"w{b}": 1 for b in full}}
    sources.run_summaries(stream(), jobs.word_counts, merge, out, ck)
    full = [b for b in range(18) if b % 5]
    assert read() == {"all": len(full), **{f"w{b}": 1 for b in full}}
    folders = [f for f, _, files in os.walk(out) if any(x.endswith(".parquet") for x in files)]
    assert len(folders) == 4 + 4 + 1  # 18 batches fill two levels of four and begin a third
    valid = sources.read_summaries(spark, out, "word string, count bigint", lambda rows: rows)
    assert valid.where("word = 'all'").count() <= 3


def test_stream_reduction_resumes_and_emits_each_day_once(spark, workdir):
    root = os.path.join(data_root(), "odd")
    work = os.path.join(workdir, "reduce")
    req = lambda: stream_table(spark, root, "ad_requests")
    meta = lambda: stream_table(spark, root, "request_metadata")
    first = jobs.run_stream_reduction(spark, req(), meta(), work, close_all=False)
    second = jobs.run_stream_reduction(spark, req(), meta(), work, close_all=True)
    assert not set(first) & set(second)
    assert jobs.run_stream_reduction(spark, req(), meta(), work, close_all=True) == []
    assert jobs.rows_after_close(spark, work).count() == 0
    got = daily.read_reduced(spark, os.path.join(work, "reduced"))
    assert_same_rows(rows_of(got.select(*got.columns)), rows_of(reduction.reduce_requests_by_day_tables(spark, root).select(*got.columns)))


def test_late_requests_update_their_minute(spark, workdir):
    src = os.path.join(workdir, "req")
    os.makedirs(src)

    def drop(name, rows):
        pq.write_table(pa.table({"request_time": [r[0] for r in rows], "consumer_id": [r[1] for r in rows]}),
                       os.path.join(src, name))

    # Made-up requests: the second file holds a request two days older than the first file's.
    drop("a.parquet", [("2024-01-03 10:00:05.000 +0000", "c1"), ("2024-01-03 10:00:40.000 +0000", "c2")])
    work = os.path.join(workdir, "minutes")

    def stream():
        return spark.readStream.schema("request_time string, consumer_id string").parquet(src)

    jobs.run_requests_per_minute(spark, stream(), work)
    drop("b.parquet", [("2024-01-01 09:59:59.000 +0000", "c1"), ("2024-01-03 10:00:59.000 +0000", "c1")])
    state = sorted((str(r.window_start), r.requests, r.consumers) for r in jobs.run_requests_per_minute(spark, stream(), work).collect())
    assert [(n, c) for _, n, c in state] == [(1, 1), (3, 2)]


def test_bounded_enrichment_matches_within_the_bound(spark, workdir):
    root = os.path.join(data_root(), "odd")
    got = jobs.run_enrichment(
        spark, stream_table(spark, root, "ad_requests"), stream_table(spark, root, "request_metadata"),
        os.path.join(workdir, "enrich"), match_within_days=30,
    )
    assert_same_rows(rows_of(got), rows_of(stages.attach_metadata_job(spark, root)))


def _split_days(spark, root, folder):
    """One file of requests per delivery day, and the days."""
    table = pq.read_table(f"{root}/ad_requests.parquet")
    days = sorted(set(table["log_day"].to_pylist()) - {None})
    return table, days, lambda day: pq.write_table(
        table.filter(pa.compute.equal(table["log_day"], day)), os.path.join(folder, f"{day}.parquet")
    )


def test_minutes_do_not_depend_on_arrival_order(spark, workdir):
    root = os.path.join(data_root(), "sf0.001")
    src = os.path.join(workdir, "days")
    os.makedirs(src)
    _, days, drop = _split_days(spark, root, src)
    schema = spark.read.parquet(f"{root}/ad_requests.parquet").schema
    stream = lambda: spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(src)
    work = os.path.join(workdir, "minutes")
    for batch in (days[7:], days[:7]):  # the newest days arrive first, and the job stops in between
        for day in reversed(batch):
            drop(day)
        got = jobs.run_requests_per_minute(spark, stream(), work)
    assert_same_rows(rows_of(got), rows_of(streams.stream_requests_per_minute(spark, root)))
    total = spark.read.parquet(f"{root}/ad_requests.parquet").where(epoch_seconds("request_time").isNotNull()).count()
    assert got.agg(F.sum("requests")).first()[0] == total


def test_rows_after_a_day_closed_are_reported(spark, workdir):
    root = os.path.join(data_root(), "sf0.01")
    src = os.path.join(workdir, "days")
    os.makedirs(src)
    table, days, _ = _split_days(spark, root, src)
    day = table.filter(pa.compute.equal(table["log_day"], days[0]))
    schema = spark.read.parquet(f"{root}/ad_requests.parquet").schema
    stream = lambda: spark.readStream.schema(schema).parquet(src)
    meta = lambda: stream_table(spark, root, "request_metadata")
    work = os.path.join(workdir, "reduce")
    pq.write_table(day.slice(0, 100), os.path.join(src, "a.parquet"))
    assert jobs.run_stream_reduction(spark, stream(), meta(), work) == []  # later days may still bring more
    pq.write_table(day.slice(100, 100), os.path.join(src, "b.parquet"))
    assert jobs.run_stream_reduction(spark, stream(), meta(), work, close_all=True) == [days[0]]
    kept = lambda rows: sum(s == 4 and m == 150 for s, m in zip(rows["request_source"].to_pylist(), rows["consumer_id_method"].to_pylist()))
    assert daily.read_reduced(spark, f"{work}/reduced").select("request_id").distinct().count() > 0.9 * kept(day.slice(0, 200))
    pq.write_table(day.slice(200), os.path.join(src, "c.parquet"))
    assert jobs.run_stream_reduction(spark, stream(), meta(), work, close_all=True) == []
    assert jobs.rows_after_close(spark, work).count() == kept(day.slice(200))
