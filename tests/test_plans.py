"""Physical-plan properties that matter at scale."""

import os
import re
import uuid

import pytest

from logloom.plans import consumers, quality, reduction, stages, words
from logloom.sources.tables import load_table, store_bucketed
from tests.conftest import data_root


def plan_of(df) -> str:
    jvm = df.sparkSession._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.fixture
def no_broadcast(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def root():
    return os.path.join(data_root(), "sf0.01")


def test_reduction_pushes_filters_and_prunes_columns(spark):
    plan = plan_of(reduction.reduce_requests_tables(spark, root()))
    assert "EqualTo(request_source,4)" in plan and "EqualTo(consumer_id_method,150)" in plan
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema") and "consumer_id" in line]
    assert schemas and all("user_agent" not in s and "page_url" not in s for s in schemas)


def test_reduction_broadcasts_the_heavy_set(spark):
    plan = plan_of(reduction.reduce_requests_tables(spark, root()))
    assert "BroadcastHashJoin" in plan and "LeftAnti" in plan


def test_metadata_join_spreads_null_keys(spark, no_broadcast):
    plan = plan_of(reduction.reduce_requests_tables(spark, root()))
    assert "hashpartitioning(_jk" in plan
    assert "hashpartitioning(request_id" not in plan


@pytest.mark.parametrize(
    "job",
    [reduction.reduce_requests_tables, words.word_count_files, consumers.consumer_sessions, stages.select_day_job],
)
def test_no_python_in_core_plans(spark, job):
    plan = plan_of(job(spark, root()))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_top_k_per_day_limits_before_shuffle(spark):
    plan = plan_of(consumers.top_consumers_by_day(spark, root()))
    assert "WindowGroupLimit" in plan


def test_select_day_pushes_the_day(spark):
    plan = plan_of(stages.select_day_job(spark, root()))
    assert "EqualTo(log_day,2026-03-09)" in plan


def test_word_count_combines_before_shuffle(spark):
    plan = plan_of(words.word_count(load_table(spark, root(), "text_files"), "line"))
    assert plan.count("HashAggregate") >= 2 and "partial_sum" in plan


def test_per_consumer_sample_limits_before_shuffle(spark):
    plan = plan_of(consumers.sample_requests_by_consumer(spark, root()))
    assert "WindowGroupLimit" in plan


def test_duplicate_ids_combine_copies_before_shuffle(spark):
    plan = plan_of(quality.duplicate_request_ids(spark, root()))
    assert "RepartitionByExpression" not in plan and plan.count("HashAggregate") >= 4
    assert "LeftSemi" in plan


def test_select_day_reads_one_partition(spark, workdir):
    requests = spark.read.parquet(os.path.join(root(), "ad_requests.parquet"))
    requests.write.partitionBy("log_day").parquet(os.path.join(workdir, "requests"))
    day = stages.select_day(spark.read.parquet(os.path.join(workdir, "requests")), "2026-03-09")
    plan = plan_of(day)
    assert "PartitionFilters: [isnotnull(log_day" in plan and "2026-03-09" in plan
    assert day.count() == requests.where("log_day = DATE'2026-03-09'").count()


def test_bucketed_logs_join_without_a_shuffle(spark, workdir):
    root = os.path.join(data_root(), "odd")
    name = f"logs_{uuid.uuid4().hex[:8]}"
    logs = [store_bucketed(load_table(spark, root, t), f"{name}_{t}", f"{workdir}/{t}", "request_id", 4) for t in ("ad_requests", "request_metadata")]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        reduced = reduction.reduce_requests(*logs, bucketed=True)
        plan = reduced._jdf.queryExecution().executedPlan().toString()
        rows = sorted(map(repr, reduced.collect()))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        for t in ("ad_requests", "request_metadata"):
            spark.sql(f"DROP TABLE {name}_{t}")
    assert "SortMergeJoin" in plan and "hashpartitioning" not in plan
    assert rows == sorted(map(repr, reduction.reduce_requests_tables(spark, root).collect())) != []


def test_key_terms_shuffle_the_words_of_each_file_once(spark, no_broadcast):
    lines = [("a", "x y y "), ("a", "x"), ("a", "x"), ("b", "x  z"), ("b", None), (None, "z"), ("c", "")]
    terms = words.key_terms(spark.createDataFrame(lines, "path string, line string"))
    found = {(r.path, r["rank"], r.word, r["count"], r.weight) for r in terms.collect()}
    assert found == {("a", 1, "y", 2, 2.772589), ("a", 2, "x", 3, 2.079442), ("b", 1, "x", 1, 0.693147), ("b", 2, "z", 1, 0.693147), (None, 1, "z", 1, 0.693147)}
    plan = terms._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert len(re.findall(r"[- ]Exchange hashpartitioning\(path#\d+, word#\d+", plan)) - len(re.findall(r"ReusedExchange .*Exchange hashpartitioning\(path#\d+, word#\d+", plan)) == 1


def test_unmatched_requests_shuffle_each_id_once(spark, no_broadcast):
    days = lambda rows: spark.createDataFrame(rows, "log_day int, request_id string")
    counts = quality.quality.unmatched_requests(days([(1, "a"), (1, "a"), (1, "b"), (1, None), (2, ""), (2, "c"), (3, None), (3, None)]), days([(9, "a"), (9, "a"), (1, "c"), (1, None)]))
    assert sorted(map(tuple, counts.collect())) == [(1, 3, 1, 1), (2, 2, 1, 0), (3, 0, 0, 2)]
    plan = counts._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() != "Join":
        plan = plan.children().head()
    left = plan.children().head().output()
    assert [left.apply(i).name() for i in range(left.size())] == ["log_day", "has_id", "_jk"]
