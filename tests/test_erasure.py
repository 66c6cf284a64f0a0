"""Erasing consumers from made-up stored days."""

import os

from pyspark.sql import functions as F

from logloom.plans.audiences import SHARED_ID
from logloom.plans.daily import DAY_REDUCED_SCHEMA, read_reduced
from logloom.plans.erasure import erase_consumers


def test_only_days_with_erased_rows_change(spark, workdir):
    # Made-up consumers by day; the second day holds nobody else.
    people = [("a", "2024-01-01"), ("B ", "2024-01-01"), (None, "2024-01-01"), (" b", "2024-01-02"), ("c", "2024-01-03"), (SHARED_ID, "2024-01-03"), ("b", None), ("d", None)]
    rows = spark.createDataFrame(people, "consumer_id string, day string")
    columns = [F.col("consumer_id") if f.name == "consumer_id" else F.col("day").cast("date").alias("log_day") if f.name == "log_day" else F.lit(None).cast(f.dataType).alias(f.name) for f in DAY_REDUCED_SCHEMA]
    root = f"{workdir}/reduced"
    rows.select(*columns).write.partitionBy("log_day").parquet(root)
    untouched = sorted(os.listdir(f"{root}/log_day=2024-01-03"))
    listed = spark.createDataFrame([("b",), (SHARED_ID,), (None,)], "consumer_id string")
    assert sorted(map(str, erase_consumers(spark, root, listed))) == ["2024-01-01", "2024-01-02", "None"]
    left = read_reduced(spark, root).select("consumer_id", F.col("log_day").cast("string")).collect()
    assert sorted(map(tuple, left), key=str) == sorted([p for p in people if (p[0] or "").strip().lower() != "b"], key=str)
    assert sorted(os.listdir(f"{root}/log_day=2024-01-03")) == untouched
    assert erase_consumers(spark, root, listed) == []
