"""Removal of repeated rows, on made-up rows with worked answers."""

from logloom.operators.quality import dedupe_requests

COLUMNS = "request_id string, app_id string, latitude double, note string"


def test_only_exact_copies_collapse(spark):
    rows = [
        ("r1", "a", 1.0, "x"), ("r1", "a", 1.0, "x"),  # exact copies
        ("r2", "a", 1.0, "x"), ("r2", "a", 1.0, "y"),  # differ in a column that is not returned
        (None, "a", None, None), (None, "a", None, None),  # copies without an id
        (None, None, None, "a"), ("r3", "", None, ""), ("r3", None, None, ""),  # null is not empty
        ("r4", "a", 0.0, "x"), ("r4", "a", -0.0, "x"), ("r5", "a", float("nan"), "x"), ("r5", "a", float("nan"), "x"),
    ]
    got = dedupe_requests(spark.createDataFrame(rows, COLUMNS), ("request_id", "app_id"))
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(
        map(repr, [("r1", "a"), ("r2", "a"), ("r2", "a"), (None, "a"), (None, None), ("r3", ""), ("r3", None), ("r4", "a"), ("r5", "a")])
    )


def test_shuffle_carries_a_digest_instead_of_all_columns(spark):
    frame = spark.createDataFrame([("r1", "a", 1.0, "x")], COLUMNS)
    plan = dedupe_requests(frame, ("request_id",))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.splitlines()[0].startswith("Aggregate [_row") and "note" not in plan.splitlines()[0]
