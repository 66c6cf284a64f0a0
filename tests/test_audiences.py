"""Retention, demographics and filled positions against SQL and worked examples."""

import datetime
import os

import pytest

from logloom.plans import audiences
from tests.conftest import assert_matches_sql, data_root, rows_of


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "job, sql",
    [
        (audiences.consumer_retention_cohorts, audiences.CONSUMER_RETENTION_COHORTS_SQL),
        (audiences.app_audience_demographics, audiences.APP_AUDIENCE_DEMOGRAPHICS_SQL),
        (audiences.fill_missing_positions, audiences.FILL_MISSING_POSITIONS_SQL),
    ],
)
def test_matches_sql(spark, job, sql, scale):
    root = os.path.join(data_root(), scale)
    assert_matches_sql(job(spark, root), sql, root)


def test_positions_by_hand(spark):
    # Made-up rows: consumer, time, latitude, longitude.
    rows = [
        ("a", 10, 5.0, 6.0), ("a", 10, 4.0, 9.0), ("a", 10, None, 1.0), ("a", 25, 0.0, 0.0), ("a", 5, None, None),
        ("a", None, None, None), ("b", 30, 0.0, 2.0), ("b", 31, None, None), (None, 40, None, None), (None, 41, 7.0, 7.0),
        (audiences.SHARED_ID, 1, 3.0, 3.0), (audiences.SHARED_ID, 2, None, None),
    ]
    frame = spark.createDataFrame([(*r, str(i)) for i, r in enumerate(rows)], "consumer_id string, time_stamp long, latitude double, longitude double, request_id string")
    got = {int(r.request_id): (r.latitude, r.longitude, r.position_age) for r in audiences.fill_positions(frame).collect()}
    none = (None, None, None)
    assert got == {
        0: (5.0, 6.0, 0), 1: (4.0, 9.0, 0), 2: (4.0, 9.0, 0), 3: (4.0, 9.0, 15), 4: none, 5: none,
        6: (0.0, 2.0, 0), 7: (0.0, 2.0, 1), 8: none, 9: (7.0, 7.0, 0), 10: (3.0, 3.0, 0), 11: none,
    }


def test_retention_by_hand(spark):
    day = lambda n: datetime.date(2024, 1, n)
    # Made-up visits: a and b start on the first, c on the second; a returns after two days, twice.
    visits = [("a", day(1)), ("b", day(1)), ("c", day(2)), ("a", day(3)), ("a", day(3)), (None, day(1)), (audiences.SHARED_ID, day(1))]
    got = audiences.retention_cohorts(spark.createDataFrame(visits, "consumer_id string, log_day date"))
    assert sorted(rows_of(got)) == [(day(1), 0, 2, 2, 1.0), (day(1), 2, 2, 1, 0.5), (day(2), 0, 1, 1, 1.0)]
