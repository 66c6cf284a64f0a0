import os

import pytest

from logloom.plans import reduction
from tests.conftest import assert_matches_sql, data_root


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_reduce_requests_matches_sql(spark, scale):
    root = os.path.join(data_root(), scale)
    df = reduction.reduce_requests_tables(spark, root)
    assert_matches_sql(df, reduction.REDUCE_REQUESTS_SQL, root)


def test_reduce_requests_by_day_matches_sql(spark):
    root = os.path.join(data_root(), "sf0.01")
    df = reduction.reduce_requests_by_day_tables(spark, root)
    assert_matches_sql(df, reduction.REDUCE_REQUESTS_BY_DAY_SQL, root)


def test_reduce_requests_odd_tables(spark):
    root = os.path.join(data_root(), "odd")
    df = reduction.reduce_requests_tables(spark, root)
    assert_matches_sql(df, reduction.REDUCE_REQUESTS_SQL, root)
