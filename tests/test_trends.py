"""Daily trends against SQL, and the forecast's features."""

import datetime as dt
import os

import pytest

from mobipanel.plans import trends
from tests.compare import assert_same_bag, duckdb_over


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", [(trends.rates_per_100k, trends.RATES_PER_100K), (trends.state_daily_trend, trends.STATE_DAILY_TREND)])
def test_trends_equal_sql(spark, data_dir, sample, query, sql):
    root = os.path.join(data_dir, sample)
    assert_same_bag(query(spark, root), duckdb_over(root), sql, rel=1e-9)


def test_a_days_own_count_is_not_among_its_features(spark):
    day = dt.date(2020, 4, 2)
    seen = spark.createDataFrame([("A", day)], "state STRING, date DATE")

    def features(own):
        rows = [(1, "A", day - dt.timedelta(1), 5.0, 1.0), (2, "A", day - dt.timedelta(1), 6.0, None), (3, "A", day, own, own)]
        cases = spark.createDataFrame(rows, "id LONG, province_state STRING, date DATE, confirmed_cases DOUBLE, fatalities DOUBLE")
        return tuple(trends.with_previous_day(seen, cases).first())

    assert features(7.0) == features(700.0) == ("A", day, 6.0, None)


def test_the_forecast_uses_both_sets(spark, data_dir):
    row = trends.lagged_case_model(spark, os.path.join(data_dir, "sf0.001")).first()
    assert row.train_rows > 0 and row.test_rows > 0 and row.train_r2 > 0.5 and row.test_rmse > 0
