"""The yearly backtest's measures on written-out rows, and its windows."""

import datetime as dt

import pytest

from memberlapse.plans import backtest


def test_holdouts_are_judged_at_the_threshold_of_the_test_rows(spark):
    first, second, third = (dt.date(year, 8, 31) for year in (2020, 2021, 2022))
    columns = "window_stop date, quit_plan int, prediction double"
    tested = spark.createDataFrame([(first, 1, 0.8), (first, 1, 0.6), (first, 0, 0.5), (second, 1, 0.9), (second, 0, 0.2)], columns)
    holdout = spark.createDataFrame([
        (first, 1, 0.9), (first, 0, 0.7), (first, 1, 0.6), (first, 0, 0.1),  # 0.6 is not above the threshold 0.6
        (second, 1, 0.3), (second, 0, 0.4),  # nobody is above 0.9
        (third, 1, 0.5), (third, 0, 0.4),  # no tested rows, no threshold
    ], columns)
    found = {r.window_stop: r for r in backtest.judge_holdouts(holdout, tested).collect()}
    assert len(found) == 3
    assert tuple(found[first])[1:] == (4, 2, 0.75, pytest.approx((1 + 2 / 3) / 2), 0.6, 2, 0.5, 0.5)
    assert tuple(found[second])[1:] == (2, 1, 0.0, 0.5, 0.9, 0, 0.0, 0.0)
    assert tuple(found[third])[1:] == (2, 1, 1.0, 1.0, None, 0, 0.0, 0.0)


def test_windows_lie_whole_years_apart():
    assert backtest.HOLDOUTS == (("2020-01-01", "2020-08-31"), ("2021-01-01", "2021-08-31"), ("2022-01-01", "2022-08-31"))
    assert backtest.years_before(("2020-01-01", "2020-02-29"), 1) == ("2019-01-01", "2019-02-28")
