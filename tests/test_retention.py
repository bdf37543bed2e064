"""Churn by segment, retention, deciles and drift on written-out rows made up for these tests."""

import math

import pytest

from memberlapse.operators.metrics import decile_lift, score_drift
from memberlapse.plans.retention import churn_by_segment, churn_of_segments, retention_of
from memberlapse.plans.features import cohort_class_balance

SCORED = "result_set string, member_id string, label int, score double"


def test_member_counts_once_in_each_segment(spark):
    rows = [("w", "a", 1, "7", "KENT"), ("w", "a", 1, "7", "KENT"), ("w", "a", 1, "8", "KENT"), ("w", "b", 0, "7", "YORK")]
    df = spark.createDataFrame(rows, "window_stop string, member_id string, quit_plan int, product string, county string")
    got = {tuple(r)[1:] for r in churn_of_segments(df, segments=("product", "county")).collect()}
    assert got == {
        ("all", "all", 2, 1, 0.5), ("7", "all", 2, 1, 0.5), ("8", "all", 1, 1, 1.0), ("all", "KENT", 1, 1, 1.0),
        ("all", "YORK", 1, 0, 0.0), ("7", "KENT", 1, 1, 1.0), ("7", "YORK", 1, 0, 0.0), ("8", "KENT", 1, 1, 1.0)}


def test_segment_totals_are_those_of_the_cohort(spark, odd):
    totals = churn_by_segment(spark, odd).where("product_type_code = 'all' AND county_name = 'all' AND condition_group = 'all'")
    whole = cohort_class_balance(spark, odd).where("members > 0")
    assert ({tuple(r) for r in totals.select("window_stop", "members", "leavers").collect()}
            == {tuple(r) for r in whole.select("window_stop", "members", "leavers").collect()})


def test_retention_bridges_one_missing_month(spark):
    jan = 2020 * 12
    months = {"early": [jan + 1], "one gap": [jan + 2, jan + 4], "two spells": [jan + 2, jan + 5],
              "running": [jan + 9, jan + 10], "repeated": [jan + 3, jan + 3]}
    df = spark.createDataFrame([(m, n) for m, ns in months.items() for n in ns], "member_id string, month int")
    got = sorted(tuple(r) for r in retention_of(df, jan, jan + 11).collect())
    # lengths: 3 (ended), 1 and 1 (ended), 2 (running), 1 (ended)
    assert got == [(2020, 1, 5, 3, pytest.approx(0.4)), (2020, 2, 2, 0, pytest.approx(0.4)), (2020, 3, 1, 1, 0.0)]


def test_deciles_put_larger_ones_first(spark):
    rows = [("x", f"{i:02d}", int(i < 3), 1 - i / 100) for i in range(12)] + [("few", "a", 0, 0.5), ("few", "b", 0, 0.5)]
    got = {(r["result_set"], r["decile"]): r for r in decile_lift(spark.createDataFrame(rows, SCORED)).collect()}
    assert [got["x", d]["members"] for d in range(1, 11)] == [2, 2] + [1] * 8
    assert [got["x", d]["leavers"] for d in (1, 2, 3)] == [2, 1, 0]
    assert got["x", 1]["lift"] == pytest.approx(4.0) and got["x", 1]["captured"] == pytest.approx(2 / 3)
    assert got["x", 10]["cum_members"] == 12 and got["x", 2]["min_score"] == 0.97
    assert [got["few", d]["members"] for d in (1, 2)] == [1, 1] and got["few", 1]["lift"] is None and ("few", 3) not in got


def test_drift(spark):
    rows = [("train", "a", 0, 0.1), ("train", "b", 0, 0.5), ("holdout", "a", 0, 0.1), ("holdout", "b", 0, 0.1),
            ("holdout", "c", 0, 1.5)]
    df = spark.createDataFrame(rows, SCORED)
    got = score_drift(df).first()
    want = 0.5 * math.log(2) + (0.0001 - 0.5) * math.log(0.0001 / 0.5)
    assert tuple(got) == (2, 2, pytest.approx(want), True)
    assert score_drift(df, "holdout", "train").first()["psi"] == pytest.approx(want)
    assert tuple(score_drift(df.where("result_set = 'train'")).first()) == (2, 0, None, None)
    assert tuple(score_drift(df.limit(0)).first()) == (0, 0, None, None)
