"""Drift of model inputs, on rows made up for the test with the results worked out by hand."""

import pytest
from pyspark.sql import functions as F

from memberlapse.operators.drift import feature_drift
from memberlapse.operators.preprocess import Spec

SPEC = Spec((("id", ""), ("age", "interval"), ("visits", "count"), ("county", "nominal"), ("plan", "nominal"), ("empty", "interval")))
COLUMNS = "id string, new boolean, age double, visits long, county string, plan string, empty double"
OLD = [("a", False, 1.0, 0, "A", "x", None), ("b", False, 2.0, 0, "A", "x", None), ("c", False, 2.0, None, "a", None, 1.0),
       ("d", False, float("nan"), 5, None, None, None)]
NEW = [("e", True, 2.0, 0, "A", None, None), ("f", True, 3.0, 5, "B ", None, None)]


def drift_of(spark, rows):
    found = feature_drift(spark.createDataFrame(rows, COLUMNS), F.col("new"), SPEC).collect()
    assert len(found) == 5
    return {r.column_name: tuple(r)[1:] for r in found}


def test_drift_with_ties_missing_and_unseen_values(spark):
    found = drift_of(spark, OLD + NEW)
    # age: up to 1 lie 1/3 and 0, up to 2 lie 3/3 and 1/2 of the values
    assert found["age"] == ("interval", 0.25, 0.0, 0.5, None)
    # visits: up to 0 lie 2/3 and 1/2
    assert found["visits"] == ("count", 0.25, 0.0, pytest.approx(1 / 6), None)
    # county: old A 1/2, a 1/4, NULL 1/4; new A 1/2, "B " 1/2
    assert found["county"] == ("nominal", 0.25, 0.0, 0.5, 0.5)
    assert found["plan"] == ("nominal", 0.5, 1.0, 0.5, 0.0)
    assert found["empty"] == ("interval", 0.75, 1.0, None, None)


def test_drift_without_rows_on_a_side(spark):
    assert drift_of(spark, OLD)["age"] == ("interval", 0.25, None, None, None)
    assert drift_of(spark, NEW)["county"] == ("nominal", None, 0.0, None, None)
    assert drift_of(spark, OLD[:0])["plan"] == ("nominal", None, None, None, None)
