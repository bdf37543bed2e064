"""Score explanations against Shapley values by their definition, on rows made up for the tests."""

import itertools
import math
import random

import pytest
from pyspark.sql import functions as F

from memberlapse.operators import explain
from memberlapse.operators import models as ML
from memberlapse.operators.preprocess import Spec

SPEC = Spec((("member_id", ""), ("age", "interval"), ("contact_count", "count"), ("gender_code", "nominal"), ("county_name", "nominal")))
COLUMNS = "features_id string, member_id string, age double, contact_count long, gender_code string, county_name string, quit_plan int"


@pytest.fixture(scope="module")
def rows(spark):
    draw = random.Random(8)
    out = []
    for i in range(300):
        age, gender, count = draw.choice([None, draw.uniform(65, 95)]), draw.choice(["F", "M", None]), draw.randint(0, 4)
        churn = int(((age or 80) > 82) == (gender == "M") and count < 3 or draw.random() < 0.1)
        out.append((f"{i:04d}", f"m{i}", age, count, gender, draw.choice(["A", "B"]), churn))
    return spark.createDataFrame(out, COLUMNS).cache()


def log_odds(model, rows):
    return {r.features_id: math.log(r.prediction / (1 - r.prediction)) for r in ML.score(model, rows).collect()}


@pytest.mark.parametrize("depth", [2, 4])
def test_contributions_are_shapley_values(spark, rows, depth):
    model = ML.refit(rows, "boosted_trees", {"n_estimators": 12, "max_depth": depth, "learning_rate": 0.3}, SPEC)
    inputs = SPEC.inputs
    given = rows.orderBy("features_id").collect()
    reference, members = given[:12], [*given[40:43], given[0]]
    members[1] = type(given[0])(**{**members[1].asDict(), "county_name": "a county no row had", "age": float("nan")})
    # Every mix of a member's and a reference row's values.
    subsets = [set(s) for n in range(5) for s in itertools.combinations(inputs, n)]
    mixed = [(f"{m}/{z}/{s}", "", *(members[m][c] if c in subsets[s] else reference[z][c] for c in inputs), 0)
             for m in range(len(members)) for z in range(len(reference)) for s in range(len(subsets))]
    value = log_odds(model, spark.createDataFrame(mixed, COLUMNS))
    mean = lambda m, s: sum(value[f"{m}/{z}/{subsets.index(s)}"] for z in range(len(reference))) / len(reference)
    frame = lambda rows: spark.createDataFrame([tuple(r) for r in rows], COLUMNS)
    found = {(r.member_id, r.column_name): r for r in explain.explain(model, frame(members), frame(reference)).collect()}
    assert len(found) == len(members) * len(inputs)
    for m, member in enumerate(members):
        for column in inputs:
            expected = sum(mean(m, s | {column}) - mean(m, s) for order in itertools.permutations(inputs)
                           for s in [set(order[:order.index(column)])]) / math.factorial(len(inputs))
            assert found[member.member_id, column].contribution == pytest.approx(expected, abs=1e-9)
        assert found[member.member_id, "age"].baseline == pytest.approx(mean(m, set()), abs=1e-9)


def test_contributions_add_up_to_each_score(rows):
    model = ML.refit(rows, "boosted_trees", {"n_estimators": 40, "max_depth": 2, "learning_rate": 0.2}, SPEC)
    total = explain.explain(model, rows, rows, "features_id").groupBy("features_id").agg(
        (F.sum("contribution") + F.first("baseline")).alias("total"))
    scores = log_odds(model, rows)
    assert {r.features_id: r.total for r in total.collect()} == pytest.approx(scores, abs=1e-6)
    assert explain.explain(model, rows.limit(0), rows).count() == 0
    assert {r.contribution for r in explain.explain(model, rows.limit(2), rows.limit(0)).collect()} == {None}
