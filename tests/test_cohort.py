"""Keys, distances and repeated months of the cohort."""

import pytest

from memberlapse.functions.expressions import sphere_distance_km
from memberlapse.operators import cohort as C
from memberlapse.operators.quality import source_reference_check
from memberlapse.operators.quality_sql import SOURCE_REFERENCE_CHECK_SQL

from helpers import assert_same
from warehouse import members


def test_source_reference_check(spark, sf01, odd):
    for root in (sf01, odd):
        assert_same(source_reference_check(spark, root), root, SOURCE_REFERENCE_CHECK_SQL)


def test_great_circle_distances(spark):
    places = spark.createDataFrame([(0, 0.0, 1.0), (1, 180.0, 0.0), (2, 0.0, 0.0), (3, None, 1.0)], "n int, lon double, lat double")
    zero = places.selectExpr("n", "lon", "lat", "0.0D AS x", "0.0D AS y")
    found = {r.n: r.km for r in zero.select("n", sphere_distance_km("x", "y", "lon", "lat").alias("km")).collect()}
    assert (found[0], found[1], found[2], found[3]) == (pytest.approx(111.195080), pytest.approx(20015.114442), 0, None)


def test_members_with_two_months_are_reported(spark):
    again = {"member_month_key": 50, "member_key": 1, "member_history_key": 1, "eligibility_key": 1}
    t = members(spark, {"twice": {}, "once": {}}, member_month_fact=[again])
    assert [tuple(r) for r in C.cohort_duplicates(spark, t, "2020-08-31").select("member_id", "month_rows", "member_keys").collect()] == [("twice", 2, 1)]
