"""Dictionary lookups and the names of encoded slots, on rows made up for the tests."""

from pyspark.sql import functions as F

from memberlapse.operators import models as ML
from memberlapse.operators import preprocess as P
from memberlapse.operators.dictionary import look_up
from memberlapse.operators.preprocess import Spec


def test_look_up_equals_an_inner_join_without_joining_common_values(spark):
    rows = spark.range(5000).select("id", F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 7 == 0, None)
                                    .otherwise(F.concat(F.lit("v"), F.col("id") % 400)).alias("value"))
    entries = spark.range(300).select(F.concat(F.lit("v"), "id").alias("value"), F.col("id").alias("place"))
    entries = entries.unionByName(spark.createDataFrame([("hot", -1)], "value string, place long"))
    found = look_up(rows, entries, ["value"], most=10)
    expected = rows.join(entries, "value").collect()
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, expected)) and len(expected) > 3000
    assert look_up(rows.limit(0), entries, ["value"]).count() == 0


def test_rows_with_common_values_are_not_shuffled(spark, monkeypatch):
    rows = spark.range(1000).select(F.lit("hot").alias("value"), "id")
    entries = spark.createDataFrame([("hot", 1)], "value string, place long").repartition(4)
    kept = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        found = look_up(rows, entries, ["value"])
        assert found.where("place = 1").count() == 1000
        plan = found._jdf.queryExecution().executedPlan().toString()
        common, rest = plan.split("BroadcastHashJoin [value", 1)[1], plan
        assert "SortMergeJoin" not in common.split("BroadcastHashJoin")[0] and "LeftAnti" in rest
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", kept)


def test_every_slot_of_a_token_column_has_a_name(spark):
    spec = Spec((("member_id", ""), ("age", "interval"), ("history", "list"), ("gender", "nominal")))
    rows = [(str(i), float(i % 5), "asthma copd" if i % 2 else "none", "F" if i % 3 else "M", i % 2) for i in range(60)]
    train = spark.createDataFrame(rows, "features_id string, age double, history string, gender string, quit_plan int")
    model = ML.refit(train, "boosted_trees", {"n_estimators": 5, "max_depth": 2, "learning_rate": 0.3}, spec)
    names = ML.slot_names(spark, model)
    found = {r.feature: r.importance for r in ML.tree_importances(model, names).collect()}
    assert set(found) == {"age", "history_asthma", "history_copd", "history_none", "gender_F", "gender_M"}
    assert max(found, key=found.get).startswith("history_") and abs(sum(found.values()) - 1) < 1e-9


def test_long_category_lists_keep_code_point_order_and_are_not_handed_over_one_by_one(spark, monkeypatch):
    handed, from_labels = [], P.StringIndexerModel.from_labels
    monkeypatch.setattr(P.StringIndexerModel, "from_labels", lambda labels, **names: handed.append(len(labels)) or from_labels(labels, **names))
    spec = P.Spec((("plain", "nominal"), ("odd", "nominal")))
    # U+1F600 follows U+FFFD by code point, but not as UTF-16
    rows = [(f"é {i}", f"{'😀' if i % 2 else chr(0xFFFD)} {i}") for i in range(P.LONG_LIST + 1)]
    pre = P.fit_preprocessor(spark.createDataFrame(rows, "plain string, odd string"), spec, one_hot=False)
    assert [s.labels for s in pre.stages if isinstance(s, P.StringIndexerModel)] == [sorted(column) for column in zip(*rows)]
    assert not handed
