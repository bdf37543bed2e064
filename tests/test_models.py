"""Learners, search, importances and preprocessing on small rows with a planted signal.

The rows are made up for these tests: churn depends on age and gender (and,
for the kernel test, on the distance from a centre), every other input is
noise or constant.
"""

import math
import random
import tracemalloc

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from memberlapse.operators import dataset as D
from memberlapse.operators import learners as L
from memberlapse.operators import metrics as M
from memberlapse.operators import models as ML
from memberlapse.operators import preprocess as P
from memberlapse.plans.features import FEATURE_SCHEMA

from helpers import spark_rows


def _rows(n=600, seed=3, rings=False):
    rng = random.Random(seed)
    out = []
    for i in range(n):
        age = rng.uniform(65, 95)
        gender = rng.choice(["F", "M", None])
        r1 = rng.uniform(0, 1)
        if rings:
            y = 1 if math.hypot(age - 80, (r1 - 0.5) * 30) < 7 else 0
        else:
            y = 1 if (age > 82 and gender == "M") or rng.random() < 0.05 else 0
        row = {c.name: None for c in FEATURE_SCHEMA.fields}
        row.update(member_id=f"{i:010d}", age=age, gender_code=gender, rpl_theme1=r1,
                   rpl_theme2=rng.uniform(0, 1), contact_count=rng.randint(0, 3),
                   county_name=rng.choice(["A County", "B County", "a county "]),
                   product_type_code=rng.choice(["7", "8", "9"]), part_c_flag="Y", quit_plan=y)
        out.append(row)
    return out


@pytest.fixture(scope="module")
def planted(spark):
    df = spark.createDataFrame([tuple(r[c.name] for c in FEATURE_SCHEMA.fields) for r in _rows()],
                               FEATURE_SCHEMA)
    return df.withColumn("features_id", F.md5("member_id")).cache()


@pytest.fixture(scope="module")
def split(planted):
    return D.stratified_split(planted, seed=11).cache()


def _auc(model, rows):
    scored = ML.score(model, rows).select(F.lit("x").alias("result_set"),
                                          F.col("quit_plan").alias("label"),
                                          F.col("prediction").alias("score"))
    return M.roc_auc(scored).first()["roc_auc"]


SMALL_GBT = {"n_estimators": 30, "max_depth": 2, "learning_rate": 0.3, "subsample": 1.0, "colsample": 1.0}


def test_boosted_trees_recover_signal_and_reload(spark, split, tmp_path):
    train = split.where("result_set = 'train'")
    test = split.where("result_set = 'test'")
    model = ML.refit(train, "boosted_trees", SMALL_GBT)
    assert _auc(model, test) > 0.8
    path = str(tmp_path / "model")
    model.write().overwrite().save(path)
    again = PipelineModel.load(path)
    a = spark_rows(ML.score(model, test).select("features_id", "prediction"))
    b = spark_rows(ML.score(again, test).select("features_id", "prediction"))
    assert a == b
    assert all(0.0 <= p <= 1.0 for _, p in a)


def test_test_rows_never_change_the_fit(spark, split):
    train = split.where("result_set = 'train'")
    test = split.where("result_set = 'test'")
    changed = split.withColumn("age", F.when(F.col("result_set") == "test", 70.0).otherwise(F.col("age")))
    fits = [ML.refit(rows.where("result_set = 'train'"), "boosted_trees", SMALL_GBT) for rows in (split, changed)]
    a, b = (spark_rows(ML.score(m, test).select("features_id", "prediction")) for m in fits)
    assert a == b
    other = ML.refit(train.withColumn("age", F.lit(70.0)), "boosted_trees", SMALL_GBT)
    assert spark_rows(ML.score(other, test).select("features_id", "prediction")) != a


def test_tree_importances_rank_signal_above_noise(spark, split):
    train = split.where("result_set = 'train'")
    model = ML.refit(train, "boosted_trees", SMALL_GBT)
    names = P.encoded_feature_names(P.category_table(train))
    assert spark_rows(ML.slot_names(spark, model)) == spark_rows(names.select("slot_index", "name"))
    imp = {r["feature"]: r["importance"] for r in ML.tree_importances(model, names).collect()}
    assert len(imp) == names.count()
    assert sum(imp.values()) == pytest.approx(1.0)
    assert all(v >= 0 for v in imp.values())
    assert imp["age"] > imp["rpl_theme2"]
    assert imp["part_c_flag_Y"] == 0.0
    top = ML.top_features(ML.tree_importances(model, names), 5).collect()
    assert [r["rank"] for r in top] == [1, 2, 3, 4, 5]
    assert top[0]["feature"] in ("age", "gender_code_M", "gender_code_F", "gender_code_missing_value")


def test_random_search_records_every_candidate(spark, split):
    train = split.where("result_set = 'train'")
    folds = D.stratified_folds(train, seed=11)
    space = {"n_estimators": [20], "max_depth": [2, 4], "min_samples_leaf": [1], "min_samples_split": [2, 3]}
    res = ML.random_search(train, folds, "random_forest", space=space)
    table = ML.search_table(spark, res.results).collect()
    assert sorted(r["candidate_id"] for r in table) == [0, 1, 2, 3]
    assert sum(r["is_best"] for r in table) == 1
    best = [r for r in table if r["is_best"]][0]
    assert best["mean_valid_roc_auc"] == max(r["mean_valid_roc_auc"] for r in table)
    for r in table:
        for k in ("mean_train_roc_auc", "mean_valid_roc_auc", "mean_train_average_precision",
                  "mean_valid_average_precision"):
            assert 0.0 <= r[k] <= 1.0
    assert _auc(res.model, split.where("result_set = 'test'")) > 0.75


def test_every_leaf_bounded_candidate_is_sampled_once():
    sample = ML.candidates(ML.LEAF_BOUNDED_SPACE, ML.LEAF_BOUNDED_SAMPLE, seed=1)
    assert len(sample) == 1000 and len({ML.params_json(c) for c in sample}) == 1000
    assert ML.candidates(ML.LEAF_BOUNDED_SPACE, ML.LEAF_BOUNDED_SAMPLE, seed=1) == sample
    reached = [i for _, counts in ML._same_fits("leaf_bounded_trees", sample) for i in counts]
    assert sorted(reached) == list(range(1000))


def _shape(nodes, at=0):
    """Depth and leaves below a node."""
    if nodes[at][0] < 0:
        return 0, 1
    (a, n), (b, m) = _shape(nodes, nodes[at][2]), _shape(nodes, nodes[at][3])
    return 1 + max(a, b), n + m


def test_trees_keep_their_limits():
    rng = np.random.default_rng(1)
    x = np.stack([rng.normal(size=500), rng.integers(0, 4, 500)], 1)
    y = rng.normal(size=500) + x[:, 0]
    binned, one = L.Binned(x, [4]), np.ones(500)

    def grow(rows=np.arange(500), **limits):
        return binned.grow(rows, y, one, L.Limits(**limits), rng, np.zeros(5 + 1))

    assert _shape(grow(depth=7, leaves=100))[0] == 7
    assert _shape(grow(depth=30, leaves=75))[1] == 75
    assert _shape(grow(depth=30, leaves=10))[1] == 10
    assert _shape(grow(np.array([0, 1]), depth=3, split_rows=2))[1] == 2
    assert _shape(grow(np.array([0, 1]), depth=3, split_rows=3))[1] == 1
    counts = {}
    for value in L.tree_values(grow(depth=30, leaf_rows=20), x, 1):
        counts[value] = counts.get(value, 0) + 1
    assert min(counts.values()) >= 20
    assert _shape(grow(depth=3, gain=1e9))[1] == 1 and _shape(grow(depth=3, leaf_weight=251))[1] == 1


def test_first_split_is_the_best_of_all():
    rng = np.random.default_rng(2)
    x = np.stack([rng.integers(0, 9, 60), rng.integers(0, 5, 60)], 1).astype(float)
    y = rng.normal(size=60)

    def lost(left):
        return sum(((part - part.mean()) ** 2).sum() for part in (y[left], y[~left]))

    splits = [x[:, 0] <= t for t in range(8)] + [x[:, 1] == c for c in range(5)]
    tree = L.Binned(x, [5]).grow(np.arange(60), y, np.ones(60), L.Limits(1), rng, np.zeros(7))
    assert lost(L.tree_values(tree, x, 1) == tree[tree[0][2]][4]) == pytest.approx(min(map(lost, splits)))


def test_kernel_is_that_of_one_hot_rows():
    a, b = np.array([[0.5, 1, 0], [1.0, 3, 1]]), np.array([[0.0, 1, 1], [2.0, 0, 0]])

    def encoded(rows):  # categories 0 to 2 and 0 to 1; 3 was not seen when fitting
        return np.array([[r[0], *(r[1] == np.arange(3)), *(r[2] == np.arange(2))] for r in rows], float)

    want = np.exp(-0.3 * ((encoded(a)[:, None] - encoded(b)[None]) ** 2).sum(2))
    assert np.allclose(L._kernel(a, b, [3, 2], 0.3), want)


def test_ranking_takes_equal_scores_together():
    assert L.ranking(np.array([1, 0, 1, 0]), np.array([0.9, 0.5, 0.5, 0.1])) == (0.875, pytest.approx(0.5 + 0.5 * 2 / 3))
    assert L.ranking(np.array([1, 1]), np.array([0.9, 0.5])) == (None, None)


def test_kernel_svm_separates_rings(spark):
    df = spark.createDataFrame([tuple(r[c.name] for c in FEATURE_SCHEMA.fields)
                                for r in _rows(500, seed=5, rings=True)], FEATURE_SCHEMA)
    df = df.withColumn("features_id", F.md5("member_id"))
    s = D.stratified_split(df, seed=2).cache()
    model = ML.refit(s.where("result_set = 'train'"), "kernel_svm", {"gamma": 0.1, "C": 10})
    assert _auc(model, s.where("result_set = 'test'")) > 0.8


def test_permutation_importance_finds_signal(spark, split):
    train = split.where("result_set = 'train'")
    test = split.where("result_set = 'test'")
    model = ML.refit(train, "boosted_trees", SMALL_GBT)
    cols = ["age", "gender_code", "rpl_theme2", "part_c_flag"]
    imp = {r["column_name"]: r for r in ML.permutation_importance(model, test, cols, repeats=3).collect()}
    assert set(imp) == set(cols)
    assert imp["age"]["importance_mean"] > imp["rpl_theme2"]["importance_mean"]
    # a constant column keeps its values under any permutation
    assert imp["part_c_flag"]["importance_mean"] == 0.0 and imp["part_c_flag"]["importance_std"] == 0.0


def test_pipeline_vectors_equal_long_design_matrix(spark, split):
    train = split.where("result_set = 'train'")
    pre = P.fit_preprocessor(train)
    medians = P.collect_medians(P.median_table(train))
    cats = P.category_table(train)
    long = {(r["features_id"], r["slot_index"]): r["value"] for r in P.design_matrix(train, medians, cats).collect()}
    vecs = {}
    for r in pre.transform(train).select("features_id", "features").collect():
        v = r["features"].toArray()
        for i, x in enumerate(v):
            if x != 0:
                vecs[(r["features_id"], i)] = float(x)
    assert vecs.keys() == long.keys()
    assert all(vecs[k] == pytest.approx(long[k]) for k in vecs)


def test_unseen_category_encodes_to_zeros(spark):
    rows = spark.createDataFrame([("1", "b"), ("2", "a"), ("3", None)], "features_id string, c string")
    spec = P.Spec((("c", "nominal"),))
    cats = P.category_table(rows, ["c"])
    assert [(r["category"], r["slot"]) for r in cats.orderBy("slot").collect()] == \
        [("a", 0), ("b", 1), ("missing_value", 2)]
    pre = P.fit_preprocessor(rows, spec)
    unseen = spark.createDataFrame([("9", "z")], "features_id string, c string")
    assert pre.transform(unseen).first()["features"].toArray().tolist() == [0.0, 0.0, 0.0]


def test_token_counts_example(spark):
    rows = spark.createDataFrame([(1, "z z B a"), (2, None), (3, "   ")], "k long, name string")
    out = sorted((r["token"], r["count"], r["token_index"]) for r in P.token_counts(rows, "k", "name").collect())
    assert out == [("B", 1, 0), ("a", 1, 1), ("z", 2, 2)]


def test_median_and_scaling_example(spark):
    rows = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    spec = P.Spec((("x", "interval"),))
    med = P.collect_medians(P.median_table(rows, ["x"]))
    assert med == {"x": 2.5}
    st = P.standardization_table(rows, med, spec).first()
    assert st["mean"] == pytest.approx(3.7) and st["std"] == pytest.approx(3.218695, abs=1e-6)


def test_staged_margins_equal_shorter_fits():
    rng = np.random.default_rng(3)
    x, y = rng.normal(size=(300, 3)), rng.integers(0, 2, 300)
    fits = {n: L.fit_boosting(x, y, np.ones(300), [], L.Limits(3), n, 0.1) for n in (5, 10)}
    staged = L.staged_scores(fits[10], x, [5, 10])
    for n, fit in fits.items():
        assert np.allclose(1 / (1 + np.exp(-staged[n])), L.probabilities(fit, x))


def test_forest_search_fits_each_kind_of_tree_once():
    cands = ML.candidates(ML.RANDOM_FOREST_SPACE)
    fits = ML._same_fits("random_forest", cands)
    assert len(fits) == 18 and sorted(i for _, counts in fits for i in counts) == list(range(36))
    assert all(params == {**cands[i], "n_estimators": 250} and n == cands[i]["n_estimators"] for params, counts in fits for i, n in counts.items())
    rng = np.random.default_rng(0)
    x, y = rng.random((200, 3)), rng.integers(0, 2, 200)
    short, long = (L.fit_forest(x, y, np.ones(200), [], L.Limits(4), n) for n in (5, 10))
    staged = L.staged_scores(long, x, [5, 10])
    assert np.array_equal(staged[5], L.probabilities(short, x)) and np.array_equal(staged[10], L.probabilities(long, x))


def test_leaf_bounded_search_shares_fits_across_tree_counts(spark, split):
    train = split.where("result_set = 'train'")
    folds = D.stratified_folds(train, seed=11)
    space = {"n_estimators": [3, 6], "num_leaves": [4], "max_depth": [2, 5], "learning_rate": [0.3]}
    res = ML.random_search(train, folds, "leaf_bounded_trees", space=space)
    table = {r["candidate_id"]: r for r in ML.search_table(spark, res.results).collect()}
    assert len(table) == 4 and sum(r["is_best"] for r in table.values()) == 1
    assert _auc(res.model, split.where("result_set = 'test'")) > 0.75


def test_trees_count_only_the_smaller_part_and_do_not_depend_on_row_order(monkeypatch):
    rng = np.random.default_rng(4)
    x = np.stack([rng.normal(size=3000), rng.normal(size=3000), rng.integers(0, 300, 3000), rng.integers(0, 3, 3000)], 1)
    g, h, order = x[:, 0] * 0.1 + x[:, 3], rng.random(3000), rng.permutation(3000)
    counted, totals = [], L.Binned.totals
    monkeypatch.setattr(L.Binned, "totals", lambda self, rows, *v: counted.append(len(rows)) or totals(self, rows, *v))

    def tree(at):
        return L.Binned(x[at], [300, 3], 20).grow(np.arange(3000), g[at], h[at], L.Limits(6, leaf_rows=20), rng, np.zeros(400))

    first = tree(np.arange(3000))
    assert len(first) > 20
    assert sum(counted) <= 3000 * (1 + 5 / 2)
    again = tree(order)
    assert [n[:4] for n in again] == [n[:4] for n in first]
    assert [n[4] for n in again] == pytest.approx([n[4] for n in first], rel=1e-12)


def test_kernel_scores_take_bounded_memory_and_equal_one_hot_distances():
    rng = np.random.default_rng(5)
    x = np.stack([rng.normal(size=20000), rng.integers(0, 4, 20000), rng.integers(0, 3, 20000)], 1)  # 3 and 2 are unseen
    model = {"kind": "svm", "gamma": 0.3, "sizes": [3, 2], "vectors": x[:300].tolist(), "weights": rng.normal(size=300).tolist(),
             "slope": 1.0, "intercept": 0.1}
    tracemalloc.start()
    found = L.probabilities(model, x)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 10_000_000
    hot = np.concatenate([x[:, :1], x[:, 1:2] == np.arange(3), x[:, 2:] == np.arange(2)], 1)
    distance = ((hot[:50, None] - hot[None, :300]) ** 2).sum(2)
    margin = (np.exp(-0.3 * distance) + 1) @ np.array(model["weights"])
    assert found[:50] == pytest.approx(1 / (1 + np.exp(-margin - 0.1)), abs=1e-12)
