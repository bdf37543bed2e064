import os

import pytest
from pyspark.sql import functions as F

from memberlapse.plans import training as TR
from memberlapse.plans import training_sql as Q

from helpers import assert_same

CASES = [
    ("median_impute", TR.median_impute, Q.MEDIAN_IMPUTE_SQL),
    ("standardize_features", TR.standardize_features, Q.STANDARDIZE_FEATURES_SQL),
    ("one_hot_vocabulary", TR.one_hot_vocabulary, Q.ONE_HOT_VOCABULARY_SQL),
    ("encoded_feature_names", TR.encoded_feature_names, Q.ENCODED_FEATURE_NAMES_SQL),
    ("design_matrix", TR.design_matrix, Q.DESIGN_MATRIX_SQL),
    ("class_weights", TR.class_weights, Q.CLASS_WEIGHTS_SQL),
    ("split_class_balance", TR.split_class_balance, Q.SPLIT_CLASS_BALANCE_SQL),
    ("token_counts", TR.token_counts, Q.TOKEN_COUNTS_SQL),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def given(request, spark, tmp_path_factory):
    """A folder of source tables, and one with their training set and providers for the SQL."""
    source = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    views = tmp_path_factory.mktemp("views")
    TR.build_training_set(spark, source).toPandas().to_parquet(views / "training_set.parquet")
    os.symlink(os.path.join(source, "provider_history_dim.parquet"), views / "provider_history_dim.parquet")
    return source, str(views)


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, given, name, fn, sql):
    assert_same(fn(spark, given[0]), given[1], sql)


def test_split_laws(spark, sf01):
    split = TR.stratified_split(spark, sf01, seed=7)
    rows = split.collect()
    by_class = {}
    for r in rows:
        by_class.setdefault(r["quit_plan"], []).append(r["result_set"])
    for tags in by_class.values():
        assert tags.count("test") == int(len(tags) * 0.2 + 0.5)
    again = {r["features_id"]: r["result_set"] for r in TR.stratified_split(spark, sf01, seed=7).collect()}
    assert again == {r["features_id"]: r["result_set"] for r in rows}
    other = {r["features_id"]: r["result_set"] for r in TR.stratified_split(spark, sf01, seed=8).collect()}
    assert other != again


def test_split_stable_under_repartitioning(spark, sf01):
    from memberlapse.operators.dataset import stratified_split

    ts = TR.training_set(spark, sf01)
    a = {r["features_id"]: r["result_set"] for r in stratified_split(ts, seed=3).collect()}
    b = {r["features_id"]: r["result_set"]
         for r in stratified_split(ts.repartition(13).orderBy(F.rand(5)), seed=3).collect()}
    assert a == b


def test_fold_laws(spark, sf01):
    folds = TR.stratified_folds(spark, sf01).collect()
    split = {r["features_id"]: r["result_set"] for r in TR.stratified_split(spark, sf01).collect()}
    assert all(split[r["features_id"]] == "train" for r in folds)
    assert len(folds) == sum(1 for v in split.values() if v == "train")
    for y in (0, 1):
        sizes = [sum(1 for r in folds if r["quit_plan"] == y and r["fold"] == f) for f in range(3)]
        assert max(sizes) - min(sizes) <= 1


def test_median_approx_rank_error(spark, sf01):
    ts = TR.training_set(spark, sf01)
    approx = {r["column_name"]: r["median"] for r in TR.median_impute_approx(spark, sf01).collect()}
    for c, m in approx.items():
        vals = sorted(v for (v,) in ts.select(c).where(F.col(c).isNotNull()).collect())
        if not vals:
            assert m == 0.0
            continue
        n = len(vals)
        ranks = [i for i, v in enumerate(vals) if v == m]
        # For an even count the middle position (n - 1) / 2 falls between two
        # values, so no value is closer than half a rank.
        assert any(abs(i - (n - 1) / 2) <= max(0.5, 0.001 * n) for i in ranks), c
