"""Metrics on small score sets made up for these tests: a worked example, ties, one-class groups, random rows."""

import random

import duckdb
import pytest
from pyspark.sql import types as T

from memberlapse.operators import metrics as M
from memberlapse.operators import metrics_sql as Q

from helpers import normalized, spark_rows

SCHEMA = T.StructType([T.StructField("result_set", T.StringType()),
                       T.StructField("member_id", T.StringType()),
                       T.StructField("label", T.IntegerType()),
                       T.StructField("score", T.DoubleType())])

EXAMPLE = [(0.9, 1), (0.9, 0), (0.7, 1), (0.6, 0), (0.4, 1), (0.3, 0), (0.2, 0), (0.1, 0)]


def _rows():
    rows = [("example", f"{i:010d}", y, s) for i, (s, y) in enumerate(EXAMPLE)]
    rng = random.Random(7)
    for i in range(600):
        y = 1 if rng.random() < 0.3 else 0
        s = round(min(1.0, max(0.0, rng.gauss(0.4 + 0.2 * y, 0.2))), 2)
        rows.append(("random", f"{1000 + i:010d}", y, s))
    # a group with only negatives, and edge scores 0 and 1
    rows += [("negatives", "0000009001", 0, 0.0), ("negatives", "0000009002", 0, 1.0),
             ("negatives", "0000009003", 0, 0.58), ("negatives", "0000009004", 0, 0.7)]
    return rows


@pytest.fixture(scope="module")
def scored(spark):
    return spark.createDataFrame(_rows(), SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def con():
    import pandas as pd
    c = duckdb.connect()
    df = pd.DataFrame(_rows(), columns=["result_set", "member_id", "label", "score"])
    c.register("scored_pd", df)
    c.execute("CREATE VIEW scored AS SELECT result_set, member_id, CAST(label AS INTEGER) AS label, "
              "CAST(score AS DOUBLE) AS score FROM scored_pd")
    return c


CASES = [
    ("threshold_counts", M.threshold_counts, Q.THRESHOLD_COUNTS_SQL),
    ("roc_curve", M.roc_curve, Q.ROC_CURVE_SQL),
    ("roc_auc", M.roc_auc, Q.ROC_AUC_SQL),
    ("pr_curve", M.pr_curve, Q.PR_CURVE_SQL),
    ("pr_auc", M.pr_auc, Q.PR_AUC_SQL),
    ("average_precision", M.average_precision, Q.AVERAGE_PRECISION_SQL),
    ("best_f1_threshold", M.best_f1_threshold, Q.BEST_F1_THRESHOLD_SQL),
    ("threshold_curves", M.threshold_curves, Q.THRESHOLD_CURVES_SQL),
    ("confusion_grid", M.confusion_grid, Q.CONFUSION_GRID_SQL),
    ("precision_recall_grid", M.precision_recall_grid, Q.PRECISION_RECALL_GRID_SQL),
    ("operating_point", M.operating_point, Q.OPERATING_POINT_SQL),
    ("score_quantiles", M.score_quantiles, Q.SCORE_QUANTILES_SQL),
    ("score_histogram", M.score_histogram, Q.SCORE_HISTOGRAM_SQL),
    ("evaluation_by_result_set", M.evaluation_by_result_set, Q.EVALUATION_BY_RESULT_SET_SQL),
    ("rank_by_risk", lambda df: M.rank_by_risk(df.where("result_set = 'random'")),
     Q.RANK_BY_RISK_SQL.replace("FROM scored", "FROM scored WHERE result_set = 'random'")),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(scored, con, name, fn, sql):
    got = spark_rows(fn(scored))
    want = normalized(con.execute(sql).fetchall())
    assert len(got) == len(want)
    assert got == want


def _one(df, col, group="example"):
    return df.where(f"result_set = '{group}'").first()[col]


def test_worked_example(scored):
    assert _one(M.roc_auc(scored), "roc_auc") == pytest.approx(0.766667, abs=1e-6)
    assert _one(M.pr_auc(scored), "pr_auc") == pytest.approx(0.627778, abs=1e-6)
    assert _one(M.average_precision(scored), "average_precision") == pytest.approx(0.588889, abs=1e-6)
    best = M.best_f1_threshold(scored).where("result_set = 'example'").first()
    assert best["best_threshold"] == 0.4 and best["best_f1"] == pytest.approx(0.75)
    g = M.confusion_grid(scored).where("result_set = 'example' and threshold = 0.4").first()
    assert (g["tn"], g["fp"], g["fn"], g["tp"]) == (3, 2, 1, 2)
    pr = M.precision_recall_grid(scored).where("result_set = 'example' and threshold = 0.9").first()
    assert (pr["precision"], pr["recall"]) == (0.0, 0.0)
    q = M.score_quantiles(scored).where("result_set = 'example'").first()
    assert [q["min"], q["q1"], q["median"], q["q3"], q["max"]] == pytest.approx([0.1, 0.275, 0.5, 0.75, 0.9])


def test_one_class_group_has_null_areas(scored):
    assert _one(M.roc_auc(scored), "roc_auc", "negatives") is None
    assert _one(M.pr_auc(scored), "pr_auc", "negatives") is None


def test_histogram_edges_and_mass(scored):
    h = M.score_histogram(scored).where("result_set = 'negatives' and label is null and count > 0")
    assert sorted(r["bin"] for r in h.collect()) == [0, 29, 34, 49]
    assert all(r["density"] == pytest.approx(12.5) for r in h.collect())
    tot = M.score_histogram(scored).groupBy("result_set", "label").agg({"density": "sum"}).collect()
    assert all(r[2] * 0.02 == pytest.approx(1.0) for r in tot)


def test_roc_auc_equals_pair_statistic(scored):
    rows = [r for r in _rows() if r[0] == "random"]
    pos = [s for _, _, y, s in rows if y == 1]
    neg = [s for _, _, y, s in rows if y == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    assert _one(M.roc_auc(scored), "roc_auc", "random") == pytest.approx(wins / (len(pos) * len(neg)))


def test_binned_auc_close_to_exact(scored):
    exact = {r["result_set"]: r["roc_auc"] for r in M.roc_auc(scored).collect()}
    for r in M.roc_auc_binned(scored).collect():
        if exact[r["result_set"]] is None:
            assert r["roc_auc"] is None
        else:
            assert abs(r["roc_auc"] - exact[r["result_set"]]) <= 0.005


def test_running_sums_stable_under_repartitioning(spark, scored):
    a = spark_rows(M.threshold_counts(scored))
    b = spark_rows(M.threshold_counts(scored.repartition(1)))
    c = spark_rows(M.threshold_counts(scored.repartition(17, "score")))
    assert a == b == c


def test_rank_top_k(scored):
    full = M.rank_by_risk(scored.where("result_set = 'random'"))
    top = M.rank_by_risk(scored.where("result_set = 'random'"), k=25)
    assert spark_rows(top) == spark_rows(full.where("rank <= 25"))


def test_quantiles_approx_rank_error(scored):
    rows = sorted(s for g, _, _, s in _rows() if g == "random")
    n = len(rows)
    q = M.score_quantiles_approx(scored).where("result_set = 'random'").first()
    for p, name in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
        ranks = [i for i, v in enumerate(rows) if v == q[name]]
        assert any(abs(i - (n - 1) * p) <= 0.01 * n for i in ranks)
