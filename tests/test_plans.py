"""Physical plans: filters reach the scans, no Cartesian products, no Python in the hot path."""

import threading

import pytest

from memberlapse.functions.expressions import ObservationWindow
from memberlapse.operators import cohort as C
from memberlapse.operators import rollups as R
from memberlapse.operators import metrics as M
from memberlapse.plans import features as P
from memberlapse.plans import jobs
from memberlapse.sources.buckets import bucketed
from memberlapse.sources.tables import load_tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


QUERIES = [
    ("build_cohort", lambda s, d: C.build_cohort(s, d)),
    ("churn_labels", lambda s, d: C.churn_labels(s, d)),
    ("denied_claims", lambda s, d: R.denied_claims(s, d)),
    ("provider_attribution", lambda s, d: R.provider_attribution(s, d)),
    ("features", lambda s, d: P.features_of(load_tables(s, d), ObservationWindow.of("2020-01-01", "2020-08-31"))),
]


@pytest.mark.parametrize("name,fn", QUERIES, ids=[q[0] for q in QUERIES])
def test_no_cartesian_or_nested_loop(spark, sf001, name, fn):
    plan = _plan(fn(spark, sf001))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_snapshot_month_filter_reaches_scan(spark, sf001):
    text = _formatted(C.build_cohort(spark, sf001))
    scans = [blk for blk in text.split("\n\n") if "Scan parquet" in blk and "member_month_fact" in blk]
    assert scans and all("member_month_date" in blk.split("PushedFilters")[1].split("\n")[0]
                         for blk in scans if "PushedFilters" in blk)


def test_claim_window_filter_reaches_scan(spark, sf001):
    text = _formatted(R.denied_claims(spark, sf001))
    scans = [blk for blk in text.split("\n\n") if "Scan parquet" in blk and "claim_line_fact" in blk]
    assert scans
    pushed = " ".join(blk.split("PushedFilters")[1].split("\n")[0] for blk in scans)
    assert "service_thru_date" in pushed and "claim_type_code" in pushed


def test_scan_reads_only_needed_columns(spark, sf001):
    text = _formatted(R.contact_counts(spark, sf001))
    blk = [b for b in text.split("\n\n") if "Scan parquet" in b and "crm_case_history" in b][0]
    schema = blk.split("ReadSchema:")[1].split("\n")[0]
    assert "history_status" not in schema and "history_date_time" not in schema


def test_running_totals_window_is_partitioned(spark):
    rows = spark.createDataFrame([("a", i % 2, i / 100.0) for i in range(100)],
                                 "result_set string, label int, score double")
    plan = _plan(M.threshold_counts(rows))
    for line in plan.split("\n"):
        if "Window [" in line and "_bucket" not in line and "result_set" not in line:
            pytest.fail("unpartitioned window: " + line)


def test_bucketed_tables_join_without_a_shuffle(spark, sf001, tmp_path):
    window = ObservationWindow.of("2020-01-01", "2020-08-31")
    tables = bucketed(spark, sf001, str(tmp_path), buckets=8)
    before = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    spark.conf.set("spark.sql.adaptive.enabled", False)
    try:
        cohort = C.build_cohort(spark, sf001).checkpoint()
        for block in (R.condition_profile_of(cohort, tables), R.contact_counts_of(cohort, tables, window)):
            lines = _plan(block).split("\n")
            place = lambda line: max(line.find("+- "), line.find(":- "))
            at = next(i for i, line in enumerate(lines) if "FileScan" in line and "Bucketed: true" in line)
            above, depth = [], place(lines[at])
            for line in reversed(lines[:at]):  # what stands over the scan
                if place(line) < depth:
                    above.append(line)
                    depth = place(line)
            joined = next(i for i, line in enumerate(above) if "SortMergeJoin" in line)
            assert not any("Exchange" in line for line in above[:joined]), above
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert P.features_of(tables, window).exceptAll(P.build_features(spark, sf001)).count() == 0


def test_only_conditions_of_the_cohort_are_shuffled(spark, sf001):
    tables = load_tables(spark, sf001)
    cohort = C.build_cohort(spark, sf001).checkpoint()
    picked, whole = R.condition_profile_of(cohort, tables, cohort.count()), R.condition_profile_of(cohort, tables, R.SENT_KEYS + 1)
    assert ["LeftSemi" in _plan(block) for block in (picked, whole)] == [True, False]
    assert sorted(map(str, picked.collect())) == sorted(map(str, whole.collect()))


def test_model_families_are_trained_at_the_same_time(spark, monkeypatch):
    all_started = threading.Barrier(4, timeout=20)
    monkeypatch.setattr(jobs, "build_training_set", lambda *_: None)
    monkeypatch.setattr(jobs, "train_model", lambda spark, source, model_type, seed: (all_started.wait(), model_type)[1])
    assert jobs.train_models(spark, "") == {name: name for name in jobs.ML.MODEL_TYPES}


def test_holdout_grids_can_be_read_back(spark, tmp_path):
    from memberlapse.plans import evaluation as E
    from memberlapse.sources import runs

    labels = spark.createDataFrame([(str(i), i % 2) for i in range(10)], "features_id string, quit_plan int")
    scores = spark.createDataFrame([(str(i), i / 10) for i in range(10)], "features_id string, prediction double")
    runs.write_scoring_run(str(tmp_path), "m", "2022-08-31", "r", {"labels": labels, "scores": scores})
    assert E.evaluate_holdout(spark, str(tmp_path), "m", "2022-08-31", "r").count() == 17
    grids = {n: {round(r.threshold, 1): r for r in E.read_grid(spark, str(tmp_path), "m", "2022-08-31", "r", n).collect()} for n in E.GRIDS}
    # Above 0.5 lie 0.6 to 0.9, two leavers among them.
    half = grids["confusion"][0.5]
    assert (half.tn, half.fp, half.fn, half.tp) == (3, 2, 3, 2)
    assert (grids["precision_recall"][0.5].precision, grids["precision_recall"][0.5].recall) == (0.5, 0.4)


def test_sent_address_versions_give_the_same_claims_with_one_shuffle_of_lines(spark, sf001):
    t, window = load_tables(spark, sf001), ObservationWindow.of("2020-01-01", "2020-08-31")
    cohort = C.build_cohort(spark, sf001).checkpoint()
    versions = R.cohort_history_keys(cohort, t).checkpoint()
    sent, shuffled = (R.claim_rollups_of(cohort, t, window, versions=v) for v in (versions, None))
    # the totals of a claim and those of a member are shuffled, single lines are not
    assert _plan(sent).count("Exchange hashpartitioning") == 2 < _plan(shuffled).count("Exchange hashpartitioning")
    assert sorted(sent.collect()) == sorted(shuffled.collect())


def test_reports_rank_the_scores_once(spark, tmp_path, monkeypatch):
    made, table = [], M.threshold_table
    monkeypatch.setattr(M, "threshold_table", lambda *args: made.append(1) or table(*args))
    rows = [("test", i % 2, i / 10) for i in range(8)] + [("train", int(i > 4), i / 10) for i in range(9)]
    scored = spark.createDataFrame(rows, "result_set string, quit_plan int, prediction double")
    jobs._write_reports(str(tmp_path), scored)
    assert len(made) == 1
    plain = scored.select("result_set", scored.quit_plan.alias("label"), scored.prediction.alias("score"))
    for name in ("roc_curve", "pr_curve", "threshold_curves", "best_f1_threshold"):
        stored = spark.read.parquet(f"{tmp_path}/reports/{name}")
        assert sorted(map(str, stored.collect())) == sorted(map(str, getattr(M, name)(plain).collect()))
