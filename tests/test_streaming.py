"""Streaming roll-ups and scoring: restarts resume without skipping or double counting.

Claim lines and feature rows here are made up for the tests; files arrive in
two rounds with a restart of the stream (same checkpoint) in between.
"""

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from memberlapse.functions.expressions import ObservationWindow
from memberlapse.operators.rollups import claim_rollups_of
from memberlapse.sources.tables import SCHEMAS, Tables
from memberlapse.streaming.claims import current_rollup, start_claim_rollup_stream

from helpers import spark_rows

D = decimal.Decimal
WINDOW = ObservationWindow.of("2020-01-01", "2020-08-31")


def _line(claim, line, mhk, status, ctype, day, billed, denial, allowed):
    return (claim, line, mhk, status, ctype, day, billed, denial, allowed)


LINES = [
    # denied lines of one claim over two versions of member A, an in-window repeat, and a type-2 line
    _line("C1", 1, 10, 2, 1, dt.date(2018, 12, 1), D("100.00"), D("0"), D("0")),
    _line("C1", 2, 11, 2, 1, dt.date(2020, 5, 31), D("50.00"), D("0"), D("0")),
    _line("C1", 2, 11, 2, 1, dt.date(2020, 5, 31), D("50.00"), D("0"), D("0")),
    _line("C2", 1, 10, 2, 2, dt.date(2019, 6, 1), D("70.00"), D("0"), D("0")),
    _line("C3", 1, 10, 2, 3, dt.date(2020, 6, 1), D("90.00"), D("0"), D("0")),
    # paid claim of member A, then a late reversal of the same line
    _line("C4", 1, 10, 4, 5, dt.date(2019, 6, 1), D("80.00"), D("5.00"), D("60.00")),
    _line("C4", 1, 10, 4, 5, dt.date(2019, 6, 1), D("-80.00"), D("-5.00"), D("-60.00")),
    # member B: paid only, with a NULL amount; member C is not in the cohort
    _line("C5", 1, 20, 4, 1, dt.date(2019, 1, 1), D("10.00"), None, D("7.50")),
    _line("C6", 1, 30, 2, 1, dt.date(2019, 1, 1), D("10.00"), D("0"), D("0")),
    _line("C7", 1, None, 2, 1, dt.date(2019, 1, 1), D("10.00"), D("0"), D("0")),
]


@pytest.fixture()
def history(spark):
    return spark.createDataFrame([(10, "A"), (11, "A"), (20, "B")], "member_history_key long, member_id string")


def _write(spark, rows, path):
    spark.createDataFrame(rows, SCHEMAS["claim_line_fact"]).coalesce(1).write.mode("append").parquet(path)


def test_claim_stream_restart_matches_batch(spark, history, tmp_path):
    lines_path, state = str(tmp_path / "lines"), str(tmp_path / "state")
    _write(spark, LINES[:4], lines_path)
    start_claim_rollup_stream(spark, lines_path, history, WINDOW, state).awaitTermination()
    first = {r["member_id"]: r for r in current_rollup(spark, state).collect()}
    assert first["A"]["denied_count"] == 1 and first["A"]["denied_amt"] == D("200.00")
    _write(spark, LINES[4:7], lines_path)
    _write(spark, LINES[7:], lines_path)
    start_claim_rollup_stream(spark, lines_path, history, WINDOW, state, max_files_per_trigger=1).awaitTermination()
    # a restart with nothing new changes nothing
    start_claim_rollup_stream(spark, lines_path, history, WINDOW, state).awaitTermination()
    got = {r["member_id"]: r for r in current_rollup(spark, state).collect()}
    assert set(got) == {"A", "B"}
    a, b = got["A"], got["B"]
    assert (a["denied_count"], a["denied_amt"]) == (1, D("200.00"))
    assert (a["paid_count"], a["member_amt"], a["allowed_amt"]) == (1, D("0.00"), D("0.00"))
    assert b["denied_count"] is None and b["denied_amt"] is None
    assert (b["paid_count"], b["member_amt"], b["allowed_amt"]) == (1, None, D("7.50"))
    # the same lines as a batch give the same roll-up
    lines = spark.read.schema(SCHEMAS["claim_line_fact"]).parquet(lines_path)
    mh = history.withColumn("member_key", F.lit(1))
    t = Tables.of(spark, claim_line_fact=lines, member_history_dim=mh)
    cohort = spark.createDataFrame([("A",), ("B",)], "member_id string")
    batch = claim_rollups_of(cohort, t, WINDOW)
    assert spark_rows(batch) == spark_rows(current_rollup(spark, state))


def test_current_rollup_reads_a_snapshot_and_the_batches_since(spark, history, tmp_path):
    lines_path, state = str(tmp_path / "lines"), str(tmp_path / "state")
    for i in range(len(LINES)):
        _write(spark, LINES[i:i + 1], lines_path)
    run = lambda: start_claim_rollup_stream(spark, lines_path, history, WINDOW, state, max_files_per_trigger=1,
                                            generation=3).awaitTermination()
    run()
    found = current_rollup(spark, state)
    assert sum("/updates/" in f for f in found.inputFiles()) <= 2 and any("/snapshots/2/" in f for f in found.inputFiles())
    once = str(tmp_path / "once")
    start_claim_rollup_stream(spark, lines_path, history, WINDOW, once).awaitTermination()
    assert spark_rows(found) == spark_rows(current_rollup(spark, once))
    _write(spark, LINES[3:4], lines_path)  # a restart goes on in the same generation
    run()
    changed = {r["member_id"]: r["denied_amt"] for r in current_rollup(spark, state).collect()}
    assert changed["A"] == D("200.00") and current_rollup(spark, str(tmp_path / "never")).count() == 0


def test_other_rules_get_their_own_claim_stream(spark, sf001):
    from memberlapse.operators.cohort import EligibilityRules
    from memberlapse.operators.rollups import denied_claims
    from memberlapse.streaming.claims import claim_rollup_stream

    every = claim_rollup_stream(spark, sf001)
    some = EligibilityRules(product_type_codes=(7,))
    found = claim_rollup_stream(spark, sf001, rules=some).where("denied_count is not null")
    assert spark_rows(found.select("member_id", "denied_count", "denied_amt")) == spark_rows(denied_claims(spark, sf001, rules=some))
    assert 0 < found.count() < every.count()


def test_scoring_stream_scores_each_row_once(spark, tmp_path):
    from memberlapse.operators import dataset as Dset
    from memberlapse.operators import models as ML
    from memberlapse.plans.features import FEATURE_SCHEMA, with_row_id
    from memberlapse.streaming.scoring import read_stream_scores, start_scoring_stream

    import test_models as TM

    rows = TM._rows(200, seed=9)
    df = spark.createDataFrame([tuple(r[c.name] for c in FEATURE_SCHEMA.fields) for r in rows], FEATURE_SCHEMA)
    keyed = with_row_id(df.withColumn("window_stop", F.lit(dt.date(2022, 8, 31))))
    model = ML.refit(Dset.stratified_split(keyed, seed=1).where("result_set = 'train'"),
                     "boosted_trees", TM.SMALL_GBT)
    inp, out = str(tmp_path / "in"), str(tmp_path / "out")
    df.where("member_id < '0000000120'").write.mode("append").parquet(inp)
    start_scoring_stream(spark, model, inp, out, dt.date(2022, 8, 31)).awaitTermination()
    df.where("member_id >= '0000000120'").write.mode("append").parquet(inp)
    start_scoring_stream(spark, model, inp, out, dt.date(2022, 8, 31)).awaitTermination()
    start_scoring_stream(spark, model, inp, out, dt.date(2022, 8, 31)).awaitTermination()
    streamed = read_stream_scores(spark, out)
    assert streamed.count() == 200
    assert streamed.select("features_id").distinct().count() == 200
    batch = ML.score(model, keyed).select("features_id", "member_id", "prediction")
    assert spark_rows(streamed.select("features_id", "member_id", "prediction")) == spark_rows(batch)
