"""Refreshed windows equal full builds, and only concerned members are built anew."""

import pytest
from pyspark.sql import functions as F

from memberlapse.functions.expressions import ObservationWindow
from memberlapse.plans import features as P
from memberlapse.plans import refresh as R
from memberlapse.sources.tables import load_tables

from helpers import spark_rows

WINDOW = ObservationWindow.of("2022-01-01", "2022-08-31")


def test_late_rows_of_all_kinds_in_two_batches(spark, sf001, tmp_path):
    whole = load_tables(spark, sf001)
    # Every fifth address version, claim line and case entry arrives late, half of them later still.
    keys = {"member_history_dim": "member_history_key", "claim_line_fact": "claim_number", "crm_case_history": "member_crm_case_key"}
    part = {name: F.pmod(F.xxhash64(key), F.lit(10)) for name, key in keys.items()}
    first = whole.with_frames(**{n: whole[n].where(p > 1) for n, p in part.items()})
    second = whole.with_frames(**{n: whole[n].where(p > 0) for n, p in part.items()})
    path = str(tmp_path / "window")
    R.store_window(first, WINDOW, path)
    before = R.stored_window(spark, path).checkpoint()
    R.refresh_window(first, second, {n: whole[n].where(p == 1) for n, p in part.items()}, WINDOW, path)
    R.refresh_window(second, whole, {n: whole[n].where(p == 0) for n, p in part.items()}, WINDOW, path)
    full = P.features_of(whole, WINDOW)
    assert spark_rows(R.stored_window(spark, path)) == spark_rows(full) != spark_rows(before)


def test_one_claim_line_rebuilds_one_member(spark, sf001, tmp_path):
    before = load_tables(spark, sf001)
    paid = P.features_of(before, WINDOW).where("paid_count > 0").orderBy("member_id").first().member_id
    versions = before["member_history_dim"].where(F.col("member_id") == paid)
    line = before["claim_line_fact"].where("claim_status_code = 4 and claim_type_code = 1 and service_thru_date = '2022-03-01'").limit(1)
    line = line.drop("member_history_key").crossJoin(versions.select("member_history_key").limit(1)).withColumn(
        "claim_number", F.lit("made up for the test")).select(*before["claim_line_fact"].columns).checkpoint()
    if not line.count():
        pytest.skip("no claim line to copy")
    path = str(tmp_path / "window")
    R.store_window(before, WINDOW, path)
    after = before.with_frames(claim_line_fact=before["claim_line_fact"].unionByName(line))
    changed = R.refresh_window(before, after, {"claim_line_fact": line}, WINDOW, path).collect()
    assert [r.member_id for r in changed] == [paid] and "paid_count" in changed[0].changed_columns.split(",")
    assert changed[0].rows_before == changed[0].rows_after > 0
    assert spark.read.parquet(f"{path}/rows/generation=1").select("member_id").distinct().count() == 1
    with pytest.raises(ValueError):
        R.concerned_members(before, after, {"member_month_fact": line}, WINDOW)
