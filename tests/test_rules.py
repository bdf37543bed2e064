"""What each rule of the cohort, the labels, the roll-ups and the feature table decides, on rows made up for the tests.

All expected results are written out. A member stands for each rule, so a rule that is lost or changed fails a test.
"""

import datetime as dt
import decimal
import hashlib

import pytest

from memberlapse.operators import cohort as C
from memberlapse.operators import rollups as R
from memberlapse.plans import features as P

from warehouse import OPEN, members, warehouse

D, T = dt.date, dt.datetime
STOP = "2020-08-31"

# Who is in the cohort of August 2020, and whether they have left a year later.
LABELS = {
    "stays": ({}, 0),
    "changes plan": ({"later": {"product_key": 8}}, 0),
    "is gone": ({"later": None}, 1),
    "has it second a year later": ({"later": {"primacy_order": 2}}, 1),
    "has another product a year later": ({"later": {"product_key": 1}}, 1),
    "comes back a month late": ({"later": {"member_month_date": D(2021, 9, 1)}}, 1),
    "just old enough": ({"member_month_fact": {"age_years": 19}}, 0),
}
OUTSIDE = {
    "aged 18": {"member_month_fact": {"age_years": 18}},
    "no age": {"member_month_fact": {"age_years": None}},
    "status in capitals": {"member_month_fact": {"member_month_status_desc": "ACTIVE"}},
    "status with a space": {"member_month_fact": {"member_month_status_desc": "Active "}},
    "second coverage": {"member_month_fact": {"primacy_order": 2}},
    "second span": {"eligibility_fact": {"primacy_order": 2}},
    "void span": {"eligibility_fact": {"void_flag": "Y"}},
    "deleted span": {"eligibility_fact": {"deleted_flag": "Y"}},
    "span without flag": {"eligibility_fact": {"deleted_flag": None}},
    "another product": {"member_month_fact": {"product_key": 1}},
    "died later": {"member_dim": {"date_of_death": D(2023, 5, 1)}},
    "address ended": {"member_history_dim": {"thru_date": D(2020, 8, 15)}},
    "address begins late": {"member_history_dim": {"from_date": D(2020, 9, 1)}},
    "another month": {"member_month_fact": {"member_month_date": D(2020, 7, 1)}},
}


@pytest.fixture(scope="module")
def people(spark):
    return members(spark, {**{name: case for name, (case, _) in LABELS.items()}, **OUTSIDE})


def found(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_cohort_and_labels(spark, people):
    labels = {name: label for name, (_, label) in LABELS.items()}
    assert {r.member_id for r in C.build_cohort(spark, people, STOP).collect()} == set(labels)
    assert dict(found(C.churn_labels(spark, people, STOP), "member_id", "quit_plan")) == labels
    assert {r.member_id for r in C.retained_members(spark, people, STOP).collect()} == {n for n, left in labels.items() if not left}
    unknown = C.churn_labels_censored(spark, people, STOP, data_through="2021-07-01").collect()
    assert {r.member_id: r.quit_plan for r in unknown} == dict.fromkeys(labels)
    months = C.eligible_member_months(spark, people, "2020-08-01")
    # Addresses play no part in a month's eligibility.
    assert {r.member_id for r in months.collect()} == set(labels) | {"address ended", "address begins late"}


def test_address_versions_in_force(spark):
    days = {1: (D(2020, 8, 31), OPEN), 2: (D(2015, 1, 1), D(2020, 8, 31)), 3: (D(2020, 9, 1), OPEN), 4: (D(2015, 1, 1), D(2020, 8, 30)),
            5: (D(2015, 1, 1), None)}
    t = warehouse(spark, member_history_dim=[{"member_history_key": k, "from_date": a, "thru_date": b} for k, (a, b) in days.items()])
    assert found(C.member_history_as_of(spark, t, STOP), "member_history_key") == [(1,), (2,)]


def test_county_most_members_of_a_zip_live_in(spark):
    version = lambda key, member, zip_code, county, day=T(2020, 1, 1): {
        "member_history_key": key, "member_key": member, "physical_zip_code": zip_code, "physical_county_key": county, "update_date": day}
    t = warehouse(spark, member_history_dim=[
        version(1, 1, "12345-0001", 10), version(2, 1, "12345", 10), version(3, 2, "12345", 20), version(4, 3, "12345", 20),
        version(5, 4, "12345", 10, T(2020, 8, 31)), version(6, 8, "12345", 10, T(2020, 8, 30, 23)), version(7, 5, "00501", 40),
        version(8, 6, "00501", 30), version(9, 7, "123", 50), version(10, 8, "99999", 0), version(11, 9, "99999", 999),
        version(12, 9, "00501", 0), version(13, 9, "00501", None), version(14, 9, "12345", 20)])
    assert found(C.zip_county_support(spark, t, STOP), "zip_code", "county_key", "zip_cnt") == [
        ("00501", 30, 1), ("00501", 40, 1), ("12345", 10, 2), ("12345", 20, 3)]
    assert found(C.zip_modal_county(spark, t, STOP), "zip_code", "county_key") == [("00501", 30), ("12345", 20)]
    counties = {r.member_history_key: (r.resolved_county_key, r.fips_county_code) for r in C.member_county_resolution(spark, t, STOP).collect()}
    assert [counties[k] for k in (2, 10, 11, 12, 13)] == [(10, "00010"), (None, None), (999, None), (30, "00030"), (30, "00030")]


def test_vulnerability_ranks_of_the_snapshot_month(spark):
    rank = lambda fips, first, last, value: {"fips": fips, "from_date": first, "thru_date": last, "rpl_themes": value}
    t = members(spark, {"known": {}, "no county": {"member_history_dim": {"physical_county_key": 50}}}, svi_rank=[
        rank("00010", D(2018, 1, 1), D(2020, 7, 31), 0.1), rank("00010", D(2020, 8, 1), D(2021, 12, 31), 0.2), rank("00020", D(2018, 1, 1), OPEN, 0.3)])
    assert found(C.member_vulnerability_ranks(spark, t, STOP), "member_month_key", "rpl_themes") == [(1, 0.2), (2, None)]


def test_claims_of_the_lagged_window(spark):
    line = lambda claim, status, kind, day, billed, denial=0, allowed=0, version=1: {
        "claim_number": claim, "claim_line_number": 1, "member_history_key": version, "claim_status_code": status, "claim_type_code": kind,
        "service_thru_date": day, "billed_amt": decimal.Decimal(billed), "member_denial_amt": decimal.Decimal(denial),
        "net_allowed_amt": decimal.Decimal(allowed)}
    t = members(spark, {"both": {}, "paid only": {}, "none": {}, "aged 18": OUTSIDE["aged 18"]}, claim_line_fact=[
        line("c1", 2, 1, D(2018, 12, 1), 100), line("c1", 2, 1, D(2020, 5, 31), 50, version=50), line("c0", 2, 1, D(2018, 11, 30), 900),
        line("c2", 2, 2, D(2019, 6, 1), 70), line("c3", 2, 3, D(2020, 6, 1), 90), line("c4", 4, 5, D(2019, 6, 1), 80, 5, 60),
        line("c5", 1, 1, D(2019, 6, 1), 40), line("c6", 4, 3, D(2019, 6, 1), 10, 1, 9, 2), line("c6", 4, 3, D(2019, 6, 1), -10, -1, -9, 2),
        line("c7", 4, 3, D(2019, 6, 1), 10, 1, 9, 4)], member_history_dim=[
        # another version of the first member's address, long past
        {"member_history_key": 50, "member_key": 1, "member_id": "both", "thru_date": D(2016, 1, 1)}])
    window = dict(start="2020-01-01", stop=STOP)
    assert found(R.denied_claims(spark, t, **window), "member_id", "denied_count", "denied_amt") == [("both", 1, 150)]
    assert found(R.paid_claims(spark, t, **window), "member_id", "paid_count", "member_amt", "allowed_amt") == [
        ("both", 1, 5, 60), ("paid only", 1, 0, 0)]


def test_contacts_inside_the_window(spark):
    entry = lambda case, day, detail=1, member=1: {"member_crm_case_key": case, "member_key": member, "member_crm_case_detail_key": detail,
                                                   "create_date_time": day}
    inside = T(2020, 8, 31, 23, 59)
    t = members(spark, {"calls": {}, "never": {}, "aged 18": OUTSIDE["aged 18"]}, crm_case_history=[
        entry(1, inside), entry(1, inside), entry(2, T(2020, 1, 1)), entry(3, inside, None), entry(4, T(2020, 9, 1)),
        entry(5, T(2019, 12, 31, 23)), entry(6, inside, member=3)])
    assert found(R.contact_counts(spark, t, "2020-01-01", STOP), "member_key", "contact_count") == [(1, 3)]
    assert found(R.contact_case_counts(spark, t, "2020-01-01", STOP), "member_key", "case_count") == [(1, 2)]


def test_conditions_of_the_snapshot_month(spark):
    row = lambda month, group, category, count: {"member_month_key": month, "cchg_identification_key": 1, "cchg_grouping_code": group,
                                                 "cchg_category_code": category, "cchg_category_cnt": count}
    t = members(spark, {"healthy": {}, "ill": {}, "unknown": {}}, condition_fact=[row(1, 1, 10, 3), row(2, 2, 201, 2), row(2, 2, 202, 2), row(1002, 2, 203, 9)])
    assert found(R.condition_profile(spark, t, STOP), "member_key", "cchg_cat_rollup_code", "cchg_cat", "cc_disease_cnt") == [
        (1, 1, 999, 0), (2, 2, 201, 2), (2, 2, 202, 2), (3, None, None, None)]


def test_features_of_one_member(spark):
    assign = lambda member, practitioner=1, organisation=1, day=D(2020, 8, 15): {
        "member_key": member, "month_date": day, "month_date_key": int(f"{day:%Y%m%d}"), "practitioner_provider_history_key": practitioner,
        "practice_provider_history_key": 2, "provider_organization_key": organisation, "provider_organization_name": "Good Care"}
    provider = lambda key, name, specialty: {"provider_history_key": key, "provider_full_name": name, "provider_type_code": "MD",
                                             "primary_specialty_key": specialty, "primary_region": "North", "physical_longitude": 0.0, "physical_latitude": 1.0}
    home = {"member_history_dim": {"physical_longitude": 0.0, "physical_latitude": 0.0}}
    cases = {"seen": home, "wrong month": home, "no specialty": home, "no organisation": home, "practitioner unknown": home}
    t = members(spark, cases, member_pcp_month_fact=[assign(1), assign(2, day=D(2020, 7, 15)), assign(3, 3), assign(4, organisation=None), assign(5, 9)],
                provider_history_dim=[provider(1, "Lee, Kim md", 5), provider(2, "Group", None), provider(3, "Roe, Sam", None)])
    rows = {r.member_id: r.asDict() for r in P.build_features(spark, t, "2020-01-01", STOP).collect()}
    assert set(rows) == set(cases)
    seen = {k: v for k, v in rows["seen"].items() if v is not None}
    assert seen.pop("distance_in_km") == pytest.approx(111.19508, abs=1e-5)
    assert seen == {
        "member_id": "seen", "product_type_code": "7", "product_name": "Plan 7", "age": 70.0, "gender_code": "F", "member_physical_zip_code": "12345",
        "part_c_flag": "Y", "part_d_flag": "N", "provider_organization_name": "GOOD CARE", "practitioner_full_name": "LEE, KIM MD",
        "practitioner_provider_type_code": "MD", "practitioner_primary_region": "North", "contact_count": 0, "quit_plan": 0}
    assert all(rows[name]["practitioner_full_name"] is None and rows[name]["distance_in_km"] is None for name in cases if name != "seen")


def test_training_set_keeps_each_members_latest_window(spark):
    t = members(spark, {"twice": {}, "once": {"later": None}})
    rows = found(P.build_training_set(spark, t), "member_id", "window_stop", "features_id")
    assert rows == [("once", D(2020, 8, 31), _md5("once/2020-08-31")), ("twice", D(2021, 8, 31), _md5("twice/2021-08-31"))]
    balance = found(P.cohort_class_balance(spark, t), "window_stop", "members", "leavers", "pct_quit")
    assert balance == [(D(2020, 8, 31), 2, 1, 50.0), (D(2021, 8, 31), 1, 1, 100.0), (D(2022, 8, 31), 0, 0, None)]


def _md5(text):
    return hashlib.md5(text.encode()).hexdigest()
