"""Per-member feature blocks joined onto the cohort.

Each block restricts its fact table to cohort members with a semi-join and
aggregates before it joins back, so a fact table is shuffled once and only
its roll-up meets the cohort. Unless the cohort's address versions are few
enough to be sent to the claim lines, these are pre-aggregated to one row per
(address version, status, claim) before the address join, which collapses
repeated lines of one claim map-side; a member whose address version holds
a large share of all lines is then split by adaptive skew-join handling.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlapse.functions.expressions import (
    ObservationWindow,
    as_date,
    between_inclusive,
    month_key,
    shift_date_months,
    sphere_distance_km,
)
from memberlapse.operators.cohort import DEFAULT_STOP, EligibilityRules, _build_cohort
from memberlapse.sources.tables import Tables, load_tables

DEFAULT_START = "2020-01-01"

CONDITION_CODE_COLUMNS = (
    "cancer_severity_code", "cancer_active_code", "copd_severity_code",
    "diabetes_severity_code", "hypertension_severity_code",
)
CONDITION_FLAG_COLUMNS = (
    "high_opioid_usage_flag", "polypharmacy_status_flag", "frequent_er_flag",
    "frequent_imaging_flag", "frequent_inpatient_admission_flag", "comorbidity_flag",
)

# Totals of decimal(18,2) amounts: ten more integer digits than a single amount.
MONEY_TOTAL = "decimal(28,2)"

# Grouping code of the healthy group, and the category code that replaces its category.
HEALTHY_GROUPING_CODE = 1
HEALTHY_CATEGORY = 999


@dataclass(frozen=True)
class ClaimRules:
    """Which claim lines count, and the lag of the claims window behind the observation window."""

    claim_types: tuple[int, ...] = (1, 3, 5)  # professional, other, pharmacy
    denied_status: int = 2
    paid_status: int = 4
    start_lag_months: int = 13
    stop_lag_months: int = 3


def _window(start, stop) -> ObservationWindow:
    return ObservationWindow.of(start, stop)


def recode_when(condition, overrides: dict, passthrough: dict):
    """Columns that take ``overrides`` values when ``condition`` holds, else ``passthrough`` columns."""
    return [F.when(condition, F.lit(v)).otherwise(passthrough[name]).alias(name)
            for name, v in overrides.items()]


# So many keys of a cohort at most are sent to all executors, to pick a fact table's rows where they are read.
SENT_KEYS = 4_000_000


def condition_profile_of(cohort: DataFrame, t: Tables, cohort_rows: int | None = None) -> DataFrame:
    """Chronic-condition rows of each cohort member-month, with the healthy group recoded.

    The condition table covers all months and has no date. If the caller knows that the cohort has few enough rows, only
    their conditions are shuffled; otherwise all are.
    """
    cond = t["condition_fact"].select(
        "member_month_key", "cchg_category_cnt", "cchg_grouping_code", "cchg_category_code",
        *CONDITION_CODE_COLUMNS, *CONDITION_FLAG_COLUMNS)
    if cohort_rows is not None and cohort_rows <= SENT_KEYS:
        cond = cond.join(F.broadcast(cohort.select("member_month_key")), "member_month_key", "left_semi")
    rows = cohort.select("member_key", "member_month_key").join(cond, "member_month_key", "left")
    healthy = F.col("cchg_grouping_code") == F.lit(HEALTHY_GROUPING_CODE)
    recoded = recode_when(healthy, {"cc_disease_cnt": 0, "cchg_cat": HEALTHY_CATEGORY},
                          {"cc_disease_cnt": F.col("cchg_category_cnt"),
                           "cchg_cat": F.col("cchg_category_code")})
    return rows.select(
        "member_key", "member_month_key", recoded[0],
        F.col("cchg_grouping_code").alias("cchg_cat_rollup_code"), recoded[1],
        *CONDITION_CODE_COLUMNS, *CONDITION_FLAG_COLUMNS,
    ).distinct()


def condition_profile(spark: SparkSession, source, stop=DEFAULT_STOP,
                      rules: EligibilityRules = EligibilityRules()) -> DataFrame:
    """Condition grouping, severities and utilisation flags per cohort member-month."""
    t = load_tables(spark, source)
    return condition_profile_of(_build_cohort(t, as_date(stop), rules), t)


ATTRIBUTION_COLUMNS = (
    "member_key", "most_recent_member_year_month", "month_date", "provider_organization_name",
    "practitioner_full_name", "practice_full_name", "practitioner_physical_longitude",
    "practitioner_physical_latitude", "practitioner_provider_type_code",
    "practitioner_provider_type_desc", "practitioner_primary_specialty_desc",
    "practitioner_primary_region",
)


def provider_attribution_of(cohort: DataFrame, t: Tables) -> DataFrame:
    """Primary-care assignments in the cohort month that lie inside the eligibility span.

    An assignment is dropped unless its practitioner and practice exist, it
    names an organisation, and the practitioner has a specialty.
    """
    c = cohort.select(F.col("member_key").alias("_c_member_key"), "most_recent_member_year_month",
                      F.col("from_date").alias("_c_from"), F.col("thru_date").alias("_c_thru"))
    months = c.select(F.col("most_recent_member_year_month").alias("_ym")).distinct()
    pcp = t["member_pcp_month_fact"].where(F.col("provider_organization_key").isNotNull())
    # Keep only assignments of cohort months before the member join shuffles them. A month's text is made once for each
    # key that occurs, not for each assignment.
    dates = pcp.select("month_date_key").distinct().withColumn("_ym", month_key("month_date_key"))
    pcp = pcp.join(F.broadcast(dates.join(F.broadcast(months), "_ym", "left_semi")), "month_date_key")
    prov = t["provider_history_dim"]
    prv = prov.where(F.col("primary_specialty_key").isNotNull()).select(
        F.col("provider_history_key").alias("practitioner_provider_history_key"),
        F.col("provider_full_name").alias("_prv_name"),
        F.col("physical_longitude").alias("practitioner_physical_longitude"),
        F.col("physical_latitude").alias("practitioner_physical_latitude"),
        F.col("provider_type_code").alias("practitioner_provider_type_code"),
        F.col("provider_type_desc").alias("practitioner_provider_type_desc"),
        F.col("specialty_desc").alias("practitioner_primary_specialty_desc"),
        F.col("primary_region").alias("practitioner_primary_region"))
    prc = prov.select(F.col("provider_history_key").alias("practice_provider_history_key"),
                      F.col("provider_full_name").alias("_prc_name"))
    joined = (pcp
              .join(prv, "practitioner_provider_history_key")
              .join(prc, "practice_provider_history_key")
              .join(c, (F.col("member_key") == F.col("_c_member_key"))
                    & (F.col("_ym") == F.col("most_recent_member_year_month"))
                    & between_inclusive(F.col("month_date"), F.col("_c_from"), F.col("_c_thru"))))
    return joined.select(
        "member_key", "most_recent_member_year_month", "month_date",
        F.upper("provider_organization_name").alias("provider_organization_name"),
        F.upper("_prv_name").alias("practitioner_full_name"),
        F.upper("_prc_name").alias("practice_full_name"),
        "practitioner_physical_longitude", "practitioner_physical_latitude",
        "practitioner_provider_type_code", "practitioner_provider_type_desc",
        "practitioner_primary_specialty_desc", "practitioner_primary_region",
    ).distinct()


def provider_attribution(spark: SparkSession, source, stop=DEFAULT_STOP,
                         rules: EligibilityRules = EligibilityRules()) -> DataFrame:
    """Practitioner, practice and organisation assigned to each cohort member in the snapshot month."""
    t = load_tables(spark, source)
    return provider_attribution_of(_build_cohort(t, as_date(stop), rules), t)


def _cases_in_window(t: Tables, window: ObservationWindow) -> DataFrame:
    # Bounds on the timestamp itself so the filter reaches the Parquet scan:
    # date(ts) in [start, stop] is ts in [start 00:00, stop + 1 day 00:00).
    lo = dt.datetime.combine(window.start, dt.time())
    hi = dt.datetime.combine(window.stop + dt.timedelta(days=1), dt.time())
    return (t["crm_case_history"]
            .where(F.col("member_crm_case_detail_key").isNotNull()
                   & (F.col("create_date_time") >= F.lit(lo))
                   & (F.col("create_date_time") < F.lit(hi)))
            .select("member_key", "member_crm_case_key"))


def contact_counts_of(cohort: DataFrame, t: Tables, window: ObservationWindow,
                      distinct_cases: bool = False) -> DataFrame:
    """Case-history entries (or distinct cases) per cohort member created inside the window."""
    # Counted before the join, so a member with very many entries is one row by then.
    found = (F.count_distinct("member_crm_case_key").alias("case_count") if distinct_cases
             else F.count(F.lit(1)).alias("contact_count"))
    return _cases_in_window(t, window).groupBy("member_key").agg(found).join(cohort.select("member_key"), "member_key", "left_semi")


def contact_counts(spark: SparkSession, source, start=DEFAULT_START, stop=DEFAULT_STOP,
                   rules: EligibilityRules = EligibilityRules()) -> DataFrame:
    """Service-case history entries per cohort member created inside the window."""
    t = load_tables(spark, source)
    w = _window(start, stop)
    return contact_counts_of(_build_cohort(t, w.stop, rules), t, w)


def contact_case_counts(spark: SparkSession, source, start=DEFAULT_START, stop=DEFAULT_STOP,
                        rules: EligibilityRules = EligibilityRules()) -> DataFrame:
    """Distinct service cases per cohort member created inside the window."""
    t = load_tables(spark, source)
    w = _window(start, stop)
    return contact_counts_of(_build_cohort(t, w.stop, rules), t, w, distinct_cases=True)


def claims_window(window: ObservationWindow, rules: ClaimRules = ClaimRules()) -> tuple[dt.date, dt.date]:
    """The lagged claims window: ``[start - 13 months, stop - 3 months]`` by default."""
    return (shift_date_months(window.start, -rules.start_lag_months),
            shift_date_months(window.stop, -rules.stop_lag_months))


def claim_lines_in_window(lines: DataFrame, window: ObservationWindow,
                          rules: ClaimRules = ClaimRules()) -> DataFrame:
    """Denied and paid lines of the counted claim types inside the lagged window."""
    lo, hi = claims_window(window, rules)
    return lines.where(
        F.col("claim_type_code").isin(*rules.claim_types)
        & F.col("claim_status_code").isin(rules.denied_status, rules.paid_status)
        & (F.col("service_thru_date") >= F.lit(lo))
        & (F.col("service_thru_date") <= F.lit(hi)))


def claim_totals_per_claim(lines: DataFrame, owner: str = "member_history_key") -> DataFrame:
    """Sum amounts per (address version or other ``owner``, status, claim); repeats and reversals sum as stored."""
    return (lines.groupBy(owner, "claim_status_code", "claim_number")
            .agg(F.sum("billed_amt").alias("billed_amt"),
                 F.sum("member_denial_amt").alias("member_denial_amt"),
                 F.sum("net_allowed_amt").alias("net_allowed_amt")))


def cohort_history_keys(cohort: DataFrame, t: Tables) -> DataFrame:
    """Every address version (any period) of cohort members, matched on member_id as exact text."""
    ids = cohort.select("member_id").distinct()
    return (t["member_history_dim"].select("member_history_key", "member_id")
            .join(ids, "member_id", "left_semi"))


def member_claim_rollup(per_claim: DataFrame, rules: ClaimRules = ClaimRules()) -> DataFrame:
    """Denied and paid roll-ups per member_id from per-(member, status, claim) totals.

    Counts and amounts of a side are NULL when the member has no line of that status.
    """
    denied = F.col("claim_status_code") == F.lit(rules.denied_status)
    paid = F.col("claim_status_code") == F.lit(rules.paid_status)
    return (per_claim.groupBy("member_id").agg(
        F.count(F.when(denied, F.lit(1))).alias("_n_denied"),
        F.sum(F.when(denied, F.col("billed_amt"))).alias("denied_amt"),
        F.count(F.when(paid, F.lit(1))).alias("_n_paid"),
        F.sum(F.when(paid, F.col("member_denial_amt"))).alias("member_amt"),
        F.sum(F.when(paid, F.col("net_allowed_amt"))).alias("allowed_amt"))
        .select("member_id",
                F.when(F.col("_n_denied") > 0, F.col("_n_denied")).alias("denied_count"),
                F.col("denied_amt").cast(MONEY_TOTAL).alias("denied_amt"),
                F.when(F.col("_n_paid") > 0, F.col("_n_paid")).alias("paid_count"),
                F.col("member_amt").cast(MONEY_TOTAL).alias("member_amt"),
                F.col("allowed_amt").cast(MONEY_TOTAL).alias("allowed_amt")))


def claim_rollups_of(cohort: DataFrame, t: Tables, window: ObservationWindow,
                     rules: ClaimRules = ClaimRules(), versions: DataFrame | None = None) -> DataFrame:
    """Denied and paid roll-ups per cohort member_id in one scan of the claim lines.

    ``versions`` are the cohort's address versions, if the caller knows that they are few enough to be sent to all
    executors. Lines then meet their member where they are read, and are shuffled once, as totals of the cohort's claims.
    """
    lines = claim_lines_in_window(
        t["claim_line_fact"].select("claim_number", "member_history_key", "claim_status_code",
                                    "claim_type_code", "service_thru_date", "billed_amt",
                                    "member_denial_amt", "net_allowed_amt"),
        window, rules)
    if versions is not None:
        # one claim reached through several address versions counts once
        return member_claim_rollup(claim_totals_per_claim(lines.join(F.broadcast(versions), "member_history_key"), "member_id"), rules)
    per_version = claim_totals_per_claim(lines)
    per_claim = (per_version.join(cohort_history_keys(cohort, t), "member_history_key")
                 # one claim reached through several address versions counts once
                 .groupBy("member_id", "claim_status_code", "claim_number")
                 .agg(F.sum("billed_amt").alias("billed_amt"),
                      F.sum("member_denial_amt").alias("member_denial_amt"),
                      F.sum("net_allowed_amt").alias("net_allowed_amt")))
    return member_claim_rollup(per_claim, rules)


def denied_claims(spark: SparkSession, source, start=DEFAULT_START, stop=DEFAULT_STOP,
                  rules: EligibilityRules = EligibilityRules(),
                  claim_rules: ClaimRules = ClaimRules()) -> DataFrame:
    """Distinct denied claims and billed amount per cohort member over the lagged window."""
    t = load_tables(spark, source)
    w = _window(start, stop)
    r = claim_rollups_of(_build_cohort(t, w.stop, rules), t, w, claim_rules)
    return r.where(F.col("denied_count").isNotNull()).select("member_id", "denied_count", "denied_amt")


def paid_claims(spark: SparkSession, source, start=DEFAULT_START, stop=DEFAULT_STOP,
                rules: EligibilityRules = EligibilityRules(),
                claim_rules: ClaimRules = ClaimRules()) -> DataFrame:
    """Distinct paid claims, member and allowed amounts per cohort member over the lagged window."""
    t = load_tables(spark, source)
    w = _window(start, stop)
    r = claim_rollups_of(_build_cohort(t, w.stop, rules), t, w, claim_rules)
    return (r.where(F.col("paid_count").isNotNull())
            .select("member_id", "paid_count", "member_amt", "allowed_amt"))


def practitioner_distance_of(cohort: DataFrame, attribution: DataFrame) -> DataFrame:
    """Great-circle distance from each cohort row's address to each attributed practitioner."""
    c = cohort.select("member_key", "member_id", "member_physical_longitude",
                      "member_physical_latitude")
    a = attribution.select("member_key", "month_date", "practitioner_full_name",
                           "practitioner_physical_longitude", "practitioner_physical_latitude")
    return (c.join(a, "member_key")
            .select("member_key", "member_id", "month_date", "practitioner_full_name",
                    sphere_distance_km("member_physical_longitude", "member_physical_latitude",
                                       "practitioner_physical_longitude",
                                       "practitioner_physical_latitude").alias("distance_in_km"))
            .distinct())


def member_practitioner_distance(spark: SparkSession, source, stop=DEFAULT_STOP,
                                 rules: EligibilityRules = EligibilityRules()) -> DataFrame:
    """Distance in km between each cohort member and their attributed practitioner."""
    t = load_tables(spark, source)
    cohort = _build_cohort(t, as_date(stop), rules)
    return practitioner_distance_of(cohort, provider_attribution_of(cohort, t))
