"""Point-in-time cohort, address resolution and churn labels.

A cohort is the set of members eligible for primary Medicare Advantage
coverage in the last month of an observation window. The label asks whether
the same member is still eligible a year later. Everything here is one lazy
DataFrame plan: filters on the snapshot month reach the Parquet scan, the
fixed reference dimensions (products, counties, vulnerability ranks) are
broadcast, and every other join is left to adaptive execution, which sizes
the sides at run time and splits skewed partitions.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlapse.functions.expressions import (
    as_date,
    between_inclusive,
    date_lit,
    month_start_of,
    shift_date_months,
    zip5,
)
from memberlapse.sources.tables import Tables, load_tables

DEFAULT_STOP = "2020-08-31"


@dataclass(frozen=True)
class EligibilityRules:
    """Rules a member-month must pass to count as eligible.

    Text values are compared exactly: ``'ACTIVE'`` or ``'Active '`` do not
    pass. A NULL in any tested column fails.
    """

    status: str = "Active"
    primacy_order: int = 1
    product_type_codes: tuple[int, ...] = (7, 8, 9)  # Medicare Advantage HMO, PPO, special needs
    min_age_exclusive: int = 18
    void_flag: str = "N"
    deleted_flag: str = "N"


def _eligible_detail(t: Tables, rules: EligibilityRules, month: dt.date | None) -> DataFrame:
    """Member-months passing the rules, with the product, eligibility and member columns."""
    mmf = t["member_month_fact"]
    if month is not None:
        mmf = mmf.where(F.col("member_month_date") == date_lit(month))
    mmf = mmf.where(
        (F.col("member_month_status_desc") == F.lit(rules.status))
        & (F.col("primacy_order") == F.lit(rules.primacy_order))
        & (F.col("age_years") > F.lit(rules.min_age_exclusive))
    )
    member = t["member_dim"].where(F.col("date_of_death").isNull()).select("member_key", "member_id")
    product = (t["product_dim"]
               .where(F.col("product_type_code").isin(*rules.product_type_codes))
               .select("product_key", "product_type_code", "product_type_name", "product_name"))
    elig = (t["eligibility_fact"]
            .where((F.col("primacy_order") == F.lit(rules.primacy_order))
                   & (F.col("void_flag") == F.lit(rules.void_flag))
                   & (F.col("deleted_flag") == F.lit(rules.deleted_flag)))
            .select("eligibility_key", "from_date", "thru_date",
                    "medical_coverage_flag", "pharmacy_coverage_flag"))
    return (mmf
            .join(member, "member_key")
            # product_dim is a fixed reference table of a few rows
            .join(F.broadcast(product), "product_key")
            .join(elig, "eligibility_key"))


def eligible_member_months(spark: SparkSession, source, month: str | dt.date | None = None,
                           rules: EligibilityRules = EligibilityRules()) -> DataFrame:
    """Every member-month (optionally one month) passing the eligibility rules.

    One row per kept ``member_month_key``; logical duplicates under other keys
    stay separate rows.
    """
    t = load_tables(spark, source)
    m = None if month is None else month_start_of(as_date(month))
    return _eligible_detail(t, rules, m).select(
        "member_month_key", "member_key", "member_id", "member_month_date",
        "product_type_code", "from_date", "thru_date")


def member_history_as_of(spark: SparkSession, source, as_of: str | dt.date = DEFAULT_STOP) -> DataFrame:
    """Address versions in force on ``as_of`` (both bounds inclusive, NULL bounds never match)."""
    t = load_tables(spark, source)
    d = date_lit(as_of)
    return (t["member_history_dim"]
            .where(between_inclusive(d, F.col("from_date"), F.col("thru_date")))
            .select("member_history_key", "member_key", "member_id", "from_date", "thru_date",
                    "physical_zip_code", "physical_county_key"))


def _zip_support_rows(t: Tables, stop: dt.date) -> DataFrame:
    counties = t["county_dim"].where(F.col("county_key") != 0).select(F.col("county_key"))
    return (t["member_history_dim"]
            .where((F.length("physical_zip_code") >= 5)
                   & (F.col("update_date") < F.lit(dt.datetime.combine(stop, dt.time())))
                   & (F.col("physical_county_key") != 0))
            .select(zip5("physical_zip_code").alias("zip_code"),
                    F.col("physical_county_key").alias("county_key"),
                    "member_key")
            # county_dim is a fixed reference table
            .join(F.broadcast(counties), "county_key", "left_semi"))


def _zip_county_support(t: Tables, stop: dt.date) -> DataFrame:
    # A distinct count plans as a partial aggregate on (zip, county, member)
    # and then a count per pair, so a very popular zip is spread over tasks.
    return (_zip_support_rows(t, stop)
            .groupBy("zip_code", "county_key")
            .agg(F.count_distinct("member_key").alias("zip_cnt")))


def zip_county_support(spark: SparkSession, source, stop: str | dt.date = DEFAULT_STOP) -> DataFrame:
    """Distinct members per (five-digit zip, known county) from versions updated before ``stop``."""
    return _zip_county_support(load_tables(spark, source), as_date(stop))


def zip_county_support_approx(spark: SparkSession, source, stop: str | dt.date = DEFAULT_STOP,
                              precision: int = 14) -> DataFrame:
    """As :func:`zip_county_support`, counted in one pass with a sketch of fixed size per pair.

    A sketch of 2**``precision`` registers keeps the members themselves while they are few, so small counts
    are exact; large ones are within about one percent.
    """
    return (_zip_support_rows(load_tables(spark, source), as_date(stop))
            .groupBy("zip_code", "county_key")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("member_key", F.lit(precision))).alias("zip_cnt")))


def modal_value(df: DataFrame, key: str, value: str, weight: str) -> DataFrame:
    """Per ``key``, the ``value`` with the largest ``weight``; a tie goes to the smallest value.

    Written as a hash aggregate over a struct rather than a window, so it
    combines map-side and never sorts a whole key group.
    """
    best = F.min(F.struct((-F.col(weight)).alias("neg_w"), F.col(value).alias("v")))
    return (df.groupBy(key).agg(best.alias("_best"))
            .select(key, F.col("_best.v").alias(value), (-F.col("_best.neg_w")).alias(weight)))


def _zip_modal_county(t: Tables, stop: dt.date) -> DataFrame:
    return modal_value(_zip_county_support(t, stop), "zip_code", "county_key", "zip_cnt")


def zip_modal_county(spark: SparkSession, source, stop: str | dt.date = DEFAULT_STOP) -> DataFrame:
    """Per five-digit zip, the county most of its members live in (ties: smallest county key)."""
    return _zip_modal_county(load_tables(spark, source), as_date(stop))


def _resolve_county(history: DataFrame, t: Tables, stop: dt.date) -> DataFrame:
    """Add zip5, resolved_county_key and fips_county_code to address versions."""
    modal = (_zip_modal_county(t, stop)
             .select(F.col("zip_code").alias("_zip"), F.col("county_key").alias("_modal_county")))
    counties = t["county_dim"].select(F.col("county_key").alias("resolved_county_key"),
                                      "fips_county_code")
    return (history
            .withColumn("zip5", zip5("physical_zip_code"))
            .join(modal, F.col("zip5") == F.col("_zip"), "left")
            .withColumn("resolved_county_key",
                        F.coalesce(F.nullif(F.col("physical_county_key"), F.lit(0)),
                                   F.col("_modal_county")))
            .drop("_zip", "_modal_county")
            # county_dim is a fixed reference table
            .join(F.broadcast(counties), "resolved_county_key", "left"))


def member_county_resolution(spark: SparkSession, source,
                             stop: str | dt.date = DEFAULT_STOP) -> DataFrame:
    """Each address version's county, falling back to the zip's modal county when unknown."""
    t = load_tables(spark, source)
    hist = t["member_history_dim"].select("member_history_key", "physical_zip_code",
                                          "physical_county_key")
    return (_resolve_county(hist, t, as_date(stop))
            .select("member_history_key", "zip5", "resolved_county_key", "fips_county_code"))


RANK_COLUMNS = ("rpl_theme1", "rpl_theme2", "rpl_theme3", "rpl_theme4", "rpl_themes")


def effective_dated_join(df: DataFrame, dim: DataFrame, left_key: str, right_key: str,
                         date_col: str, from_col: str = "from_date", thru_col: str = "thru_date",
                         how: str = "left", broadcast: bool = False) -> DataFrame:
    """Join rows to the dimension versions valid on ``date_col`` (inclusive bounds).

    ``right_key`` must not be a column name of ``df``; it is dropped after the join.

    An equi-join on the key with a range residual, so no nested loop is
    planned. Overlapping versions fan out.
    """
    d = dim.withColumnRenamed(from_col, "_eff_from").withColumnRenamed(thru_col, "_eff_thru")
    if broadcast:
        d = F.broadcast(d)
    cond = ((df[left_key] == d[right_key])
            & between_inclusive(df[date_col], d["_eff_from"], d["_eff_thru"]))
    return df.join(d, cond, how).drop("_eff_from", "_eff_thru", right_key)


def _attach_ranks(rows: DataFrame, t: Tables) -> DataFrame:
    """Left-join the vulnerability ranks valid on ``member_month_date`` by ``fips_county_code``."""
    svi = t["svi_rank"].select(F.col("fips").alias("_fips"), "from_date", "thru_date", *RANK_COLUMNS)
    # svi_rank is a fixed reference table (counties x periods)
    return effective_dated_join(rows, svi, "fips_county_code", "_fips", "member_month_date",
                                broadcast=True)


def member_vulnerability_ranks(spark: SparkSession, source,
                               stop: str | dt.date = DEFAULT_STOP) -> DataFrame:
    """Vulnerability ranks valid in the snapshot month, per member-month, via the resolved county."""
    t = load_tables(spark, source)
    s = as_date(stop)
    months = (t["member_month_fact"]
              .where(F.col("member_month_date") == date_lit(month_start_of(s)))
              .select("member_month_key", "member_history_key", "member_month_date"))
    hist = t["member_history_dim"].select("member_history_key", "physical_zip_code",
                                          "physical_county_key")
    rows = _resolve_county(months.join(hist, "member_history_key"), t, s)
    return _attach_ranks(rows, t).select("member_month_key", "fips_county_code", *RANK_COLUMNS)


COHORT_COLUMNS = (
    "member_id", "member_month_key", "member_key", "most_recent_member_year_month",
    "product_type_code", "product_type_name", "product_name", "from_date", "thru_date",
    "age", "cms_age_range_code", "cms_age_range_desc", "gender_code",
    "member_physical_longitude", "member_physical_latitude", "member_physical_zip_code",
    "county_name", "state_code", *RANK_COLUMNS, "member_esrd_flag", "part_c_flag", "part_d_flag",
)


def _build_cohort(t: Tables, stop: dt.date, rules: EligibilityRules) -> DataFrame:
    months = _eligible_detail(t, rules, month_start_of(stop))
    hist = (t["member_history_dim"]
            .where(between_inclusive(date_lit(stop), F.col("from_date"), F.col("thru_date")))
            .select("member_history_key", "physical_zip_code", "physical_county_key",
                    "physical_county_name", "physical_postal_state_code",
                    "physical_longitude", "physical_latitude", "esrd_flag"))
    rows = _resolve_county(months.join(hist, "member_history_key"), t, stop)
    rows = _attach_ranks(rows, t)
    return rows.select(
        "member_id", "member_month_key", "member_key",
        F.col("member_month_year_month").alias("most_recent_member_year_month"),
        "product_type_code", "product_type_name", "product_name", "from_date", "thru_date",
        F.col("age_years").alias("age"), "cms_age_range_code",
        F.upper(F.col("cms_age_range_desc")).alias("cms_age_range_desc"), "gender_code",
        F.col("physical_longitude").alias("member_physical_longitude"),
        F.col("physical_latitude").alias("member_physical_latitude"),
        F.col("zip5").alias("member_physical_zip_code"),
        F.col("physical_county_name").alias("county_name"),
        F.col("physical_postal_state_code").alias("state_code"),
        *RANK_COLUMNS,
        F.col("esrd_flag").alias("member_esrd_flag"),
        F.col("medical_coverage_flag").alias("part_c_flag"),
        F.col("pharmacy_coverage_flag").alias("part_d_flag"),
    ).distinct()


def build_cohort(spark: SparkSession, source, stop: str | dt.date = DEFAULT_STOP,
                 rules: EligibilityRules = EligibilityRules()) -> DataFrame:
    """The point-in-time cohort for the month containing ``stop`` (26 columns, distinct rows)."""
    return _build_cohort(load_tables(spark, source), as_date(stop), rules)


def _retained_members(t: Tables, cohort: DataFrame, stop: dt.date, rules: EligibilityRules,
                      horizon_months: int) -> DataFrame:
    later = month_start_of(shift_date_months(stop, horizon_months))
    keys = cohort.select("member_key").distinct()
    return (_eligible_detail(t, rules, later)
            .join(keys, "member_key", "left_semi")
            .select("member_id", "member_key",
                    F.col("from_date").alias("ny_from_date"),
                    F.col("thru_date").alias("ny_thru_date"))
            .distinct())


def retained_members(spark: SparkSession, source, stop: str | dt.date = DEFAULT_STOP,
                     rules: EligibilityRules = EligibilityRules(),
                     horizon_months: int = 12) -> DataFrame:
    """Cohort members (by member_key) still eligible ``horizon_months`` after the snapshot month."""
    t = load_tables(spark, source)
    s = as_date(stop)
    cohort = _build_cohort(t, s, rules)
    return _retained_members(t, cohort, s, rules, horizon_months)


def churn_label(cohort: DataFrame, retained: DataFrame, key: str = "member_id") -> DataFrame:
    """One row per distinct cohort ``key``: ``quit_plan`` 1 when absent from ``retained``."""
    kept = retained.select(key).distinct().withColumn("_kept", F.lit(1))
    return (cohort.select(key).distinct()
            .join(kept, key, "left")
            .select(key, F.col("_kept").isNull().cast("int").alias("quit_plan")))


def _churn_labels(t: Tables, stop: dt.date, rules: EligibilityRules, horizon_months: int,
                  cohort: DataFrame | None = None) -> DataFrame:
    cohort = cohort if cohort is not None else _build_cohort(t, stop, rules)
    return churn_label(cohort, _retained_members(t, cohort, stop, rules, horizon_months))


def churn_labels(spark: SparkSession, source, stop: str | dt.date = DEFAULT_STOP,
                 rules: EligibilityRules = EligibilityRules(), horizon_months: int = 12) -> DataFrame:
    """Churn label per cohort member: 1 when not eligible a year after the snapshot month."""
    return _churn_labels(load_tables(spark, source), as_date(stop), rules, horizon_months)


def latest_loaded_month(t: Tables) -> dt.date | None:
    """The latest ``member_month_date`` loaded (a single scalar)."""
    return t["member_month_fact"].agg(F.max("member_month_date")).first()[0]


def churn_labels_censored(spark: SparkSession, source, stop: str | dt.date = "2022-08-31",
                          data_through: str | dt.date | None = None,
                          rules: EligibilityRules = EligibilityRules(),
                          horizon_months: int = 12) -> DataFrame:
    """Churn labels that are NULL when the follow-up month is not loaded yet."""
    t = load_tables(spark, source)
    s = as_date(stop)
    through = as_date(data_through) if data_through is not None else latest_loaded_month(t)
    follow_up = month_start_of(shift_date_months(s, horizon_months))
    labels = _churn_labels(t, s, rules, horizon_months)
    known = through is not None and follow_up <= through
    if known:
        return labels
    return labels.select("member_id", F.lit(None).cast("int").alias("quit_plan"))


def cohort_duplicates(spark: SparkSession, source, stop: str | dt.date = DEFAULT_STOP,
                      rules: EligibilityRules = EligibilityRules()) -> DataFrame:
    """Cohort members under more than one member-month row (which would inflate roll-ups)."""
    cohort = build_cohort(spark, source, stop, rules)
    return (cohort.groupBy("member_id")
            .agg(F.count_distinct("member_month_key").alias("month_rows"),
                 F.count_distinct("member_key").alias("member_keys"))
            .where(F.col("month_rows") > 1))
