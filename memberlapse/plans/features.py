"""The labelled member feature table, per observation window and stacked over windows.

``build_features`` composes the cohort, label and per-member blocks into one
plan. The cohort is checkpointed because six blocks read it; each block is
aggregated to (at most) one row per member before the final left joins, so
the only wide shuffle of the full table is the closing de-duplication.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from memberlapse.functions.expressions import (
    ObservationWindow,
    as_date,
    nan_to_null,
    nominal_text,
    sphere_distance_km,
)
from memberlapse.operators.cohort import (
    RANK_COLUMNS,
    EligibilityRules,
    _build_cohort,
    _churn_labels,
)
from memberlapse.operators.rollups import (
    DEFAULT_START,
    SENT_KEYS,
    ClaimRules,
    claim_rollups_of,
    cohort_history_keys,
    condition_profile_of,
    contact_counts_of,
    provider_attribution_of,
)
from memberlapse.operators.cohort import DEFAULT_STOP
from memberlapse.sources.store import data_version, dataset_key, join_path, missing_windows, workspace, write_window
from memberlapse.sources.tables import Tables, load_tables

FEATURE_COLUMNS = (
    "member_id", "product_type_code", "product_name", "age", "gender_code",
    "member_physical_zip_code", "county_name", "state_code", *RANK_COLUMNS,
    "member_esrd_flag", "part_c_flag", "part_d_flag", "cc_disease_cnt", "cchg_cat_rollup_code",
    "cchg_cat", "cancer_severity_code", "copd_severity_code", "diabetes_severity_code",
    "hypertension_severity_code", "high_opioid_usage_flag", "polypharmacy_status_flag",
    "frequent_er_flag", "frequent_imaging_flag", "frequent_inpatient_admission_flag",
    "comorbidity_flag", "provider_organization_name", "practitioner_full_name",
    "practitioner_provider_type_code", "practitioner_primary_region", "contact_count",
    "denied_count", "denied_amt", "paid_count", "member_amt", "allowed_amt", "distance_in_km",
    "quit_plan",
)

_STRING_FEATURES = {
    "member_id", "product_type_code", "product_name", "gender_code", "member_physical_zip_code",
    "county_name", "state_code", "member_esrd_flag", "part_c_flag", "part_d_flag",
    "cchg_cat_rollup_code", "cchg_cat", "cancer_severity_code", "copd_severity_code",
    "diabetes_severity_code", "hypertension_severity_code", "high_opioid_usage_flag",
    "polypharmacy_status_flag", "frequent_er_flag", "frequent_imaging_flag",
    "frequent_inpatient_admission_flag", "comorbidity_flag", "provider_organization_name",
    "practitioner_full_name", "practitioner_provider_type_code", "practitioner_primary_region",
}
_COUNT_FEATURES = {"cc_disease_cnt", "contact_count", "denied_count", "paid_count"}


def _feature_type(name: str) -> T.DataType:
    if name in _STRING_FEATURES:
        return T.StringType()
    if name in _COUNT_FEATURES:
        return T.LongType()
    if name == "quit_plan":
        return T.IntegerType()
    return T.DoubleType()


FEATURE_SCHEMA = T.StructType([T.StructField(c, _feature_type(c)) for c in FEATURE_COLUMNS])
FEATURE_WINDOW_SCHEMA = T.StructType([T.StructField("window_stop", T.DateType()),
                                      *FEATURE_SCHEMA.fields])

# The yearly windows used to train (2020, 2021) and to test out of time (2022).
TRAINING_WINDOWS = (("2020-01-01", "2020-08-31"), ("2021-01-01", "2021-08-31"))
HOLDOUT_WINDOW = ("2022-01-01", "2022-08-31")
BACKFILL_WINDOWS = TRAINING_WINDOWS + (HOLDOUT_WINDOW,)


def features_of(t: Tables, window: ObservationWindow,
                rules: EligibilityRules = EligibilityRules(),
                claim_rules: ClaimRules = ClaimRules(),
                horizon_months: int = 12) -> DataFrame:
    """The 41-column feature table for one window (distinct rows)."""
    workspace(t.spark)
    # Six blocks read the cohort: materialise it once in the shared checkpoint
    # folder, which also cuts its lineage for the joins that follow.
    cohort = _build_cohort(t, window.stop, rules).checkpoint(eager=True)
    conditions = condition_profile_of(cohort, t, cohort.count()).drop("member_month_key")
    attribution = provider_attribution_of(cohort, t).select(
        "member_key", "provider_organization_name", "practitioner_full_name",
        "practitioner_provider_type_code", "practitioner_primary_region",
        "practitioner_physical_longitude", "practitioner_physical_latitude")
    contacts = contact_counts_of(cohort, t, window)
    labels = _churn_labels(t, window.stop, rules, horizon_months, cohort=cohort)
    versions = cohort_history_keys(cohort, t).checkpoint(eager=True)
    claims = claim_rollups_of(cohort, t, window, claim_rules, versions if versions.count() <= SENT_KEYS else None)
    rows = (cohort
            .join(conditions, "member_key", "left")
            .join(attribution, "member_key", "left")
            .join(contacts, "member_key", "left")
            .join(labels, "member_id", "left")
            .join(claims, "member_id", "left"))
    distance = sphere_distance_km("member_physical_longitude", "member_physical_latitude",
                                  "practitioner_physical_longitude",
                                  "practitioner_physical_latitude")
    out = rows.select(
        "member_id",
        nominal_text("product_type_code").alias("product_type_code"),
        "product_name",
        F.col("age").cast("double").alias("age"),
        "gender_code", "member_physical_zip_code", "county_name", "state_code",
        *[nan_to_null(c).alias(c) for c in RANK_COLUMNS],
        "member_esrd_flag", "part_c_flag", "part_d_flag",
        F.col("cc_disease_cnt").cast("bigint").alias("cc_disease_cnt"),
        nominal_text("cchg_cat_rollup_code").alias("cchg_cat_rollup_code"),
        nominal_text("cchg_cat").alias("cchg_cat"),
        *[nominal_text(c).alias(c) for c in ("cancer_severity_code", "copd_severity_code",
                                             "diabetes_severity_code",
                                             "hypertension_severity_code")],
        "high_opioid_usage_flag", "polypharmacy_status_flag", "frequent_er_flag",
        "frequent_imaging_flag", "frequent_inpatient_admission_flag", "comorbidity_flag",
        "provider_organization_name", "practitioner_full_name",
        "practitioner_provider_type_code", "practitioner_primary_region",
        F.coalesce(F.col("contact_count"), F.lit(0)).cast("bigint").alias("contact_count"),
        F.col("denied_count").cast("bigint").alias("denied_count"),
        F.col("denied_amt").cast("double").alias("denied_amt"),
        F.col("paid_count").cast("bigint").alias("paid_count"),
        F.col("member_amt").cast("double").alias("member_amt"),
        F.col("allowed_amt").cast("double").alias("allowed_amt"),
        nan_to_null(distance).alias("distance_in_km"),
        F.col("quit_plan").cast("int").alias("quit_plan"),
    )
    return out.distinct()


def build_features(spark: SparkSession, source, start=DEFAULT_START, stop=DEFAULT_STOP,
                   rules: EligibilityRules = EligibilityRules(),
                   claim_rules: ClaimRules = ClaimRules()) -> DataFrame:
    """The labelled 41-column member feature table for one observation window.

    The window is stored as its partition of the feature table, without touching other windows, and read from there;
    a window already stored for the same tables and rules is not built again.
    """
    return backfill_feature_windows(spark, source, ((start, stop),), None, rules, claim_rules).drop("window_stop")


def with_row_id(df: DataFrame, key_cols=("member_id", "window_stop"), name: str = "features_id") -> DataFrame:
    """Stable surrogate id: lower-case hex MD5 of the key values joined by '/' (dates as YYYY-MM-DD)."""
    parts = [F.date_format(F.col(c), "yyyy-MM-dd") if dict(df.dtypes)[c] == "date"
             else F.col(c).cast("string") for c in key_cols]
    return df.withColumn(name, F.md5(F.concat_ws("/", *parts)))


def keep_latest(df: DataFrame, key: str = "member_id", order_col: str = "window_stop") -> DataFrame:
    """One row per ``key`` from its latest ``order_col``; ties broken on every other column.

    The window sorts each member's rows only (a few per member); the tie-break
    on all columns makes the kept row deterministic.
    """
    others = [c for c in df.columns if c not in (key, order_col)]
    w = Window.partitionBy(key).orderBy(F.col(order_col).desc(),
                                        *[F.col(c).asc_nulls_first() for c in others])
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def build_training_set(spark: SparkSession, source, windows=TRAINING_WINDOWS,
                       rules: EligibilityRules = EligibilityRules(),
                       claim_rules: ClaimRules = ClaimRules()) -> DataFrame:
    """Two stacked yearly windows, each member's latest row, keyed by a stable ``features_id``."""
    latest = keep_latest(backfill_feature_windows(spark, source, windows, None, rules, claim_rules))
    return with_row_id(latest).select("features_id", "window_stop", *FEATURE_COLUMNS)


def cohort_class_balance(spark: SparkSession, source, windows=BACKFILL_WINDOWS,
                         rules: EligibilityRules = EligibilityRules()) -> DataFrame:
    """Cohort size, leavers and churn rate per yearly window."""
    t = load_tables(spark, source)
    frames = []
    for _, stop in windows:
        s = as_date(stop)
        labels = _churn_labels(t, s, rules, 12)
        frames.append(labels.agg(F.count(F.lit(1)).alias("members"),
                                 F.sum("quit_plan").cast("bigint").alias("leavers"))
                      .select(F.lit(s).alias("window_stop"), "members",
                              F.coalesce("leavers", F.lit(0)).cast("bigint").alias("leavers")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.withColumn(
        "pct_quit", F.bround(F.try_divide(100.0 * F.col("leavers"), F.col("members")), 2))


def store_features(spark: SparkSession, source, path: str, start=DEFAULT_START, stop=DEFAULT_STOP,
                   rules: EligibilityRules = EligibilityRules(),
                   claim_rules: ClaimRules = ClaimRules()) -> int:
    """Build one window and write it as its ``window_stop`` partition of ``path``; returns rows."""
    w = ObservationWindow.of(start, stop)
    df = features_of(load_tables(spark, source), w, rules, claim_rules)
    return write_window(df.select(F.lit(w.stop).alias("window_stop"), *FEATURE_COLUMNS), path, w.stop)


# Bumped whenever the feature table's definition changes, so older stored windows are not reused.
FEATURE_LAYOUT = "v2"


def feature_windows_path(spark: SparkSession, source, windows=BACKFILL_WINDOWS,
                         rules: EligibilityRules = EligibilityRules(),
                         claim_rules: ClaimRules = ClaimRules()) -> str:
    """The folder of windows built by these rules from the tables as they are now.

    Windows that start on the same day of the year share it, whichever of them are asked for.
    """
    spans = sorted({(as_date(stop).year - as_date(start).year, as_date(start).month, as_date(start).day) for start, stop in windows})
    built_by = hashlib.sha1(repr((spans, rules, claim_rules)).encode()).hexdigest()[:12]
    return join_path(workspace(spark), "feature_windows", FEATURE_LAYOUT, dataset_key(source),
                     data_version(spark, source), built_by)


def backfill_feature_windows(spark: SparkSession, source, windows=BACKFILL_WINDOWS,
                             path: str | None = None,
                             rules: EligibilityRules = EligibilityRules(),
                             claim_rules: ClaimRules = ClaimRules()) -> DataFrame:
    """Build and store the feature table of each yearly window, then read them back as one table.

    Each window is its own partition. Windows already stored completely are
    not rebuilt, so a restart after a stop builds only what is missing.
    """
    path = path or feature_windows_path(spark, source, windows, rules, claim_rules)
    stops = [as_date(stop) for _, stop in windows]
    todo = set(missing_windows(spark, path, stops, FEATURE_WINDOW_SCHEMA))
    for start, stop in windows:
        if as_date(stop) in todo:
            store_features(spark, source, path, start, stop, rules, claim_rules)
    return (spark.read.schema(FEATURE_WINDOW_SCHEMA).parquet(path)
            .where(F.col("window_stop").isin(*stops))
            .select("window_stop", *FEATURE_COLUMNS))
