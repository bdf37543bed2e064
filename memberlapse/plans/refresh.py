"""A stored feature window kept up to date when claim lines, case entries and address versions arrive late.

Late rows tell which members they can concern, and only those are built anew. Their rows are added as a generation of
their own; the rows of all other members stay as they were written. The list of a generation's members is written last
and is what makes it count, so a refresh that stopped half-way changes nothing and can be repeated.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from memberlapse.functions.expressions import ObservationWindow, date_lit, month_start_of, zip5
from memberlapse.operators.cohort import EligibilityRules, zip_modal_county
from memberlapse.operators.rollups import ClaimRules
from memberlapse.plans.features import FEATURE_COLUMNS, FEATURE_SCHEMA, features_of
from memberlapse.sources.store import join_path, workspace
from memberlapse.sources.tables import Tables

LATE_TABLES = ("claim_line_fact", "crm_case_history", "member_history_dim")
_GENERATION = T.StructField("generation", T.IntegerType())
_MEMBERS_SCHEMA = T.StructType([FEATURE_SCHEMA["member_id"], _GENERATION])


def _write(rows: DataFrame, path: str, table: str, generation: int) -> None:
    (rows.withColumn("generation", F.lit(generation)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("generation").parquet(join_path(path, table)))


def _rebuilt(spark: SparkSession, path: str) -> DataFrame:
    """(member_id, generation) of all members built anew since the window was first stored."""
    try:
        return spark.read.schema(_MEMBERS_SCHEMA).parquet(join_path(path, "members"))
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _MEMBERS_SCHEMA)


def store_window(tables: Tables, window: ObservationWindow, path: str, rules: EligibilityRules = EligibilityRules(),
                 claim_rules: ClaimRules = ClaimRules()) -> None:
    """Build a window and store it in the new folder ``path``."""
    _write(features_of(tables, window, rules, claim_rules), path, "rows", 0)


def stored_window(spark: SparkSession, path: str) -> DataFrame:
    """The window as of its last refresh: each member's rows from the last generation that built them."""
    rows = spark.read.schema(T.StructType([*FEATURE_SCHEMA.fields, _GENERATION])).parquet(join_path(path, "rows"))
    last = _rebuilt(spark, path).groupBy("member_id").agg(F.max("generation").alias("_last"))
    rows = rows.join(last, "member_id", "left").where(F.col("generation") == F.coalesce("_last", F.lit(0)))
    return rows.select(*FEATURE_COLUMNS)


def concerned_members(before: Tables, after: Tables, late: dict[str, DataFrame], window: ObservationWindow) -> DataFrame:
    """The member_id of everyone whose features can differ once the ``late`` rows of these tables have arrived.

    Late address versions can also change the county that most members of a zip live in, which other members of that
    zip without a known county are given.
    """
    if unknown := set(late) - set(LATE_TABLES):
        raise ValueError(f"late rows of {sorted(unknown)} need the window to be built anew")
    members = after["member_dim"].select("member_key", "member_id")
    versions = after["member_history_dim"]
    found = []
    if "claim_line_fact" in late:
        keys = late["claim_line_fact"].select("member_history_key").distinct()
        found.append(versions.join(keys, "member_history_key", "left_semi").select("member_id"))
    if "crm_case_history" in late:
        keys = late["crm_case_history"].select("member_key").distinct()
        found.append(members.join(keys, "member_key", "left_semi").select("member_id"))
    if "member_history_dim" in late:
        old, new = (zip_modal_county(t.spark, t, window.stop).select(F.col("zip_code").alias("_zip"), "county_key") for t in (before, after))
        moved = new.exceptAll(old).unionByName(old.exceptAll(new)).select("_zip").distinct()
        placed = versions.where(F.coalesce("physical_county_key", F.lit(0)) == 0).join(
            moved, zip5("physical_zip_code") == F.col("_zip"), "left_semi")
        changed = late["member_history_dim"].select("member_history_key").unionByName(placed.select("member_history_key")).distinct()
        months = after["member_month_fact"].where(F.col("member_month_date") == date_lit(month_start_of(window.stop)))
        keys = months.join(changed, "member_history_key", "left_semi").select("member_key").distinct()
        found += [late["member_history_dim"].select("member_id"), members.join(keys, "member_key", "left_semi").select("member_id")]
    every = after.spark.createDataFrame([], T.StructType([FEATURE_SCHEMA["member_id"]]))
    for ids in found:
        every = every.unionByName(ids)
    return every.distinct()


def _differences(old: DataFrame, new: DataFrame) -> DataFrame:
    """(member_id, rows_before, rows_after, changed_columns) of the members whose rows differ, NULL being equal to NULL."""
    held = lambda *columns: F.sort_array(F.collect_set(F.struct(*columns)))  # a member has a few rows
    sides = [rows.groupBy("member_id").agg(
        F.count(F.lit(1)).alias(f"rows_{side}"), held(*FEATURE_COLUMNS).alias(f"_{side}"),
        *(held(c).alias(f"_{side}_{c}") for c in FEATURE_COLUMNS if c != "member_id"),
        held(F.col("member_id")).alias(f"_{side}_member_id")) for rows, side in ((old, "before"), (new, "after"))]
    both = sides[0].join(sides[1], "member_id", "full").where(~F.col("_before").eqNullSafe(F.col("_after")))
    changed = F.concat_ws(",", *(F.when(~F.col(f"_before_{c}").eqNullSafe(F.col(f"_after_{c}")), F.lit(c)) for c in FEATURE_COLUMNS))
    return both.select("member_id", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("rows_before", "rows_after")),
                       changed.alias("changed_columns"))


def refresh_window(before: Tables, after: Tables, late: dict[str, DataFrame], window: ObservationWindow, path: str,
                   rules: EligibilityRules = EligibilityRules(), claim_rules: ClaimRules = ClaimRules()) -> DataFrame:
    """Bring the window stored in ``path`` up to date and return which members changed, and in which columns.

    ``before`` are the tables that the stored window reflects, ``after`` the same with the ``late`` rows, which are given
    by table. One refresh of a window runs at a time.
    """
    spark = after.spark
    workspace(spark)
    ids = concerned_members(before, after, late, window).checkpoint()
    old = stored_window(spark, path).join(ids, "member_id", "left_semi").checkpoint()
    concerned = after.with_frames(member_dim=after["member_dim"].join(ids, "member_id", "left_semi"))
    new = features_of(concerned, window, rules, claim_rules).checkpoint()
    generation = (_rebuilt(spark, path).agg(F.max("generation")).first()[0] or 0) + 1
    _write(new, path, "rows", generation)
    _write(ids, path, "members", generation)
    return _differences(old, new)
