"""Where members leave and how long they stay: churn by segment, and retention by tenure."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from memberlapse.functions.expressions import as_date, nominal_text
from memberlapse.operators.cohort import EligibilityRules, _build_cohort, _churn_labels, _eligible_detail
from memberlapse.operators.rollups import condition_profile_of
from memberlapse.plans.features import BACKFILL_WINDOWS
from memberlapse.sources.store import workspace
from memberlapse.sources.tables import load_tables

SEGMENTS = ("product_type_code", "county_name", "condition_group")
EVERY = "all"
MISSING = "missing_value"


def churn_of_segments(rows: DataFrame, by: str = "window_stop", segments: tuple[str, ...] = SEGMENTS) -> DataFrame:
    """Members, leavers and churn rate for each subset of the segment columns; the other columns read ``all``.

    ``rows`` hold ``by``, member_id, quit_plan and the segments as text. A member counts once in every segment that
    one of its rows falls into. Rows are made distinct by member before they are counted, so no segment is gathered
    in one task.
    """
    subsets = [F.struct(*[(F.col(s) if mask >> i & 1 else F.lit(EVERY)).alias(s) for i, s in enumerate(segments)])
               for mask in range(2 ** len(segments))]
    members = (rows.select(by, "member_id", "quit_plan", F.explode(F.array(*subsets)).alias("_s"))
               .select(by, "member_id", "quit_plan", "_s.*").distinct())
    return (members.groupBy(by, *segments)
            .agg(F.count(F.lit(1)).alias("members"), F.count_if(F.col("quit_plan") == 1).alias("leavers"))
            .withColumn("churn_rate", F.col("leavers") / F.col("members")))


def churn_by_segment(spark: SparkSession, source, windows=BACKFILL_WINDOWS,
                     rules: EligibilityRules = EligibilityRules()) -> DataFrame:
    """Churn rate by product type, county and chronic-condition group for each yearly window."""
    t = load_tables(spark, source)
    workspace(spark)
    frames = []
    for _, stop in windows:
        s = as_date(stop)
        cohort = _build_cohort(t, s, rules).checkpoint()  # read by the conditions, the labels and the rows
        groups = condition_profile_of(cohort, t).select("member_key", F.col("cchg_cat_rollup_code").alias("_group"))
        frames.append(cohort.join(groups.distinct(), "member_key", "left")
                      .join(_churn_labels(t, s, rules, 12, cohort=cohort), "member_id", "left")
                      .select(F.lit(s).alias("window_stop"), "member_id", "quit_plan",
                              _segment(nominal_text("product_type_code")).alias("product_type_code"),
                              _segment(F.upper(F.trim("county_name"))).alias("county_name"),
                              _segment(nominal_text("_group")).alias("condition_group")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return churn_of_segments(out)


def _segment(value: Column) -> Column:
    return F.when(value != "", value).otherwise(MISSING)


def _month_number(date: Column | str) -> Column:
    return F.year(date) * 12 + F.month(date) - 1


def retention_of(months: DataFrame, first: int, last: int) -> DataFrame:
    """Retention by tenure and starting year from each member's enrolled months.

    ``months`` holds (member_id, month), months being numbered year * 12 + month - 1; ``first`` and ``last`` bound
    the loaded data. A spell goes on over a single missing month. Spells that begin in the first two loaded months
    are left out, as their start is unknown; those that reach the last two are still running. ``retained`` is the
    product-limit estimate: the share that stays longer than ``tenure_month`` months.
    """
    ordered = Window.partitionBy("member_id").orderBy("month")
    starts = F.coalesce(F.col("month") - F.lag("month").over(ordered) > 2, F.lit(True)).cast("int")
    spells = (months.distinct().withColumn("_new", starts).withColumn("_spell", F.sum("_new").over(ordered))
              .groupBy("member_id", "_spell").agg(F.min("month").alias("_from"), F.max("month").alias("_to"))
              .where(F.col("_from") > first + 1))
    lengths = spells.groupBy(F.floor(F.col("_from") / 12).cast("int").alias("start_year"),
                             (F.col("_to") - F.col("_from") + 1).cast("int").alias("tenure_month")).agg(
        F.count(F.lit(1)).alias("_spells"), F.count_if(F.col("_to") < last - 1).alias("_ended"))
    # From here on there is at most one row per starting year and month of tenure.
    every = lengths.groupBy("start_year").agg(F.max("tenure_month").alias("_most")).select(
        "start_year", F.explode(F.sequence(F.lit(1), "_most")).alias("tenure_month"))
    year = Window.partitionBy("start_year")
    longer = year.orderBy(F.col("tenure_month").desc()).rowsBetween(Window.unboundedPreceding, 0)
    so_far = year.orderBy("tenure_month").rowsBetween(Window.unboundedPreceding, 0)
    return (every.join(lengths, ["start_year", "tenure_month"], "left").na.fill(0, ["_spells", "_ended"])
            .select("start_year", "tenure_month", F.sum("_spells").over(longer).alias("at_risk"),
                    F.col("_ended").alias("leavers"))
            .withColumn("retained", F.product(1 - F.col("leavers") / F.col("at_risk")).over(so_far)))


def retention_curve(spark: SparkSession, source, rules: EligibilityRules = EligibilityRules()) -> DataFrame:
    """The share of members still enrolled after each month of membership, by the year they joined."""
    t = load_tables(spark, source)
    month = _month_number("member_month_date")
    first, last = t["member_month_fact"].agg(F.min(month), F.max(month)).first()
    months = _eligible_detail(t, rules, None).select("member_id", month.alias("month")).where("month IS NOT NULL")
    return retention_of(months, first or 0, last or 0)
