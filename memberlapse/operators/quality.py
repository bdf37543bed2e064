"""Source key integrity: rows whose join key is missing or matches no parent row.

Each relation pre-aggregates the child's keys (a popular key collapses to
one row map-side), then left-joins the parent's distinct keys, so a child
table is shuffled once however skewed its keys are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlapse.sources.tables import load_tables

# The foreign keys the feature build joins on: (child table, column, parent table, column).
REFERENCES = (
    ("member_month_fact", "member_key", "member_dim", "member_key"),
    ("member_month_fact", "member_history_key", "member_history_dim", "member_history_key"),
    ("member_month_fact", "product_key", "product_dim", "product_key"),
    ("member_month_fact", "eligibility_key", "eligibility_fact", "eligibility_key"),
    ("member_history_dim", "physical_county_key", "county_dim", "county_key"),
    ("condition_fact", "member_month_key", "member_month_fact", "member_month_key"),
    ("member_pcp_month_fact", "practitioner_provider_history_key", "provider_history_dim",
     "provider_history_key"),
    ("member_pcp_month_fact", "practice_provider_history_key", "provider_history_dim",
     "provider_history_key"),
    ("crm_case_history", "member_key", "member_dim", "member_key"),
    ("claim_line_fact", "member_history_key", "member_history_dim", "member_history_key"),
)


def reference_check(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """One row: rows, rows with a NULL key, rows whose non-NULL key has no parent."""
    keys = child.groupBy(F.col(child_col).alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
    parents = parent.select(F.col(parent_col).alias("_k")).where(F.col("_k").isNotNull()).distinct() \
        .withColumn("_found", F.lit(True))
    joined = keys.join(parents, "_k", "left")
    return joined.agg(
        F.sum("_n").cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("_k").isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("null_keys"),
        F.coalesce(F.sum(F.when(F.col("_k").isNotNull() & F.col("_found").isNull(), F.col("_n"))),
                   F.lit(0)).cast("bigint").alias("unmatched_keys"))


def source_reference_check(spark: SparkSession, source, references=REFERENCES) -> DataFrame:
    """Key integrity report of the source tables, one row per child -> parent relation."""
    t = load_tables(spark, source)
    frames = [reference_check(t[ct], cc, t[pt], pc)
              .select(F.lit(f"{ct}.{cc}").alias("child"), F.lit(f"{pt}.{pc}").alias("parent"),
                      F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"), "null_keys", "unmatched_keys")
              for ct, cc, pt, pc in references]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
