"""Summaries of the numeric model inputs over any run of windows, from one small stored summary per window.

A window's summary holds exact counts and extremes of each input and two sketches: one of the input's distribution, one
of the members. Sketches merge, so a longer period needs the summaries of its windows and none of their member rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from memberlapse.functions.expressions import as_date
from memberlapse.operators.preprocess import DEFAULT_SPEC
from memberlapse.plans.features import BACKFILL_WINDOWS, backfill_feature_windows, feature_windows_path
from memberlapse.sources.store import join_path, missing_windows, write_window

VALUES = 1000  # size of the distribution sketches: ranks are right within about 0.3 % of the rows
RANKS = 200
MEMBERS = 14  # log2 of the size of the member sketches: counts are right within about 2 %

SUMMARY_SCHEMA = T.StructType([T.StructField(name, kind) for name, kind in {
    "window_stop": T.DateType(), "column_name": T.StringType(), "rows": T.LongType(), "missing": T.LongType(),
    "min": T.DoubleType(), "max": T.DoubleType(), "spread": T.BinaryType(), "members": T.BinaryType()}.items()])


def summarise(rows: DataFrame, columns: list[str], key: str = "member_id") -> DataFrame:
    """One row per window and column with its counts, extremes and sketches; NaN counts as missing."""
    values = rows.select("window_stop", key, *(F.nanvl(F.col(c).cast("double"), F.lit(None)).alias(c) for c in columns))
    long = values.drop(key).unpivot(["window_stop"], columns, "column_name", "value")
    found = long.groupBy("window_stop", "column_name").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("value").isNull()).alias("missing"), F.min("value").alias("min"),
        F.max("value").alias("max"), F.kll_sketch_agg_double("value", F.lit(VALUES)).alias("spread"))
    members = rows.groupBy("window_stop").agg(F.hll_sketch_agg(key, F.lit(MEMBERS)).alias("members"))
    return found.join(F.broadcast(members), "window_stop").select(*SUMMARY_SCHEMA.names)  # one row per window


def merge_periods(summaries: DataFrame, periods: DataFrame) -> DataFrame:
    """One row per period and column, from the summaries of the windows that ``periods`` lists for each period.

    ``periods`` has first_window, last_window and window_stop. Quartiles are values that occur; without values they and
    the extremes are NULL.
    """
    merged = summaries.join(F.broadcast(periods), "window_stop").groupBy("first_window", "last_window", "column_name").agg(
        F.sum("rows").alias("rows"), F.sum("missing").alias("missing"), F.hll_union_agg("members").alias("_members"),
        F.min("min").alias("min"), F.max("max").alias("max"),
        F.kll_merge_agg_double(F.when(F.col("rows") > F.col("missing"), F.col("spread"))).alias("_spread"))
    n = F.col("rows") - F.col("missing")

    # A sketch answers fixed ranks only; of these, the one nearest to the wanted place is taken. With fewer values than
    # ranks that is exact, otherwise it adds a quarter of a percent to the sketch's own error.
    ranks = F.array(*(F.lit((i + 0.5) / RANKS) for i in range(RANKS)))
    merged = merged.withColumn("_values", F.when(n > 0, F.kll_sketch_get_quantile_double("_spread", ranks)))

    def quartile(p: float) -> Column:
        share = (F.floor((n - 1) * p + 0.5) + 0.5) / n  # of the values up to the one whose place is nearest to (n - 1) p
        return F.when(n > 0, F.get("_values", F.floor(share * RANKS).cast("int")))

    return merged.select("first_window", "last_window", "column_name", "rows", "missing", F.hll_sketch_estimate("_members").alias("members"),
                         "min", quartile(0.25).alias("q1"), quartile(0.5).alias("median"), quartile(0.75).alias("q3"), "max")


def feature_period_summary(spark: SparkSession, source, windows=BACKFILL_WINDOWS) -> DataFrame:
    """The numeric inputs over every run of consecutive windows. Only windows without a stored summary are read."""
    path = join_path(feature_windows_path(spark, source, windows), "_summaries", f"{VALUES}-{MEMBERS}")
    stops = [as_date(stop) for _, stop in windows]
    for stop in missing_windows(spark, path, stops, SUMMARY_SCHEMA):
        window = [w for w in windows if as_date(w[1]) == stop]
        rows = backfill_feature_windows(spark, source, window)
        write_window(summarise(rows, DEFAULT_SPEC.interval + DEFAULT_SPEC.count), path, stop)
    runs = [(stops[i], stops[j], stop) for i in range(len(stops)) for j in range(i, len(stops)) for stop in stops[i:j + 1]]
    periods = spark.createDataFrame(runs, "first_window date, last_window date, window_stop date")
    return merge_periods(spark.read.schema(SUMMARY_SCHEMA).parquet(path), periods)
