"""How far a new set of rows has moved from an old one, input by input.

All numeric columns are put in order together, as (column, value) pairs with the number of old and new rows that have
each; running totals over that order give both cumulative distributions at every value. Equal values are counted before
anything is shuffled, and ranges of the order are worked on side by side, so neither a common value nor a column with
few values is a burden for one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from memberlapse.operators.metrics import running_sums
from memberlapse.operators.preprocess import Spec
from memberlapse.sources.store import workspace

SHARES = ("old_missing", "new_missing", "distance", "unseen_share")


def _counted(rows: DataFrame, columns: list[str], kind: str, is_new: Column) -> DataFrame:
    """(column_name, value, old, new): how many old and new rows have each value; NaN counts as NULL."""
    value = lambda c: F.nanvl(F.col(c).cast("double"), F.lit(None)) if kind == "double" else F.col(c).cast("string")
    workspace(rows.sparkSession)
    wide = rows.select(is_new.alias("_new"), *(value(c).alias(c) for c in columns))
    return wide.unpivot(["_new"], columns, "column_name", "value").groupBy("column_name", "value").agg(
        F.count_if(~F.col("_new")).alias("old"), F.count_if("_new").alias("new")).checkpoint()  # read twice


def _share(part: Column, whole: Column) -> Column:
    return F.try_divide(part.cast("double"), whole.cast("double"))


def numeric_drift(rows: DataFrame, columns: list[str], is_new: Column) -> DataFrame:
    """(column_name, old_missing, new_missing, distance) of numeric columns.

    ``distance`` is the largest difference between the old and the new share of values up to any x, over the rows that
    have a value; NULL where the old or the new ones have none.
    """
    counted = _counted(rows, columns, "double", is_new)
    known = F.col("value").isNotNull()
    totals = counted.groupBy("column_name").agg(
        F.sum("old").alias("_old"), F.sum("new").alias("_new"),
        *(F.coalesce(F.sum(F.when(known, F.col(c))), F.lit(0)).alias(f"_known_{c}") for c in ("old", "new")))
    below = running_sums(counted.where(known), ["column_name"], [F.col("value").asc()], {"_old_below": "old", "_new_below": "new"})
    gaps = below.join(F.broadcast(totals), "column_name").groupBy("column_name").agg(  # a row for each column
        F.max(F.abs(_share(F.col("_old_below"), F.col("_known_old")) - _share(F.col("_new_below"), F.col("_known_new")))).alias("distance"))
    return totals.join(gaps, "column_name", "left").select(
        "column_name", _share(F.col("_old") - F.col("_known_old"), F.col("_old")).alias("old_missing"),
        _share(F.col("_new") - F.col("_known_new"), F.col("_new")).alias("new_missing"), "distance")


def nominal_drift(rows: DataFrame, columns: list[str], is_new: Column) -> DataFrame:
    """(column_name, old_missing, new_missing, distance, unseen_share) of text columns.

    ``distance`` is half the sum of the differences between each category's old and new share of rows, NULL being a
    category; ``unseen_share`` is the share of new rows with a category that no old row has.
    """
    counted = _counted(rows, columns, "string", is_new)
    totals = counted.groupBy("column_name").agg(F.sum("old").alias("_old"), F.sum("new").alias("_new"))
    old, new = _share(F.col("old"), F.col("_old")), _share(F.col("new"), F.col("_new"))
    missing = lambda c: F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col(c))), F.lit(0))
    return counted.join(F.broadcast(totals), "column_name").groupBy("column_name").agg(  # a row for each column
        _share(missing("old"), F.first("_old")).alias("old_missing"), _share(missing("new"), F.first("_new")).alias("new_missing"),
        (F.sum(F.abs(old - new)) / 2).alias("distance"),
        _share(F.sum(F.when(F.col("old") == 0, F.col("new")).otherwise(0)), F.first("_new")).alias("unseen_share"))


def feature_drift(rows: DataFrame, is_new: Column, spec: Spec) -> DataFrame:
    """One row per model input of ``spec``: role, missing shares, distance and (nominal inputs) unseen share.

    ``is_new`` tells new rows from old ones. Where one side has no rows, its shares and all distances are NULL; without
    any rows all of them are.
    """
    is_new = F.coalesce(is_new, F.lit(False))
    numeric = numeric_drift(rows, spec.interval + spec.count, is_new).withColumn("unseen_share", F.lit(None).cast("double"))
    nominal = nominal_drift(rows, spec.nominal, is_new)
    # Where a side is empty, shares of rows that don't exist say nothing.
    both = F.col("old_missing").isNotNull() & F.col("new_missing").isNotNull()
    found = numeric.unionByName(nominal).withColumns(
        {c: F.when(both & F.col(c).isNotNull(), F.least(F.col(c), F.lit(1.0))) for c in ("distance", "unseen_share")})
    inputs = rows.sparkSession.createDataFrame(
        [(n, r) for n, r in spec.items if r in ("interval", "count", "nominal")], "column_name string, role string")
    return inputs.join(found, "column_name", "left").select("column_name", "role", *SHARES)
