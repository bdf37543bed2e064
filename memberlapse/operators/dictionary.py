"""Lookups in a dictionary of values that no single machine has to hold.

A plain join deals rows by value, so a value that most rows have lands in one task. Here the values are counted first.
Those that hold at least a ten-thousandth of the rows, ten thousand at most, are broadcast and looked up where the rows
are; only the other rows are shuffled, and none of their values is common.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberlapse.sources.store import workspace

MOST_COMMON = 10_000


def look_up(rows: DataFrame, dictionary: DataFrame, on: list[str], most: int = MOST_COMMON) -> DataFrame:
    """``rows`` with the other columns of ``dictionary``, whose entries are unique in ``on``.

    Rows without an entry are dropped, as are rows with a NULL in ``on``. The same as an inner join on these columns.
    """
    workspace(rows.sparkSession)
    rows = rows.dropna(subset=on)
    counts = rows.groupBy(*on).agg(F.count(F.lit(1)).alias("_rows")).checkpoint()
    total = counts.agg(F.sum("_rows")).first()[0] or 0
    common = F.broadcast(counts.where(F.col("_rows") * most >= total).select(*on))  # at most ``most`` values
    found = rows.join(F.broadcast(dictionary.join(common, on)), on)
    return found.unionByName(rows.join(common, on, "left_anti").join(dictionary, on))
