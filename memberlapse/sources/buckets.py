"""Warehouse tables stored in buckets by the key that features join them on.

Every yearly window joins the same large fact tables with its cohort. Stored in buckets, they are shuffled and sorted
once, when they arrive; each window then sends only its small cohort to the buckets.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from memberlapse.sources.store import join_path
from memberlapse.sources.tables import Tables, load_tables

JOINED_ON = {
    "condition_fact": "member_month_key",
    "member_pcp_month_fact": "member_key",
    "crm_case_history": "member_key",
    "claim_line_fact": "member_history_key",
}


def bucketed(spark: SparkSession, source, path: str, buckets: int, keys: dict[str, str] = JOINED_ON) -> Tables:
    """``source`` with the tables in ``keys`` written to ``path`` in ``buckets`` buckets each, sorted by their key.

    The result is used like any other source. It belongs to this session's catalog; ``path`` must be a new folder.
    Choose about as many buckets as ``spark.sql.shuffle.partitions``, so that joins keep them.
    """
    tables, frames = load_tables(spark, source), {}
    for name, key in keys.items():
        stored = f"{name}_{uuid.uuid4().hex}"
        (tables[name].repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key)
         .option("path", join_path(path, name)).saveAsTable(stored))
        frames[name] = spark.table(stored)
    return tables.with_frames(**frames)
