"""Where jobs keep what they write: feature windows, models, runs and stream state.

The root is the cluster's shared checkpoint folder, read from the session
(``spark.checkpoint.dir``), so every executor and a restarted job see the same
files. A session without one may only be a local one; it then gets a fresh
scratch folder of its own.

Feature windows are written as one Parquet partition per ``window_stop`` with
dynamic partition overwrite, so rebuilding a window replaces only its
partition. An append-only manifest records when a window was started and when
it completed with how many rows; a restart rebuilds only windows whose last
event is not a matching completion.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import tempfile
import uuid
import weakref

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def workspace(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (stable across restarts).

    Without the setting, the context's checkpoint folder is used if one was
    set; only a local-mode session with neither gets a scratch folder of its
    own, set as its checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="memberlapse-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def _address(folder: str) -> str:
    """An absolute path for a local folder; addresses with a scheme are absolute already."""
    return folder if "://" in folder else os.path.abspath(folder)


def _parts(source) -> tuple[str | None, dict[str, DataFrame]]:
    """The folder of a table source, and the frames given in place of its tables."""
    if isinstance(source, str):
        return source, {}
    return getattr(source, "root", None), dict(getattr(source, "given", source))


def dataset_key(source) -> str:
    """A short stable name for where tables come from, used to keep outputs of different sources apart."""
    root, given = _parts(source)
    return hashlib.sha1(f"{_address(root) if root else ''}+{sorted(given)}".encode()).hexdigest()[:12]


_SEEN: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()


def data_version(spark: SparkSession, source) -> str:
    """A name for what the source holds now.

    It is the version that the caller has given to the tables, if any. Files are told by their paths, lengths and
    times. A given frame can't be told from its plan, which stays the same when other data is written, so each
    DataFrame object has a version of its own.
    """
    named = getattr(source, "version", None)
    if named:
        return hashlib.sha1(named.encode()).hexdigest()[:16]
    root, given = _parts(source)
    found = [f"{name}={_SEEN.setdefault(frame, uuid.uuid4().hex)}" for name, frame in sorted(given.items())]
    if root:
        files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root)
        found += map(str, files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first())
    return hashlib.sha1(",".join(found).encode()).hexdigest()[:16]


def join_path(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *[p.strip("/") for p in parts]])


_MANIFEST_SCHEMA = T.StructType([
    T.StructField("window_stop", T.DateType()),
    T.StructField("event", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("at", T.TimestampNTZType()),
])


def _manifest_path(path: str) -> str:
    # A leading underscore keeps the manifest out of the dataset's partition discovery.
    return join_path(path, "_windows")


def _record(spark: SparkSession, path: str, window_stop: dt.date, event: str,
            rows: int | None, run_id: str) -> None:
    spark.createDataFrame([(window_stop, event, rows, run_id, dt.datetime.now())],
                          _MANIFEST_SCHEMA).coalesce(1).write.mode("append").parquet(
        _manifest_path(path))


def completed_windows(spark: SparkSession, path: str) -> dict[dt.date, int]:
    """Windows whose latest manifest event is a completion, with the rows written."""
    try:
        events = spark.read.schema(_MANIFEST_SCHEMA).parquet(_manifest_path(path))
        latest = (events.groupBy("window_stop")
                  .agg(F.max_by(F.struct("event", "rows"), "at").alias("last"))
                  .where(F.col("last.event") == "complete")
                  .select("window_stop", "last.rows").collect())
    except Exception as exc:  # no manifest yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return {}
        raise
    return {r["window_stop"]: r["rows"] for r in latest}


def partition_rows(spark: SparkSession, path: str, schema: T.StructType) -> dict[dt.date, int]:
    try:
        return {r["window_stop"]: r["count"] for r in
                spark.read.schema(schema).parquet(path).groupBy("window_stop").count().collect()}
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return {}
        raise


def write_window(df: DataFrame, path: str, window_stop: dt.date) -> int:
    """Write one window's rows as its ``window_stop`` partition, replacing only that partition."""
    spark = df.sparkSession
    run_id = uuid.uuid4().hex
    _record(spark, path, window_stop, "started", None, run_id)
    (df.where(F.col("window_stop") == F.lit(window_stop))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("window_stop").parquet(path))
    schema = df.schema
    rows = partition_rows(spark, path, schema).get(window_stop, 0)
    _record(spark, path, window_stop, "complete", rows, run_id)
    return rows


def missing_windows(spark: SparkSession, path: str, stops, schema: T.StructType) -> list[dt.date]:
    """Windows to (re)build: no completion recorded, or the partition's rows differ from it."""
    done = completed_windows(spark, path)
    present = partition_rows(spark, path, schema) if done else {}
    return [s for s in stops if s not in done or present.get(s) != done[s]]
