"""Claim roll-ups kept current while claim lines arrive as a stream.

Lines are read with Structured Streaming, restricted to the lagged claims
window, and joined (stream-static) to the address versions of cohort
members. A streaming aggregate keeps one running total per (member, status,
claim) in the state store; in update mode each micro-batch emits only the
totals it changed, and ``foreachBatch`` writes them under that batch's id.
Rewriting a batch id replaces its files, so a batch replayed after a failure
is not counted twice, and a restart resumes from the checkpoint's last
committed offsets and state.

Every ``GENERATION`` batches the changes are folded into a snapshot with one
total per claim. The current roll-up reads the last snapshot and the few
batches since, and reduces the latest totals per member exactly as the batch
roll-up does, so its cost follows the number of claims, however long the
stream has run. Arrival order never matters: repeats and late reversal lines
simply add into their claim's total.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql import types as T

from memberlapse.functions.expressions import ObservationWindow
from memberlapse.operators.cohort import EligibilityRules, _build_cohort
from memberlapse.operators.rollups import (
    DEFAULT_START,
    ClaimRules,
    claim_lines_in_window,
    cohort_history_keys,
    member_claim_rollup,
)
from memberlapse.operators.cohort import DEFAULT_STOP
from memberlapse.sources.store import dataset_key, join_path, workspace
from memberlapse.sources.tables import SCHEMAS, load_tables, table_path

STREAM_LAYOUT = "claim_rollup_v2"  # changes with what a state folder holds
GENERATION = 20  # batches between two snapshots

_KEY = ["member_id", "claim_status_code", "claim_number"]
_AMOUNTS = ["billed_amt", "member_denial_amt", "net_allowed_amt"]
_UPDATE_SCHEMA = T.StructType([
    T.StructField("member_id", T.StringType()), T.StructField("claim_status_code", T.IntegerType()),
    T.StructField("claim_number", T.StringType()), T.StructField("billed_amt", T.DecimalType(28, 2)),
    T.StructField("member_denial_amt", T.DecimalType(28, 2)),
    T.StructField("net_allowed_amt", T.DecimalType(28, 2)), T.StructField("batch_id", T.LongType()),
])


def claim_totals_stream(lines: DataFrame, history: DataFrame, window: ObservationWindow,
                        rules: ClaimRules = ClaimRules()) -> DataFrame:
    """Running totals per (member, status, claim) of a stream of claim lines."""
    kept = claim_lines_in_window(lines, window, rules)
    return (kept.join(history, "member_history_key")
            .groupBy(*_KEY)
            .agg(F.sum("billed_amt").alias("billed_amt"),
                 F.sum("member_denial_amt").alias("member_denial_amt"),
                 F.sum("net_allowed_amt").alias("net_allowed_amt")))


def _read(spark: SparkSession, *parts) -> DataFrame:
    """The totals in one of the stream's folders; none if it was never written."""
    try:
        return spark.read.schema(_UPDATE_SCHEMA).parquet(join_path(*map(str, parts)))
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _UPDATE_SCHEMA)


def _latest(totals: DataFrame) -> DataFrame:
    """Each claim's total from the last batch that changed it."""
    last = totals.groupBy(*_KEY).agg(F.max_by(F.struct(*_AMOUNTS, "batch_id"), "batch_id").alias("_last"))
    return last.select(*_KEY, "_last.*")


def _totals(spark: SparkSession, state_path: str, generation: int) -> DataFrame:
    """All totals up to a generation: the snapshot before it, and its own batches."""
    before = _read(spark, state_path, "snapshots", generation - 1) if generation else spark.createDataFrame([], _UPDATE_SCHEMA)
    return _latest(before.unionByName(_read(spark, state_path, "updates", generation)))


def _write_updates(state_path: str, every: int):
    def write(batch: DataFrame, batch_id: int) -> None:
        generation = batch_id // every
        (batch.withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(join_path(state_path, "updates", str(generation))))
        spark = batch.sparkSession
        if batch_id % every == every - 1:
            _totals(spark, state_path, generation).write.mode("overwrite").parquet(
                join_path(state_path, "snapshots", str(generation)))
        # Readers follow this number, which changes only once all it stands for is written.
        spark.createDataFrame([(int(batch_id), (batch_id + 1) // every)], "batch_id long, generation long").coalesce(1).write.mode(
            "append").parquet(join_path(state_path, "progress"))
    return write


def start_claim_rollup_stream(spark: SparkSession, lines_path: str, history: DataFrame,
                              window: ObservationWindow, state_path: str,
                              rules: ClaimRules = ClaimRules(), max_files_per_trigger: int | None = None,
                              available_now: bool = True, generation: int = GENERATION):
    """Start the streaming roll-up of the claim-line files under ``lines_path``.

    Returns the running ``StreamingQuery``. ``state_path`` holds the checkpoint,
    the changes of each batch and a snapshot for every ``generation`` batches;
    reuse it, with the same number, to resume.
    """
    reader = spark.readStream.schema(SCHEMAS["claim_line_fact"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    lines = reader.parquet(lines_path)
    totals = claim_totals_stream(lines, history, window, rules)
    writer = (totals.writeStream.outputMode("update")
              .option("checkpointLocation", join_path(state_path, "checkpoint"))
              .foreachBatch(_write_updates(state_path, generation)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_rollup(spark: SparkSession, state_path: str, rules: ClaimRules = ClaimRules()) -> DataFrame:
    """The roll-up as of the last committed batch: latest total per claim, reduced per member."""
    try:
        generation = spark.read.schema("generation long").parquet(join_path(state_path, "progress")).agg(F.max("generation")).first()[0]
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        generation = 0
    return member_claim_rollup(_totals(spark, state_path, generation or 0).drop("batch_id"), rules)


def stream_location(path: str) -> str:
    """A path a streaming file source can read.

    A table stored as a folder is streamed as is. A table stored as a single
    local file is streamed from its folder through a glob that matches only
    that file (a file source lists a folder).
    """
    if os.path.isfile(path):
        folder, name = os.path.split(path)
        return os.path.join(folder, f"[{name[0]}]{name[1:]}")
    return path


def _lines_location(source) -> str:
    return stream_location(table_path(source, "claim_line_fact"))


def claim_rollup_stream(spark: SparkSession, source, start=DEFAULT_START, stop=DEFAULT_STOP,
                        state_path: str | None = None,
                        rules: EligibilityRules = EligibilityRules(),
                        claim_rules: ClaimRules = ClaimRules()) -> DataFrame:
    """Process every claim line that has arrived and return the current denied and paid roll-ups.

    One row per cohort member with any counted line; NULL counts and amounts
    on the side (denied or paid) without lines.
    """
    t = load_tables(spark, source)
    w = ObservationWindow.of(start, stop)
    history = cohort_history_keys(_build_cohort(t, w.stop, rules), t).cache()
    # Later claim lines continue the same stream; another cohort or other rules need one of their own.
    members = history.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("member_history_key", "member_id"))).first()
    kind = hashlib.sha1(repr((tuple(members), claim_rules)).encode()).hexdigest()[:12]
    state = state_path or join_path(workspace(spark), "streams", STREAM_LAYOUT, dataset_key(source), f"{w.start}_{w.stop}", kind)
    query = start_claim_rollup_stream(spark, _lines_location(source), history, w, state, claim_rules)
    query.awaitTermination()
    out = current_rollup(spark, state, claim_rules)
    return out.select("member_id", "denied_count", "denied_amt", "paid_count", "member_amt", "allowed_amt")
