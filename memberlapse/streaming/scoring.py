"""Score feature rows as they arrive, with a saved model.

Feature rows land as Parquet files in an input folder; a file-source stream
reads them, keys each row like the training set (MD5 of member id and
window end), applies the saved ``PipelineModel`` (stateless, so the batch
and stream predictions of a row are the same), and appends to a Parquet
sink. The file source and sink are exactly-once: the checkpoint records
which files were read and the sink's log which batches were committed, so a
restart neither skips nor rescores rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlapse.operators.models import positive_probability
from memberlapse.plans.features import FEATURE_SCHEMA, HOLDOUT_WINDOW, build_features, with_row_id
from memberlapse.sources.store import join_path


def start_scoring_stream(spark: SparkSession, model: PipelineModel, input_path: str, output_path: str,
                         window_stop: dt.date, max_files_per_trigger: int | None = None,
                         available_now: bool = True):
    """Start scoring the feature files under ``input_path`` into ``output_path``."""
    reader = spark.readStream.schema(FEATURE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    rows = with_row_id(reader.parquet(input_path).withColumn("window_stop", F.lit(window_stop)))
    scored = model.transform(rows).select("features_id", "member_id",
                                          positive_probability().alias("prediction"))
    writer = (scored.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", join_path(output_path, "_checkpoint"))
              .option("path", join_path(output_path, "scores")))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def _committed(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet dataset was committed at ``path`` (a failed write leaves none)."""
    try:
        spark.read.schema(FEATURE_SCHEMA).parquet(path).limit(1).collect()
        return True
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return False
        raise


def read_stream_scores(spark: SparkSession, output_path: str) -> DataFrame:
    """Scores committed by the stream so far (the sink's log decides which files count)."""
    return spark.read.parquet(join_path(output_path, "scores"))


def score_feature_stream(spark: SparkSession, source, window=HOLDOUT_WINDOW, seed: int = 42,
                         model_type: str = "boosted_trees", state_path: str | None = None) -> DataFrame:
    """Write a window's feature rows as input files, score them as a stream, return all scores."""
    from memberlapse.plans.jobs import load_model, model_root

    model, _ = load_model(spark, source, model_type, seed)
    start, stop = window
    # Beside the model, whose folder is another one for other data: each has scores of its own.
    root = state_path or join_path(model_root(spark, source, model_type, seed), "streams", f"{start}_{stop}")
    input_path = join_path(root, "input")
    if not _committed(spark, input_path):
        # Written once: files already read by the stream are never replaced.
        build_features(spark, source, start, stop).write.mode("overwrite").parquet(input_path)
    query = start_scoring_stream(spark, model, input_path, join_path(root, "output"),
                                 dt.date.fromisoformat(str(stop)))
    query.awaitTermination()
    return read_stream_scores(spark, join_path(root, "output"))
