"""Evaluate a saved scoring run against its labels.

Reads the run's labels and scores with declared schemas, joins them by
``features_id`` and reports ranking quality, the best-F1 threshold and the
confusion at the carried-over and best thresholds as (metric, value) rows.
The threshold grids come from the same joined rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlapse.operators.metrics import (
    CARRIED_THRESHOLD,
    REPORT_THRESHOLDS,
    confusion_grid,
    operating_point,
    precision_recall_grid,
    ranking_summary,
    threshold_table,
)
from memberlapse.sources.runs import read_scoring_run
from memberlapse.sources.store import join_path, workspace

HOLDOUT_METRICS = (
    "roc_auc", "pr_auc", "average_precision", "best_threshold", "best_f1",
    "fixed_tn", "fixed_fp", "fixed_fn", "fixed_tp", "fixed_flagged", "fixed_precision",
    "best_tn", "best_fp", "best_fn", "best_tp", "best_flagged", "best_precision",
)


def holdout_scored_rows(spark: SparkSession, root: str, model_id: str, run_date, run_id: str) -> DataFrame:
    """A scoring run's rows as (result_set, features_id, label, score)."""
    return (read_scoring_run(spark, root, model_id, run_date, run_id)
            .select(F.lit("holdout").alias("result_set"), "features_id",
                    F.col("quit_plan").alias("label"), F.col("prediction").alias("score")))


def holdout_metrics(scored: DataFrame, threshold: float = CARRIED_THRESHOLD) -> DataFrame:
    """(metric, value) rows for one scored set: areas, best F1 and two operating points."""
    rows = scored.select(F.lit("holdout").alias("result_set"), "label", "score")
    summary = ranking_summary(threshold_table(rows)).select(
        "result_set", "roc_auc", "pr_auc", "average_precision", "best_threshold", "best_f1")
    points = operating_point(rows, threshold)
    cells = ("tn", "fp", "fn", "tp", "flagged", "precision")
    per_point = points.groupBy("result_set").agg(*[
        F.first(F.when(F.col("point") == p, F.col(c)), ignorenulls=True).cast("double").alias(f"{p}_{c}")
        for p in ("fixed", "best") for c in cells])
    wide = summary.join(per_point, "result_set", "left")
    stacked = wide.select(*[F.col(m).cast("double").alias(m) for m in HOLDOUT_METRICS])
    return stacked.unpivot([], list(HOLDOUT_METRICS), "metric", "value")


def evaluate_holdout(spark: SparkSession, root: str, model_id: str, run_date, run_id: str,
                     threshold: float = CARRIED_THRESHOLD) -> DataFrame:
    """Metric rows for a saved scoring run.

    Its confusion and precision-recall grids at the report thresholds are stored beside the run, where
    :func:`read_grid` finds them.
    """
    workspace(spark)
    rows = holdout_scored_rows(spark, root, model_id, run_date, run_id).checkpoint()
    for name, grid in zip(GRIDS, (confusion_grid(rows), precision_recall_grid(rows))):
        grid.coalesce(1).write.mode("overwrite").parquet(_grid_path(root, model_id, run_date, run_id, name))  # nine rows
    return holdout_metrics(rows, threshold)


GRIDS = ("confusion", "precision_recall")


def _grid_path(root: str, model_id: str, run_date, run_id: str, name: str) -> str:
    return join_path(root, "holdout_grids", model_id, str(run_date), run_id, name)


def read_grid(spark: SparkSession, root: str, model_id: str, run_date, run_id: str, name: str) -> DataFrame:
    """One of the ``GRIDS`` that the evaluation of a scoring run has stored."""
    return spark.read.parquet(_grid_path(root, model_id, run_date, run_id, name))
