"""Reports on the trained default model by its own predictions, the holdout cohort included."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from memberlapse.operators import metrics as M
from memberlapse.operators.preprocess import DEFAULT_SPEC
from memberlapse.plans import jobs
from memberlapse.plans.evaluation import holdout_scored_rows
from memberlapse.plans.features import FEATURE_SCHEMA, HOLDOUT_WINDOW, build_training_set
from memberlapse.plans.training import DEFAULT_SEED
from memberlapse.sources import runs
from memberlapse.sources.store import join_path

MODEL = "boosted_trees"


def judged_rows(spark: SparkSession, source, seed: int = DEFAULT_SEED) -> DataFrame:
    """(result_set, label, score): the model's predictions for train, test and holdout rows, with their labels."""
    trained = jobs.train_churn_model(spark, source, seed).select(
        "result_set", F.col("quit_plan").alias("label"), F.col("prediction").alias("score"))
    run_id = uuid.uuid4().hex
    jobs.score_cohort(spark, source, HOLDOUT_WINDOW, seed, MODEL, run_id)
    holdout = holdout_scored_rows(spark, jobs.model_root(spark, source, MODEL, seed), jobs.model_id_for(MODEL, seed),
                                  HOLDOUT_WINDOW[1], run_id)
    return trained.unionByName(holdout.select(*trained.columns)).checkpoint()


def _stored(spark: SparkSession, report: DataFrame, source, seed: int, name: str) -> DataFrame:
    """``report`` written beside the model it is about, and read back."""
    path = join_path(jobs.model_root(spark, source, MODEL, seed), "reports", name, uuid.uuid4().hex)
    report.coalesce(1).write.parquet(path)  # some thousand rows at most
    return spark.read.parquet(path)


def report_curves(spark: SparkSession, source, seed: int = DEFAULT_SEED) -> DataFrame:
    """The model's charts as curves that stay small however many members were scored."""
    return _stored(spark, M.drawn_curves(judged_rows(spark, source, seed)), source, seed, "drawn_curves")


def _items(frame: DataFrame, section: str, columns: list[str], suffix: F.Column | None = None) -> DataFrame:
    """(section, result_set, item, value) rows of some columns."""
    long = frame.select("result_set", (F.lit("") if suffix is None else suffix).alias("_at"), *(F.col(c).cast("double") for c in columns))
    long = long.unpivot(["result_set", "_at"], columns, "item", "value")
    return long.select(F.lit(section).alias("section"), "result_set", F.concat("item", "_at").alias("item"), "value")


def model_report(spark: SparkSession, source, seed: int = DEFAULT_SEED) -> DataFrame:
    """One table with all that is reported on the model: balance, score spread, ranking quality, grids, search, importances."""
    rows = judged_rows(spark, source, seed)
    counts = M.threshold_table(rows)
    at = F.concat(F.lit("@"), F.round("threshold", 1).cast("string"))
    train = F.lit("train").alias("result_set")
    search = jobs.hyperparameter_search(spark, source, MODEL, seed).where("is_best").select(train, "*")
    slots = jobs.tree_importances(spark, source, seed)
    parts = [
        _items(M.class_balance(rows, "label"), "balance", ["rows", "positives", "pct_positive"]),
        _items(M.score_quantiles(rows), "scores", ["min", "q1", "median", "q3", "max"]),
        _items(M.ranking_summary(counts), "ranking", ["roc_auc", "pr_auc", "average_precision", "best_threshold", "best_f1"]),
        _items(M.confusion_grid(rows), "grid", ["tn", "fp", "fn", "tp"], at),
        _items(M.precision_recall_grid(rows), "grid", ["precision", "recall"], at),
        _items(search, "search", [c for c in search.columns if c.startswith("mean_")]),
        slots.select(F.lit("importance").alias("section"), train, F.col("feature").alias("item"), F.col("importance").alias("value")),
    ]
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    return _stored(spark, report, source, seed, "model_report")


RUN_TABLES = {"features": ["member_id", *DEFAULT_SPEC.inputs], "unused_features": ["state_code"], "labels": ["quit_plan"], "scores": ["prediction"]}
_SCHEMA = T.StructType([T.StructField("features_id", T.StringType()), *FEATURE_SCHEMA.fields, T.StructField("prediction", T.DoubleType())])


def export_run_tables(spark: SparkSession, source, seed: int = DEFAULT_SEED) -> DataFrame:
    """Hand over the training run and a scoring run as CSV tables, and return what these files hold.

    For the result sets train, test and future there are four tables each, joined by ``features_id``: features, unused
    features, labels and scores. The feature spec lies beside them.
    """
    trained = jobs.train_churn_model(spark, source, seed).select("features_id", "result_set", "prediction")
    rows = build_training_set(spark, source).join(trained, "features_id")
    run_id = uuid.uuid4().hex
    jobs.score_cohort(spark, source, HOLDOUT_WINDOW, seed, MODEL, run_id)
    root = jobs.model_root(spark, source, MODEL, seed)
    scores = runs.read_scoring_table(spark, root, "scores", jobs.model_id_for(MODEL, seed), HOLDOUT_WINDOW[1], run_id, runs.SCORES_SCHEMA)
    future = jobs.scoring_rows(spark, source).join(scores, "features_id").withColumn("result_set", F.lit("future"))
    columns = ["result_set", *_SCHEMA.names]
    rows = rows.select(*columns).unionByName(future.select(*columns)).checkpoint()

    path = join_path(root, "csv", run_id)
    runs.write_csv(spark.createDataFrame([(n, r) for n, r in DEFAULT_SPEC.items], "name string, type string").coalesce(1), join_path(path, "spec"))
    found = []
    for result_set in ("train", "test", "future"):
        own, whole = rows.where(F.col("result_set") == result_set), None
        for name, names in RUN_TABLES.items():
            runs.write_csv(own.select("features_id", *names), join_path(path, result_set, name))
            table = runs.read_csv(spark, join_path(path, result_set, name), T.StructType([_SCHEMA[c] for c in ("features_id", *names)]))
            whole = table if whole is None else whole.join(table, "features_id")
        found.append(whole.select(F.lit(result_set).alias("result_set"), *_SCHEMA.names))
    return found[0].unionByName(found[1]).unionByName(found[2])
