"""End-to-end jobs: train a churn model, score a later cohort, explain and compare models.

A trained model lives under the shared work folder, keyed by the table
source, model type and seed: the fitted ``PipelineModel`` (preprocessing and
classifier together), its feature spec, the training run tables (used
features, unused features, labels, scores by model id and result set), the
search table and the reports. A later call finds a completed model there and
reuses it instead of training again; scoring jobs load it, never refit it.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from memberlapse.operators import dataset as D
from memberlapse.operators import explain
from memberlapse.operators import metrics as M
from memberlapse.operators import models as ML
from memberlapse.operators import preprocess as P
from memberlapse.plans.features import (
    FEATURE_COLUMNS,
    FEATURE_SCHEMA,
    HOLDOUT_WINDOW,
    build_features,
    build_training_set,
    keep_latest,
    with_row_id,
)
from memberlapse.plans.training import DEFAULT_SEED, split_training_set
from memberlapse.sources import runs
from memberlapse.sources.store import data_version, dataset_key, join_path, workspace

SCORE_SCHEMA = T.StructType([T.StructField("features_id", T.StringType()),
                             T.StructField("member_id", T.StringType()),
                             T.StructField("result_set", T.StringType()),
                             T.StructField("quit_plan", T.IntegerType()),
                             T.StructField("prediction", T.DoubleType())])

_DONE_SCHEMA = T.StructType([T.StructField("model_id", T.StringType()),
                             T.StructField("best_params", T.StringType()),
                             T.StructField("at", T.TimestampNTZType())])


def model_id_for(model_type: str, seed: int) -> str:
    return f"{model_type}-seed{seed}"


# Bumped whenever what a saved model folder holds changes, so older folders are not reused.
MODEL_LAYOUT = "v2"


def model_root(spark: SparkSession, source, model_type: str, seed: int = DEFAULT_SEED,
               spec: P.Spec = P.DEFAULT_SPEC) -> str:
    """The folder of the model for these tables as they are now, this spec and this seed."""
    inputs = hashlib.sha1(repr(spec.items).encode()).hexdigest()[:12]
    return join_path(workspace(spark), "models", MODEL_LAYOUT, dataset_key(source), data_version(spark, source),
                     inputs, model_id_for(model_type, seed))


def _done(spark: SparkSession, root: str) -> dict | None:
    try:
        rows = spark.read.schema(_DONE_SCHEMA).parquet(join_path(root, "_done")).collect()
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise
    return rows[0].asDict() if rows else None


def _split_sets(spark: SparkSession, source, seed: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    workspace(spark)  # sets a checkpoint folder where the session has none
    split = split_training_set(spark, source, seed).checkpoint()
    train = split.where(F.col("result_set") == "train")
    test = split.where(F.col("result_set") == "test")
    return split, train, test


def _write_reports(root: str, scored: DataFrame) -> None:
    """Class balance, quantiles, histograms, curves and best F1 per result set."""
    rows = scored.select("result_set", F.col("quit_plan").alias("label"), F.col("prediction").alias("score"))
    counts = M.threshold_table(rows).checkpoint()  # all curves and areas derive from it
    summary = M.ranking_summary(counts)
    reports = {
        "class_balance": M.class_balance(scored, "quit_plan", "result_set"),
        "score_quantiles": M.score_quantiles(rows),
        "score_histogram": M.score_histogram(rows),
        "roc_curve": M._roc_points(counts, "result_set"),
        "pr_curve": M._pr_points(counts, "result_set"),
        "threshold_curves": M._threshold_points(counts, "result_set"),
        "best_f1_threshold": summary.select("result_set", "best_threshold", "best_f1"),
        "ranking_summary": summary,
    }
    # Curves have a row per distinct score and are written in parallel; the
    # other reports have a few rows per result set.
    curves = {"roc_curve", "pr_curve", "threshold_curves"}
    for name, df in reports.items():
        out = df if name in curves else df.coalesce(1)
        out.write.mode("overwrite").parquet(join_path(root, "reports", name))


def train_model(spark: SparkSession, source, model_type: str = "boosted_trees",
                seed: int = DEFAULT_SEED, spec: P.Spec = P.DEFAULT_SPEC) -> DataFrame:
    """Train one model family on the split training set; score train and test rows.

    The cross-validated search (of one fixed candidate for boosted trees) comes
    first. Everything is saved under :func:`model_root`; a model completed for
    the same data, spec and seed is reused.
    """
    root = model_root(spark, source, model_type, seed, spec)
    model_id = model_id_for(model_type, seed)
    if _done(spark, root) is None:
        split, train, test = _split_sets(spark, source, seed)
        result = ML.random_search(train, D.stratified_folds(train, k=3, seed=seed), model_type, spec, seed)
        model, params = result.model, result.best["params"]
        model.write().overwrite().save(join_path(root, "model"))
        runs.write_spec(spark, list(spec.items), join_path(root, "spec"))
        ML.search_table(spark, result.results).coalesce(1).write.mode("overwrite").parquet(join_path(root, "search"))
        if model_type != "kernel_svm":
            ML.tree_importances(model, ML.slot_names(spark, model)).coalesce(1).write.mode("overwrite").parquet(
                join_path(root, "reports", "importances"))
        scored = ML.score(model, split).select(*SCORE_SCHEMA.fieldNames()).checkpoint()  # written to two tables
        used = [c for c in spec.inputs]
        unused = [c for c in split.columns if c not in used + ["features_id", "result_set", "quit_plan"]]
        runs.write_training_run(root, model_id, {
            "features": split.select("features_id", "result_set", *used),
            "unused_features": split.select("features_id", "result_set", *unused),
            "labels": split.select("features_id", "result_set", "quit_plan"),
            "scores": scored.select("features_id", "result_set", "prediction"),
            "predictions": scored,
        })
        _write_reports(root, runs.read_training_table(spark, root, "predictions", model_id, T.StructType(
            [f for f in SCORE_SCHEMA.fields if f.name != "result_set"])))
        spark.createDataFrame([(model_id, ML.params_json(params), dt.datetime.now())], _DONE_SCHEMA) \
            .coalesce(1).write.mode("overwrite").parquet(join_path(root, "_done"))
    out = runs.read_training_table(spark, root, "predictions", model_id,
                                   T.StructType([f for f in SCORE_SCHEMA.fields if f.name != "result_set"]))
    return out.select(*SCORE_SCHEMA.fieldNames())


def load_model(spark: SparkSession, source, model_type: str = "boosted_trees",
               seed: int = DEFAULT_SEED) -> tuple[PipelineModel, list[tuple[str, str]]]:
    """The saved model and its feature spec (training it first if needed)."""
    root = model_root(spark, source, model_type, seed)
    if _done(spark, root) is None:
        train_model(spark, source, model_type, seed)
    return (PipelineModel.load(join_path(root, "model")),
            runs.read_spec(spark, join_path(root, "spec")))


def train_churn_model(spark: SparkSession, source, seed: int = DEFAULT_SEED) -> DataFrame:
    """Default boosted-tree churn model: train, score train and test rows, save model and reports."""
    return train_model(spark, source, "boosted_trees", seed)


def train_random_forest(spark: SparkSession, source, seed: int = DEFAULT_SEED) -> DataFrame:
    """Class-balanced random forest chosen by cross-validated search."""
    return train_model(spark, source, "random_forest", seed)


def train_kernel_svm(spark: SparkSession, source, seed: int = DEFAULT_SEED) -> DataFrame:
    """Class-balanced Gaussian-kernel SVM with calibrated probabilities, chosen by search."""
    return train_model(spark, source, "kernel_svm", seed)


def train_leaf_bounded_trees(spark: SparkSession, source, seed: int = DEFAULT_SEED) -> DataFrame:
    """Unweighted leaf-bounded boosting chosen by a seeded random search."""
    return train_model(spark, source, "leaf_bounded_trees", seed)


def hyperparameter_search(spark: SparkSession, source, model_type: str = "random_forest",
                          seed: int = DEFAULT_SEED) -> DataFrame:
    """Per-candidate cross-validated metrics of a model family's search, best marked."""
    root = model_root(spark, source, model_type, seed)
    if _done(spark, root) is None:
        train_model(spark, source, model_type, seed)
    return spark.read.parquet(join_path(root, "search"))


def tree_importances(spark: SparkSession, source, seed: int = DEFAULT_SEED) -> DataFrame:
    """Importance of every encoded slot in the default boosted-tree model."""
    model, _ = load_model(spark, source, "boosted_trees", seed)
    return ML.tree_importances(model, ML.slot_names(spark, model))


def top_features(spark: SparkSession, source, seed: int = DEFAULT_SEED, k: int = 25) -> DataFrame:
    """The 25 most important encoded inputs of the default model."""
    return ML.top_features(tree_importances(spark, source, seed), k)


def permutation_importance(spark: SparkSession, source, seed: int = DEFAULT_SEED,
                           repeats: int = 5) -> DataFrame:
    """Accuracy lost on the kernel SVM's test rows when each input column is shuffled."""
    model, spec = load_model(spark, source, "kernel_svm", seed)
    _, _, test = _split_sets(spark, source, seed)
    inputs = [n for n, r in spec if r]
    return ML.permutation_importance(model, test, inputs, repeats, seed)


def train_models(spark: SparkSession, source, model_types=ML.MODEL_TYPES, seed: int = DEFAULT_SEED) -> dict[str, DataFrame]:
    """Train several model families at the same time; the scored train and test rows of each.

    Much of a training is short steps and single last fits, which leave most cores to the searches of the others.
    """
    build_training_set(spark, source)  # stores the windows that all of them read
    with ThreadPoolExecutor(len(model_types)) as pool:
        return dict(zip(model_types, pool.map(lambda mt: train_model(spark, source, mt, seed), model_types)))


def compare_model_types(spark: SparkSession, source, seed: int = DEFAULT_SEED) -> DataFrame:
    """Test ROC AUC and average precision of the four families on one split."""
    frames = []
    for mt, scored in train_models(spark, source, seed=seed).items():
        rows = scored.where(F.col("result_set") == "test").select(
            F.lit(mt).alias("result_set"), F.col("quit_plan").alias("label"), F.col("prediction").alias("score"))
        summary = M.ranking_summary(M.threshold_table(rows))
        best = _done(spark, model_root(spark, source, mt, seed))["best_params"]
        frames.append(summary.select(
            F.col("result_set").alias("model_type"),
            (F.col("positives") + F.col("negatives")).cast("bigint").alias("test_rows"),
            F.col("roc_auc").alias("test_roc_auc"),
            F.col("average_precision").alias("test_average_precision"),
            F.lit(best).alias("best_params")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def scoring_rows(spark: SparkSession, source, window=HOLDOUT_WINDOW) -> DataFrame:
    """A later window's features, one row per member, keyed like the training set."""
    start, stop = window
    feats = build_features(spark, source, start, stop)
    latest = keep_latest(feats.withColumn("window_stop", F.lit(stop).cast("date")))
    return with_row_id(latest).select("features_id", "window_stop", *FEATURE_COLUMNS)


def score_cohort(spark: SparkSession, source, window=HOLDOUT_WINDOW, seed: int = DEFAULT_SEED,
                 model_type: str = "boosted_trees", run_id: str | None = None) -> DataFrame:
    """Score a later cohort with the saved model; store the run, export and reports.

    The label is set aside before scoring and stored only as the run's labels.
    """
    model, spec = load_model(spark, source, model_type, seed)
    rows = scoring_rows(spark, source, window).checkpoint(eager=True)
    inputs = [n for n, r in spec if r]
    features = rows.drop("quit_plan")
    scored = ML.score(model, features).select("features_id", "member_id", "age", "county_name",
                                             "state_code", "prediction").checkpoint()
    run_id = run_id or uuid.uuid4().hex
    root = model_root(spark, source, model_type, seed)
    mid = model_id_for(model_type, seed)
    run_date = dt.date.fromisoformat(window[1])
    runs.write_scoring_run(root, mid, run_date, run_id, {
        "features": rows.select("features_id", *inputs),
        "unused_features": rows.select("features_id", *[c for c in rows.columns
                                                       if c not in inputs + ["features_id", "quit_plan"]]),
        "labels": rows.select("features_id", "quit_plan"),
        "scores": scored.select("features_id", "prediction"),
        "scored_features": rows.join(scored.select("features_id", "prediction"), "features_id"),
    })
    stored = runs.read_scoring_table(spark, root, "scores", mid, run_date, run_id, runs.SCORES_SCHEMA)
    result = (stored.join(rows.select("features_id", "member_id", "age", "county_name", "state_code"),
                          "features_id")
              .select("member_id", "age", "county_name", "state_code", "prediction"))
    export_path = join_path(root, "exports", run_id)
    runs.export_scores(result, export_path)
    report = stored.select(F.lit("future").alias("result_set"), F.col("prediction").alias("score"),
                           F.lit(0).alias("label"))
    M.score_quantiles(report).coalesce(1).write.mode("overwrite").parquet(
        join_path(root, "scoring_reports", run_id, "score_quantiles"))
    M.score_histogram(report).where(F.col("label").isNull()).coalesce(1).write.mode("overwrite").parquet(
        join_path(root, "scoring_reports", run_id, "score_histogram"))
    return result


def explain_scores(spark: SparkSession, source, window=HOLDOUT_WINDOW, seed: int = DEFAULT_SEED) -> DataFrame:
    """How much each model input raises or lowers each member's score, so that outreach knows why a member is at risk.

    One row per member of the scored cohort and input column. Contributions are on the log-odds scale and relative to
    the training rows: with ``baseline`` they add up to the log-odds of the member's prediction.
    """
    model, spec = load_model(spark, source, "boosted_trees", seed)
    inputs = [FEATURE_SCHEMA[n] for n, r in spec if r]
    trained = runs.read_training_table(spark, model_root(spark, source, "boosted_trees", seed), "features",
                                       model_id_for("boosted_trees", seed), T.StructType(inputs))
    rows = scoring_rows(spark, source, window).select("member_id", *[f.name for f in inputs])
    return explain.explain(model, rows, trained.where(F.col("result_set") == "train"))
