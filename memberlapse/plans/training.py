"""Queries over the training set: split, folds, class weights and the fitted preprocessing.

The training set (two stacked windows, one row per member) is built once per
call and checkpointed to the session's shared checkpoint folder, which cuts
its lineage: the several fitting passes read the checkpoint instead of
rebuilding two feature windows, and a lost executor re-reads files instead
of recomputing the whole feature build.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlapse.operators import dataset as D
from memberlapse.operators import drift
from memberlapse.operators import preprocess as P
from memberlapse.plans.features import HOLDOUT_WINDOW, TRAINING_WINDOWS, backfill_feature_windows, build_training_set
from memberlapse.sources.store import workspace

DEFAULT_SEED = 42


def training_set(spark: SparkSession, source, windows=TRAINING_WINDOWS) -> DataFrame:
    """The training set, materialised as a reliable checkpoint."""
    workspace(spark)
    return build_training_set(spark, source, windows).checkpoint(eager=True)


def split_training_set(spark: SparkSession, source, seed: int = DEFAULT_SEED,
                       windows=TRAINING_WINDOWS) -> DataFrame:
    """The training set with ``result_set`` ('train' or 'test'), checkpointed."""
    return D.stratified_split(training_set(spark, source, windows), seed=seed).checkpoint(eager=True)


def stratified_split(spark: SparkSession, source, seed: int = DEFAULT_SEED) -> DataFrame:
    """80/20 split of the training set that keeps each class's share exactly."""
    return split_training_set(spark, source, seed).select("features_id", "quit_plan", "result_set")


def stratified_folds(spark: SparkSession, source, seed: int = DEFAULT_SEED, k: int = 3) -> DataFrame:
    """Three stratified cross-validation folds over the train rows."""
    train = split_training_set(spark, source, seed).where(F.col("result_set") == "train")
    return D.stratified_folds(train, k=k, seed=seed).select("features_id", "quit_plan", "fold")


def class_weights(spark: SparkSession, source, seed: int = DEFAULT_SEED) -> DataFrame:
    """Fixed (positive weight 9) and balanced class weights of the train rows."""
    train = split_training_set(spark, source, seed).where(F.col("result_set") == "train")
    return D.class_weights(train)


def split_class_balance(spark: SparkSession, source, seed: int = DEFAULT_SEED) -> DataFrame:
    """Rows, leavers and percent leavers in the train and test splits."""
    from memberlapse.operators.metrics import class_balance

    return class_balance(split_training_set(spark, source, seed), "quit_plan", "result_set")


def median_impute(spark: SparkSession, source) -> DataFrame:
    """Training median of each continuous input (NULL and NaN ignored; 0.0 when empty)."""
    return P.median_table(training_set(spark, source)).select("column_name", "median")


def median_impute_approx(spark: SparkSession, source) -> DataFrame:
    """Approximate training medians with a bounded rank error."""
    return P.median_table_approx(training_set(spark, source)).select("column_name", "median")


def standardize_features(spark: SparkSession, source) -> DataFrame:
    """Z-score parameters of the filled continuous and count inputs."""
    ts = training_set(spark, source)
    medians = P.collect_medians(P.median_table(ts))
    return P.standardization_table(ts, medians).select("column_name", "mean", "std", "scale")


def one_hot_vocabulary(spark: SparkSession, source) -> DataFrame:
    """Sorted category list of each nominal input, missing values as their own category."""
    return P.category_table(training_set(spark, source))


def encoded_feature_names(spark: SparkSession, source) -> DataFrame:
    """Name and role of every slot of the encoded input vector."""
    return P.encoded_feature_names(P.category_table(training_set(spark, source)))


def design_matrix(spark: SparkSession, source) -> DataFrame:
    """Every training row encoded as (features_id, slot_index, value) for non-zero slots."""
    ts = training_set(spark, source)
    medians = P.collect_medians(P.median_table(ts))
    categories = P.category_table(ts).checkpoint(eager=True)
    return P.design_matrix(ts, medians, categories)


def token_counts(spark: SparkSession, source) -> DataFrame:
    """Whitespace-token counts of provider names against their sorted token vocabulary."""
    return P.provider_token_counts(spark, source)


def feature_drift(spark: SparkSession, source) -> DataFrame:
    """Whether the model inputs of the cohort to be scored still look like those of the two training windows."""
    rows = backfill_feature_windows(spark, source)
    return drift.feature_drift(rows, F.col("window_stop") == F.lit(HOLDOUT_WINDOW[1]).cast("date"), P.DEFAULT_SPEC)
