"""Yearly backtest: what the default churn model would have found, had it been retrained before each year.

For each holdout window the model learns from the two yearly windows before it, picks its threshold on its own test
rows, and scores the holdout's members. The holdout's labels only judge the outcome.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlapse.operators import metrics as M
from memberlapse.operators import models as ML
from memberlapse.plans import jobs
from memberlapse.plans.features import HOLDOUT_WINDOW
from memberlapse.plans.training import DEFAULT_SEED, split_training_set
from memberlapse.sources import runs
from memberlapse.sources.store import join_path

MODEL = "boosted_trees"


def years_before(window: tuple[str, str], years: int) -> tuple[str, str]:
    """The same window some years earlier; 29 February becomes the 28th."""
    days = [dt.date.fromisoformat(day) for day in window]
    return tuple((day.replace(day=28) if (day.month, day.day) == (2, 29) else day).replace(year=day.year - years).isoformat()
                 for day in days)


HOLDOUTS = tuple(years_before(HOLDOUT_WINDOW, n) for n in (2, 1, 0))


def judge_holdouts(holdout: DataFrame, tested: DataFrame) -> DataFrame:
    """One row per window_stop: size, ranking quality, and what the threshold with the best F1 on ``tested`` rows finds.

    Both frames hold (window_stop, quit_plan, prediction). Members are flagged when scored strictly above the threshold.
    Precision and recall are 0 where nobody is flagged or nobody left; without tested rows nobody is flagged.
    """
    def ranking(rows: DataFrame) -> DataFrame:
        return M.ranking_summary(M.threshold_table(rows, "window_stop", "quit_plan", "prediction"), "window_stop")

    thresholds = ranking(tested).select("window_stop", F.col("best_threshold").alias("threshold"))  # a row per window
    left, flagged = F.col("quit_plan") == 1, F.col("prediction") > F.col("threshold")
    counts = holdout.join(F.broadcast(thresholds), "window_stop", "left").groupBy("window_stop", "threshold").agg(
        F.count(F.lit(1)).alias("members"), F.count_if(left).alias("leavers"),
        F.count_if(flagged).alias("flagged"), F.count_if(flagged & left).alias("found"))
    share = lambda of: F.coalesce(F.try_divide(F.col("found").cast("double"), F.col(of)), F.lit(0.0))
    return counts.join(ranking(holdout).select("window_stop", "roc_auc", "average_precision"), "window_stop").select(
        "window_stop", "members", "leavers", "roc_auc", "average_precision", "threshold", "flagged",
        share("flagged").alias("precision"), share("leavers").alias("recall"))


def yearly_backtest(spark: SparkSession, source, holdouts=HOLDOUTS, seed: int = DEFAULT_SEED) -> DataFrame:
    """Retrain the default model before each holdout window and measure how well it finds that year's leavers.

    Each holdout's model, labels and scores are stored under the default model's folder, in one of this run. For the
    latest holdout the training rows, settings and seed are those of the default model, and so is the fitted model.
    """
    params = ML.candidates(ML.SPACES[MODEL])[0]
    root = join_path(jobs.model_root(spark, source, MODEL, seed), "backtests", uuid.uuid4().hex)
    model_id = jobs.model_id_for(MODEL, seed)
    judged, tested = [], []
    for window in holdouts:
        stop = F.lit(window[1]).cast("date").alias("window_stop")
        split = split_training_set(spark, source, seed, (years_before(window, 2), years_before(window, 1)))
        model = ML.refit(split.where("result_set = 'train'"), MODEL, params, seed=seed)
        folder = join_path(root, window[1])
        model.write().save(join_path(folder, "model"))
        members = jobs.scoring_rows(spark, source, window)
        run = (folder, model_id, window[1], "holdout")
        runs.write_scoring_run(*run, {
            "labels": members.select("features_id", "quit_plan"),
            "scores": ML.score(model, members.drop("quit_plan")).select("features_id", "prediction"),
        })
        scores = runs.read_scoring_table(spark, folder, "scores", *run[1:], runs.SCORES_SCHEMA)
        judged.append(members.select("features_id", "quit_plan").join(scores, "features_id").select(stop, "quit_plan", "prediction"))
        tested.append(ML.score(model, split.where("result_set = 'test'")).select(stop, "quit_plan", "prediction"))
    return judge_holdouts(reduce(DataFrame.unionByName, judged), reduce(DataFrame.unionByName, tested).checkpoint())
