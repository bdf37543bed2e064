"""Churn classifiers, their search spaces, the cross-validated search and importances.

Four learner families:

* ``boosted_trees`` (default): logistic gradient boosting, positive class weighted 9.
* ``random_forest``: class-balanced forest.
* ``kernel_svm``: a class-balanced Gaussian-kernel support vector classifier with
  sigmoid-calibrated probabilities.
* ``leaf_bounded_trees``: unweighted boosting of trees that grow best split first, up
  to a number of leaves.

Classifiers learn from a seeded sample of at most about ``FIT_ROWS`` labelled rows
(``KERNEL_ROWS`` for the kernel classifier, whose cost grows with their square); with
fewer rows they learn from all. Preprocessing is fitted on all rows and scoring covers
all rows. In the search each candidate of each fold is fitted in a Spark task of its own.
"""

from __future__ import annotations

import itertools
import json
import random
import sys
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml import PipelineModel
from pyspark.ml.feature import CountVectorizerModel, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from memberlapse.operators import learners as L
from memberlapse.operators.metrics import running_sums
from memberlapse.operators.preprocess import DEFAULT_SPEC, LABEL, Spec, fit_preprocessor

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # workers need not have the package installed

MODEL_TYPES = ("boosted_trees", "random_forest", "kernel_svm", "leaf_bounded_trees")
FIT_ROWS = 50_000
KERNEL_ROWS = 4_000
LEAF_ROWS = 20  # least rows in a leaf of leaf-bounded trees


# ---------------------------------------------------------------- search spaces

# Default boosted trees: logistic loss, positive weight 9, 800 rounds of depth-2
# trees, learning rate 0.02, row subsample 0.5, column subsample 0.4, L2 0.01,
# minimum child weight 7 and least gain 2.
BOOSTED_TREES_SPACE = {"n_estimators": [800], "max_depth": [2], "learning_rate": [0.02],
                       "subsample": [0.5], "colsample": [0.4],
                       "reg_lambda": [0.01], "min_child_weight": [7], "gamma": [2]}
# Class-balanced forest: trees, depth, minimum rows per leaf, minimum rows to split.
RANDOM_FOREST_SPACE = {"n_estimators": [100, 250], "max_depth": [2, 5, 10],
                       "min_samples_leaf": [1, 2, 3], "min_samples_split": [2, 3]}
# Kernel SVM: kernel width gamma and margin penalty C.
KERNEL_SVM_SPACE = {"gamma": [1, 0.1, 0.01, 0.001, 0.0001], "C": [0.1, 1, 10, 100, 1000]}
# Leaf-bounded boosting: trees, leaves per tree, depth 1 to 8, learning rate.
LEAF_BOUNDED_SPACE = {"n_estimators": [10, 50, 100, 150, 200, 300], "num_leaves": [10, 50, 75, 100],
                      "max_depth": [1, 2, 3, 4, 5, 6, 7, 8],
                      "learning_rate": [0.001, 0.01, 0.02, 0.05, 0.1, 0.2]}
LEAF_BOUNDED_SAMPLE = 1000


def candidates(space: dict[str, list], n_iter: int | None = None, seed: int = 42) -> list[dict]:
    """Every combination of a space in a fixed order, or a seeded sample of ``n_iter`` of them
    without replacement (kept in that order)."""
    keys = sorted(space)
    grid = [dict(zip(keys, values)) for values in itertools.product(*[space[k] for k in keys])]
    if n_iter is None or n_iter >= len(grid):
        return grid
    picked = sorted(random.Random(seed).sample(range(len(grid)), n_iter))
    return [grid[i] for i in picked]


def params_json(params: dict) -> str:
    return json.dumps(params, sort_keys=True)


SPACES = {"boosted_trees": BOOSTED_TREES_SPACE, "random_forest": RANDOM_FOREST_SPACE,
          "kernel_svm": KERNEL_SVM_SPACE, "leaf_bounded_trees": LEAF_BOUNDED_SPACE}


# ---------------------------------------------------------------- fitting

def fit_classifier(model_type: str, params: dict, x: np.ndarray, y: np.ndarray, sizes: list[int],
                   seed: int = 42, calibrate: bool = True) -> dict:
    """Fit one candidate on encoded rows; ``sizes`` are the category counts of the nominal columns."""
    balanced = np.where(y == 1, len(y) / (2 * max(y.sum(), 1)), len(y) / (2 * max(len(y) - y.sum(), 1)))
    if model_type == "boosted_trees":
        limits = L.Limits(int(params["max_depth"]), leaf_weight=params.get("min_child_weight", 1),
                          l2=params.get("reg_lambda", 1.0), gain=params.get("gamma", 0), slots=params.get("colsample", 1.0))
        return L.fit_boosting(x, y, np.where(y == 1, 9.0, 1.0), sizes, limits, params["n_estimators"],
                              params["learning_rate"], params.get("subsample", 1.0), seed)
    if model_type == "leaf_bounded_trees":
        limits = L.Limits(params["max_depth"], params["num_leaves"], leaf_rows=LEAF_ROWS, leaf_weight=1e-3)
        return L.fit_boosting(x, y, np.ones(len(y)), sizes, limits, params["n_estimators"], params["learning_rate"], seed=seed)
    if model_type == "random_forest":
        limits = L.Limits(params["max_depth"], leaf_rows=params["min_samples_leaf"], split_rows=params["min_samples_split"])
        return L.fit_forest(x, y, balanced, sizes, limits, params["n_estimators"], seed)
    if model_type == "kernel_svm":
        return L.fit_kernel_svm(x, y, balanced, sizes, params["gamma"], params["C"], seed, calibrate)
    raise ValueError(f"unknown model type: {model_type}")


def _preprocessor(train: DataFrame, model_type: str, spec: Spec) -> tuple[PipelineModel, list[int]]:
    """Preprocessing fitted on all of ``train``, and the category counts of its nominal columns."""
    pre = fit_preprocessor(train, spec, normalize=model_type == "kernel_svm", one_hot=False)
    return pre, [len(s.labels) for s in pre.stages if isinstance(s, StringIndexerModel)]


def _sample(pre: PipelineModel, rows: DataFrame, model_type: str, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Encoded features and labels of a seeded sample, in the order of the keys."""
    share = min(1.0, (KERNEL_ROWS if model_type == "kernel_svm" else FIT_ROWS) / max(rows.count(), 1))
    drawn = rows.where(F.pmod(F.xxhash64(F.lit(seed), "features_id"), F.lit(1_000_000)) < share * 1_000_000)
    found = pre.transform(drawn).select("features_id", vector_to_array("features").alias("x"), F.col(LABEL).alias("y"))
    found = found.toPandas().sort_values("features_id")
    return np.stack(found["x"].to_numpy()), found["y"].to_numpy(int)


def _prepared(train: DataFrame, model_type: str, spec: Spec, seed: int) -> tuple[PipelineModel, list[int], tuple]:
    """Preprocessing fitted on ``train``, its category counts, and the encoded rows that a classifier learns from."""
    pre, sizes = _preprocessor(train, model_type, spec)
    return pre, sizes, _sample(pre, train, model_type, seed)


def refit(train: DataFrame, model_type: str, params: dict, spec: Spec = DEFAULT_SPEC,
          seed: int = 42, prepared: tuple | None = None) -> PipelineModel:
    """Fit preprocessing (unless ``train`` is ``prepared`` already) and one candidate on the training rows, as one PipelineModel."""
    pre, sizes, (x, y) = prepared or _prepared(train, model_type, spec, seed)
    job = lambda _: iter([pd.DataFrame({"model": [json.dumps(fit_classifier(model_type, params, x, y, sizes, seed))]})])
    model = train.sparkSession.range(0, 1, 1, 1).mapInPandas(job, "model string").first()["model"]
    return PipelineModel([*pre.stages, L.FittedClassifier(json.loads(model))])


def positive_probability(col: str = "probability") -> F.Column:
    """Probability of class 1 from a probability vector column."""
    return vector_to_array(F.col(col))[1]


def score(model: PipelineModel, rows: DataFrame, keep=("features_id", "member_id")) -> DataFrame:
    """Rows with ``prediction`` = probability of class 1."""
    cols = [c for c in keep if c in rows.columns]
    return model.transform(rows).select(*cols, *[c for c in rows.columns if c not in cols],
                                        positive_probability().alias("prediction"))


# ---------------------------------------------------------------- search

class SearchResult:
    def __init__(self, results: list[dict], best: dict, model: PipelineModel):
        self.results, self.best, self.model = results, best, model


def _same_fits(model_type: str, cands: list[dict]) -> list[tuple[dict, dict[int, int]]]:
    """The fits that give all candidates: settings, and the number of trees after which each candidate is reached.

    Boosting and forests add tree to tree, so the longest fit holds the shorter ones; a tree of depth d has at most 2^d
    leaves.
    """
    if model_type not in ("leaf_bounded_trees", "random_forest"):
        return [(c, {i: 0}) for i, c in enumerate(cands)]
    fits: dict[tuple, tuple[dict, dict[int, int]]] = {}
    for i, c in enumerate(cands):
        tree = {k: v for k, v in c.items() if k != "n_estimators"}
        if "num_leaves" in tree:
            tree["num_leaves"] = min(c["num_leaves"], 2 ** c["max_depth"])
        params, counts = fits.setdefault(tuple(sorted(tree.items())), (dict(c), {}))
        counts[i] = c["n_estimators"]
        params["n_estimators"] = max(counts.values())
    return list(fits.values())


METRICS = ("fit_roc_auc", "fit_average_precision", "valid_roc_auc", "valid_average_precision")


def random_search(train: DataFrame, folds: DataFrame, model_type: str = "random_forest",
                  spec: Spec = DEFAULT_SPEC, seed: int = 42,
                  space: dict | None = None, n_iter: int | None = None) -> SearchResult:
    """Cross-validated search over a learner's candidates, then a refit of the best.

    ``folds`` holds (features_id, fold). Every stage, the preprocessing
    included, is fitted on fitting rows only. Returns per-candidate mean
    metrics, the best candidate (highest mean validation ROC AUC, ties to
    the lower id) and the refitted PipelineModel.
    """
    if n_iter is None and model_type == "leaf_bounded_trees":
        n_iter = LEAF_BOUNDED_SAMPLE
    cands = candidates(space or SPACES[model_type], n_iter, seed)
    rows = train.join(folds.select("features_id", "fold"), "features_id").persist()

    def fold_data(f: int) -> tuple:
        pre, sizes, fitted = _prepared(rows.where(F.col("fold") != f), model_type, spec, seed)
        return sizes, fitted, _sample(pre, rows.where(F.col("fold") == f), model_type, seed)

    numbers = sorted(r["fold"] for r in folds.select("fold").distinct().collect())
    # Preparing rows takes many short steps, so the folds and the rows of the last fit are prepared side by side.
    with ThreadPoolExecutor(len(numbers) + 1) as pool:
        whole = pool.submit(_prepared, train, model_type, spec, seed)
        data = list(pool.map(fold_data, numbers))
        whole = whole.result()
    spark = train.sparkSession
    shared = spark.sparkContext.broadcast(data)  # bounded by the sample
    jobs = [(f, *fit) for fit in _same_fits(model_type, cands) for f in range(len(data))]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for number in (n for batch in batches for n in batch["id"]):
            fold, params, reached = jobs[number]
            sizes, (x, y), valid = shared.value[fold]
            model = fit_classifier(model_type, params, x, y, sizes, seed, calibrate=False)
            scores = [L.staged_scores(model, v, set(reached.values())) if any(reached.values())
                      else {0: L.probabilities(model, v)} for v in (x, valid[0])]
            found = {n: (*L.ranking(y, scores[0][n]), *L.ranking(valid[1], scores[1][n])) for n in scores[0]}
            yield pd.DataFrame([(i, *found[n]) for i, n in reached.items()], columns=["candidate_id", *METRICS])

    schema = "candidate_id long, " + ", ".join(f"{m} double" for m in METRICS)
    found = spark.range(0, len(jobs), 1, len(jobs)).mapInPandas(run, schema).toPandas()
    means = found.groupby("candidate_id")[list(METRICS)].mean().astype(object)
    means = means.where(means.notna(), None)
    results = [{"candidate_id": i, "params": c, **means.loc[i].to_dict()} for i, c in enumerate(cands)]
    order = sorted(results, key=lambda r: (-1.0 if r["valid_roc_auc"] is None else r["valid_roc_auc"], -r["candidate_id"]),
                   reverse=True)
    for rank, r in enumerate(order, start=1):
        r["rank"], r["is_best"] = rank, rank == 1
    shared.unpersist()
    rows.unpersist()
    return SearchResult(results, order[0], refit(train, model_type, order[0]["params"], spec, seed, whole))


def search_table(spark, results: list[dict]) -> DataFrame:
    """Per-candidate search metrics as a DataFrame (one row per candidate)."""
    schema = ("candidate_id int, params string, mean_train_roc_auc double, mean_valid_roc_auc double, "
              "mean_train_average_precision double, mean_valid_average_precision double, rank int, "
              "is_best boolean")
    rows = [(r["candidate_id"], params_json(r["params"]), r["fit_roc_auc"], r["valid_roc_auc"],
             r["fit_average_precision"], r["valid_average_precision"], r["rank"], r["is_best"])
            for r in results]
    return spark.createDataFrame(rows, schema)


# ---------------------------------------------------------------- importances

def slot_names(spark, model: PipelineModel) -> DataFrame:
    """(slot_index, name) of every slot of the one-hot encoding, from the saved model alone."""
    columns = next(s for s in model.stages if isinstance(s, VectorAssembler)).getInputCols()
    names = [c.removeprefix("_x_") for c in columns if c.startswith("_x_")]
    names += [f"{s.getInputCol().removeprefix('_t_')}_{token}" for s in model.stages
              if isinstance(s, CountVectorizerModel) for token in s.vocabulary]
    names += [f"{s.getInputCol().removeprefix('_c_')}_{label}" for s in model.stages
              if isinstance(s, StringIndexerModel) for label in s.labels]
    return spark.createDataFrame(list(enumerate(names)), "slot_index int, name string")


def tree_importances(model: PipelineModel, names: DataFrame) -> DataFrame:
    """(feature, importance, importance_abs) for every encoded slot of a tree model."""
    found = [(int(i), v) for i, v in model.stages[-1].fitted["importances"].items()]
    values = names.sparkSession.createDataFrame(found, "slot_index int, importance double")
    return (names.join(F.broadcast(values), "slot_index", "left")  # slots that some tree splits on
            .select(F.col("name").alias("feature"),
                    F.coalesce("importance", F.lit(0.0)).alias("importance"),
                    F.abs(F.coalesce("importance", F.lit(0.0))).alias("importance_abs")))


def top_features(importances: DataFrame, k: int = 25) -> DataFrame:
    """The k slots with the largest absolute importance (ties by name), ranked from 1."""
    order = [F.col("importance_abs").desc(), F.col("feature").asc()]
    top = importances.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "feature", "importance")


def permutation_importance(model: PipelineModel, rows: DataFrame, columns: list[str],
                           repeats: int = 5, seed: int = 42, key: str = "features_id",
                           label: str = LABEL) -> DataFrame:
    """Accuracy lost when one input column is permuted among the rows, per column.

    For each repeat the rows are put in two independent seeded hash orders; the
    row at position j of the first takes values from the row at position j of
    the second, which keeps every column's multiset of values. All columns
    share a repeat's permutation, and each is exchanged on its own where the
    rows are scored, so only one copy of the rows per repeat is shuffled.
    """
    copies = rows.select(key, F.explode(F.array(*[F.lit(r) for r in range(repeats)])).alias("repeat"), F.lit(1).alias("_one"))

    def placed(salt: int, name: str) -> DataFrame:
        order = F.xxhash64(F.lit(seed + salt), F.col("repeat"), F.col(key))
        return running_sums(copies.withColumn("_h", order), ["repeat"], [F.col("_h"), F.col(key)],
                            {"_pos": "_one"}).select(F.col(key).alias(name), "repeat", "_pos")

    donors = rows.select(F.col(key).alias("_donor"), F.struct(*columns).alias("_given"))
    pairs = placed(0, key).join(placed(1, "_donor"), ["repeat", "_pos"]).join(donors, "_donor").select(key, "repeat", "_given")
    own = rows.select(key, F.lit(-1).alias("repeat"), F.lit(None).cast(donors.schema["_given"].dataType).alias("_given"))
    exchanged = F.when(F.col("repeat") < 0, F.array(F.lit(""))).otherwise(F.array(*[F.lit(c) for c in columns]))
    scored = (rows.join(pairs.unionByName(own), key).withColumn("column_name", F.explode(exchanged))
              .withColumns({c: F.when(F.col("column_name") == c, F.col("_given")[c]).otherwise(F.col(c)) for c in columns}))
    hit = ((positive_probability() > 0.5).cast("int") == F.col(label)).cast("double")
    accuracy = model.transform(scored).groupBy("column_name", "repeat").agg(F.avg(hit).alias("accuracy"))
    # one row per (column, repeat) plus that of the rows as they are: a small table
    whole = F.max(F.when(F.col("repeat") < 0, F.col("accuracy"))).over(Window.partitionBy())
    return (accuracy.withColumn("_drop", whole - F.col("accuracy")).where("repeat >= 0")
            .groupBy("column_name").agg(F.avg("_drop").alias("importance_mean"), F.stddev_pop("_drop").alias("importance_std")))
