"""Train/test split, cross-validation folds and class weights.

Assignment depends only on a seed and each row's key: rows are ranked within
their class by a seeded 64-bit hash of the key (ties broken by the key), and
the rank decides the split and the fold. The rank is a distributed running
count (:func:`memberlapse.operators.metrics.running_sums`), so a class of any
size is spread over many tasks, and the result does not change when the
input is repartitioned or reordered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from memberlapse.operators.metrics import running_sums

# Weight of the positive class for the boosted-tree learner.
POSITIVE_WEIGHT = 9.0


def seeded_rank(df: DataFrame, label: str, key: str, seed: int, name: str = "_rank") -> DataFrame:
    """1-based rank of each row within its ``label`` class, by a seeded hash of ``key``."""
    h = F.xxhash64(F.lit(int(seed)), F.col(key))
    keyed = df.withColumn("_h", h).withColumn("_one", F.lit(1))
    ranked = running_sums(keyed, [label], [F.col("_h"), F.col(key)], {name: "_one"})
    return ranked.drop("_h", "_one")


def class_sizes(df: DataFrame, label: str) -> DataFrame:
    return df.groupBy(label).agg(F.count(F.lit(1)).alias("_class_rows"))


def stratified_split(df: DataFrame, label: str = "quit_plan", key: str = "features_id",
                     test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Add ``result_set``: exactly round-half-up(test_size * n) rows of each class are 'test'."""
    ranked = seeded_rank(df, label, key, seed)
    sizes = class_sizes(df, label)
    k = F.floor(F.col("_class_rows") * F.lit(float(test_size)) + F.lit(0.5))
    return (ranked.join(F.broadcast(sizes), label)  # one row per class
            .withColumn("result_set", F.when(F.col("_rank") <= k, F.lit("test")).otherwise(F.lit("train")))
            .drop("_rank", "_class_rows"))


def stratified_folds(train: DataFrame, label: str = "quit_plan", key: str = "features_id",
                     k: int = 3, seed: int = 42) -> DataFrame:
    """Add ``fold`` in 0..k-1; within each class fold sizes differ by at most one."""
    ranked = seeded_rank(train, label, key, seed + 1)
    return ranked.withColumn("fold", ((F.col("_rank") - 1) % k).cast("int")).drop("_rank")


def class_weights(train: DataFrame, label: str = "quit_plan",
                  positive_weight: float = POSITIVE_WEIGHT) -> DataFrame:
    """Per class: rows, the fixed weight (positives weigh ``positive_weight``) and balanced weight n / (2 rows)."""
    sizes = train.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    # one row per class, so a window over the whole (tiny) table gives n
    n = F.sum("rows").over(Window.partitionBy())
    return (sizes.withColumn("_n", n)
            .select(label, "rows",
                    F.when(F.col(label) == 1, F.lit(float(positive_weight))).otherwise(F.lit(1.0))
                    .alias("weight_fixed"),
                    (F.col("_n").cast("double") / (2.0 * F.col("rows"))).alias("weight_balanced")))
