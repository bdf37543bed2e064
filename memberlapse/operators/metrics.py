"""Exact ranking and threshold metrics over scored rows, grouped by result set.

Input rows carry a group column (``result_set``: train, test, holdout...),
a 0/1 label and a score. Every curve and area derives from one table,
:func:`threshold_counts`: the positives and negatives at or above each
distinct score. Areas are sums over that table (a point's predecessor is its
own cumulative counts minus its own counts), so no metric needs an ordered
pass of its own.

Running totals over a sorted score column are computed without a global
window: rows are range-partitioned on (group, score) and checkpointed with
their bucket, each range bucket is totalled, the small table of bucket
totals gives each bucket its starting offset, and the window then runs
within buckets only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from memberlapse.sources.store import workspace

# Thresholds of the report grids: the doubles nearest 0.1, 0.2, ..., 0.9.
REPORT_THRESHOLDS = (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9)
# Threshold carried over from an earlier training run for the fixed operating point.
CARRIED_THRESHOLD = 0.6576
HISTOGRAM_BINS = 50


def running_sums(df: DataFrame, by: list[str], order: list[Column], sums: dict[str, str],
                 buckets: int | None = None) -> DataFrame:
    """Add, for each ``name -> column`` of ``sums``, the running total in ``order`` within ``by``.

    The running total of a row includes the row itself. Work is spread over
    range buckets of the ordering, so a group of any size is never sorted in
    a single task.
    """
    spark = df.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    workspace(spark)
    # Each row's bucket is read twice (bucket totals, and the window within
    # buckets). Range bounds come from sampling, so two evaluations could cut
    # the ranges differently; a reliable checkpoint fixes every row's bucket once.
    ranged = (df.repartitionByRange(n, *[F.col(b) for b in by], *order)
              .withColumn("_bucket", F.spark_partition_id())
              .checkpoint(eager=True))
    totals = ranged.groupBy(*by, "_bucket").agg(
        *[F.sum(c).alias(f"_tot_{name}") for name, c in sums.items()])
    before = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *by, "_bucket",
        *[F.coalesce(F.sum(f"_tot_{name}").over(before), F.lit(0)).alias(f"_off_{name}")
          for name in sums])
    within = (Window.partitionBy(*by, "_bucket").orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    out = ranged.join(offsets, [*by, "_bucket"])
    return out.select(
        *[c for c in df.columns],
        *[(F.col(f"_off_{name}") + F.sum(c).over(within)).alias(name) for name, c in sums.items()])


def _once(df: DataFrame) -> DataFrame:
    """``df`` stored in the shared checkpoint folder, where several steps read it."""
    workspace(df.sparkSession)
    return df.checkpoint()


def _score_counts(scored: DataFrame, by: str, label: str, score: str) -> DataFrame:
    return _once(scored.where(F.col(score).isNotNull() & F.col(label).isNotNull())
            .groupBy(by, score)
            .agg(F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).cast("bigint").alias("pos"),
                 F.sum(F.when(F.col(label) == 1, 0).otherwise(1)).cast("bigint").alias("neg")))


def threshold_table(scored: DataFrame, by: str = "result_set", label: str = "label",
                    score: str = "score") -> DataFrame:
    """Per group and distinct score t: pos/neg at t, tp/fp at score >= t, class totals."""
    counts = _score_counts(scored, by, label, score)
    cum = running_sums(counts, [by], [F.col(score).desc()], {"tp": "pos", "fp": "neg"})
    totals = counts.groupBy(by).agg(F.sum("pos").alias("positives"),
                                    F.sum("neg").alias("negatives"))
    return (cum.join(F.broadcast(totals), by)  # one row per group
            .select(by, F.col(score).alias("threshold"), "pos", "neg",
                    F.col("tp").cast("bigint").alias("tp"), F.col("fp").cast("bigint").alias("fp"),
                    F.col("positives").cast("bigint").alias("positives"),
                    F.col("negatives").cast("bigint").alias("negatives")))


def threshold_counts(scored: DataFrame, by: str = "result_set", label: str = "label",
                     score: str = "score") -> DataFrame:
    """Cumulative true and false positives at every distinct score (rule: score >= t)."""
    return threshold_table(scored, by, label, score).select(
        by, "threshold", "tp", "fp", "positives", "negatives")


def _rate(num: Column, den: Column) -> Column:
    return F.try_divide(num.cast("double"), den.cast("double"))


def roc_curve(scored: DataFrame, by: str = "result_set", label: str = "label",
              score: str = "score") -> DataFrame:
    """(threshold, fpr, tpr) per distinct score, plus a (NULL, 0, 0) start row per group."""
    return _roc_points(threshold_table(scored, by, label, score), by)


def _roc_points(tc: DataFrame, by: str) -> DataFrame:
    points = tc.select(by, "threshold", _rate(F.col("fp"), F.col("negatives")).alias("fpr"),
                       _rate(F.col("tp"), F.col("positives")).alias("tpr"))
    start = tc.select(by).distinct().select(by, F.lit(None).cast("double").alias("threshold"),
                                            F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    return points.unionByName(start)


def _prev_precision(tc: DataFrame) -> Column:
    prev_tp = F.col("tp") - F.col("pos")
    prev_fp = F.col("fp") - F.col("neg")
    return F.when(prev_tp + prev_fp == 0, F.lit(1.0)).otherwise(_rate(prev_tp, prev_tp + prev_fp))


def ranking_summary(tc: DataFrame, by: str = "result_set") -> DataFrame:
    """ROC AUC, trapezoid PR area, average precision and best F1 per group, from the threshold table."""
    precision = _rate(F.col("tp"), F.col("tp") + F.col("fp"))
    f1 = _rate(2 * F.col("tp"), F.col("tp") + F.col("fp") + F.col("positives"))
    auc_term = F.col("neg").cast("double") * (2 * F.col("tp") - F.col("pos")).cast("double")
    pr_term = F.col("pos").cast("double") * (precision + _prev_precision(tc)) / 2.0
    ap_term = F.col("pos").cast("double") * precision
    agg = tc.groupBy(by).agg(
        F.first("positives").alias("positives"), F.first("negatives").alias("negatives"),
        F.sum(auc_term).alias("_auc"), F.sum(pr_term).alias("_pr"), F.sum(ap_term).alias("_ap"),
        F.max_by(F.col("threshold"), F.struct(f1.alias("f1"), (-F.col("threshold")).alias("t")))
        .alias("best_threshold"),
        F.max(f1).alias("best_f1"))
    pn = F.col("positives").cast("double") * F.col("negatives").cast("double")
    p = F.col("positives").cast("double")
    return agg.select(
        by, "positives", "negatives",
        F.when(pn > 0, F.col("_auc") / (2.0 * pn)).alias("roc_auc"),
        F.when(p > 0, F.col("_pr") / p).alias("pr_auc"),
        F.when(p > 0, F.col("_ap") / p).alias("average_precision"),
        "best_threshold", "best_f1")


def roc_auc(scored: DataFrame, by: str = "result_set", label: str = "label",
            score: str = "score") -> DataFrame:
    """Trapezoid area under the ROC curve (ties count one half); NULL when a class is absent."""
    s = ranking_summary(threshold_table(scored, by, label, score), by)
    return s.select(by, "roc_auc", "positives", "negatives")


def pr_curve(scored: DataFrame, by: str = "result_set", label: str = "label",
             score: str = "score") -> DataFrame:
    """(threshold, precision, recall) for score >= t, plus the (NULL, 1, 0) end row per group."""
    return _pr_points(threshold_table(scored, by, label, score), by)


def _pr_points(tc: DataFrame, by: str) -> DataFrame:
    recall = F.when(F.col("positives") == 0, F.lit(1.0)).otherwise(
        _rate(F.col("tp"), F.col("positives")))
    points = tc.select(by, "threshold", _rate(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
                       recall.alias("recall"))
    end = tc.select(by).distinct().select(by, F.lit(None).cast("double").alias("threshold"),
                                          F.lit(1.0).alias("precision"), F.lit(0.0).alias("recall"))
    return points.unionByName(end)


def pr_auc(scored: DataFrame, by: str = "result_set", label: str = "label",
           score: str = "score") -> DataFrame:
    """Trapezoid area under the precision-recall curve; NULL without positives."""
    return ranking_summary(threshold_table(scored, by, label, score), by).select(by, "pr_auc")


def average_precision(scored: DataFrame, by: str = "result_set", label: str = "label",
                      score: str = "score") -> DataFrame:
    """Step sum of recall gain times precision over distinct scores; NULL without positives."""
    return ranking_summary(threshold_table(scored, by, label, score), by).select(
        by, "average_precision")


def best_f1_threshold(scored: DataFrame, by: str = "result_set", label: str = "label",
                      score: str = "score") -> DataFrame:
    """The score threshold (rule score >= t) with the highest F1; a tie goes to the lowest t."""
    return ranking_summary(threshold_table(scored, by, label, score), by).select(
        by, "best_threshold", "best_f1")


def threshold_curves(scored: DataFrame, by: str = "result_set", label: str = "label",
                     score: str = "score") -> DataFrame:
    """Precision and recall of the rule score > t at each distinct score t > 0, in long form."""
    return _threshold_points(threshold_table(scored, by, label, score), by)


def _threshold_points(tc: DataFrame, by: str) -> DataFrame:
    tc = tc.where(F.col("threshold") > 0)
    ftp = F.col("tp") - F.col("pos")
    ffp = F.col("fp") - F.col("neg")
    wide = tc.select(
        by, "threshold",
        F.when(ftp + ffp == 0, F.lit(1.0)).otherwise(_rate(ftp, ftp + ffp)).alias("precision"),
        _rate(ftp, F.col("positives")).alias("recall"))
    return wide.unpivot([by, "threshold"], ["precision", "recall"], "metric", "value")


def confusion_grid(scored: DataFrame, thresholds=REPORT_THRESHOLDS, by: str = "result_set",
                   label: str = "label", score: str = "score", inclusive: bool = False) -> DataFrame:
    """TN, FP, FN, TP at each threshold (flagged when score > t, or >= t when inclusive).

    One conditional aggregate per threshold in a single grouped pass, then
    reshaped to one row per (group, threshold).
    """
    s, y = F.col(score), F.col(label)
    aggs = []
    for i, t in enumerate(thresholds):
        flagged = (s >= F.lit(float(t))) if inclusive else (s > F.lit(float(t)))
        aggs += [F.count_if(~flagged & (y == 0)).alias(f"tn_{i}"),
                 F.count_if(flagged & (y == 0)).alias(f"fp_{i}"),
                 F.count_if(~flagged & (y == 1)).alias(f"fn_{i}"),
                 F.count_if(flagged & (y == 1)).alias(f"tp_{i}")]
    wide = scored.where(s.isNotNull() & y.isNotNull()).groupBy(by).agg(*aggs)
    cells = F.array(*[F.struct(F.lit(float(t)).alias("threshold"), F.col(f"tn_{i}").alias("tn"),
                               F.col(f"fp_{i}").alias("fp"), F.col(f"fn_{i}").alias("fn"),
                               F.col(f"tp_{i}").alias("tp"))
                      for i, t in enumerate(thresholds)])
    return (wide.select(by, F.explode(cells).alias("c"))
            .select(by, "c.threshold", "c.tn", "c.fp", "c.fn", "c.tp"))


def precision_recall_grid(scored: DataFrame, thresholds=REPORT_THRESHOLDS, by: str = "result_set",
                          label: str = "label", score: str = "score",
                          inclusive: bool = False) -> DataFrame:
    """Precision and recall at each threshold; 0 on a zero denominator."""
    g = confusion_grid(scored, thresholds, by, label, score, inclusive)
    return g.select(by, "threshold",
                    F.coalesce(_rate(F.col("tp"), F.col("tp") + F.col("fp")), F.lit(0.0)).alias("precision"),
                    F.coalesce(_rate(F.col("tp"), F.col("tp") + F.col("fn")), F.lit(0.0)).alias("recall"))


def operating_point(scored: DataFrame, threshold: float = CARRIED_THRESHOLD, by: str = "result_set",
                    label: str = "label", score: str = "score") -> DataFrame:
    """Confusion, flagged count and precision at a fixed threshold and at the best-F1 threshold.

    Rows are flagged when score > threshold; the best threshold was found with
    >=, so rows at exactly that score are not flagged.
    """
    counts = threshold_table(scored, by, label, score)
    best = ranking_summary(counts, by).select(by, "best_threshold")
    rows = counts.join(F.broadcast(best), by)  # one row per group
    points = {"fixed": F.lit(float(threshold)), "best": F.col("best_threshold")}
    aggs = [F.first("best_threshold").alias("best_threshold")]
    for name, t in points.items():
        flagged = F.col("threshold") > t
        for cell, inside, column in (("tn", ~flagged, "neg"), ("fp", flagged, "neg"), ("fn", ~flagged, "pos"), ("tp", flagged, "pos")):
            aggs.append(F.coalesce(F.sum(F.when(inside, F.col(column))), F.lit(0)).alias(f"{name}_{cell}"))
    wide = rows.groupBy(by).agg(*aggs)
    cells = F.array(*[F.struct(F.lit(name).alias("point"),
                               (F.lit(float(threshold)) if name == "fixed"
                                else F.col("best_threshold")).alias("threshold"),
                               *[F.col(f"{name}_{k}").alias(k) for k in ("tn", "fp", "fn", "tp")])
                      for name in points])
    out = wide.select(by, F.explode(cells).alias("c")).select(
        by, "c.point", "c.threshold", "c.tn", "c.fp", "c.fn", "c.tp")
    flagged_n = F.col("tp") + F.col("fp")
    return out.select(by, "point", "threshold", "tn", "fp", "fn", "tp", flagged_n.alias("flagged"),
                      F.coalesce(_rate(F.col("tp"), flagged_n), F.lit(0.0)).alias("precision"))


def exact_quantiles(df: DataFrame, value: str, probs, by: str = "result_set") -> DataFrame:
    """Exact quantiles with linear interpolation at 0-based position (n - 1) * p.

    Distributed: values are counted per distinct value, ranked with
    :func:`running_sums`, and each requested position is matched to the
    distinct value whose rank range holds it. Returns (by, p, quantile).
    """
    return _quantiles(_value_counts(df, value, by), value, probs, by)


def _value_counts(df: DataFrame, value: str, by: str) -> DataFrame:
    return _once(df.where(F.col(value).isNotNull() & ~F.isnan(F.col(value)))
                 .groupBy(by, value).agg(F.count(F.lit(1)).alias("_n")))


def _quantiles(counts: DataFrame, value: str, probs, by: str) -> DataFrame:
    ranked = running_sums(counts, [by], [F.col(value).asc()], {"_cum": "_n"})
    ranked = ranked.select(by, value, (F.col("_cum") - F.col("_n")).alias("_lo"),
                           F.col("_cum").alias("_hi"))
    sizes = counts.groupBy(by).agg(F.sum("_n").alias("_size"))
    targets = sizes.select(by, "_size", F.explode(F.array(*[F.lit(float(p)) for p in probs])).alias("p"))
    pos = (F.col("_size") - 1).cast("double") * F.col("p")
    targets = targets.select(by, "p", F.floor(pos).cast("bigint").alias("_k"),
                             (pos - F.floor(pos)).alias("_frac"))
    both = targets.select(by, "p", "_k", "_frac", F.lit(0).alias("_side")).unionByName(
        targets.select(by, "p", (F.col("_k") + 1).alias("_k"), "_frac", F.lit(1).alias("_side")))
    ranked = ranked.withColumnRenamed(by, "_g")
    hit = ranked.join(F.broadcast(both), (F.col(by) == F.col("_g")) & (F.col("_k") >= F.col("_lo"))
                    & (F.col("_k") < F.col("_hi"))).drop("_g")
    pair = hit.groupBy(by, "p").agg(
        F.max(F.when(F.col("_side") == 0, F.col(value))).alias("_v0"),
        F.max(F.when(F.col("_side") == 1, F.col(value))).alias("_v1"),
        F.first("_frac").alias("_frac"))
    q = F.when(F.col("_v1").isNull() | (F.col("_frac") == 0), F.col("_v0")).otherwise(
        F.col("_v0") + (F.col("_v1") - F.col("_v0")) * F.col("_frac"))
    return pair.select(by, "p", q.alias("quantile"))


def score_quantiles(scored: DataFrame, by: str = "result_set", score: str = "score") -> DataFrame:
    """Min, quartiles (linear interpolation) and max of the scores per group."""
    counts = _value_counts(scored, score, by)
    q = _quantiles(counts, score, (0.25, 0.5, 0.75), by)
    wide = q.groupBy(by).pivot("p", [0.25, 0.5, 0.75]).agg(F.first("quantile"))
    wide = wide.toDF(by, "q1", "median", "q3")
    ext = (counts.groupBy(by)
           .agg(F.min(score).alias("min"), F.max(score).alias("max")))
    return ext.join(wide, by).select(by, "min", "q1", "median", "q3", "max")


def score_quantiles_approx(scored: DataFrame, by: str = "result_set", score: str = "score",
                           accuracy: int = 10000) -> DataFrame:
    """Exact min and max; quartiles from a bounded-rank-error sketch (error about n / accuracy)."""
    q = F.percentile_approx(score, [0.25, 0.5, 0.75], accuracy)
    return (scored.where(F.col(score).isNotNull()).groupBy(by)
            .agg(F.min(score).alias("min"), q.alias("_q"), F.max(score).alias("max"))
            .select(by, "min", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                    F.col("_q")[2].alias("q3"), "max"))


def histogram_bin(score: Column, bins: int = HISTOGRAM_BINS) -> Column:
    """Bin b holds e(b) <= s < e(b + 1) with edges e(i) = i * (1 / bins) in double precision.

    The last bin also holds 1.0. ``floor(s * bins)`` can land one bin off at
    an edge, so the estimate is corrected against the explicit edges.
    """
    width = 1.0 / bins
    b0 = F.least(F.floor(score * F.lit(float(bins))), F.lit(bins - 1)).cast("int")
    lower = b0.cast("double") * F.lit(width)
    upper = (b0 + 1).cast("double") * F.lit(width)
    return (F.when(score < lower, b0 - 1)
            .when((b0 < bins - 1) & (score >= upper), b0 + 1)
            .otherwise(b0))


def score_histogram(scored: DataFrame, by: str = "result_set", label: str = "label",
                    score: str = "score", bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Counts and densities in equal bins on [0, 1] per (group, label) and per whole group.

    The whole-group rows have a NULL label. Every group lists every bin;
    empty bins come from exploding a bin sequence per group, not a cross join.
    """
    width = 1.0 / bins
    inside = scored.where((F.col(score) >= 0.0) & (F.col(score) <= 1.0))
    per_label = _once(inside.select(by, F.col(label).cast("int").alias("label"),
                               histogram_bin(F.col(score), bins).alias("bin"))
                 .groupBy(by, "label", "bin").agg(F.count(F.lit(1)).alias("count")))
    whole = (per_label.groupBy(by, "bin").agg(F.sum("count").alias("count"))
             .select(by, F.lit(None).cast("int").alias("label"), "bin", "count"))
    counts = per_label.unionByName(whole)
    groups = counts.groupBy(by, "label").agg(F.sum("count").alias("_rows"))
    spine = groups.select(by, "label", "_rows",
                          F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    c = counts.select(F.col(by).alias("_g"), F.col("label").alias("_label"),
                      F.col("bin").alias("_bin"), F.col("count").alias("_count"))
    cond = ((F.col(by) == F.col("_g")) & F.col("label").eqNullSafe(F.col("_label"))
            & (F.col("bin") == F.col("_bin")))
    joined = spine.join(c, cond, "left").select(
        by, "label", "bin", "_rows", F.coalesce(F.col("_count"), F.lit(0)).alias("count"))
    return joined.select(
        by, "label", "bin", (F.col("bin").cast("double") * F.lit(width)).alias("bin_start"),
        F.col("count").cast("bigint").alias("count"),
        (F.col("count").cast("double") / (F.col("_rows").cast("double") * F.lit(width))).alias("density"))


def class_balance(df: DataFrame, label: str = "quit_plan", by: str = "result_set") -> DataFrame:
    """Rows, positives and percent positive (2 decimals, half to even) per group."""
    return (df.groupBy(by).agg(F.count(F.lit(1)).alias("rows"),
                               F.count_if(F.col(label) == 1).alias("positives"))
            .withColumn("pct_positive",
                        F.bround(F.try_divide(100.0 * F.col("positives"), F.col("rows")), 2)))


def evaluation_by_result_set(scored: DataFrame, by: str = "result_set", label: str = "label",
                             score: str = "score") -> DataFrame:
    """One row per group: class balance, ROC AUC, PR area, AP, best-F1 threshold and median score."""
    scored = _once(scored.select(by, label, score))
    summary = ranking_summary(threshold_table(scored, by, label, score), by)
    median = exact_quantiles(scored, score, (0.5,), by).select(by, F.col("quantile").alias("median"))
    bal = class_balance(scored, label, by)
    return (bal.join(summary.drop("positives", "negatives"), by, "left").join(median, by, "left")
            .select(by, "rows", "positives", "pct_positive", "roc_auc", "pr_auc",
                    "average_precision", "best_threshold", "best_f1", "median"))


def roc_auc_binned(scored: DataFrame, by: str = "result_set", label: str = "label",
                   score: str = "score", bins: int = 1000) -> DataFrame:
    """ROC AUC from scores grouped into equal bins on [0, 1] (ties within a bin count one half).

    The binned table has at most ``bins`` rows per group, so its running
    totals are a small window.
    """
    b = F.least(F.greatest(F.floor(F.col(score) * bins), F.lit(0)), F.lit(bins - 1)).cast("int")
    counts = (scored.where(F.col(score).isNotNull() & F.col(label).isNotNull())
              .groupBy(by, b.alias("bin"))
              .agg(F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg")))
    w = Window.partitionBy(by).orderBy(F.col("bin").desc()).rowsBetween(Window.unboundedPreceding, 0)
    cum = counts.withColumn("tp", F.sum("pos").over(w))
    agg = cum.groupBy(by).agg(
        F.sum(F.col("neg").cast("double") * (2 * F.col("tp") - F.col("pos")).cast("double")).alias("_a"),
        F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"))
    pn = F.col("positives").cast("double") * F.col("negatives").cast("double")
    return agg.select(by, F.when(pn > 0, F.col("_a") / (2.0 * pn)).alias("roc_auc"),
                      F.col("positives").cast("bigint").alias("positives"),
                      F.col("negatives").cast("bigint").alias("negatives"))


def rank_by_risk(scored: DataFrame, k: int | None = None, key: str = "member_id",
                 score: str = "score") -> DataFrame:
    """1-based rank by descending score, ties broken by ascending ``key``; optionally the top k.

    With k set, each partition keeps its own top k before one task merges
    them. Without k, ranks come from range buckets with per-bucket offsets.
    """
    order = [F.col(score).desc_nulls_last(), F.col(key).asc()]
    rows = scored.select(key, score)
    if k is not None:
        top = rows.orderBy(*order).limit(int(k))
        return top.select(key, score, F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("rank"))
    ranked = running_sums(rows.withColumn("_one", F.lit(1)), [], order, {"rank": "_one"})
    return ranked.select(key, score, F.col("rank").cast("bigint").alias("rank"))


def decile_lift(scored: DataFrame, by: str = "result_set", key: str = "member_id", label: str = "label",
                score: str = "score", parts: int = 10) -> DataFrame:
    """Leavers and lift per score decile of each group, decile 1 being the riskiest.

    Rows are ordered by descending score, then by ``key``; decile sizes differ by at most one, larger ones first.
    ``captured`` is the share of all leavers in the deciles so far. Lift and captured are NULL without leavers.
    """
    rows = scored.select(by, F.col(key).cast("string").alias(key), label, score, F.lit(1).alias("_one"))
    ranked = running_sums(rows, [by], [F.col(score).desc(), F.col(key).asc()], {"_rank": "_one"})
    sizes = ranked.groupBy(by).agg(F.count(F.lit(1)).alias("_rows")).withColumnRenamed(by, "_g")
    size = F.floor(F.col("_rows") / parts)
    large = F.col("_rows") % parts  # so many deciles hold one row more
    in_large = F.col("_rank") <= large * (size + 1)
    decile = F.when(in_large, F.ceil(F.col("_rank") / (size + 1))).otherwise(
        large + F.ceil(F.try_divide(F.col("_rank") - large * (size + 1), size)))
    counts = (ranked.join(F.broadcast(sizes), F.col(by).eqNullSafe(F.col("_g")))  # one row per group
              .groupBy(by, decile.cast("int").alias("decile"))
              .agg(F.count(F.lit(1)).alias("members"), F.count_if(F.col(label) == 1).alias("leavers"),
                   F.min(score).alias("min_score")))
    whole = Window.partitionBy(by)  # at most ``parts`` rows
    so_far = whole.orderBy("decile").rowsBetween(Window.unboundedPreceding, 0)
    all_leavers = F.sum("leavers").over(whole)
    return counts.select(
        by, "decile", "members", "leavers", "min_score",
        F.try_divide(F.col("leavers") / F.col("members"), all_leavers / F.sum("members").over(whole)).alias("lift"),
        F.sum("members").over(so_far).alias("cum_members"),
        F.try_divide(F.sum("leavers").over(so_far), all_leavers).alias("captured"))


def score_drift(scored: DataFrame, old: str = "train", new: str = "holdout", by: str = "result_set",
                score: str = "score", limit: float = 0.25, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Population stability index between the scores of two groups, and whether it calls for retraining.

    Scores in [0, 1] are counted in equal bins; an empty bin's share counts as 0.0001. One row; the index is NULL
    when either group has no such scores.
    """
    counts = (scored.where(F.col(by).isin(old, new) & F.col(score).between(0.0, 1.0))
              .groupBy(histogram_bin(F.col(score), bins).alias("bin"))
              .agg(F.count_if(F.col(by) == old).alias("_old"), F.count_if(F.col(by) == new).alias("_new")))
    whole = Window.partitionBy()  # at most ``bins`` rows

    def share(name: str) -> Column:
        return F.when(F.col(name) == 0, 0.0001).otherwise(F.try_divide(F.col(name), F.sum(name).over(whole)))

    # A bin that is empty in both groups would add nothing.
    terms = counts.select("_old", "_new", share("_old").alias("_t"), share("_new").alias("_h"))
    found = terms.agg(F.coalesce(F.sum("_old"), F.lit(0)).alias("train_rows"),
                      F.coalesce(F.sum("_new"), F.lit(0)).alias("holdout_rows"),
                      F.sum((F.col("_h") - F.col("_t")) * F.log(F.col("_h") / F.col("_t"))).alias("_psi"))
    psi = F.when((F.col("train_rows") > 0) & (F.col("holdout_rows") > 0), F.col("_psi"))
    return found.select("train_rows", "holdout_rows", psi.alias("psi"), (psi > limit).alias("retrain"))


def drawn_curves(scored: DataFrame, by: str = "result_set", label: str = "label", score: str = "score",
                 error: float = 0.01) -> DataFrame:
    """(group, curve, x, y) of the ROC, precision-recall, precision and recall curves, thinned for drawing.

    Full curves have a point for each distinct score. Here the plane is divided into squares of side ``error`` and one
    point of each square stays, so every point of a full curve is that close, in x and in y, to one that is returned,
    and the number of rows depends on the curve's length alone. The points with the lowest and the highest threshold
    and those without one always stay. Groups that lack a class have no curves.
    """
    tc = _once(threshold_table(scored, by, label, score).where("positives > 0 and negatives > 0"))
    points = lambda frame, curve, x, y: frame.select(by, curve.alias("curve"), "threshold", F.col(x).alias("x"), F.col(y).alias("y"))
    full = (points(_roc_points(tc, by), F.lit("roc"), "fpr", "tpr")
            .unionByName(points(_pr_points(tc, by), F.lit("pr"), "recall", "precision"))
            .unionByName(points(_threshold_points(tc, by), F.col("metric"), "threshold", "value")))
    point = F.struct("threshold", "x", "y")
    square = [F.floor(F.col(c) / error).alias(f"_{c}") for c in ("x", "y")]
    held = full.groupBy(by, "curve", F.col("threshold").isNull().alias("_end"), *square).agg(
        F.min_by(point, F.coalesce("threshold", F.lit(0.0))).alias("low"),
        F.max_by(point, F.coalesce("threshold", F.lit(0.0))).alias("high"))
    # A few hundred squares are left of each curve; only in its last one does the highest threshold stay too.
    held = held.withColumn("_highest", F.max("high.threshold").over(Window.partitionBy(by, "curve")))
    last = (F.col("high.threshold") == F.col("_highest")) & (F.col("high.threshold") > F.col("low.threshold"))
    kept = held.select(by, "curve", F.explode(F.when(last, F.array("low", "high")).otherwise(F.array("low"))).alias("p"))
    return kept.select(by, "curve", "p.x", "p.y")
