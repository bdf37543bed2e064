"""Reference SQL (DuckDB dialect) for the evaluation metrics.

Each constant is a complete query over a relation ``scored(result_set,
member_id, label, score)`` and states what the metric of the same name
returns. They use plain global windows, which is fine for a check on small
data; the DataFrame versions spread the same sums over range buckets.
"""

THRESHOLD_CTES = """
score_counts AS (
    SELECT result_set, score, SUM(CASE WHEN label = 1 THEN 1 ELSE 0 END) AS pos,
           SUM(CASE WHEN label = 1 THEN 0 ELSE 1 END) AS neg
    FROM scored WHERE score IS NOT NULL AND label IS NOT NULL GROUP BY 1, 2
),
tc AS (
    SELECT result_set, score AS threshold, pos, neg,
           SUM(pos) OVER (PARTITION BY result_set ORDER BY score DESC
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp,
           SUM(neg) OVER (PARTITION BY result_set ORDER BY score DESC
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fp,
           SUM(pos) OVER (PARTITION BY result_set) AS positives,
           SUM(neg) OVER (PARTITION BY result_set) AS negatives
    FROM score_counts
),
summary AS (
    SELECT result_set, max(positives) AS positives, max(negatives) AS negatives,
           CASE WHEN max(positives) * max(negatives) > 0
                THEN SUM(neg * (2.0 * tp - pos)) / (2.0 * max(positives) * max(negatives)) END AS roc_auc,
           CASE WHEN max(positives) > 0 THEN SUM(pos * (tp / (tp + fp)
                + CASE WHEN tp - pos + fp - neg = 0 THEN 1.0
                       ELSE (tp - pos) / (tp - pos + fp - neg) END) / 2.0) / max(positives) END AS pr_auc,
           CASE WHEN max(positives) > 0 THEN SUM(pos * tp / (tp + fp)) / max(positives) END
               AS average_precision,
           arg_max(threshold, (2.0 * tp / (tp + fp + positives), -threshold)) AS best_threshold,
           max(2.0 * tp / (tp + fp + positives)) AS best_f1
    FROM tc GROUP BY result_set
)"""

THRESHOLD_COUNTS_SQL = "WITH " + THRESHOLD_CTES + """
SELECT result_set, threshold, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp,
       CAST(positives AS BIGINT) AS positives, CAST(negatives AS BIGINT) AS negatives FROM tc"""

ROC_CURVE_SQL = "WITH " + THRESHOLD_CTES + """
SELECT result_set, threshold, CASE WHEN negatives > 0 THEN fp / negatives END AS fpr,
       CASE WHEN positives > 0 THEN tp / positives END AS tpr FROM tc
UNION ALL
SELECT DISTINCT result_set, NULL, 0.0, 0.0 FROM tc"""

ROC_AUC_SQL = "WITH " + THRESHOLD_CTES + """
SELECT result_set, roc_auc, CAST(positives AS BIGINT) AS positives,
       CAST(negatives AS BIGINT) AS negatives FROM summary"""

PR_CURVE_SQL = "WITH " + THRESHOLD_CTES + """
SELECT result_set, threshold, tp / (tp + fp) AS precision,
       CASE WHEN positives = 0 THEN 1.0 ELSE tp / positives END AS recall FROM tc
UNION ALL
SELECT DISTINCT result_set, NULL, 1.0, 0.0 FROM tc"""

PR_AUC_SQL = "WITH " + THRESHOLD_CTES + "\nSELECT result_set, pr_auc FROM summary"

AVERAGE_PRECISION_SQL = "WITH " + THRESHOLD_CTES + "\nSELECT result_set, average_precision FROM summary"

BEST_F1_THRESHOLD_SQL = "WITH " + THRESHOLD_CTES + "\nSELECT result_set, best_threshold, best_f1 FROM summary"

THRESHOLD_CURVES_SQL = "WITH " + THRESHOLD_CTES + """
, wide AS (
    SELECT result_set, threshold,
           CASE WHEN tp - pos + fp - neg = 0 THEN 1.0
                ELSE (tp - pos) / (tp - pos + fp - neg) END AS precision,
           CASE WHEN positives > 0 THEN (tp - pos) / positives END AS recall
    FROM tc WHERE threshold > 0
)
SELECT result_set, threshold, 'precision' AS metric, precision AS value FROM wide
UNION ALL
SELECT result_set, threshold, 'recall', recall FROM wide"""

GRID_CTES = """
grid AS (SELECT unnest([0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]::DOUBLE[]) AS threshold),
cells AS (
    SELECT s.result_set, g.threshold,
           count(*) FILTER (WHERE NOT s.score > g.threshold AND s.label = 0) AS tn,
           count(*) FILTER (WHERE s.score > g.threshold AND s.label = 0) AS fp,
           count(*) FILTER (WHERE NOT s.score > g.threshold AND s.label = 1) AS fn,
           count(*) FILTER (WHERE s.score > g.threshold AND s.label = 1) AS tp
    FROM scored s, grid g WHERE s.score IS NOT NULL AND s.label IS NOT NULL GROUP BY 1, 2
)"""

CONFUSION_GRID_SQL = "WITH " + GRID_CTES + "\nSELECT result_set, threshold, tn, fp, fn, tp FROM cells"

PRECISION_RECALL_GRID_SQL = "WITH " + GRID_CTES + """
SELECT result_set, threshold,
       CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall FROM cells"""

OPERATING_POINT_CTES = """
, points AS (
    SELECT result_set, 'fixed' AS point, 0.6576::DOUBLE AS threshold FROM summary
    UNION ALL SELECT result_set, 'best', best_threshold FROM summary
),
cells AS (
    SELECT p.result_set, p.point, p.threshold,
           count(*) FILTER (WHERE NOT s.score > p.threshold AND s.label = 0) AS tn,
           count(*) FILTER (WHERE s.score > p.threshold AND s.label = 0) AS fp,
           count(*) FILTER (WHERE NOT s.score > p.threshold AND s.label = 1) AS fn,
           count(*) FILTER (WHERE s.score > p.threshold AND s.label = 1) AS tp
    FROM points p JOIN scored s ON s.result_set = p.result_set
    WHERE s.score IS NOT NULL AND s.label IS NOT NULL GROUP BY 1, 2, 3
),
point_rows AS (
    SELECT result_set, point, threshold, tn, fp, fn, tp, tp + fp AS flagged,
           CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision FROM cells
)"""

OPERATING_POINT_SQL = "WITH " + THRESHOLD_CTES + OPERATING_POINT_CTES + """
SELECT result_set, point, threshold, tn, fp, fn, tp, flagged, precision FROM point_rows"""

SCORE_QUANTILES_SQL = """
SELECT result_set, min(score) AS min, quantile_cont(score, 0.25) AS q1,
       quantile_cont(score, 0.5) AS median, quantile_cont(score, 0.75) AS q3, max(score) AS max
FROM scored WHERE score IS NOT NULL GROUP BY result_set"""

SCORE_HISTOGRAM_SQL = """
WITH binned AS (
    SELECT result_set, CAST(label AS INTEGER) AS label, score,
           CAST(least(floor(score * 50), 49) AS INTEGER) AS b0
    FROM scored WHERE score >= 0 AND score <= 1
),
fixed AS (
    SELECT result_set, label,
           CASE WHEN score < b0 * 0.02::DOUBLE THEN b0 - 1
                WHEN b0 < 49 AND score >= (b0 + 1) * 0.02::DOUBLE THEN b0 + 1 ELSE b0 END AS bin
    FROM binned
),
groups AS (
    SELECT result_set, label, count(*) AS n FROM fixed GROUP BY 1, 2
    UNION ALL SELECT result_set, NULL, count(*) FROM fixed GROUP BY 1
),
counts AS (
    SELECT result_set, label, bin, count(*) AS c FROM fixed GROUP BY 1, 2, 3
    UNION ALL SELECT result_set, NULL, bin, count(*) FROM fixed GROUP BY 1, 3
)
,
spine AS (SELECT result_set, label, n, CAST(unnest(range(50)) AS INTEGER) AS bin FROM groups)
SELECT g.result_set, g.label, g.bin, g.bin * 0.02 AS bin_start, COALESCE(c.c, 0) AS count,
       COALESCE(c.c, 0) / (g.n * 0.02) AS density
FROM spine g
LEFT JOIN counts c ON c.result_set = g.result_set AND c.label IS NOT DISTINCT FROM g.label
 AND c.bin = g.bin"""

EVALUATION_BY_RESULT_SET_SQL = "WITH " + THRESHOLD_CTES + """
, bal AS (
    SELECT result_set, count(*) AS rows, count(*) FILTER (WHERE label = 1) AS positives,
           round_even(100.0 * count(*) FILTER (WHERE label = 1) / count(*), 2) AS pct_positive,
           quantile_cont(score, 0.5) AS median
    FROM scored GROUP BY result_set
)
SELECT b.result_set, b.rows, b.positives, b.pct_positive, s.roc_auc, s.pr_auc, s.average_precision,
       s.best_threshold, s.best_f1, b.median
FROM bal b LEFT JOIN summary s ON s.result_set = b.result_set"""

RANK_BY_RISK_SQL = """
SELECT member_id, score, row_number() OVER (ORDER BY score DESC, member_id ASC) AS rank FROM scored"""

HOLDOUT_METRIC_NAMES = (
    "roc_auc", "pr_auc", "average_precision", "best_threshold", "best_f1",
    "fixed_tn", "fixed_fp", "fixed_fn", "fixed_tp", "fixed_flagged", "fixed_precision",
    "best_tn", "best_fp", "best_fn", "best_tp", "best_flagged", "best_precision",
)

# One (metric, value) row per name above, for a relation holding one result set.
HOLDOUT_METRICS_SQL = "WITH " + THRESHOLD_CTES + OPERATING_POINT_CTES + """
, wide AS (
    SELECT s.roc_auc, s.pr_auc, s.average_precision, s.best_threshold, s.best_f1,
           """ + ",\n           ".join(
    f"max(CASE WHEN o.point = '{p}' THEN o.{c} END) AS {p}_{c}"
    for p in ("fixed", "best") for c in ("tn", "fp", "fn", "tp", "flagged", "precision")) + """
    FROM summary s JOIN point_rows o ON o.result_set = s.result_set
    GROUP BY s.roc_auc, s.pr_auc, s.average_precision, s.best_threshold, s.best_f1
)
""" + "\nUNION ALL\n".join(f"SELECT '{m}' AS metric, CAST({m} AS DOUBLE) AS value FROM wide"
                          for m in HOLDOUT_METRIC_NAMES)
