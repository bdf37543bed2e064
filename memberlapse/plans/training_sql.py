"""Reference SQL (DuckDB dialect) for the training-set queries.

Each constant states what the query of the same name in
:mod:`memberlapse.plans.training` returns over a view ``training_set``.
Split sizes follow from the class counts alone (round half up of 20% per
class), so weights and split balance have exact expected values even
though which rows go to test depends on a seed.
"""

from memberlapse.operators.preprocess import DEFAULT_SPEC, MISSING_CATEGORY

TRAINING_SET_BASE = "WITH one AS (SELECT 1)"  # what follows adds its own steps

_INTERVAL = DEFAULT_SPEC.interval
_COUNT = DEFAULT_SPEC.count
_NOMINAL = DEFAULT_SPEC.nominal

MEDIANS_CTE = ",\nmedians AS (\n" + "\nUNION ALL\n".join(
    f"    SELECT '{c}' AS column_name, {i} AS position, "
    f"COALESCE(quantile_cont({c}, 0.5) FILTER (WHERE {c} IS NOT NULL AND NOT isnan({c})), 0.0) AS median "
    f"FROM training_set" for i, c in enumerate(_INTERVAL)) + "\n)"

MEDIAN_IMPUTE_SQL = TRAINING_SET_BASE + MEDIANS_CTE + "\nSELECT column_name, median FROM medians"

FILLED_CTE = ",\nfilled AS (\n    SELECT features_id, " + ", ".join(
    [f"COALESCE(CASE WHEN isnan({c}) THEN NULL ELSE {c} END, "
     f"(SELECT median FROM medians WHERE column_name = '{c}')) AS {c}" for c in _INTERVAL]
    + [f"CAST(COALESCE({c}, 0) AS DOUBLE) AS {c}" for c in _COUNT]) + "\n    FROM training_set\n)"

STANDARDIZE_FEATURES_SQL = TRAINING_SET_BASE + MEDIANS_CTE + FILLED_CTE + ",\nstats AS (\n" + "\nUNION ALL\n".join(
    f"    SELECT '{c}' AS column_name, avg({c}) AS mean, stddev_pop({c}) AS std FROM filled"
    for c in _INTERVAL + _COUNT) + """
)
SELECT column_name, mean, std, CASE WHEN std = 0 OR std IS NULL THEN 1.0 ELSE std END AS scale FROM stats"""

CATEGORIES_CTE = ",\ncategory_values AS (\n" + "\nUNION\n".join(
    f"    SELECT '{c}' AS column_name, COALESCE(CAST({c} AS VARCHAR), '{MISSING_CATEGORY}') AS category "
    f"FROM training_set" for c in _NOMINAL) + """
),
categories AS (
    SELECT column_name, category,
           CAST(row_number() OVER (PARTITION BY column_name ORDER BY category) - 1 AS INTEGER) AS slot
    FROM category_values
)"""

ONE_HOT_VOCABULARY_SQL = TRAINING_SET_BASE + CATEGORIES_CTE + "\nSELECT column_name, category, slot FROM categories"

NOMINAL_ORDER_SQL = "(VALUES " + ", ".join(f"('{c}', {i})" for i, c in enumerate(_NOMINAL)) + ") AS o(column_name, position)"

NAMES_CTE = """,
offsets AS (
    SELECT o.column_name, o.position,
           """ + str(len(_INTERVAL) + len(_COUNT)) + """ + COALESCE(SUM(COUNT(c.category)) OVER (
               ORDER BY o.position ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS offset
    FROM """ + NOMINAL_ORDER_SQL + """ LEFT JOIN categories c ON c.column_name = o.column_name
    GROUP BY o.column_name, o.position
),
slot_names AS (
""" + "\nUNION ALL\n".join(
    [f"    SELECT {i} AS slot_index, '{c}' AS name, 'interval' AS role" for i, c in enumerate(_INTERVAL)]
    + [f"    SELECT {len(_INTERVAL) + i}, '{c}', 'count'" for i, c in enumerate(_COUNT)]) + """
    UNION ALL
    SELECT CAST(o.offset + c.slot AS INTEGER), c.column_name || '_' || c.category, 'nominal'
    FROM categories c JOIN offsets o ON o.column_name = c.column_name
)"""

ENCODED_FEATURE_NAMES_SQL = (TRAINING_SET_BASE + CATEGORIES_CTE + NAMES_CTE
                             + "\nSELECT CAST(slot_index AS INTEGER) AS slot_index, name, role FROM slot_names")

DESIGN_MATRIX_SQL = (TRAINING_SET_BASE + MEDIANS_CTE + FILLED_CTE + CATEGORIES_CTE + NAMES_CTE + """,
numeric_long AS (
""" + "\nUNION ALL\n".join(f"    SELECT features_id, {i} AS slot_index, {c} AS value FROM filled"
                           for i, c in enumerate(_INTERVAL + _COUNT)) + """
),
nominal_long AS (
""" + "\nUNION ALL\n".join(
    f"    SELECT features_id, '{c}' AS column_name, COALESCE(CAST({c} AS VARCHAR), '{MISSING_CATEGORY}') AS category "
    f"FROM training_set" for c in _NOMINAL) + """
)
SELECT features_id, CAST(slot_index AS INTEGER) AS slot_index, value FROM numeric_long WHERE value <> 0
UNION ALL
SELECT n.features_id, CAST(o.offset + c.slot AS INTEGER), 1.0
FROM nominal_long n
JOIN categories c ON c.column_name = n.column_name AND c.category = n.category
JOIN offsets o ON o.column_name = n.column_name""")

SPLIT_SIZES_CTE = """,
class_rows AS (SELECT quit_plan, COUNT(*) AS n FROM training_set GROUP BY quit_plan),
split_sizes AS (
    SELECT quit_plan, CAST(floor(n * 0.2 + 0.5) AS BIGINT) AS test_rows,
           n - CAST(floor(n * 0.2 + 0.5) AS BIGINT) AS train_rows
    FROM class_rows
)"""

CLASS_WEIGHTS_SQL = TRAINING_SET_BASE + SPLIT_SIZES_CTE + """
SELECT quit_plan, train_rows AS rows, CASE WHEN quit_plan = 1 THEN 9.0 ELSE 1.0 END AS weight_fixed,
       (SELECT SUM(train_rows) FROM split_sizes) / (2.0 * train_rows) AS weight_balanced
FROM split_sizes"""

SPLIT_CLASS_BALANCE_SQL = TRAINING_SET_BASE + SPLIT_SIZES_CTE + """
SELECT 'train' AS result_set, SUM(train_rows) AS rows,
       SUM(CASE WHEN quit_plan = 1 THEN train_rows ELSE 0 END) AS positives,
       round_even(100.0 * SUM(CASE WHEN quit_plan = 1 THEN train_rows ELSE 0 END) / SUM(train_rows), 2)
           AS pct_positive
FROM split_sizes
UNION ALL
SELECT 'test', SUM(test_rows), SUM(CASE WHEN quit_plan = 1 THEN test_rows ELSE 0 END),
       round_even(100.0 * SUM(CASE WHEN quit_plan = 1 THEN test_rows ELSE 0 END) / SUM(test_rows), 2)
FROM split_sizes"""

# Tokens: maximal runs of characters that are not Unicode whitespace.
TOKEN_COUNTS_SQL = r"""
WITH toks AS (
    SELECT provider_history_key, unnest(regexp_extract_all(provider_full_name,
           '[^\s\p{Z}\x{85}\x{0B}]+')) AS token
    FROM provider_history_dim
),
vocab AS (
    SELECT token, CAST(row_number() OVER (ORDER BY token) - 1 AS INTEGER) AS token_index
    FROM (SELECT DISTINCT token FROM toks)
)
SELECT t.provider_history_key, t.token, v.token_index, COUNT(*) AS count
FROM toks t JOIN vocab v ON v.token = t.token
GROUP BY t.provider_history_key, t.token, v.token_index"""
