"""DuckDB SQL equivalents of the ``scored_cases`` queries."""

_CASES_CTE = """
WITH cases AS (
    SELECT DISTINCT * FROM scored_cases WHERE actual IS NOT NULL AND predicted IS NOT NULL
), accuracies AS (
    SELECT task, run_date, model_name, count(*) FILTER (actual = predicted) / count(*) AS accuracy,
           count(*) AS n, min(model_rank) AS model_rank
    FROM cases GROUP BY ALL
)
"""

WEIGHTED_METRICS = f"""{_CASES_CTE}, named AS (
    SELECT task, run_date, model_name, predicted AS actual, count(*) AS named FROM cases GROUP BY ALL
), classes AS (
    SELECT task, run_date, model_name, count(*) AS support, count(*) FILTER (actual = predicted) AS hits,
           coalesce(hits / any_value(named), 0) AS p, hits / support AS r
    FROM cases LEFT JOIN named USING (task, run_date, model_name, actual)
    GROUP BY task, run_date, model_name, actual
)
SELECT task, run_date, model_name, sum(support)::BIGINT AS n, sum(hits) / n AS accuracy,
       sum(p * support) / n AS weighted_precision, sum(r * support) / n AS weighted_recall,
       sum(if(p + r = 0, 0, 2 * p * r / (p + r)) * support) / n AS weighted_f1
FROM classes GROUP BY task, run_date, model_name
"""

BINARY_METRICS = f"""{_CASES_CTE}, confusion AS (
    SELECT run_date, model_name,
           count(*) FILTER (actual = 1 AND predicted = 1) AS tp,
           count(*) FILTER (actual <> 1 AND predicted = 1) AS fp,
           count(*) FILTER (actual = 1 AND predicted <> 1) AS fn,
           count(*) FILTER (actual <> 1 AND predicted <> 1) AS tn
    FROM cases WHERE task = 'heart' GROUP BY ALL
)
SELECT *, (tp + tn) / (tp + fp + fn + tn) AS accuracy, if(tp = 0, 0, tp / (tp + fp)) AS positive_precision,
       if(tp = 0, 0, tp / (tp + fn)) AS positive_recall, if(tp = 0, 0, 2 * tp / (2 * tp + fp + fn)) AS f1
FROM confusion
"""

ROC_AUC = """
WITH ranked AS (
    SELECT run_date, model_name, actual = 1 AS positive,
           rank() OVER (PARTITION BY run_date, model_name ORDER BY score)
               + (count(*) OVER (PARTITION BY run_date, model_name, score) - 1) / 2 AS mid_rank
    FROM (SELECT DISTINCT * FROM scored_cases)
    WHERE task = 'heart' AND actual IS NOT NULL AND NOT isnan(score)
)
SELECT run_date, model_name, count(*) FILTER (positive) AS positives,
       count(*) FILTER (NOT positive) AS negatives,
       (sum(mid_rank) FILTER (positive) - positives * (positives + 1) / 2)
           / nullif(positives * negatives, 0) AS auc
FROM ranked GROUP BY run_date, model_name
"""

BEST_MODELS = f"""{_CASES_CTE}
SELECT task, run_date, model_name, accuracy, n, count(*) OVER (PARTITION BY task, run_date)::INT AS candidates
FROM accuracies
QUALIFY row_number() OVER (PARTITION BY task, run_date ORDER BY accuracy DESC, model_rank, model_name) = 1
"""

WINE_DECISIONS = f"""{_CASES_CTE}, runs AS (
    SELECT run_date, max(accuracy) FILTER (model_name = 'production') AS production_accuracy,
           max(accuracy) FILTER (model_name = 'max') AS max_accuracy,
           max(accuracy) FILTER (model_name = 'product') AS product_accuracy
    FROM accuracies WHERE task = 'wine' AND model_name IN ('production', 'max', 'product') GROUP BY ALL
)
SELECT *, CASE WHEN max_accuracy IS NULL AND product_accuracy IS NULL THEN 'production'
               WHEN greatest(max_accuracy, product_accuracy) - production_accuracy < -0.01 THEN 'production'
               WHEN product_accuracy IS NULL OR max_accuracy > product_accuracy THEN 'max'
               ELSE 'product' END AS decision
FROM runs
"""
