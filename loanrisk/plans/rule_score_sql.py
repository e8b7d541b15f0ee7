"""Reference SQL (DuckDB dialect) for the rule-score and model-input jobs."""

from loanrisk.plans.analysis_sql import ANALYSIS_FRAME_SQL

_P = f"""
WITH f AS ({ANALYSIS_FRAME_SQL}),
s AS (SELECT delinquency_id, loan_id, CAST(default_flag AS INT) AS truth,
             CASE CAST(coalesce(principal_amount > 5000, false) AS INT) + CAST(coalesce(term_months >= 24, false) AS INT)
                  WHEN 2 THEN 0.9 WHEN 1 THEN 0.6 ELSE 0.1 END AS p
      FROM f WHERE default_flag IS NOT NULL),
t AS (SELECT *, CAST(p > 0.5 AS INT) AS prediction FROM s)
"""

RULE_SCORE_PREDICTIONS_SQL = _P + """
SELECT delinquency_id, loan_id, CAST(p AS DECIMAL(6,4)) AS probability, CAST(0.5 AS DECIMAL(6,4)) AS threshold,
       p > 0.5 AS predicted_label, CASE WHEN p > 0.5 THEN 'alert' ELSE 'approved' END AS decision,
       round(p * 100, 2) AS probability_pct
FROM t
"""

RULE_SCORE_ACCURACY_SQL = _P + """
SELECT count(*) AS n, CAST(sum(CAST(truth = prediction AS INT)) AS BIGINT) AS n_correct,
       sum(CAST(truth = prediction AS INT)) / count(*) AS accuracy FROM t
"""

RULE_SCORE_CONFUSION_MATRIX_SQL = _P + """
SELECT g.truth, g.prediction, (SELECT count(*) FROM t WHERE t.truth = g.truth AND t.prediction = g.prediction) AS n
FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) g(truth, prediction)
"""

RULE_SCORE_CLASSIFICATION_REPORT_SQL = _P + """
, c AS (SELECT k AS cls,
               (SELECT count(*) FROM t WHERE truth = k AND prediction = k) AS tp,
               (SELECT count(*) FROM t WHERE prediction = k) AS pp,
               (SELECT count(*) FROM t WHERE truth = k) AS ap FROM (VALUES (0), (1)) v(k)),
m AS (SELECT cls, CASE WHEN pp = 0 THEN 0 ELSE tp / pp END AS precision,
             CASE WHEN ap = 0 THEN 0 ELSE tp / ap END AS recall, ap AS support FROM c),
r AS (SELECT CAST(cls AS VARCHAR) AS class, precision, recall,
             CASE WHEN precision + recall = 0 THEN 0 ELSE 2 * precision * recall / (precision + recall) END AS f1,
             support FROM m)
SELECT * FROM r
UNION ALL SELECT 'macro avg', avg(precision), avg(recall), avg(f1), sum(support) FROM r
UNION ALL SELECT 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
                 sum(f1 * support) / sum(support), sum(support) FROM r
"""

ONE_HOT_VOCABULARY_SQL = f"""
WITH f AS ({ANALYSIS_FRAME_SQL}),
v AS (SELECT DISTINCT 'job' AS source_column, job AS value FROM f WHERE default_flag IS NOT NULL AND job IS NOT NULL
      UNION SELECT DISTINCT 'product_type', product_type FROM f WHERE default_flag IS NOT NULL AND product_type IS NOT NULL)
SELECT source_column, value,
       CAST(row_number() OVER (PARTITION BY source_column ORDER BY value) - 1 AS INT) AS position,
       row_number() OVER (PARTITION BY source_column ORDER BY value) = 1 AS is_baseline,
       CASE WHEN row_number() OVER (PARTITION BY source_column ORDER BY value) = 1 THEN NULL
            ELSE source_column || '_' || value END AS dummy_column
FROM v
"""

# Class weights follow from the exact split quotas: n_test = ceil(0.2 n), per-class
# floor shares plus largest remainders (ties to the smaller target).
CLASS_WEIGHTS_SQL = f"""
WITH f AS ({ANALYSIS_FRAME_SQL}),
c AS (SELECT CAST(default_flag AS INT) AS target, count(*) AS n_c FROM f WHERE default_flag IS NOT NULL GROUP BY 1),
t AS (SELECT sum(n_c) AS n, CAST(ceil(0.2 * sum(n_c)) AS BIGINT) AS n_test FROM c),
q AS (SELECT c.target, c.n_c, (t.n_test * c.n_c) // t.n AS base, (t.n_test * c.n_c) % t.n AS rem, t.n_test FROM c, t),
r AS (SELECT *, row_number() OVER (ORDER BY rem DESC, target) AS pos,
             n_test - sum(base) OVER () AS leftover FROM q),
s AS (SELECT target, n_c - (base + CASE WHEN pos <= leftover THEN 1 ELSE 0 END) AS n_train FROM r),
k AS (SELECT sum(n_train) AS n, count(*) FILTER (WHERE n_train > 0) AS k FROM s)
SELECT target, n_train AS n, k.n / (k.k * n_train) AS weight FROM s, k WHERE n_train > 0
"""
