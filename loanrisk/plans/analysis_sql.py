"""Reference SQL (DuckDB dialect) for the analysis jobs, used by the tests as
independent statements of what each job returns over the same tables."""

# The analysis frame: loans with account, customer and de-duplicated observations.
ANALYSIS_FRAME_SQL = """
WITH d AS (SELECT DISTINCT * FROM delinquencies)
SELECT l.loan_id, d.delinquency_id, c.job, c.gender, c.birth_date, l.principal_amount,
       l.term_months, l.product_type, d.default_flag
FROM loans l JOIN accounts a ON l.account_id = a.account_id
JOIN customers c ON a.customer_id = c.customer_id
JOIN d ON d.loan_id = l.loan_id
"""

_F = f"WITH f AS ({ANALYSIS_FRAME_SQL})\n"

DEFAULT_RATE_BY_JOB_SQL = _F + """
SELECT job, avg(CAST(default_flag AS INT)) AS default_rate
FROM f WHERE job IS NOT NULL GROUP BY job
ORDER BY default_rate DESC NULLS LAST, job
"""

DEFAULT_RATE_BY_PRODUCT_SQL = _F + """
SELECT product_type, count(*) AS n_labelled, avg(CAST(default_flag AS INT)) AS default_rate
FROM f WHERE product_type IS NOT NULL AND default_flag IS NOT NULL GROUP BY product_type
"""

DEFAULT_RATE_BY_REGION_SQL = """
WITH d AS (SELECT DISTINCT * FROM delinquencies),
r AS (
  SELECT lower(trim(c.region)) AS region_key, d.default_flag
  FROM loans l JOIN accounts a ON l.account_id = a.account_id
  JOIN customers c ON a.customer_id = c.customer_id JOIN d ON d.loan_id = l.loan_id
  WHERE d.default_flag IS NOT NULL)
SELECT region_key, count(*) AS n_labelled, avg(CAST(default_flag AS INT)) AS default_rate
FROM r WHERE region_key IS NOT NULL AND region_key <> '' GROUP BY region_key
"""

DEFAULT_RATE_BY_AGE_BAND_SQL = _F + """
, a AS (SELECT CAST(2025 - year(birth_date) AS INT) AS age, default_flag FROM f
        WHERE default_flag IS NOT NULL AND birth_date IS NOT NULL),
b AS (SELECT CASE WHEN age <= 25 THEN 1 WHEN age <= 35 THEN 2 WHEN age <= 45 THEN 3
                  WHEN age <= 55 THEN 4 WHEN age <= 65 THEN 5 ELSE 6 END AS band_order,
             default_flag FROM a WHERE age >= 18)
SELECT CAST(band_order AS INT) AS band_order,
       ['18-25','26-35','36-45','46-55','56-65','66+'][band_order] AS age_band,
       count(*) AS n_labelled, avg(CAST(default_flag AS INT)) AS default_rate
FROM b GROUP BY band_order ORDER BY band_order
"""

_EDGES = """
, e AS (SELECT min(CAST(principal_amount AS DOUBLE)) AS e0,
               quantile_cont(CAST(principal_amount AS DOUBLE), 0.25) AS e1,
               quantile_cont(CAST(principal_amount AS DOUBLE), 0.5) AS e2,
               quantile_cont(CAST(principal_amount AS DOUBLE), 0.75) AS e3 FROM f),
bk AS (SELECT f.delinquency_id, f.principal_amount, f.default_flag,
              CASE WHEN f.principal_amount IS NULL THEN NULL
                   WHEN CAST(f.principal_amount AS DOUBLE) <= e1 THEN 1
                   WHEN CAST(f.principal_amount AS DOUBLE) <= e2 THEN 2
                   WHEN CAST(f.principal_amount AS DOUBLE) <= e3 THEN 3 ELSE 4 END AS bucket_order
       FROM f, e)
"""

PRINCIPAL_BUCKETS_SQL = _F + _EDGES + """
SELECT delinquency_id, principal_amount, CAST(bucket_order AS INT) AS bucket_order,
       ['Bajo','Medio','Alto','Muy Alto'][bucket_order] AS rango_monto FROM bk
"""

DEFAULT_RATE_BY_PRINCIPAL_BUCKET_SQL = _F + _EDGES + """
, lab AS (SELECT * FROM (VALUES (1, 'Bajo'), (2, 'Medio'), (3, 'Alto'), (4, 'Muy Alto')) t(bucket_order, rango_monto))
SELECT CAST(lab.bucket_order AS INT) AS bucket_order, lab.rango_monto,
       (SELECT avg(CAST(default_flag AS INT)) FROM bk WHERE bk.bucket_order = lab.bucket_order) AS default_rate
FROM lab ORDER BY 1
"""

EXPOSURE_BY_OUTCOME_SQL = _F + """
SELECT default_flag,
       CASE WHEN default_flag THEN 'Pérdida (Default)' ELSE 'Ganancia (Pagado)' END AS outcome,
       CAST(sum(principal_amount) AS DECIMAL(24,2)) AS total_principal
FROM f WHERE default_flag IS NOT NULL GROUP BY default_flag
"""

PRINCIPAL_HISTOGRAM_SQL = _F + """
, x AS (SELECT CAST(principal_amount AS DOUBLE) AS x FROM f WHERE principal_amount IS NOT NULL),
r AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM x),
g AS (SELECT CAST(i AS INT) AS bin, lo + i * ((hi - lo) / 50) AS lower,
             lo + (i + 1) * ((hi - lo) / 50) AS upper FROM r, range(50) t(i))
SELECT g.bin, g.lower, g.upper,
       (SELECT count(*) FROM x WHERE x.x >= g.lower AND (x.x < g.upper OR (g.bin = 49 AND x.x <= (SELECT hi FROM r)))) AS n
FROM g ORDER BY bin
"""

PRINCIPAL_DENSITY_SQL = _F + """
, x AS (SELECT CAST(principal_amount AS DOUBLE) AS x FROM f WHERE principal_amount IS NOT NULL),
s AS (SELECT count(*) AS n, stddev_samp(x) AS sd, min(x) AS lo, max(x) AS hi FROM x),
p AS (SELECT n, sd * pow(n, -0.2) AS h, lo, hi FROM s WHERE n >= 2 AND sd > 0),
g AS (SELECT CAST(j AS INT) AS point, lo + j * (hi - lo) / 199 AS t FROM p, range(200) r(j))
SELECT g.point, g.t AS x,
       sum(exp(-0.5 * pow((x.x - g.t) / p.h, 2))) / (p.n * p.h * sqrt(2 * pi())) * p.n * (p.hi - p.lo) / 50 AS density
FROM g, p, x GROUP BY g.point, g.t, p.n, p.h, p.hi, p.lo ORDER BY g.point
"""

PRINCIPAL_DENSITY_BY_DEFAULT_SQL = _F + """
, x AS (SELECT default_flag, CAST(principal_amount AS DOUBLE) AS x FROM f
        WHERE principal_amount IS NOT NULL AND default_flag IS NOT NULL),
s AS (SELECT default_flag, count(*) AS n, stddev_samp(x) AS sd, min(x) AS lo, max(x) AS hi
      FROM x GROUP BY default_flag),
p AS (SELECT default_flag, n, sd * pow(n, -0.2) AS h, lo, hi FROM s WHERE n >= 2 AND sd > 0),
g AS (SELECT default_flag, CAST(j AS INT) AS point,
             (lo - 3 * h) + j * ((hi + 3 * h) - (lo - 3 * h)) / 199 AS t FROM p, range(200) r(j))
SELECT g.default_flag, g.point, g.t AS x,
       sum(exp(-0.5 * pow((x.x - g.t) / p.h, 2))) / (p.n * p.h * sqrt(2 * pi())) AS density
FROM g JOIN p USING (default_flag) JOIN x USING (default_flag)
GROUP BY g.default_flag, g.point, g.t, p.n, p.h ORDER BY 1, 2
"""

_BOX = """
, x AS (SELECT default_flag, CAST(principal_amount AS DOUBLE) AS x FROM f
        WHERE principal_amount IS NOT NULL AND default_flag IS NOT NULL),
w AS (SELECT q.*, (SELECT min(x) FROM x WHERE x.default_flag = q.default_flag AND x >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
             (SELECT max(x) FROM x WHERE x.default_flag = q.default_flag AND x <= q3 + 1.5 * (q3 - q1)) AS whisker_high
      FROM q)
SELECT default_flag, n, q1, median, q3, whisker_low, whisker_high,
       (SELECT count(*) FROM x WHERE x.default_flag = w.default_flag AND (x < whisker_low OR x > whisker_high)) AS n_outliers
FROM w ORDER BY default_flag
"""

PRINCIPAL_BOX_STATS_SQL = _F + """
, q AS (SELECT default_flag, count(*) AS n,
               quantile_cont(CAST(principal_amount AS DOUBLE), 0.25) AS q1,
               quantile_cont(CAST(principal_amount AS DOUBLE), 0.5) AS median,
               quantile_cont(CAST(principal_amount AS DOUBLE), 0.75) AS q3
        FROM f WHERE principal_amount IS NOT NULL AND default_flag IS NOT NULL GROUP BY default_flag)
""" + _BOX

PRINCIPAL_BOX_STATS_HAZEN_SQL = _F + """
, v AS (SELECT default_flag, list_sort(list(CAST(principal_amount AS DOUBLE))) AS xs, count(*) AS n
        FROM f WHERE principal_amount IS NOT NULL AND default_flag IS NOT NULL GROUP BY default_flag),
k AS (SELECT default_flag, n, xs, p,
             greatest(least(n * p - 0.5, n - 1), 0) AS r FROM v, (VALUES (0.25), (0.5), (0.75)) t(p)),
qv AS (SELECT default_flag, n, p,
              xs[CAST(floor(r) AS BIGINT) + 1] + (r - floor(r)) *
              (xs[least(CAST(floor(r) AS BIGINT) + 2, n)] - xs[CAST(floor(r) AS BIGINT) + 1]) AS qx FROM k),
q AS (SELECT default_flag, any_value(n) AS n, max(qx) FILTER (WHERE p = 0.25) AS q1,
             max(qx) FILTER (WHERE p = 0.5) AS median, max(qx) FILTER (WHERE p = 0.75) AS q3
      FROM qv GROUP BY default_flag)
""" + _BOX

ANALYSIS_PROFILE_SQL = _F + """
SELECT * FROM (VALUES
  ('loan_id', 'bigint', (SELECT count(loan_id) FROM f)),
  ('delinquency_id', 'bigint', (SELECT count(delinquency_id) FROM f)),
  ('job', 'string', (SELECT count(job) FROM f)),
  ('gender', 'string', (SELECT count(gender) FROM f)),
  ('birth_date', 'date', (SELECT count(birth_date) FROM f)),
  ('principal_amount', 'decimal(14,2)', (SELECT count(principal_amount) FROM f)),
  ('term_months', 'int', (SELECT count(term_months) FROM f)),
  ('product_type', 'string', (SELECT count(product_type) FROM f)),
  ('default_flag', 'boolean', (SELECT count(default_flag) FROM f))
) t(column_name, data_type, non_null), (SELECT count(*) AS n_rows FROM f)
"""

EXTREME_LOANS_SQL = _F + """
SELECT * FROM (SELECT 'max' AS extreme, * FROM f WHERE principal_amount IS NOT NULL
               ORDER BY principal_amount DESC, loan_id, delinquency_id LIMIT 1)
UNION ALL
SELECT * FROM (SELECT 'min' AS extreme, * FROM f WHERE principal_amount IS NOT NULL
               ORDER BY principal_amount ASC, loan_id, delinquency_id LIMIT 1)
"""

PREVIEW_ANALYSIS_ROWS_SQL = _F + """
SELECT * FROM f ORDER BY loan_id, delinquency_id LIMIT 5
"""
