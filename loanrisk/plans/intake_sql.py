"""Reference SQL (DuckDB dialect) for the intake jobs."""

_PARSED = r"""
WITH r AS (SELECT DISTINCT * FROM loan_applications),
m AS (SELECT *,
        (Age IS NULL OR trim(Age) IN ('', 'NA', 'N/A', 'NaN', 'None', 'null', 'NULL', 'nan')) AS age_missing,
        (Sex IS NULL OR trim(Sex) IN ('', 'NA', 'N/A', 'NaN', 'None', 'null', 'NULL', 'nan')) AS sex_missing,
        (Job IS NULL OR trim(Job) IN ('', 'NA', 'N/A', 'NaN', 'None', 'null', 'NULL', 'nan')) AS job_missing,
        (LoanDuration IS NULL OR trim(LoanDuration) IN ('', 'NA', 'N/A', 'NaN', 'None', 'null', 'NULL', 'nan')) AS dur_missing,
        (LoanPurpose IS NULL OR trim(LoanPurpose) IN ('', 'NA', 'N/A', 'NaN', 'None', 'null', 'NULL', 'nan')) AS purpose_missing,
        CASE WHEN regexp_full_match(trim(Age), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
             THEN TRY_CAST(trim(Age) AS DECIMAL(38,18)) END AS age_d,
        CASE WHEN regexp_full_match(trim(LoanDuration), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
             THEN TRY_CAST(trim(LoanDuration) AS DECIMAL(38,18)) END AS dur_d,
        CASE WHEN regexp_full_match(trim(LoanAmount), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
             THEN round(TRY_CAST(trim(LoanAmount) AS DECIMAL(38,18)), 2) END AS amt_d
      FROM r),
p AS (SELECT *,
        CASE WHEN age_d = floor(age_d) THEN TRY_CAST(age_d AS INTEGER) END AS age_i,
        CASE WHEN dur_d = floor(dur_d) THEN TRY_CAST(dur_d AS INTEGER) END AS dur_i,
        CASE WHEN abs(amt_d) < 1000000000000 THEN CAST(amt_d AS DECIMAL(14,2)) END AS amount
      FROM m),
c AS (SELECT *,
        CASE WHEN NOT age_missing AND (age_i IS NULL OR age_i < 0 OR age_i > 150) THEN 'Age'
             WHEN NOT sex_missing AND Sex NOT IN ('male', 'female', 'other') THEN 'Sex'
             WHEN NOT job_missing AND length(Job) > 100 THEN 'Job'
             WHEN amount IS NULL OR amount < 0 THEN 'LoanAmount'
             WHEN NOT dur_missing AND dur_i IS NULL THEN 'LoanDuration'
             WHEN NOT purpose_missing AND length(LoanPurpose) > 100 THEN 'LoanPurpose' END AS reason
      FROM p)
"""

INGEST_APPLICATIONS_SQL = _PARSED + """
SELECT application_id,
       CASE WHEN age_missing THEN NULL ELSE make_date(2025 - age_i, 1, 1) END AS birth_date,
       CASE WHEN sex_missing THEN NULL ELSE Sex END AS gender,
       CASE WHEN job_missing THEN NULL ELSE Job END AS job,
       amount AS principal_amount,
       CASE WHEN dur_missing THEN NULL ELSE dur_i END AS term_months,
       CASE WHEN purpose_missing THEN NULL ELSE LoanPurpose END AS product_type,
       CASE WHEN Risk = 'Risk' THEN true WHEN Risk = 'No Risk' THEN false END AS default_flag,
       'checking' AS account_type, DATE '2025-01-01' AS account_open_date, 'active' AS account_status,
       'active' AS loan_status, CAST(0 AS DECIMAL(14,2)) AS outstanding_balance,
       DATE '2025-06-30' AS as_of_date, 0 AS days_past_due
FROM c WHERE reason IS NULL
"""

INTAKE_REJECTIONS_BY_FILE_SQL = _PARSED + """
SELECT source_file, reason, count(*) AS n_rejected,
       (SELECT count(*) FROM c c2 WHERE c2.source_file = c.source_file) AS n_rows
FROM c WHERE reason IS NOT NULL GROUP BY source_file, reason
"""

UNPARSABLE_INTAKE_VALUES_SQL = r"""
WITH r AS (SELECT DISTINCT * FROM loan_applications),
v AS (SELECT application_id, 'Age' AS column_name, Age AS bad_value FROM r UNION ALL SELECT application_id, 'LoanDuration', LoanDuration FROM r
      UNION ALL SELECT application_id, 'LoanAmount', LoanAmount FROM r),
t AS (SELECT *, regexp_full_match(trim(bad_value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AS is_number, TRY_CAST(trim(bad_value) AS DECIMAL(38,10)) AS d FROM v
      WHERE bad_value IS NOT NULL AND trim(bad_value) NOT IN ('', 'NA', 'N/A', 'NaN', 'None', 'null', 'NULL', 'nan')),
c AS (SELECT *, CASE WHEN NOT is_number THEN 'unparsable'
                     WHEN column_name = 'LoanAmount' THEN CASE WHEN d IS NULL OR abs(round(d, 2)) >= 1000000000000 THEN 'overflow' END
                     WHEN d <> floor(d) THEN 'unparsable'
                     WHEN d IS NULL OR d NOT BETWEEN -2147483648 AND 2147483647 THEN 'overflow' END AS reason FROM t)
SELECT application_id, column_name, bad_value, reason FROM c WHERE reason IS NOT NULL
"""
