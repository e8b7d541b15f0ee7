"""Reference SQL (DuckDB dialect) for the loan-book and integrity jobs, used by
the tests as independent statements of what each job returns."""

LOAN_PAYMENTS_SQL = """
WITH p AS (SELECT DISTINCT * FROM payments)
SELECT l.loan_id, l.principal_amount, p.payment_id, p.payment_date, p.payment_amount, p.balance_after
FROM loans l LEFT JOIN p ON p.loan_id = l.loan_id
"""

LOAN_HISTORY_SQL = """
WITH p AS (SELECT DISTINCT * FROM payments), d AS (SELECT DISTINCT * FROM delinquencies)
SELECT l.loan_id, p.payment_id, p.payment_date, p.payment_amount,
       d.delinquency_id, d.as_of_date, d.days_past_due, d.default_flag
FROM loans l LEFT JOIN p ON p.loan_id = l.loan_id LEFT JOIN d ON d.loan_id = l.loan_id
"""

MONTHLY_BALANCES_SQL = """
WITH p AS (SELECT DISTINCT * FROM payments)
SELECT l.loan_id, CAST(date_trunc('month', p.payment_date) AS DATE) AS month,
       CAST(sum(p.payment_amount) AS DECIMAL(24,2)) AS total_paid_in_month,
       max(p.balance_after) AS closing_balance
FROM loans l LEFT JOIN p ON p.loan_id = l.loan_id
GROUP BY l.loan_id, CAST(date_trunc('month', p.payment_date) AS DATE)
"""

MONTHLY_BALANCES_CLOSING_LAST_SQL = """
WITH p AS (SELECT DISTINCT * FROM payments)
SELECT l.loan_id, CAST(date_trunc('month', p.payment_date) AS DATE) AS month,
       CAST(sum(p.payment_amount) AS DECIMAL(24,2)) AS total_paid_in_month,
       arg_max_null(p.balance_after, (p.payment_date, p.payment_id)) AS closing_balance
FROM loans l LEFT JOIN p ON p.loan_id = l.loan_id
GROUP BY l.loan_id, CAST(date_trunc('month', p.payment_date) AS DATE)
"""

_SUMMARY = """
WITH p AS (SELECT DISTINCT * FROM payments), d AS (SELECT DISTINCT * FROM delinquencies),
pc AS (SELECT loan_id, count(payment_date) AS np FROM p GROUP BY loan_id),
dc AS (SELECT loan_id, count(*) AS nd, max(days_past_due) AS mx, max(CAST(default_flag AS INT)) AS ev
       FROM d GROUP BY loan_id)
SELECT l.loan_id, l.account_id, l.origination_date, l.principal_amount, l.outstanding_balance,
       l.term_months, l.interest_rate, CAST({n_payments} AS BIGINT) AS n_payments,
       CAST(dc.mx AS INT) AS max_days_past_due, CAST(dc.ev AS INT) AS ever_defaulted
FROM loans l LEFT JOIN pc ON pc.loan_id = l.loan_id LEFT JOIN dc ON dc.loan_id = l.loan_id
"""

LOAN_SUMMARY_SQL = _SUMMARY.format(n_payments="coalesce(pc.np, 0) * greatest(coalesce(dc.nd, 0), 1)")
LOAN_SUMMARY_DISTINCT_SQL = _SUMMARY.format(n_payments="coalesce(pc.np, 0)")

DELINQUENCY_FLAGS_SQL = """
WITH d AS (SELECT DISTINCT * FROM delinquencies),
fd AS (SELECT loan_id, min(as_of_date) AS default_date FROM d WHERE default_flag GROUP BY loan_id)
SELECT d.delinquency_id, d.loan_id, d.as_of_date, d.days_past_due,
       d.days_past_due >= 30 AS d30, d.days_past_due >= 60 AS d60, d.days_past_due >= 90 AS d90,
       d.default_flag, fd.default_date
FROM d LEFT JOIN fd ON fd.loan_id = d.loan_id
"""

NULL_VIOLATIONS_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'customers' AS table_name, customer_id AS row_key, c AS column_name, 'not_null' AS rule FROM customers,
    (VALUES ('customer_id'), ('created_at'), ('updated_at')) t(c)
   WHERE (c = 'customer_id' AND customer_id IS NULL) OR (c = 'created_at' AND created_at IS NULL)
      OR (c = 'updated_at' AND updated_at IS NULL)
  UNION ALL
  SELECT 'accounts', account_id, c, 'not_null' FROM accounts,
    (VALUES ('account_id'), ('customer_id'), ('created_at'), ('updated_at')) t(c)
   WHERE (c = 'account_id' AND account_id IS NULL) OR (c = 'customer_id' AND customer_id IS NULL)
      OR (c = 'created_at' AND created_at IS NULL) OR (c = 'updated_at' AND updated_at IS NULL)
  UNION ALL
  SELECT 'loans', loan_id, c, 'not_null' FROM loans,
    (VALUES ('loan_id'), ('account_id'), ('principal_amount'), ('created_at'), ('updated_at')) t(c)
   WHERE (c = 'loan_id' AND loan_id IS NULL) OR (c = 'account_id' AND account_id IS NULL)
      OR (c = 'principal_amount' AND principal_amount IS NULL)
      OR (c = 'created_at' AND created_at IS NULL) OR (c = 'updated_at' AND updated_at IS NULL)
  UNION ALL
  SELECT 'payments', payment_id, c, 'not_null' FROM payments,
    (VALUES ('payment_id'), ('loan_id'), ('payment_date'), ('payment_amount'), ('created_at')) t(c)
   WHERE (c = 'payment_id' AND payment_id IS NULL) OR (c = 'loan_id' AND loan_id IS NULL)
      OR (c = 'payment_date' AND payment_date IS NULL) OR (c = 'payment_amount' AND payment_amount IS NULL)
      OR (c = 'created_at' AND created_at IS NULL)
  UNION ALL
  SELECT 'credit_history', credit_history_id, c, 'not_null' FROM credit_history,
    (VALUES ('credit_history_id'), ('customer_id'), ('report_date'), ('created_at')) t(c)
   WHERE (c = 'credit_history_id' AND credit_history_id IS NULL) OR (c = 'customer_id' AND customer_id IS NULL)
      OR (c = 'report_date' AND report_date IS NULL) OR (c = 'created_at' AND created_at IS NULL)
  UNION ALL
  SELECT 'delinquencies', delinquency_id, c, 'not_null' FROM delinquencies,
    (VALUES ('delinquency_id'), ('loan_id'), ('as_of_date'), ('created_at')) t(c)
   WHERE (c = 'delinquency_id' AND delinquency_id IS NULL) OR (c = 'loan_id' AND loan_id IS NULL)
      OR (c = 'as_of_date' AND as_of_date IS NULL) OR (c = 'created_at' AND created_at IS NULL))
"""

ENUM_VIOLATIONS_SQL = """
SELECT DISTINCT 'customers' AS table_name, customer_id AS row_key, 'gender' AS column_name,
       gender AS bad_value, 'enum' AS rule
FROM customers WHERE gender IS NOT NULL AND gender NOT IN ('male', 'female', 'other')
UNION ALL
SELECT DISTINCT 'loans', loan_id, 'loan_status', loan_status, 'enum'
FROM loans WHERE loan_status IS NOT NULL
  AND loan_status NOT IN ('active', 'closed', 'defaulted', 'charged_off', 'past_due')
"""

NEGATIVE_AMOUNT_VIOLATIONS_SQL = """
SELECT DISTINCT 'loans' AS table_name, loan_id AS row_key, 'principal_amount' AS column_name,
       principal_amount AS amount, 'non_negative' AS rule FROM loans WHERE principal_amount < 0
UNION ALL
SELECT DISTINCT 'payments', payment_id, 'payment_amount', payment_amount, 'non_negative'
FROM payments WHERE payment_amount < 0
"""

_LEN = """SELECT DISTINCT '{t}' AS table_name, {k} AS row_key, '{c}' AS column_name,
       CAST(length({c}) AS INT) AS length, 'length' AS rule FROM {t} WHERE length({c}) > {n}"""

TYPE_BOUND_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    _LEN.format(t=t, k=k, c=c, n=n) for t, k, c, n in (
        ("customers", "customer_id", "external_customer_id", 100),
        ("customers", "customer_id", "first_name", 150),
        ("customers", "customer_id", "last_name", 150),
        ("customers", "customer_id", "job", 100),
        ("customers", "customer_id", "zip_code", 20),
        ("customers", "customer_id", "region", 100),
        ("accounts", "account_id", "account_type", 50),
        ("accounts", "account_id", "account_status", 50),
        ("loans", "loan_id", "product_type", 100),
        ("payments", "payment_id", "payment_method", 50),
        ("credit_history", "credit_history_id", "score_source", 100)))

_DUP = """SELECT '{t}' AS table_name, {k} AS row_key, count(*) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM {t} x WHERE x.{k} = o.{k})) AS n_distinct_rows,
       'primary_key' AS rule FROM {t} o GROUP BY {k} HAVING count(*) > 1"""

DUPLICATE_KEY_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    _DUP.format(t=t, k=k) for t, k in (
        ("customers", "customer_id"), ("accounts", "account_id"), ("loans", "loan_id"),
        ("payments", "payment_id"), ("credit_history", "credit_history_id"),
        ("delinquencies", "delinquency_id")))

_FK = """SELECT DISTINCT '{t}' AS table_name, {k} AS row_key, '{c}' AS column_name,
       {c} AS missing_id, 'foreign_key' AS rule FROM {t}
WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT {pk} FROM {p} WHERE {pk} IS NOT NULL)"""

ORPHAN_REFERENCES_SQL = "\nUNION ALL\n".join(
    _FK.format(t=t, k=k, c=c, p=p, pk=pk) for t, k, c, p, pk in (
        ("accounts", "account_id", "customer_id", "customers", "customer_id"),
        ("loans", "loan_id", "account_id", "accounts", "account_id"),
        ("payments", "payment_id", "loan_id", "loans", "loan_id"),
        ("credit_history", "credit_history_id", "customer_id", "customers", "customer_id"),
        ("delinquencies", "delinquency_id", "loan_id", "loans", "loan_id")))

INTEGRITY_REPORT_SQL = f"""
WITH v AS (
  SELECT table_name, rule FROM ({NULL_VIOLATIONS_SQL})
  UNION ALL SELECT table_name, rule FROM ({ENUM_VIOLATIONS_SQL})
  UNION ALL SELECT table_name, rule FROM ({NEGATIVE_AMOUNT_VIOLATIONS_SQL})
  UNION ALL SELECT table_name, rule FROM ({TYPE_BOUND_VIOLATIONS_SQL})
  UNION ALL SELECT table_name, rule FROM ({DUPLICATE_KEY_VIOLATIONS_SQL})
  UNION ALL SELECT table_name, rule FROM ({ORPHAN_REFERENCES_SQL})),
t AS (SELECT 'customers' AS table_name, (SELECT count(*) FROM customers) AS n_rows
      UNION ALL SELECT 'accounts', (SELECT count(*) FROM accounts)
      UNION ALL SELECT 'loans', (SELECT count(*) FROM loans)
      UNION ALL SELECT 'payments', (SELECT count(*) FROM payments)
      UNION ALL SELECT 'credit_history', (SELECT count(*) FROM credit_history)
      UNION ALL SELECT 'delinquencies', (SELECT count(*) FROM delinquencies)),
r AS (SELECT * FROM (VALUES ('not_null'), ('enum'), ('non_negative'), ('length'), ('primary_key'),
                            ('foreign_key')) x(rule))
SELECT t.table_name, r.rule,
       (SELECT count(*) FROM v WHERE v.table_name = t.table_name AND v.rule = r.rule) AS n_violations,
       t.n_rows
FROM t, r
"""

PORTFOLIO_STATUS_SUMMARY_SQL = """
SELECT loan_status, count(*) AS n_loans, CAST(sum(principal_amount) AS DECIMAL(24,2)) AS total_principal,
       CAST(sum(outstanding_balance) AS DECIMAL(24,2)) AS total_outstanding
FROM loans GROUP BY loan_status
"""

CUSTOMER_EXPOSURE_SQL = """
SELECT a.customer_id, count(*) AS n_loans, CAST(sum(l.principal_amount) AS DECIMAL(24,2)) AS total_principal,
       CAST(sum(l.outstanding_balance) AS DECIMAL(24,2)) AS total_outstanding
FROM loans l JOIN accounts a ON l.account_id = a.account_id GROUP BY a.customer_id
"""

TOP_CUSTOMERS_BY_EXPOSURE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_principal DESC, customer_id) AS INT) AS rank, *
FROM ({CUSTOMER_EXPOSURE_SQL}) e WHERE total_principal IS NOT NULL
ORDER BY total_principal DESC, customer_id LIMIT 100
"""

PORTFOLIO_MONTHLY_CASHFLOW_SQL = """
WITH p AS (SELECT DISTINCT * FROM payments WHERE payment_date IS NOT NULL)
SELECT CAST(date_trunc('month', payment_date) AS DATE) AS month, count(*) AS n_payments,
       count(DISTINCT loan_id) AS n_loans, CAST(sum(payment_amount) AS DECIMAL(24,2)) AS total_paid
FROM p GROUP BY 1
"""

PAYMENT_GAPS_SQL = """
WITH p AS (SELECT DISTINCT * FROM payments WHERE payment_date IS NOT NULL),
g AS (SELECT loan_id, payment_date,
             payment_date - lag(payment_date) OVER (PARTITION BY loan_id ORDER BY payment_date, payment_id) AS gap
      FROM p)
SELECT loan_id, count(*) AS n_payments, min(payment_date) AS first_payment_date,
       max(payment_date) AS last_payment_date, CAST(max(gap) AS INT) AS max_gap_days
FROM g GROUP BY loan_id HAVING count(*) >= 2
"""

_LABELS = """
lab AS (SELECT loan_id, max(CAST(default_flag AS INT)) AS defaulted
        FROM (SELECT DISTINCT * FROM delinquencies) d GROUP BY loan_id HAVING count(default_flag) > 0)
"""

VINTAGE_DEFAULT_RATES_SQL = "WITH " + _LABELS + """
SELECT CAST(date_trunc('month', l.origination_date) AS DATE) AS cohort_month, count(*) AS n_loans,
       CAST(sum(lab.defaulted) AS BIGINT) AS n_defaulted, sum(lab.defaulted) / count(*) AS default_rate
FROM loans l JOIN lab ON lab.loan_id = l.loan_id WHERE l.origination_date IS NOT NULL GROUP BY 1
"""

ROLL_RATES_SQL = """
WITH d AS (SELECT DISTINCT * FROM delinquencies WHERE days_past_due IS NOT NULL AND days_past_due >= 0),
b AS (SELECT loan_id, as_of_date, delinquency_id,
             CASE WHEN days_past_due >= 90 THEN '90+' WHEN days_past_due >= 60 THEN '60'
                  WHEN days_past_due >= 30 THEN '30' ELSE 'current' END AS bucket FROM d),
t AS (SELECT lag(bucket) OVER (PARTITION BY loan_id ORDER BY as_of_date, delinquency_id) AS from_bucket,
             bucket AS to_bucket FROM b),
c AS (SELECT from_bucket, to_bucket, count(*) AS n_transitions FROM t WHERE from_bucket IS NOT NULL GROUP BY 1, 2)
SELECT from_bucket, to_bucket, n_transitions,
       n_transitions / sum(n_transitions) OVER (PARTITION BY from_bucket) AS share FROM c
"""

LATE_LANDED_ROWS_SQL = """
SELECT DISTINCT 'payments' AS table_name, payment_id AS row_key, payment_date AS business_date,
       created_at AS landed_at, CAST(CAST(timezone('UTC', created_at) AS DATE) - payment_date AS INT) AS days_late
FROM payments WHERE payment_date IS NOT NULL AND CAST(timezone('UTC', created_at) AS DATE) - payment_date > 30
UNION ALL
SELECT DISTINCT 'delinquencies', delinquency_id, as_of_date, created_at,
       CAST(CAST(timezone('UTC', created_at) AS DATE) - as_of_date AS INT)
FROM delinquencies WHERE CAST(timezone('UTC', created_at) AS DATE) - as_of_date > 30
"""

LATEST_CREDIT_REPORT_SQL = """
SELECT customer_id, credit_history_id, report_date, score_source, score_value, total_accounts,
       delinquent_accounts, revolving_utilization, created_at
FROM (SELECT *, row_number() OVER (PARTITION BY customer_id
                                   ORDER BY report_date DESC, created_at DESC, credit_history_id DESC) AS rn
      FROM credit_history) WHERE rn = 1
"""

CREDIT_AT_ORIGINATION_SQL = """
WITH b AS (SELECT l.loan_id, a.customer_id, l.origination_date
           FROM loans l JOIN accounts a ON l.account_id = a.account_id),
m AS (SELECT b.loan_id, c.credit_history_id, c.report_date, c.score_value, c.revolving_utilization,
             row_number() OVER (PARTITION BY b.loan_id
                                ORDER BY c.report_date DESC, c.created_at DESC, c.credit_history_id DESC) AS rn
      FROM b JOIN credit_history c ON c.customer_id = b.customer_id AND c.report_date <= b.origination_date)
SELECT b.loan_id, b.customer_id, b.origination_date, m.credit_history_id, m.report_date, m.score_value,
       m.revolving_utilization
FROM b LEFT JOIN m ON m.loan_id = b.loan_id AND m.rn = 1
"""

DEFAULT_RATE_BY_SCORE_BAND_SQL = "WITH o AS (" + CREDIT_AT_ORIGINATION_SQL + "), " + _LABELS + """
, s AS (SELECT CASE WHEN o.score_value >= 300 AND o.score_value < 580 THEN 1
                    WHEN o.score_value >= 580 AND o.score_value < 670 THEN 2
                    WHEN o.score_value >= 670 AND o.score_value < 740 THEN 3
                    WHEN o.score_value >= 740 AND o.score_value < 800 THEN 4
                    WHEN o.score_value >= 800 AND o.score_value <= 850 THEN 5 ELSE 0 END AS band_order,
               lab.defaulted FROM o JOIN lab ON lab.loan_id = o.loan_id)
SELECT CAST(band_order AS INT) AS band_order,
       ['unknown', '300-579', '580-669', '670-739', '740-799', '800-850'][band_order + 1] AS score_band,
       count(*) AS n_loans, avg(defaulted) AS default_rate
FROM s GROUP BY band_order
"""

CREDIT_REPORT_TRENDS_SQL = """
WITH r AS (SELECT * FROM credit_history WHERE score_value BETWEEN 300 AND 850),
c AS (SELECT customer_id, score_value,
             row_number() OVER w AS rn, count(*) OVER (PARTITION BY customer_id) AS n,
             score_value - lag(score_value) OVER w AS change
      FROM r WINDOW w AS (PARTITION BY customer_id ORDER BY report_date, created_at, credit_history_id))
SELECT customer_id, max(n) AS n_reports, max(score_value) FILTER (WHERE rn = 1) AS first_score,
       max(score_value) FILTER (WHERE rn = n) AS last_score,
       CAST(least(coalesce(min(change), 0), 0) AS DECIMAL(9,2)) AS worst_drop
FROM c GROUP BY customer_id HAVING max(n) >= 2
"""

PAYMENTS_BY_METHOD_SQL = """
SELECT CAST(date_trunc('month', payment_date) AS DATE) AS month, payment_method, count(*) AS n_payments,
       CAST(sum(payment_amount) AS DECIMAL(24,2)) AS total_paid
FROM (SELECT DISTINCT * FROM payments WHERE payment_date IS NOT NULL) GROUP BY 1, 2
"""

DEFAULT_RECOVERIES_SQL = """
WITH p AS (SELECT loan_id, sum(payment_amount) AS paid FROM (SELECT DISTINCT * FROM payments) GROUP BY loan_id)
SELECT l.loan_id, l.principal_amount, CAST(coalesce(p.paid, 0) AS DECIMAL(24,2)) AS total_paid,
       CASE WHEN l.principal_amount <> 0 THEN CAST(coalesce(p.paid, 0) AS DOUBLE) / CAST(l.principal_amount AS DOUBLE) END
         AS recovery_rate
FROM loans l LEFT JOIN p ON p.loan_id = l.loan_id
WHERE l.loan_id IN (SELECT loan_id FROM delinquencies WHERE default_flag)
"""

DELINQUENCY_CURE_RATES_SQL = """
WITH d AS (SELECT DISTINCT * FROM delinquencies WHERE days_past_due IS NOT NULL AND days_past_due >= 0),
b AS (SELECT loan_id, as_of_date, delinquency_id,
             CASE WHEN days_past_due >= 90 THEN '90+' WHEN days_past_due >= 60 THEN '60'
                  WHEN days_past_due >= 30 THEN '30' ELSE 'current' END AS bucket FROM d),
t AS (SELECT lag(bucket) OVER w AS from_bucket, bucket AS to_bucket, as_of_date
      FROM b WINDOW w AS (PARTITION BY loan_id ORDER BY as_of_date, delinquency_id))
SELECT CAST(date_trunc('month', as_of_date) AS DATE) AS month, count(*) AS n_delinquent,
       count(*) FILTER (WHERE to_bucket = 'current') AS n_cured,
       count(*) FILTER (WHERE to_bucket = 'current') / count(*) AS cure_rate
FROM t WHERE from_bucket IS NOT NULL AND from_bucket <> 'current' GROUP BY 1
"""
