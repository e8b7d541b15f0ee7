"""Reference SQL (DuckDB dialect) for the change-merge, delete, landing and
customer-resolution jobs."""

APPLY_LOAN_CHANGES_SQL = """
WITH c AS (SELECT * FROM loan_changes WHERE op IN ('U', 'D') AND loan_id IN (SELECT loan_id FROM loans)),
w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY changed_at DESC, change_id DESC) AS rn
                    FROM c) WHERE rn = 1)
SELECT l.loan_id, l.account_id, l.product_type, l.origination_date, l.principal_amount,
       CASE WHEN w.op = 'U' THEN w.outstanding_balance ELSE l.outstanding_balance END AS outstanding_balance,
       l.term_months,
       CASE WHEN w.op = 'U' THEN w.interest_rate ELSE l.interest_rate END AS interest_rate,
       CASE WHEN w.op = 'U' THEN w.loan_status ELSE l.loan_status END AS loan_status,
       CASE WHEN w.op = 'U' THEN w.next_payment_due_date ELSE l.next_payment_due_date END AS next_payment_due_date,
       CASE WHEN w.op = 'U' THEN w.last_payment_date ELSE l.last_payment_date END AS last_payment_date,
       l.created_at,
       CASE WHEN w.op = 'U' THEN TIMESTAMPTZ '2025-06-30 23:59:59+00' ELSE l.updated_at END AS updated_at
FROM loans l LEFT JOIN w ON w.loan_id = l.loan_id
WHERE w.op IS NULL OR w.op <> 'D'
"""

_DELETED = """
WITH c AS (SELECT * FROM loan_changes WHERE op IN ('U', 'D')),
w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY changed_at DESC, change_id DESC) AS rn
                    FROM c) WHERE rn = 1),
del AS (SELECT loan_id FROM w WHERE op = 'D' AND loan_id IN (SELECT loan_id FROM loans))
"""

CASCADE_DELETE_LOANS_SQL = _DELETED + """
SELECT DISTINCT 'loans' AS table_name, loan_id AS row_key, loan_id FROM loans WHERE loan_id IN (SELECT loan_id FROM del)
UNION ALL
SELECT DISTINCT 'payments', payment_id, loan_id FROM payments WHERE loan_id IN (SELECT loan_id FROM del)
UNION ALL
SELECT DISTINCT 'delinquencies', delinquency_id, loan_id FROM delinquencies WHERE loan_id IN (SELECT loan_id FROM del)
"""

LAND_PAYMENTS_SQL = """
SELECT DISTINCT p.* FROM payments p
WHERE p.payment_date IS NOT NULL AND p.payment_amount IS NOT NULL AND p.payment_amount >= 0
  AND (p.payment_method IS NULL OR length(p.payment_method) <= 50)
  AND p.loan_id IN (SELECT loan_id FROM loans)
"""

RESOLVE_DUPLICATE_CUSTOMERS_SQL = r"""
WITH RECURSIVE k AS (
  SELECT customer_id, 'x:' || upper(regexp_replace(external_customer_id, '^\s+|\s+$', '', 'g')) AS key FROM customers
  WHERE upper(regexp_replace(external_customer_id, '^\s+|\s+$', '', 'g')) <> ''
  UNION
  SELECT customer_id, 'n:' || lower(regexp_replace(first_name, '^\s+|\s+$', '', 'g')) || chr(1) ||
         lower(regexp_replace(last_name, '^\s+|\s+$', '', 'g')) || chr(1) || CAST(birth_date AS VARCHAR)
  FROM customers WHERE first_name IS NOT NULL AND last_name IS NOT NULL AND birth_date IS NOT NULL),
e AS (SELECT DISTINCT a.customer_id AS src, b.customer_id AS dst FROM k a JOIN k b ON a.key = b.key),
r(customer_id, reach) AS (
  SELECT customer_id, customer_id FROM customers
  UNION
  SELECT r.customer_id, e.dst FROM r JOIN e ON e.src = r.reach),
g AS (SELECT customer_id, min(reach) AS group_id FROM r GROUP BY customer_id)
SELECT customer_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM g
"""

_CUSTOMER_CHANGES = """
WITH latest AS (SELECT * FROM customer_changes SEMI JOIN customers USING (customer_id) WHERE op IN ('U', 'D')
                QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, change_id DESC) = 1)
"""

APPLY_CUSTOMER_CHANGES_SQL = _CUSTOMER_CHANGES + """
SELECT c.customer_id, external_customer_id, first_name,
       CASE WHEN op = 'U' THEN n.last_name ELSE c.last_name END AS last_name, birth_date, gender,
       CASE WHEN op = 'U' THEN n.job ELSE c.job END AS job, CASE WHEN op = 'U' THEN n.zip_code ELSE c.zip_code END AS zip_code,
       CASE WHEN op = 'U' THEN n.region ELSE c.region END AS region, created_at,
       CASE WHEN op = 'U' THEN TIMESTAMPTZ '2025-06-30 00:00:00+00' ELSE updated_at END AS updated_at
FROM customers c LEFT JOIN latest n USING (customer_id) WHERE op IS DISTINCT FROM 'D'
"""

ERASE_CUSTOMERS_SQL = _CUSTOMER_CHANGES + """,
gone AS (SELECT customer_id FROM latest WHERE op = 'D'),
a AS (SELECT account_id, customer_id FROM accounts JOIN gone USING (customer_id)),
l AS (SELECT loan_id, customer_id FROM loans JOIN a USING (account_id))
SELECT 'customers' AS table_name, customer_id AS row_key, customer_id, 'removed' AS action FROM gone
UNION SELECT 'accounts', account_id, customer_id, 'removed' FROM a
UNION SELECT 'credit_history', credit_history_id, customer_id, 'removed' FROM credit_history JOIN gone USING (customer_id)
UNION SELECT 'loans', loan_id, customer_id, 'removed' FROM l
UNION SELECT 'payments', payment_id, customer_id, 'removed' FROM payments JOIN l USING (loan_id)
UNION SELECT 'delinquencies', delinquency_id, customer_id, 'removed' FROM delinquencies JOIN l USING (loan_id)
UNION SELECT 'predictions', prediction_id, customer_id, 'detached' FROM predictions JOIN l USING (loan_id)
"""

MERGE_DUPLICATE_CUSTOMERS_SQL = f"""
SELECT account_id, coalesce(group_id, a.customer_id) AS customer_id, account_type, account_open_date, account_status, created_at,
       CASE WHEN group_id <> a.customer_id THEN TIMESTAMPTZ '2025-06-30 00:00:00+00' ELSE updated_at END AS updated_at
FROM accounts a LEFT JOIN ({RESOLVE_DUPLICATE_CUSTOMERS_SQL}) AS people ON people.customer_id = a.customer_id
"""

LAND_PREDICTIONS_SQL = """
SELECT DISTINCT p.* FROM predictions p
WHERE snapshot_date IS NOT NULL AND probability IS NOT NULL AND (explain_json IS NULL OR json_valid(explain_json))
  AND (loan_id IS NULL OR loan_id IN (SELECT loan_id FROM loans))
  AND (run_id IS NULL OR run_id IN (
    SELECT run_id FROM model_runs WHERE length(model_name) <= 200 AND coalesce(length(model_version), 0) <= 50
      AND coalesce(length(artifact_path), 0) <= 500 AND (metrics IS NULL OR json_valid(metrics))))
"""

LOAN_VERSIONS_SQL = """
WITH c AS (SELECT * FROM loan_changes WHERE op IN ('U', 'D') AND loan_id IN (SELECT loan_id FROM loans)
           QUALIFY row_number() OVER (PARTITION BY loan_id, changed_at ORDER BY change_id DESC) = 1),
steps AS (SELECT loan_id, 'U' AS op, loan_status, outstanding_balance, interest_rate, last_payment_date, next_payment_due_date, NULL AS since FROM loans
          UNION ALL
          SELECT loan_id, op, loan_status, outstanding_balance, interest_rate, last_payment_date, next_payment_due_date, changed_at FROM c),
dated AS (SELECT *, lead(since) OVER (PARTITION BY loan_id ORDER BY since NULLS FIRST) AS until FROM steps)
SELECT loan_id, row_number() OVER (PARTITION BY loan_id ORDER BY since NULLS FIRST) AS version, loan_status, outstanding_balance, interest_rate,
       last_payment_date, next_payment_due_date, since AS valid_from, until AS valid_to
FROM dated WHERE op = 'U'
"""
