"""Reference SQL of the credit-risk jobs."""

CREDIT_UTILISATION_BANDS_SQL = """
WITH report AS (
  SELECT l.loan_id, r.revolving_utilization AS u
  FROM loans l JOIN accounts a USING (account_id)
  LEFT JOIN credit_history r ON r.customer_id = a.customer_id AND r.report_date <= l.origination_date
  QUALIFY row_number() OVER (PARTITION BY l.loan_id ORDER BY r.report_date DESC NULLS LAST, r.created_at DESC, r.credit_history_id DESC) = 1),
labels AS (SELECT loan_id, max(default_flag::INT) AS bad FROM delinquencies WHERE default_flag IS NOT NULL GROUP BY 1)
SELECT CASE WHEN u IS NULL OR u < 0 THEN 0 WHEN u > 1 THEN 5 WHEN u = 1 THEN 4 ELSE 1 + floor(u * 4)::INT END AS band_order,
       ['unknown', '0-25%', '25-50%', '50-75%', '75-100%', 'over 100%'][1 + CASE WHEN u IS NULL OR u < 0 THEN 0 WHEN u > 1 THEN 5
         WHEN u = 1 THEN 4 ELSE 1 + floor(u * 4)::INT END] AS utilisation_band,
       count(*) AS n_loans, avg(bad) AS default_rate
FROM report JOIN labels USING (loan_id) GROUP BY 1, 2
"""

_EXPOSURES = """
pay AS (SELECT DISTINCT payment_id, loan_id, payment_date, payment_amount, balance_after FROM payments),
bad AS (SELECT loan_id, min(as_of_date) AS since FROM delinquencies WHERE default_flag GROUP BY 1),
latest AS (SELECT loan_id, balance_after FROM pay JOIN bad USING (loan_id) WHERE payment_date <= since AND balance_after IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY payment_date DESC, payment_id DESC) = 1),
exposure AS (SELECT l.loan_id, product_type, date_trunc('month', origination_date)::DATE AS cohort_month,
                    CASE WHEN latest.loan_id IS NULL THEN principal_amount ELSE balance_after END AS owed,
                    (SELECT sum(payment_amount) FROM pay WHERE pay.loan_id = l.loan_id AND payment_date > since) AS recovered
             FROM loans l JOIN bad USING (loan_id) LEFT JOIN latest USING (loan_id))
"""

EXPOSURE_AT_DEFAULT_SQL = f"""
WITH {_EXPOSURES}
SELECT product_type, cohort_month, count(*) AS n_loans, sum(owed) AS total_exposure FROM exposure GROUP BY 1, 2
"""

EXPECTED_LOAN_LOSSES_SQL = f"""
WITH {_EXPOSURES},
own AS (SELECT product_type, least(greatest(1 - sum(coalesce(recovered, 0))::DOUBLE / sum(owed)::DOUBLE, 0), 1) AS lgd
        FROM exposure WHERE owed > 0 GROUP BY 1),
every AS (SELECT least(greatest(1 - sum(coalesce(recovered, 0))::DOUBLE / sum(owed)::DOUBLE, 0), 1) AS lgd FROM exposure WHERE owed > 0),
latest_pd AS (SELECT loan_id, probability AS pd FROM (SELECT DISTINCT prediction_id, loan_id, snapshot_date, created_at, probability FROM predictions)
       WHERE snapshot_date IS NOT NULL AND probability BETWEEN 0 AND 1
       QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY snapshot_date DESC, created_at DESC, prediction_id DESC) = 1)
SELECT l.loan_id, l.product_type, l.outstanding_balance, pd, coalesce(own.lgd, every.lgd) AS lgd,
       pd::DOUBLE * coalesce(own.lgd, every.lgd) * outstanding_balance::DOUBLE AS expected_loss
FROM loans l LEFT JOIN latest_pd USING (loan_id) LEFT JOIN own ON own.product_type IS NOT DISTINCT FROM l.product_type CROSS JOIN every
"""

BACKTEST_PREDICTIONS_SQL = """
WITH pred AS (SELECT DISTINCT prediction_id, run_id, loan_id, snapshot_date, probability FROM predictions
              WHERE run_id IS NOT NULL AND loan_id IS NOT NULL AND snapshot_date IS NOT NULL AND probability BETWEEN 0 AND 1),
outcome AS (SELECT prediction_id, run_id, any_value(probability) AS p, max(default_flag::INT) AS bad FROM pred JOIN delinquencies d USING (loan_id)
            WHERE d.as_of_date > snapshot_date AND default_flag IS NOT NULL GROUP BY 1, 2)
SELECT run_id, least(floor(p * 10), 9)::INT AS band, count(*) AS n, avg(p::DOUBLE) AS mean_probability, avg(bad) AS default_rate
FROM outcome GROUP BY 1, 2
"""

AGE_LOAN_BOOK_SQL = """
WITH due AS (SELECT DISTINCT instalment_id, loan_id, due_date, amount_due FROM payment_schedule WHERE due_date <= DATE '2025-06-30' AND amount_due > 0),
paid AS (SELECT loan_id, sum(payment_amount) AS paid FROM (SELECT DISTINCT payment_id, loan_id, payment_date, payment_amount FROM payments)
         WHERE payment_date <= DATE '2025-06-30' GROUP BY 1),
open AS (SELECT loan_id, min(due_date) AS since FROM (
           SELECT loan_id, due_date, sum(amount_due) OVER (PARTITION BY loan_id ORDER BY due_date RANGE UNBOUNDED PRECEDING) AS so_far FROM due)
         LEFT JOIN paid USING (loan_id) WHERE so_far > coalesce(paid, 0) GROUP BY 1),
total AS (SELECT loan_id, sum(amount_due) AS due FROM due GROUP BY 1)
SELECT loan_id, coalesce(due, 0) AS due_to_date, coalesce(paid, 0) AS paid_to_date, greatest(coalesce(due, 0) - coalesce(paid, 0), 0) AS arrears,
       coalesce(DATE '2025-06-30' - since, 0) AS days, coalesce(DATE '2025-06-30' - since, 0) >= 30, coalesce(DATE '2025-06-30' - since, 0) >= 60,
       coalesce(DATE '2025-06-30' - since, 0) >= 90, coalesce(DATE '2025-06-30' - since, 0) > 90
FROM loans LEFT JOIN total USING (loan_id) LEFT JOIN paid USING (loan_id) LEFT JOIN open USING (loan_id)
"""

DECISION_THRESHOLD_SQL = """
WITH pred AS (SELECT DISTINCT prediction_id, run_id, loan_id, snapshot_date, probability FROM predictions
              WHERE run_id IS NOT NULL AND snapshot_date IS NOT NULL AND probability BETWEEN 0 AND 1),
judged AS (SELECT prediction_id, run_id, loan_id, any_value(probability) AS p, max(default_flag::INT) AS bad FROM pred JOIN delinquencies d USING (loan_id)
           WHERE d.as_of_date > snapshot_date AND default_flag IS NOT NULL GROUP BY ALL),
counted AS (SELECT run_id, p, bad, principal_amount AS amount FROM judged JOIN loans USING (loan_id) WHERE principal_amount >= 0),
candidates AS (SELECT run_id, p AS threshold FROM counted UNION SELECT run_id, 0 FROM counted UNION SELECT run_id, 0.5 FROM counted),
tried AS (SELECT run_id, threshold, count(*) AS n, count(*) FILTER (p <= threshold) AS approved,
                 coalesce(sum(amount) FILTER (p <= threshold AND bad = 0), 0) AS gain, coalesce(sum(amount) FILTER (p <= threshold AND bad = 1), 0) AS loss
          FROM candidates JOIN counted USING (run_id) GROUP BY ALL)
SELECT run_id, threshold, n, approved, gain, loss, (SELECT gain - loss FROM tried h WHERE h.run_id = t.run_id AND h.threshold = 0.5)
FROM tried t WHERE threshold = 0 OR (run_id, threshold) IN (SELECT (run_id, p) FROM counted)
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY gain - loss DESC, threshold) = 1
"""

DEFAULT_SURVIVAL_CURVE_SQL = """
WITH seen AS (SELECT loan_id, product_type, as_of_date - origination_date AS day, default_flag FROM delinquencies JOIN loans USING (loan_id)
              WHERE default_flag IS NOT NULL AND as_of_date >= origination_date),
ends AS (SELECT loan_id, any_value(product_type) AS product_type, bool_or(default_flag) AS bad,
                coalesce(min(day) FILTER (default_flag), max(day)) AS day FROM seen GROUP BY 1),
days AS (SELECT DISTINCT product_type, day FROM ends WHERE bad),
counts AS (SELECT d.product_type, d.day, count(*) AS n_at_risk, count(*) FILTER (bad AND e.day = d.day) AS n_defaults
           FROM days d JOIN ends e ON e.product_type IS NOT DISTINCT FROM d.product_type AND e.day >= d.day GROUP BY 1, 2)
SELECT product_type, day, n_at_risk, n_defaults,
       (SELECT product(1 - c.n_defaults / c.n_at_risk) FROM counts c WHERE c.product_type IS NOT DISTINCT FROM o.product_type AND c.day <= o.day) AS survival
FROM counts o
"""

DECISION_PARITY_SQL = """
WITH pred AS (SELECT DISTINCT prediction_id, run_id, loan_id, snapshot_date, predicted_label FROM predictions
              WHERE run_id IS NOT NULL AND predicted_label IS NOT NULL),
people AS (SELECT p.*, CASE WHEN gender IN ('male', 'female', 'other') THEN gender ELSE 'unknown' END AS gender, year(snapshot_date) - year(birth_date) AS age,
                  (SELECT max(default_flag::INT) FROM delinquencies d
                   WHERE d.loan_id = p.loan_id AND d.as_of_date > p.snapshot_date AND default_flag IS NOT NULL) AS bad
           FROM pred p JOIN loans USING (loan_id) JOIN accounts USING (account_id) JOIN customers USING (customer_id)),
grouped AS (SELECT run_id, 'gender' AS attribute, gender AS group_value, predicted_label, bad FROM people
            UNION ALL
            SELECT run_id, 'age_band', CASE WHEN age >= 66 THEN '66+' WHEN age >= 56 THEN '56-65' WHEN age >= 46 THEN '46-55' WHEN age >= 36 THEN '36-45'
                                            WHEN age >= 26 THEN '26-35' WHEN age >= 18 THEN '18-25' ELSE 'unknown' END, predicted_label, bad FROM people),
rates AS (SELECT run_id, attribute, group_value, count(*) AS n, avg((NOT predicted_label)::INT) AS rate, count(*) FILTER (bad = 0) AS repaid,
                 avg((NOT predicted_label)::INT) FILTER (bad = 0) AS repaid_rate FROM grouped GROUP BY ALL)
SELECT run_id, attribute, group_value, n, rate, rate / nullif(max(rate) OVER (PARTITION BY run_id, attribute), 0), repaid, repaid_rate FROM rates
"""

SETTLE_INSTALMENTS_SQL = """
WITH owed AS (SELECT *, sum(amount_due) OVER (PARTITION BY loan_id ORDER BY due_date, instalment_id) AS up_to
              FROM (SELECT DISTINCT instalment_id, loan_id, due_date, amount_due FROM payment_schedule)
              WHERE due_date IS NOT NULL AND amount_due > 0 AND loan_id IN (SELECT loan_id FROM loans)),
paid AS (SELECT loan_id, payment_date, sum(sum(payment_amount)) OVER (PARTITION BY loan_id ORDER BY payment_date) AS so_far
         FROM (SELECT DISTINCT payment_id, loan_id, payment_date, payment_amount FROM payments)
         WHERE payment_date <= DATE '2025-06-30' AND payment_amount IS NOT NULL GROUP BY 1, 2),
short AS (SELECT instalment_id, max(payment_date) FILTER (so_far < up_to) AS last_short, coalesce(arg_max(so_far, payment_date), 0) AS total
          FROM owed LEFT JOIN paid USING (loan_id) GROUP BY 1),
settled AS (SELECT instalment_id, min(payment_date) AS settled_on FROM owed JOIN short USING (instalment_id) JOIN paid USING (loan_id)
            WHERE last_short IS NULL OR payment_date > last_short GROUP BY 1)
SELECT instalment_id, loan_id, due_date, amount_due, greatest(least(total - up_to + amount_due, amount_due), 0) AS amount_paid, settled_on,
       greatest(coalesce(settled_on, DATE '2025-06-30') - due_date, 0) AS days_late
FROM owed JOIN short USING (instalment_id) LEFT JOIN settled USING (instalment_id)
"""
