"""Reference SQL of the behaviour training set and of request drift."""

from loanrisk.plans.analysis_sql import ANALYSIS_FRAME_SQL
from loanrisk.plans.requests_sql import VALIDATE_REQUESTS_SQL

BUILD_BEHAVIOUR_TRAINING_SET_SQL = """
WITH p AS (SELECT DISTINCT * FROM payments WHERE payment_date <= DATE '2024-12-31' AND created_at::TIMESTAMP < TIMESTAMP '2025-01-01'),
o AS (SELECT DISTINCT *, as_of_date <= DATE '2024-12-31' AND created_at::TIMESTAMP < TIMESTAMP '2025-01-01' AS known FROM delinquencies),
r AS (SELECT * FROM credit_history WHERE report_date <= DATE '2024-12-31' AND created_at::TIMESTAMP < TIMESTAMP '2025-01-01'
      QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY report_date DESC, created_at DESC, credit_history_id DESC) = 1)
SELECT l.loan_id, principal_amount, term_months, (SELECT count(*) FROM p WHERE p.loan_id = l.loan_id) AS n_payments,
       (SELECT sum(payment_amount) FROM p WHERE p.loan_id = l.loan_id) AS total_paid,
       DATE '2024-12-31' - (SELECT max(payment_date) FROM p WHERE p.loan_id = l.loan_id) AS days_since_payment,
       (SELECT max(days_past_due) FROM o WHERE o.loan_id = l.loan_id AND known) AS max_days_past_due, score_value, revolving_utilization,
       (SELECT max(default_flag::INT) FROM o WHERE o.loan_id = l.loan_id AND as_of_date > DATE '2024-12-31') AS target
FROM loans l LEFT JOIN accounts a USING (account_id) LEFT JOIN r ON r.customer_id = a.customer_id
WHERE origination_date <= DATE '2024-12-31' AND l.loan_id NOT IN (SELECT loan_id FROM o WHERE known AND default_flag)
  AND l.loan_id IN (SELECT loan_id FROM o WHERE as_of_date > DATE '2024-12-31' AND default_flag IS NOT NULL)
"""

_NUMBERS = ("principal_amount", "term_months", "age")
_TEXTS = ("gender", "job", "product_type")


def _long(table: str, features: tuple[str, ...], kind: str) -> str:
    return " UNION ALL ".join(f"SELECT '{c}' AS feature, {c}::{kind} AS v FROM {table} WHERE {c} IS NOT NULL" for c in features)


REQUEST_DRIFT_SQL = f"""
WITH t AS (SELECT *, 2025 - year(birth_date) AS age FROM ({ANALYSIS_FRAME_SQL}) WHERE default_flag IS NOT NULL),
r AS (SELECT * FROM ({VALIDATE_REQUESTS_SQL}) WHERE valid),
tn AS ({_long("t", _NUMBERS, "DOUBLE")}), rn AS ({_long("r", _NUMBERS, "DOUBLE")}),
tt AS ({_long("t", _TEXTS, "VARCHAR")}), rt AS ({_long("r", _TEXTS, "VARCHAR")}),
ranked AS (SELECT feature, v, cume_dist() OVER (PARTITION BY feature ORDER BY v) AS share,
                  count(*) OVER (PARTITION BY feature ORDER BY v) AS upto, count(*) OVER (PARTITION BY feature) AS n FROM tn),
edges AS (SELECT DISTINCT feature, (SELECT min(v) FROM ranked x WHERE x.feature = y.feature AND 10 * x.upto >= j * x.n) AS edge
          FROM (SELECT DISTINCT feature FROM ranked) y, range(1, 10) AS s(j)),
grid AS (SELECT feature, unnest(range(0, count(*) + 1))::VARCHAR AS bin FROM edges GROUP BY feature),
b AS (SELECT feature, (SELECT count(*) FROM edges e WHERE e.feature = tn.feature AND tn.v > edge)::VARCHAR AS bin, 1 AS t, 0 AS r FROM tn
      UNION ALL SELECT feature, (SELECT count(*) FROM edges e WHERE e.feature = rn.feature AND rn.v > edge)::VARCHAR, 0, 1 FROM rn
      UNION ALL SELECT feature, v, 1, 0 FROM tt UNION ALL SELECT feature, v, 0, 1 FROM rt
      UNION ALL SELECT feature, bin, 0, 0 FROM grid),
c AS (SELECT feature, bin, sum(t) AS t, sum(r) AS r FROM b GROUP BY 1, 2),
s AS (SELECT feature, sum(t) OVER w AS nt, sum(r) OVER w AS nr, (t + 0.5::DOUBLE) / (sum(t) OVER w + 0.5::DOUBLE * count(*) OVER w) AS ts,
             (r + 0.5::DOUBLE) / (sum(r) OVER w + 0.5::DOUBLE * count(*) OVER w) AS rs FROM c WINDOW w AS (PARTITION BY feature))
SELECT feature, any_value(nt), any_value(nr), sum((rs - ts) * ln(rs / ts)) FROM s GROUP BY 1
"""
