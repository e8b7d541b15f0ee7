"""Reference SQL (DuckDB dialect) for request validation and the streaming
views whose final state equals a batch query."""

from loanrisk.plans.portfolio_sql import MONTHLY_BALANCES_SQL

_NUM = "('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE')"
_DEC = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'"


def _field(name: str) -> str:
    return (f"json_type(jb, '$.{name}') AS t_{name}, "
            f"json_extract_string(jb, '$.{name}') AS s_{name}")


def _decimal(name: str) -> str:
    return (f"CASE WHEN t_{name} IN {_NUM} THEN TRY_CAST(s_{name} AS DECIMAL(38,10)) "
            f"WHEN t_{name} = 'VARCHAR' AND regexp_full_match(trim(s_{name}), {_DEC}) "
            f"THEN TRY_CAST(TRY_CAST(trim(s_{name}) AS DOUBLE) AS DECIMAL(38,10)) END")


def _whole(name: str) -> str:
    d = _decimal(name)
    return f"CASE WHEN ({d}) = floor({d}) THEN TRY_CAST(floor({d}) AS INTEGER) END AS {name}"


def _text(name: str) -> str:
    return f"CASE WHEN t_{name} = 'VARCHAR' OR t_{name} IN {_NUM} THEN s_{name} END AS {name}"


VALIDATE_REQUESTS_SQL = f"""
WITH r AS (SELECT DISTINCT request_id, received_at,
                  CASE WHEN json_valid(body) THEN body END AS jb FROM score_requests),
p AS (SELECT request_id, received_at,
             coalesce(json_type(jb) = 'OBJECT', false) AS obj,
             {_field('principal_amount')}, {_field('term_months')}, {_field('age')},
             {_field('gender')}, {_field('job')}, {_field('product_type')}
      FROM r),
v AS (SELECT request_id, received_at, obj,
             CASE WHEN t_principal_amount IN {_NUM} THEN TRY_CAST(s_principal_amount AS DOUBLE)
                  WHEN t_principal_amount = 'VARCHAR' AND regexp_full_match(trim(s_principal_amount), {_DEC})
                  THEN TRY_CAST(trim(s_principal_amount) AS DOUBLE) END AS principal_amount,
             {_whole('term_months')}, {_whole('age')},
             {_text('gender')}, {_text('job')}, {_text('product_type')}
      FROM p),
c AS (SELECT *, CASE WHEN NOT obj THEN 'malformed'
                     WHEN principal_amount IS NULL THEN 'principal_amount'
                     WHEN term_months IS NULL THEN 'term_months'
                     WHEN age IS NULL THEN 'age'
                     WHEN gender IS NULL THEN 'gender'
                     WHEN job IS NULL THEN 'job'
                     WHEN product_type IS NULL THEN 'product_type' END AS reason FROM v)
SELECT request_id, received_at, reason IS NULL AS valid, reason,
       CASE WHEN reason IS NULL THEN principal_amount END AS principal_amount,
       CASE WHEN reason IS NULL THEN term_months END AS term_months,
       CASE WHEN reason IS NULL THEN age END AS age,
       CASE WHEN reason IS NULL THEN gender END AS gender,
       CASE WHEN reason IS NULL THEN job END AS job,
       CASE WHEN reason IS NULL THEN product_type END AS product_type
FROM c
"""

MONTHLY_BALANCES_STREAM_SQL = f"SELECT * FROM ({MONTHLY_BALANCES_SQL}) WHERE month IS NOT NULL"

DELINQUENCY_ALERTS_STREAM_SQL = """
WITH d AS (SELECT DISTINCT * FROM delinquencies WHERE days_past_due >= 90),
f AS (SELECT loan_id, min(as_of_date) AS first_alert_date, count(*) AS n_alert_rows FROM d GROUP BY loan_id)
SELECT f.loan_id, f.first_alert_date,
       (SELECT max(days_past_due) FROM d WHERE d.loan_id = f.loan_id AND d.as_of_date = f.first_alert_date)
         AS days_past_due,
       f.n_alert_rows
FROM f
"""
