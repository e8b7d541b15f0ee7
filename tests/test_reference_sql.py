"""Each job against an independent SQL statement of its result, run by DuckDB."""

import pytest

from loanrisk.plans import analysis as PA
from loanrisk.plans import analysis_sql as SA
from loanrisk.plans import portfolio as PP
from loanrisk.plans import portfolio_sql as SP
from tests.oracle import compare

CASES = [
    (PA.analysis_frame, SA.ANALYSIS_FRAME_SQL),
    (PA.default_rate_by_job, SA.DEFAULT_RATE_BY_JOB_SQL),
    (PA.default_rate_by_product, SA.DEFAULT_RATE_BY_PRODUCT_SQL),
    (PA.default_rate_by_region, SA.DEFAULT_RATE_BY_REGION_SQL),
    (PA.default_rate_by_age_band, SA.DEFAULT_RATE_BY_AGE_BAND_SQL),
    (PA.principal_buckets, SA.PRINCIPAL_BUCKETS_SQL),
    (PA.default_rate_by_principal_bucket, SA.DEFAULT_RATE_BY_PRINCIPAL_BUCKET_SQL),
    (PA.exposure_by_outcome, SA.EXPOSURE_BY_OUTCOME_SQL),
    (PA.principal_histogram, SA.PRINCIPAL_HISTOGRAM_SQL),
    (PA.principal_density, SA.PRINCIPAL_DENSITY_SQL),
    (PA.principal_density_by_default, SA.PRINCIPAL_DENSITY_BY_DEFAULT_SQL),
    (PA.principal_box_stats, SA.PRINCIPAL_BOX_STATS_SQL),
    (PA.principal_box_stats_hazen, SA.PRINCIPAL_BOX_STATS_HAZEN_SQL),
    (PA.analysis_profile, SA.ANALYSIS_PROFILE_SQL),
    (PA.extreme_loans, SA.EXTREME_LOANS_SQL),
    (PA.preview_analysis_rows, SA.PREVIEW_ANALYSIS_ROWS_SQL),
    (PP.loan_payments, SP.LOAN_PAYMENTS_SQL),
    (PP.loan_history, SP.LOAN_HISTORY_SQL),
    (PP.monthly_balances, SP.MONTHLY_BALANCES_SQL),
    (PP.monthly_balances_closing_last, SP.MONTHLY_BALANCES_CLOSING_LAST_SQL),
    (PP.loan_summary, SP.LOAN_SUMMARY_SQL),
    (PP.loan_summary_distinct, SP.LOAN_SUMMARY_DISTINCT_SQL),
    (PP.delinquency_flags, SP.DELINQUENCY_FLAGS_SQL),
    (PP.null_violations, SP.NULL_VIOLATIONS_SQL),
    (PP.enum_violations, SP.ENUM_VIOLATIONS_SQL),
    (PP.negative_amount_violations, SP.NEGATIVE_AMOUNT_VIOLATIONS_SQL),
    (PP.type_bound_violations, SP.TYPE_BOUND_VIOLATIONS_SQL),
    (PP.duplicate_key_violations, SP.DUPLICATE_KEY_VIOLATIONS_SQL),
    (PP.orphan_references, SP.ORPHAN_REFERENCES_SQL),
    (PP.integrity_report, SP.INTEGRITY_REPORT_SQL),
    (PP.portfolio_status_summary, SP.PORTFOLIO_STATUS_SUMMARY_SQL),
    (PP.customer_exposure, SP.CUSTOMER_EXPOSURE_SQL),
    (PP.top_customers_by_exposure, SP.TOP_CUSTOMERS_BY_EXPOSURE_SQL),
    (PP.portfolio_monthly_cashflow, SP.PORTFOLIO_MONTHLY_CASHFLOW_SQL),
    (PP.payment_gaps, SP.PAYMENT_GAPS_SQL),
    (PP.vintage_default_rates, SP.VINTAGE_DEFAULT_RATES_SQL),
    (PP.roll_rates, SP.ROLL_RATES_SQL),
    (PP.late_landed_rows, SP.LATE_LANDED_ROWS_SQL),
    (PP.latest_credit_report, SP.LATEST_CREDIT_REPORT_SQL),
    (PP.credit_at_origination, SP.CREDIT_AT_ORIGINATION_SQL),
    (PP.default_rate_by_score_band, SP.DEFAULT_RATE_BY_SCORE_BAND_SQL),
    (PP.credit_report_trends, SP.CREDIT_REPORT_TRENDS_SQL),
    (PP.payments_by_method, SP.PAYMENTS_BY_METHOD_SQL),
    (PP.default_recoveries, SP.DEFAULT_RECOVERIES_SQL),
    (PP.delinquency_cure_rates, SP.DELINQUENCY_CURE_RATES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_reference_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    compare(job(spark, folder), folder, sql, rel=1e-6)
