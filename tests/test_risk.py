"""Credit-risk jobs against reference SQL; the aged book's stored observations."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from loanrisk.plans import risk as PR
from loanrisk.plans import risk_sql as SR
from tests.oracle import compare

CASES = [(PR.credit_utilisation_bands, SR.CREDIT_UTILISATION_BANDS_SQL), (PR.exposure_at_default, SR.EXPOSURE_AT_DEFAULT_SQL),
         (PR.expected_loan_losses, SR.EXPECTED_LOAN_LOSSES_SQL), (PR.backtest_predictions, SR.BACKTEST_PREDICTIONS_SQL),
         (PR.age_loan_book, SR.AGE_LOAN_BOOK_SQL), (PR.decision_threshold, SR.DECISION_THRESHOLD_SQL),
         (PR.default_survival_curve, SR.DEFAULT_SURVIVAL_CURVE_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_reference_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    compare(job(spark, folder), folder, sql)


def test_ageing_twice_stores_each_loan_once(spark, sf0001, tmp_path):
    for _ in range(2):
        aged = PR.age_loan_book(spark, sf0001, out_dir=str(tmp_path))
    stored = spark.read.parquet(f"{tmp_path}/delinquencies.parquet")
    old = spark.read.parquet(f"{sf0001}/delinquencies.parquet")
    assert stored.count() == aged.count() == stored.select("delinquency_id").distinct().count()
    assert stored.join(old, "delinquency_id").count() == 0


def test_ageing_night_after_night_numbers_on(spark, sf0001, tmp_path):
    nights = [dt.date(2025, 6, 1) + dt.timedelta(days=i) for i in (0, 1, 29)]
    for as_of in nights:
        PR.age_loan_book(spark, sf0001, as_of=as_of, out_dir=str(tmp_path))
    known = spark.read.parquet(f"{sf0001}/delinquencies.parquet").agg(F.max("delinquency_id")).first()[0]
    stored = spark.read.parquet(f"{tmp_path}/delinquencies.parquet")
    loans = spark.read.parquet(f"{sf0001}/loans.parquet").count()
    assert sorted(r.delinquency_id for r in stored.collect()) == list(range(known + 1, known + 1 + len(nights) * loans))
