"""Small hand-built inputs with answers worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from loanrisk.operators import analytics as A
from loanrisk.operators import features as FE
from loanrisk.operators import views as V

# Nine made-up loan applications for the known-answer checks.
NINE = [
    # delinquency_id, loan_id, job, gender, birth_date, principal, term, product, default
    (1, 1, "skilled", "male", dt.date(1995, 1, 1), "1000", 12, "car", False),
    (2, 2, "unskilled", "female", dt.date(1980, 1, 1), "2000", 24, "education", True),
    (3, 3, "skilled", "other", dt.date(2003, 1, 1), "3000", 36, "radio/TV", False),
    (4, 4, "management-self-employed", "female", dt.date(1965, 1, 1), "4000", 6, "business", False),
    (5, 5, "unskilled", "male", dt.date(1990, 1, 1), "5000", 48, "car", True),
    (6, 6, "skilled", "male", dt.date(1997, 1, 1), "6000", 24, "furniture/equipment", False),
    (7, 7, "management-self-employed", "female", dt.date(1974, 1, 1), "7000", 60, "car", False),
    (8, 8, "skilled", "male", dt.date(2006, 1, 1), "20000", 72, "business", True),
    (9, 9, "skilled", "female", dt.date(1985, 1, 1), "20000", 18, "car", False),
]
SCHEMA = ("delinquency_id bigint, loan_id bigint, job string, gender string, birth_date date, "
          "principal_amount decimal(14,2), term_months int, product_type string, default_flag boolean")


@pytest.fixture(scope="module")
def nine(spark):
    rows = [(*r[:5], Decimal(r[5]), *r[6:]) for r in NINE]
    return spark.createDataFrame(rows, SCHEMA)


def test_default_rate_by_job(nine):
    rates = A.rank_default_rates(A.default_rate_by(nine, "job"), "job").collect()
    assert [(r.job, round(r.default_rate, 4)) for r in rates] == [
        ("unskilled", 1.0), ("skilled", 0.2), ("management-self-employed", 0.0)]


def test_quartile_buckets_are_right_closed(nine):
    b = A.quantile_buckets(nine).groupBy("bucket_order").count().orderBy("bucket_order").collect()
    assert [r["count"] for r in b] == [3, 2, 2, 2]


def test_default_rate_by_bucket(nine):
    rates = A.default_rate_by_bucket(A.quantile_buckets(nine), nine).collect()
    assert [(r.rango_monto, round(r.default_rate, 4)) for r in rates] == [
        ("Bajo", round(1 / 3, 4)), ("Medio", 0.5), ("Alto", 0.0), ("Muy Alto", 0.5)]


def test_exposure_by_outcome(nine):
    got = {r.default_flag: r.total_principal for r in A.exposure_by_outcome(nine).collect()}
    assert got == {True: Decimal("27000.00"), False: Decimal("41000.00")}


def test_histogram_four_bins(nine):
    assert [r.n for r in A.histogram(nine, bins=4).collect()] == [5, 2, 0, 2]


def test_box_stats_ungrouped(nine):
    one = nine.withColumn("all", F.lit(1))
    r = A.box_stats(one, by="all").first()
    assert (r.q1, r.median, r.q3) == (3000.0, 5000.0, 7000.0)
    assert (r.whisker_low, r.whisker_high, r.n_outliers) == (1000.0, 7000.0, 2)


def test_hazen_single_value(spark):
    df = spark.createDataFrame([(1, Decimal("5.00"), True)], "k int, principal_amount decimal(14,2), default_flag boolean")
    r = A.box_stats_hazen(df).first()
    assert (r.n, r.q1, r.median, r.q3) == (1, 5.0, 5.0, 5.0)


def test_extreme_rows_first_tie_wins(nine):
    got = {r.extreme: r.delinquency_id for r in A.extreme_rows(nine).collect()}
    assert got == {"max": 8, "min": 1}


def test_vocabulary_and_training_set(nine):
    vocab = FE.fit_vocabulary(nine)
    assert vocab.feature_columns()[4:] == [
        "job_skilled", "job_unskilled", "product_type_car", "product_type_education",
        "product_type_furniture/equipment", "product_type_radio/TV"]
    ts = FE.training_set(nine, vocab, dt.date(2025, 6, 30)).orderBy("delinquency_id").collect()
    assert ts[0].age == 30 and ts[0].gender_numeric == 1
    assert [r.gender_numeric for r in ts] == [1, 0, 0, 0, 1, 1, 0, 1, 0]
    row4 = ts[3].asDict()
    assert all(row4[c] == 0 for c in vocab.feature_columns()[4:])


def test_vocabulary_keeps_case_variants_apart(spark):
    df = spark.createDataFrame([("a", "Skilled"), ("a", "skilled"), ("a", "SKILLED")], "job string, product_type string")
    df = df.selectExpr("product_type AS job", "job AS product_type")
    vocab = FE.fit_vocabulary(df)
    names = vocab.dummy_names()["job"]
    assert len({n.lower() for n in names}) == len(names) == 2


@pytest.fixture(scope="module")
def history(spark):
    loans = spark.createDataFrame(
        [(1, 10, None, Decimal("1000.00"), None, 12, None), (2, 20, None, Decimal("500.00"), None, 6, None)],
        "loan_id bigint, account_id bigint, origination_date date, principal_amount decimal(14,2), "
        "outstanding_balance decimal(14,2), term_months int, interest_rate decimal(7,4)")
    pays = spark.createDataFrame(
        [(1, 1, dt.date(2025, 1, 5), Decimal("100"), "c", Decimal("900"), None),
         (2, 1, dt.date(2025, 1, 20), Decimal("100"), "c", Decimal("800"), None),
         (2, 1, dt.date(2025, 1, 20), Decimal("100"), "c", Decimal("800"), None),  # a re-sent copy
         (3, 1, dt.date(2025, 2, 5), Decimal("150"), "c", Decimal("650"), None),
         (4, 99, dt.date(2025, 2, 5), Decimal("1"), "c", Decimal("1"), None)],  # unknown loan
        "payment_id bigint, loan_id bigint, payment_date date, payment_amount decimal(14,2), "
        "payment_method string, balance_after decimal(14,2), created_at timestamp")
    obs = spark.createDataFrame(
        [(1, 1, dt.date(2025, 3, 1), 30, False, None), (2, 1, dt.date(2025, 4, 1), 95, True, None)],
        "delinquency_id bigint, loan_id bigint, as_of_date date, days_past_due int, default_flag boolean, "
        "created_at timestamp")
    return loans, pays, obs


def test_monthly_balances(history):
    loans, pays, _ = history
    got = sorted((r.loan_id, r.month, r.total_paid_in_month, r.closing_balance)
                 for r in V.monthly_balances(loans, pays).collect())
    assert got == [(1, dt.date(2025, 1, 1), Decimal("200.00"), Decimal("900.00")),
                   (1, dt.date(2025, 2, 1), Decimal("150.00"), Decimal("650.00")),
                   (2, None, None, None)]


def test_loan_summary_fanout(history):
    loans, pays, obs = history
    got = {r.loan_id: (r.n_payments, r.max_days_past_due, r.ever_defaulted)
           for r in V.loan_summary(loans, pays, obs).collect()}
    assert got == {1: (6, 95, 1), 2: (0, None, None)}
    true_count = {r.loan_id: r.n_payments for r in V.loan_summary(loans, pays, obs, fanout=False).collect()}
    assert true_count == {1: 3, 2: 0}
