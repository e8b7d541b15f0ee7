"""Loan-book jobs: linked views, summaries, exposure, cash flow, credit and integrity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.functions.encoders import payment_month
from loanrisk.functions.parsing import region_key
from loanrisk.operators import credit as C
from loanrisk.operators import integrity as I
from loanrisk.operators import portfolio as P
from loanrisk.operators import views as V
from loanrisk.plans.common import tables
from loanrisk.schemas import WAREHOUSE
from loanrisk.session import new_run_dir
from loanrisk.sources.tables import read_written, table_path, write_table


def loan_payments(spark: SparkSession, folder: str) -> DataFrame:
    loans, payments = tables(spark, folder, "loans", "payments")
    return V.loan_payments(loans, payments)


def loan_history(spark: SparkSession, folder: str) -> DataFrame:
    loans, payments, delinquencies = tables(spark, folder, "loans", "payments", "delinquencies")
    return V.loan_history(loans, payments, delinquencies)


def monthly_balances(spark: SparkSession, folder: str, out_dir: str | None = None,
                     closing: str = "max") -> DataFrame:
    """Materialise monthly balances as a table partitioned by month and return it."""
    loans, payments = tables(spark, folder, "loans", "payments")
    result = V.monthly_balances(loans, payments, closing=closing)
    out_dir = out_dir or new_run_dir(spark, "monthly_balances")
    write_table(result, out_dir, "monthly_balances", partition_by=["month"])
    # The declared schema also reads a table of no rows, which has no partition to infer one from.
    stored = spark.read.schema(result.schema).parquet(table_path(out_dir, "monthly_balances"))
    return stored.select("loan_id", F.col("month").cast("date").alias("month"),
                         "total_paid_in_month", "closing_balance")


def monthly_balances_closing_last(spark: SparkSession, folder: str) -> DataFrame:
    loans, payments = tables(spark, folder, "loans", "payments")
    return V.monthly_balances(loans, payments, closing="last")


def loan_summary(spark: SparkSession, folder: str, out_dir: str | None = None,
                 fanout: bool = True) -> DataFrame:
    """Materialise the loan summary as a table and return it."""
    loans, payments, delinquencies = tables(spark, folder, "loans", "payments", "delinquencies")
    result = V.loan_summary(loans, payments, delinquencies, fanout=fanout)
    out_dir = out_dir or new_run_dir(spark, "loan_summary")
    write_table(result, out_dir, "loan_summary")
    return read_written(spark, out_dir, "loan_summary")


def loan_summary_distinct(spark: SparkSession, folder: str) -> DataFrame:
    loans, payments, delinquencies = tables(spark, folder, "loans", "payments", "delinquencies")
    return V.loan_summary(loans, payments, delinquencies, fanout=False)


def delinquency_flags(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the enriched delinquencies table (30/60/90 flags, first default date)."""
    (delinquencies,) = tables(spark, folder, "delinquencies")
    out_dir = out_dir or new_run_dir(spark, "delinquency_flags")
    write_table(V.delinquency_flags(delinquencies), out_dir, "delinquencies")
    return read_written(spark, out_dir, "delinquencies")


def warehouse(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return dict(zip(WAREHOUSE, tables(spark, folder, *WAREHOUSE)))


def null_violations(spark: SparkSession, folder: str) -> DataFrame:
    return I.null_violations(warehouse(spark, folder))


def enum_violations(spark: SparkSession, folder: str) -> DataFrame:
    return I.enum_violations(warehouse(spark, folder))


def negative_amount_violations(spark: SparkSession, folder: str) -> DataFrame:
    return I.negative_amount_violations(warehouse(spark, folder))


def type_bound_violations(spark: SparkSession, folder: str) -> DataFrame:
    return I.type_bound_violations(warehouse(spark, folder))


def duplicate_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    return I.duplicate_key_violations(warehouse(spark, folder))


def orphan_references(spark: SparkSession, folder: str) -> DataFrame:
    return I.orphan_references(warehouse(spark, folder))


def integrity_report(spark: SparkSession, folder: str) -> DataFrame:
    return I.integrity_report(warehouse(spark, folder))


def portfolio_status_summary(spark: SparkSession, folder: str) -> DataFrame:
    (loans,) = tables(spark, folder, "loans")
    return P.portfolio_status_summary(loans)


def customer_exposure(spark: SparkSession, folder: str) -> DataFrame:
    loans, accounts = tables(spark, folder, "loans", "accounts")
    return P.customer_exposure(loans, accounts)


def top_customers_by_exposure(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    return P.top_customers_by_exposure(customer_exposure(spark, folder), n)


def portfolio_monthly_cashflow(spark: SparkSession, folder: str) -> DataFrame:
    (payments,) = tables(spark, folder, "payments")
    return P.portfolio_monthly_cashflow(payments)


def payment_gaps(spark: SparkSession, folder: str) -> DataFrame:
    (payments,) = tables(spark, folder, "payments")
    return P.payment_gaps(payments)


def vintage_default_rates(spark: SparkSession, folder: str) -> DataFrame:
    loans, delinquencies = tables(spark, folder, "loans", "delinquencies")
    return P.vintage_default_rates(loans, delinquencies)


def roll_rates(spark: SparkSession, folder: str) -> DataFrame:
    (delinquencies,) = tables(spark, folder, "delinquencies")
    return P.roll_rates(delinquencies)


def late_landed_rows(spark: SparkSession, folder: str) -> DataFrame:
    payments, delinquencies = tables(spark, folder, "payments", "delinquencies")
    return P.late_landed_rows(payments, delinquencies)


def latest_credit_report(spark: SparkSession, folder: str) -> DataFrame:
    (credit_history,) = tables(spark, folder, "credit_history")
    return C.latest_credit_report(credit_history)


def credit_at_origination(spark: SparkSession, folder: str) -> DataFrame:
    loans, accounts, credit_history = tables(spark, folder, "loans", "accounts", "credit_history")
    return C.credit_at_origination(loans, accounts, credit_history)


def default_rate_by_score_band(spark: SparkSession, folder: str) -> DataFrame:
    delinquencies, = tables(spark, folder, "delinquencies")
    return C.default_rate_by_score_band(credit_at_origination(spark, folder),
                                        P.loan_labels(delinquencies))


def credit_report_trends(spark: SparkSession, folder: str) -> DataFrame:
    (credit_history,) = tables(spark, folder, "credit_history")
    return C.credit_report_trends(credit_history)


def approx_payment_median_by_month(spark: SparkSession, folder: str,
                                   accuracy: int = 10_000) -> DataFrame:
    """Median payment per month from a bounded-memory quantile sketch."""
    (payments,) = tables(spark, folder, "payments")
    pays = V.distinct_payments(
        payments.filter(F.col("payment_date").isNotNull() & F.col("payment_amount").isNotNull()))
    return (pays.groupBy(payment_month(F.col("payment_date")).alias("month"))
            .agg(F.count(F.lit(1)).alias("n"),
                 F.percentile_approx(F.col("payment_amount").cast("double"), 0.5, accuracy)
                 .alias("median_payment"))
            .orderBy("month"))


def approx_borrowers_by_region(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct borrowers with a loan, per trimmed lower-case region (HyperLogLog++)."""
    customers, accounts, loans = tables(spark, folder, "customers", "accounts", "loans")
    # Distinct accounts first: an account holding many loans reaches the join once.
    borrowers = (loans.select("account_id").distinct()
                 .join(accounts.select("account_id", "customer_id"), "account_id")
                 .join(customers.select("customer_id", region_key(F.col("region")).alias("region_key")),
                       "customer_id"))
    return (borrowers.filter(F.col("region_key").isNotNull())
            .groupBy("region_key")
            .agg(F.greatest(F.approx_count_distinct("customer_id", rsd), F.lit(1))
                 .cast("bigint").alias("n_borrowers"))
            .orderBy("region_key"))


def payments_by_method(spark: SparkSession, folder: str) -> DataFrame:
    """Collections per month and payment channel."""
    (payments,) = tables(spark, folder, "payments")
    return P.payments_by_method(payments)


def default_recoveries(spark: SparkSession, folder: str) -> DataFrame:
    """Cash recovered on loans that ever defaulted, as a share of principal."""
    loans, payments, delinquencies = tables(spark, folder, "loans", "payments", "delinquencies")
    return P.default_recoveries(loans, payments, delinquencies)


def delinquency_cure_rates(spark: SparkSession, folder: str) -> DataFrame:
    """How often delinquent loans return to current at their next observation, per month."""
    (delinquencies,) = tables(spark, folder, "delinquencies")
    return P.delinquency_cure_rates(delinquencies)
