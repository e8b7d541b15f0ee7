"""Loan-book reports: exposure, cash flow, payment gaps, vintages and roll rates.

Payments are the largest table and one revolving loan can own a large share
of them, so every per-loan computation over payments first reduces rows to
(loan, day) or (loan, month) groups. Ordered
computations (gaps between payment days) then run over a loan's distinct
days, whose number is bounded by the calendar rather than by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanrisk.functions.encoders import payment_month
from loanrisk.functions.parsing import utc_date
from loanrisk.operators.analytics import sum_exposure
from loanrisk.operators.sequences import consecutive_pairs, spread
from loanrisk.operators.views import distinct_delinquencies, distinct_payments


def portfolio_status_summary(loans: DataFrame) -> DataFrame:
    """Loan count and exact sums of principal and outstanding balance per stored status."""
    return sum_exposure(loans, "loan_status").orderBy("loan_status")


def customer_exposure(loans: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per borrower (the account's customer_id): loans, principal and outstanding balance.

    Loans are summed per account before the join, so an account holding a
    large share of the loans reaches the join as one row.
    """
    per_account = (loans.groupBy("account_id")
                   .agg(F.count(F.lit(1)).alias("n"),
                        F.sum("principal_amount").alias("p"),
                        F.sum("outstanding_balance").alias("o")))
    return (per_account.join(accounts.select("account_id", "customer_id"), "account_id")
            .groupBy("customer_id")
            .agg(F.sum("n").cast("bigint").alias("n_loans"),
                 F.sum("p").cast("decimal(24,2)").alias("total_principal"),
                 F.sum("o").cast("decimal(24,2)").alias("total_outstanding")))


def top_customers_by_exposure(exposure: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` borrowers with the greatest total principal, ranked without gaps."""
    top = (exposure.filter(F.col("total_principal").isNotNull())
           .orderBy(F.col("total_principal").desc(), F.col("customer_id").asc()).limit(n))
    w = Window.orderBy(F.col("total_principal").desc(), F.col("customer_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "customer_id", "n_loans",
                      "total_principal", "total_outstanding")


def portfolio_monthly_cashflow(payments: DataFrame) -> DataFrame:
    """Cash collected per calendar month, with payment and paying-loan counts.

    Counted per (month, loan) first, then per month: the distinct-loan count
    needs no separate distinct aggregation. Both steps hold a group for nearly
    every payment, so their tasks grow in number with the table.
    """
    rows = payments.count()
    # Copies are identical, so filtering before de-duplication is exact and reaches the scan.
    dated = payments.filter(F.col("payment_date").isNotNull()).select("payment_id", "loan_id", "payment_date", "payment_amount")
    months = distinct_payments(spread(dated, rows, "payment_id")).withColumn("month", payment_month(F.col("payment_date")))
    per_loan = (spread(months.select("month", "loan_id", "payment_amount"), rows, "month", "loan_id")
                .groupBy("month", "loan_id")
                .agg(F.count(F.lit(1)).alias("n"), F.sum("payment_amount").alias("paid")))
    return (per_loan.groupBy("month")
            .agg(F.sum("n").cast("bigint").alias("n_payments"),
                 F.count(F.lit(1)).cast("bigint").alias("n_loans"),
                 F.sum("paid").cast("decimal(24,2)").alias("total_paid"))
            .orderBy("month"))


def payment_gaps(payments: DataFrame) -> DataFrame:
    """Per loan with two or more dated payments: count, first and last day, longest gap.

    Payments collapse to distinct (loan, day) pairs before the ordered step;
    several payments on one day give a gap of 0.
    """
    days = (distinct_payments(payments.filter(F.col("payment_date").isNotNull()))
            .groupBy("loan_id", "payment_date").agg(F.count(F.lit(1)).alias("n")))
    w = Window.partitionBy("loan_id").orderBy("payment_date")
    gaps = days.withColumn("gap", F.datediff("payment_date", F.lag("payment_date").over(w)))
    return (gaps.groupBy("loan_id")
            .agg(F.sum("n").cast("bigint").alias("n_payments"),
                 F.min("payment_date").alias("first_payment_date"),
                 F.max("payment_date").alias("last_payment_date"),
                 F.max("gap").alias("max_day_gap"),
                 F.max("n").alias("max_same_day"))
            .filter(F.col("n_payments") >= 2)
            .select("loan_id", "n_payments", "first_payment_date", "last_payment_date",
                    F.coalesce(F.col("max_day_gap"), F.lit(0)).cast("int").alias("max_gap_days")))


def loan_labels(delinquencies: DataFrame) -> DataFrame:
    """Per loan: whether it has a labelled observation and whether any shows default.

    Both facts are unaffected by re-sent copies, so no de-duplication is needed.
    """
    return (delinquencies.groupBy("loan_id")
            .agg(F.count("default_flag").alias("n_flags"),
                 F.max(F.col("default_flag").cast("int")).alias("defaulted"))
            .filter(F.col("n_flags") > 0)
            .select("loan_id", "defaulted"))


def vintage_default_rates(loans: DataFrame, delinquencies: DataFrame) -> DataFrame:
    """Share of labelled loans that ever defaulted, per origination-month cohort."""
    return (loans.filter(F.col("origination_date").isNotNull())
            .select("loan_id", payment_month(F.col("origination_date")).alias("cohort_month"))
            .join(loan_labels(delinquencies), "loan_id")
            .groupBy("cohort_month")
            .agg(F.count(F.lit(1)).alias("n_loans"), F.sum("defaulted").cast("bigint").alias("n_defaulted"))
            .select("cohort_month", "n_loans", "n_defaulted",
                    (F.col("n_defaulted") / F.col("n_loans")).alias("default_rate"))
            .orderBy("cohort_month"))


ROLL_BUCKETS = ((0, "current"), (30, "30"), (60, "60"), (90, "90+"))


def _dpd_bucket(dpd):
    out = F.lit(None).cast("string")
    for lower, name in ROLL_BUCKETS:
        out = F.when(dpd >= lower, F.lit(name)).otherwise(out)
    return out


def roll_rates(delinquencies: DataFrame) -> DataFrame:
    """Transitions between delinquency buckets from one observation of a loan to the next.

    Observations are ordered by (as_of_date, delinquency_id) within a loan;
    the share is the transition count over all transitions leaving the
    same bucket. Pairs are found per day and across days
    (:func:`consecutive_pairs`), so a loan with a very long history does not
    occupy a single task.
    """
    obs = (distinct_delinquencies(delinquencies)
           .filter(F.col("days_past_due").isNotNull() & (F.col("days_past_due") >= 0))
           .select("loan_id", "as_of_date", "delinquency_id",
                   _dpd_bucket(F.col("days_past_due")).alias("bucket")))
    moves = (consecutive_pairs(obs, "loan_id", "as_of_date", ["delinquency_id"], "bucket")
             .groupBy(F.col("prev").alias("from_bucket"), F.col("cur").alias("to_bucket"))
             .agg(F.count(F.lit(1)).alias("n_transitions")))
    leaving = moves.groupBy("from_bucket").agg(F.sum("n_transitions").alias("__out"))
    # At most 4 x 4 bucket pairs: the join below is between two tiny aggregates.
    return (moves.join(leaving, "from_bucket")
            .select("from_bucket", "to_bucket", "n_transitions",
                    (F.col("n_transitions") / F.col("__out")).alias("share")))


def late_landed_rows(payments: DataFrame, delinquencies: DataFrame, max_days: int = 30) -> DataFrame:
    """Rows that landed more than ``max_days`` after the business date they describe."""
    def late(df: DataFrame, table: str, key: str, business: str) -> DataFrame:
        days = F.datediff(utc_date(F.col("created_at")), F.col(business))
        # Copies are identical: filter first (the filter reaches the scan), then drop copies.
        return (df.filter(F.col(business).isNotNull() & (days > max_days))
                .dropDuplicates([key])
                .select(F.lit(table).alias("table_name"), F.col(key).alias("row_key"),
                        F.col(business).alias("business_date"), F.col("created_at").alias("landed_at"),
                        days.cast("int").alias("days_late")))
    return (late(payments, "payments", "payment_id", "payment_date")
            .unionByName(late(delinquencies, "delinquencies", "delinquency_id", "as_of_date")))


def payments_by_method(payments: DataFrame) -> DataFrame:
    """Cash collected per calendar month and payment method (as stored), with counts."""
    pays = distinct_payments(payments.filter(F.col("payment_date").isNotNull()))
    return (pays.groupBy(payment_month(F.col("payment_date")).alias("month"), "payment_method")
            .agg(F.count(F.lit(1)).alias("n_payments"),
                 F.sum("payment_amount").cast("decimal(24,2)").alias("total_paid"))
            .orderBy("month", "payment_method"))


def default_recoveries(loans: DataFrame, payments: DataFrame, delinquencies: DataFrame) -> DataFrame:
    """For every loan that ever defaulted: principal, cash collected and the recovery rate.

    total_paid sums the loan's distinct payments (reversals subtract; 0 when
    there are none); recovery_rate = total_paid / principal, NULL when the
    principal is missing or zero.
    """
    defaulted = (delinquencies.filter(F.col("default_flag")).select("loan_id").distinct())
    paid = (distinct_payments(payments.join(defaulted, "loan_id", "left_semi")).groupBy("loan_id")
            .agg(F.sum("payment_amount").alias("paid")))
    total = F.coalesce(F.col("paid"), F.lit(0)).cast("decimal(24,2)")
    principal = F.col("principal_amount")
    return (loans.select("loan_id", "principal_amount").join(defaulted, "loan_id", "left_semi")
            .join(paid, "loan_id", "left")
            .select("loan_id", "principal_amount", total.alias("total_paid"),
                    F.when(principal != 0, total.cast("double") / principal.cast("double"))
                    .alias("recovery_rate")))


def delinquency_cure_rates(delinquencies: DataFrame) -> DataFrame:
    """Per month of the later observation: delinquent-to-next transitions and the share cured.

    A transition starts in a delinquent bucket ('30', '60' or '90+') and is
    cured when the loan's next observation (by as_of_date, then
    delinquency_id) is 'current' (under 30 days past due).
    """
    obs = (distinct_delinquencies(delinquencies)
           .filter(F.col("days_past_due").isNotNull() & (F.col("days_past_due") >= 0))
           .select("loan_id", "as_of_date", "delinquency_id",
                   F.struct(_dpd_bucket(F.col("days_past_due")).alias("bucket"),
                            F.col("as_of_date").alias("day")).alias("obs")))
    moves = (consecutive_pairs(obs, "loan_id", "as_of_date", ["delinquency_id"], "obs")
             .filter(F.col("prev.bucket") != "current"))
    return (moves.groupBy(payment_month(F.col("cur.day")).alias("month"))
            .agg(F.count(F.lit(1)).alias("n_delinquent"),
                 F.count(F.when(F.col("cur.bucket") == "current", 1)).alias("n_cured"))
            .select("month", "n_delinquent", "n_cured",
                    (F.col("n_cured") / F.col("n_delinquent")).alias("cure_rate"))
            .orderBy("month"))
