"""Linked views over the warehouse tables: the analysis frame and loan histories.

Re-sent copies share their key in payments and delinquencies, so those tables
are de-duplicated on the key first (an aggregation with a map-side combine,
so even a huge group of copies collapses before the shuffle). Children of
unknown loans are dropped by the joins.

Per-loan aggregates are computed on the child tables *before* they are joined
to loans: a hot loan (one revolving loan can own a tenth of all payments)
is reduced by partial aggregation instead of being shuffled row by row into a
single join task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanrisk.functions.encoders import payment_month

ANALYSIS_COLUMNS = ("loan_id", "delinquency_id", "job", "gender", "birth_date",
                    "principal_amount", "term_months", "product_type", "default_flag")


def distinct_payments(payments: DataFrame) -> DataFrame:
    """Payments with re-sent copies (same payment_id) counted once."""
    return payments.dropDuplicates(["payment_id"])


def distinct_delinquencies(delinquencies: DataFrame) -> DataFrame:
    """Delinquency observations with re-sent copies counted once."""
    return delinquencies.dropDuplicates(["delinquency_id"])


def analysis_frame(loans: DataFrame, accounts: DataFrame, customers: DataFrame,
                   delinquencies: DataFrame, extra_customer_columns: tuple[str, ...] = ()
                   ) -> DataFrame:
    """One row per delinquency observation of a loan whose account and customer exist.

    Inner joins loans→accounts→customers and loans→delinquencies. Values are
    carried as stored. ``extra_customer_columns`` adds customer columns (such
    as region) for analyses that need them.
    """
    obs = distinct_delinquencies(delinquencies).select("delinquency_id", "loan_id", "default_flag")
    people = customers.select("customer_id", "job", "gender", "birth_date", *extra_customer_columns)
    return (loans.select("loan_id", "account_id", "principal_amount", "term_months", "product_type")
            .join(accounts.select("account_id", "customer_id"), "account_id")
            .join(people, "customer_id")
            .join(obs, "loan_id")
            .select(*ANALYSIS_COLUMNS, *extra_customer_columns))


def loan_payments(loans: DataFrame, payments: DataFrame) -> DataFrame:
    """Every loan with each of its payments; a loan without payments keeps one NULL row.

    Written as an inner join with payments on the streaming side plus the
    unpaid loans, rather than loans LEFT JOIN payments: adaptive execution
    can split a hot loan's payments across tasks in an inner join, but not
    on the outer side of a left join.
    """
    pays = distinct_payments(payments).select(
        "payment_id", "loan_id", "payment_date", "payment_amount", "balance_after")
    book = loans.select("loan_id", "principal_amount")
    paid = pays.join(book, "loan_id")
    unpaid = (book.join(pays.select("loan_id").distinct(), "loan_id", "left_anti")
              .select("loan_id", "principal_amount", *[F.lit(None).cast(pays.schema[c].dataType).alias(c)
                                                       for c in ("payment_id", "payment_date",
                                                                 "payment_amount", "balance_after")]))
    cols = ("loan_id", "principal_amount", "payment_id", "payment_date", "payment_amount", "balance_after")
    return paid.select(*cols).unionByName(unpaid.select(*cols))


def loan_history(loans: DataFrame, payments: DataFrame, delinquencies: DataFrame) -> DataFrame:
    """Every loan with all (payment, observation) combinations of its history.

    This is the view's own definition: a loan with p payments and d
    observations yields p x d rows. It is kept for parity; aggregates over a
    loan's history use :func:`loan_summary`, which never builds the product.
    """
    ids = loans.select("loan_id").distinct()
    pays = distinct_payments(payments.join(ids, "loan_id", "left_semi")).select(
        "loan_id", "payment_id", "payment_date", "payment_amount")
    obs = distinct_delinquencies(delinquencies.join(ids, "loan_id", "left_semi")).select(
        "loan_id", "delinquency_id", "as_of_date", "days_past_due", "default_flag")
    # Payments and observations are joined directly, so adaptive execution can split a busy loan's
    # product over tasks; loans that lack either side are added.
    paid, observed = pays.select("loan_id").distinct(), obs.select("loan_id").distinct()
    parts = (pays.join(obs, "loan_id"), pays.join(observed, "loan_id", "left_anti"), obs.join(paid, "loan_id", "left_anti"),
             ids.join(paid, "loan_id", "left_anti").join(observed, "loan_id", "left_anti"))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).select(
        "loan_id", "payment_id", "payment_date", "payment_amount",
        "delinquency_id", "as_of_date", "days_past_due", "default_flag")


def monthly_balances(loans: DataFrame, payments: DataFrame, closing: str = "max") -> DataFrame:
    """Per loan and payment month: total paid and closing balance.

    ``closing='max'`` takes the month's highest balance after payment (the
    view's definition); ``closing='last'`` takes the balance of the month's
    last payment (greatest payment_date, then greatest payment_id). Payments
    with no date form the loan's NULL-month row; a loan with no payments gives
    one row of NULLs. Payments are aggregated per (loan, month) before the join.
    """
    if closing not in ("max", "last"):
        raise ValueError("closing must be 'max' or 'last'")
    pays = distinct_payments(payments).withColumn("month", payment_month(F.col("payment_date")))
    if closing == "max":
        closing_col = F.max("balance_after")
    else:
        closing_col = F.max_by("balance_after", F.struct("payment_date", "payment_id"))
    per_month = (pays.groupBy("loan_id", "month")
                 .agg(F.sum("payment_amount").cast("decimal(24,2)").alias("total_paid_in_month"),
                      closing_col.cast("decimal(14,2)").alias("closing_balance")))
    return (loans.select("loan_id")
            .join(per_month, "loan_id", "left")
            .select("loan_id", "month", "total_paid_in_month", "closing_balance"))


def loan_summary(loans: DataFrame, payments: DataFrame, delinquencies: DataFrame,
                 fanout: bool = True) -> DataFrame:
    """Per loan: its terms, payment count, worst days past due, ever defaulted.

    With ``fanout=True`` the payment count is multiplied by the number of the
    loan's delinquency rows (at least 1), as counting the rows of the joined
    payments and observations does; ``fanout=False`` gives the true count.
    Children are aggregated per loan first, then joined, so no product is built.
    """
    pays = (distinct_payments(payments).groupBy("loan_id")
            .agg(F.count("payment_date").alias("n_dated_payments")))
    obs = (distinct_delinquencies(delinquencies).groupBy("loan_id")
           .agg(F.count(F.lit(1)).alias("n_observations"),
                F.max("days_past_due").alias("max_days_past_due"),
                F.max(F.col("default_flag").cast("int")).alias("ever_defaulted")))
    n_pay = F.coalesce(F.col("n_dated_payments"), F.lit(0)).cast("bigint")
    if fanout:
        n_pay = n_pay * F.greatest(F.coalesce(F.col("n_observations"), F.lit(0)), F.lit(1))
    return (loans.select("loan_id", "account_id", "origination_date", "principal_amount",
                         "outstanding_balance", "term_months", "interest_rate")
            .join(pays, "loan_id", "left")
            .join(obs, "loan_id", "left")
            .select("loan_id", "account_id", "origination_date", "principal_amount",
                    "outstanding_balance", "term_months", "interest_rate",
                    n_pay.cast("bigint").alias("n_payments"),
                    F.col("max_days_past_due").cast("int").alias("max_days_past_due"),
                    F.col("ever_defaulted").cast("int").alias("ever_defaulted")))


def delinquency_flags(delinquencies: DataFrame) -> DataFrame:
    """30/60/90-day flags per observation and each loan's first default date."""
    obs = distinct_delinquencies(delinquencies)
    # The earliest date is unaffected by copies, so it is taken from the raw rows.
    first_default = (delinquencies.filter(F.col("default_flag"))
                     .groupBy("loan_id").agg(F.min("as_of_date").alias("default_date")))
    dpd = F.col("days_past_due")
    return (obs.join(first_default, "loan_id", "left")
            .select("delinquency_id", "loan_id", "as_of_date", "days_past_due",
                    (dpd >= 30).alias("d30"), (dpd >= 60).alias("d60"), (dpd >= 90).alias("d90"),
                    "default_flag", "default_date"))
