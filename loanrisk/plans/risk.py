"""Credit-risk jobs over a folder of tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.operators import bad_years
from loanrisk.operators import decisions as D
from loanrisk.operators import portfolio as P
from loanrisk.operators import risk as R
from loanrisk.operators import settlement as S
from loanrisk.operators.sequences import numbered
from loanrisk.plans.common import AS_OF, tables
from loanrisk.plans.mutations import DEFAULT_NOW
from loanrisk.plans.portfolio import credit_at_origination
from loanrisk.schemas import DELINQUENCIES
from loanrisk.session import materialise, new_run_dir
from loanrisk.sources.tables import append_new, publish, read_if_there, read_written, table_path, write_table


def _stored_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predictions with the id types that the stored table has."""
    return spark.read.parquet(table_path(folder, "predictions"))


def credit_utilisation_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Default rate of loans by the revolving utilisation in the borrower's bureau report at origination."""
    (delinquencies,) = tables(spark, folder, "delinquencies")
    return R.credit_utilisation_bands(credit_at_origination(spark, folder), P.loan_labels(delinquencies))


def exposure_at_default(spark: SparkSession, folder: str) -> DataFrame:
    """What was still owed when loans defaulted, per product type and month of origination."""
    return R.exposure_at_default(R.defaulted_exposures(*tables(spark, folder, "loans", "delinquencies", "payments")))


def expected_loan_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Expected loss of every loan from its latest prediction and its product's past defaults."""
    loans, delinquencies, payments = tables(spark, folder, "loans", "delinquencies", "payments")
    exposures = materialise(R.defaulted_exposures(loans, delinquencies, payments), "exposures")
    return R.expected_losses(loans, _stored_predictions(spark, folder), exposures)


def simulate_portfolio_losses(spark: SparkSession, folder: str) -> DataFrame:
    """How large the whole book's default losses get in bad years, beyond the expected loss."""
    return bad_years.portfolio_losses(materialise(expected_loan_losses(spark, folder), "expected_losses"))


def backtest_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Stored predictions against what happened later, per model run and probability band."""
    (delinquencies,) = tables(spark, folder, "delinquencies")
    return R.backtest(_stored_predictions(spark, folder), delinquencies)


def decision_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Per model run, the probability threshold that would have brought the best gain less loss."""
    delinquencies, loans = tables(spark, folder, "delinquencies", "loans")
    return R.best_thresholds(_stored_predictions(spark, folder), delinquencies, loans)


def default_survival_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Share of loans still without default by days since origination, per product."""
    return R.default_survival(*tables(spark, folder, "loans", "delinquencies"))


def age_loan_book(spark: SparkSession, folder: str, as_of: dt.date = AS_OF, out_dir: str | None = None) -> DataFrame:
    """Arrears and days past due of every loan, also appended as observations to ``out_dir``'s delinquencies.

    New observations are numbered above all ids in use; a loan already observed
    by this job at ``as_of`` is not added again.
    """
    loans, schedule, payments, known = tables(spark, folder, "loans", "payment_schedule", "payments", "delinquencies")
    aged = materialise(R.age_loans(loans, schedule, payments, as_of), "aged_loans")
    out_dir = out_dir or new_run_dir(spark, "aged_book")
    added = read_if_there(spark, table_path(out_dir, "delinquencies"), schema=DELINQUENCIES)
    ids = known.select("delinquency_id") if added is None else known.select("delinquency_id").union(added.select("delinquency_id"))
    last = ids.agg(F.max("delinquency_id")).first()[0] or 0
    observed = numbered(aged, ["loan_id"], "number").select(
        (F.lit(last + 1) + F.col("number")).alias("delinquency_id"), "loan_id", F.lit(as_of).alias("as_of_date"), "days_past_due",
        "default_flag", F.current_timestamp().alias("created_at")).select(*DELINQUENCIES.fieldNames())
    append_new(spark, observed, out_dir, "delinquencies", ("loan_id", "as_of_date"))
    return aged


def calibrate_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Stored default probabilities made to match the defaults that followed, per model run."""
    (delinquencies,) = tables(spark, folder, "delinquencies")
    return D.calibrate(_stored_predictions(spark, folder), delinquencies)


def decision_parity(spark: SparkSession, folder: str) -> DataFrame:
    """Approvals compared between genders and between age bands, per model run."""
    return D.decision_parity(_stored_predictions(spark, folder), *tables(spark, folder, "loans", "accounts", "customers", "delinquencies"))


def settle_instalments(spark: SparkSession, folder: str, as_of: dt.date = AS_OF, now: dt.datetime = DEFAULT_NOW,
                       out_dir: str | None = None) -> DataFrame:
    """What is paid of every instalment, since when and how late; loans are written anew with their payment dates."""
    loans, schedule, payments = tables(spark, folder, "loans", "payment_schedule", "payments")
    levels = materialise(S.payment_levels(payments, as_of), "payment_levels")
    out_dir = out_dir or new_run_dir(spark, "settled_instalments")
    write_table(S.settle(loans, schedule, levels, as_of), out_dir, "settled_instalments")
    settled = read_written(spark, out_dir, "settled_instalments")
    write_table(S.with_payment_dates(loans, settled, levels, now), out_dir, "loans")
    publish(spark, out_dir)
    return settled
