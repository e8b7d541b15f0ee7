"""Streaming jobs over tables that arrive as Parquet files.

Each job reads its feed with ``readStream`` (files in arrival order), keeps
progress in a checkpoint under its output folder and writes every
micro-batch through :mod:`loanrisk.streaming.sinks`, so a stop and restart
neither loses nor repeats rows. A job processes what is available and stops;
run it again with the same ``out_dir`` to continue where it left off, or
schedule it repeatedly.

State that must survive across micro-batches (ids already seen, the latest
change per loan, running monthly totals) is kept in Spark's state store and
checkpointed with the offsets.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.functions.encoders import payment_month
from loanrisk.operators import mutations as MU
from loanrisk.operators.landing import failed_rules
from loanrisk.operators.requests import distinct_requests, validate_requests
from loanrisk.plans.common import tables
from loanrisk.schemas import schema_of
from loanrisk.session import new_run_dir
from loanrisk.sources.tables import publish, read_written, write_table
from loanrisk.streaming.sinks import current_table, read_batches, run_until_caught_up, write_batch


def feed(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of table ``name`` under ``folder``: a single ``<name>.parquet`` file or a
    ``<name>.parquet`` folder whose files arrive over time (the glob matches both)."""
    reader = spark.readStream.schema(schema_of(name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parquet*")


def feed_dir(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of table ``name`` delivered as many Parquet files in the folder ``path``."""
    reader = spark.readStream.schema(schema_of(name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


# ---------------------------------------------------------------- scoring

def run_score_requests(spark: SparkSession, requests: DataFrame, model_dir: str, out_dir: str,
                       every: str | None = None):
    """Score a request stream with the saved model (loaded once for the run).

    With ``every`` the query keeps running and is returned.
    """
    from loanrisk.plans.model import load_scorer, score_requests
    scorer = load_scorer(spark, model_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = validate_requests(batch).persist()
        write_batch(checked.filter(~F.col("valid")).select("request_id", "received_at", "reason"),
                    f"{out_dir}/rejected_requests", batch_id)
        write_batch(score_requests(scorer, checked.filter(F.col("valid"))),
                    f"{out_dir}/scored_requests", batch_id)
        checked.unpersist()

    # Copies of a delivery are dropped across micro-batches; the state store
    # remembers the (request_id, received_at) pairs already seen.
    return run_until_caught_up(distinct_requests(requests), handle, f"{out_dir}/_checkpoint", every=every)


def score_requests_stream(spark: SparkSession, folder: str, model_dir: str | None = None,
                          out_dir: str | None = None) -> DataFrame:
    """Score requests as they arrive; returns all scored rows so far."""
    from loanrisk.plans.model import saved_model
    model_dir = model_dir or saved_model(spark, folder)
    out_dir = out_dir or new_run_dir(spark, "score_requests_stream")
    run_score_requests(spark, feed(spark, folder, "score_requests"), model_dir, out_dir)
    return read_batches(spark, f"{out_dir}/scored_requests",
                        "request_id bigint, received_at timestamp, prediction_label int, "
                        "probability_default double, decision string, probability_pct double").drop("batch_id")


# ---------------------------------------------------------------- payment landing

def run_land_payments(spark: SparkSession, payments: DataFrame, loans: DataFrame, out_dir: str,
                      every: str | None = None):
    """Land a payments stream: a payment_id is stored once, whenever its copies arrive."""
    cols = payments.columns
    fresh = payments.dropDuplicates(["payment_id"])
    known = loans.select(F.col("loan_id").alias("__loan")).distinct()
    checked = (fresh.join(known, fresh["loan_id"] == F.col("__loan"), "left")
               .withColumn("reasons", failed_rules(F.col("__loan").isNotNull())).drop("__loan"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_batch(batch.filter(F.size("reasons") == 0).select(*cols)
                    .withColumn("payment_month", payment_month(F.col("payment_date"))),
                    f"{out_dir}/payments", batch_id)
        write_batch(batch.filter(F.size("reasons") > 0), f"{out_dir}/quarantined_payments", batch_id)
        batch.unpersist()

    return run_until_caught_up(checked, handle, f"{out_dir}/_checkpoint", every=every)


def land_payments_stream(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    (loans,) = tables(spark, folder, "loans")
    out_dir = out_dir or new_run_dir(spark, "land_payments_stream")
    run_land_payments(spark, feed(spark, folder, "payments"), loans, out_dir)
    landed = read_batches(spark, f"{out_dir}/payments",
                          "payment_id bigint, loan_id bigint, payment_date date, payment_amount decimal(14,2), "
                          "payment_method string, balance_after decimal(14,2), created_at timestamp, "
                          "payment_month date")
    return landed.drop("batch_id", "payment_month")


# ---------------------------------------------------------------- change merge

_LATEST_SCHEMA = ("loan_id bigint, op string, changed_at timestamp, change_id bigint, loan_status string, "
                  "outstanding_balance decimal(14,2), interest_rate decimal(7,4), "
                  "last_payment_date date, next_payment_due_date date")


def run_loan_changes(spark: SparkSession, changes: DataFrame, loans: DataFrame, out_dir: str,
                     every: str | None = None):
    """Keep the latest counted change per loan in the state store; log rejected changes.

    With ``every`` both queries keep running and are returned as a pair.
    """
    classified = MU.classify_changes(changes, loans)
    counted = classified.filter(F.col("reason").isNull()).drop("reason")
    latest = MU.latest_changes(counted)

    def handle_latest(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out_dir}/latest_changes", batch_id)

    def handle_rejected(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out_dir}/rejected_changes", batch_id)

    first = run_until_caught_up(latest, handle_latest, f"{out_dir}/_checkpoint_latest",
                                output_mode="update", every=every)
    second = run_until_caught_up(classified.filter(F.col("reason").isNotNull()), handle_rejected,
                                 f"{out_dir}/_checkpoint_rejected", every=every)
    return (first, second) if every else None


def current_loans(spark: SparkSession, loans: DataFrame, out_dir: str, now: dt.datetime) -> DataFrame:
    """The loans table with every change applied so far."""
    latest = current_table(spark, f"{out_dir}/latest_changes", _LATEST_SCHEMA, ["loan_id"])
    return MU.merge_latest(loans, latest, now)


def apply_loan_changes_stream(spark: SparkSession, folder: str, now: dt.datetime | None = None,
                              out_dir: str | None = None) -> DataFrame:
    from loanrisk.plans.mutations import DEFAULT_NOW
    now = now or DEFAULT_NOW
    (loans,) = tables(spark, folder, "loans")
    # The merged loans are written as a new complete version under ``loans``.
    out_dir = out_dir or new_run_dir(spark, "loan_changes_stream")
    run_loan_changes(spark, feed(spark, folder, "loan_changes"), loans, out_dir)
    version = f"{out_dir}/loans/{uuid.uuid4().hex}"
    write_table(current_loans(spark, loans, out_dir, now), version, "loans")
    publish(spark, version)
    return read_written(spark, version, "loans")


# ---------------------------------------------------------------- delinquency alerts

_ALERT_SCHEMA = "loan_id bigint, first_alert_date date, days_past_due int, n_alert_rows bigint"


def alerts(observations: DataFrame, threshold: int = 90) -> DataFrame:
    """Per loan with an observation at or over ``threshold`` days: first date, its worst dpd, count."""
    # Filtered first, so the state remembers only the ids of late observations.
    hits = observations.filter(F.col("days_past_due") >= threshold).dropDuplicates(["delinquency_id"])
    first = F.min(F.struct(F.col("as_of_date"), (-F.col("days_past_due")).alias("neg_dpd")))
    return (hits.groupBy("loan_id").agg(first.alias("f"), F.count(F.lit(1)).alias("n_alert_rows"))
            .select("loan_id", F.col("f.as_of_date").alias("first_alert_date"),
                    (-F.col("f.neg_dpd")).cast("int").alias("days_past_due"),
                    F.col("n_alert_rows").cast("bigint").alias("n_alert_rows")))


def run_delinquency_alerts(spark: SparkSession, observations: DataFrame, out_dir: str,
                           every: str | None = None):
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out_dir}/alerts", batch_id)
    return run_until_caught_up(alerts(observations), handle, f"{out_dir}/_checkpoint",
                               output_mode="update", every=every)


def delinquency_alerts_stream(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or new_run_dir(spark, "delinquency_alerts_stream")
    run_delinquency_alerts(spark, feed(spark, folder, "delinquencies"), out_dir)
    return current_table(spark, f"{out_dir}/alerts", _ALERT_SCHEMA, ["loan_id"])


# ---------------------------------------------------------------- monthly balances

_BALANCE_SCHEMA = ("loan_id bigint, month date, total_paid_in_month decimal(24,2), "
                   "closing_balance decimal(14,2)")


def balances(payments: DataFrame, loans: DataFrame) -> DataFrame:
    """Running per-(loan, month) totals and highest balances of landed payments."""
    known = loans.select("loan_id").distinct()
    return (payments.filter(F.col("payment_date").isNotNull()).dropDuplicates(["payment_id"])
            .join(known, "loan_id")
            .groupBy("loan_id", payment_month(F.col("payment_date")).alias("month"))
            .agg(F.sum("payment_amount").cast("decimal(24,2)").alias("total_paid_in_month"),
                 F.max("balance_after").cast("decimal(14,2)").alias("closing_balance")))


def run_monthly_balances(spark: SparkSession, payments: DataFrame, loans: DataFrame, out_dir: str,
                         every: str | None = None):
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out_dir}/monthly_balances", batch_id)
    return run_until_caught_up(balances(payments, loans), handle, f"{out_dir}/_checkpoint",
                               output_mode="update", every=every)


def monthly_balances_stream(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    (loans,) = tables(spark, folder, "loans")
    out_dir = out_dir or new_run_dir(spark, "monthly_balances_stream")
    run_monthly_balances(spark, feed(spark, folder, "payments"), loans, out_dir)
    return current_table(spark, f"{out_dir}/monthly_balances", _BALANCE_SCHEMA, ["loan_id", "month"])
