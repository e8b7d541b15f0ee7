"""What stored predictions were worth: calibrated probabilities, and approvals compared between groups of borrowers."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanrisk.functions.encoders import age_band
from loanrisk.operators.risk import last_observed, later_outcome

GENDERS = ("male", "female", "other")


def _rising_fit(steps: pd.DataFrame) -> pd.DataFrame:
    """The least-squares non-decreasing default rate at each of a run's probabilities, linear between judged ones."""
    steps = steps.sort_values("probability")
    judged = steps[steps["n"] > 0]
    blocks: list[tuple[int, int, int]] = []  # defaults, predictions, probabilities; their default rates rise
    for defaults, n in zip(judged["defaults"].astype(int).tolist(), judged["n"].tolist()):
        width = 1
        while blocks and blocks[-1][0] * n >= defaults * blocks[-1][1]:
            last = blocks.pop()
            defaults, n, width = defaults + last[0], n + last[1], width + last[2]
        blocks.append((defaults, n, width))
    fitted = np.full(len(steps), np.nan)
    if blocks:
        rates = np.repeat([defaults / n for defaults, n, _ in blocks], [width for *_, width in blocks])
        between = np.interp(steps["probability"].astype(float), judged["probability"].astype(float), rates)
        fitted = np.minimum.accumulate(between[::-1])[::-1]  # rounding must not lift a value above the next one
    return steps[["run_id", "probability"]].assign(calibrated_probability=fitted)


def calibrate(predictions: DataFrame, delinquencies: DataFrame) -> DataFrame:
    """Stored probabilities with the default rate that followed them, by isotonic regression per model run.

    Probabilities have four decimals, so a run is fitted on 10,001 rows at
    most, however many predictions it has. NULL for runs without an outcome.
    """
    kept = (predictions.select("prediction_id", "run_id", "loan_id", "snapshot_date", "probability").distinct()
            .filter(F.col("run_id").isNotNull() & F.col("probability").between(0, 1)))
    steps = (kept.join(last_observed(delinquencies), "loan_id", "left").withColumn("outcome", later_outcome())
             .groupBy("run_id", "probability").agg(F.count("outcome").alias("n"), F.coalesce(F.sum("outcome"), F.lit(0)).alias("defaults")))
    types = {f.name: f.dataType.simpleString() for f in kept.schema}
    fitted = steps.groupBy("run_id").applyInPandas(
        _rising_fit, f"run_id {types['run_id']}, probability {types['probability']}, calibrated_probability double")
    return kept.join(fitted, ["run_id", "probability"]).select(
        "prediction_id", "run_id", "loan_id", "probability", "calibrated_probability")


def decision_parity(predictions: DataFrame, loans: DataFrame, accounts: DataFrame, customers: DataFrame,
                    delinquencies: DataFrame) -> DataFrame:
    """Approval rates by gender and by age band, per model run, over all borrowers and over those who repaid."""
    decided = (predictions.select("prediction_id", "run_id", "loan_id", "snapshot_date", "predicted_label").distinct()
               .filter("run_id is not null and predicted_label is not null"))
    borrowers = (loans.select("loan_id", "account_id").join(accounts.select("account_id", "customer_id"), "account_id")
                 .join(customers.select("customer_id", "gender", "birth_date"), "customer_id"))
    unknown = F.lit("unknown")
    gender = F.when(F.col("gender").isin(*GENDERS), F.col("gender")).otherwise(unknown)
    _, band = age_band(F.year("snapshot_date") - F.year("birth_date"))
    approved, repaid = ~F.col("predicted_label"), later_outcome() == 0
    counts = {"n_decisions": F.lit(True), "n_approved": approved, "n_repaid": repaid, "n_repaid_approved": repaid & approved}
    # Counted per pair of groups first: few rows are left to be counted by either of them.
    pairs = (decided.join(borrowers, "loan_id").join(last_observed(delinquencies), "loan_id", "left")
             .groupBy("run_id", gender.alias("gender"), F.coalesce(band, unknown).alias("age_band"))
             .agg(*(F.count_if(condition).alias(name) for name, condition in counts.items())))
    groups = (pairs.unpivot(["run_id", *counts], ["gender", "age_band"], "attribute", "group_value")
              .groupBy("run_id", "attribute", "group_value").agg(*(F.sum(name).alias(name) for name in counts)))
    rated = groups.withColumn("approval_rate", F.col("n_approved") / F.col("n_decisions"))
    greatest = F.max("approval_rate").over(Window.partitionBy("run_id", "attribute"))
    return rated.select("run_id", "attribute", "group_value", "n_decisions", "approval_rate",
                        F.try_divide("approval_rate", greatest).alias("relative_rate"), "n_repaid",
                        F.try_divide("n_repaid_approved", "n_repaid").alias("repaid_approval_rate"))
