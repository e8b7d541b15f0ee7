"""Credit risk of the book: exposure at default, expected losses, ageing, and checks of stored predictions.

Child tables are reduced to one row per loan before they are joined, so a loan
with very many payments or observations is summed map-side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TOTAL = "decimal(24,2)"
#: Order, label and lower bound of the bands of revolving utilisation; each ends where the next begins.
UTILISATION_BANDS = ((1, "0-25%", 0), (2, "25-50%", 0.25), (3, "50-75%", 0.5), (4, "75-100%", 0.75))
DEFAULT_DAYS = 90


def utilisation_band(utilisation: Column) -> tuple[Column, Column]:
    """(order, label): full use, 1, is still in band 4; above it 'over 100%'; 'unknown' for NULL and negative values."""
    order, label = F.lit(0), F.lit("unknown")
    for band, name, low in UTILISATION_BANDS:
        order, label = (F.when(utilisation >= low, new).otherwise(old) for new, old in ((band, order), (name, label)))
    return F.when(utilisation > 1, 5).otherwise(order).cast("int"), F.when(utilisation > 1, "over 100%").otherwise(label)


def credit_utilisation_bands(origination: DataFrame, labels: DataFrame) -> DataFrame:
    """Default rate of labelled loans per band of the borrower's revolving utilisation at origination."""
    order, label = utilisation_band(F.col("revolving_utilization"))
    return (origination.select("loan_id", order.alias("band_order"), label.alias("utilisation_band")).join(labels, "loan_id")
            .groupBy("band_order", "utilisation_band")
            .agg(F.count(F.lit(1)).alias("n_loans"), F.avg("defaulted").alias("default_rate")).orderBy("band_order"))


def _payments_once(payments: DataFrame) -> DataFrame:
    return payments.select("payment_id", "loan_id", "payment_date", "payment_amount", "balance_after").distinct()


def defaulted_exposures(loans: DataFrame, delinquencies: DataFrame, payments: DataFrame) -> DataFrame:
    """(loan_id, product_type, cohort_month, exposure, recovered) of every loan that defaulted.

    ``exposure`` is the balance after the latest payment up to the default
    date, or the principal; ``recovered`` what was paid later.
    """
    defaults = (delinquencies.filter("default_flag").groupBy("loan_id").agg(F.min("as_of_date").alias("default_date"))
                .join(loans.select("loan_id", "product_type", "origination_date", "principal_amount"), "loan_id"))
    paid = _payments_once(payments).join(defaults.select("loan_id", "default_date"), "loan_id")
    before = (F.col("payment_date") <= F.col("default_date")) & F.col("balance_after").isNotNull()
    later = F.col("payment_date") > F.col("default_date")
    per_loan = paid.groupBy("loan_id").agg(
        F.max_by("balance_after", F.when(before, F.struct("payment_date", "payment_id"))).alias("balance"),
        F.max(before).alias("known"), F.sum(F.when(later, F.col("payment_amount"))).cast(TOTAL).alias("recovered"))
    return defaults.join(per_loan, "loan_id", "left").select(
        "loan_id", "product_type", F.trunc("origination_date", "month").alias("cohort_month"),
        F.when(F.col("known"), F.col("balance")).otherwise(F.col("principal_amount")).alias("exposure"), "recovered")


def exposure_at_default(exposures: DataFrame) -> DataFrame:
    """Defaulted loans and what was still owed on them, per product type and month of origination."""
    return exposures.groupBy("product_type", "cohort_month").agg(
        F.count(F.lit(1)).alias("n_loans"), F.sum("exposure").cast(TOTAL).alias("total_exposure"))


def predictions_once(predictions: DataFrame) -> DataFrame:
    """Predictions with a date and a probability from 0 to 1; rows repeating their id count once."""
    return (predictions.select("prediction_id", "run_id", "loan_id", "snapshot_date", "probability", "created_at").distinct()
            .filter(F.col("snapshot_date").isNotNull() & F.col("probability").between(0, 1)))


def expected_losses(loans: DataFrame, predictions: DataFrame, exposures: DataFrame) -> DataFrame:
    """Per loan: latest predicted probability x share lost in past defaults of its product x outstanding balance."""
    pd = (predictions_once(predictions).groupBy("loan_id")
          .agg(F.max_by("probability", F.struct("snapshot_date", "created_at", "prediction_id")).alias("pd")))
    recovered, exposed = F.sum(F.coalesce("recovered", F.lit(0))), F.sum("exposure")
    lost = F.least(F.greatest(1 - recovered.cast("double") / exposed.cast("double"), F.lit(0.0)), F.lit(1.0))
    owing = exposures.filter("exposure > 0")
    by_product = owing.groupBy(F.col("product_type").alias("product")).agg(lost.alias("own_lgd"))
    overall = owing.agg(lost.alias("any_lgd"))  # one row
    return (loans.select("loan_id", "product_type", "outstanding_balance").join(pd, "loan_id", "left")
            .join(by_product, F.col("product_type").eqNullSafe(F.col("product")), "left").join(F.broadcast(overall))
            .withColumn("lgd", F.coalesce("own_lgd", "any_lgd"))
            .select("loan_id", "product_type", "outstanding_balance", "pd", "lgd",
                    (F.col("pd").cast("double") * F.col("lgd") * F.col("outstanding_balance").cast("double")).alias("expected_loss")))


def last_observed(delinquencies: DataFrame) -> DataFrame:
    """(loan_id, last_seen, last_default): dates of a loan's last observation with a flag, and of the last default."""
    return delinquencies.filter("default_flag is not null").groupBy("loan_id").agg(
        F.max("as_of_date").alias("last_seen"), F.max(F.when(F.col("default_flag"), F.col("as_of_date"))).alias("last_default"))


def later_outcome() -> Column:
    """1 if an observation after ``snapshot_date`` says that the loan defaulted, 0 if none does, NULL without observations."""
    defaulted = F.coalesce(F.col("last_default") > F.col("snapshot_date"), F.lit(False)).cast("int")
    return F.when(F.col("last_seen") > F.col("snapshot_date"), defaulted)


def judged_predictions(predictions: DataFrame, delinquencies: DataFrame) -> DataFrame:
    """(run_id, loan_id, probability, outcome) of predictions whose loan was observed after them."""
    return (predictions_once(predictions).filter("run_id is not null").join(last_observed(delinquencies), "loan_id")
            .select("run_id", "loan_id", "probability", later_outcome().alias("outcome")).filter("outcome is not null"))


def backtest(predictions: DataFrame, delinquencies: DataFrame) -> DataFrame:
    """Mean predicted probability and actual default rate, per model run and tenth of probability."""
    band = F.least(F.floor(F.col("probability") * 10), F.lit(9)).cast("int")
    return judged_predictions(predictions, delinquencies).groupBy("run_id", band.alias("band")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.col("probability").cast("double")).alias("mean_probability"),
        F.avg("outcome").alias("default_rate"))


def best_thresholds(predictions: DataFrame, delinquencies: DataFrame, loans: DataFrame) -> DataFrame:
    """Per model run, the threshold that would have brought the greatest gain less loss.

    Loans up to the threshold are approved: those without a default count their
    principal as gain, the others as loss. Thresholds are 0 and all predicted
    probabilities; the smallest of equals is taken.
    """
    principal = loans.filter("principal_amount >= 0").select("loan_id", "principal_amount")
    amount, zero = F.col("principal_amount"), F.lit(0).cast(TOTAL)
    # Probabilities have four decimals, so a run has 10,001 rows at most from here on.
    steps = judged_predictions(predictions, delinquencies).join(principal, "loan_id").groupBy("run_id", "probability").agg(
        F.count("outcome").alias("n"), *(F.sum(F.when(F.col("outcome") == i, amount).otherwise(0)).cast(TOTAL).alias(c)
                                         for i, c in enumerate(("gain", "loss"))))
    none_approved = steps.select("run_id").distinct().select(
        "run_id", F.lit(0).cast("decimal(6,4)").alias("probability"), F.lit(0).cast("long").alias("n"), zero.alias("gain"), zero.alias("loss"))
    steps = steps.unionByName(none_approved).groupBy("run_id", "probability").agg(*(F.sum(c).alias(c) for c in ("n", "gain", "loss")))
    up_to = Window.partitionBy("run_id").orderBy("probability")
    sums = steps.select("run_id", F.col("probability").alias("threshold"), *(F.sum(c).over(up_to).alias(c) for c in ("n", "gain", "loss")))
    net = F.col("gain") - F.col("loss")
    best = F.max_by(F.struct("threshold", "n", "gain", "loss"), F.struct(net, -F.col("threshold")))
    at_half = F.max_by(net, F.when(F.col("threshold") <= 0.5, F.col("threshold")))
    return sums.groupBy("run_id").agg(best.alias("best"), F.max("n").alias("n_predictions"), at_half.alias("at_half")).select(
        "run_id", "best.threshold", "n_predictions", F.col("best.n").alias("n_approved"), F.col("best.gain").cast(TOTAL).alias("gain"),
        F.col("best.loss").cast(TOTAL).alias("loss"), F.col("at_half").cast(TOTAL).alias("net_at_half"))


def default_survival(loans: DataFrame, delinquencies: DataFrame) -> DataFrame:
    """Share of loans without default by days since origination, per product (the product-limit estimate).

    A loan counts up to its first default, or else up to its last observation.
    """
    dated = loans.filter("origination_date is not null").select("loan_id", "product_type", "origination_date")
    observed = delinquencies.filter("default_flag is not null").join(dated, "loan_id").filter("as_of_date >= origination_date")
    ends = observed.groupBy("loan_id", "product_type", "origination_date").agg(
        F.min(F.when(F.col("default_flag"), F.col("as_of_date"))).alias("default_date"), F.max("as_of_date").alias("last_date"))
    day = F.datediff(F.coalesce("default_date", "last_date"), "origination_date").alias("day")
    # One row per product and day: the calendar bounds a product's windows.
    days = ends.groupBy("product_type", day).agg(F.count(F.lit(1)).alias("n_ends"), F.count("default_date").alias("n_defaults"))
    later = Window.partitionBy("product_type").orderBy(F.desc("day"))
    defaults = days.withColumn("n_at_risk", F.sum("n_ends").over(later)).filter("n_defaults > 0")
    left = 1 - F.col("n_defaults") / F.col("n_at_risk")
    so_far = Window.partitionBy("product_type").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return defaults.select("product_type", "day", "n_at_risk", "n_defaults", F.product(left).over(so_far).alias("survival"))


def age_loans(loans: DataFrame, schedule: DataFrame, payments: DataFrame, as_of: dt.date) -> DataFrame:
    """Arrears and days past due of every loan at ``as_of``; payments settle the earliest instalments first."""
    due = (schedule.select("instalment_id", "loan_id", "due_date", "amount_due").distinct()
           .filter((F.col("due_date") <= F.lit(as_of)) & (F.col("amount_due") > 0))
           .groupBy("loan_id", "due_date").agg(F.sum("amount_due").alias("due")))
    paid = (_payments_once(payments).filter(F.col("payment_date") <= F.lit(as_of))
            .groupBy("loan_id").agg(F.sum("payment_amount").cast(TOTAL).alias("paid_to_date")))
    # One row per loan and due date: the calendar bounds a loan's window.
    so_far = F.sum("due").over(Window.partitionBy("loan_id").orderBy("due_date")).alias("so_far")
    unpaid = F.when(F.col("so_far") > F.coalesce("paid_to_date", F.lit(0)), F.col("due_date"))
    aged = (due.select("loan_id", "due_date", "due", so_far).join(paid, "loan_id", "left")
            .groupBy("loan_id").agg(F.sum("due").cast(TOTAL).alias("due_to_date"), F.min(unpaid).alias("since")))
    zero = F.lit(0).cast(TOTAL)
    rows = (loans.select("loan_id").join(aged, "loan_id", "left").join(paid, "loan_id", "left")
            .withColumn("due_to_date", F.coalesce("due_to_date", zero)).withColumn("paid_to_date", F.coalesce("paid_to_date", zero))
            .withColumn("days_past_due", F.coalesce(F.datediff(F.lit(as_of), "since"), F.lit(0))))
    late = F.col("days_past_due")
    return rows.select("loan_id", "due_to_date", "paid_to_date",
                       F.greatest(F.col("due_to_date") - F.col("paid_to_date"), zero).cast(TOTAL).alias("arrears"), late,
                       *[(late >= d).alias(f"d{d}") for d in (30, 60, 90)], (late > DEFAULT_DAYS).alias("default_flag"))
