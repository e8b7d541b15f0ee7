"""Bureau reports: latest report, report at loan origination, score trends.

The as-of lookup (latest report on or before a loan's origination) avoids
pairing every loan of a customer with every report: reports are reduced to
the best one per (customer, day), loans to distinct (customer, origination
day), and both are merged in one ordered pass per customer over distinct
days, which the calendar bounds. The answer is joined back to the loans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanrisk.operators.sequences import consecutive_pairs

REPORT_COLUMNS = ("credit_history_id", "report_date", "score_source", "score_value",
                  "total_accounts", "delinquent_accounts", "revolving_utilization", "created_at")

# Bureau score bands: order, label, inclusive lower bound, exclusive upper bound
# (the top band also includes 850 itself).
SCORE_BANDS = ((1, "300-579", 300, 580), (2, "580-669", 580, 670), (3, "670-739", 670, 740),
               (4, "740-799", 740, 800), (5, "800-850", 800, 850))


def _report_order() -> F.Column:
    return F.struct("report_date", "created_at", "credit_history_id")


def latest_credit_report(credit_history: DataFrame) -> DataFrame:
    """Per customer, the report with the greatest (report_date, created_at, credit_history_id)."""
    row = F.struct(*REPORT_COLUMNS)
    return (credit_history.groupBy("customer_id")
            .agg(F.max_by(row, _report_order()).alias("r"))
            .select("customer_id", *[F.col(f"r.{c}").alias(c) for c in REPORT_COLUMNS]))


def credit_at_origination(loans: DataFrame, accounts: DataFrame, credit_history: DataFrame) -> DataFrame:
    """Each loan's borrower report dated on or before origination, latest first."""
    book = (loans.select("loan_id", "account_id", "origination_date")
            .join(accounts.select("account_id", "customer_id"), "account_id"))
    per_day = (credit_history.groupBy("customer_id", F.col("report_date").alias("day"))
               .agg(F.max_by(F.struct("credit_history_id", "report_date", "score_value",
                                      "revolving_utilization"),
                             F.struct("created_at", "credit_history_id")).alias("report")))
    wanted = (book.filter(F.col("origination_date").isNotNull())
              .select("customer_id", F.col("origination_date").alias("day")).distinct())
    # kind 0 (report) sorts before kind 1 (loan) on the same day: same-day reports count.
    events = (per_day.select("customer_id", "day", F.lit(0).alias("kind"), "report")
              .unionByName(wanted.select("customer_id", "day", F.lit(1).alias("kind"),
                                         F.lit(None).cast(per_day.schema["report"].dataType)
                                         .alias("report"))))
    w = (Window.partitionBy("customer_id").orderBy("day", "kind")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = (events.withColumn("asof", F.last("report", ignorenulls=True).over(w))
             .filter(F.col("kind") == 1)
             .select("customer_id", F.col("day").alias("origination_date"), "asof"))
    return (book.join(found, ["customer_id", "origination_date"], "left")
            .select("loan_id", "customer_id", "origination_date",
                    F.col("asof.credit_history_id").alias("credit_history_id"),
                    F.col("asof.report_date").alias("report_date"),
                    F.col("asof.score_value").alias("score_value"),
                    F.col("asof.revolving_utilization").alias("revolving_utilization")))


def score_band(score: F.Column) -> tuple[F.Column, F.Column]:
    order, label = F.lit(0), F.lit("unknown")
    for band, name, lo, hi in reversed(SCORE_BANDS):
        cond = (score >= lo) & ((score < hi) if band < 5 else (score <= hi))
        order = F.when(cond, F.lit(band)).otherwise(order)
        label = F.when(cond, F.lit(name)).otherwise(label)
    return order.cast("int"), label


def default_rate_by_score_band(origination: DataFrame, labels: DataFrame) -> DataFrame:
    """Default rate of labelled loans per bureau score band at origination."""
    order, label = score_band(F.col("score_value"))
    return (origination.select("loan_id", order.alias("band_order"), label.alias("score_band"))
            .join(labels, "loan_id")
            .groupBy("band_order", "score_band")
            .agg(F.count(F.lit(1)).alias("n_loans"), F.avg("defaulted").alias("default_rate"))
            .orderBy("band_order"))


def credit_report_trends(credit_history: DataFrame) -> DataFrame:
    """Per customer with two or more in-range reports: first and last score and worst drop.

    Reports are ordered by (report_date, created_at, credit_history_id);
    score changes between consecutive reports come from
    :func:`consecutive_pairs`, and the per-customer figures from one
    aggregation.
    """
    reports = credit_history.filter(F.col("score_value").between(300, 850))
    changes = (consecutive_pairs(reports, "customer_id", "report_date",
                                 ["created_at", "credit_history_id"], "score_value")
               .groupBy("customer_id").agg(F.min(F.col("cur") - F.col("prev")).alias("min_change")))
    order = _report_order()
    summary = (reports.groupBy("customer_id")
               .agg(F.count(F.lit(1)).alias("n_reports"),
                    F.min_by("score_value", order).alias("first_score"),
                    F.max_by("score_value", order).alias("last_score"))
               .filter(F.col("n_reports") >= 2))
    return (summary.join(changes, "customer_id", "left")
            .select("customer_id", "n_reports", "first_score", "last_score",
                    F.least(F.coalesce(F.col("min_change"), F.lit(0)), F.lit(0))
                    .cast("decimal(9,2)").alias("worst_drop")))
