"""Which instalments a loan's payments have settled, and since when.

Payments settle the earliest instalments first. Only frames with one row per
loan and day are ordered over a whole loan, so the calendar bounds them even
for a loan that is paid many times a day. Rows are spread over more tasks the
more there are, so what a task keeps in memory doesn't grow with the tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanrisk.operators.risk import TOTAL
from loanrisk.operators.sequences import spread


def payment_levels(payments: DataFrame, as_of: dt.date) -> DataFrame:
    """(loan_id, levels, paid, last_paid) of every loan paid up to ``as_of``.

    ``levels`` holds (level, day) in rising order: from ``day`` on, the sum paid
    never fell below ``level`` again, reversals included. ``paid`` is the whole sum.
    """
    rows = payments.count()
    counted = (payments.select("payment_id", "loan_id", "payment_date", "payment_amount")
               .filter((F.col("payment_date") <= F.lit(as_of)) & F.col("payment_amount").isNotNull()))
    by_loan_and_day = spread(counted, rows, "loan_id", "payment_date").distinct()
    days = spread(by_loan_and_day.groupBy("loan_id", "payment_date").agg(F.sum("payment_amount").alias("amount")), rows, "loan_id")
    by_day = Window.partitionBy("loan_id").orderBy("payment_date")
    sums = days.select("loan_id", "payment_date", F.sum("amount").over(by_day).cast(TOTAL).alias("so_far"))
    lasting = F.min("so_far").over(by_day.rowsBetween(0, Window.unboundedFollowing))
    levels = sums.select("loan_id", "payment_date", lasting.alias("level")).groupBy("loan_id", "level").agg(
        F.min("payment_date").alias("day"), F.max("payment_date").alias("last_day"))
    return levels.groupBy("loan_id").agg(F.sort_array(F.collect_list(F.struct("level", "day"))).alias("levels"),
                                         F.max("level").alias("paid"), F.max("last_day").alias("last_paid"))


def settle(loans: DataFrame, schedule: DataFrame, levels: DataFrame, as_of: dt.date) -> DataFrame:
    """Every instalment with what is paid of it, the day from which it stayed settled, and how late that was.

    Instalments without a date, of no positive amount or of unknown loans are left out.
    """
    rows = schedule.count()
    dated = (schedule.select("instalment_id", "loan_id", "due_date", "amount_due")
             .filter(F.col("due_date").isNotNull() & (F.col("amount_due") > 0)))
    due = spread(dated, rows, "loan_id", "due_date").distinct()
    earlier_days = Window.partitionBy("loan_id").orderBy("due_date").rowsBetween(Window.unboundedPreceding, -1)
    days = spread(due.groupBy("loan_id", "due_date").agg(F.sum("amount_due").alias("day_due")), rows, "loan_id").select(
        "loan_id", "due_date", F.coalesce(F.sum("day_due").over(earlier_days), F.lit(0)).alias("before_day"))
    that_day = F.sum("amount_due").over(Window.partitionBy("loan_id", "due_date").orderBy("instalment_id"))
    owed = (due.withColumn("that_day", that_day).join(days, ["loan_id", "due_date"])
            .withColumn("up_to", (F.col("before_day") + F.col("that_day")).cast(TOTAL)))
    reached = F.filter("levels", lambda step: step["level"] >= F.col("up_to"))
    paid = F.coalesce("paid", F.lit(0).cast(TOTAL)) - (F.col("up_to") - F.col("amount_due"))
    known = spread(owed, rows, "loan_id").join(loans.select("loan_id"), "loan_id", "left_semi")
    settled = known.join(levels, "loan_id", "left").withColumn("settled_on", F.get(reached, F.lit(0))["day"])
    late = F.datediff(F.coalesce("settled_on", F.lit(as_of)), "due_date")
    return settled.select("instalment_id", "loan_id", "due_date", "amount_due",
                          F.greatest(F.least(paid, F.col("amount_due")), F.lit(0)).cast("decimal(14,2)").alias("amount_paid"),
                          "settled_on", F.greatest(late, F.lit(0)).alias("days_late"))


def with_payment_dates(loans: DataFrame, settled: DataFrame, levels: DataFrame, now: dt.datetime) -> DataFrame:
    """``loans`` with the latest payment's date and the earliest unsettled due date.

    A loan without payments keeps its stored payment date, one without
    instalments its stored due date. ``updated_at`` is stamped where a date changed.
    """
    next_due = settled.groupBy("loan_id").agg(F.min(F.when(F.col("settled_on").isNull(), F.col("due_date"))).alias("__due"),
                                              F.lit(True).alias("__scheduled"))
    last, due = F.coalesce("__paid", "last_payment_date"), F.when(F.col("__scheduled"), F.col("__due")).otherwise(F.col("next_payment_due_date"))
    same = last.eqNullSafe(F.col("last_payment_date")) & due.eqNullSafe(F.col("next_payment_due_date"))
    new = {"last_payment_date": last, "next_payment_due_date": due,
           "updated_at": F.when(same, F.col("updated_at")).otherwise(F.lit(now).cast("timestamp"))}
    return (loans.join(levels.select("loan_id", F.col("last_paid").alias("__paid")), "loan_id", "left").join(next_due, "loan_id", "left")
            .select(*[new[c].alias(c) if c in new else c for c in loans.columns]))
