"""Steps that hold a group for nearly every row use more tasks for a longer table."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from loanrisk.operators import portfolio as P
from loanrisk.operators import sequences as Q
from loanrisk.operators import settlement as S

N, PER_TASK = 600, 20


@pytest.fixture
def payments(spark, monkeypatch):
    monkeypatch.setattr(Q, "ROWS_PER_TASK", PER_TASK)
    day = F.date_add(F.lit(dt.date(2025, 1, 1)), (F.col("id") % 60).cast("int"))
    return spark.range(N).select(F.col("id").alias("payment_id"), (F.col("id") % 7).alias("loan_id"), day.alias("payment_date"),
                                 F.lit("2.50").cast("decimal(14,2)").alias("payment_amount"))


def tasks_by_keys(df, capsys) -> dict[str, int]:
    """Number of tasks of each shuffle of ``df``'s plan, by its keys."""
    capsys.readouterr()
    df.explain()
    found = re.findall(r"hashpartitioning\((.+?), (\d+)\)", capsys.readouterr().out)
    return {re.sub(r"#\d+L?", "", keys): int(n) for keys, n in found}


def test_cash_flow(payments, capsys):
    flow = P.portfolio_monthly_cashflow(payments.unionByName(payments))
    tasks = tasks_by_keys(flow, capsys)
    assert tasks["payment_id"] == tasks["month, loan_id"] == 2 * N // PER_TASK
    rows = [(r.month.month, r.n_payments, r.n_loans, float(r.total_paid)) for r in flow.collect()]
    assert rows == [(1, 310, 7, 775.0), (2, 280, 7, 700.0), (3, 10, 7, 25.0)]


def test_paid_levels_and_settled_instalments(payments, capsys):
    last = dt.date(2025, 12, 31)
    levels = S.payment_levels(payments, last)
    assert set(tasks_by_keys(levels, capsys).values()) == {N // PER_TASK}
    assert sum(r.paid for r in levels.collect()) == N * 2.5
    schedule = payments.toDF("instalment_id", "loan_id", "due_date", "amount_due")
    settled = S.settle(payments.select("loan_id").distinct(), schedule, levels, last)
    tasks = tasks_by_keys(settled, capsys)
    assert tasks["loan_id, due_date"] == tasks["loan_id"] == N // PER_TASK
    assert [r.days_late for r in settled.select("days_late").distinct().collect()] == [0] and settled.count() == N
