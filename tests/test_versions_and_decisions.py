"""Dated loan histories, settled instalments, calibrated and compared decisions, and early warnings."""

import datetime as dt
import itertools
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from loanrisk.operators import decisions as D
from loanrisk.operators import settlement as S
from loanrisk.plans import model as PM
from loanrisk.schemas import LOANS
DAY = dt.date(2025, 1, 1)


def _least_squares_rise(points):
    """{probability: fitted rate} by the max-min formula over all blocks of sorted (probability, outcomes)."""
    rates = {}
    for i, (p, _) in enumerate(points):
        def mean(a, b):
            outcomes = list(itertools.chain(*(o for _, o in points[a:b + 1])))
            return sum(outcomes) / len(outcomes)
        rates[p] = max(min(mean(a, b) for b in range(i, len(points))) for a in range(i + 1))
    return rates


def test_calibration_matches_the_max_min_formula(spark):
    # Predictions and observations made up for the test; every third loan is never observed, run 3 has no outcome.
    rng = random.Random(5)
    predictions, observed, by_run = [], [], {1: {}, 2: {}}
    for i in range(240):
        run, p = i % 3 + 1, Decimal(rng.randrange(0, 40)) / 40
        predictions.append((i, run, i, DAY, p))
        if run < 3 and i % 4:
            bad = rng.random() < float(p)
            observed.append((i, DAY + dt.timedelta(days=9), bad))
            by_run[run].setdefault(p, []).append(int(bad))
    stored = spark.createDataFrame(predictions * 2, "prediction_id long, run_id long, loan_id long, snapshot_date date, probability decimal(6,4)")
    seen = spark.createDataFrame(observed, "loan_id long, as_of_date date, default_flag boolean")
    rows = D.calibrate(stored, seen).collect()
    assert len(rows) == len(predictions)
    fits = {run: _least_squares_rise(sorted(points.items())) for run, points in by_run.items()}
    for row in rows:
        if row.run_id == 3:
            assert row.calibrated_probability is None
        elif row.probability in fits[row.run_id]:
            assert row.calibrated_probability == pytest.approx(fits[row.run_id][row.probability])
    for run in (1, 2):
        rising = [r.calibrated_probability for r in sorted((r for r in rows if r.run_id == run), key=lambda r: r.probability)]
        assert rising == sorted(rising)


def test_a_reversal_unsettles_an_instalment_until_it_is_paid_again(spark):
    loan = spark.createDataFrame([(1,), (2,)], "loan_id long").select(
        *(F.col("loan_id") if f.name == "loan_id" else F.lit(None).cast(f.dataType).alias(f.name) for f in LOANS))
    day = [DAY + dt.timedelta(days=i) for i in range(40)]
    schedule = spark.createDataFrame([(1, 1, day[0], Decimal(50)), (2, 1, day[10], Decimal(50)), (3, 2, day[5], Decimal(10)), (4, 9, day[5], Decimal(10))],
                                     "instalment_id long, loan_id long, due_date date, amount_due decimal(14,2)")
    payments = spark.createDataFrame([(1, 1, day[0], Decimal(60)), (2, 1, day[3], Decimal(-20)), (3, 1, day[7], Decimal(25)), (4, 1, day[39], Decimal(99))],
                                     "payment_id long, loan_id long, payment_date date, payment_amount decimal(14,2)")
    levels = S.payment_levels(payments, day[30])
    settled = S.settle(loan, schedule, levels, day[30])
    assert [(r.instalment_id, int(r.amount_paid), r.settled_on, r.days_late) for r in settled.orderBy("instalment_id").collect()] == [
        (1, 50, day[7], 7), (2, 15, None, 20), (3, 0, None, 25)]
    now = dt.datetime(2025, 2, 1, tzinfo=dt.timezone.utc)
    dated = S.with_payment_dates(loan, settled, levels, now)
    assert [(r.last_payment_date, r.next_payment_due_date) for r in dated.orderBy("loan_id").collect()] == [(day[7], day[10]), (None, day[5])]
    again = S.with_payment_dates(dated, settled, levels, now + dt.timedelta(days=1))
    assert again.exceptAll(dated).isEmpty()


def test_early_warnings_rank_all_healthy_loans(spark, sf0001, tmp_path):
    model_dir = str(tmp_path / "model")
    rows = PM.early_warning_scores(spark, sf0001, model_dir=model_dir, forest={"num_trees": 5, "max_depth": 4}).collect()
    loans, seen = (spark.read.parquet(f"{sf0001}/{t}.parquet") for t in ("loans", "delinquencies"))
    known = seen.filter("default_flag and as_of_date <= '2025-06-30' and to_date(created_at) <= '2025-06-30'")
    healthy = loans.filter("origination_date <= '2025-06-30'").join(known, "loan_id", "left_anti")
    assert sorted(r.loan_id for r in rows) == sorted(r.loan_id for r in healthy.select("loan_id").collect())
    risks = [r.probability for r in rows]
    assert all(0 <= r.probability <= 1 and r.risk_rank == 1 + sum(p > r.probability for p in risks) for r in rows)
    assert spark.read.parquet(f"{model_dir}/features").count() == 8 and PM.model_runs(spark, model_dir).count() == 1
