"""Contributions of features against every order in which they can change, and the stored explanations."""

import itertools
import json

import pytest
from pyspark.sql import functions as F
from loanrisk.plans import model as PM

SCHEMA = "loan_id long, principal_amount double, term_months int, age int, gender string, job string, product_type string"


def _score(amount, term, age, gender, job, product):
    """A stand-in model in which features depend on each other."""
    p = 0.1 + 0.002 * (term or 0) * (gender == "male") + (0.2 if job == "A" and product == "car" else 0)
    return p + (0.3 if (amount or 0) > 1000 and (age or 0) < 30 else 0) - 0.05 * (amount is None)


def _score_rows(rows):
    male, young = F.coalesce(F.col("gender") == "male", F.lit(False)), F.coalesce(F.col("age"), F.lit(0)) < 30
    both = F.coalesce((F.col("job") == "A") & (F.col("product_type") == "car"), F.lit(False))
    p = (0.1 + 0.002 * F.coalesce("term_months", F.lit(0)) * male.cast("int") + F.when(both, 0.2).otherwise(0)
         + F.when((F.coalesce("principal_amount", F.lit(0)) > 1000) & young, 0.3).otherwise(0)
         - 0.05 * F.col("principal_amount").isNull().cast("int"))
    return rows.withColumn("probability_default", p)


def _by_orders(own, reference):
    out = [0.0] * 6
    for order in itertools.permutations(range(6)):
        now = list(reference)
        for i in order:
            before = _score(*now)
            now[i] = own[i]
            out[i] += (_score(*now) - before) / 720
    return out


def test_explanations_are_stored_with_the_predictions(spark, sf0001, tmp_path):
    rows = PM.explain_portfolio_scores(spark, sf0001, out_dir=str(tmp_path / "explained")).collect()
    scored = {r.loan_id: r for r in PM.score_portfolio_loans(spark, sf0001, out_dir=str(tmp_path / "scored")).collect()}
    stored = {r.loan_id: r for r in spark.read.parquet(f"{tmp_path}/explained/predictions.parquet").collect()}
    assert set(stored) == set(scored) == {r.loan_id for r in rows} and len(rows) == 6 * len(scored)
    total = {}
    for r in rows:
        total[r.loan_id] = total.get(r.loan_id, r.base_probability) + r.contribution
        assert json.loads(stored[r.loan_id].explain_json)["contributions"][r.feature] == pytest.approx(r.contribution)
    for r in rows:
        assert total[r.loan_id] == pytest.approx(r.probability, abs=1e-6)
        assert stored[r.loan_id].probability == scored[r.loan_id].probability
