"""Approximate aggregates against their error bounds, and the record-keeping jobs."""

import json
import math

import pytest
from pyspark.sql import functions as F

from loanrisk.plans import analysis, model, portfolio
from tests.oracle import duckdb_result
from loanrisk.plans.analysis_sql import ANALYSIS_FRAME_SQL


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_approx_quartiles_within_rank_error(spark, request, which):
    folder = request.getfixturevalue(which)
    rows = duckdb_result(folder, f"SELECT default_flag, CAST(principal_amount AS DOUBLE) FROM ({ANALYSIS_FRAME_SQL}) "
                                 "WHERE principal_amount IS NOT NULL AND default_flag IS NOT NULL")
    values = {}
    for flag, x in rows:
        values.setdefault(flag, []).append(x)
    for r in analysis.approx_principal_quartiles(spark, folder).collect():
        xs = values[r.default_flag]
        assert r.n == len(xs)
        for p, v in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            assert min(xs) <= v <= max(xs)
            assert sum(x <= v for x in xs) >= (p - 0.01) * len(xs)
            assert sum(x < v for x in xs) <= (p + 0.01) * len(xs)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_approx_median_within_rank_error(spark, request, which):
    folder = request.getfixturevalue(which)
    rows = duckdb_result(folder, "SELECT CAST(date_trunc('month', payment_date) AS DATE), CAST(payment_amount AS DOUBLE) "
                                 "FROM (SELECT DISTINCT * FROM payments) WHERE payment_date IS NOT NULL AND payment_amount IS NOT NULL")
    per_month = {}
    for m, x in rows:
        per_month.setdefault(m, []).append(x)
    got = analysis_rows = portfolio.approx_payment_median_by_month(spark, folder).collect()
    assert len(analysis_rows) == len(per_month)
    for r in got:
        xs = per_month[r.month]
        assert r.n == len(xs)
        assert sum(x <= r.median_payment for x in xs) >= 0.49 * len(xs)
        assert sum(x < r.median_payment for x in xs) <= 0.51 * len(xs)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_approx_borrowers_within_five_percent(spark, request, which):
    folder = request.getfixturevalue(which)
    exact = dict(duckdb_result(folder, """
        SELECT lower(trim(c.region)) AS k, count(DISTINCT c.customer_id)
        FROM customers c JOIN accounts a ON a.customer_id = c.customer_id JOIN loans l ON l.account_id = a.account_id
        WHERE lower(trim(c.region)) <> '' GROUP BY 1"""))
    got = {r.region_key: r.n_borrowers for r in portfolio.approx_borrowers_by_region(spark, folder).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert got[k] >= 1 and abs(got[k] - n) <= 0.05 * n


def test_feature_snapshot_matches_training_set(spark, odd):
    snap = {r.loan_id: json.loads(r.feature_json) for r in model.feature_snapshot(spark, odd).collect()}
    ts = model.build_training_set(spark, odd)
    features = [c for c in ts.columns if c not in ("delinquency_id", "loan_id", "target")]
    seen = set()
    for r in ts.collect():
        doc = snap[r.loan_id]
        assert sorted(doc) == sorted(features)
        for c in features:
            a, b = doc[c], r[c]
            assert (a is None and b is None) or math.isclose(a, b)
        seen.add(r.loan_id)
    assert seen == set(snap)


def test_integrity_report_counts_match_listing_jobs(spark, odd):
    report = {(r.table_name, r.rule): r.n_violations for r in portfolio.integrity_report(spark, odd).collect()}
    assert len(report) == 36
    listings = {
        "not_null": portfolio.null_violations, "enum": portfolio.enum_violations,
        "non_negative": portfolio.negative_amount_violations, "length": portfolio.type_bound_violations,
        "primary_key": portfolio.duplicate_key_violations, "foreign_key": portfolio.orphan_references}
    for rule, job in listings.items():
        counts = {r.table_name: r["count"] for r in job(spark, odd).groupBy("table_name").count().collect()}
        for (table, r), n in report.items():
            if r == rule:
                assert n == counts.get(table, 0), (table, rule)


def test_training_set_rejects_unlabelled_rows(spark, odd):
    ts = model.build_training_set(spark, odd)
    assert ts.filter(F.col("target").isNull()).count() == 0
