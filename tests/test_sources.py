"""Delivered files, defaults and column alignment."""

import datetime as dt

import pytest

from loanrisk.operators.features import align_columns
from loanrisk.sources.tables import apply_defaults


def test_apply_defaults(spark):
    df = spark.createDataFrame([(1, 10, "1000.00", None)],
                               "loan_id bigint, account_id bigint, principal_amount string, loan_status string")
    now = dt.datetime(2025, 6, 30, 12, 0)
    r = apply_defaults(df, "loans", now).first()
    assert r.outstanding_balance == 0 and r.loan_status is None  # explicit NULL stays NULL
    assert r.created_at == now and r.updated_at == now and r.term_months is None
    r2 = apply_defaults(df.drop("loan_status"), "loans", now).first()
    assert r2.loan_status == "active"


def test_align_columns(spark):
    df = spark.createDataFrame([(1, None, 5)], "a int, b int, extra int")
    r = align_columns(df, ["b", "a", "c"]).first()
    assert tuple(r) == (0, 1, 0)
