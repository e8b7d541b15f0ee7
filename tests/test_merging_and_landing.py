"""Merged customers and landed predictions: results against SQL, and what else the jobs store."""

import pytest

from loanrisk.plans import customers as PC
from loanrisk.plans import mutations_sql as SM
from loanrisk.sources.tables import is_published
from tests.oracle import compare


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_accounts_move_to_the_surviving_customer(spark, request, which, tmp_path):
    folder = request.getfixturevalue(which)
    accounts = PC.merge_duplicate_customers(spark, folder, out_dir=str(tmp_path))
    compare(accounts, folder, SM.MERGE_DUPLICATE_CUSTOMERS_SQL)
    assert is_published(spark, str(tmp_path))
    new = {name: spark.read.parquet(f"{tmp_path}/{name}.parquet") for name in ("customers", "credit_history", "merged_customers")}
    old = {name: spark.read.parquet(f"{folder}/{name}.parquet") for name in ("customers", "credit_history")}
    merged = new["merged_customers"]
    assert merged.count() > 0 and new["customers"].count() + merged.count() == old["customers"].count()
    assert new["credit_history"].count() == old["credit_history"].count()
    for name in ("customers", "credit_history"):
        assert new[name].join(merged, "customer_id", "left_semi").isEmpty()
    assert merged.join(new["customers"], merged.surviving_id == new["customers"].customer_id, "left_anti").isEmpty()
