"""Jobs over a warehouse whose tables have no rows."""

import pytest

from loanrisk.plans import portfolio, risk
from loanrisk.schemas import TABLES
from loanrisk.plans import model


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name in ("loans", "accounts", "customers", "payments", "credit_history", "delinquencies"):
        spark.createDataFrame([], TABLES[name].schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", [portfolio.monthly_balances, portfolio.loan_summary, risk.default_survival_curve,
                                 model.build_behaviour_training_set, model.one_hot_vocabulary], ids=lambda j: j.__name__)
def test_no_rows_give_no_rows(spark, empty, job):
    assert job(spark, empty).collect() == []
