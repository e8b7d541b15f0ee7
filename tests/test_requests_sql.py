"""Request validation and the streaming jobs' final state against reference SQL."""

import pytest

from loanrisk.plans import model, requests_sql
from loanrisk.streaming import jobs as J
from tests.oracle import compare

CASES = [
    (model.validate_requests, requests_sql.VALIDATE_REQUESTS_SQL),
    (J.monthly_balances_stream, requests_sql.MONTHLY_BALANCES_STREAM_SQL),
    (J.delinquency_alerts_stream, requests_sql.DELINQUENCY_ALERTS_STREAM_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_reference_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    compare(job(spark, folder), folder, sql, rel=1e-12)
