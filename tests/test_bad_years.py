"""Simulated losses of a book against its loss distribution, worked out from every combination of defaults."""

from decimal import Decimal
from itertools import product
from statistics import NormalDist

import numpy as np
import pytest

from loanrisk.operators import bad_years as B

SCHEMA = "loan_id long, pd decimal(6,4), lgd double, outstanding_balance decimal(14,2)"


def _distribution(book, share=B.COMMON_SHARE):
    """{loss: probability}, averaged over many states of the economy."""
    normal, found = NormalDist(), {}
    for chance in (np.arange(2000) + 0.5) / 2000:
        state = share ** 0.5 * normal.inv_cdf(chance)
        pds = [normal.cdf((normal.inv_cdf(pd) - state) / (1 - share) ** 0.5) if 0 < pd < 1 else pd for pd, _ in book]
        for defaults in product((0, 1), repeat=len(book)):
            loss = round(sum(d * amount for d, (_, amount) in zip(defaults, book)), 6)
            found[loss] = found.get(loss, 0) + np.prod([p if d else 1 - p for d, p in zip(defaults, pds)]) / 2000
    return found


@pytest.mark.parametrize("book", [
    [(0.02, 1000.0)], [(0.3, 500.0), (0.06, 800.0), (0.01, 5000.0), (0.0, 9e6), (1.0, 10.0)], [(0.04, 100.0)] * 8])
def test_levels_match_the_loss_distribution(spark, book):
    rows = [(i, pd, 0.5, 2 * amount) for i, (pd, amount) in enumerate(book)]
    left_out = [(100, None, 0.5, 1e6), (101, 1.0, None, 1e6), (102, 1.0, 0.5, 0.0), (103, 1.0, 0.5, -5.0), (104, 1.0, 0.5, None)]
    typed = [(i, None if pd is None else Decimal(str(pd)), lgd, None if owed is None else Decimal(str(owed))) for i, pd, lgd, owed in rows + left_out]
    got = B.portfolio_losses(spark.createDataFrame(typed, SCHEMA)).collect()
    assert [str(r.level) for r in got] == list(B.LEVELS)
    exact = _distribution(book)
    for r in got:
        level, value = float(r.level), r.loss_at_level
        allowed = (1 - level) / 4
        assert r.n_loans == len(book) and r.expected_loss == pytest.approx(sum(pd * amount for pd, amount in book))
        assert sum(p for loss, p in exact.items() if loss <= value + 1e-6) >= level - allowed
        assert sum(p for loss, p in exact.items() if loss < value - 1e-6) <= level + allowed
    assert sorted(r.loss_at_level for r in got) == [r.loss_at_level for r in got]


def test_luck_does_not_depend_on_how_rows_are_dealt(spark):
    loans = spark.range(300).selectExpr("id loan_id", "cast(0.05 as decimal(6,4)) pd", "0.5d lgd", "cast(id * 10 + 10 as decimal(14,2)) outstanding_balance")
    first, again = (B.portfolio_losses(part, scenarios=2000).collect() for part in (loans, loans.repartition(3).orderBy("pd")))
    assert first == again and first[2].loss_at_level > first[0].loss_at_level > first[0].expected_loss


def test_no_loans_lose_nothing(spark):
    got = B.portfolio_losses(spark.createDataFrame([], SCHEMA)).collect()
    assert [(r.n_loans, r.expected_loss, r.loss_at_level) for r in got] == [(0, 0.0, 0.0)] * 3
