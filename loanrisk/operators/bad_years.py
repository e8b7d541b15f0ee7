"""Losses of a whole loan book in bad years, when loans default together.

A year's state of the economy moves all loans alike, and each loan's own luck
comes on top. Many years are drawn; every task adds up what its loans lose in
each of them, so only one sum per task and year is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Share of a loan's luck that all loans have in common.
COMMON_SHARE = 0.15
#: Years drawn. The share of years up to the 0.99 level strays by 0.0005 (one standard deviation) with so many.
SCENARIOS = 40_000
LEVELS = ("0.90", "0.95", "0.99")


def economy(scenarios: int, seed: int) -> np.ndarray:
    """The economy's state in each year: standard normal, one draw from each of equally likely ranges."""
    chances = (np.arange(scenarios) + np.random.default_rng(seed).uniform(1e-6, 1 - 1e-6, scenarios)) / scenarios
    return np.array([NormalDist().inv_cdf(c) for c in chances.tolist()])


def default_quantile(pd: float) -> float:
    """The standard normal value below which a loan defaults with probability ``pd``."""
    return NormalDist().inv_cdf(pd) if 0 < pd < 1 else (np.inf if pd >= 1 else -np.inf)


def scenario_losses(loans: DataFrame, common_share: float, scenarios: int, seed: int) -> DataFrame:
    """(scenario, loss) of all ``loans`` (loan_id, pd, loss), in each year in which a loan defaults.

    A loan's luck depends on the seed and its id alone, not on how rows are dealt out.
    """
    state = np.sqrt(common_share) * economy(scenarios, seed)
    own = np.sqrt(1 - common_share)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, seen = np.zeros(scenarios), False
        for batch in batches:
            for loan, pd, loss in zip(*(batch.column(c).to_pylist() for c in ("loan_id", "pd", "loss"))):
                luck = np.random.default_rng([seed, loan % (1 << 64)]).standard_normal(scenarios, dtype=np.float32)
                total += loss * (own * luck + state < default_quantile(pd))
                seen = True
        if seen:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(scenarios)), pa.array(total)], ["scenario", "loss"])

    # Each row is much work, so that rows are dealt to all cores however few bytes they have.
    spread = loans.select("loan_id", "pd", "loss").repartition(loans.sparkSession.sparkContext.defaultParallelism, "loan_id")
    return (spread.mapInArrow(run, "scenario long, loss double")
            .groupBy("scenario").agg(F.sum("loss").alias("loss")))


def portfolio_losses(expected: DataFrame, common_share: float = COMMON_SHARE, scenarios: int = SCENARIOS, seed: int = 7) -> DataFrame:
    """(level, n_loans, expected_loss, loss_at_level): the loss that a share ``level`` of all years does not exceed.

    ``expected`` has loan_id, pd, lgd and outstanding_balance. Loans that lack
    one of them or owe nothing are left out; without loans all figures are 0.
    """
    amount = F.col("lgd") * F.col("outstanding_balance").cast("double")
    loans = (expected.filter("pd is not null and lgd is not null and outstanding_balance > 0")
             .select("loan_id", F.col("pd").cast("double").alias("pd"), amount.alias("loss")))
    book = loans.agg(F.count(F.lit(1)).alias("n_loans"), F.coalesce(F.sum(F.col("pd") * F.col("loss")), F.lit(0.0)).alias("expected_loss"))
    # One value for each scenario, so the list's length is a parameter.
    years = scenario_losses(loans, common_share, scenarios, seed).agg(F.array_sort(F.collect_list("loss")).alias("losses"))
    levels = F.explode(F.array(*(F.lit(level).cast("decimal(3,2)") for level in LEVELS))).alias("level")
    place = F.ceil(F.col("level") * scenarios).cast("int") - 1
    return (book.join(F.broadcast(years)).select(levels, "n_loans", "expected_loss", "losses")
            .select("level", "n_loans", "expected_loss", F.coalesce(F.get("losses", place), F.lit(0.0)).alias("loss_at_level")))
