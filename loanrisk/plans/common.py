"""Helpers shared by the jobs."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession

from loanrisk.operators.views import analysis_frame
from loanrisk.sources.tables import read_table

AS_OF = dt.date(2025, 6, 30)

log = logging.getLogger("loanrisk")


def tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, n) for n in names]


def read_analysis_frame(spark: SparkSession, folder: str,
                        extra_customer_columns: tuple[str, ...] = ()) -> DataFrame:
    loans, accounts, customers, delinquencies = tables(
        spark, folder, "loans", "accounts", "customers", "delinquencies")
    return analysis_frame(loans, accounts, customers, delinquencies, extra_customer_columns)
