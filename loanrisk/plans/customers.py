"""Customer-level jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.operators.entities import connected_groups, with_survivors
from loanrisk.plans.common import tables
from loanrisk.session import materialise, new_run_dir
from loanrisk.sources.tables import publish, read_written, write_table


def resolve_duplicate_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Group customer records of the same person (shared legacy id or name and birth date)."""
    (customers,) = tables(spark, folder, "customers")
    return connected_groups(customers)


def merge_duplicate_customers(spark: SparkSession, folder: str, out_dir: str | None = None,
                              now: dt.datetime = dt.datetime(2025, 6, 30, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Keep one record of each person and move accounts and bureau reports to it; returns the accounts.

    The record with the smallest id survives, as it is. ``merged_customers``
    maps the others to it. The new tables are marked complete together, last.
    """
    customers, accounts, reports = tables(spark, folder, "customers", "accounts", "credit_history")
    groups = connected_groups(customers)
    merged = materialise(groups.filter("customer_id != group_id").select("customer_id", F.col("group_id").alias("surviving_id")),
                         "merged_customers")
    out_dir = out_dir or new_run_dir(spark, "merge_customers")
    write_table(customers.join(merged, "customer_id", "left_anti"), out_dir, "customers")
    write_table(with_survivors(accounts, merged, now), out_dir, "accounts")
    write_table(with_survivors(reports, merged), out_dir, "credit_history")
    write_table(merged, out_dir, "merged_customers")
    publish(spark, out_dir)
    return read_written(spark, out_dir, "accounts")
