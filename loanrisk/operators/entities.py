"""Resolution of customer records that belong to the same person.

Two records are linked when their legacy id (trimmed, upper-cased) is equal
and non-empty, or when trimmed lower-cased first and last names and the
birth date are all present and equal. Groups are the connected components
of these links.

Records are not paired with each other (a popular key would produce a
quadratic number of pairs). Each record is linked to the smallest customer_id
that has its match key, and the components of these links are the groups.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanrisk.functions.parsing import strip_spaces
from loanrisk.operators.components import component_members


def match_keys(customers: DataFrame) -> DataFrame:
    """Distinct (customer_id, key) pairs; a customer can have up to two keys."""
    legacy = F.upper(strip_spaces(F.col("external_customer_id")))
    first, last = F.lower(strip_spaces(F.col("first_name"))), F.lower(strip_spaces(F.col("last_name")))
    by_legacy = customers.select(
        "customer_id", F.when(legacy != "", F.concat(F.lit("x:"), legacy)).alias("key"))
    by_name = customers.select(
        "customer_id",
        F.when(first.isNotNull() & last.isNotNull() & F.col("birth_date").isNotNull(),
               F.to_json(F.array(first, last, F.col("birth_date").cast("string")))).alias("key"))
    return by_legacy.unionByName(by_name).filter(F.col("key").isNotNull()).distinct()


def connected_groups(customers: DataFrame) -> DataFrame:
    """One row per customer: group_id (smallest customer_id of its group) and group_size."""
    keys = match_keys(customers)
    shared = (keys.groupBy("key").agg(F.min("customer_id").alias("first_id"), F.count(F.lit(1)).alias("n"))
              .filter("n > 1"))
    members = component_members(keys.join(shared, "key").select("customer_id", "first_id"))
    labels = (customers.select("customer_id").distinct()
              .join(members, F.col("customer_id") == F.col("node"), "left")
              .select("customer_id", F.coalesce("component", "customer_id").alias("group_id")))
    sizes = labels.groupBy("group_id").agg(F.count(F.lit(1)).cast("bigint").alias("group_size"))
    return labels.join(sizes, "group_id").select("customer_id", "group_id", "group_size")


def with_survivors(rows: DataFrame, merged: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """``rows`` of merged customers moved to the surviving one; ``updated_at`` of those becomes ``now``.

    ``merged`` has one row (customer_id, surviving_id) for each removed customer.
    """
    found = rows.join(merged.withColumnRenamed("customer_id", "__removed"), F.col("customer_id") == F.col("__removed"), "left")
    changed = {"customer_id": F.coalesce("surviving_id", "customer_id")}
    if now is not None:
        changed["updated_at"] = F.when(F.col("surviving_id").isNotNull(), F.lit(now)).otherwise(F.col("updated_at"))
    return found.select(*(changed.get(c, F.col(c)).alias(c) for c in rows.columns))
