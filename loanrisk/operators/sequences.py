"""Numbers and consecutive pairs of rows in an order, without one task per key.

Ordering all of a key's rows with a window sends the whole key to one task,
which breaks down when one key holds a large share of the rows. Here the
order is (day, then tie-break columns), so the work is split in two:

* pairs within one (key, day) are found by a window over that day only;
* pairs across days link each day's last row to the next day's first row,
  found by a window over one summary row per (key, day), whose number is
  bounded by the calendar rather than by the data.

Together they are exactly the consecutive pairs of the full order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanrisk.session import materialise

ROWS_PER_TASK = 500_000  # of a table that is spread over tasks


def spread(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df`` with equal ``keys`` in one task, over more tasks the more ``rows`` it has.

    What a task keeps in memory then depends on the size of neither the table
    nor its files. Grouping by the keys, and others with them, shuffles no more.
    """
    return df.repartition(max(df.sparkSession.sparkContext.defaultParallelism, -(-rows // ROWS_PER_TASK)), *keys)


def consecutive_pairs(df: DataFrame, key: str, day: str, tie_break: Sequence[str],
                      value: str) -> DataFrame:
    """(key, prev, cur) for every pair of consecutive rows of a key, ordered by (day, *tie_break)."""
    within_day = Window.partitionBy(key, day).orderBy(*tie_break)
    inside = (df.select(key, F.lag(value).over(within_day).alias("prev"), F.col(value).alias("cur"),
                        F.row_number().over(within_day).alias("__rn"))
              .filter(F.col("__rn") > 1).drop("__rn"))
    order = F.struct(*[F.col(c) for c in tie_break])
    ends = (df.groupBy(key, day)
            .agg(F.min_by(value, order).alias("first"), F.max_by(value, order).alias("last")))
    across_days = Window.partitionBy(key).orderBy(day)
    across = (ends.select(key, F.lag("last").over(across_days).alias("prev"), F.col("first").alias("cur"),
                          F.row_number().over(across_days).alias("__rn"))
              .filter(F.col("__rn") > 1).drop("__rn"))
    return inside.unionByName(across)


def numbered(df: DataFrame, order: Sequence[Column | str], name: str) -> DataFrame:
    """``df`` with a column ``name`` of gapless numbers from 0 in the given order, stored.

    Rows are sorted over all tasks by ranges of ``order``, so no task holds more
    than its range even if one key has most of the rows; equal rows are split
    too. Each task's first number comes from the row counts of the tasks before.
    """
    keys = [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = df.select("*", F.monotonically_increasing_id().alias("__row"), *(k.alias(f"__k{i}") for i, k in enumerate(keys)))
    by = [*(f"__k{i}" for i in range(len(keys))), "__row"]
    stored = materialise(ranged.repartitionByRange(*by).sortWithinPartitions(*by).drop(*by)
                         .withColumn("__at", F.monotonically_increasing_id()), "numbered")
    task = F.shiftright("__at", 33)  # the identifiers hold the task's number above the row's
    before, firsts = 0, []
    for row in sorted(stored.groupBy(task.alias("task")).agg(F.count("__at").alias("n")).collect()):
        firsts.append((row["task"], before))
        before += row["n"]
    offsets = df.sparkSession.createDataFrame(firsts, "__task long, __first long")  # one row per task
    in_task = F.col("__at") - F.shiftleft(F.col("__task"), 33)
    return (stored.join(F.broadcast(offsets), task == F.col("__task"))
            .select(*df.columns, (F.col("__first") + in_task).alias(name)))
