"""Connected components of a graph given as a table of links.

Alternating star contraction: every node links its larger neighbours to the
smallest node it knows, then its smaller neighbours, until each component is
a star around its smallest node. Each step is a map-side-combined minimum and
one join that adaptive execution can split at a busy node; the number of
rounds grows with the logarithm of a component's size, not with the length of
its chains. The links are written out every round, so a lost executor costs
one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanrisk.session import materialise


def _down(links: DataFrame) -> DataFrame:
    """Distinct links pointing from the larger to the smaller node, without loops."""
    return (links.filter(F.col("a") != F.col("b"))
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())


def _join_larger(links: DataFrame) -> DataFrame:
    both = links.union(links.select("b", "a"))
    smallest = both.groupBy("a").agg(F.min("b").alias("low"))
    return (both.join(smallest, "a").filter(F.col("b") > F.col("a"))
            .select(F.col("b").alias("a"), F.least("a", "low").alias("b")))


def _join_smaller(links: DataFrame) -> DataFrame:
    smallest = links.groupBy("a").agg(F.min("b").alias("low"))
    joined = links.join(smallest, "a").select("b", "low")
    return joined.toDF("a", "b").union(smallest.select("a", F.col("low").alias("b")))


def _digest(links: DataFrame) -> tuple:
    hashed = F.xxhash64("a", "b").cast("decimal(38,0)")
    return tuple(links.agg(F.count(F.lit(1)), F.sum(hashed)).first())


def component_members(links: DataFrame) -> DataFrame:
    """(node, component) for every node that has a link to another node.

    ``links`` holds two columns of node ids of one type, in any direction,
    repeats and loops allowed. ``component`` is the smallest node reachable.
    Nodes without links to others are not returned; rows with a null end are
    ignored. An empty table gives no rows.
    """
    stars = materialise(_down(links.toDF("a", "b").dropna()), "components")
    seen = _digest(stars)
    while seen[0]:
        stars = materialise(_down(_join_smaller(_down(_join_larger(stars)))), "components")
        now = _digest(stars)
        if now == seen:
            break
        seen = now
    return stars.toDF("node", "component")
