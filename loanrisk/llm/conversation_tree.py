"""Conversations as a tree of shared beginnings, with totals of every subtree.

A node stands for all conversations that begin with the same turns; it is named
by the smallest of them and the number of those turns. Totals of subtrees are
added up by centroids: each component of the tree loses the node that leaves no
part with more than half of its weight, that node's part of the total goes to
all nodes on the path from it up to the component's top, and the parts go on
alike. So a conversation of any length, and a beginning that most conversations
share, take a number of steps that grows with the logarithm of the input only.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanrisk.operators.sequences import numbered
from loanrisk.session import materialise

#: Components with no more nodes are added up within one task.
TASK_NODES = 4_096
#: Successive turns of a conversation, or conversation ids, that one group holds at most.
GROUP_BITS = 10

NODE = ["conv_id", "depth"]
TOP = ["top_conv", "top_depth"]
TOTALS = ["n_leaves", "saved_tokens"]


def ordered_turns(conversations: DataFrame) -> DataFrame:
    """(conv_id, position, n_turns, role, text): turns numbered from 0 in the order of ``turn``, null first.

    Turns with the same number follow by role and text; a null role or text is
    empty. Rows without a conv_id belong to no conversation and are left out.
    """
    rows = conversations.filter(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn",
        *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")))
    placed = numbered(rows, ["conv_id", "turn", "role", F.substring("text", 1, 100)], "number")
    ranges = placed.groupBy("conv_id").agg(F.min("number").alias("first"), F.count("number").alias("n_turns"))
    return placed.join(ranges, "conv_id").select("conv_id", (F.col("number") - F.col("first")).alias("position"), "n_turns", "role", "text")


def _with_beginnings(turns: DataFrame) -> DataFrame:
    """(conv_id, depth, n_turns, words, a, b, before_a, before_b): a 128-bit key of the turns up to each one, and up to the one before.

    Keys combine the hashes of single turns and their positions, so that parts
    of a long conversation are worked out apart and then put together.
    """
    turns = turns.select("conv_id", "position", "n_turns", F.shiftright("position", GROUP_BITS).alias("part"),
                         F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"),
                         *(F.xxhash64(F.lit(i), "position", "role", "text").alias(c) for i, c in enumerate("ab")))
    so_far = Window.partitionBy("conv_id", "part").orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    earlier_parts = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = turns.groupBy("conv_id", "part").agg(*(F.bit_xor(c).alias(c) for c in "ab"))
    earlier = parts.select("conv_id", "part", *(F.bit_xor(c).over(earlier_parts).alias(f"earlier_{c}") for c in "ab")).filter("part > 0")
    keys = {c: F.bit_xor(c).over(so_far) for c in "ab"}
    joined = turns.select("*", *(k.alias(f"key_{c}") for c, k in keys.items())).join(earlier, ["conv_id", "part"], "left")
    whole = {c: F.col(f"key_{c}").bitwiseXOR(F.coalesce(F.col(f"earlier_{c}"), F.lit(0))) for c in "ab"}
    return joined.select("conv_id", (F.col("position") + 1).alias("depth"), "n_turns", "words", *(k.alias(c) for c, k in whole.items()),
                         *(k.bitwiseXOR(F.col(c)).alias(f"before_{c}") for c, k in whole.items()))


def _same(left: dict[str, Column]) -> Column:
    """A condition that holds where all given columns equal their expressions."""
    condition = F.lit(True)
    for name, value in left.items():
        condition = condition & (F.col(name) == value)
    return condition


def _without_centroids(active: DataFrame, places: DataFrame) -> DataFrame:
    """Takes the centroid out of each component: its part of the totals is added to it and all nodes above it.

    A component's heavy nodes, with more than half of its weight at or below
    them, are the path from its top to its centroid.
    """
    heavy = 2 * F.col("weight") > F.col("all")
    whole = active.groupBy(*TOP).agg(F.max("weight").alias("all"))
    centroids = (active.join(whole, TOP).filter(heavy).groupBy(*TOP)
                 .agg(F.max("all").alias("all"), F.max(F.struct("depth", "conv_id", "weight")).alias("centroid")))
    is_centroid = _same({"conv_id": F.col("centroid.conv_id"), "depth": F.col("centroid.depth")})
    below = places.select(F.col("conv_id").alias("member"), (F.col("depth") - 1).alias("above"), "node", "parent")
    split = active.join(centroids, TOP)
    split = split.join(below, (F.col("member") == F.col("conv_id")) & (F.col("above") == F.col("centroid.depth")), "left")
    inside = (F.col("depth") > F.col("centroid.depth")) & F.coalesce(F.col("parent") == F.col("centroid.conv_id"), F.lit(False))
    split = materialise(split.select(*active.columns, "centroid", "node", heavy.alias("heavy"), is_centroid.alias("done_now"),
                                     (inside | is_centroid).alias("inside")), "tree-split")
    sums = split.filter("inside").groupBy(*TOP).agg(*(F.sum(c).alias(f"sum_{c}") for c in TOTALS))
    on_path = F.col("heavy") & (~F.col("inside") | F.col("done_now"))
    changed = {f"more_{c}": F.col(f"more_{c}") + F.when(on_path, F.col(f"sum_{c}")).otherwise(0) for c in TOTALS}
    changed["weight"] = F.col("weight") - F.when(on_path, F.col("centroid.weight")).otherwise(0)
    changed["top_conv"] = F.when(F.col("inside"), F.col("node")).otherwise(F.col("top_conv"))
    changed["top_depth"] = F.when(F.col("inside"), F.col("centroid.depth") + 1).otherwise(F.col("top_depth"))
    changed["done"] = F.col("done_now")
    return split.join(sums, TOP).select(*(changed.get(c, F.col(c)).alias(c) for c in active.columns))


def _added_up(frame: pd.DataFrame) -> pd.DataFrame:
    """Totals of all nodes of whole components, from the deepest ones up."""
    nodes = pd.MultiIndex.from_arrays([frame["conv_id"], frame["depth"]])
    above = nodes.get_indexer(pd.MultiIndex.from_arrays([frame["parent_conv_id"], frame["depth"] - 1]))
    totals = frame[TOTALS].to_numpy(copy=True)
    order = np.argsort(-frame["depth"].to_numpy(), kind="stable")
    for rows in np.split(order, np.flatnonzero(np.diff(frame["depth"].to_numpy()[order])) + 1):
        rows = rows[above[rows] >= 0]
        np.add.at(totals, above[rows], totals[rows])
    out = frame[NODE].copy()
    out[TOTALS] = totals + frame[[f"more_{c}" for c in TOTALS]].to_numpy()
    return out


def _components_added_up(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``_added_up`` of rows sorted by component; the last component of a batch may go on in the next."""
    held = None
    for frame in frames:
        frame = frame if held is None else pd.concat([held, frame], ignore_index=True)
        last = (frame[TOP] == frame[TOP].iloc[-1]).all(axis=1) if len(frame) else pd.Series(dtype=bool)
        held = frame[last].reset_index(drop=True)
        if not last.all():
            yield _added_up(frame[~last].reset_index(drop=True))
    if held is not None and len(held):
        yield _added_up(held)


def subtree_totals(nodes: DataFrame, places: DataFrame, task_nodes: int = TASK_NODES) -> DataFrame:
    """(conv_id, depth, n_leaves, saved_tokens): a forest's own values, added up over each node's subtree.

    ``nodes`` have ``weight``, which is positive in itself and includes the
    nodes below; ``places`` name each conversation's node, and that one's
    parent, at every depth.
    """
    tops = places.filter("depth = 1").select(F.col("conv_id").alias("member"), F.col("node").alias("top_conv"))
    active = nodes.join(tops, F.col("conv_id") == F.col("member")).select(
        *NODE, "parent_conv_id", "top_conv", F.lit(1).cast("long").alias("top_depth"), "weight", *TOTALS,
        *(F.lit(0).cast("long").alias(f"more_{c}") for c in TOTALS), F.lit(False).alias("done"))
    done, small = [], []
    while True:
        active = materialise(active, "tree-components")
        done.append(active.filter("done").select(*NODE, *(F.col(f"more_{c}").alias(c) for c in TOTALS)))
        active = active.filter("NOT done")
        large = active.groupBy(*TOP).agg(F.count("depth").alias("n")).filter(F.col("n") > task_nodes).select(*TOP)
        small.append(active.join(large, TOP, "left_anti"))
        active = active.join(large, TOP, "left_semi")
        if active.isEmpty():
            break
        active = _without_centroids(active, places)
    rest = small[0]
    for more in small[1:]:
        rest = rest.unionByName(more)
    totals = rest.repartition(*TOP).sortWithinPartitions(*TOP).mapInPandas(
        _components_added_up, "conv_id long, depth long, n_leaves long, saved_tokens long")
    for more in done:
        totals = totals.unionByName(more)
    return totals


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's comma-joined parts, which follow one another in order."""
    node, digest = None, None

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"conv_id": [node[0]], "depth": [node[1]], "ends_sha256": [digest.hexdigest()]})

    for batch in batches:
        done = []
        for *now, ids in zip(*(batch.column(c).to_pylist() for c in (*NODE, "ids"))):
            if now == node:
                digest.update(b",")
            else:
                if node is not None:
                    done.append(row())
                node, digest = now, hashlib.sha256()
            digest.update(ids.encode())
        if done:
            yield pa.Table.from_batches(done).combine_chunks().to_batches()[0]
    if node is not None:
        yield row()


def _ends(places: DataFrame, turnless: DataFrame) -> DataFrame:
    """(conv_id, depth, ends_sha256) of nodes where conversations end: a digest of their ids in ascending order."""
    ends = places.filter("depth = n_turns").select(F.col("node"), "depth", "conv_id").union(turnless)
    parts = ends.groupBy("node", "depth", F.shiftright("conv_id", GROUP_BITS).alias("part")).agg(
        F.concat_ws(",", F.sort_array(F.collect_list("conv_id")).cast("array<string>")).alias("ids"))
    return (parts.select(F.col("node").alias("conv_id"), "depth", "part", "ids").repartition(*NODE)
            .sortWithinPartitions(*NODE, "part").mapInArrow(_digests, "conv_id long, depth long, ends_sha256 string"))


def prefix_tree(conversations: DataFrame, ids: DataFrame | None = None, task_nodes: int = TASK_NODES) -> DataFrame:
    """One row for each distinct beginning of ``conversations`` (conv_id, turn, role, text), down from the textless root.

    ``conv_id`` is the smallest conversation that begins so and ``depth`` the
    number of turns; both name the node. ``parent_conv_id`` names its parent,
    ``n_convs`` counts the conversations, ``n_children`` the nodes right below
    it and ``n_leaves`` the childless nodes of its subtree. ``saved_tokens`` are
    the words that need no second reading, because conversations share them, in
    the whole subtree. ``ends_sha256`` is a digest of the ids of conversations
    that end there. ``ids`` (conv_id) can name conversations without turns,
    which end at the root. For nulls and ties see ``ordered_turns``; repeated
    rows are turns of their own. Without conversations there is no row.
    """
    turns = ordered_turns(conversations)
    visits = materialise(_with_beginnings(turns), "tree-visits")
    key, before = ["depth", "a", "b"], ["before_a", "before_b"]
    groups = materialise(visits.groupBy(*key, *before).agg(
        F.min("conv_id").alias("node"), F.count("conv_id").alias("n_convs"), F.max("words").alias("words"),
        F.sum(F.col("n_turns") - F.col("depth") + 1).alias("weight")), "tree-groups")
    parents = groups.select(F.col("node").alias("parent"), F.col("depth").alias("up"), F.col("a").alias("up_a"), F.col("b").alias("up_b"))
    above = groups.join(parents, _same({"up": F.col("depth") - 1, "up_a": F.col("before_a"), "up_b": F.col("before_b")}), "left")
    known = visits.select("conv_id").distinct()
    everyone = known if ids is None else known.union(ids.select(F.col("conv_id").cast("long")).dropna()).distinct()
    root = everyone.agg(F.min("conv_id").alias("conv_id"), F.count("conv_id").alias("n_convs")).first()
    parent = F.when(F.col("depth") == 1, F.lit(root["conv_id"]).cast("long")).otherwise(F.col("parent"))
    named = materialise(above.select(*key, "node", parent.alias("parent"), "n_convs", "words", "weight"), "tree-nodes")
    places = materialise(visits.select("conv_id", "n_turns", *key).join(named.select(*key, "node", "parent"), key)
                         .select("conv_id", "n_turns", "depth", "node", "parent"), "tree-places")

    children = named.groupBy(F.col("parent").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(F.count("node").alias("n_children"))
    nodes = materialise(
        named.select(F.col("node").alias("conv_id"), "depth", F.col("parent").alias("parent_conv_id"), "n_convs", "words", "weight")
        .join(children, NODE, "left").select(
            *NODE, "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"), "weight",
            F.col("n_children").isNull().cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens")),
        "tree-nodes")
    totals = subtree_totals(nodes, places, task_nodes)
    tree = nodes.drop("weight", *TOTALS).join(totals, NODE)
    first_turns = nodes.filter("depth = 1").count()
    whole = nodes.agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in TOTALS)).first()
    top = [(root["conv_id"], 0, None, root["n_convs"], first_turns, max(1, whole["n_leaves"]), whole["saved_tokens"])] if root["n_convs"] else []
    tree = tree.unionByName(tree.sparkSession.createDataFrame(top, tree.schema))
    turnless = everyone.join(known, "conv_id", "left_anti").select(
        F.lit(root["conv_id"]).cast("long").alias("node"), F.lit(0).cast("long").alias("depth"), "conv_id")
    nothing = F.lit(hashlib.sha256().hexdigest())
    return tree.join(_ends(places, turnless), NODE, "left").select(
        *tree.columns, F.coalesce("ends_sha256", nothing).alias("ends_sha256"))
