"""The tree of shared beginnings against one built from every beginning."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from loanrisk.llm import conversation_tree

COLUMNS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def _by_listing_beginnings(rows, ids=()):
    turns = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    turns = {c: [t[2:] for t in sorted(held)] for c, held in turns.items()} | {c: [] for c in ids if c not in turns}
    members = defaultdict(list)
    for conv, held in turns.items():
        for d in range(len(held) + 1):
            members[tuple(held[:d])].append(conv)
    out, inner, below_of = set(), {m[:-1] for m in members if m}, defaultdict(list)
    for m in members:
        for d in range(len(m) + 1):
            below_of[m[:d]].append(m)
    for node, convs in members.items():
        below = below_of[node]
        leaves = [m for m in below if m not in inner]
        saved = sum((len(members[m]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", m[-1][1])) for m in below if m)
        ends = ",".join(str(c) for c in sorted(convs) if len(turns[c]) == len(node))
        out.add((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
                 sum(len(m) == len(node) + 1 for m in below), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return out


def _made_up_conversations():
    """Made-up chat turns: shared beginnings, copies, one long conversation and odd values."""
    rng = random.Random(2)
    told = [("user", "hello there"), ("assistant", "good  day\tto you"), ("user", ""), (None, None), ("user", "a b c d")]
    rows = [(c, t, *rng.choice(told[:2 + t % 4])) for c in range(0, 400, 2) for t in range(rng.randrange(1, 7))]
    rows += [(c, t, "user", "copy") for c in range(5001, 5041, 2) for t in range(3)]
    rows += [(c, t, "user", f"step {t}") for c in (7001, 7003) for t in range(150 + c % 5)]
    rows += [(8001, None, "user", "first"), (8001, None, "user", "first"), (8001, 3, "b", "x"), (8001, 3, "a", "x"), (None, 1, "user", "nobody"),
             (-5, 1, "user", "hello there")]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("task_nodes", [conversation_tree.TASK_NODES, 12])
def test_matches_listing_beginnings(spark, monkeypatch, task_nodes):
    monkeypatch.setattr(conversation_tree, "GROUP_BITS", 4)
    rows = _made_up_conversations()
    ids = [(-9,), (0,), (6,), (9999,), (None,)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    tree = conversation_tree.prefix_tree(table, spark.createDataFrame(ids, "conv_id long"), task_nodes)
    got = [tuple(r) for r in tree.select(*COLUMNS).collect()]
    assert len(got) == len(set(got))
    assert set(got) == _by_listing_beginnings(rows, [i for i, in ids if i is not None])


def test_empty_table_and_conversations_without_turns(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversation_tree.prefix_tree(empty).count() == 0
    only = conversation_tree.prefix_tree(empty, spark.createDataFrame([(3,), (12,)], "conv_id long")).select(*COLUMNS).collect()
    assert [tuple(r) for r in only] == [(3, 0, None, 2, 0, 1, 0, hashlib.sha256(b"3,12").hexdigest())]
