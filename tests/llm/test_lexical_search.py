"""Ranked documents against scoring every document for every item."""

import math
import random
import re
from collections import Counter

import pytest

from loanrisk.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def _by_scoring_all(docs, items, k):
    held = [(i, Counter(_terms(t))) for i, t in docs]
    sizes = [sum(c.values()) for _, c in held]
    n_docs, n_words = sum(s > 0 for s in sizes), sum(sizes)
    with_term = Counter(t for _, c in held for t in c)
    out = {}
    for item, text in items:
        scored = []
        for (doc, counts), size in zip(held, sizes):
            score = 0
            for t in set(_terms(text)) & set(counts):
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * with_term[t] + 1)))
                score += weight * (10**9 * counts[t] // (1000 * counts[t] + 8 * (10 + 90 * size * n_docs // n_words)))
            if score > 0 and doc is not None:
                scored.append((-score, doc))
        out |= {(item, rank): (doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:k], 1)}
    return out


@pytest.mark.parametrize("block_postings, block_bytes", [(lexical_search.BLOCK_POSTINGS, 16 << 20), (200, 900)])
def test_matches_scoring_all(spark, monkeypatch, block_postings, block_bytes):
    rng = random.Random(9)
    rare = [f"w{i}" for i in range(400)]
    common = ["the", "of", "É", "日本", "x\x80", "2"]
    texts = [None, "", "...", "of", "OF the", "the " * 50_000]
    texts += [" ".join(rng.choice(common if rng.random() < 0.7 else rare) for _ in range(rng.choice([3, 20, 80]))) for _ in range(500)]
    texts += texts[20:60]  # copies tie
    docs = [(i if i != 30 else None, t) for i, t in enumerate(texts)] + [(40, texts[40])]
    items = [(i, " ".join(rng.choice(common + rare[:60]) for _ in range(rng.choice([1, 5, 40])))) for i in range(30)]
    items += [(90, None), (91, ""), (92, "unheard words"), (93, "The the THE")]
    table = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, rank int").repartition(3)
    got = lexical_search.best_documents(table, spark.createDataFrame(items, "item_id long, text string"), 10,
                                        block_bytes, block_postings).collect()
    assert {(r.item_id, r["rank"]): (r.doc_id, r.score) for r in got} == _by_scoring_all(docs, items, 10)
    assert len(got) == len({(r.item_id, r["rank"]) for r in got})


def test_lists_that_cannot_matter_are_only_looked_up():
    """Many runs of documents, where most lists stay optional, against plain sums."""
    import numpy as np
    rng = np.random.default_rng(1)
    n = 3 * lexical_search.RUN_DOCUMENTS
    lists = [np.flatnonzero(rng.random(n) < share) for share in (0.9, 0.5, 0.2, 0.02, 0.001)]
    docs, terms = np.concatenate(lists), np.repeat(np.arange(5), [len(x) for x in lists])
    scores = rng.integers(1, 1000, len(docs)) * np.array([1, 2, 5, 50, 200])[terms]
    block = lexical_search.PostingBlock(np.arange(n), docs, terms, scores, 5)
    best = lexical_search.Best(10)
    block.search(np.arange(5), best)
    total = np.bincount(docs, scores, n).astype(np.int64)
    assert best.ids.tolist() == np.lexsort((np.arange(n), -total))[:10].tolist()


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "some words")], "item_id long, text string")
    assert lexical_search.best_documents(docs.limit(0), items).count() == 0
    assert lexical_search.best_documents(docs, items.limit(0)).count() == 0
