"""Fingerprints and components against brute force over every pair."""

import random

import numpy as np
import pytest
import xxhash

from loanrisk.llm import simhash


def _fingerprint_by_counting(text, n=3):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    runs = [b" ".join(words[i:i + n]) for i in range(len(words) - n + 1)] or [b" ".join(words)] * bool(words)
    hashed = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashed) > len(hashed))


def _components(prints, max_bits=2):
    root = list(range(len(prints)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= max_bits:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return [find(i) for i in range(len(prints))]


def test_documents_match_brute_force(spark):
    rng = random.Random(3)
    base = [" ".join(rng.choice("ab cd ef gh ij kl mn".split()) for _ in range(60)) for _ in range(12)]
    texts = [None, "", " \t\n", "one", "One two", "é É x", "x\x0by z w"] + base
    for _ in range(80):
        words = rng.choice(base).split()
        words[rng.randrange(60)] = "new"
        texts.append(" ".join(words) if rng.random() < 0.5 else " ".join(words).upper())
    texts.append("word " * 150_000)
    rows = [(i, t, None) for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in simhash.near_duplicate_components(
        spark.createDataFrame(rows, "doc_id long, text string, component string")).collect()}
    prints = [_fingerprint_by_counting(t) if i < len(texts) - 1 else simhash.fingerprint(t) for i, t in enumerate(texts)]
    assert len(got) == len(texts)
    assert [int(got[i].fingerprint, 16) for i in range(len(texts))] == prints
    assert [got[i].component_id for i in range(len(texts))] == _components(prints)


@pytest.mark.parametrize("group_rows", [4, 64, 4096])
def test_links_of_any_layout_match_brute_force(spark, group_rows):
    rng = random.Random(group_rows)
    prints = {rng.getrandbits(64) for _ in range(150)} | {0, 2**64 - 1, 2**63}
    for p in list(prints)[:60]:  # a dense neighbourhood and chains
        for _ in range(3):
            p ^= 1 << rng.randrange(64)
            prints.add(p ^ (1 << rng.randrange(8)))
    prints = sorted(prints)
    signed = np.array(prints, dtype=np.uint64).view(np.int64).tolist()
    links = simhash.fingerprint_links(spark.createDataFrame([(b,) for b in signed], "bits long"), 2, group_rows).collect()
    at = {b: i for i, b in enumerate(signed)}
    root = _components(prints)
    joined = list(range(len(prints)))
    for a, b in links:
        old, new = joined[at[a]], joined[at[b]]
        joined = [new if x == old else x for x in joined]
    assert len({(x, y) for x, y in zip(joined, root)}) == len(set(root)) == len(set(joined))


def test_empty_table_and_kept_documents(spark):
    schema = "doc_id long, text string, bits int"
    assert simhash.near_duplicate_components(spark.createDataFrame([], schema)).count() == 0
    docs = spark.createDataFrame([(5, "a b c d", 1), (3, "A b c d", 2), (9, "other words are here", 3)], schema)
    assert sorted(r.doc_id for r in simhash.one_per_component(docs).collect()) == [3, 9]


def test_one_row_stays_of_repeated_and_unnamed_documents(spark):
    rows = [(3, "a b c d", 1), (3, "a b c d", 1), (5, "A b c d", 2), (None, "a b c d", 3),
            (None, "other words are here", 4), (None, "quite another text stands here", 5), (None, "quite another text stands here", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row_number int")
    kept = simhash.one_per_component(docs)
    assert kept.columns == docs.columns
    assert sorted(r.row_number for r in kept.collect()) == [1, 4, 5]
