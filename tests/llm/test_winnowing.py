"""Shared passages against a plain search for every run of words."""

import random
import re

import pytest

from loanrisk.llm import winnowing

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def _by_search(text, items, n):
    words, hit, held = _words(text), set(), set()
    for name, item in items:
        item = _words(item)
        size = min(n, len(item))
        runs = {tuple(item[i:i + size]) for i in range(len(item) - size + 1)} if size else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i:i + size]) in runs:
                hit |= set(range(i, i + size))
                held.add(name)
    return len(words), hit, {str(x) for x in held if x is not None}


def _made_up_texts():
    rng = random.Random(5)
    vocabulary = ["ab", "Ab", "é", "É", "x9", "long-word", "1", "of", "the", "日本", "a\x80b", "q"]
    items = [(i, " ".join(rng.choice(vocabulary) for _ in range(rng.choice([1, 2, 3, 4, 9, 10, 11, 30])))) for i in range(40)]
    items += [(3, items[3][1]), (4, "another text of the same item"), (None, "this item has no id but words"), (50, None),
              (51, ""), (52, "- . !"), (53, "of of of of of of of of of of of of")]
    texts = [None, "", "...", "of " * 30, "of " * 11, "word", "日本"]
    for _ in range(120):
        parts = [" ".join(rng.choice(vocabulary) for _ in range(rng.randrange(12)))]
        for _ in range(rng.randrange(3)):
            words = (rng.choice(items)[1] or "").split(" ")
            start = rng.randrange(len(words))
            parts += [" ".join(words[start:start + rng.randrange(1, 20)]).upper(), rng.choice(vocabulary)]
        texts.append(rng.choice([" ", "\n", ", "]).join(parts))
    texts.append("start " + " filler" * 20_000 + " " + items[-1][1])
    return items, texts


@pytest.mark.parametrize("block_bytes", [winnowing.BLOCK_BYTES, 1000])
def test_matches_a_plain_search(spark, block_bytes):
    items, texts = _made_up_texts()
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, shared int")
    table = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: r for r in winnowing.with_shared_spans(docs, table, "found", block_bytes=block_bytes).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        found = got[i].found
        hit = {w for s in found.spans for w in range(s.start, s.stop)}
        assert (found.n_words, hit, set(found["items"])) == _by_search(text, items, 10), text
        assert all(a.stop < b.start for a, b in zip(found.spans, found.spans[1:]))
        assert len(found["items"]) == len(set(found["items"])) and got[i].shared == i


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words"), (None, None)], "doc_id long, text string")
    items = spark.createDataFrame([(1, "some words")], "item_id long, text string")
    assert winnowing.with_shared_spans(docs.limit(0), items).count() == 0
    nothing = winnowing.with_shared_spans(docs, items.limit(0)).collect()
    assert [(r.shared.n_words, r.shared.spans) for r in nothing] == [(2, []), (0, [])]
