"""Word and line counts against plain counting; the n-gram model against the smoothing formulas."""

import math
import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from loanrisk.llm import ngram_quality as nq
from loanrisk.llm import text_statistics as ts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _plain(text):
    text = text or ""
    words = WORD.findall(text)
    windows = list(zip(words, words[1:], words[2:]))
    often = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(inside))


TEXTS = ["", None, " \n\t", "a b c a b c", "a a a a a", "x y\x1cz  é\n\nx\n x\nx", "# | <b>\r\n# | <b>\n", "one two " * 9,
         "w1 w2 w3 w4 " * 40_000, "\n".join("abcab")]


def test_counts_match_plain_counting():
    got = ts.repeat_statistics(pa.array([t or "" for t in TEXTS], pa.large_string()))
    assert list(zip(*(v.tolist() for v in got.values()))) == [_plain(t) for t in TEXTS]


def test_many_distinct_words_take_the_other_numbering():
    codes = nq.np.array([0, 1, 2, 5, 0, 1, 2])
    assert ts.words_in_repeated_windows(codes, 9) == ts.words_in_repeated_windows(codes, 1 << 22) == 6


@pytest.mark.parametrize("block", [7, 1 << 20])
def test_ngrams_of_many_texts_match_those_of_each(monkeypatch, block):
    monkeypatch.setattr(nq, "BLOCK", block)
    texts = ["a", "", "the  cat\nsat", "ñandú🙂 the", " ", "the" * 50, "x"]
    plain = [nq.text_ngrams(" ".join(t.split())) for t in texts]
    words = nq.WordTable(pa.array(texts, pa.large_string()))
    counted = Counter()
    for row in nq.TextGrams(words).counted(nq.np.ones(len(texts), int)).to_pylist():
        counted[row["gram"]] += row["n"]
    assert counted == Counter(g for grams in plain for g in grams) and " cat" in counted
    grams = sorted(counted)
    hashes = nq._mixed(nq._code_points("".join(grams)), nq.np.arange(len(grams)) * nq.ORDER, nq.ORDER)
    order = nq.np.argsort(hashes)
    got = nq.TextGrams(words).sums(hashes[order], order.astype(float), len(texts))
    assert got.tolist() == [[sum(map(grams.index, found)), len(found)] for found in plain]


def test_model_matches_the_formulas(spark):
    text = "the then there other others this that these those hat heat tea eat ate the the then"
    other = "zebra heat the zebra"
    docs = spark.createDataFrame([(text,), (None,), ("",), (other,), (other,)], "text string")
    levels = {nq.ORDER: Counter(g for t in (text, other) for g in nq.text_ngrams(t))}
    for n in range(nq.ORDER - 1, 0, -1):
        levels[n] = Counter(g[1:] for g in levels[n + 1])

    def chance(gram):
        if not gram:
            return 1 / (len(levels[1]) + 1)
        table = levels[len(gram)]
        n1, n2, n3, n4 = (max(1, sum(c == k for c in table.values())) for k in (1, 2, 3, 4))
        y = n1 / (n1 + 2 * n2)
        d = [min(max(v, 0.1), top) for v, top in ((1 - 2 * y * n2 / n1, 0.9), (2 - 3 * y * n3 / n2, 1.5), (3 - 4 * y * n4 / n3, 2.0))]
        after = {g: c for g, c in table.items() if g[:-1] == gram[:-1]}
        if not after:
            return chance(gram[1:])
        taken = {g: d[min(c, 3) - 1] for g, c in after.items()}
        own = (after[gram] - taken[gram]) / sum(after.values()) if gram in after else 0
        return own + sum(taken.values()) / sum(after.values()) * chance(gram[1:])

    counts = spark.createDataFrame(list(levels[nq.ORDER].items()), "gram string, n long")
    got = {r.gram: r.log_p for r in nq.log_probabilities(counts).collect()}
    assert got == pytest.approx({g: math.log(chance(g)) for g in levels[nq.ORDER]}, rel=1e-9)
    scored = {r.text: r.q.log_perplexity for r in nq.with_perplexity(docs, "q").collect()}
    expected = {t: -sum(math.log(chance(g)) for g in nq.text_ngrams(t)) / (len(t) + 1) for t in (text, other)}
    assert scored == pytest.approx(expected | {None: 0, "": 0}, rel=1e-9)


def test_model_keeps_every_ngram_apart(spark):
    # Made up for the test: more distinct n-grams than a table of 2^21 places could tell apart.
    counts = spark.range(3_000_000).selectExpr("lpad(conv(id, 10, 36), 5, '0') gram", "1 + id % 3 n")
    found = nq.log_probabilities(counts, 5)
    assert found.select("gram").distinct().count() == 3_000_000


def test_rules_keep_prose_and_reject_noise(spark):
    words = "the quick brown fox jumps over a lazy dog while many small birds sing in old green trees near our house".split()
    rng = random.Random(5)
    prose = [" ".join(rng.choice(words) for _ in range(120)) for _ in range(30)]
    noise = " ".join(f"{(i * 7919) % 99991:x}#%{i}" for i in range(80))
    texts = [*prose, noise, None, "short", "again " * 60]
    docs = spark.createDataFrame([(i, t, "en", 0) for i, t in enumerate(texts)], "doc_id int, text string, lang string, band int")
    judged = {r.doc_id: r.q for r in nq.with_quality(docs, "q").collect()}
    for i, t in enumerate(texts):
        n, *_, repeated = _plain(t)
        assert judged[i].base_failed == (n < 50 or 100 * repeated > 50 * n)
        assert not (judged[i].base_failed and judged[i].kept)
    assert not judged[30].kept and all(judged[i].kept for i in range(30))
    copies = docs.filter("doc_id < 30").unionByName(spark.range(200).selectExpr(
        "int(id + 100) doc_id", f"'{prose[0]}' text", "'en' lang", "0 band"))
    assert nq.keep_good_documents(copies).count() == 230  # a much copied text does not push the others out
    kept = nq.keep_good_documents(docs)
    assert kept.columns == docs.columns and 30 not in {r.doc_id for r in kept.collect()}
    assert nq.keep_good_documents(docs.limit(0)).count() == 0


def test_band_follows_the_spread_of_a_language_with_many_texts(spark):
    words = "the quick brown fox jumps over a lazy dog while many small birds sing in old green trees near our house".split()
    rng = random.Random(6)
    prose = [" ".join(rng.choices(words, k=1000)) for _ in range(150)]
    # Made up for the test: prose in which every fortieth word is mangled.
    mangled = " ".join(w[::-1] if i % 40 == 0 else w for i, w in enumerate(rng.choices(words, k=1000)))
    docs = spark.createDataFrame(list(enumerate([*prose, mangled])), "doc_id int, text string")
    judged = {r.doc_id: r.q for r in nq.with_quality(docs, "q").collect()}
    inside = [judged[i].log_perplexity for i in range(150)]
    assert max(inside) < judged[150].log_perplexity < max(inside) + 0.12
    assert not judged[150].kept and sum(judged[i].kept for i in range(150)) >= 148
