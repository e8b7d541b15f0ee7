"""URL parts and curated rules against plain Python; mined rules against counting every combination."""

import random
from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from loanrisk.llm import url_rules as ur

RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]
URLS = [None, "", "no scheme/", "http://A.Example.NET/en/1?x#y", "http://example.net/EN/", "http://example.net", "http://example.net?q=/en/",
        "https://badexample.net/en/", "http://net/", "http://x.example.com/de/a\nb", "http://example.com/de", "ftp://fr.org/fr/#", "http:///p",
        "a://b://c.org/fr/", "http://ÄB.org/fr/", "http://org/fr/x", "http://example.com/en/" + "x" * 50_000, "http://..net/"]


def _plain(url):
    if not url or "://" not in url:
        return "", "", None, None
    rest = url.split("://", 1)[1]
    end = min([rest.find(c) for c in "/?#" if c in rest] + [len(rest)])
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:end])
    path = rest[end:].split("?")[0].split("#")[0]
    fits = [(len(r), r, v) for v, r in RULES for h, _, p in [r.partition("/")]
            if (host == h or host.endswith("." + h)) and path.startswith("/" + p)]
    return (host, path, *(max(fits)[1:] if fits else (None, None)))


def test_curated_rules_match_plain_python(spark):
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(URLS)], "page_id long, url string, host string")
    got = {r.page_id: r for r in ur.judge_urls(pages, RULES).collect()}
    assert len(got) == len(URLS)
    for i, url in enumerate(URLS):
        host, path, rule, verdict = _plain(url)
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule), url
        assert verdict in (None, got[i].verdict) and got[i].verdict in ("allow", "block")
    assert ur.judge_urls(pages.limit(0), RULES).count() == 0


def test_mined_rules_match_counting(spark):
    rng = random.Random(2)
    rows = []
    for _ in range(400):
        tokens = sorted(rng.sample("abcdef", rng.randint(1, 4)))
        rows.append((tokens, "block" if {"a", "b"} <= set(tokens) or ("c" in tokens and rng.random() < 0.95) else "allow"))
    got = {(tuple(r.tokens), r.verdict): r.confidence
           for r in ur.mine_rules(spark.createDataFrame(rows, "tokens array<string>, verdict string"), 0.05, 0.9).collect()}
    all_, with_verdict = Counter(), Counter()
    for tokens, verdict in rows:
        for n in (1, 2, 3):
            for some in combinations(tokens, n):
                all_[some] += 1
                with_verdict[some, verdict] += 1
    share = Counter(v for _, v in rows)
    good = {(t, v): c / all_[t] for (t, v), c in with_verdict.items()
            if c >= 0.05 * len(rows) and c / all_[t] >= 0.9 and c / all_[t] > share[v] / len(rows)}
    expected = {k: c for k, c in good.items()
                if not any(good.get((tuple(x for x in k[0] if x != out), k[1]), 0) >= c for out in k[0])}
    assert set(got) == set(expected) and all(abs(got[k] - c) < 1e-9 for k, c in expected.items())


def test_long_fixed_paths_are_mined_as_one(spark):
    fixed = [f"path:p{i:02}" for i in range(30)]
    rows = [([*fixed, f"leaf{i}"], "block") if i % 2 else ([f"leaf{i}", "news"], "allow") for i in range(1000)]
    got = ur.mine_rules(spark.createDataFrame(rows, "tokens array<string>, verdict string")).collect()
    assert sorted((r.tokens, r.verdict) for r in got) == sorted([(["news"], "allow"), *(([t], "block") for t in fixed)])


def test_mined_rules_decide_open_urls(spark):
    pages = spark.range(600).select(F.col("id").alias("page_id"), F.concat(
        F.lit("http://h"), F.col("id") % 7, F.when(F.col("id") % 3 == 0, ".net/casino/").when(F.col("id") % 3 == 1, ".org/fr/news/")
        .otherwise(F.when(F.col("id") % 2 == 0, ".com/casino/").otherwise(".com/news/")), F.col("id")).alias("url"))
    got = ur.judge_urls(pages, RULES).filter("page_id % 3 = 2").groupBy((F.col("page_id") % 2).alias("odd"), "verdict").count().collect()
    assert {(r.odd, r.verdict) for r in got} == {(0, "block"), (1, "allow")}


def test_parts_after_a_date_decide_open_urls(spark):
    day = "/2024/05/12/"
    pages = spark.range(600).select(F.col("id").alias("page_id"), F.concat(
        F.lit("http://a.b.c.h"), F.col("id") % 7, F.when(F.col("id") % 3 == 0, f".net{day}casino/win/").when(F.col("id") % 3 == 1, f".org/fr{day}news/")
        .otherwise(F.when(F.col("id") % 2 == 0, f".com{day}casino/win/").otherwise(f".com{day}news/")), F.col("id")).alias("url"))
    got = ur.judge_urls(pages, RULES).filter("page_id % 3 = 2").groupBy((F.col("page_id") % 2).alias("odd"), "verdict").count().collect()
    assert {(r.odd, r.verdict) for r in got} == {(0, "block"), (1, "allow")}
    tokens = spark.range(1).select(ur.url_tokens(F.lit("casino.a.b.c.com"), F.lit("/1/x/2/y/z/w"))).first()[0]
    assert set(tokens) == {"host:casino", "host:a", "host:b", "host:c", "host:com", "path:x", "path:y", "path:z", "path:w"}
