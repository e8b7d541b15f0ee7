"""Archives read back to what was written; the merge against sorting."""

import hashlib
import heapq
import random

import pytest
from pyspark.sql import functions as F

from loanrisk.llm import warc
from loanrisk.session import new_run_dir

SAME = "<html>" + "same " * 40
PAGES = [(1, "http://b.example.org/x", SAME), (2, "http://www.a.example.org/", SAME), (3, None, None), (4, "http://a.example.org/", ""),
         (5, "http://a.example.org/%0A\r\nWARC-Type: fake", "short"), (6, "http://a.example.org/2", "short"), (7, "no url", "WARC/1.1\r\n\r\nx\r\n\r\nWARC/1.1\r\n"),
         (8, "http://é.example.org/", "é汉🙂\n" * 30), (9, "HTTP://B.example.org/x", SAME), (10, "http://c/", "y" * 2_000_000), (11, "http://c/", "z" * 100), (12, "http://c/", "z" * 100)]


def test_pages_come_back(spark):
    pages = spark.createDataFrame([(*p, "x") for p in PAGES], "page_id long, url string, html string, payload string")
    rows = {r.page_id: r for r in warc.archive_pages(pages).collect()}
    assert len(rows) == len(PAGES)
    first = {}
    for i, _, html in PAGES:
        body = (html or "").encode()
        origin = first.setdefault(body, i) if len(body) >= 100 else i
        r = rows[i]
        assert (r.payload_bytes, r.payload_digest) == (len(body), hashlib.sha256(body).hexdigest())
        assert (r.record_type, r.refers_to) == (("response", None) if origin == i else ("revisit", origin))
    assert warc.archive_pages(pages.limit(0)).count() == 0


def test_history_is_in_order_and_urls_survive(spark):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").withColumn(
        "captured_at", F.concat(F.lit("2025-01-0"), F.col("page_id") % 3, F.lit("T00:00:00Z"))).repartition(4)
    folder = new_run_dir(spark, "test-archives")
    warc.write_archives(pages, folder)
    captures = warc.read_captures(spark, folder)
    assert {int(r.page_id): r.url for r in captures.collect()} == {i: url for i, url, _ in PAGES}
    history = warc.merge_captures(warc.sorted_runs(captures)).collect()
    keys = [(r.url_key, r.captured_at, r.page_id) for r in history]
    assert keys == sorted(keys) and len(keys) == len(PAGES)
    assert [r.url_key for r in history if r.page_id in ("1", "2")] == ["org,example,a)/", "org,example,b)/x"]


@pytest.mark.parametrize("count", [0, 1, 2, 3, 7, 16])
def test_loser_tree_matches_a_heap(count):
    rng = random.Random(count)
    runs = [sorted(rng.randrange(20) for _ in range(rng.randrange(9))) for _ in range(count)]
    assert list(warc.LoserTree([iter(r) for r in runs])) == list(heapq.merge(*runs))


def test_damage_is_noticed():
    record = b"WARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    assert [(at, body) for _, at, body in warc.parse_records(record * 2)] == [(0, b"abc"), (len(record), b"abc")]
    with pytest.raises(ValueError):
        list(warc.parse_records(record.replace(b"abc", b"abcd")))
