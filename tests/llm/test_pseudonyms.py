"""Pseudonyms keep their format and checks, link equal values, and can be undone. All personal data here is invented."""

import datetime as dt
import re

from pyspark.sql import functions as F

from loanrisk.llm import pseudonyms as ps

KEY = "a key made up for this test"


def _luhn(text):
    digits = [int(c) for c in text if c.isdigit()][::-1]
    return sum(d if i % 2 == 0 else (2 * d if d < 5 else 2 * d - 9) for i, d in enumerate(digits)) % 10 == 0


def _replace(spark, texts, undo=False):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    return [r.text for r in ps.with_pseudonyms(docs, KEY, undo).orderBy("doc_id").collect()]


VALUES = {
    "4111 1111 1111 1111": r"\d{4} \d{4} \d{4} \d{4}", "4111111111111111": r"\d{16}",
    "+1 (017) 555-7713": r"\+1 \(\d{3}\) \d{3}-\d{4}", "+49 170 1234567": r"\+49 \d{3} \d{7}",
    "97.51.17.173": r"\d+\.\d+\.\d+\.\d+", "jane.doe.55@mail4.example.com": r"[a-z]{4}\.[a-z]{3}\.\d\d@mail4\.example\.com",
    "léa.43@mail4.example.com": r"l?.{3}\.\d\d@mail4\.example\.com",
    "DE89 3704 0044 0532 0130 00": r"DE\d\d \d{4} \d{4} \d{4} \d{4} \d\d", "GB82WEST12345698765432": r"GB\d\d[A-Z]{4}\d{14}",
    "1987-02-28": r"\d{4}-\d\d-\d\d", "28.02.1987": r"\d\d\.\d\d\.\d{4}", "078-05-1120": r"\d{3}-\d\d-\d{4}",
}


def test_formats_links_and_undo(spark):
    texts = [f"before {v} after, {v}" for v in VALUES] + ['token = "04dbebab91ab85687d33eeaaf9ac699e1188f962" x']
    got = _replace(spark, texts)
    for (value, form), new in zip(VALUES.items(), got):
        found = re.fullmatch(f"before ({form}) after, ({form})", new)
        assert found and found[1] == found[2] != value, (value, new)
        if value[0] == "4":
            assert _luhn(found[1])
    assert re.sub(r"\D", "", got[0]) == re.sub(r"\D", "", got[1])
    assert dt.date.fromisoformat(got[9][7:17])
    assert re.fullmatch(r'token = "[0-9a-z]{40}" x', got[-1]) and got[-1] != texts[-1]
    assert _replace(spark, got, undo=True) == texts


def test_what_is_not_personal_data_stays(spark):
    texts = [None, "", "4111111111111112", "version 1.2.3", "300.1.2.3", "2024-02-30", "GB83WEST12345698765432", "a@b", "1,234,567.00",
             "no numbers here", "x" * 100_000, "9" * 100_000, "a@" * 20_000, "1 2 3 4 5 " * 10]
    assert _replace(spark, texts) == texts


def test_neighbours_are_each_replaced(spark):
    line = "+1 (826) 555-4081 190.137.223.204 4111111111111111 5500005555555559"
    (new,) = _replace(spark, [line])
    assert not set(line.split()[1:]) & set(new.split()[1:]) and len(new.split()) == len(line.split())


def test_permutation_reaches_every_value_once(spark):
    values = spark.range(1000).select(F.array(F.floor(F.col("id") / 100), F.floor(F.col("id") / 10) % 10, F.col("id") % 10).alias("v"))
    sizes = F.array(*[F.lit(10).cast("long")] * 3)
    moved = {tuple(r[0]) for r in values.select(ps.feistel(F.col("v"), sizes, KEY, "test")).collect()}
    assert len(moved) == 1000 and all(0 <= x < 10 for v in moved for x in v)


def test_columns_stay(spark):
    docs = spark.createDataFrame([(1, "4111111111111111", 16, "x"), (1, None, None, "y")], "doc_id int, text string, n_chars long, found string")
    out = ps.with_pseudonyms(docs, KEY)
    assert out.columns == docs.columns and [r.n_chars for r in out.orderBy("found").collect()] == [16, None]
