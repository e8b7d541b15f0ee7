"""Quality rules: held-out accuracy, the compiled expression against plain evaluation, odd inputs."""

import math

from pyspark.sql import functions as F

from loanrisk.llm import rule_ensemble as re_


def test_held_out_accuracy(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    found = re_.score_documents(docs, labels)
    assert found.count() == docs.count()
    right, n = found.join(labels, "doc_id").filter("held_out").agg(
        F.avg((F.col("predicted") == F.col("quality")).cast("int")), F.count("*")).first()
    assert n > 40 and right > 0.93


def test_expression_matches_plain_evaluation(spark):
    rules = ((re_.Rule(frozenset({("log_words", True, 1.5), ("symbol_share", False, 0.2)})), 2.0),
             (re_.Rule(frozenset({("upper_share", True, 0.4)})), -3.0))
    texts = ["one two three four five", "ONE TWO THREE FOUR", "a # b", "", None, "word " * 100_000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, text_statistics string")
    got = re_.with_quality_score(docs, re_.RuleEnsemble(rules, 0.5), "score").orderBy("doc_id").collect()
    assert got[0].text_statistics == "x" and got[3].text == ""
    odds = [2.5, 0.5 + 2 - 3, 0.5, 0.5, 0.5, 2.5]
    assert all(math.isclose(r.score, 1 / (1 + math.exp(-o))) for r, o in zip(got, odds))


def test_labels_of_one_kind_or_none(spark):
    docs = spark.createDataFrame([(1, "good text", 0), (2, None, 0), (2, None, 0), (3, "", 0)], "doc_id long, text string, score int")
    one_kind = spark.createDataFrame([(1, 1), (2, 1), (3, None), (99, 0)], "doc_id long, quality int")
    for labels in (one_kind, one_kind.limit(0)):
        got = re_.score_documents(docs, labels).collect()
        assert len(got) == 4 and len({r.score for r in got}) == 1 and got[0].score >= 0.5
    assert re_.score_documents(docs.limit(0), one_kind).count() == 0
