"""Language predictions: odd texts, and accuracy on documents that were held out."""

import os

from pyspark.sql import functions as F

from loanrisk.llm import language_id as li

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_held_out_accuracy(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    found = li.predict_languages(docs, MODEL).join(docs.select("doc_id", "lang"), "doc_id").filter("held_out and lang is not null")
    right, total = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert total > 200 and right >= 0.97


def test_odd_texts_and_clashing_columns(spark):
    rows = [(1, "der Hund und die Katze", "de", 1), (2, "the dog and the cat", "en", 2), (3, None, "de", 3),
            (4, "", None, 4), (5, "123 %% !", "en", 5), (6, "und der Hund", None, 6), (6, "und der Hund", None, 6),
            (7, "the cat " * 50_000, None, 7), (None, "the dog", None, 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, language int")
    model = li.fit_language_model(docs, MODEL)
    assert model.languages == ["de", "en"]
    got = li.with_language(docs, model, "found").select("language", "found.*").collect()
    assert sorted((r.language, r.lang_pred) for r in got) == [
        (1, "de"), (2, "en"), (3, "und"), (4, "und"), (5, "und"), (6, "de"), (6, "de"), (7, "en"), (8, "en")]
    assert all(0 <= r.score <= 1 for r in got)
    kept = li.keep_known_languages(docs, MODEL)
    assert kept.schema.names == docs.schema.names
    assert sorted((r.language, r.lang) for r in kept.collect()) == [(1, "de"), (2, "en"), (6, "de"), (6, "de"), (7, "en"), (8, "en")]
    assert li.keep_known_languages(docs.limit(0), MODEL).count() == 0
    assert li.predict_languages(docs.limit(0), MODEL).count() == 0


def test_a_rare_language_is_learned_beside_a_large_one(spark, monkeypatch):
    monkeypatch.setattr(li, "LANGUAGES_AT_ONCE", 1)
    docs = spark.range(20_000).selectExpr("concat('the dog and the cat ', id) text", "'en' lang").union(
        spark.createDataFrame([("der Hund und die Katze", "de")], "text string, lang string"))
    model = li.fit_language_model(docs, MODEL)
    assert model.languages == ["de", "en"]
    asked = spark.createDataFrame([("und der Hund",), ("the cat",)], "text string")
    assert [r.found.lang_pred for r in li.with_language(asked, model, "found").collect()] == ["de", "en"]


def test_a_much_copied_language_is_learned_and_similar_ones_are_kept(spark):
    docs = spark.range(30_000).selectExpr("'der Hund und die Katze' text", "'de' lang").union(
        spark.range(10).selectExpr("'the dog and the cat' text", "concat('en', id) lang"))
    model = li.fit_language_model(docs, MODEL, per_language=100)
    assert len(set(model.language.tolist())) == len(model.languages) == 11  # every language has counted pieces
    asked = spark.createDataFrame([("the dog", "en1"), ("und", "de"), ("12", None)], "text string, lang string")
    similar = docs.filter("lang != 'de'").union(spark.createDataFrame([("der Hund", "de")], "text string, lang string"))
    kept = li.keep_known_languages(similar.union(asked), MODEL)
    assert kept.count() == 13
