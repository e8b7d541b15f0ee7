"""The corpus pipeline on documents built here. All personal data is invented."""

import random

import corpus_pipeline
from loanrisk.session import materialise


def test_each_stage_takes_effect(spark):
    rng = random.Random(4)
    english = "the of and to in is that it was for on are with as his they be at one have this from or had by".split()
    german = "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden".split()
    prose = [(i, " ".join(rng.choice(w) for _ in range(150)) + " write to jane.55@mail4.example.com", lang, "s", 1)
             for i, (w, lang) in enumerate([(english, "en"), (german, "de")] * 15)]
    odd = [(100, prose[0][1], "en", "s", 1), (101, None, "en", None, None), (102, "1234 !", None, "s", 6), (103, "too short", "en", "s", 9),
           (104, "again and " * 100, "en", "s", 1), (105, "", "de", "s", 0)]
    docs = spark.createDataFrame(prose + odd, "doc_id long, text string, lang string, source string, n_chars long")
    kept = []
    for name, stage in corpus_pipeline.STAGES:
        columns = docs.columns
        docs = materialise(stage(spark, docs, ""), "test-stage")
        ids = {r.doc_id for r in docs.select("doc_id").collect()}
        kept.append(ids)
        if name != "packing":
            assert docs.columns == columns
        if name == "personal_data":
            assert docs.filter("text like '%jane.55@%'").count() == 0
    everyone = set(range(30))
    assert kept[0] == everyone | {100, 103, 104}
    assert kept[1] == everyone | {100}
    assert kept[2] == kept[3] == kept[4] == everyone


def test_empty_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in corpus_pipeline.STAGES:
        docs = materialise(stage(spark, docs, ""), "test-stage")
    assert docs.count() == 0
