"""Laws of the trained model jobs (no SQL can state a forest's output)."""

import json

import pytest
from pyspark.sql import functions as F
from loanrisk.plans import model as PM
from loanrisk.sources.tables import read_table
from loanrisk.streaming import jobs as J
from loanrisk.streaming.sinks import read_batches


@pytest.fixture(scope="module")
def trained(spark, sf0001, tmp_path_factory):
    model_dir = str(tmp_path_factory.mktemp("model"))
    metrics = PM.train_default_model(spark, sf0001, model_dir=model_dir)
    return model_dir, {(r.metric, r["class"]): r.value for r in metrics.collect()}


def test_metrics_laws(spark, sf0001, trained):
    _, m = trained
    split = PM.stratified_split(spark, sf0001)
    test = {r.target: r["count"] for r in split.filter("split = 'test'").groupBy("target").count().collect()}
    assert m[("support", "0")] == test.get(0, 0)
    assert m[("support", "1")] == test.get(1, 0)
    for (metric, _), v in m.items():
        if metric != "support":
            assert 0.0 <= v <= 1.0
    assert set(c for _, c in m) == {"0", "1", "macro avg", "weighted avg", "all"}


def test_scoring_laws_and_reload(spark, sf0001, trained, tmp_path):
    model_dir, _ = trained
    scored = PM.score_requests_batch(spark, sf0001, model_dir=model_dir, out_dir=str(tmp_path / "a"))
    rows = scored.collect()
    assert rows
    for r in rows:
        assert 0.0 <= r.probability_default <= 1.0
        assert r.prediction_label == int(r.probability_default > 0.5)
        assert r.decision == ("alert" if r.prediction_label == 1 else "approved")
        assert r.probability_pct == round(r.probability_default * 100, 2)
    again = PM.score_requests_batch(spark, sf0001, model_dir=model_dir, out_dir=str(tmp_path / "b"))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, rows))


def test_stream_scoring_equals_batch(spark, sf0001, trained, tmp_path):
    model_dir, _ = trained
    batch = PM.score_requests_batch(spark, sf0001, model_dir=model_dir, out_dir=str(tmp_path / "batch"))
    stream = J.score_requests_stream(spark, sf0001, model_dir=model_dir, out_dir=str(tmp_path / "stream"))
    assert sorted(map(tuple, stream.collect())) == sorted(map(tuple, batch.collect()))


def test_portfolio_predictions(spark, sf0001, trained, tmp_path):
    model_dir, _ = trained
    preds = PM.score_portfolio_loans(spark, sf0001, model_dir=model_dir, out_dir=str(tmp_path / "p"))
    rows = preds.collect()
    assert len(rows) == len({r.loan_id for r in rows})
    assert all(float(r.threshold) == 0.5 and r.explain_json is None for r in rows)
    stored = spark.read.parquet(str(tmp_path / "p" / "predictions.parquet"))
    assert stored.select("prediction_id").distinct().count() == len(rows)


def test_stream_scoring_resumes_where_it_stopped(spark, sf0001, trained, tmp_path):
    model_dir, _ = trained
    batch = PM.score_requests_batch(spark, sf0001, model_dir=model_dir, out_dir=str(tmp_path / "batch"))
    requests, arriving = read_table(spark, sf0001, "score_requests"), str(tmp_path / "feed")
    for part in range(3):  # each delivery is scored by a run of its own
        requests.filter(F.col("request_id") % 3 == part).coalesce(1).write.mode("append").parquet(arriving)
        J.run_score_requests(spark, J.feed_dir(spark, arriving, "score_requests"), model_dir, str(tmp_path / "out"))
    got = read_batches(spark, str(tmp_path / "out" / "scored_requests")).drop("batch_id")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, batch.select(*got.columns).collect()))


def test_stream_scoring_equals_batch_with_repeated_deliveries(spark, odd, trained, tmp_path):
    model_dir, _ = trained
    batch = PM.score_requests_batch(spark, odd, model_dir=model_dir, out_dir=str(tmp_path / "batch"))
    stream = J.score_requests_stream(spark, odd, model_dir=model_dir, out_dir=str(tmp_path / "stream"))
    rows = stream.collect()
    assert len(rows) == len({(r.request_id, r.received_at) for r in rows})
    assert sorted(map(tuple, rows)) == sorted(map(tuple, batch.collect()))


def test_held_out_rows_beat_chance(trained):
    _, m = trained
    # balanced accuracy (mean recall of the two classes) above the 0.5 of a constant guess
    assert m[("recall", "macro avg")] > 0.5


def test_evaluation_covers_all_labelled_rows(spark, sf0001, trained):
    model_dir, _ = trained
    got = {(r.metric, r["class"]): r.value for r in
           PM.evaluate_saved_model(spark, sf0001, model_dir=model_dir).collect()}
    labelled = PM.labelled_frame(spark, sf0001)
    per_class = {r.t: r["count"] for r in
                 labelled.groupBy(F.col("default_flag").cast("int").alias("t")).count().collect()}
    assert got[("support", "0")] == per_class.get(0, 0)
    assert got[("support", "1")] == per_class.get(1, 0)
    runs = PM.model_runs(spark, model_dir).collect()
    assert any(r.model_name.endswith("evaluation") for r in runs)
    assert all(json.loads(r.metrics)["confusion_matrix"] for r in runs)
