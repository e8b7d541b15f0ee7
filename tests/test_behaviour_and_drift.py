"""Point-in-time features, drift of requests, and the choice of a model by cross-validation."""

import datetime as dt
import itertools
import json
import random

import pytest
from loanrisk.plans import model as PM
from loanrisk.plans import model_sql as SM
from tests.oracle import compare


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", [(PM.build_behaviour_training_set, SM.BUILD_BEHAVIOUR_TRAINING_SET_SQL), (PM.request_drift, SM.REQUEST_DRIFT_SQL)])
def test_job_matches_reference_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    compare(job(spark, folder), folder, sql)


def test_facts_that_became_known_later_change_nothing(spark, sf0001, tmp_path):
    cutoff = dt.date(2024, 12, 31)
    before = sorted(map(str, PM.build_behaviour_training_set(spark, sf0001, cutoff).collect()))
    for name in ("loans", "accounts", "delinquencies", "payments", "credit_history"):
        rows = spark.read.parquet(f"{sf0001}/{name}.parquet")
        if name in ("payments", "credit_history"):  # the same facts again as new ones that landed after the cut-off
            key = rows.columns[0]
            rows = rows.unionByName(rows.selectExpr(f"-{key} AS {key}", *[c for c in rows.columns[1:] if c != "created_at"],
                                                    "timestamp'2025-01-01 00:00:00' AS created_at"))
        rows.write.parquet(f"{tmp_path}/{name}.parquet")
    assert before and sorted(map(str, PM.build_behaviour_training_set(spark, str(tmp_path), cutoff).collect())) == before
    stored = spark.read.parquet(PM.build_behaviour_training_set(spark, sf0001, cutoff, str(tmp_path / "out")).inputFiles()[0])
    assert {r.cutoff for r in stored.collect()} == {cutoff}


def test_chosen_model_is_saved(spark, sf0001, tmp_path):
    rows = PM.select_default_model(spark, sf0001, str(tmp_path / "model"), depths=(2, 4)).collect()
    assert [(r.max_depth, r.fold) for r in rows] == [(d, f) for d in (2, 4) for f in range(3)]
    labelled = PM.labelled_frame(spark, sf0001).count()
    assert all(sum(r.n_rows for r in rows if r.max_depth == d) == labelled for d in (2, 4))
    means = {d: sum(r.auc for r in rows if r.max_depth == d) / 3 for d in (2, 4)}
    assert {r.max_depth for r in rows if r.chosen} == {max(means, key=means.get)}
    run = PM.model_runs(spark, str(tmp_path / "model")).first()
    assert len(json.loads(run.metrics)["cross_validation"]) == 6
    model, _, _ = PM.load_model(spark, str(tmp_path / "model"))
    assert max(t.depth for t in model.stages[-1].trees) <= max(means, key=means.get)
    assert PM.score_portfolio_loans(spark, sf0001, str(tmp_path / "model"), out_dir=str(tmp_path / "scored")).count() > 0
