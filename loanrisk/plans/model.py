"""Features, training, evaluation and scoring jobs for the default model.

A saved model is a folder holding the fitted pipeline (encoder, assembler,
forest), its category vocabulary, its ordered feature columns and the run
record. Scoring jobs load it once per job and apply it to whole DataFrames.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import inspect
import json
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.functions.encoders import decision, probability_pct
from loanrisk.operators import explain as X
from loanrisk.operators import features as FE
from loanrisk.operators import integrity as I
from loanrisk.operators import model as M
from loanrisk.operators.behaviour import behaviour_training_set, loan_behaviour
from loanrisk.operators.drift import stability_index
from loanrisk.operators.requests import distinct_requests
from loanrisk.operators.requests import validate_requests as validate
from loanrisk.operators.scoring import CellScorer, split_values
from loanrisk.operators.sequences import numbered
from loanrisk.operators.trees import fit_forests
from loanrisk.plans.common import AS_OF, log, read_analysis_frame, tables
from loanrisk.schemas import TABLES
from loanrisk.session import materialise, new_run_dir, work_dir
from loanrisk.sources.files import read_training_set, write_training_set
from loanrisk.sources.tables import append_new, read_if_there, read_written, table_path, write_table

MODEL_NAME = "default_random_forest"
MODEL_VERSION = "1"
WARNING_MODEL_NAME = "early_warning_forest"
MISSING = -1e12  # stands for a missing behaviour feature; below every real value, so trees can set it apart
FOREST = {"num_trees": 100, "max_depth": 30, "max_bins": 32, "seed": 42}
FEW_ROWS = 200_000  # from which Spark ML's own training is not slower than growing trees from cells


# ---------------------------------------------------------------- features

def labelled_frame(spark: SparkSession, folder: str) -> DataFrame:
    frame = read_analysis_frame(spark, folder)
    return FE.labelled_rows(frame)


def one_hot_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Category vocabulary of job and product type; position 0 is the all-zeros baseline."""
    return FE.vocabulary_rows(labelled_frame(spark, folder))


def build_training_set(spark: SparkSession, folder: str, out_dir: str | None = None,
                       as_of: dt.date = AS_OF) -> DataFrame:
    """Write the encoded training set and its vocabulary; return the training set.

    Rows with a NULL label are rejected and counted; a loan appearing on more
    than one row (several observations) is reported.
    """
    frame = read_analysis_frame(spark, folder)
    n_unlabelled = frame.filter(F.col("default_flag").isNull()).count()
    if n_unlabelled:
        log.warning("training set: %d rows rejected for a NULL label", n_unlabelled)
    labelled = FE.labelled_rows(frame)
    vocab = FE.fit_vocabulary(labelled)
    out_dir = out_dir or new_run_dir(spark, "training_set")
    write_training_set(FE.training_set(frame, vocab, as_of), table_path(out_dir, "training_set"))
    write_table(vocab.to_frame(spark), out_dir, "vocabulary")
    stored = read_training_set(spark, table_path(out_dir, "training_set"))
    repeated = stored.groupBy("loan_id").count().filter("count > 1").count()
    if repeated:
        log.warning("training set: %d loans appear on more than one row", repeated)
    return stored


def _training_rows(spark: SparkSession, folder: str, as_of: dt.date) -> tuple[DataFrame, FE.Vocabulary]:
    frame = read_analysis_frame(spark, folder)
    labelled = FE.labelled_rows(frame)
    vocab = FE.fit_vocabulary(labelled)
    return FE.training_set(frame, vocab, as_of), vocab


def stratified_split(spark: SparkSession, folder: str, test_size: float = 0.2, seed: int = 42,
                     as_of: dt.date = AS_OF) -> DataFrame:
    """Train/test assignment with exact per-class test quotas."""
    rows = FE.application_features(labelled_frame(spark, folder), as_of)
    split = M.stratified_split(rows, "delinquency_id", "target", test_size, seed)
    M.warn_split_loans(split)
    return split.select("delinquency_id", "target", "split")


def class_weights(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Balanced class weights from the training side of the split."""
    split = M.stratified_split(FE.application_features(labelled_frame(spark, folder), as_of))
    return M.class_weights(split.filter(F.col("split") == "train")).orderBy("target")


# ---------------------------------------------------------------- training

def _report_missing(df: DataFrame, what: str) -> int:
    """Count rows with a missing amount, term or age; the model fills them with training medians."""
    cond = F.lit(False)
    for c in ("principal_amount", "term_months", "age"):
        cond = cond | F.col(c).isNull()
    missing = df.filter(cond).count()
    if missing:
        log.warning("%s: %d rows have a NULL feature, filled with the training median", what, missing)
    return missing


def _fit(rows: DataFrame, vocab: FE.Vocabulary, forest: dict) -> PipelineModel:
    """Encoder, imputer and class-balanced forest fitted on ``rows``."""
    return _fit_depths(rows, vocab, forest, [forest["max_depth"]])[0][forest["max_depth"]]


def _fit_depths(rows: DataFrame, vocab: FE.Vocabulary, forest: dict, depths: Sequence[int]
                ) -> tuple[dict[int, PipelineModel], list[list[float]] | None]:
    """A model as in :func:`_fit` for each greatest depth of its trees.

    Many rows are counted in cells first, and one growth of the trees serves all
    depths; then the split values of the numeric features are returned too.
    """
    numeric = [*(f"f_{c}" for c in FE.MODEL_NUMERIC_INPUTS), "gender_numeric"]
    inputs, size = [*numeric, "categories"], len(vocab.feature_columns())
    settings = {d: {k: forest[k] for k in ("num_trees", "max_bins", "seed")} | {"max_depth": d} for d in depths}
    before = [*FE.model_encoder(vocab), M.median_imputer(FE.MODEL_NUMERIC_INPUTS)]
    if rows.count() <= FEW_ROWS:
        weighted = M.with_weights(rows, M.class_weights(rows))
        return {d: M.fit_pipeline(before, weighted, inputs, size, **s) for d, s in settings.items()}, None
    prepare = Pipeline(stages=before).fit(rows)
    weights = {r[FE.LABEL]: r["weight"] for r in M.class_weights(rows).collect()}
    placed, categories = FE.with_positions(prepare.transform(rows), vocab)
    assemblers, forests = zip(*(M.forest(inputs, size, **s) for s in settings.values()))
    fitted, points = fit_forests(placed, numeric, categories, weights, forests)
    return {d: PipelineModel(stages=[*prepare.stages, a, f]) for d, a, f in zip(settings, assemblers, fitted)}, points[:len(FE.MODEL_NUMERIC_INPUTS)]


def train(spark: SparkSession, folder: str, model_dir: str, as_of: dt.date = AS_OF,
          test_size: float = 0.2, seed: int = 42, forest: dict | None = None) -> DataFrame:
    """Split, fit on the training rows only, evaluate on the test rows, save and log.

    Returns the test metrics as (metric, class, value) rows.
    """
    forest = {**FOREST, **(forest or {})}
    # The declared schema would read a missing column as NULLs, so the stored table is asked.
    stored = spark.read.parquet(table_path(folder, "delinquencies")).columns
    if "default_flag" not in stored:
        raise ValueError(f"the target column default_flag is missing from delinquencies; its columns are {stored}")
    # The joined rows and their split are stored once; the vocabulary, the checks and the fit all read them.
    apps = materialise(FE.application_features(labelled_frame(spark, folder), as_of), "training_rows")
    if apps.isEmpty():
        raise ValueError("no observation has a default_flag to learn from")
    vocab = FE.fit_vocabulary(apps)
    split = materialise(M.stratified_split(apps, "delinquency_id", FE.LABEL, test_size, seed), "training_split")
    M.warn_split_loans(split)
    _report_missing(split, "training")
    model = _fit(split.filter(F.col("split") == "train"), vocab, forest)
    save_model(spark, model, vocab, vocab.feature_columns(), model_dir)
    scored = materialise(_scorer(spark, model, vocab, model_dir).predict(split.filter(F.col("split") == "test")).select(
        F.col(FE.LABEL).alias("truth"), F.col("prediction_label").alias("prediction")), "test_predictions")
    metrics = M.metrics_long(scored).cache()
    confusion = M.confusion_matrix(scored)
    log_run(spark, model_dir, metrics, confusion, name=MODEL_NAME, version=MODEL_VERSION)
    return metrics


def save_model(spark: SparkSession, model: PipelineModel, vocab: FE.Vocabulary, features: list[str],
               model_dir: str) -> None:
    """Save the fitted pipeline with its ordered features and their categories' vocabulary."""
    _LOADED.pop(model_dir, None)
    model.write().save(f"{model_dir}/pipeline")
    vocab.to_frame(spark).write.parquet(f"{model_dir}/vocabulary")
    save_features(spark, features, model_dir)


def save_features(spark: SparkSession, features: list[str], model_dir: str) -> None:
    spark.createDataFrame([(i, c) for i, c in enumerate(features)], "position int, feature string") \
        .write.parquet(f"{model_dir}/features")


_LOADED: dict[str, tuple] = {}


def load_model(spark: SparkSession, model_dir: str) -> tuple[PipelineModel, FE.Vocabulary, list[str]]:
    """Load a saved model (pipeline, vocabulary, ordered features); kept for reuse in this process."""
    if model_dir in _LOADED:
        return _LOADED[model_dir]
    model = PipelineModel.load(f"{model_dir}/pipeline")
    vocab = FE.Vocabulary.from_frame(spark.read.parquet(f"{model_dir}/vocabulary"))
    features = [r["feature"] for r in spark.read.parquet(f"{model_dir}/features").orderBy("position").collect()]
    _LOADED[model_dir] = (model, vocab, features)
    return _LOADED[model_dir]


def _scorer(spark: SparkSession, model: PipelineModel, vocab: FE.Vocabulary, model_dir: str) -> CellScorer:
    """Scores many rows with ``model``, which is saved in ``model_dir``."""
    return CellScorer(model, vocab, split_values(spark.read.parquet(f"{model_dir}/pipeline/stages/*_{model.stages[-1].uid}/data")))


def load_scorer(spark: SparkSession, model_dir: str) -> CellScorer:
    """The saved model, ready to score many rows."""
    model, vocab, _ = load_model(spark, model_dir)
    return _scorer(spark, model, vocab, model_dir)


def log_run(spark: SparkSession, model_dir: str, metrics: DataFrame, confusion: DataFrame,
            name: str, version: str) -> str:
    """Append a model run (id, name, version, metrics JSON with the confusion matrix, path)."""
    return log_document(spark, model_dir, {
        "metrics": [{"metric": r["metric"], "class": r["class"], "value": r["value"]}
                    for r in metrics.collect()],
        "confusion_matrix": [[r["truth"], r["prediction"], r["n"]] for r in confusion.collect()],
    }, name, version)


def log_document(spark: SparkSession, model_dir: str, doc: dict, name: str, version: str) -> str:
    """Append a model run whose metrics are ``doc``; returns its id."""
    run_id = str(uuid.uuid4())
    row = [(run_id, name, version, dt.datetime.now(dt.timezone.utc), json.dumps(doc), model_dir)]
    runs = spark.createDataFrame(row, TABLES["model_runs"].schema)
    runs.write.mode("append").parquet(f"{model_dir}/model_runs")
    return run_id


def model_runs(spark: SparkSession, model_dir: str) -> DataFrame:
    return spark.read.schema(TABLES["model_runs"].schema).parquet(f"{model_dir}/model_runs")


_CACHE: dict[str, str] = {}


def _code_digest() -> str:
    """Digest of the code that defines features and model, so a changed encoder never reuses an old model."""
    source = inspect.getsource(FE) + inspect.getsource(M)
    return hashlib.sha1(source.encode()).hexdigest()[:12]


def registry_dir(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> tuple[str, str]:
    """Registry key and folder of the model for ``folder``'s tables, the training
    parameters and the feature/model code."""
    key = hashlib.sha1(json.dumps([folder.rstrip("/"), str(as_of), FOREST, MODEL_VERSION,
                                   _code_digest()]).encode()).hexdigest()[:16]
    return key, f"{work_dir(spark)}/models/{key}"


def _latest_registered(spark: SparkSession, registry: str) -> str | None:
    """Artifact folder of the newest training run logged under ``registry``, if any."""
    runs = read_if_there(spark, f"{registry}/*/model_runs", schema=TABLES["model_runs"].schema)
    if runs is None:
        return None
    latest = (runs.filter(F.col("model_name") == MODEL_NAME)
              .orderBy(F.col("run_date").desc()).select("artifact_path").first())
    return latest["artifact_path"] if latest else None


def saved_model(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> str:
    """Folder of the newest model trained on ``folder``'s tables; trains one if there is none.

    Each training run saves into its own folder under the registry for the
    data folder, training parameters and code; nothing is overwritten. The
    run log (``model_runs``) of every saved model is the registry's index.
    """
    key, registry = registry_dir(spark, folder, as_of)
    if key in _CACHE:
        return _CACHE[key]
    model_dir = _latest_registered(spark, registry)
    if model_dir is None:
        model_dir = f"{registry}/{uuid.uuid4().hex[:12]}"
        train(spark, folder, model_dir, as_of)
    _CACHE[key] = model_dir
    return model_dir


def train_default_model(spark: SparkSession, folder: str, model_dir: str | None = None,
                        as_of: dt.date = AS_OF) -> DataFrame:
    """Train, evaluate, save and log; returns the held-out metrics.

    Without ``model_dir`` the model is saved in a new folder of the registry
    for ``folder``, where the scoring and evaluation jobs find it.
    """
    key, registry = registry_dir(spark, folder, as_of)
    target = model_dir or f"{registry}/{uuid.uuid4().hex[:12]}"
    metrics = train(spark, folder, target, as_of)
    if model_dir is None:
        _CACHE[key] = target
    return metrics


def select_default_model(spark: SparkSession, folder: str, model_dir: str | None = None, as_of: dt.date = AS_OF,
                         depths: Sequence[int] = (5, 10, 30), n_folds: int = 3, seed: int = 42) -> DataFrame:
    """Choose the forest's depth by cross-validation, then fit and save the best one on all rows.

    All rows of a customer are in one fold, so no model is measured on a
    borrower that it has seen. Returns (max_depth, fold, n_rows, n_defaults,
    auc, chosen). Scoring jobs use the saved model when they are given its
    ``model_dir``.
    """
    loans, accounts = tables(spark, folder, "loans", "accounts")
    owners = loans.select("loan_id", "account_id").join(accounts.select("account_id", "customer_id"), "account_id").drop("account_id")
    rows = FE.application_features(labelled_frame(spark, folder), as_of).join(owners, "loan_id")
    rows = materialise(M.with_folds(rows, "customer_id", n_folds, seed), "folds")
    sizes = {r["fold"]: r for r in rows.groupBy("fold").agg(F.count(FE.LABEL).alias("n"), F.sum(FE.LABEL).alias("defaults")).collect()}
    if not sizes:
        raise ValueError("no observation has a default_flag to learn from")
    vocab = FE.fit_vocabulary(rows)
    scored = []
    for fold in sizes if len(sizes) > 1 else ():
        models, points = _fit_depths(rows.filter(F.col("fold") != fold), vocab, {**FOREST, "seed": seed}, depths)
        held_out = rows.filter(F.col("fold") == fold)
        # A fold's scores are stored before the next models are fitted, so the driver can forget these.
        scored.append(materialise(reduce(DataFrame.unionByName, (
            (CellScorer(model, vocab, points).predict(held_out) if points else M.predict(model, held_out)).select(
                F.lit(depth).alias("max_depth"), "fold", FE.LABEL, "probability_default") for depth, model in models.items())), "cross_validation"))
    areas = {}
    if scored:
        stored = reduce(DataFrame.unionByName, scored)
        areas = {(r["max_depth"], r["fold"]): r["auc"]
                 for r in M.area_under_roc(stored, ["max_depth", "fold"], "probability_default", FE.LABEL).collect()}
    best = M.best_candidate({d: [areas.get((d, f)) for f in range(n_folds)] for d in depths})
    model_dir = model_dir or new_run_dir(spark, "selected_model")
    save_model(spark, _fit(rows, vocab, {**FOREST, "max_depth": best, "seed": seed}), vocab, vocab.feature_columns(), model_dir)
    out = [(d, f, sizes[f]["n"] if f in sizes else 0, sizes[f]["defaults"] if f in sizes else 0, areas.get((d, f)), d == best)
           for d in depths for f in range(n_folds)]
    names = ("max_depth", "fold", "n_rows", "n_defaults", "auc", "chosen")
    log_document(spark, model_dir, {"cross_validation": [dict(zip(names, row)) for row in out]}, MODEL_NAME, MODEL_VERSION)
    return spark.createDataFrame(out, "max_depth int, fold int, n_rows long, n_defaults long, auc double, chosen boolean")


def build_behaviour_training_set(spark: SparkSession, folder: str, cutoff: dt.date = dt.date(2024, 12, 31),
                                 out_dir: str | None = None) -> DataFrame:
    """Loan behaviour as known at ``cutoff`` and what followed, written together with the cut-off date."""
    rows = behaviour_training_set(*tables(spark, folder, "loans", "accounts", "payments", "credit_history", "delinquencies"), cutoff)
    path = table_path(out_dir or new_run_dir(spark, "behaviour_training_set"), "behaviour_training_set")
    write_training_set(rows.withColumn("cutoff", F.lit(cutoff)), path)
    return read_training_set(spark, path).drop("cutoff")


def _behaviour_inputs(rows: DataFrame) -> tuple[DataFrame, list[str]]:
    """``rows`` with their features as doubles, and the features' names in order."""
    features = [c for c in rows.columns if c not in ("loan_id", FE.LABEL)]
    return rows.select("loan_id", FE.LABEL, *(F.coalesce(F.col(c).cast("double"), F.lit(MISSING)).alias(c) for c in features)), features


def early_warning_scores(spark: SparkSession, folder: str, as_of: dt.date = AS_OF, cutoff: dt.date = dt.date(2024, 12, 31),
                         model_dir: str | None = None, forest: dict | None = None) -> DataFrame:
    """Rank the loans without a default at ``as_of`` by the risk that they default next.

    A forest learns from the behaviour known at ``cutoff`` and what followed. It
    is measured on loans kept out of its fit, saved, and its run is logged.
    Missing features are a value of their own, so no loan is left out. Without
    any default to learn from, all probabilities are 0. A forest that learns from
    many rows is saved in parts (``pipeline/part-*``), each with some of its trees.
    """
    history, features = _behaviour_inputs(build_behaviour_training_set(spark, folder, cutoff))
    if history.isEmpty():
        raise ValueError(f"no loan was observed after {cutoff}, so there is nothing to learn from")
    split = materialise(M.stratified_split(history, "loan_id", FE.LABEL), "behaviour_split")
    current, _ = _behaviour_inputs(loan_behaviour(
        *tables(spark, folder, "loans", "accounts", "payments", "credit_history", "delinquencies"), as_of))
    asked = materialise(split.filter("split = 'test'").select("loan_id", FE.LABEL, *features, F.lit(True).alias("tested"))
                        .unionByName(current.select("loan_id", FE.LABEL, *features, F.lit(False).alias("tested")))
                        .withColumn("row", F.monotonically_increasing_id()), "behaviour_asked")
    train_rows = split.filter("split = 'train'")
    weighted = M.with_weights(train_rows, M.class_weights(train_rows))
    model_dir = model_dir or new_run_dir(spark, "early_warning_model")
    forest, votes = {**FOREST, **(forest or {})}, []
    groups = M.tree_groups(forest["num_trees"], train_rows.count())
    for part, n_trees in enumerate(groups):
        # Each part is saved and asked before the next is grown, so the driver can forget it.
        model = M.fit_pipeline([], weighted, features, len(features),
                               **{**forest, "num_trees": n_trees, "seed": forest["seed"] + (part << 32)})
        model.write().save(f"{model_dir}/pipeline" if len(groups) == 1 else f"{model_dir}/pipeline/part-{part:03d}")
        votes.append(materialise(M.predict(model, asked).select(
            "row", "loan_id", FE.LABEL, "tested", F.lit(part).alias("part"), F.lit(n_trees).alias("n_trees"),
            F.col("probability_default").alias("probability")), "behaviour_votes"))
        del model
    save_features(spark, features, model_dir)
    means = materialise(M.mean_vote(reduce(DataFrame.unionByName, votes), ["row", "loan_id", FE.LABEL, "tested"]),
                        "behaviour_scores")
    tested = means.filter("tested").select(F.col(FE.LABEL).alias("truth"), (F.col("probability") > 0.5).cast("int").alias("prediction"))
    log_run(spark, model_dir, M.metrics_long(tested), M.confusion_matrix(tested), WARNING_MODEL_NAME, MODEL_VERSION)
    scored = means.filter("NOT tested").select("loan_id", "probability")
    placed = numbered(scored, [-F.col("probability")], "place")
    ranks = placed.groupBy("probability").agg((F.min("place") + 1).alias("risk_rank"))
    return placed.join(ranks, "probability").select("loan_id", "probability", "risk_rank")


def request_drift(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """How far the mix of valid scoring requests has moved from the training rows, feature by feature."""
    training = materialise(FE.application_features(labelled_frame(spark, folder), as_of), "drift_training")
    return stability_index(training, validate_requests(spark, folder).filter("valid"))


def log_model_run(spark: SparkSession, folder: str) -> DataFrame:
    """The model-run record of the stored model for ``folder``."""
    return model_runs(spark, saved_model(spark, folder))


# ---------------------------------------------------------------- evaluation and scoring

def evaluate_saved_model(spark: SparkSession, folder: str, model_dir: str | None = None,
                         as_of: dt.date = AS_OF) -> DataFrame:
    """Reload a saved model and measure it on all current labelled observations."""
    model_dir = model_dir or saved_model(spark, folder, as_of)
    scorer = load_scorer(spark, model_dir)
    apps = materialise(FE.application_features(FE.labelled_rows(read_analysis_frame(spark, folder)), as_of), "evaluation_rows")
    _report_missing(apps, "evaluation")
    scored = scorer.predict(apps).select(
        F.col(FE.LABEL).alias("truth"), F.col("prediction_label").alias("prediction")).cache()
    metrics = M.metrics_long(scored).cache()
    log_run(spark, model_dir, metrics, M.confusion_matrix(scored), name=f"{MODEL_NAME}_evaluation",
            version=MODEL_VERSION)
    return metrics


def score_requests(scorer: CellScorer, valid: DataFrame) -> DataFrame:
    """Label, probability and decision for validated requests."""
    scored = scorer.predict(valid)
    return scored.select("request_id", "received_at", "prediction_label", "probability_default",
                         decision(F.col("prediction_label")).alias("decision"),
                         probability_pct(F.col("probability_default")).alias("probability_pct"))


def score_requests_batch(spark: SparkSession, folder: str, model_dir: str | None = None,
                         out_dir: str | None = None) -> DataFrame:
    """Validate and score every request; rejected requests go to a side table."""
    model_dir = model_dir or saved_model(spark, folder)
    scorer = load_scorer(spark, model_dir)
    (requests,) = tables(spark, folder, "score_requests")
    out_dir = out_dir or new_run_dir(spark, "score_requests")
    # Validation results are written once and both outputs are read from them.
    write_table(validate(distinct_requests(requests)), out_dir, "validated_requests")
    checked = read_written(spark, out_dir, "validated_requests")
    write_table(checked.filter(~F.col("valid")).select("request_id", "received_at", "reason"),
                out_dir, "rejected_requests")
    write_table(score_requests(scorer, checked.filter(F.col("valid"))), out_dir, "scored_requests")
    return read_written(spark, out_dir, "scored_requests")


def validate_requests(spark: SparkSession, folder: str) -> DataFrame:
    (requests,) = tables(spark, folder, "score_requests")
    return validate(distinct_requests(requests))


def portfolio_features(spark: SparkSession, folder: str, snapshot_date: dt.date) -> DataFrame:
    loans, accounts, customers = tables(spark, folder, "loans", "accounts", "customers")
    return (loans.select("loan_id", "account_id", "principal_amount", "term_months", "product_type")
            .join(accounts.select("account_id", "customer_id"), "account_id")
            .join(customers.select("customer_id", "birth_date", "gender", "job"), "customer_id")
            .select("loan_id", "principal_amount", "term_months",
                    (F.lit(snapshot_date.year) - F.year("birth_date")).cast("int").alias("age"),
                    "gender", "job", "product_type"))


def score_portfolio_loans(spark: SparkSession, folder: str, model_dir: str | None = None,
                          snapshot_date: dt.date = AS_OF, threshold: float = 0.5,
                          out_dir: str | None = None) -> DataFrame:
    """Score every loan of the book and append dated predictions."""
    model_dir = model_dir or saved_model(spark, folder)
    scorer = load_scorer(spark, model_dir)
    book = materialise(portfolio_features(spark, folder, snapshot_date), "scored_book")
    _report_missing(book, "portfolio scoring")
    scored = scorer.predict(book, threshold).select("loan_id", "probability_default", F.lit(None).cast("string").alias("explain_json"))
    return store_predictions(spark, folder, model_dir, scored, snapshot_date, threshold, out_dir)


def store_predictions(spark: SparkSession, folder: str, model_dir: str, scored: DataFrame, snapshot_date: dt.date,
                      threshold: float, out_dir: str | None) -> DataFrame:
    """Append dated predictions for (loan_id, probability_default, explain_json); returns them without their ids.

    They are checked against the predictions table's rules before anything is
    appended. A loan that the run has scored at this date already is not added
    again.
    """
    # Predictions point to the training run of the model, not to later evaluation runs.
    run_id = (model_runs(spark, model_dir).filter(F.col("model_name") == MODEL_NAME)
              .orderBy(F.col("run_date").desc()).first()["run_id"])
    rows = scored.select(
        "loan_id", F.lit(run_id).alias("run_id"), F.lit(snapshot_date).alias("snapshot_date"),
        F.round(F.col("probability_default").cast("decimal(20,10)"), 4).cast("decimal(6,4)").alias("probability"),
        F.lit(threshold).cast("decimal(6,4)").alias("threshold"),
        (F.col("probability_default") > threshold).alias("predicted_label"), "explain_json")
    out_dir = out_dir or new_run_dir(spark, "predictions")
    staged = materialise(rows.select(F.expr("uuid()").alias("prediction_id"), "*", F.current_timestamp().alias("created_at"))
                         .select(*TABLES["predictions"].columns), "staged_predictions")
    (loans,) = tables(spark, folder, "loans")
    frames = {"predictions": staged, "loans": loans, "model_runs": model_runs(spark, model_dir)}
    bad = (I.row_violations(staged, TABLES["predictions"]).count() + I.orphans(frames, TABLES["predictions"]).count())
    if bad:
        raise I.IntegrityError(f"{bad} prediction rows break the predictions table's rules")
    append_new(spark, staged, out_dir, "predictions", ("run_id", "loan_id", "snapshot_date"))
    return staged.select("loan_id", "run_id", "snapshot_date", "probability", "threshold", "predicted_label", "explain_json")


def explain_portfolio_scores(spark: SparkSession, folder: str, model_dir: str | None = None, snapshot_date: dt.date = AS_OF,
                             threshold: float = 0.5, out_dir: str | None = None) -> DataFrame:
    """How far each feature moves every loan's default probability from that of the book's typical applicant.

    The loans' predictions are stored with their explanation as JSON.
    """
    model_dir = model_dir or saved_model(spark, folder)
    scorer = load_scorer(spark, model_dir)
    book = materialise(portfolio_features(spark, folder, snapshot_date), "explained_book")
    # Loans of one cell have one explanation, so one applicant of each cell is compared with that of the typical applicant's.
    typical = spark.createDataFrame([X.typical_applicant(book)], book.select(*X.FEATURES).schema)
    reference = scorer.applicants(scorer.with_cells(typical)).first()
    placed = scorer.with_cells(book).select("loan_id", "cell", *(f"{c}_place" for c in X.FEATURES))
    applicants = materialise(scorer.applicants(placed).repartition(spark.sparkContext.defaultParallelism * 4, "cell"), "explained_cells")
    by_cell = X.shapley_values(applicants.withColumnRenamed("cell", "applicant"), reference, scorer.predict, key="applicant")
    explained = materialise(placed.select("loan_id", F.col("cell").alias("applicant")).join(by_cell, "applicant").drop("applicant"), "explained_scores")
    scored = explained.select("loan_id", F.col("probability").alias("probability_default"), X.explanation_json().alias("explain_json"))
    store_predictions(spark, folder, model_dir, scored, snapshot_date, threshold, out_dir)
    return X.by_feature(explained)


def feature_snapshot(spark: SparkSession, folder: str, snapshot_date: dt.date = AS_OF,
                     out_dir: str | None = None, as_of: dt.date = AS_OF) -> DataFrame:
    """Each loan's training features as a dated JSON document, appended to the feature store."""
    rows, vocab = _training_rows(spark, folder, as_of)
    features = vocab.feature_columns()
    per_loan = rows.dropDuplicates(["loan_id"])
    doc = F.to_json(F.struct(*[F.col(f"`{c}`") for c in features]), {"ignoreNullFields": "false"})
    snap = per_loan.select("loan_id", F.lit(snapshot_date).alias("snapshot_date"), doc.alias("feature_json"))
    out_dir = out_dir or new_run_dir(spark, "feature_store")
    store = materialise(snap.select(F.expr("uuid()").alias("feature_id"), "loan_id", "snapshot_date", "feature_json",
                                    F.current_timestamp().alias("created_at")), "staged_features")
    append_new(spark, store, out_dir, "feature_store", ("loan_id", "snapshot_date"), partition_by=["snapshot_date"])
    return store.select("loan_id", "snapshot_date", "feature_json")
