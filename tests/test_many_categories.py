"""Thousands of distinct jobs pass through vocabulary, split, weights, training and scoring."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from loanrisk.plans import model as PM
from loanrisk.sources.tables import write_table

N = 6_000
SMALL = {"num_trees": 3, "max_depth": 3}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("many"))
    now = F.lit(dt.datetime(2025, 1, 1))
    ids = spark.range(N).withColumn("n", F.col("id"))
    write_table(ids.select(F.col("id").alias("customer_id"), F.lit(None).cast("string").alias("external_customer_id"),
                           F.lit("a").alias("first_name"), F.lit("b").alias("last_name"), F.lit(dt.date(1980, 1, 1)).alias("birth_date"),
                           F.lit("male").alias("gender"), F.concat(F.lit("job "), "n").alias("job"), F.lit("1").alias("zip_code"),
                           F.lit("r").alias("region"), now.alias("created_at"), now.alias("updated_at")), path, "customers")
    write_table(ids.select(F.col("id").alias("account_id"), F.col("id").alias("customer_id"), F.lit("checking").alias("account_type"),
                           F.lit(dt.date(2025, 1, 1)).alias("account_open_date"), F.lit("open").alias("account_status"),
                           now.alias("created_at"), now.alias("updated_at")), path, "accounts")
    write_table(ids.select(F.col("id").alias("loan_id"), F.col("id").alias("account_id"), F.lit("car").alias("product_type"),
                           F.lit(dt.date(2025, 1, 1)).alias("origination_date"), (F.col("n") % 90 + 10).cast("decimal(14,2)").alias("principal_amount"),
                           F.lit(0).cast("decimal(14,2)").alias("outstanding_balance"), F.lit(12).alias("term_months"),
                           F.lit(0).cast("decimal(7,4)").alias("interest_rate"), F.lit("active").alias("loan_status"),
                           F.lit(None).cast("date").alias("next_payment_due_date"), F.lit(None).cast("date").alias("last_payment_date"),
                           now.alias("created_at"), now.alias("updated_at")), path, "loans")
    write_table(ids.select(F.col("id").alias("delinquency_id"), F.col("id").alias("loan_id"), F.lit(dt.date(2025, 6, 1)).alias("as_of_date"),
                           F.lit(0).alias("days_past_due"), (F.col("n") % 90 > 60).alias("default_flag"), now.alias("created_at")),
                path, "delinquencies")
    return path


def test_vocabulary_split_and_weights(spark, folder):
    vocabulary = PM.one_hot_vocabulary(spark, folder).filter("source_column = 'job'").orderBy("position").collect()
    assert [r.value for r in vocabulary] == sorted(f"job {i}" for i in range(N))
    assert [r.position for r in vocabulary] == list(range(N)) and vocabulary[0].is_baseline and vocabulary[0].dummy_column is None
    assert PM.stratified_split(spark, folder).filter("split = 'test'").count() == N // 5
    assert PM.class_weights(spark, folder).count() == 2


def test_training_and_scoring(spark, folder, tmp_path):
    model_dir = str(tmp_path / "model")
    PM.train(spark, folder, model_dir, forest=SMALL)
    assert len(PM.load_model(spark, model_dir)[2]) == 4 + N - 1
    first = PM.score_portfolio_loans(spark, folder, model_dir, out_dir=str(tmp_path / "scores"))
    assert first.count() == N
    again = PM.score_portfolio_loans(spark, folder, model_dir, out_dir=str(tmp_path / "scores"))
    assert again.count() == N
    assert spark.read.parquet(str(tmp_path / "scores" / "predictions.parquet")).count() == N


def test_training_names_what_is_missing(spark, folder, tmp_path):
    for name in ("customers", "accounts", "loans"):
        os.symlink(f"{folder}/{name}.parquet", tmp_path / f"{name}.parquet")
    flagless = spark.read.parquet(f"{folder}/delinquencies.parquet").drop("default_flag")
    write_table(flagless, str(tmp_path), "delinquencies")
    with pytest.raises(ValueError, match="default_flag is missing"):
        PM.train(spark, str(tmp_path), str(tmp_path / "model"), forest=SMALL)
