"""A fixed rule-based stand-in score, used to check prediction logging and the
metric jobs without a trained model.

Score p = 0.9 when principal_amount > 5000 and term_months >= 24, 0.6 when
exactly one of the two holds, 0.1 otherwise (a NULL condition counts as false).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.functions.encoders import decision, probability_pct
from loanrisk.operators import features as FE
from loanrisk.operators import model as M
from loanrisk.plans.common import read_analysis_frame

THRESHOLD = 0.5


def rule_score(principal: Column, term: Column) -> Column:
    big = F.coalesce(principal > 5000, F.lit(False))
    long_term = F.coalesce(term >= 24, F.lit(False))
    hits = big.cast("int") + long_term.cast("int")
    return F.when(hits == 2, F.lit(0.9)).when(hits == 1, F.lit(0.6)).otherwise(F.lit(0.1))


def rule_score_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Probability, threshold, label, decision and percentage per labelled analysis row."""
    frame = FE.labelled_rows(read_analysis_frame(spark, folder))
    p = rule_score(F.col("principal_amount"), F.col("term_months"))
    label = p > THRESHOLD
    return frame.select(
        "delinquency_id", "loan_id",
        p.cast("decimal(6,4)").alias("probability"),
        F.lit(THRESHOLD).cast("decimal(6,4)").alias("threshold"),
        label.alias("predicted_label"),
        decision(label.cast("int")).alias("decision"),
        probability_pct(p).alias("probability_pct"))


def _truth_and_prediction(spark: SparkSession, folder: str) -> DataFrame:
    frame = FE.labelled_rows(read_analysis_frame(spark, folder))
    p = rule_score(F.col("principal_amount"), F.col("term_months"))
    return frame.select(F.col("default_flag").cast("int").alias("truth"),
                        (p > THRESHOLD).cast("int").alias("prediction"))


def rule_score_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    return M.accuracy(_truth_and_prediction(spark, folder))


def rule_score_confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return M.confusion_matrix(_truth_and_prediction(spark, folder))


def rule_score_classification_report(spark: SparkSession, folder: str) -> DataFrame:
    return M.classification_report(_truth_and_prediction(spark, folder))
