"""Model features: category vocabulary, the shared encoder and the training set.

Training and scoring share one encoder. It is a SQL statement generated from
the fitted vocabulary and wrapped in a ``SQLTransformer``, so it is saved
inside the model pipeline, reloads without custom classes, and runs the same
way in batch and streaming jobs.

Encoding: principal as double, term, age, ``gender_numeric`` (1 only for
exactly 'male'), then one 0/1 column per category value except the smallest
by code point (the baseline). NULL, the baseline and values never seen in
training all encode as zeros.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.ml import Transformer
from pyspark.ml.feature import CountVectorizerModel, SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanrisk.functions.encoders import age_from_birth_date, flag_to_target
from loanrisk.operators.sequences import numbered

CATEGORY_COLUMNS = ("job", "product_type")
NUMERIC_FEATURES = ("principal_amount", "term_months", "age", "gender_numeric")
KEYS = ("delinquency_id", "loan_id")
LABEL = "target"


@dataclass(frozen=True)
class Vocabulary:
    """Sorted distinct values per category column; position 0 is the baseline."""
    values: dict[str, list[str]]

    def dummy_names(self) -> dict[str, list[str]]:
        """Dummy column names per category, kept distinct under case-insensitive resolution.

        The name is '<column>_<value>'; a value that differs from an earlier one
        only by letter case gets a '~<n>' suffix so Spark can tell them apart.
        """
        seen: dict[str, int] = {}
        out: dict[str, list[str]] = {}
        for column in CATEGORY_COLUMNS:
            names = []
            for value in self.values.get(column, [])[1:]:
                name = f"{column}_{value}"
                k = seen.get(name.lower(), 0)
                seen[name.lower()] = k + 1
                names.append(name if k == 0 else f"{name}~{k}")
            out[column] = names
        return out

    def feature_columns(self) -> list[str]:
        names = self.dummy_names()
        return [*NUMERIC_FEATURES, *[n for c in CATEGORY_COLUMNS for n in names[c]]]

    def to_rows(self) -> list[tuple]:
        names = self.dummy_names()
        rows = []
        for column in CATEGORY_COLUMNS:
            for pos, value in enumerate(self.values.get(column, [])):
                rows.append((column, value, pos, pos == 0,
                             None if pos == 0 else f"{column}_{value}",
                             None if pos == 0 else names[column][pos - 1]))
        return rows

    def to_frame(self, spark) -> DataFrame:
        return spark.createDataFrame(
            self.to_rows(), "source_column string, value string, position int, is_baseline boolean, "
                            "dummy_column string, feature_column string")

    @staticmethod
    def from_frame(df: DataFrame) -> "Vocabulary":
        values: dict[str, list[str]] = {c: [] for c in CATEGORY_COLUMNS}
        for r in df.orderBy("source_column", "position").collect():
            values[r["source_column"]].append(r["value"])
        return Vocabulary(values)


def category_values(frame: DataFrame) -> DataFrame:
    """(source_column, value): the distinct non-NULL values of the category columns."""
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("source_column"), F.col(c).alias("value"))
                                for c in CATEGORY_COLUMNS])).alias("pair")
    return frame.select(pairs).select("pair.*").filter(F.col("value").isNotNull()).distinct()


def vocabulary_rows(frame: DataFrame) -> DataFrame:
    """The vocabulary as reported: one row per (source_column, value), numbered by code point."""
    placed = numbered(category_values(frame), ["source_column", "value"], "number")
    first = placed.groupBy("source_column").agg(F.min("number").alias("first"))  # one row per category column
    position = (F.col("number") - F.col("first")).cast("int").alias("position")
    return placed.join(F.broadcast(first), "source_column").select("source_column", "value", position).select(
        "*", (F.col("position") == 0).alias("is_baseline"),
        F.when(F.col("position") > 0, F.concat_ws("_", "source_column", "value")).alias("dummy_column"))


def fit_vocabulary(frame: DataFrame) -> Vocabulary:
    """Distinct non-NULL values per category column, sorted by code point.

    A model has a feature for each of them, so they are kept with it on the driver.
    """
    values: dict[str, list[str]] = {c: [] for c in CATEGORY_COLUMNS}
    for r in category_values(frame).collect():
        values[r["source_column"]].append(r["value"])
    return Vocabulary({c: sorted(v) for c, v in values.items()})


def _sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def encoder_sql(vocab: Vocabulary, passthrough: tuple[str, ...] = ()) -> str:
    """SELECT statement over ``__THIS__`` that produces the feature columns.

    Input columns: principal_amount, term_months, age, gender, job,
    product_type (plus ``passthrough`` columns, carried in front).
    """
    cols = [_ident(c) for c in passthrough]
    cols += ["CAST(principal_amount AS DOUBLE) AS principal_amount",
             "CAST(term_months AS INT) AS term_months",
             "CAST(age AS INT) AS age",
             "CAST(gender <=> 'male' AS INT) AS gender_numeric"]
    names = vocab.dummy_names()
    for column in CATEGORY_COLUMNS:
        for value, name in zip(vocab.values.get(column, [])[1:], names[column]):
            cols.append(f"CAST({_ident(column)} <=> {_sql_string(value)} AS INT) AS {_ident(name)}")
    return "SELECT " + ", ".join(cols) + " FROM __THIS__"


def encoder(vocab: Vocabulary, passthrough: tuple[str, ...] = ()) -> SQLTransformer:
    return SQLTransformer(statement=encoder_sql(vocab, passthrough))


MODEL_NUMERIC_INPUTS = {"principal_amount": "__principal_amount", "term_months": "__term_months",
                        "age": "__age"}


def model_encoder(vocab: Vocabulary) -> list[Transformer]:
    """Encoder stages of the model pipeline.

    They keep every input column and add the numeric inputs as doubles (for the
    imputer), the gender flag, and ``categories``: a sparse 0/1 vector with a
    place for each dummy column, so its cost does not depend on their number.
    """
    tokens = ", ".join(f"'{c}_' || {c}" for c in CATEGORY_COLUMNS)
    cols = ["*", *[f"CAST({src} AS DOUBLE) AS {dst}" for src, dst in MODEL_NUMERIC_INPUTS.items()],
            "CAST(gender <=> 'male' AS INT) AS gender_numeric", f"array_compact(array({tokens})) AS __categories"]
    places = [f"{c}_{value}" for c in CATEGORY_COLUMNS for value in vocab.values.get(c, [])[1:]]
    # An empty vocabulary is refused by the stage; a place that no row fills stands for it.
    dummies = CountVectorizerModel.from_vocabulary(places or [""], inputCol="__categories", outputCol="categories", binary=True)
    return [SQLTransformer(statement="SELECT " + ", ".join(cols) + " FROM __THIS__"), dummies]


def with_positions(frame: DataFrame, vocab: Vocabulary) -> tuple[DataFrame, dict[str, int]]:
    """Adds each category's position in the vocabulary (0: baseline, NULL or unknown); also the new columns' numbers of positions."""
    stored = vocab.to_frame(frame.sparkSession)
    for c in CATEGORY_COLUMNS:
        places = stored.filter(F.col("source_column") == c).select(F.col("value").alias(c), F.col("position").alias(f"{c}_position"))
        frame = frame.join(F.broadcast(places), c, "left").fillna(0, [f"{c}_position"])
    return frame, {f"{c}_position": len(vocab.values.get(c, [])) for c in CATEGORY_COLUMNS}


def labelled_rows(frame: DataFrame) -> DataFrame:
    """Analysis rows that carry a label; the rest cannot be trained on."""
    return frame.filter(F.col("default_flag").isNotNull())


def application_features(frame: DataFrame, as_of: dt.date) -> DataFrame:
    """Analysis rows in the request shape: amount, term, age at ``as_of``, gender, job, product."""
    return frame.select(
        *[c for c in KEYS if c in frame.columns],
        "principal_amount", "term_months",
        age_from_birth_date(F.col("birth_date"), as_of).alias("age"),
        "gender", "job", "product_type",
        *([flag_to_target(F.col("default_flag")).alias(LABEL)] if "default_flag" in frame.columns else []))


def training_set(frame: DataFrame, vocab: Vocabulary, as_of: dt.date) -> DataFrame:
    """Keys, encoded features and target for every labelled analysis row."""
    apps = application_features(labelled_rows(frame), as_of)
    return encoder(vocab, passthrough=(*KEYS, LABEL)).transform(apps).select(
        *KEYS, *NUMERIC_FEATURES, LABEL, *vocab.feature_columns()[len(NUMERIC_FEATURES):])


def align_columns(df: DataFrame, model_columns: list[str]) -> DataFrame:
    """Exactly the model's columns, in order: missing ones and NULLs become 0, extras are dropped."""
    return df.select(*[(F.coalesce(F.col(f"`{c}`"), F.lit(0)) if c in df.columns else F.lit(0)).alias(c)
                       for c in model_columns])
