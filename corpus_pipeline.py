"""The documents of a corpus made ready for training a language model.

``STAGES`` are run one after another; each is written out as Parquet, and the
next one reads what its predecessor kept. All stages but the last return the
columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from loanrisk.llm import language_id, ngram_quality, packing, pseudonyms, simhash
from loanrisk.llm.jobs import PSEUDONYM_KEY, vocabulary
from loanrisk.llm.text_batches import hand_over_less
from loanrisk.session import materialise
from loanrisk.sources.tables import table_path


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without text in a known language."""
    hand_over_less(spark)
    return language_id.keep_known_languages(docs, vocabulary("piece_bpe_32k.model"))


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops short and repetitive documents and those outside their language's perplexity band."""
    hand_over_less(spark)
    return ngram_quality.keep_good_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    hand_over_less(spark)
    return simhash.one_per_component(docs, shingle_words=3, max_bits=2)


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data by pseudonyms of the same format."""
    return pseudonyms.with_pseudonyms(docs, os.environ.get(PSEUDONYM_KEY, "unkeyed"))


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places the documents' tokens in sequences of 1024; one row for each piece, with its ids."""
    hand_over_less(spark)
    return packing.pack_documents(docs, vocabulary("byte_bpe_50k.tiktoken"), with_ids=True)


STAGES = [
    ("language_id", known_languages),
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("personal_data", personal_data),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of all of ``documents`` that the stages keep."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
