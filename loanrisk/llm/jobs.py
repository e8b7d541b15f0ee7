"""Jobs over a folder of tables: ``(spark, folder) -> DataFrame``.

Each reads whole tables ``<folder>/<name>.parquet`` and applies one operator
of this package with its production parameters.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.llm import hash_search, language_id, lexical_search, ngram_quality, packing, piece_sampling, pseudonyms, rule_ensemble, simhash, url_rules, warc, winnowing
from loanrisk.sources.tables import table_path

#: Environment variable with the key of pseudonyms; without it they are linked but not secret.
PSEUDONYM_KEY = "PSEUDONYM_KEY"

#: Curated url rules: verdict, then host with its subdomains and the path below it.
URL_RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def vocabulary(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sampled_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Sampled piece ids of every document, and whether they decode to its exact text."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return piece_sampling.encode_checked(docs, vocabulary("piece_bpe_32k.model"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word and line counts, perplexity and verdict of the quality rules for every document."""
    docs = _table(spark, folder, "documents").select("doc_id", "lang", "text")
    judged = ngram_quality.with_quality(docs, "rules", keep_text=False)
    first = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    return judged.select("doc_id", *(f"rules.{c}" for c in (*first, "log_perplexity")))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out from learning."""
    return language_id.predict_languages(_table(spark, folder, "documents"), vocabulary("piece_bpe_32k.model"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return simhash.near_duplicate_components(_table(spark, folder, "documents"), shingle_words=3, max_bits=2)


def documents_with_pseudonyms(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal data replaced by pseudonyms of the same format."""
    return pseudonyms.with_pseudonyms(_table(spark, folder, "documents"), os.environ.get(PSEUDONYM_KEY, "unkeyed"))


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of good quality of every document, by rules learned from four fifths of the labels."""
    return rule_ensemble.score_documents(_table(spark, folder, "documents"), _table(spark, folder, "labels"), threshold=0.3)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in training sequences of 1024 tokens, one row for each piece."""
    return packing.pack_documents(_table(spark, folder, "documents"), vocabulary("byte_bpe_50k.tiktoken"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on every page's url, by curated rules and rules mined from what those decide."""
    return url_rules.judge_urls(_table(spark, folder, "pages"), URL_RULES)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other embeddings of every fiftieth one, by cosine."""
    return hash_search.nearest_neighbours(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to web archives and read back, in the order of its url's capture history."""
    return warc.archive_pages(_table(spark, folder, "pages"))


def documents_with_benchmark_text(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, how many words it shares with benchmark items in runs of ten, and a digest of those items."""
    shared = winnowing.with_shared_spans(_table(spark, folder, "documents").select("doc_id", "text"),
                                         _table(spark, folder, "benchmark"), span_words=10)
    n_hit = F.aggregate("shared.spans", F.lit(0).cast("long"), lambda n, span: n + span["stop"] - span["start"])
    return shared.select(
        "doc_id", "shared.n_words", n_hit.alias("n_hit"), F.size("shared.items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", F.sort_array("shared.items")), 256).alias("items_sha256"),
        (F.size("shared.spans") > 0).alias("contaminated"), F.col("shared.spans").alias("spans"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that score highest for each benchmark item's words."""
    return lexical_search.best_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), k=10)
