"""Text quality by a sparse ensemble of rules over text statistics.

Shallow boosted trees are fitted to labelled documents. Every path from a root
to a node is a rule: a conjunction of limits on statistics. A logistic
regression with a lasso penalty weighs the rules and drops most of them, and
what is left becomes one Spark column expression, so scoring needs no model
object.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanrisk.llm.language_id import fold
from loanrisk.llm.text_batches import WordTable
from loanrisk.llm.text_columns import free_name, with_text_columns
from loanrisk.llm.text_statistics import repeat_statistics
from loanrisk.session import materialise

#: Labelled documents that the rules are fitted to (about; chosen by a hash of the text).
FITTED_DOCUMENTS = 20_000
TREES, DEPTH = 12, 3
LASSO = 0.002

STATISTICS = ("log_words", "word_length", "symbol_share", "repeated_line_share", "repeated_word_share",
              "distinct_share", "short_word_share", "upper_share", "digit_share", "stop_share", "words_per_line")


def text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """The ``STATISTICS`` of each text: its length and shares between 0 and about 1; 0 where there are no words."""
    words = WordTable(texts)
    counts = repeat_statistics(texts, words)
    n = np.maximum(counts["n_words"], 1)
    chars = np.maximum(counts["word_chars"], 1)

    def summed(of_word: pa.Array) -> np.ndarray:
        return words.sums(of_word.cast(pa.int64()).to_numpy(zero_copy_only=False))

    length = pc.utf8_length(words.distinct)
    bounds = words.offsets
    lines = pc.count_substring(texts, "\n").to_numpy(zero_copy_only=False) + 1
    return {
        "log_words": np.log1p(counts["n_words"]),
        "word_length": counts["word_chars"] / n,
        "symbol_share": counts["n_symbols"] / n,
        "repeated_line_share": counts["n_dup_lines"] / lines,
        "repeated_word_share": counts["n_repeat_words"] / n,
        "distinct_share": np.array([len(np.unique(words.codes[a:b])) for a, b in zip(bounds[:-1], bounds[1:])]) / n,
        "short_word_share": summed(pc.less_equal(length, 3)) / n,
        "upper_share": summed(pc.count_substring_regex(words.distinct, r"\p{Lu}")) / chars,
        "digit_share": summed(pc.count_substring_regex(words.distinct, r"\d")) / chars,
        "stop_share": summed(pc.match_substring_regex(words.distinct, r"[.!?]$")) / n,
        "words_per_line": np.log1p(n / lines),
    }


@dataclass(frozen=True)
class Rule:
    """Limits (statistic, above, value): the statistic is above the value, or not."""
    limits: frozenset[tuple[str, bool, float]]

    def holds(self, statistics: Column) -> Column:
        """Whether all limits hold for a struct of statistics."""
        tests = [statistics[name] > value if above else statistics[name] <= value
                 for name, above, value in sorted(self.limits)]
        return reduce(lambda a, b: a & b, tests)


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules; ``intercept`` is the log-odds of a text that no rule fits."""
    rules: tuple[tuple[Rule, float], ...]
    intercept: float

    def score(self, statistics: Column) -> Column:
        """Probability of good quality as a column expression."""
        odds = F.lit(self.intercept)
        for rule, weight in self.rules:
            odds = odds + F.when(rule.holds(statistics), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-odds))


def tree_rules(root, names: tuple[str, ...] = STATISTICS) -> set[Rule]:
    """The rules of a fitted tree, given its root node: one for each path that starts at the root."""
    found, open_ = set(), [(root, frozenset())]
    while open_:
        node, limits = open_.pop()
        if limits:
            found.add(Rule(limits))
        if node.getClass().getSimpleName() == "InternalNode":
            name, value = names[node.split().featureIndex()], node.split().threshold()
            open_ += [(node.leftChild(), limits | {(name, False, value)}), (node.rightChild(), limits | {(name, True, value)})]
    return found


def fit_rules(labelled: DataFrame, documents: int = FITTED_DOCUMENTS, lasso: float = LASSO) -> RuleEnsemble:
    """Rules for ``labelled`` (text, label 0 or 1).

    With more than ``documents`` labelled rows, about that many are drawn. Rows
    without a label teach nothing. With labels of one kind only, or none, there
    are no rules, and every text gets the labels' smoothed mean.
    """
    rows = labelled.select(F.col("text").cast("string").alias("text"), F.col("label").cast("double").alias("label")).filter("label in (0, 1)")
    total = rows.count()
    if total > documents:
        rows = rows.filter(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(1_000_000 * documents / total))
    seen = materialise(with_text_columns(rows, "found", ", ".join(f"{s} double" for s in STATISTICS), text_statistics,
                                         keep_text=False).select("label", "found"), "labelled-statistics")
    n, good = seen.agg(F.count("label"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if not 0 < good < n:
        return RuleEnsemble((), float(np.log((good + 1) / (n - good + 1))))
    flat = VectorAssembler(inputCols=list(STATISTICS), outputCol="features").transform(seen.select("label", "found.*"))
    trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=1).fit(flat).trees
    rules = sorted(set().union(*(tree_rules(t._call_java("rootNode")) for t in trees)), key=lambda r: sorted(r.limits))
    fits = seen.select("label", array_to_vector(F.array(*(r.holds(F.col("found")).cast("double") for r in rules))).alias("features"))
    weights = LogisticRegression(elasticNetParam=1.0, regParam=lasso, standardization=False, maxIter=60).fit(fits)
    kept = tuple((r, float(w)) for r, w in zip(rules, weights.coefficients.toArray()) if w)
    return RuleEnsemble(kept, float(weights.intercept))


def with_quality_score(docs: DataFrame, ensemble: RuleEnsemble, into: str, keep_text: bool = True) -> DataFrame:
    """``docs`` with a column ``into``: each text's probability of good quality. Null counts as empty."""
    held = free_name(docs, "text_statistics")
    found = with_text_columns(docs, held, ", ".join(f"{s} double" for s in STATISTICS), text_statistics, keep_text)
    return found.withColumn(into, ensemble.score(F.col(held))).drop(held)


def score_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every document.

    Rules are learned from ``labels`` (doc_id, quality) outside fold 0 of 5 by
    doc_id; ``held_out`` marks that fold. ``predicted`` is 1 from ``threshold`` up.
    """
    known = labels.filter(fold("doc_id", 5) != 0).select("doc_id", F.col("quality").alias("label"))
    ensemble = fit_rules(docs.select("doc_id", "text").join(known, "doc_id"))
    scored = with_quality_score(docs.select("doc_id", "text"), ensemble, "score", keep_text=False)
    return scored.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))
