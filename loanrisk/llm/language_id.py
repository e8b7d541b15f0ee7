"""Language identification by unigram pieces, summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary,
counted from labelled documents. A word's probability in a language is the sum
over all its segmentations into pieces (a forward pass over its lattice), a
text's that of its words, and the prediction is the language under which the
text is likeliest. Only letters count, in lower case.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanrisk.llm.piece_lattice import load_pieces, with_mark, word_log_probabilities
from loanrisk.llm.text_batches import WordTable, releasing, text_slices
from loanrisk.llm.text_columns import free_name, with_text_columns

UNKNOWN = "und"
#: Distinct labelled texts of one language that its pieces are counted from (about; chosen by a hash of the text).
DOCUMENTS_PER_LANGUAGE = 4_000
#: Languages that texts are compared with at once.
LANGUAGES_AT_ONCE = 32
#: Added to every piece's count.
SMOOTHING = 0.1


@dataclass
class LanguageModel:
    """Languages in alphabetical order, and how often (``n``) each ``piece`` was seen in the language with that number."""
    languages: list[str]
    language: np.ndarray
    piece: np.ndarray
    n: np.ndarray
    model_file: str

    def log_p(self, first: int, size: int) -> np.ndarray:
        """Log probabilities of all ``size`` pieces in the languages from number ``first``, one column each."""
        own = (self.language >= first) & (self.language < first + LANGUAGES_AT_ONCE)
        counts = np.full((size, min(LANGUAGES_AT_ONCE, len(self.languages) - first)), SMOOTHING)
        counts[self.piece[own], self.language[own] - first] += self.n[own]
        return np.log(counts / counts.sum(axis=0))


def _letters(words: pa.Array) -> pa.Array:
    """Each word's letters in lower case."""
    return pc.replace_substring_regex(pc.utf8_lower(words), pattern=r"[^\p{L}]+", replacement="")


def fit_language_model(labelled: DataFrame, model_file: str, per_language: int = DOCUMENTS_PER_LANGUAGE) -> LanguageModel:
    """Piece probabilities of every language in ``labelled`` (text, lang).

    Rows with a null text or label teach nothing, and copies of a text count
    once. A language with more than ``per_language`` distinct texts is learned
    from about that many of them.
    """
    rows = labelled.select(F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text")).dropna()
    sizes = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.approx_count_distinct(F.xxhash64("text"), 0.02).alias("n")).collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], *np.zeros((3, 0), dtype=np.int64), model_file)
    chance = labelled.sparkSession.createDataFrame(
        [(lang, min(1.0, per_language / max(1, n))) for lang, n in sizes.items()], "lang string, chance double")
    drawn = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < F.col("chance") * 1_000_000
    sample = rows.join(F.broadcast(chance), "lang").filter(drawn).select("lang", "text").distinct()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load_pieces(model_file)
        for batch, texts in text_slices(batches):
            langs = batch.column(0).to_numpy(zero_copy_only=False)
            for lang in np.unique(langs):
                words = WordTable(texts.filter(pa.array(langs == lang)))
                times = np.bincount(words.codes, minlength=len(words.distinct))
                ids = pieces.model.encode(_letters(words.distinct).to_pylist(), num_threads=1)
                counts = np.bincount(np.fromiter((i for row in ids for i in row), np.int64),
                                     np.repeat(times, [len(row) for row in ids]), minlength=pieces.size)
                seen = np.flatnonzero(counts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(seen), pa.string()), pa.array(seen), pa.array(counts[seen].astype(np.int64))],
                    ["lang", "piece", "n"])

    counted = sample.mapInArrow(releasing(run), "lang string, piece long, n long").groupBy("lang", "piece").agg(F.sum("n").alias("n"))
    found = counted.toArrow()
    number = {lang: i for i, lang in enumerate(languages)}
    at = np.array([number[x] for x in found.column("lang").to_pylist()], dtype=np.int64)
    return LanguageModel(languages, at, found.column("piece").to_numpy(), found.column("n").to_numpy(), model_file)


def with_language(docs: DataFrame, model: LanguageModel, into: str, keep_text: bool = True) -> DataFrame:
    """``docs`` with a struct column ``into``: lang_pred and score.

    ``score`` is the predicted language's probability among the learned ones,
    each taken as equally common. A text that is null or has no letter is
    ``und`` with score 0, as is every text if no language was learned. Of
    equally likely languages the first in the alphabet is taken.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work_out(texts: pa.Array) -> dict:
        own = shared.value
        names = np.array([*own.languages, UNKNOWN], dtype=object)
        words = WordTable(texts)
        if not own.languages or not len(words.codes):
            return {"lang_pred": [UNKNOWN] * len(texts), "score": np.zeros(len(texts))}
        letters = _letters(words.distinct)
        pieces, marked = load_pieces(own.model_file), with_mark(letters)
        spelt = pc.greater(pc.binary_length(letters), 0).to_numpy(zero_copy_only=False)
        scores = np.concatenate([
            words.sums(np.where(spelt[:, None], word_log_probabilities(pieces, marked, own.log_p(first, pieces.size)), 0.0))
            for first in range(0, len(own.languages), LANGUAGES_AT_ONCE)], axis=1)
        known = words.sums(spelt.astype(np.int64)) > 0
        best = scores.argmax(axis=1)
        share = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1)
        return {"lang_pred": names[np.where(known, best, len(own.languages))], "score": np.where(known, share, 0.0)}

    return with_text_columns(docs, into, "lang_pred string, score double", work_out, keep_text)


def fold(key: str, folds: int) -> Column:
    """The row's fold: CRC-32 of the key's text, modulo the number of folds; null keys are in fold 0."""
    return F.coalesce(F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(folds)), F.lit(0))


def predict_languages(docs: DataFrame, model_file: str) -> DataFrame:
    """(doc_id, held_out, lang_pred, score): predictions of a model that never saw a quarter of the documents.

    ``held_out`` marks that quarter, fold 2 of 4 by doc_id.
    """
    model = fit_language_model(docs.filter(fold("doc_id", 4) != 2), model_file)
    found = with_language(docs.select("doc_id", "text"), model, "language", keep_text=False)
    return found.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "language.*")


def keep_known_languages(docs: DataFrame, model_file: str) -> DataFrame:
    """The rows whose text is in a learned language, with their columns as they are.

    A very short text can fit several languages; it is kept unless it fits all
    of them alike, so that its prediction is no better than a guess.

    Rows without a label get the prediction as ``lang``. If no row has a
    label, nothing can be learned and only the rows with a letter stay.
    """
    model = fit_language_model(docs, model_file)
    if not model.languages:
        return docs.filter(F.col("text").cast("string").rlike(r"\p{L}"))
    into = free_name(docs, "language")
    guess = 1 / len(model.languages)
    found = with_language(docs, model, into).filter(
        (F.col(f"{into}.lang_pred") != UNKNOWN) & ((F.lit(guess) == 1) | (F.col(f"{into}.score") > guess * 1.000001)))
    return found.withColumn("lang", F.coalesce("lang", f"{into}.lang_pred")).select(*docs.columns)
