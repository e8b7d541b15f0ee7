"""The best documents for each of a set of text queries, by the words they share.

Documents are indexed where they are read: a task keeps a block of postings,
which is a list of documents and partial scores for each query term, and
searches it for every query before it reads on. Short lists are added up first,
term by term. Their sums then count as one more list with a known greatest
score, and the long lists are gone through document by document: lists that
together can't lift a document among the best found so far are not read, only
looked up for documents that other lists bring forward. The best of all tasks
are merged in the end.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanrisk.llm.item_blocks import BLOCK_BYTES, item_blocks
from loanrisk.llm.text_batches import text_slices
from loanrisk.llm.word_hashes import HashedWords

#: Postings that a task keeps before it searches them, unless one slice of text alone has more.
BLOCK_POSTINGS = 2_000_000
#: A list is short if it holds at most one in so many of the block's documents.
SHORT_SHARE = 32
#: Successive documents that are scored together.
RUN_DOCUMENTS = 8_192
#: Groups that the tasks' results are merged in first.
MERGE_GROUPS = 64


class QueryTerms:
    """The distinct terms of some items; ``of_item[i]`` numbers those of item ``i`` in ``terms``."""

    def __init__(self, names: pa.Array, texts: pa.Array):
        named = names.dictionary_encode(null_encoding="encode")
        self.names = named.dictionary
        words = HashedWords(texts)
        self.terms, term = np.unique(words.hashes, return_inverse=True)
        item, term = np.unique(np.stack([named.indices.to_numpy()[words.text_of], term]), axis=1)
        self.of_item = np.split(term, np.searchsorted(item, np.arange(1, len(self.names)))) if len(self.names) else []

    def postings(self, words: HashedWords) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(text, term, occurrences) of all query terms in some texts."""
        place = np.minimum(np.searchsorted(self.terms, words.hashes), len(self.terms) - 1)
        known = self.terms[place] == words.hashes
        pairs, times = np.unique(words.text_of[known] * len(self.terms) + place[known], return_counts=True)
        return *np.divmod(pairs, len(self.terms)), times


class Statistics:
    """Documents with a word, all their words, and the weight of each query term."""

    def __init__(self, documents: int, words: int, with_term: np.ndarray):
        self.documents, self.words = documents, words
        self.weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(n) + 1))) for n in with_term], dtype=np.int64)

    def scores(self, times: np.ndarray, terms: np.ndarray, text_words: np.ndarray) -> np.ndarray:
        """Share of terms in the score of texts with so many words; rare terms and short texts count more."""
        length = 10 + 90 * text_words * self.documents // self.words
        return self.weights[terms] * (1_000_000_000 * times // (1000 * times + 8 * length))


class Best:
    """The k best documents of one query so far."""

    def __init__(self, k: int):
        self.k, self.scores, self.ids = k, np.zeros(0, np.int64), np.zeros(0, np.int64)

    def least(self, more: np.ndarray = np.zeros(0, np.int64)) -> int:
        """A score that the k best reach, given lower bounds of the scores of more documents."""
        known = np.concatenate([self.scores, more])
        return max(1, int(np.partition(known, -self.k)[-self.k])) if len(known) >= self.k else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate([self.scores, scores]), np.concatenate([self.ids, ids])
        best = np.lexsort((ids, -scores))[:self.k]
        self.scores, self.ids = scores[best], ids[best]


class PostingBlock:
    """Lists of (document, partial score) by term, and the ids of the documents."""

    def __init__(self, ids: np.ndarray, docs: np.ndarray, terms: np.ndarray, scores: np.ndarray, n_terms: int):
        order = np.argsort(terms, kind="stable")
        self.ids, self.docs, self.scores = ids, docs[order], scores[order]
        self.starts = np.searchsorted(terms[order], np.arange(n_terms + 1))

    def search(self, terms: np.ndarray, best: Best) -> None:
        """Brings the best documents for ``terms`` up to date with this block."""
        lists = [slice(self.starts[t], self.starts[t + 1]) for t in terms if self.starts[t] < self.starts[t + 1]]
        short = [s for s in lists if (s.stop - s.start) * SHORT_SHARE <= len(self.ids)]
        iterators = [(self.docs[s], self.scores[s]) for s in lists if (s.stop - s.start) * SHORT_SHARE > len(self.ids)]
        sums = np.zeros(0, np.int64)
        if short:
            docs, scores = (np.concatenate([column[s] for s in short]) for column in (self.docs, self.scores))
            order = np.argsort(docs, kind="stable")
            docs, first = np.unique(docs[order], return_index=True)
            sums = np.add.reduceat(scores[order], first)
            iterators.append((docs, sums))
        iterators.sort(key=lambda it: it[1].max())
        bounds = np.cumsum([scores.max() for _, scores in iterators])
        for start in range(0, len(self.ids) if iterators else 0, RUN_DOCUMENTS):
            least = best.least(sums) if start == 0 else max(least, best.least())
            self._search_run(start, iterators, bounds, least, best)

    def _search_run(self, start: int, iterators: list, bounds: np.ndarray, least: int, best: Best) -> None:
        optional = int(np.searchsorted(bounds, least))  # all of these together stay below the least score
        total = np.zeros(RUN_DOCUMENTS, np.int64)
        for docs, scores in iterators[optional:]:
            a, b = np.searchsorted(docs, (start, start + RUN_DOCUMENTS))
            total[docs[a:b] - start] += scores[a:b]
        found = np.flatnonzero(total)
        total = total[found]
        for i in range(optional - 1, -1, -1):
            hopeful = total + bounds[i] >= least
            found, total = found[hopeful], total[hopeful]
            docs, scores = iterators[i]
            place = np.minimum(np.searchsorted(docs, found + start), len(docs) - 1)
            total = total + np.where(docs[place] == found + start, scores[place], 0)
        good = total >= least
        best.add(total[good], self.ids[found[good] + start])


def _count(batches: Iterator[pa.RecordBatch], queries: QueryTerms) -> Iterator[pa.RecordBatch]:
    """(term, number of documents that hold it); term -1 stands for any word, and -2 counts all words."""
    with_term, documents, words = np.zeros(len(queries.terms), np.int64), 0, 0
    for _, texts in text_slices(batches):
        found = HashedWords(texts)
        with_term += np.bincount(queries.postings(found)[1], minlength=len(with_term))
        documents += int((np.diff(found.offsets) > 0).sum())
        words += len(found.hashes)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(-2, len(with_term))), pa.array(np.concatenate(([words, documents], with_term)))],
                                     ["term", "n"])


def _search(batches: Iterator[pa.RecordBatch], queries: QueryTerms, known: Statistics, k: int,
            block_postings: int) -> Iterator[pa.RecordBatch]:
    """(name of the item, document, score): the k best of these documents for each item."""
    best = [Best(k) for _ in queries.of_item]
    held: list[tuple] = []

    def search_held() -> None:
        first = np.cumsum([0, *(len(part[0]) for part in held)])
        docs = np.concatenate([part[1] + n for part, n in zip(held, first)])
        block = PostingBlock(np.concatenate([part[0] for part in held]), docs,
                             *(np.concatenate([part[i] for part in held]) for i in (2, 3)), len(queries.terms))
        for terms, found in zip(queries.of_item, best):
            block.search(terms, found)
        held.clear()

    for rows, texts in text_slices(batches):
        words = HashedWords(texts)
        text, term, times = queries.postings(words)
        ids = rows.column("doc_id")
        named = ids.is_valid().to_numpy(zero_copy_only=False)[text]
        text, term, times = text[named], term[named], times[named]
        held.append((ids.fill_null(0).to_numpy(), text, term, known.scores(times, term, np.diff(words.offsets)[text])))
        if sum(len(part[1]) for part in held) >= block_postings:
            search_held()
    if held:
        search_held()
    item = np.repeat(np.arange(len(best)), [len(b.ids) for b in best])
    yield pa.RecordBatch.from_arrays(
        [queries.names.take(pa.array(item)), *(pa.array(np.concatenate([np.zeros(0, np.int64), *parts])) for parts in
                                               ([b.ids for b in best], [b.scores for b in best]))], ["name", "doc_id", "score"])


def best_documents(docs: DataFrame, items: DataFrame, k: int = 10, block_bytes: int = BLOCK_BYTES,
                   block_postings: int = BLOCK_POSTINGS) -> DataFrame:
    """(item_id, rank, doc_id, score): the k documents that score highest for each item's text.

    Every document is ranked for every item; only scores above 0 count, ties go
    to the smaller doc_id. Texts of items that share an id are one query; one
    without an id is a query too. Null texts have no words. A document without
    an id counts in the statistics but isn't returned; repeated rows are ranked
    each. Empty tables give no rows. The documents are read twice for each
    ``block_bytes`` of items.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = spark.createDataFrame([], "name string, doc_id long, score long")
    for _, names, texts in item_blocks(items, block_bytes):
        queries = QueryTerms(names, texts)
        if not len(queries.terms):
            continue
        asked = spark.sparkContext.broadcast(queries)
        counts = dict(rows.mapInArrow(lambda batches, asked=asked: _count(batches, asked.value), "term long, n long")
                      .groupBy("term").agg(F.sum("n")).collect())
        if not counts.get(-1):
            continue
        known = spark.sparkContext.broadcast(Statistics(counts[-1], counts[-2], np.array([counts[t] for t in range(len(queries.terms))])))
        found = found.union(rows.mapInArrow(
            lambda batches, asked=asked, known=known: _search(batches, asked.value, known.value, k, block_postings), found.schema))
    found = found.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(MERGE_GROUPS)))
    for group in (["name", "part"], ["name"]):
        order = Window.partitionBy(*group).orderBy(F.desc("score"), "doc_id")
        found = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return found.select(F.col("name").cast(items.schema["item_id"].dataType).alias("item_id"), F.col("rank").cast("int").alias("rank"),
                        "doc_id", "score")
