"""Passages that documents share with benchmark items, found by winnowed fingerprints.

A text's fingerprints are the smallest hash of a few successive words in every
span of a given length. Two texts that share such a span share its
fingerprint, so no shared span is missed, while most words of a document are
never looked up. A shared fingerprint is then extended to the whole spans
around it, and a span counts only if an item has it in full.

The items are a stated set that every document is compared with. Their
fingerprints are sent to all tasks in blocks of limited size, so documents are
neither shuffled nor grouped, and a passage that many documents hold costs no
more than any other.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanrisk.llm.item_blocks import BLOCK_BYTES, item_blocks
from loanrisk.llm.text_columns import free_name, with_text_columns
from loanrisk.llm.word_hashes import HashedWords, runs
from loanrisk.session import materialise

SPANS = "array<struct<start:int,stop:int>>"


def winnowed(hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(fingerprints, which of them each span of ``length`` words has).

    A fingerprint is the smallest hash of a run of about half as many words in
    a span, the last one of equals.
    """
    size = (length + 1) // 2
    grams = runs(hashes, size)
    n = max(0, len(hashes) - length + 1)
    least, at = grams[:n].copy(), np.arange(n)
    for i in range(1, length - size + 1):
        nearer = grams[i:i + n] <= least
        least[nearer] = grams[i:i + n][nearer]
        at[nearer] = np.flatnonzero(nearer) + i
    new = np.concatenate(([True], at[1:] != at[:-1]))[:n]
    return least[new], np.cumsum(new) - 1


def _found(values: np.ndarray, among: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(whether each value is in a sorted array, its place there)."""
    place = np.minimum(np.searchsorted(among, values), len(among) - 1)
    return among[place] == values, place


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All numbers of several ranges, one range after another."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


@dataclass(frozen=True)
class ItemSpans:
    """The distinct spans of one length in some items, sorted by hash, with the items that hold each."""
    length: int
    fingerprints: np.ndarray
    spans: np.ndarray
    item_offsets: np.ndarray
    items: np.ndarray

    @classmethod
    def of(cls, words: HashedWords, codes: np.ndarray, length: int, chosen: np.ndarray) -> ItemSpans:
        """Spans of the chosen texts; ``codes`` is each text's item."""
        prints, which = winnowed(words.hashes, length)
        starts = np.arange(len(which))
        text = words.text_of[:len(which)]
        whole = chosen[text] & (text == words.text_of[starts + length - 1])
        hashes, held = runs(words.hashes, length)[whole], codes[text[whole]]
        order = np.lexsort((held, hashes))
        hashes, held = hashes[order], held[order]
        new_span = np.concatenate(([True], hashes[1:] != hashes[:-1]))
        new = new_span | np.concatenate(([True], held[1:] != held[:-1]))
        return cls(length, np.unique(prints[which[whole]]), hashes[new_span],
                   np.append(np.flatnonzero(new_span[new]), new.sum()), held[new])

    def occurrences(self, words: HashedWords) -> tuple[np.ndarray, np.ndarray]:
        """(first words of all spans that occur in some texts, their number in ``spans``)."""
        prints, which = winnowed(words.hashes, self.length)
        starts = np.flatnonzero(_found(prints, self.fingerprints)[0][which])
        starts = starts[words.text_of[starts] == words.text_of[starts + self.length - 1]]
        # The spans around a shared fingerprint are compared in full.
        same, place = _found(runs(words.hashes, self.length, starts), self.spans)
        return starts[same], place[same]


class ItemIndex:
    """Items, by name, and the spans to look for: all of ``span_words``, or the whole of a shorter text."""

    def __init__(self, names: pa.Array, texts: pa.Array, span_words: int):
        named = names.dictionary_encode()
        self.names = named.dictionary
        codes = named.indices.fill_null(len(self.names)).to_numpy(zero_copy_only=False)
        words = HashedWords(texts)
        lengths = np.minimum(np.diff(words.offsets), span_words)
        self.by_length = [ItemSpans.of(words, codes, int(n), lengths == n) for n in np.unique(lengths[lengths > 0])]

    def shared(self, texts: pa.Array) -> dict:
        """Number of words, spans of words that occur in an item, and names of those items, for each text."""
        words = HashedWords(texts)
        n, change, pairs = len(texts), np.zeros(len(words.hashes) + 1, dtype=np.int64), []
        for spans in self.by_length:
            starts, place = spans.occurrences(words)
            np.add.at(change, starts, 1)
            np.add.at(change, starts + spans.length, -1)
            text, place = np.divmod(np.unique(words.text_of[starts] * len(spans.spans) + place), len(spans.spans))
            sizes = np.diff(spans.item_offsets)[place]
            pairs.append(np.repeat(text, sizes) * (len(self.names) + 1) + spans.items[_ranges(spans.item_offsets[place], sizes)])
        hit = np.cumsum(change[:-1]) > 0
        goes_on = np.zeros(len(hit) + 1, dtype=bool)  # a span ends with its text
        goes_on[1:-1] = hit[1:] & hit[:-1] & (words.text_of[1:] == words.text_of[:-1])
        first, last = np.flatnonzero(hit & ~goes_on[:-1]), np.flatnonzero(hit & ~goes_on[1:]) + 1
        text = words.text_of[first]
        holder, item = np.divmod(np.unique(np.concatenate([np.zeros(0, np.int64), *pairs])), len(self.names) + 1)
        holder, item = holder[item < len(self.names)], item[item < len(self.names)]
        return {
            "n_words": np.diff(words.offsets),
            "spans": pa.ListArray.from_arrays(
                pa.array(np.searchsorted(text, np.arange(n + 1)), pa.int32()),
                pa.StructArray.from_arrays([pa.array((at - words.offsets[text]).astype(np.int32)) for at in (first, last)],
                                           names=["start", "stop"])),
            "items": pa.ListArray.from_arrays(pa.array(np.searchsorted(holder, np.arange(n + 1)), pa.int32()),
                                              self.names.take(pa.array(item))),
        }


def _joined(spans: Column) -> Column:
    """Overlapping and adjoining spans as one."""
    def add(done: Column, span: Column) -> Column:
        last = F.element_at(done, -1)
        longer = F.struct(last["start"].alias("start"), F.greatest(last["stop"], span["stop"]).alias("stop"))
        return (F.when(F.size(done) == 0, F.array(span))
                .when(span["start"] <= last["stop"], F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer)))
                .otherwise(F.concat(done, F.array(span))))
    return F.aggregate(F.sort_array(spans), F.array().cast(SPANS), add)


def with_shared_spans(docs: DataFrame, items: DataFrame, into: str = "shared", span_words: int = 10,
                      block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` without their text, with what each text shares with ``items`` (item_id, text).

    The struct column ``into`` holds ``n_words``; ``spans``, the parts of the
    text (numbers of their first word and of the word after their last) made of
    ``span_words`` successive words of an item, or of all words of an item that
    has fewer; and ``items``, the ids of those items as text. A null text has no
    words; an item without an id marks words but isn't listed; items that share
    an id count as one. Rows of ``docs`` are kept as they are, repeated ones too.
    Beyond ``block_bytes`` of items, the documents are read, and stored, once
    for each block.
    """
    columns = [c for c in docs.columns if c != "text"]
    found = []
    for last, names, texts in item_blocks(items, block_bytes):
        found.append(free_name(docs, f"{into}_{len(found)}"))
        index = docs.sparkSession.sparkContext.broadcast(ItemIndex(names, texts, span_words))
        docs = with_text_columns(docs, found[-1], f"n_words long, spans {SPANS}, items array<string>",
                                 lambda texts, index=index: index.value.shared(texts), keep_text=not last)
        if not last:
            docs = materialise(docs, "shared-spans")
    if len(found) == 1:
        return docs.withColumnRenamed(found[0], into)
    merged = F.struct(F.col(found[0])["n_words"].alias("n_words"),
                      _joined(F.flatten(F.array(*(F.col(c)["spans"] for c in found)))).alias("spans"),
                      F.array_distinct(F.flatten(F.array(*(F.col(c)["items"] for c in found)))).alias("items"))
    return docs.select(*columns, merged.alias(into))
