"""Counts over a text's words and lines that tell prose from junk.

Words are runs of characters other than space and the control characters tab
to return.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loanrisk.llm.text_batches import WordTable

BLANKS = " \t\n\v\f\r"
SYMBOLS = r"[#*$%&|<>]"
REPEAT_FIELDS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(BLANKS)]
    return len(lines) - len(set(lines))


def words_in_repeated_windows(codes: np.ndarray, distinct: int) -> int:
    """Words that lie in a window of three words which occurs at least twice; ``codes`` number the words."""
    if len(codes) < 4:
        return 0
    if distinct >= 1 << 21:  # three codes no longer fit in 63 bits: number the pairs first
        codes = np.unique(codes, return_inverse=True)[1].astype(np.int64)
        pairs = np.unique(codes[:-1] * len(codes) + codes[1:], return_inverse=True)[1]
        windows = pairs[:-1] * len(codes) + codes[2:]
    else:
        codes = codes.astype(np.int64)
        windows = (codes[:-2] << 42) | (codes[1:-1] << 21) | codes[2:]
    order = np.argsort(windows)
    equal = np.diff(windows[order]) == 0
    again = np.zeros(len(windows), dtype=bool)
    again[order[1:][equal]] = again[order[:-1][equal]] = True
    inside = np.zeros(len(codes), dtype=bool)
    for shift in range(3):
        inside[shift:shift + len(again)] |= again
    return int(inside.sum())


def repeat_statistics(texts: pa.Array, words: WordTable | None = None) -> dict[str, np.ndarray]:
    """The fields of ``REPEAT_FIELDS`` for each text."""
    words = words or WordTable(texts)
    lengths = pc.utf8_length(words.distinct).to_numpy(zero_copy_only=False)
    symbols = pc.count_substring_regex(words.distinct, SYMBOLS).to_numpy(zero_copy_only=False)
    bounds = words.offsets
    return {
        "n_words": words.word_counts(),
        "word_chars": words.sums(lengths),
        "n_symbols": words.sums(symbols),
        "n_dup_lines": np.array([repeated_lines(t) for t in texts.to_pylist()], dtype=np.int64),
        "n_repeat_words": np.array([words_in_repeated_windows(words.codes[a:b], len(words.distinct))
                                    for a, b in zip(bounds[:-1], bounds[1:])], dtype=np.int64),
    }
