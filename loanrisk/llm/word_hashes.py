"""Words of many texts as 64-bit hashes, worked out on the bytes of all texts at once.

A word is a run of digits, letters A-Z and a-z, and characters outside ASCII;
the letters A-Z count as a-z. In UTF-8 each of these characters consists of
bytes that no other character has, so words can be told apart byte by byte.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

from loanrisk.llm.text_batches import SLICE_BYTES, utf8_bytes

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit numbers evenly, one to one."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_BYTES = np.arange(256)
_LOWERED = np.where((_BYTES >= ord("A")) & (_BYTES <= ord("Z")), _BYTES + 32, _BYTES)
_IN_WORD = (_LOWERED >= 128) | ((_LOWERED >= ord("a")) & (_LOWERED <= ord("z"))) | ((_BYTES >= ord("0")) & (_BYTES <= ord("9")))
_BYTE_VALUE = mixed((_LOWERED.astype(np.uint64) + np.uint64(1)) * _BASE)


@lru_cache(maxsize=1)
def _powers_to(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2^64."""
    out = []
    for base in (_BASE, _INVERSE):
        powers = np.full(size, base)
        powers[:1] = 1
        out.append(np.cumprod(powers, dtype=np.uint64))
    return out[0], out[1]


class HashedWords:
    """``hashes[offsets[i]:offsets[i + 1]]`` are the words of text ``i`` in order; ``text_of`` is each word's text."""

    def __init__(self, texts: pa.Array):
        raw, bounds = utf8_bytes(texts)
        inside = _IN_WORD[raw]
        before = np.concatenate(([False], inside))[:len(inside)]
        first = bounds[:-1][bounds[:-1] < len(raw)]
        before[first] = False  # a text's first word doesn't continue the last one of the text before
        starts = np.flatnonzero(inside & ~before)
        after = np.concatenate((inside[1:], [False]))[:len(inside)]
        after[first[first > 0] - 1] = False
        ends = np.flatnonzero(inside & ~after)
        powers, inverses = _powers_to(max(SLICE_BYTES, 1 << len(raw).bit_length()))
        summed = np.cumsum(_BYTE_VALUE[raw] * powers[:len(raw)], dtype=np.uint64)
        of_word = summed[ends] - np.where(starts > 0, summed[starts - 1], np.uint64(0))
        self.hashes = mixed(of_word * inverses[starts])
        self.offsets = np.searchsorted(starts, bounds)
        self.text_of = np.repeat(np.arange(len(texts)), np.diff(self.offsets))


def runs(hashes: np.ndarray, length: int, starts: np.ndarray | None = None) -> np.ndarray:
    """A hash of every run of ``length`` words (none if there are fewer words), or of those at ``starts``."""
    n = max(0, len(hashes) - length + 1) if starts is None else len(starts)
    out = np.zeros(n, dtype=np.uint64)
    for i in range(length):
        out = out * _BASE + (hashes[i:i + n] if starts is None else hashes[starts + i])
    return mixed(out)
