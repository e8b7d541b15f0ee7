"""Words and code points of whole texts, worked out for many documents at once.

Helpers for functions that run inside ``mapInArrow``: they cut an Arrow batch
into slices of bounded size and give each slice's words as numbers, so that
work on a word is done once per distinct word of the slice.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

#: The C library of this process; not every one can trim its heap.
_LIBC = ctypes.CDLL(None)
#: Bytes of text worked on at once, unless one text alone is longer.
SLICE_BYTES = 2 << 20
_KEPT_FOR_TASK = []


def kept_for_task(load: Callable) -> Callable:
    """``load``, whose last two results are kept until a ``releasing`` function has ended."""
    cached = lru_cache(maxsize=2)(load)
    _KEPT_FOR_TASK.append(cached)
    return cached


def hand_over_less(spark: SparkSession, limit: int = 2 * SLICE_BYTES) -> None:
    """Have the session's executors pass at most ``limit`` bytes of rows at once to their Python workers.

    Texts may be long, and both sides hold a batch as a whole.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(limit))


def release_memory() -> None:
    """Give freed memory back to the system, since an executor's workers share its limit and live on between tasks."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(_LIBC, "malloc_trim", None):
        trim(0)


def end_task() -> None:
    """Forget what was kept for the task, and release its memory."""
    for cached in _KEPT_FOR_TASK:
        cached.cache_clear()
    release_memory()


def releasing(run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable:
    """``run``, a function for ``mapInArrow``, followed by a release of all memory that it took."""
    def run_and_release(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        end_task()
    return run_and_release


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                limit: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """(rows, their texts with null as empty), at most ``limit`` bytes of text each."""
    for batch in batches:
        texts = batch.column(column)
        ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < len(texts):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, stop - start), texts.slice(start, stop - start).cast(pa.large_string()).fill_null("")
            start = stop
            release_memory()


class WordTable:
    """The words of some texts as codes into their distinct words.

    ``codes[offsets[i]:offsets[i + 1]]`` are the words of text ``i`` in order;
    ``distinct`` is an Arrow array of the words themselves. Words are runs of
    characters other than space and the control characters tab to return.
    """

    def __init__(self, texts: pa.Array):
        lists = pc.ascii_split_whitespace(texts)
        bounds = lists.offsets.to_numpy().astype(np.int64)
        coded = lists.values.slice(bounds[0], bounds[-1] - bounds[0]).dictionary_encode()
        codes, bounds = coded.indices.to_numpy(zero_copy_only=False), bounds - bounds[0]
        blank = pc.index(coded.dictionary, pa.scalar("", coded.dictionary.type)).as_py()
        if blank >= 0:  # before leading and after trailing white space
            real = codes != blank
            bounds = np.concatenate(([0], np.cumsum(real)))[bounds]
            codes = codes[real]
        self.codes, self.offsets, self.distinct = codes, bounds, coded.dictionary

    def word_counts(self) -> np.ndarray:
        """Number of words of each text."""
        return np.diff(self.offsets)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Per text, the sum of a value given for each distinct word (rows may hold several)."""
        return sums_between(values[self.codes], self.offsets)


def sums_between(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of ``values[offsets[i]:offsets[i + 1]]``; zero for empty ranges."""
    out = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype=np.result_type(values, np.int64))
    filled = np.flatnonzero(np.diff(offsets))
    if len(filled):
        out[filled] = np.add.reduceat(values, offsets[:-1][filled], axis=0, dtype=out.dtype)
    return out


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes of all texts one after another, where each text starts and the last ends)."""
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]
