"""Packing of tokenised examples into training sequences of limited size.

Each sequence has room for so many tokens, examples and loss-bearing tokens at
once. The next example for an open sequence is the one whose three demands,
each weighted by how scarce it is, have the largest dot product with the room
left. Where nothing fits whole but tokens do, the best example is cut, so
sequences come out full. Examples longer than a sequence fill sequences of
their own first.

Each partition is packed by itself, in a bounded pool of examples, and no row
is shuffled: packing depends only on the partition's rows and their order, so a
lost task packs the same again.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanrisk.llm.piece_lattice import with_mark
from loanrisk.llm.text_batches import kept_for_task, releasing, text_slices, utf8_bytes

#: The pre-tokenising pattern of the byte-level vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
#: Id after each document's tokens.
SEPARATOR = 0
#: Bytes of text tokenised at once.
TOKENIZED_BYTES = 8 << 20
#: Examples among which the next one is chosen.
POOL = 256


@dataclass(frozen=True)
class Limits:
    """Room of one sequence."""
    tokens: int = 1024
    segments: int = 64
    loss_tokens: int = 1024


@kept_for_task
def load_tokenizer(rank_file: str) -> tiktoken.Encoding:
    """A byte-level vocabulary from its file of ranks."""
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(rank_file), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                             special_tokens={END_OF_TEXT: len(ranks)})


class WordTokenizer:
    """Token ids of many texts, working out each distinct word once.

    Tokens never reach over a space between two characters that are not white
    space, so a text's ids are those of its words, each with the space before
    it. Texts with other white space around a space are taken as a whole.
    """

    def __init__(self, rank_file: str):
        self.encoding = load_tokenizer(rank_file)
        self.token_bytes = np.array([len(self.encoding.decode_single_token_bytes(i)) for i in range(self.encoding.n_vocab)])

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self.encoding.encode(text, allowed_special="all"), dtype=np.uint32)

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all words with a space before each, where each word's ids start and the last one's end)."""
        raw, offsets = utf8_bytes(with_mark(words))
        ids = self._encode(raw.tobytes().decode())
        return ids, np.searchsorted(np.cumsum(self.token_bytes[ids]), offsets, side="right")

    def __call__(self, texts: pa.Array) -> list[np.ndarray]:
        split = pc.split_pattern(texts, " ")
        bounds = split.offsets.to_numpy().astype(np.int64)
        coded = split.values.slice(bounds[0], bounds[-1] - bounds[0]).dictionary_encode()
        bounds, codes = bounds - bounds[0], coded.indices.to_numpy(zero_copy_only=False)
        words = coded.dictionary
        plain = pc.and_(pc.equal(words, pc.utf8_trim_whitespace(words)), pc.greater(pc.binary_length(words), 0))
        ids, ends = self._encode_words(words.filter(plain))
        plain = plain.to_numpy(zero_copy_only=False)
        number = np.cumsum(plain) - 1
        starts, sizes = ends[number], np.where(plain, np.diff(ends, append=0)[number], 0)
        whole = np.append(~plain[codes], True).cumsum()
        out = []
        for text, a, b in zip(texts.to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist()):
            if whole[b - 1] > (whole[a - 1] if a else 0):
                out.append(self._encode(text))
                continue
            first, rest = self._encode(text[:text.find(" ")] if b - a > 1 else text), codes[a + 1:b]
            n = sizes[rest]
            shift = starts[rest] - np.cumsum(n) + n
            at = np.repeat(shift, n)
            at += np.arange(len(at))
            out.append(np.concatenate((first, ids[at])))
        return out


@dataclass(eq=False)
class Example:
    """Tokens ``start`` onwards of a document that still need a place."""
    key: object
    ids: np.ndarray
    loss: np.ndarray
    start: int = 0


@dataclass(frozen=True, eq=False)
class Piece:
    """A document's tokens from ``start`` on that stand in a sequence from ``offset`` on."""
    example: Example
    start: int
    ids: np.ndarray
    sequence: int
    offset: int


class Packer:
    """Packs a stream of examples, holding at most ``pool`` of them."""

    def __init__(self, limits: Limits, pool: int = POOL):
        self.limits, self.pool = limits, pool
        self.room = np.array([limits.tokens, limits.segments, limits.loss_tokens], dtype=np.float64)
        self.waiting: list[Example] = []
        self.demand = np.zeros((0, 3))
        self.sequences = 0

    def add(self, example: Example) -> Iterator[Piece]:
        """Takes an example; gives the pieces of sequences that became full."""
        while len(example.ids) - example.start >= self.limits.tokens:
            taken = self._fitting(example, self.room)
            yield from self._close([(example, taken)])
        if len(example.ids) > example.start:
            self.waiting.append(example)
            self.demand = np.vstack((self.demand, self._needs(example)))
        if len(self.waiting) >= self.pool:
            yield from self._fill()

    def finish(self) -> Iterator[Piece]:
        """Gives the pieces of all examples still waiting."""
        while self.waiting:
            yield from self._fill()

    @staticmethod
    def _needs(example: Example) -> np.ndarray:
        return np.array([len(example.ids) - example.start, 1, example.loss[example.start:].sum()], dtype=np.float64)

    @staticmethod
    def _fitting(example: Example, room: np.ndarray) -> int:
        """How many of the example's next tokens fit."""
        most = int(min(room[0], len(example.ids) - example.start))
        loss = np.cumsum(example.loss[example.start:example.start + most])
        return int(np.searchsorted(loss, room[2], side="right")) if room[1] >= 1 else 0

    def _fill(self) -> Iterator[Piece]:
        """One sequence from the examples waiting."""
        room, placed = self.room.copy(), []
        scarcity = self.demand.mean(axis=0) / self.room
        while self.waiting and room[0] > 0 and room[1] > 0:
            fits = (self.demand <= room).all(axis=1)
            worth = (self.demand / self.room * scarcity) @ (room / self.room)
            if fits.any():
                best = int(np.argmax(np.where(fits, worth, -1.0)))
                taken = len(self.waiting[best].ids) - self.waiting[best].start
            else:
                best = int(np.argmax(worth))
                taken = self._fitting(self.waiting[best], room)
                if not taken:
                    break
            example = self.waiting[best]
            placed.append((example, taken))
            room -= (taken, 1, example.loss[example.start:example.start + taken].sum())
            if example.start + taken == len(example.ids):
                self.waiting.pop(best)
                self.demand = np.delete(self.demand, best, axis=0)
            else:
                break  # the cut example keeps its rest for the next sequence
        cut = placed[-1] if placed and placed[-1][0].start + placed[-1][1] < len(placed[-1][0].ids) else None
        yield from self._close(placed)
        if cut:
            self.demand[self.waiting.index(cut[0])] = self._needs(cut[0])

    def _close(self, placed: list[tuple[Example, int]]) -> Iterator[Piece]:
        offset = 0
        for example, taken in placed:
            ids = example.ids[example.start:example.start + taken]
            yield Piece(example, example.start, ids, self.sequences, offset)
            example.start += taken
            offset += taken
        self.sequences += 1


PIECE_FIELDS = "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def pack_documents(docs: DataFrame, rank_file: str, limits: Limits = Limits(), key: str = "doc_id",
                   with_ids: bool = False) -> DataFrame:
    """One row for each piece of a document in a sequence.

    A document's tokens are those of its text (null: none) and a separator;
    every token but the separator bears loss. ``start`` counts the document's
    tokens before the piece, ``offset`` those of the sequence. ``ids_crc32`` is
    taken over the piece's ids as little-endian 32-bit numbers; ``with_ids``
    adds the ids themselves. Repeated rows are packed each; an empty table
    gives no rows.
    """
    if min(limits.tokens, limits.segments, limits.loss_tokens) < 1:
        raise ValueError("a sequence needs room for a token")
    kind = docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenize, packer = WordTokenizer(rank_file), Packer(limits)
        base = TaskContext.get().partitionId() << 40
        key_type = None

        def rows(pieces: list[Piece]) -> pa.RecordBatch:
            numbers = {
                "start": [p.start for p in pieces],
                "length": [len(p.ids) for p in pieces],
                "ids_crc32": [zlib.crc32(p.ids.astype("<u4").tobytes()) for p in pieces],
                "doc_tokens": [len(p.example.ids) for p in pieces],
                "sequence_id": [base + p.sequence for p in pieces],
                "offset": [p.offset for p in pieces],
            }
            columns = {key: pa.array([p.example.key for p in pieces], key_type)}
            columns |= {name: pa.array(values, pa.int64()) for name, values in numbers.items()}
            if with_ids:
                columns["ids"] = pa.array([p.ids.astype(np.int32) for p in pieces], pa.list_(pa.int32()))
            return pa.RecordBatch.from_pydict(columns)

        for batch, texts in text_slices(batches, limit=TOKENIZED_BYTES):
            key_type = batch.column(0).type
            made: list[Piece] = []
            for name, ids in zip(batch.column(0).to_pylist(), tokenize(texts)):
                ids = np.append(ids, np.uint32(SEPARATOR))
                loss = np.ones(len(ids), dtype=np.int64)
                loss[-1] = 0
                made.extend(packer.add(Example(name, ids, loss)))
            yield rows(made)
        if key_type is not None:
            yield rows(list(packer.finish()))

    fields = f"`{key}` {kind}, {PIECE_FIELDS}" + (", ids array<int>" if with_ids else "")
    return docs.select(F.col(key), F.col("text").cast("string").alias("text")).mapInArrow(releasing(run), fields)
