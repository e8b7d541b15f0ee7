"""All segmentations of words into pieces of a fixed SentencePiece vocabulary.

A word's lattice has a node between any two of its bytes and an edge for every
piece that fits there. Lattices of many distinct words are built and summed
over at once, so a batch of documents costs about as much as its distinct
words. Characters that no piece covers are spelt in the vocabulary's byte
pieces, so every word has a segmentation.

A word begins with a space, which stands for the vocabulary's word mark.
Pieces never reach over a word's first space, so the lattice of a text is the
chain of its words' lattices and can be worked on word by word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from loanrisk.llm.text_batches import kept_for_task, utf8_bytes

WORD_MARK = "▁"


class Pieces:
    """A vocabulary's pieces as bytes, and the prefix tree over them."""

    def __init__(self, model_file: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.size = self.model.get_piece_size()
        self.spelling = [b""] * self.size
        self.byte_piece = np.zeros(256, dtype=np.int32)
        self.is_byte = np.zeros(self.size, dtype=bool)
        whole: dict[bytes, int] = {}
        for i in range(self.size):
            piece = self.model.id_to_piece(i)
            if self.model.is_byte(i):
                octet = int(piece[3:5], 16)
                self.spelling[i], self.byte_piece[octet], self.is_byte[i] = bytes([octet]), i, True
            elif not (self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_unused(i)):
                self.spelling[i] = piece.replace(WORD_MARK, " ").encode()
                whole.setdefault(self.spelling[i], i)
        inner = sorted({p[:k] for p in whole for k in range(len(p))})
        number = {p: k for k, p in enumerate(inner)}
        for p in whole:
            number.setdefault(p, len(number))
        self.inner = len(inner)
        self.step = np.zeros((self.inner, 256), dtype=np.int32)
        for p, k in number.items():
            if p:
                self.step[number[p[:-1]], p[-1]] = k
        self.piece_at = np.full(len(number), -1, dtype=np.int32)
        for p, i in whole.items():
            self.piece_at[number[p]] = i


@kept_for_task
def load_pieces(model_file: str) -> Pieces:
    """The vocabulary of a model file, read once per task."""
    return Pieces(model_file)


def with_mark(words: pa.Array) -> pa.Array:
    """The words with the space that opens each."""
    words = words.cast(pa.large_string())
    blank = pa.scalar("", pa.large_string())
    return pc.binary_join_element_wise(blank, words, pa.scalar(" ", pa.large_string()))


def word_log_probabilities(pieces: Pieces, words: pa.Array, log_p: np.ndarray, at_once: int = 2_000) -> np.ndarray:
    """Log of the summed probability of each word's segmentations; a column for each column of ``log_p``."""
    out = np.zeros((len(words), log_p.shape[1]))
    for start in range(0, len(words), at_once):
        lattice = Lattice(pieces, words.slice(start, at_once))
        out[start:start + at_once] = lattice.forward(log_p)[lattice.last]
    return out


class Lattice:
    """Lattices of some words; edges are sorted by how far into their word they end.

    ``source``, ``target`` and ``piece`` describe the edges. Word ``i`` spans
    the nodes ``first[i]`` to ``last[i]``. ``runs`` holds the first edge of each
    target node, in edge order.
    """

    def __init__(self, pieces: Pieces, words: pa.Array):
        raw, offsets = utf8_bytes(words)
        lengths = np.diff(offsets)
        word = np.repeat(np.arange(len(lengths)), lengths)
        self.first = offsets[:-1] + np.arange(len(lengths))
        self.last = self.first + lengths
        at, start, piece = self._edges(pieces, raw, offsets[1:][word])
        source = start + word[start]
        target = source + at
        into = target - self.first[word[start]]
        order = np.lexsort((target, into)) if len(into) else np.zeros(0, np.int64)
        self.source, self.target, self.piece = source[order], target[order], piece[order]
        self.runs = np.flatnonzero(np.diff(self.target, prepend=-1))
        steps = np.flatnonzero(np.diff(into[order][self.runs], prepend=-1))
        self.steps = np.append(steps, len(self.runs))
        self.nodes = int(len(raw) + len(lengths))

    @staticmethod
    def _edges(pieces: Pieces, raw: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(length, first byte, piece) of every edge."""
        opens = (raw & 0xC0) != 0x80
        character = np.cumsum(opens) - 1
        width = np.diff(np.append(np.flatnonzero(opens), len(raw)))
        covered = np.zeros(len(width), dtype=bool)
        found = []
        start, node, length = np.arange(len(raw)), pieces.step[0, raw], 1
        while len(start):
            alive = node > 0
            start, node = start[alive], node[alive]
            piece = pieces.piece_at[node]
            hit = piece >= 0
            found.append((np.full(int(hit.sum()), length), start[hit], piece[hit]))
            ends = character[start[hit]]
            covered[ends[width[ends] == length]] = True
            longer = (node < pieces.inner) & (start + length < end[start])
            start, node = start[longer], node[longer]
            node = pieces.step[node, raw[start + length]]
            length += 1
        spelt = np.flatnonzero(~covered[character]) if len(raw) else np.zeros(0, np.int64)
        found.append((np.ones(len(spelt), np.int64), spelt, pieces.byte_piece[raw[spelt]]))
        return tuple(np.concatenate(part) for part in zip(*found))

    def forward(self, log_p: np.ndarray) -> np.ndarray:
        """Log of the summed probability of all ways to reach each node from its word's start.

        ``log_p[piece]`` is a number or a row of numbers (one for each of
        several models); the result has a row for each node.
        """
        reached = np.full((self.nodes, *log_p.shape[1:]), -np.inf)
        reached[self.first] = 0.0
        bounds = np.append(self.runs, len(self.target))
        for a, b in zip(self.steps[:-1], self.steps[1:]):
            edges = slice(bounds[a], bounds[b])
            ways = reached[self.source[edges]] + log_p[self.piece[edges]]
            reached[self.target[self.runs[a:b]]] = np.logaddexp.reduceat(ways, self.runs[a:b] - bounds[a], axis=0)
        return reached
