"""Sampled SentencePiece encodings, and decoding them back without loss.

A text's segmentation is drawn from all segmentations into the vocabulary's
pieces: sums over the piece lattice run forward, then pieces are drawn
backward in proportion to them. The random numbers depend on nothing but the
row's key, the seed and the place in the text, so an encoding can be repeated
anywhere, in any order and after a lost executor.

The vocabulary carries ranks instead of probabilities, so a piece's weight
follows the rank-frequency law of text: one over its rank. ``sharpness`` raises
the weights to a power; large values approach one fixed segmentation.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanrisk.llm.piece_lattice import Lattice, Pieces, load_pieces, with_mark
from loanrisk.llm.text_batches import text_slices

#: Bytes of text encoded at once.
ENCODE_BYTES = 4 << 20


def rank_weights(pieces: Pieces, sharpness: float) -> np.ndarray:
    """Log weight of every piece; byte pieces rank behind all others."""
    rank = np.arange(1, pieces.size + 1, dtype=np.float64)
    rank[pieces.is_byte] = pieces.size
    return -sharpness * np.log(rank)


def _mixed(x: np.ndarray) -> np.ndarray:
    """64 well-mixed bits for each number (the finaliser of SplitMix64)."""
    x = x + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def sample_pieces(texts: pa.Array, keys: np.ndarray, pieces: Pieces, log_p: np.ndarray) -> pa.Array:
    """Drawn piece ids of each text; ``keys`` (unsigned longs) choose the random numbers."""
    split = pc.split_pattern(texts, " ")
    begins = split.offsets.to_numpy().astype(np.int64)
    coded = split.values.slice(begins[0], begins[-1] - begins[0]).dictionary_encode()
    begins -= begins[0]
    lattice = Lattice(pieces, with_mark(coded.dictionary))
    reached = lattice.forward(log_p)
    share = np.exp(reached[lattice.source] + log_p[lattice.piece] - reached[lattice.target])
    run = np.repeat(np.arange(len(lattice.runs)), np.diff(np.append(lattice.runs, len(share))))
    total = np.cumsum(share)
    before = np.concatenate(([0.0], total))[lattice.runs]
    # Edge k is drawn for numbers up to its mark; marks of a node's edges lie between its number and the next.
    mark = run + np.clip((total - before[run]) / np.add.reduceat(share, lattice.runs)[run], 0, 1) if len(share) else share
    node_run = np.zeros(lattice.nodes, dtype=np.int64)
    node_run[lattice.target[lattice.runs]] = np.arange(len(lattice.runs))
    run_end = np.append(lattice.runs[1:], len(share)) - 1

    word = coded.indices.to_numpy(zero_copy_only=False)
    empty = pc.equal(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    text_of = np.repeat(np.arange(len(texts)), np.diff(begins))
    place = np.arange(len(word)) - begins[:-1][text_of]
    seed = _mixed(keys[text_of] + _mixed(place.astype(np.uint64)))
    node, first = lattice.last[word], lattice.first[word]
    open_ = np.flatnonzero(~empty[text_of])
    drawn, count = [], np.zeros(len(word), dtype=np.int64)
    while len(open_):
        at = node_run[node[open_]]
        chance = (_mixed(seed[open_] + np.uint64(len(drawn))) >> np.uint64(11)) * 2.0 ** -53
        edge = np.minimum(np.maximum(np.searchsorted(mark, at + chance, side="right"), lattice.runs[at]), run_end[at])
        drawn.append((open_, lattice.piece[edge]))
        count[open_] += 1
        node[open_] = lattice.source[edge]
        open_ = open_[node[open_] != first[open_]]
    stop = np.cumsum(count)
    out = np.zeros(int(stop[-1]) if len(stop) else 0, dtype=np.int32)
    for back, (words, piece) in enumerate(drawn, 1):
        out[stop[words] - back] = piece
    ends = np.concatenate(([0], stop))[begins]
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(out))


def _keyed(docs: DataFrame, key: str, seed: int) -> DataFrame:
    return docs.select(F.col(key), F.col("text").cast("string").alias("text"),
                       F.xxhash64(F.lit(seed), F.col(key)).alias("random"))


def encode(docs: DataFrame, model_file: str, key: str = "doc_id", seed: int = 0,
           sharpness: float = 1.0) -> DataFrame:
    """(key, piece_ids) for every row: a segmentation drawn for the row's key.

    A null text has null ids, an empty one none. Rows with equal keys and
    texts get equal ids. Other columns are not read; repeated rows stay. An
    empty table gives no rows. Unlike the vocabulary's own encoder, every
    space starts a new word, so runs of spaces become one piece for each.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load_pieces(model_file)
        log_p = rank_weights(pieces, sharpness)
        for rows, texts in text_slices(batches, limit=ENCODE_BYTES):
            keys = rows.column(2).to_numpy().view(np.uint64)
            ids = sample_pieces(texts, keys, pieces, log_p)
            ids = pc.if_else(pc.is_valid(rows.column(1)), ids, pa.scalar(None, ids.type))
            yield pa.RecordBatch.from_arrays([rows.column(0), ids], [key, "piece_ids"])

    kind = docs.schema[key].dataType.simpleString()
    return _keyed(docs, key, seed).mapInArrow(run, f"`{key}` {kind}, piece_ids array<int>")


def decode_ids(ids: np.ndarray, pieces: Pieces) -> str:
    """The text of piece ids: their bytes, without the space that opens the first word."""
    return b"".join(map(pieces.spelling.__getitem__, ids.tolist()))[1:].decode("utf-8", "replace")


def decode(encoded: DataFrame, model_file: str, key: str = "doc_id") -> DataFrame:
    """(key, text): the texts of ``piece_ids``; null ids give a null text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load_pieces(model_file)
        for rows in batches:
            ids = rows.column(1)
            ends = ids.offsets.to_numpy()
            flat = ids.values.to_numpy(zero_copy_only=False)
            known = ids.is_valid().to_pylist()
            texts = [decode_ids(flat[a:b], pieces) if k else None for a, b, k in zip(ends[:-1], ends[1:], known)]
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(texts, pa.string())], [key, "text"])

    kind = encoded.schema[key].dataType.simpleString()
    return encoded.select(key, "piece_ids").mapInArrow(run, f"`{key}` {kind}, text string")


def encode_checked(docs: DataFrame, model_file: str, key: str = "doc_id", seed: int = 0,
                   sharpness: float = 1.0) -> DataFrame:
    """(key, piece_ids, n_pieces, lossless): encodings, decoded again beside their texts.

    ``lossless`` tells whether the decoded text equals the row's text; it is
    null for a null text.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load_pieces(model_file)
        log_p = rank_weights(pieces, sharpness)
        for rows, texts in text_slices(batches, limit=ENCODE_BYTES):
            ids = sample_pieces(texts, rows.column(2).to_numpy().view(np.uint64), pieces, log_p)
            ends, flat, known = ids.offsets.to_numpy(), ids.values.to_numpy(), pc.is_valid(rows.column(1))
            same = [decode_ids(flat[a:b], pieces) == t for a, b, t in zip(ends[:-1], ends[1:], texts.to_pylist())]
            made = [ids, pa.array(np.diff(ends)), pa.array(same)]
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), *(pc.if_else(known, x, pa.scalar(None, x.type)) for x in made)],
                [key, "piece_ids", "n_pieces", "lossless"])

    kind = docs.schema[key].dataType.simpleString()
    return _keyed(docs, key, seed).mapInArrow(run, f"`{key}` {kind}, piece_ids array<int>, n_pieces int, lossless boolean")
