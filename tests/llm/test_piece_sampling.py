"""Lattice sums against enumeration; sampled encodings against their exact distribution and round trips."""

import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from loanrisk.llm import piece_sampling as ps
from loanrisk.llm.piece_lattice import Lattice, load_pieces

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _segmentations(word: bytes, pieces) -> list[tuple[int, ...]]:
    """Every way to write a word of covered characters in pieces, by plain recursion."""
    known = {p: i for i, p in reversed(list(enumerate(pieces.spelling))) if p and not pieces.is_byte[i]}
    if not word:
        return [()]
    return [(known[word[:k]], *rest) for k in range(1, len(word) + 1) if word[:k] in known
            for rest in _segmentations(word[k:], pieces)]


@pytest.mark.parametrize("word", [" the", " a", " ñandú", " "])
def test_forward_sums_every_segmentation(word):
    pieces = load_pieces(MODEL)
    log_p = ps.rank_weights(pieces, 1.0)
    lattice = Lattice(pieces, pa.array([word, " other"], pa.large_string()))
    expected = np.logaddexp.reduce([log_p[list(s)].sum() for s in _segmentations(word.encode(), pieces)])
    assert np.isclose(lattice.forward(log_p)[lattice.last[0]], expected)
    both = lattice.forward(np.stack([log_p, 2 * log_p], axis=1))
    assert np.isclose(both[lattice.last[0], 0], expected)


def test_drawn_segmentations_follow_their_probabilities():
    pieces = load_pieces(MODEL)
    log_p = ps.rank_weights(pieces, 0.5)
    n = 20_000
    ids = ps.sample_pieces(pa.array(["then"] * n, pa.large_string()), np.arange(n, dtype=np.uint64), pieces, log_p)
    seen = Counter(map(tuple, ids.to_pylist()))
    ways = {s: log_p[list(s)].sum() for s in _segmentations(b" then", pieces)}
    total = np.logaddexp.reduce(list(ways.values()))
    assert set(seen) <= set(ways)
    for way, weight in ways.items():
        assert abs(seen[way] / n - np.exp(weight - total)) < 0.015


def test_round_trip_and_reproducible(spark):
    texts = ["", None, " ", "a  b ", "\n\tx\r\n", "the ▁ mark ▁", "汉字 and 🙂 ́", "x" * 3000,
             "the same", "the same", "word and word " * 20_000, "<s> </s> <0x41>"]
    docs = spark.createDataFrame([(i, t, "extra") for i, t in enumerate(texts)], "doc_id long, text string, piece_ids string")
    coded = ps.encode(docs, MODEL)
    assert {r.doc_id: r.text for r in ps.decode(coded, MODEL).collect()} == dict(enumerate(texts))
    ids = {r.doc_id: r.piece_ids for r in coded.collect()}
    assert ids == {r.doc_id: r.piece_ids for r in ps.encode(docs.repartition(5), MODEL).collect()}
    assert ids[0] == [] and ids[1] is None
    assert ids != {r.doc_id: r.piece_ids for r in ps.encode(docs, MODEL, seed=1).collect()}
    checked = {r.doc_id: r for r in ps.encode_checked(docs, MODEL).collect()}
    assert {i: r.piece_ids for i, r in checked.items()} == ids
    assert [checked[i].lossless for i in range(len(texts))] == [None if t is None else True for t in texts]
    assert ps.encode(docs.limit(0), MODEL).count() == 0
