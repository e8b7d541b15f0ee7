"""Every token lies in one piece, sequences keep all limits, ids equal the vocabulary's own tokenizer."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from loanrisk.llm import packing

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")
TEXTS = ["", None, " ", "a b", "a  b", " a b ", "it's 12 o'clock,\nsee you\n then", "x  y", "é ñ 汉字 🙂", "\t\ttabs and words",
         "a <|endoftext|> b<|endoftext|>", "long words and more " * 3000, "don't  stop\r\n", "one", "one"]


def _expected(text):
    own = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    return own.encode(text or "", add_special_tokens=False).ids


def test_ids_match_the_tokenizer(sf0001):
    import pyarrow.parquet as pq
    more = pq.read_table(f"{sf0001}/documents.parquet")["text"].to_pylist()[:60]
    texts = [t or "" for t in TEXTS + more]
    got = packing.WordTokenizer(RANKS)(pa.array(texts, pa.large_string()))
    assert [x.tolist() for x in got] == [_expected(t) for t in texts]


@pytest.mark.parametrize("limits", [packing.Limits(), packing.Limits(64, 3, 40), packing.Limits(16, 2, 16), packing.Limits(8, 1, 1)])
def test_pieces_cover_documents_within_limits(spark, limits):
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(TEXTS)], "doc_id long, text string, offset int").coalesce(1)
    rows = packing.pack_documents(docs, RANKS, limits, with_ids=True).collect()
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        assert r.length == len(r.ids) > 0 and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        documents[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    assert set(documents) == set(range(len(TEXTS)))
    for i, pieces in documents.items():
        pieces.sort(key=lambda r: r.start)
        ids = [x for r in pieces for x in r.ids]
        assert ids == _expected(TEXTS[i]) + [0] and [r.start for r in pieces] == np.cumsum([0] + [r.length for r in pieces])[:-1].tolist()
        assert {r.doc_tokens for r in pieces} == {len(ids)}
    for pieces in sequences.values():
        pieces.sort(key=lambda r: r.offset)
        assert [r.offset for r in pieces] == np.cumsum([0] + [r.length for r in pieces])[:-1].tolist()
        ends = sum(r.start + r.length == r.doc_tokens for r in pieces)
        total = sum(r.length for r in pieces)
        assert total <= limits.tokens and len(pieces) <= limits.segments and total - ends <= limits.loss_tokens


def test_repeated_keys_are_packed_each(spark):
    docs = spark.createDataFrame([(7, "some words " * n) for n in (3, 90, 90, 200, 5) * 80], "doc_id long, text string").coalesce(1)
    rows = packing.pack_documents(docs, RANKS, packing.Limits(100)).collect()
    assert sum(r.length for r in rows) == sum(r.doc_tokens for r in rows if r.start == 0)
    assert sum(r.start == 0 for r in rows) == 400


def test_little_padding_and_empty_table(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    used, n = packing.pack_documents(docs, RANKS).selectExpr("sum(length)", "count(distinct sequence_id)").first()
    assert used / (n * 1024) > 0.995
    assert packing.pack_documents(docs.limit(0), RANKS).count() == 0
