"""Nearest neighbours by cosine, found through an index of binary codes.

Vectors are rotated and reduced to the signs of their coordinates. The rotation
is learned on a bounded sample so that the signs lose little (iterative
quantisation). A code is split into substrings, and each substring is indexed
by its value. Two codes within a radius of r bits have a substring, out of m,
that differs in at most r/m bits, so looking up all values that near finds
every code within the radius. Those are ranked by the cosine of the original
vectors.

The radius is learned too: it is the smallest that finds the wanted share of
true neighbours within the sample, where neighbours are farther apart than in
the full table. Rows are indexed and searched in blocks of bounded size, each
block of queries against each block of rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows that the rotation and the radius are learned from, at most about.
SAMPLE_ROWS = 4_000
#: Share of a sample row's nearest neighbours that the radius must reach.
WANTED_RECALL = 0.98
SUBSTRING_BITS = 8
#: Rows and queries of one block.
BLOCK_ROWS, BLOCK_QUERIES = 16_384, 2_048
#: Blocks of rows at least, so that small tables use all executors too.
LEAST_BLOCKS = 24

_VALUES = np.arange(256, dtype=np.uint8)
#: Values of a substring in order of their difference from zero, and where each number of bits ends.
_BY_BITS = np.argsort(np.bitwise_count(_VALUES), kind="stable").astype(np.uint8)
_UP_TO_BITS = np.cumsum(np.bincount(np.bitwise_count(_VALUES), minlength=9))


@dataclass(frozen=True)
class BinaryCodes:
    """A learned rotation (dimensions x bits, after subtracting the mean) and search radius."""
    mean: np.ndarray
    rotation: np.ndarray
    radius: int

    def encode(self, unit: np.ndarray) -> np.ndarray:
        """Codes of unit vectors, a row of bytes each; dimensions that the sample did not have are left out."""
        return np.packbits((unit[:, :len(self.mean)] - self.mean) @ self.rotation > 0, axis=1)


def usable(vector: Column) -> Column:
    """Whether a vector takes part: not null, not all zero, no null or non-finite component."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) != float("inf")), F.lit(False)))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.Array) -> np.ndarray:
    """A list column as a matrix; shorter vectors are filled with zeros, which leave cosines as they are."""
    offsets = column.offsets.to_numpy()
    sizes = np.diff(offsets)
    out = np.zeros((len(sizes), int(sizes.max(initial=0))))
    row = np.repeat(np.arange(len(sizes)), sizes)
    out[row, np.arange(offsets[0], offsets[-1]) - offsets[:-1][row]] = column.values.to_numpy()[offsets[0]:offsets[-1]]
    return out


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def learn_codes(sample: np.ndarray, k: int, wanted: float = WANTED_RECALL, rounds: int = 30) -> BinaryCodes:
    """Codes for vectors like those of ``sample``, with one bit or more for each dimension."""
    unit = _unit(sample)
    mean = unit.mean(axis=0)
    size = unit.shape[1]
    bits = -(-size // SUBSTRING_BITS) * SUBSTRING_BITS
    rng = np.random.default_rng(0)
    rotation = np.linalg.qr(rng.standard_normal((bits, bits)))[0][:size]
    for _ in range(rounds):
        signs = np.where((unit - mean) @ rotation > 0, 1.0, -1.0)
        left, _, right = np.linalg.svd((unit - mean).T @ signs, full_matrices=False)
        rotation = left @ right
    codes = BinaryCodes(mean, rotation, bits)
    packed = codes.encode(unit)
    if len(unit) < 2:
        return codes
    asked = np.arange(0, len(unit), max(1, len(unit) // 500))
    near = unit[asked] @ unit.T
    near[np.arange(len(asked)), asked] = -np.inf
    k = min(k, len(unit) - 1)
    best = np.argpartition(-near, k - 1, axis=1)[:, :k]
    apart = np.bitwise_count(packed[asked][:, None] ^ packed[best]).sum(axis=2, dtype=np.int64)
    return BinaryCodes(mean, rotation, int(np.quantile(apart, wanted, method="higher")))


class SubstringIndex:
    """Codes of a block of rows, found by the values of their substrings."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.order = np.argsort(codes, axis=0, kind="stable").T
        self.starts = np.stack([np.searchsorted(codes[rows, i], np.arange(257)) for i, rows in enumerate(self.order)])

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Numbers of all rows whose code differs in at most ``radius`` bits."""
        per_substring = min(radius // len(code), SUBSTRING_BITS)
        found = np.zeros(len(self.codes), dtype=bool)
        for i, value in enumerate(code):
            probes = _BY_BITS[:_UP_TO_BITS[per_substring]] ^ value
            a, b = self.starts[i, probes], self.starts[i, probes.astype(np.int64) + 1]
            n = b - a
            found[self.order[i, np.repeat(a - np.cumsum(n) + n, n) + np.arange(n.sum())]] = True
        rows = np.flatnonzero(found)
        return rows[np.bitwise_count(self.codes[rows] ^ code).sum(axis=1, dtype=np.int64) <= radius]


def _nearest(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Numbers of the k best scores, ties to the smaller id."""
    return np.lexsort((ids, -scores))[:k]


def cosines(query: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Cosine of a vector with each of some others, in double precision.

    Vectors are scaled by powers of two first, which changes no digit but keeps
    squares of very large and very small components finite.
    """
    query = np.ldexp(query, -np.frexp(np.abs(query).max())[1])
    vectors = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True, initial=0))[1])
    size = np.sqrt((query * query).sum())
    return (vectors * query).sum(axis=1) / (np.sqrt((vectors * vectors).sum(axis=1)) * size)


def search_block(codes: BinaryCodes, ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray,
                 queries: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(query's number, ids, cosines) of each query's k nearest rows within the radius, itself left out.

    With fewer than k rows within the radius, it grows until there are k or all rows are in.
    """
    index = SubstringIndex(codes.encode(_unit(vectors)))
    bits = index.codes.shape[1] * 8
    for i, code in enumerate(codes.encode(_unit(queries))):
        radius = codes.radius
        while True:
            rows = index.within(code, radius)
            rows = rows[ids[rows] != query_ids[i]]
            if len(rows) >= k or radius >= bits:
                break
            radius = min(bits, radius + SUBSTRING_BITS // 2)
        scores = cosines(queries[i], vectors[rows])
        best = _nearest(ids[rows], scores, k)
        yield i, ids[rows][best], scores[best]


def nearest_neighbours(vectors: DataFrame, queries: Column, k: int = 5, key: str = "vec_id",
                       vector: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the k nearest rows of every row for which ``queries`` holds.

    Nearest first, ties to the smaller id; a query's own id is no neighbour of
    it. Rows with an unusable vector or a null id take no part. Of rows that
    share an id each can be found. With at most k others, all are returned. An
    empty table gives no rows.
    """
    whole = F.col(vector).cast("array<double>")
    rows = vectors.filter(queries.isNotNull() & F.col(key).isNotNull() & usable(whole)).select(
        F.col(key).cast("long").alias("id"), whole.alias("v"), queries.alias("asks"))
    total, asked = rows.agg(F.count("id"), F.coalesce(F.sum(F.col("asks").cast("long")), F.lit(0))).first()
    result = "query_id long, rank int, vec_id long, score double"
    if not asked or total < 2:
        return vectors.sparkSession.createDataFrame([], result)
    drawn = rows.filter(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < max(1, int(1_000_000 * min(1.0, SAMPLE_ROWS / total))))
    sample = drawn.select("v").toArrow().column("v").combine_chunks()
    if len(sample) < 2:
        sample = rows.select("v").limit(SAMPLE_ROWS).toArrow().column("v").combine_chunks()
    codes = vectors.sparkSession.sparkContext.broadcast(learn_codes(_matrix(sample), k))

    row_blocks = max(LEAST_BLOCKS, -(-total // BLOCK_ROWS))
    query_blocks = -(-asked // BLOCK_QUERIES)
    in_row_block = F.pmod(F.xxhash64(F.lit("row"), "id"), F.lit(row_blocks))
    in_query_block = F.pmod(F.xxhash64(F.lit("query"), "id"), F.lit(query_blocks))
    everywhere = rows.withColumn("q", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1)).cast("array<long>")))
    asking = rows.filter("asks").withColumn("r", F.explode(F.sequence(F.lit(0), F.lit(row_blocks - 1)).cast("array<long>")))
    left = everywhere.select(in_row_block.alias("r"), "q", "id", "v", F.lit(False).alias("asks"))
    right = asking.select("r", in_query_block.alias("q"), "id", "v", F.lit(True).alias("asks"))

    def run(block: pa.Table) -> pa.Table:
        ids, asks = block.column("id").to_numpy(), block.column("asks").to_numpy()
        matrix = _matrix(block.column("v").combine_chunks())
        matrix = np.pad(matrix, ((0, 0), (0, max(0, len(codes.value.mean) - matrix.shape[1]))))
        out = [(np.full(len(found), ids[asks][i]), found, scores) for i, found, scores in
               search_block(codes.value, ids[~asks], matrix[~asks], ids[asks], matrix[asks], k)] if (~asks).any() else []
        parts = [np.concatenate(p) for p in zip(*out)] or [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), parts)))

    found = left.unionByName(right).groupBy("r", "q").applyInArrow(run, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score"))
