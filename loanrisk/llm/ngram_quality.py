"""Quality rules: repetition limits, and perplexity bands of an n-gram model of the corpus.

The model predicts each character of a text from the three before it, across
word borders, with modified Kneser-Ney smoothing. Its n-grams stay in tables
that Spark deals out by n-gram, so the model grows with the corpus and no task
holds all of it. The documents are packed into chunks; each chunk asks for its
own distinct n-grams, gets their log probabilities by a join, and scores its
texts with them. Copies of a text count once in the model, or a much copied
text would seem to be made of few words.

A document is rejected when its perplexity lies outside its language's band.
The band is found from the distinct texts of that language that keep the repetition
limits: far below the lower quartile text is repeated or generated from few
words, far above the upper one it is not language. The mean over a long text
strays less by chance, so the band narrows with the square root of its words.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from loanrisk.llm.text_batches import WordTable, release_memory, releasing, sums_between, text_slices
from loanrisk.llm.text_columns import batches_with, free_name, schema_with
from loanrisk.llm.text_statistics import REPEAT_FIELDS, repeat_statistics
from loanrisk.session import materialise, new_run_dir

ORDER = 4
MIN_WORDS = 50
#: Widths of the middle half of a language's deviations that its band reaches beyond that half.
BAND_WIDTH = 1.5
#: A band of n distinct texts reaches farther by this over n, since few texts tell little of how much prose differs.
FEW_TEXTS_REACH = 15.0
#: Bytes of text in a chunk, unless one text alone is longer. Larger chunks ask for fewer n-grams in all.
CHUNK_BYTES = 16 << 20
#: Distinct texts up to which their places are sent to every executor; more are joined by shuffling.
BROADCAST_TEXTS = 1_000_000
#: N-grams worked on at once.
BLOCK = 1 << 20


def text_ngrams(text: str, order: int = ORDER) -> list[str]:
    """One n-gram for each character of a text and one for its end; words are one space apart, and spaces stand outside."""
    padded = " " * (order - 1) + text + " "
    return [padded[i:i + order] for i in range(len(text) + 1)] if text else []


def _mixed(points: np.ndarray, starts: np.ndarray, order: int) -> np.ndarray:
    """A 64-bit hash of the ``order`` code points from each start."""
    hashed = np.zeros(len(starts), dtype=np.uint64)
    for k in range(order):
        hashed = (hashed ^ points[starts + k]) * np.uint64(0x9E3779B97F4A7C15)
        hashed ^= hashed >> np.uint64(29)
    return hashed


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)


class TextGrams:
    """The n-grams of many texts, as ``text_ngrams`` gives them, a block at a time."""

    def __init__(self, words: WordTable, order: int = ORDER):
        self.order = order
        self.filled = np.flatnonzero(words.word_counts())
        lists = pa.ListArray.from_arrays(pa.array(words.offsets, pa.int32()), words.distinct.cast(pa.string()).take(pa.array(words.codes)))
        texts = pc.binary_join(lists, " ").take(pa.array(self.filled))
        gap = " " * order
        self.line = gap[1:] + gap.join(texts.to_pylist()) + " "
        self.counts = pc.utf8_length(texts).to_numpy(zero_copy_only=False).astype(np.int64) + 1

    def blocks(self) -> Iterator[tuple[np.ndarray, pa.DictionaryArray, np.ndarray, str]]:
        """(where each text's n-grams begin and end, the n-grams' hashes, where they start in a string, that string)."""
        offsets = np.concatenate(([0], np.cumsum(self.counts)))
        for first in range(0, int(offsets[-1]), BLOCK):
            bounds = np.clip(offsets, first, first + BLOCK) - first
            sizes = np.diff(bounds)
            starts = np.arange(bounds[-1]) + np.repeat(np.arange(len(sizes)) * (self.order - 1), sizes)
            begin = int(starts[0])
            part = self.line[first + begin:first + int(starts[-1]) + self.order]
            starts -= begin
            yield bounds, pa.array(_mixed(_code_points(part), starts, self.order)).dictionary_encode(), starts, part

    def counted(self, times: np.ndarray) -> pa.Table:
        """(gram, n) of all texts, each counted so many times; an n-gram has a row for each block it is in."""
        found = [pa.table({"gram": pa.array([], pa.string()), "n": pa.array([], pa.int64())})]
        for bounds, hashes, starts, part in self.blocks():
            codes = hashes.indices.to_numpy()
            at = np.zeros(len(hashes.dictionary), dtype=np.int64)
            at[codes] = starts
            found.append(pa.table({"gram": pa.array([part[i:i + self.order] for i in at.tolist()], pa.string()),
                                   "n": pa.array(np.bincount(codes, np.repeat(times[self.filled], np.diff(bounds))).astype(np.int64))}))
        return pa.concat_tables(found)

    def sums(self, known: np.ndarray, values: np.ndarray, n_texts: int) -> np.ndarray:
        """Per text, the sum of its n-grams' values and their number; ``known`` are sorted hashes."""
        total = np.zeros((n_texts, 2))
        total[self.filled, 1] = self.counts
        for bounds, hashes, _, _ in self.blocks():
            each = values[np.searchsorted(known, hashes.dictionary.to_numpy())]
            total[self.filled, 0] += sums_between(each[hashes.indices.to_numpy()], bounds)
        return total


def pack_chunks(docs: DataFrame) -> DataFrame:
    """(chunk, texts, rows): the rows of ``docs``, many at a time, as a compressed Arrow stream, and their texts' hashes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, taken, sink = TaskContext.get().partitionId() << 32, 0, None

        def packed() -> pa.RecordBatch:
            stream.close()
            return pa.RecordBatch.from_arrays(
                [pa.array([chunk]), pa.array([np.concatenate(hashes).view(np.int64)], pa.list_(pa.int64())),
                 pa.array([sink.getvalue().to_pybytes()], pa.binary())], ["chunk", "texts", "rows"])

        for rows, texts in text_slices(batches, "text", CHUNK_BYTES):
            if sink is not None and taken + texts.nbytes > CHUNK_BYTES:
                yield packed()
                chunk, taken, sink = chunk + 1, 0, None
            if sink is None:
                sink, hashes = pa.BufferOutputStream(), []
                stream = pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd"))
            stream.write_batch(rows)
            hashes.append(np.array([xxhash.xxh64_intdigest(t) for t in texts.cast(pa.large_binary()).to_pylist()], dtype=np.uint64))
            taken += texts.nbytes
        if sink is not None:
            yield packed()

    return docs.mapInArrow(releasing(run), "chunk long, texts array<long>, rows binary")


def stored_by(df: DataFrame, key: str, job: str) -> DataFrame:
    """``df`` stored in buckets of ``key``, so that joining it by that key leaves its rows where they are."""
    spark, name = df.sparkSession, f"buckets_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.write.bucketBy(buckets, key).option("path", new_run_dir(spark, job)).saveAsTable(name)
    stored = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # the catalogue's entry alone: the files of a table with its own path stay
    return stored


def count_ngrams(chunks: DataFrame, order: int = ORDER) -> DataFrame:
    """(chunk, gram, n): every n-gram of each chunk, and how often it occurs there in texts that no earlier row has."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, own, rows in zip(batch.column("chunk").to_pylist(), batch.column("firsts"), batch.column("rows")):
                stored = pa.ipc.open_stream(rows.as_buffer()).read_all()
                times = np.zeros(len(stored), dtype=np.int64)
                times[np.array(own.as_py() or [], dtype=np.int64)] = 1
                parts, start = [], 0
                for _, texts in text_slices(iter(stored.to_batches())):
                    parts.append(TextGrams(WordTable(texts), order).counted(times[start:start + len(texts)]))
                    start += len(texts)
                found = pa.concat_tables(parts).group_by("gram").aggregate([("n", "sum")]).combine_chunks()
                del parts, stored
                for part in found.to_batches(max_chunksize=100_000):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(part), chunk)), part.column("gram"), part.column("n_sum")], ["chunk", "gram", "n"])
                del found
                release_memory()

    places = chunks.select("chunk", F.posexplode("texts").alias("row", "text"))
    firsts = places.groupBy("text").agg(F.min(F.struct("chunk", "row")).alias("first"))
    firsts = materialise(firsts.groupBy("first.chunk").agg(F.collect_list("first.row").alias("firsts")), "first-texts")
    few = (firsts.agg(F.sum(F.size("firsts"))).first()[0] or 0) <= BROADCAST_TEXTS
    placed = chunks.select("chunk", "rows").join(F.broadcast(firsts) if few else firsts, "chunk", "left")
    return placed.mapInArrow(releasing(run), "chunk long, gram string, n long")


def _discounts(counts: DataFrame) -> list[float]:
    """Modified Kneser-Ney discounts of n-grams seen once, twice, and more often."""
    seen = counts.agg(*(F.sum((F.col("n") == k).cast("long")).alias(f"n{k}") for k in range(1, 5))).first()
    n1, n2, n3, n4 = (max(1, x or 0) for x in seen)
    share = n1 / (n1 + 2 * n2)
    found = (1 - 2 * share * n2 / n1, 2 - 3 * share * n3 / n2, 3 - 4 * share * n4 / n3)
    return [min(max(d, 0.1), k) for d, k in zip(found, (0.9, 1.5, 2.0))]


def log_probabilities(counts: DataFrame, order: int = ORDER) -> DataFrame:
    """(gram, log_p) for each n-gram of ``counts`` (gram, n): its last character's smoothed log probability after the others.

    An n-gram's discounted share among those with its context is added to the
    share left over there times the probability of the next shorter n-gram.
    """
    levels = [counts]
    for _ in range(order - 1):
        levels.append(materialise(levels[-1].groupBy(F.expr("substring(gram, 2)").alias("gram"))
                                  .agg(F.count(F.lit(1)).alias("n")), "ngram-level"))
    shorter = None
    for level, counts in enumerate(reversed(levels), 1):
        d1, d2, d3 = _discounts(counts)
        taken = F.when(F.col("n") == 1, d1).when(F.col("n") == 2, d2).otherwise(d3)
        rows = counts.select("gram", "n", F.expr(f"substring(gram, 1, {level - 1})").alias("context"),
                             F.expr("substring(gram, 2)").alias("end"), taken.alias("taken"))
        contexts = rows.groupBy("context").agg(F.sum("n").alias("total"), F.sum("taken").alias("left"))
        rows = rows.join(contexts, "context")
        rows = rows.withColumn("below", F.lit(1 / (counts.count() + 1))) if shorter is None else rows.join(shorter, "end")
        chance = (F.col("n") - F.col("taken") + F.col("left") * F.col("below")) / F.col("total")
        shorter = materialise(rows.select(F.col("gram").alias("end"), chance.alias("below")), "ngram-chances")
    return shorter.select(F.col("end").alias("gram"), F.log("below").alias("log_p"))


def with_perplexity(docs: DataFrame, into: str, order: int = ORDER, keep_text: bool = True) -> DataFrame:
    """``docs`` with a struct column ``into``: word and line counts, and log perplexity under the model of all texts."""
    schema = schema_with(docs, into, REPEAT_FIELDS + ", log_perplexity double", keep_text)
    chunks = stored_by(pack_chunks(docs.withColumn("text", F.col("text").cast("string"))), "chunk", "text-chunks")
    wanted = materialise(count_ngrams(chunks, order), "chunk-ngrams")
    counts = materialise(wanted.groupBy("gram").agg(F.sum("n").alias("n")), "ngram-counts")
    values = wanted.select("chunk", "gram").join(log_probabilities(counts, order), "gram")

    def score(chunk: pa.Table, values: pa.Table) -> pa.Table:
        scored = score_chunk(chunk, values)
        release_memory()  # of all that the chunk's n-grams took
        return scored

    def score_chunk(chunk: pa.Table, values: pa.Table) -> pa.Table:
        points = _code_points("".join(values.column("gram").to_pylist()))
        hashes = _mixed(points, np.arange(len(values)) * order, order)
        by_hash = np.argsort(hashes)
        known, log_p = hashes[by_hash], values.column("log_p").to_numpy()[by_hash]

        def work_out(texts: pa.Array) -> dict:
            words = WordTable(texts)
            found = TextGrams(words, order).sums(known, log_p, len(texts))
            return repeat_statistics(texts, words) | {"log_perplexity": -found[:, 0] / np.maximum(found[:, 1], 1)}

        kinds = to_arrow_schema(schema)
        parts = [part for rows in chunk.column("rows")
                 for part in batches_with(pa.ipc.open_stream(rows.as_buffer()), schema, work_out)]
        return pa.Table.from_batches(parts).cast(kinds)

    return chunks.select("chunk", "rows").groupBy("chunk").cogroup(values.groupBy("chunk")).applyInArrow(score, schema)


def _bands(texts: DataFrame, language: str, into: str) -> DataFrame:
    """(language, band): middle, lower and upper end of the deviations from it, for texts of an average number of words."""
    middle = texts.groupBy(language).agg(F.percentile_approx(f"{into}.log_perplexity", 0.5, 10_000).alias("middle"))
    middle = middle.withColumnRenamed(language, "of")
    deviation = _deviation(into, F.col("middle"))
    quarters = F.percentile_approx(deviation, [0.25, 0.75], 10_000)
    found = (texts.join(F.broadcast(middle) if _few(middle) else middle, F.col(language) == F.col("of"))
             .groupBy(language, "middle").agg(quarters.alias("quarters"), F.count(F.lit(1)).alias("n")))
    return found.select(language, F.struct("middle", "quarters", "n"))


def _deviation(into: str, middle: Column) -> Column:
    """How far a text's log perplexity lies from its language's middle, next to what chance allows for its length."""
    return (F.col(f"{into}.log_perplexity") - middle) * F.sqrt(f"{into}.n_words")


def with_quality(docs: DataFrame, into: str, order: int = ORDER, band_width: float = BAND_WIDTH,
                 keep_text: bool = True) -> DataFrame:
    """``docs`` with a struct column ``into``: word and line counts, log perplexity, base_failed and kept.

    ``base_failed``: fewer than 50 words, or more than half of the words lie in
    repeated three-word windows. ``kept``: not so, and the perplexity is in the
    band of the row's ``lang`` (rows without a language share one band). Null
    texts count as empty and fail. Repeated rows are judged each; an empty
    table gives no rows.
    """
    language = F.coalesce(F.col("lang").cast("string"), F.lit("")) if "lang" in docs.columns else F.lit("")
    scored = materialise(with_perplexity(docs, into, order, keep_text), "scored-texts")
    failed = ((F.col(f"{into}.n_words") < MIN_WORDS)
              | (100 * F.col(f"{into}.n_repeat_words") > 50 * F.col(f"{into}.n_words")))
    band = free_name(scored, "band")
    # Copies of a text count once, or a much copied one would make the band its own.
    texts = scored.filter(~failed).select(language.alias(band + "_lang"), into).distinct()
    bands = materialise(_bands(texts, band + "_lang", into).toDF(band + "_lang", band), "perplexity-bands")
    low, high = F.col(f"{band}.quarters")[0], F.col(f"{band}.quarters")[1]
    reach = band_width * (high - low) + FEW_TEXTS_REACH / F.col(f"{band}.n")
    inside = _deviation(into, F.col(f"{band}.middle")).between(low - reach, high + reach)
    judged = scored.join(F.broadcast(bands) if _few(bands) else bands, language == F.col(band + "_lang"), "left")
    return judged.withColumn(into, F.col(into).withField("base_failed", failed)
                             .withField("kept", ~failed & F.coalesce(inside, F.lit(False)))).drop(band, band + "_lang")


def _few(bands: DataFrame, limit: int = 10_000) -> bool:
    """Whether a table of bands is small enough to send to every executor."""
    return len(bands.select(F.lit(1)).head(limit + 1)) <= limit


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass the quality rules, with their columns as they are."""
    into = free_name(docs, "quality_rules")
    return with_quality(docs, into).filter(F.col(f"{into}.kept")).select(*docs.columns)
