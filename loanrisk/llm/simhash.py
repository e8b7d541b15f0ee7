"""Near-duplicate documents by SimHash, joined through a binary trie.

A document's fingerprint has 64 bits: each is the majority vote of that bit
over the hashes of the text's word shingles. Documents whose fingerprints
differ in at most ``max_bits`` bits are linked, and linked documents form a
component.

The links are found by joining the binary trie of all fingerprints with
itself: pairs of nodes are followed downwards together, the bits in which
their paths differ are added up, and a pair is dropped as soon as they exceed
the budget. The upper levels are laid out by Spark: a fingerprint goes to the
pairs of subtrees that it can still be linked through, and a pair of subtrees
with many fingerprints is laid out again a few levels deeper, so that no task
holds a large group. The lower levels are followed inside the tasks, where only
a spanning forest of each pair's links leaves the task.
Equal fingerprints are joined as one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanrisk.llm.text_batches import releasing, text_slices
from loanrisk.llm.text_columns import free_name
from loanrisk.operators.components import component_members
from loanrisk.session import materialise

HASH_SEED = 42
#: Fingerprints of one pair of subtrees that a task follows at once.
GROUP_ROWS = 4096
#: Levels by which a larger pair of subtrees is laid out again.
DEEPER = 6


def fingerprint(text: str, shingle_words: int = 3) -> int:
    """SimHash of a text; zero for a text without words.

    A-Z count as a-z. A text with fewer words than a shingle is one shingle.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    runs = zip(*(words[k:] for k in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashed = np.fromiter((xxhash.xxh64_intdigest(b" ".join(run), HASH_SEED) for run in runs), dtype=np.uint64)
    votes = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashed), 65536):
        octets = hashed[start:start + 65536].astype(">u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(octets, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(hashed)).tobytes(), "big")


def with_fingerprints(docs: DataFrame, shingle_words: int = 3, key: str = "doc_id") -> DataFrame:
    """(key, bits) for every row; a null text counts as empty. ``bits`` is the fingerprint as a signed long."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            prints = np.array([fingerprint(t, shingle_words) for t in texts.to_pylist()], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(prints.view(np.int64))], [key, "bits"])

    ids = F.col(key).cast("long").alias(key)
    return docs.select(ids, F.col("text").cast("string").alias("text")).mapInArrow(releasing(run), f"`{key}` long, bits long")


def _masks(levels: int, max_bits: int, shift: int) -> list[int]:
    """All differences of at most ``max_bits`` bits within ``levels`` levels, as signed longs."""
    return [int(np.array(sum(1 << shift + i for i in on), dtype=np.uint64).view(np.int64))
            for n in range(max_bits + 1) for on in combinations(range(levels), n)]


def _laid_out(rows: DataFrame, depth: int, levels: int, max_bits: int) -> DataFrame:
    """Rows (bits, diff) laid out ``levels`` levels below ``depth``: diff gains a difference in those levels."""
    deeper = F.explode(F.lit(_masks(levels, max_bits, 64 - depth - levels)).cast("array<long>"))
    return (rows.withColumn("more", deeper).withColumn("diff", F.col("diff").bitwiseOR(F.col("more")))
            .filter(F.bit_count("diff") <= max_bits).drop("more"))


def _pair_key(depth: int):
    """The smaller of the two subtrees' paths; with ``diff`` it names the pair."""
    path = F.shiftrightunsigned(F.col("bits"), 64 - depth)
    return F.least(path, path.bitwiseXOR(F.shiftrightunsigned(F.col("diff"), 64 - depth)))


def follow_pairs(left: np.ndarray, right: np.ndarray | None, used: int, depth: int,
                 max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints linked between two subtrees, or within one if ``right`` is None.

    ``left`` and ``right`` are sorted distinct fingerprints that agree in the
    first ``depth`` bits within each side; ``used`` bits differ above. A node
    is a range of its side's array; a step follows both children of both nodes.
    """
    own = right is None
    right = left if own else right
    nodes = np.array([[0], [len(left)], [0], [len(right)], [used]])[:, :min(len(left), len(right), 1)]
    found = [np.zeros((2, 0), dtype=np.uint64)]
    for level in range(depth, 65):
        a, a_end, b, b_end, err = nodes
        single = (a_end - a == 1) & (b_end - b == 1)
        if level == 64:
            single[:] = True
        x, y = left[a[single]], right[b[single]]
        near = np.bitwise_count(x ^ y) <= max_bits
        found.append(np.stack([x[near], y[near]]))
        nodes = nodes[:, ~single]
        if level == 64 or not nodes.shape[1]:
            break
        a, a_end, b, b_end, err = nodes
        bit = np.uint64(1 << 63 - level)
        below = np.uint64((1 << 64 - level) - 1)
        a_mid = np.searchsorted(left, (left[a] & ~below) | bit)
        b_mid = np.searchsorted(right, (right[b] & ~below) | bit)
        same = own & (a == b) & (a_end == b_end)
        steps = [np.stack([a, a_mid, b, b_mid, err]), np.stack([a_mid, a_end, b_mid, b_end, err]),
                 np.stack([a, a_mid, b_mid, b_end, err + 1]), np.stack([a_mid, a_end, b, b_mid, err + 1])[:, ~same]]
        nodes = np.concatenate(steps, axis=1)
        nodes = nodes[:, (nodes[0] < nodes[1]) & (nodes[2] < nodes[3]) & (nodes[4] <= max_bits)]
    x, y = np.concatenate(found, axis=1)
    return x[x != y], y[x != y]


def spanning_links(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links with the same components as x-y, at most one for each fingerprint."""
    nodes, ends = np.unique(np.concatenate([x, y]), return_inverse=True)
    a, b = ends[:len(x)], ends[len(x):]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        for end in (a, b):
            np.minimum.at(new, end, low)
            np.minimum.at(new, root[end], low)
        new = new[new]
        if (new == root).all():
            break
        root = new
    moved = root != np.arange(len(nodes))
    return nodes[moved], nodes[root[moved]]


def fingerprint_links(prints: DataFrame, max_bits: int = 2, group_rows: int = GROUP_ROWS) -> DataFrame:
    """(a, b): links whose components are those of all pairs of ``bits`` that differ in at most ``max_bits`` bits.

    ``prints`` has a column ``bits`` of distinct fingerprints. It should be
    stored: it is read once more for every layout.
    """
    depth = max(1, int(prints.count() * 4 // group_rows).bit_length())
    rows = _laid_out(prints.select("bits").withColumn("diff", F.lit(0).cast("long")), 0, depth, max_bits)
    links = None
    while True:
        keyed = rows.withColumn("pair", _pair_key(depth))
        large = (keyed.groupBy("pair", "diff").agg(F.count(F.lit(1)).alias("n"))
                 .filter(F.col("n") > group_rows).select("pair", "diff"))
        large = materialise(large, "large-subtrees")
        any_large = depth < 64 and not large.isEmpty()
        ready = keyed.join(large, ["pair", "diff"], "left_anti") if any_large else keyed
        found = _links_of_groups(ready, depth, max_bits)
        links = found if links is None else links.union(found)
        if not any_large:
            return links
        levels = min(DEEPER, 64 - depth)
        rows = _laid_out(keyed.join(large, ["pair", "diff"], "left_semi").select("bits", "diff"),
                         depth, levels, max_bits)
        depth += levels


def _links_of_groups(keyed: DataFrame, depth: int, max_bits: int) -> DataFrame:
    def run(group: pa.Table) -> pa.Table:
        bits = np.unique(group.column("bits").to_numpy().view(np.uint64))
        diff, pair = (group.column(c)[0].as_py() for c in ("diff", "pair"))
        lower = (bits >> np.uint64(64 - depth)) == np.uint64(pair) if depth < 64 else bits == np.int64(pair).view(np.uint64)
        if diff:
            x, y = follow_pairs(bits[lower], bits[~lower], diff.bit_count() if diff >= 0 else
                                (diff + (1 << 64)).bit_count(), depth, max_bits)
        else:
            x, y = follow_pairs(bits, None, 0, depth, max_bits)
        x, y = spanning_links(x, y)
        return pa.table({"a": x.view(np.int64), "b": y.view(np.int64)})

    return keyed.select("pair", "diff", "bits").groupBy("pair", "diff").applyInArrow(run, "a long, b long")


def _with_roots(groups: DataFrame, max_bits: int) -> DataFrame:
    """``groups``, one row for each of ``bits``, with the fingerprint ``root`` that names their component."""
    members = component_members(fingerprint_links(groups, max_bits))
    return groups.join(members, F.col("bits") == F.col("node"), "left").withColumn("root", F.coalesce("component", "bits"))


def near_duplicate_components(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every document.

    ``fingerprint`` is 16 lower-case hex digits; ``component_id`` is the
    smallest doc_id reachable over links, the document's own included. Null,
    empty and blank texts have fingerprint zero and are linked like any other.
    Rows with equal doc_id stay separate rows of the result; a null doc_id
    gets a fingerprint but names no component unless it is linked to one. An
    empty table gives no rows.
    """
    prints = materialise(with_fingerprints(docs, shingle_words), "fingerprints")
    groups = materialise(prints.groupBy("bits").agg(F.min("doc_id").alias("first_id")), "fingerprint-groups")
    named = _with_roots(groups, max_bits)
    lowest = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return (prints.join(named.join(lowest, "root").select("bits", "component_id"), "bits")
            .select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"))


def one_per_component(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """One row of each component, with all its columns: that with the smallest doc_id.

    Rows without a doc_id come last. Of rows that share the doc_id the first
    stored one is kept.
    """
    row = free_name(docs, "row_number")
    stored = materialise(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-documents")
    # The doc_id is joined to the fingerprints by the stored number, so that repeated and missing ones stay apart.
    prints = with_fingerprints(stored, shingle_words, row).join(
        stored.select(row, F.col("doc_id").cast("long").alias("id")), row)
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", F.col(row).alias("row"))).alias("first")
    groups = materialise(prints.groupBy("bits").agg(first), "fingerprint-groups")
    kept = _with_roots(groups, max_bits).groupBy("root").agg(F.min("first").alias("first")).select(F.col("first.row").alias("kept_row"))
    return stored.join(kept, F.col(row) == F.col("kept_row"), "left_semi").drop(row)
