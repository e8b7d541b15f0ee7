"""A stated set of items that every document is compared with, in blocks that a task can hold."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: UTF-8 bytes of items that are compared in one pass over the documents, unless one item alone is longer.
BLOCK_BYTES = 16 << 20


def item_blocks(items: DataFrame, limit: int = BLOCK_BYTES) -> Iterator[tuple[bool, pa.Array, pa.Array]]:
    """(whether it is the last, names, texts) of blocks that hold all distinct items, each id in one block of about ``limit`` bytes."""
    rows = items.select(F.col("item_id").cast("string").alias("name"), F.col("text").cast("string").alias("text")) \
        .filter(F.col("text").isNotNull()).distinct()
    size = rows.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    blocks = max(1, -(-size // limit))
    for i in range(blocks):
        block = rows.filter(F.pmod(F.xxhash64("name"), F.lit(blocks)) == i).toArrow()
        yield i == blocks - 1, *(pa.chunked_array(block.column(c), pa.string()).combine_chunks() for c in ("name", "text"))
