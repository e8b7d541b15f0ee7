"""Columns worked out from whole texts, added to a table in one pass."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loanrisk.llm.text_batches import releasing, text_slices


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it (in any case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def schema_with(docs: DataFrame, into: str, fields: str, keep_text: bool = True) -> StructType:
    """The columns of ``docs``, without the text if it is not kept, and last the struct ``into``."""
    return StructType([f for f in docs.schema if keep_text or f.name != "text"]).add(into, StructType.fromDDL(fields))


def batches_with(batches: Iterator[pa.RecordBatch], schema: StructType,
                 work_out: Callable[[pa.Array], dict]) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in the columns of ``schema``, whose last one holds what ``work_out`` gives for the texts."""
    *columns, into = schema.names
    kinds = list(to_arrow_schema(schema[into].dataType))
    for rows, texts in text_slices(batches, "text"):
        found = work_out(texts)
        struct = pa.StructArray.from_arrays([pa.array(found[f.name]).cast(f.type) for f in kinds], fields=kinds)
        yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in columns), struct], [*columns, into])
        rows = texts = found = struct = None  # so that the next slice finds their memory released


def with_text_columns(docs: DataFrame, into: str, fields: str, work_out: Callable[[pa.Array], dict],
                      keep_text: bool = True) -> DataFrame:
    """``docs`` with a struct column ``into`` that holds ``fields`` of each row's text.

    ``work_out`` takes an Arrow array of texts (null as empty) and gives an
    array for each field. All other columns and repeated rows are kept as they
    are; with ``keep_text=False`` the text itself is dropped.
    """
    schema = schema_with(docs, into, fields, keep_text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return batches_with(batches, schema, work_out)

    return docs.withColumn("text", F.col("text").cast(docs.schema["text"].dataType)).mapInArrow(releasing(run), schema)
