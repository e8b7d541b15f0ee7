"""Parquet tables addressed as ``<folder>/<name>.parquet``.

Reads use the declared schema, so no inference pass runs over the data and
Catalyst can prune columns and push filters into the scan. Writes always go to
a new folder: a reader of an older folder never sees a half-written table.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loanrisk.schemas import schema_of


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str,
               columns: Iterable[str] | None = None) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared schema."""
    df = spark.read.schema(schema_of(name)).parquet(table_path(folder, name))
    return df.select(*columns) if columns is not None else df


def write_table(df: DataFrame, folder: str, name: str, mode: str = "errorifexists",
                partition_by: Iterable[str] | None = None) -> str:
    """Write ``df`` as table ``name`` under ``folder`` and return its path.

    The default refuses to write over an existing table: jobs write new
    versions into new folders and never delete what is there. ``append``
    adds files to an existing table.
    """
    path = table_path(folder, name)
    if partition_by:
        # Rebalance on the partition columns: adaptive execution then sizes the
        # write tasks (splitting a heavy partition value, merging light ones),
        # so each folder gets a few right-sized files instead of one per task.
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_written(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read back a table this package wrote (schema from the files)."""
    return spark.read.parquet(table_path(folder, name))


def read_if_there(spark: SparkSession, *paths: str, schema=None, base: str | None = None) -> DataFrame | None:
    """The Parquet rows under ``paths``, or None if nothing is stored there; any other error is raised."""
    reader = spark.read.option("basePath", base) if base else spark.read
    try:
        return (reader.schema(schema) if schema is not None else reader).parquet(*paths)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def append_new(spark: SparkSession, rows: DataFrame, folder: str, name: str, identity: Iterable[str],
               partition_by: Iterable[str] | None = None) -> None:
    """Append the rows whose ``identity`` columns the stored table does not hold yet, so a rerun stores nothing twice."""
    stored = read_if_there(spark, table_path(folder, name), schema=rows.schema)
    if stored is not None:
        rows = rows.join(stored.select(*identity).distinct(), list(identity), "left_anti").select(*rows.columns)
    write_table(rows, folder, name, mode="append", partition_by=partition_by)


def publish(spark: SparkSession, folder: str) -> None:
    """Mark the tables in ``folder`` as one complete version; called after the last of them is written."""
    spark.range(1).select(F.current_timestamp().alias("published_at")).write.parquet(table_path(folder, "published"))


def is_published(spark: SparkSession, folder: str) -> bool:
    """Whether ``folder`` holds a complete version. Readers take the newest folder for which this is true."""
    return read_if_there(spark, table_path(folder, "published")) is not None


# Values a column takes when a writer omits it (an explicit NULL stays NULL).
COLUMN_DEFAULTS = {
    "outstanding_balance": "0.00",
    "loan_status": "active",
    "days_past_due": 0,
    "d30": False, "d60": False, "d90": False,
    "default_flag": False,
}
_NOW_COLUMNS = ("created_at", "updated_at", "run_date")


def apply_defaults(df: DataFrame, name: str, now=None, schema: StructType | None = None) -> DataFrame:
    """Shape ``df`` as table ``name``: cast present columns, fill omitted ones with defaults.

    Omitted timestamp columns (created_at, updated_at, run_date) take ``now``
    (the current time when not given); other omitted columns take their
    declared default or NULL. ``schema`` can replace the declared one.
    """
    schema = schema or schema_of(name)
    now_col = F.current_timestamp() if now is None else F.lit(now).cast("timestamp")
    cols = []
    for field in schema.fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        elif field.name in _NOW_COLUMNS:
            cols.append(now_col.alias(field.name))
        elif field.name in COLUMN_DEFAULTS:
            cols.append(F.lit(COLUMN_DEFAULTS[field.name]).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)
