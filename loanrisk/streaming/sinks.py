"""Exactly-once table output for micro-batches, and the latest-row view of it.

A micro-batch writes its rows into a new attempt folder
(``batch_id=<n>/attempt=<id>``) and then appends a one-row commit record.
A batch replayed after a failure writes a second attempt; readers take
exactly one committed attempt per batch, so a half-written attempt is never
read and a replay never doubles rows. Nothing is deleted.

Stateful jobs emit, per batch, the new state of every key it touched
(update mode); :func:`current_table` keeps the row of each key from its latest
batch as a table of its own.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loanrisk.sources.tables import read_if_there


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows as a new attempt, then record the commit."""
    attempt = "a" + uuid.uuid4().hex  # a letter first keeps the folder value a string
    df.write.parquet(f"{path}/batch_id={batch_id}/attempt={attempt}")
    spark = df.sparkSession
    (spark.createDataFrame([(batch_id, attempt)], "batch_id bigint, attempt string")
     .write.mode("append").parquet(f"{path}/_commits"))


def read_batches(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """The rows of every committed batch under ``path`` (with ``batch_id``); empty if none."""
    commits = read_if_there(spark, f"{path}/_commits")
    data = read_if_there(spark, f"{path}/batch_id=*", base=path)
    if commits is None or data is None:
        if schema is None:
            raise FileNotFoundError(f"no batch was committed under {path}")
        return spark.createDataFrame([], f"{schema}, batch_id bigint")
    # One committed attempt per batch; the commit log has one row per batch run.
    chosen = commits.groupBy("batch_id").agg(F.min("attempt").alias("attempt"))
    return (data.withColumn("batch_id", F.col("batch_id").cast("bigint"))
            .join(chosen, ["batch_id", "attempt"], "left_semi")
            .drop("attempt"))


def latest_per_key(batches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Each key's row from the latest batch that touched it."""
    values = [c for c in batches.columns if c not in (*keys, "batch_id")]
    return (batches.groupBy(*keys)
            .agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("__row"))
            .select(*keys, *[F.col(f"__row.{c}").alias(c) for c in values]))


def current_table(spark: SparkSession, path: str, schema: str, keys: Sequence[str]) -> DataFrame:
    """Each key's latest row over all committed batches, kept as a table beside them.

    The table is brought up to date with the batches committed since it was
    last written, as a new version that a log entry makes current; reading it
    does not get slower with the number of batches.
    """
    log = read_if_there(spark, f"{path}/_versions")
    last = log.orderBy(F.desc("up_to"), "version").first() if log is not None else None
    news = read_batches(spark, path, schema).filter(F.col("batch_id") > (last["up_to"] if last else -1))
    newest = news.agg(F.max("batch_id")).first()[0]
    if newest is not None:
        known = spark.read.parquet(f"{path}/version={last['version']}") if last else None
        rows = news if known is None else news.unionByName(known.withColumn("batch_id", F.lit(last["up_to"]).cast("bigint")))
        version = "v" + uuid.uuid4().hex
        latest_per_key(rows, keys).write.parquet(f"{path}/version={version}")
        (spark.createDataFrame([(newest, version)], "up_to bigint, version string")
         .write.mode("append").parquet(f"{path}/_versions"))
    elif last is None:
        return spark.createDataFrame([], schema)
    else:
        version = last["version"]
    return spark.read.parquet(f"{path}/version={version}")


def run_until_caught_up(stream: DataFrame, handler: Callable[[DataFrame, int], None],
                        checkpoint: str, output_mode: str = "append",
                        every: str | None = None) -> StreamingQuery | None:
    """Run ``handler`` on every micro-batch of ``stream``.

    By default everything available now is processed and the call returns
    when it is done; a later run resumes from the checkpoint. With ``every``
    (for example ``"30 seconds"``) the query keeps running, starting a
    micro-batch at that interval, and the running query is returned.
    """
    writer = (stream.writeStream.outputMode(output_mode).foreachBatch(handler)
              .option("checkpointLocation", checkpoint))
    if every:
        return writer.trigger(processingTime=every).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return None
