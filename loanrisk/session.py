"""Spark session and shared working folder.

Jobs that write intermediate or output tables put them under one working
folder. On a cluster that folder is the shared one the cluster names in
``spark.checkpoint.dir``; a job never falls back to a machine-local folder
there. Only a local-mode session without that setting (tests, a laptop) gets
a fresh temporary folder, which is also registered as its checkpoint folder.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Streaming state (ids seen, latest change per loan, running totals) grows
    # with the number of keys; RocksDB keeps it on local disk, not the heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "loanrisk",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared working folder: ``spark.checkpoint.dir`` of the session.

    A local-mode session without the setting gets a new temporary folder; any
    other session without it is refused, since a machine-local folder is not
    visible to the executors of a cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if current:
            sc.setCheckpointDir(current)
    if current:
        return current.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a shared folder on the cluster")
    folder = tempfile.mkdtemp(prefix="loanrisk-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the working folder."""
    return f"{work_dir(spark)}/{job}-{uuid.uuid4().hex[:12]}"


def materialise(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as Parquet to a fresh folder under the working folder and read it back.

    Cuts the lineage: later steps read the stored rows, from any executor,
    instead of computing them again.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
