"""Session-level helpers: where durable intermediate results go, and join sizing.

Multi-step jobs cut their lineage by writing intermediate tables to the
shared folder named by ``spark.checkpoint.dir``. Only a local-mode session
without that setting gets a private scratch folder, so a job on a cluster
never writes to one machine's disk.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for durable intermediate data of this session.

    Reads ``spark.checkpoint.dir``; when it is unset and Spark runs in local
    mode, sets a fresh private folder for this session. On a cluster an unset
    folder is an error rather than a silent machine-local fallback.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        configured = tempfile.mkdtemp(prefix="ingestkit-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def snapshot(df: DataFrame) -> DataFrame:
    """Materializes ``df`` in the checkpoint folder and returns a DataFrame reading it.

    Later actions see exactly these rows even if the inputs change or an
    executor is lost, and the plan above no longer carries the lineage. The
    input is persisted while the checkpoint is written, so it is computed once.
    """
    checkpoint_root(df.sparkSession)
    df.persist()
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the checkpoint root for one run's tables."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` as a table under the checkpoint root and returns a DataFrame that reads it.

    Like ``snapshot``, for tables that joins use again and again: Spark knows the size of the
    stored table, so it broadcasts a small one, and a small one has few partitions.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class ScratchTables:
    """Intermediate tables of one step, in a folder of their own under the checkpoint root.

    ``remove`` deletes them, once what was made from them is stored elsewhere.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.path, self.count = spark, scratch_path(spark, name), 0

    def store(self, df: DataFrame) -> DataFrame:
        """Writes ``df`` and returns a DataFrame that reads it."""
        self.count += 1
        path = f"{self.path}/{self.count}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def remove(self) -> None:
        """Deletes all tables stored so far; DataFrames that read them can't be used any more."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast hint for a side whose row count is checked to be at most ``max_rows``.

    Larger sides are returned unhinted, so the planner (and AQE at runtime)
    picks a shuffled join instead of shipping an unbounded table to every task.
    The count runs once; pass a snapshot so it does not recompute the input.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
