"""Loading the input tables and the settings the jobs share."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ingestkit.spec import RunContext

# URI prefix of the statement inbox as the file listing reports it; rows are
# matched to manifest names relative to it.
STATEMENT_INBOX = "file:/data/inbound/sft016/"
# Scheme the feed listing puts in front of a feed file's absolute path.
FEED_SCHEME = "file:"

# The run the table jobs stamp on their output: processing as of the close of
# the reporting period, by the batch user, job id = epoch ms of that instant.
BATCH_RUN = RunContext.at(datetime(2025, 4, 1, 0, 0, 0), "etl_batch")

# Files per batch of the statement and feed jobs, and of the batch planner report.
BATCH_SIZE = 20_000


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
