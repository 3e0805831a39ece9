"""Feed jobs over the feed manifest, event history and raw feed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestkit.jobs.tables import BATCH_RUN, table
from ingestkit.operators import changes as ch
from ingestkit.operators import conform as cf
from ingestkit.operators import events as ev
from ingestkit.operators.manifest import pending_feed_files
from ingestkit.plans import feeds as pf
from ingestkit.session import scratch_path
from ingestkit.spec import FEED_LOADED, FEED_MALFORMED, FEEDS

# Raw row table of each feed that has pending files.
RAW_TABLES = {"GSTNDT": "gst_registrations_raw", "GSTNMBR": "gst_members_raw", "FILDTLR1": "gst_r1_raw"}
WRITE_ERROR = "ERROR: connection reset; " + "y" * 300


def _batches(spark, tables_dir):
    requests, files = table(spark, tables_dir, "feed_requests"), table(spark, tables_dir, "feed_files")
    out = []
    for t, name in RAW_TABLES.items():
        pending = pending_feed_files(requests, files, t)
        out.append((pending, pf.feed_batch(t, pending, table(spark, tables_dir, name), BATCH_RUN)))
    return out


def _loaded_status(tables: pf.FeedTables, requests: DataFrame, files: DataFrame) -> DataFrame:
    """Status and row count of the files that the runs in ``tables`` have dealt with."""
    types = files.join(requests, "gstn_l1_seq_id").select("gstn_l2_seq_id", "return_type")
    return tables.updates().join(types, "gstn_l2_seq_id").select("gstn_l2_seq_id", "return_type", "batch", "process_status", "td_counts")


def ingest_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads every pending feed file; one status and loaded-row count per pending file."""
    requests, files = table(spark, tables_dir, "feed_requests"), table(spark, tables_dir, "feed_files")
    tables = pf.FeedTables(spark, scratch_path(spark, "feed-run"))
    raw = pf.table_reader({t: table(spark, tables_dir, name) for t, name in RAW_TABLES.items()})
    pf.load_feeds(requests, files, raw, BATCH_RUN, tables, tuple(RAW_TABLES))
    return _loaded_status(tables, requests, files).drop("batch")


def feed_batches_by_request_date(spark: SparkSession, tables_dir: str, batch_size: int = 2) -> DataFrame:
    """Loads the request date with the most pending feed files (the earliest, if several) in batches of two files per feed."""
    requests, files = table(spark, tables_dir, "feed_requests"), table(spark, tables_dir, "feed_files")
    waiting = pending_feed_files(requests, files, tuple(RAW_TABLES)).join(requests.select("gstn_l1_seq_id", "req_date"), "gstn_l1_seq_id")
    most = waiting.where("req_date IS NOT NULL").groupBy("req_date").count().orderBy(F.desc("count"), "req_date").first()
    tables = pf.FeedTables(spark, scratch_path(spark, "feed-run"))
    raw = pf.table_reader({t: table(spark, tables_dir, name) for t, name in RAW_TABLES.items()})
    if most is not None:
        pf.load_feeds(requests, files, raw, BATCH_RUN, tables, tuple(RAW_TABLES), most.req_date, batch_size)
    return _loaded_status(tables, requests, files).select("gstn_l2_seq_id", "return_type", F.col("batch").alias("batch_no"), "process_status", "td_counts")


def load_feed_inbox(spark: SparkSession, tables_dir: str, inbox: str, batch_size: int = pf.FILES_PER_BATCH) -> DataFrame:
    """Loads all pending feed files from the folder ``inbox``, one run per request date and one for files without; the loaded rows."""
    requests, files = table(spark, tables_dir, "feed_requests"), table(spark, tables_dir, "feed_files")
    tables, read = pf.FeedTables(spark, scratch_path(spark, "feed-inbox")), pf.inbox_reader(spark, inbox)
    pf.load_feeds_by_date(requests, files, read, BATCH_RUN, tables, tuple(RAW_TABLES), batch_size)
    columns = {"gstin": "string", "trade_nam": "string", "reg_start_dt": "date", "mbr_pan_num": "string", "filing_dt": "date", "tot_tover": "decimal(18,2)"}
    rows = []
    for return_type in RAW_TABLES:
        own = tables.rows(return_type).withColumnRenamed("gstin_id", "gstin")
        rows.append(own.select("gstn_l2_seq_id", F.lit(return_type).alias("return_type"), *(
            (F.col(c) if c in own.columns else F.lit(None)).cast(t).alias(c) for c, t in columns.items())))
    of_file = files.join(requests, "gstn_l1_seq_id").select("gstn_l2_seq_id", "req_date")
    return _union(rows).join(of_file, "gstn_l2_seq_id").select("gstn_l2_seq_id", "return_type", "req_date", *columns)


def conform_feed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw return-feed rows cast to their declared types."""
    return cf.conform_feed_rows(table(spark, tables_dir, "gst_r1_raw"), FEEDS["FILDTLR1"])


def _union(dfs):
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out


def corrupt_file_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """2008 events for pending feed files with a malformed line."""
    return _union([ev.corrupt_file_events(b.status.where(F.col("process_status") == FEED_MALFORMED), BATCH_RUN)
                   for _, b in _batches(spark, tables_dir)])


def loaded_file_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One success event per feed file the job loads, with its row count."""
    return _union([ev.loaded_file_events(b.status.where(F.col("process_status") == FEED_LOADED), BATCH_RUN)
                   for _, b in _batches(spark, tables_dir)])


def failure_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """1003 events for the files being written when a feed write fails."""
    return _union([ev.feed_failure_events(b.status.where(F.col("process_status") == FEED_LOADED),
                                          WRITE_ERROR, 1003, 200, BATCH_RUN)
                   for _, b in _batches(spark, tables_dir)])


def worst_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest run's status and count per feed file."""
    events = table(spark, tables_dir, "feed_events")
    return ev.worst_status(events, ev.latest_job(events, "spark_job_id"))


def apply_feed_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed manifest with the latest run's outcomes applied."""
    return ch.apply_feed_status(table(spark, tables_dir, "feed_files"), worst_status(spark, tables_dir), BATCH_RUN)


def latest_feed_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each feed file's latest recorded event."""
    return ev.latest_feed_status(table(spark, tables_dir, "feed_events"))
