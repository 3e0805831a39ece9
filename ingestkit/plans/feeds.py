"""The feed job: load pending return-feed files with structural checks only.

Per feed type: match raw rows to pending files, give a file without rows
status 2005 and a file with a malformed line 2008, cast and append the rows
of clean files (status 0, with their row count), write one event per file,
and update the feed manifest last from the run's worst status per file. Files
are loaded in batches, so that a stopped run can go on.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestkit.functions.paths import feed_file_path, relative_name
from ingestkit.operators import changes as ch
from ingestkit.operators import conform as cf
from ingestkit.operators import events as ev
from ingestkit.operators.manifest import numbered, pending_feed_files
from ingestkit.session import scratch_path, snapshot
from ingestkit.sources.files import base_uri, read_named_files
from ingestkit.spec import (FEED_LOADED, FEED_MALFORMED, FEED_MISSING, FEED_READER_OPTIONS, FEED_WRITE_FAILED, FEEDS,
                            RunContext)

EVENT_TYPES = {"gstn_l2_seq_id": "bigint", "file_path": "string", "file_type": "string", "process_status": "int",
               "nfs_counts": "int", "td_counts": "bigint", "status_desc": "string", "created_date": "timestamp_ntz",
               "updated_date": "timestamp_ntz", "spark_job_id": "string"}
FILES_PER_BATCH = 20_000
#: Most files of several batches that are loaded together.
FILES_TOGETHER = 60_000


def match_feed_rows(pending: DataFrame, raw: DataFrame, scheme: str = "file:") -> DataFrame:
    """Raw rows of pending feed files: a row belongs to the file whose path equals its
    source URI without the scheme, ``%20`` read as a space."""
    named = raw.withColumn("_path", feed_file_path(F.col("source_file"), scheme))
    p = pending.select("gstn_l2_seq_id", "return_type", F.col("file_path").alias("_path"))
    return named.join(p, "_path", "inner").drop("_path")


def feed_file_status(pending: DataFrame, matched: DataFrame) -> DataFrame:
    """One status per pending file: 2005 without rows, 2008 with a malformed line, else 0
    with its row count. Counts aggregate partially per task, so one huge file is cheap."""
    counts = matched.groupBy("gstn_l2_seq_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("bad_line").isNotNull()).alias("bad"))
    j = pending.join(counts, "gstn_l2_seq_id", "left")
    status = (F.when(F.col("rows").isNull(), F.lit(FEED_MISSING))
              .when(F.col("bad") > 0, F.lit(FEED_MALFORMED)).otherwise(F.lit(FEED_LOADED)))
    return j.withColumn("process_status", status).withColumn(
        "td_counts", F.when(F.col("process_status") == FEED_LOADED, F.col("rows")).otherwise(F.lit(0)).cast("bigint"))


def _aligned(df: DataFrame) -> DataFrame:
    return df.select(*[(F.col(c) if c in df.columns else F.lit(None)).cast(t).alias(c) for c, t in EVENT_TYPES.items()])


@dataclass
class FeedBatch:
    return_type: str
    status: DataFrame
    loaded_rows: DataFrame
    events: DataFrame


def feed_batch(return_type: str, pending: DataFrame, raw: DataFrame, ctx: RunContext) -> FeedBatch:
    """Everything one feed's batch computes, lazily."""
    matched = match_feed_rows(pending, raw)
    return _outcome(return_type, matched, feed_file_status(pending, matched), ctx)


def _outcome(return_type: str, matched: DataFrame, status: DataFrame, ctx: RunContext) -> FeedBatch:
    clean = status.where(F.col("process_status") == FEED_LOADED).select("gstn_l2_seq_id")
    rows = matched.join(clean, "gstn_l2_seq_id", "left_semi")
    loaded = cf.conform_feed_rows(rows, FEEDS[return_type], keep=("gstn_l2_seq_id",)).withColumn("insert_date_api", ctx.now_col())
    events = (_aligned(ev.feed_missing_events(status.where(F.col("process_status") == FEED_MISSING), ctx))
              .unionByName(_aligned(ev.corrupt_file_events(status.where(F.col("process_status") == FEED_MALFORMED),
                                                           ctx)))
              .unionByName(_aligned(ev.loaded_file_events(status.where(F.col("process_status") == FEED_LOADED),
                                                          ctx))))
    return FeedBatch(return_type, status, loaded, events)


#: Gives the rows of a feed type's files: (return_type, files) -> rows.
FeedReader = Callable[[str, DataFrame], DataFrame]


@dataclass
class TableReader:
    """Reads the rows of feed files from one table of scanned rows per feed type."""

    raw_by_type: Mapping[str, DataFrame]

    def __call__(self, return_type: str, files: DataFrame) -> DataFrame:
        return self.raw_by_type[return_type]

    def by_batch(self, plan: DataFrame, return_types: Sequence[str]) -> Callable[[int], FeedReader]:
        """A reader for each batch of ``plan``. The tables are read once; the planned files' rows are stored by batch."""
        path, stored = scratch_path(plan.sparkSession, "pending-feed-rows"), {}
        for t in return_types:
            of_file = plan.where(F.col("return_type") == t).select(F.col("file_path").alias("_path"), F.col("batch_no").alias("_batch")).distinct()
            rows = self.raw_by_type[t].withColumn("_path", feed_file_path(F.col("source_file"))).join(of_file, "_path").drop("_path")
            rows.write.partitionBy("_batch").parquet(f"{path}/{t}")
            stored[t] = plan.sparkSession.read.schema(rows.schema).parquet(f"{path}/{t}")
        return lambda batch: lambda return_type, files: stored[return_type].where(F.col("_batch") == batch).drop("_batch")


UPDATE_SCHEMA = "gstn_l2_seq_id bigint, process_status int, td_counts bigint, updated_date timestamp_ntz, run string, batch int"


class FeedTables:
    """The tables that feed runs append to: one per feed type, ``feed_events``, and ``feed_updates`` for the manifest.

    Every write has its place by run and batch, and replaces what an earlier attempt of the
    batch left there. A batch is finished once its update exists; readers see finished batches only.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def write(self, name: str, run: str, batch: int, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(f"{self.path}/{name}/run={run}/batch={batch}")

    def write_batches(self, name: str, places: DataFrame, df: DataFrame) -> None:
        """Writes rows of several batches at once, each to the ``run`` and ``batch`` that ``places`` gives its file."""
        (df.join(places, "gstn_l2_seq_id").hint("rebalance", "run", "batch")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run", "batch").parquet(f"{self.path}/{name}"))

    def _stored(self, name: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(f"{self.path}/{name}")
        except AnalysisException as exc:  # the folder exists only after the first write
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def updates(self) -> DataFrame:
        return self._stored("feed_updates", UPDATE_SCHEMA)

    def finished(self, run: str) -> set[int]:
        return {r.batch for r in self.updates().where(F.col("run") == run).select("batch").distinct().collect()}

    def _written(self, name: str, columns: Mapping[str, str], outcomes: DataFrame, on: list[str]) -> DataFrame:
        schema = ", ".join(f"{c} {t}" for c, t in {**columns, "run": "string", "batch": "int"}.items())
        return self._stored(name, schema).join(outcomes.select(on).distinct(), on, "left_semi").select(*columns)

    def rows(self, return_type: str) -> DataFrame:
        """The loaded rows of one feed type; what a failed write left of its files doesn't count."""
        columns = {"gstn_l2_seq_id": "bigint", **dict(FEEDS[return_type].fields), "insert_date_api": "timestamp_ntz"}
        loaded = self.updates().where(F.col("process_status") == FEED_LOADED)
        return self._written(return_type, columns, loaded, ["run", "batch", "gstn_l2_seq_id"])

    def events(self) -> DataFrame:
        return self._written("feed_events", EVENT_TYPES, self.updates(), ["run", "batch"])

    def files(self, base: DataFrame, leave_out: Column | None = None) -> DataFrame:
        """The feed manifest ``base`` with the latest outcome of every file, but for those for which ``leave_out`` holds."""
        updates = self.updates() if leave_out is None else self.updates().where(~leave_out)
        latest = updates.groupBy("gstn_l2_seq_id").agg(
            F.max_by(F.struct("process_status", "td_counts", "updated_date"), F.struct("updated_date", "process_status")).alias("u"))
        return ch.apply_feed_status(base, latest.select("gstn_l2_seq_id", "u.*"))


def plan_feed_batches(pending: DataFrame, batch_size: int, groups: Sequence[str] = ("return_type",)) -> DataFrame:
    """The pending files with their batch: ``batch_size`` files per feed type (or other ``groups``), least recently updated first."""
    order = [F.col("updated_date").asc_nulls_last(), F.col("gstn_l2_seq_id").asc()]
    return (numbered(pending, groups, "rank", order)
            .withColumn("batch_no", F.ceil(F.col("rank") / F.lit(batch_size)).cast("int")).drop("rank"))


def load_feeds(requests: DataFrame, files: DataFrame, read: FeedReader, ctx: RunContext, tables: FeedTables,
               return_types: Sequence[str] = tuple(FEEDS), on_date: date | None = None, batch_size: int = FILES_PER_BATCH) -> str:
    """Loads pending feed files, of one request date if given, in batches; returns the run's name in ``tables``.

    ``files`` is the feed manifest as given; outcomes in ``tables`` count as well. Each batch
    writes the clean rows of each feed, then its events, then the outcome of its files. A stopped run that is
    started again with the same context and date goes on with its first unfinished batch. If rows
    can't be written, the files being written get status 1003 before the error is raised again.
    """
    run = f"{ctx.job_id}-{on_date or 'any'}"
    # Other runs' outcomes count, this run's don't: so its batches are the same ones after a stop.
    pending = pending_feed_files(requests, tables.files(files, leave_out=F.col("run") == run), return_types, on_date)
    plan = snapshot(plan_feed_batches(pending, batch_size))
    steps, done = {}, tables.finished(run)
    for r in plan.select("batch_no", "return_type").distinct().orderBy("batch_no", "return_type").collect():
        steps.setdefault(r.batch_no, []).append(r.return_type)
    left = plan.where(~F.col("batch_no").isin(done)) if done else plan
    types_left = sorted({t for batch, types in steps.items() if batch not in done for t in types})
    reader = read.by_batch(left, types_left) if isinstance(read, TableReader) else lambda batch: read
    for batch, types in steps.items():
        if batch not in done:
            _load_batch({t: plan.where((F.col("batch_no") == batch) & (F.col("return_type") == t)).drop("batch_no") for t in types},
                        reader(batch), ctx, lambda name, df, batch=batch: tables.write(name, run, batch, df))
    return run


def load_feeds_by_date(requests: DataFrame, files: DataFrame, read: FeedReader, ctx: RunContext, tables: FeedTables,
                       return_types: Sequence[str] = tuple(FEEDS), batch_size: int = FILES_PER_BATCH) -> None:
    """Loads all pending feed files: one run for each request date, earliest first, then one for files without.

    Every run has the batches, events and outcomes that ``load_feeds`` gives it for its date. No file belongs
    to two of them, so consecutive batches share their steps up to ``FILES_TOGETHER`` files, whatever
    their dates. Started again with the same context, it goes on with the unfinished batches.
    """
    name = lambda day: F.concat(F.lit(f"{ctx.job_id}-"), F.coalesce(F.col(day).cast("string"), F.lit("undated")))
    dates = requests.groupBy("gstn_l1_seq_id").agg(F.min("req_date").alias("req_date"))
    own = F.col("run").startswith(f"{ctx.job_id}-") & (F.col("run") != f"{ctx.job_id}-any")
    pending = pending_feed_files(requests, tables.files(files, leave_out=own), return_types).join(dates, "gstn_l1_seq_id")
    plan = snapshot(plan_feed_batches(pending.withColumn("run", name("req_date")).drop("req_date"), batch_size, ("run", "return_type")))
    done = {(r.run, r.batch) for r in tables.updates().where(own).select("run", "batch").distinct().collect()}
    steps, together, size = [], 0, 0
    # Dates sort as text, before "undated".
    for r in plan.groupBy("run", "batch_no").count().orderBy("run", "batch_no").collect():
        if (r.run, r.batch_no) not in done:
            if size and size + r["count"] > FILES_TOGETHER:
                together, size = together + 1, 0
            size += r["count"]
            steps.append((r.run, r.batch_no, together))
    if not steps:
        return
    planned = snapshot(plan.join(F.broadcast(plan.sparkSession.createDataFrame(steps, "run string, batch_no int, together int")), ["run", "batch_no"]))
    types: dict[int, list[str]] = {}
    for r in planned.select("together", "return_type").distinct().orderBy("together", "return_type").collect():
        types.setdefault(r.together, []).append(r.return_type)
    for n, found in types.items():
        group = planned.where(F.col("together") == n)
        places = group.groupBy("gstn_l2_seq_id").agg(F.min(F.struct("run", F.col("batch_no").alias("batch"))).alias("at")).select("gstn_l2_seq_id", "at.*")
        _load_batch({t: group.where(F.col("return_type") == t).drop("run", "batch_no", "together") for t in found}, read, ctx,
                    lambda name, df, places=F.broadcast(places): tables.write_batches(name, places, df))


def _load_batch(files: Mapping[str, DataFrame], read: FeedReader, ctx: RunContext, write: Callable[[str, DataFrame], None]) -> None:
    matched = {t: match_feed_rows(own, read(t, own)) for t, own in files.items()}
    status = snapshot(reduce(DataFrame.unionByName, (feed_file_status(own, matched[t]) for t, own in files.items())))
    outcomes = [_outcome(t, matched[t], status.where(F.col("return_type") == t), ctx) for t in files]

    def finish(events: DataFrame) -> None:
        write("feed_events", events)
        write("feed_updates", ev.worst_status(events, ctx.job_id).withColumn("updated_date", ctx.now_col()))

    events = reduce(DataFrame.unionByName, (b.events for b in outcomes))
    try:
        for b in outcomes:
            write(b.return_type, b.loaded_rows)
    except Exception as exc:
        writing = status.where(F.col("process_status") == FEED_LOADED)
        finish(events.where(F.col("process_status") != FEED_LOADED).unionByName(
            _aligned(ev.feed_failure_events(writing, str(exc), FEED_WRITE_FAILED, 200, ctx))))
        raise
    finish(events)


def table_reader(raw_by_type: Mapping[str, DataFrame]) -> FeedReader:
    """Reads the rows of feed files from one table of scanned rows per feed type."""
    return TableReader(raw_by_type)


def inbox_reader(spark: SparkSession, inbox: str) -> FeedReader:
    """Reads feed files themselves: a file lies at its manifest path below the folder ``inbox``."""
    def read(return_type: str, files: DataFrame) -> DataFrame:
        named = files.select(F.ltrim(F.col("file_path"), F.lit("/")).alias("name"))
        rows = read_named_files(spark, inbox, named, FEEDS[return_type].names, FEED_READER_OPTIONS, "name")
        return rows.withColumn("source_file", F.concat(F.lit("file:/"), relative_name(F.col("source_file"), base_uri(spark, inbox))))

    return read
