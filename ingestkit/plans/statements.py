"""The statement job: new statements, corrections and deletions, batch by batch.

One batch goes through these steps, all as DataFrame operators:

1. match the batch's files to scanned rows; files without rows get DPF;
2. set aside files with a malformed line (code 12), validate the rest;
3. for corrections and deletions, check rows against the record history
   (codes 49, 50, 51);
4. build the error log; a file in it is rejected whole (DVF);
5. cast, flag and stamp the accepted rows and append them to the ledger;
   retire the versions they replace (DMI);
6. compute control totals of every touched family (DPC);
7. update the manifest last, from this run's events.

The ledger is never rewritten: a run writes its appended rows, retired keys
and replaced file ids as small tables, and ``LedgerState.view`` applies them
to the base ledger at read time. Every batch writes its outputs to the run
folder before the next batch reads them, which also cuts the lineage.

All batches of a run are planned at its start. Batches of one kind that share no family
don't depend on each other. They form a group, whose steps run once for all its rows, and
each batch then updates the manifest on its own. A table of scanned rows is read once and
stored by group. An inbox of files is read group by group instead, only the files that
the group names. The ledger is read once for the families that have pending files. Their
rows are stored for the group that needs them next, and each group hands its own
families on. So a group reads no rows of other families, however many came before it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field
from functools import cached_property, reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ingestkit.operators import amend as a
from ingestkit.operators import changes as ch
from ingestkit.operators import conform as cf
from ingestkit.operators import events as ev
from ingestkit.operators import manifest as m
from ingestkit.operators import quality as q
from ingestkit.operators import screen as s
from ingestkit.operators.totals import TOTAL_COLUMNS, control_totals
from ingestkit.session import ScratchTables, bounded_broadcast, scratch_path, snapshot, stored
from ingestkit.spec import (EVENT_TTL, STAGE_FAILED, STAGE_LOADED, STATEMENT_SPEC, RunContext,
                            StatementSpec)

LEDGER_COLUMNS = ("meta_info_seq_id", "rsn", "fin_year_id", "name", "pan", "adhar_num", "mobile_no",
                  "email_id", "acnt_num", "acnt_type", "intrst_amount", "valid_pan_flag", "status_flag",
                  "create_date", "create_by", "update_date", "update_by")
EVENT_COLUMNS = ("meta_info_seq_id", "job_id", "batch_no", "prcs_stage", "prcs_err_desc", "file_path", "ttl",
                 "target_table_meta_id", "target_table_rsn", *TOTAL_COLUMNS,
                 "create_date", "create_by", "update_date", "update_by")
FILE_COLUMNS = ("meta_info_seq_id", "dcrypt_file_name", "fin_year_id", "stmnt_type", "stmnt_id",
                "orgnl_stmnt_id", "root_stmnt_id")
# Limit on the number of files below which their manifest rows are broadcast; also the most files of a group of several batches.
BROADCAST_FILES = 200_000
FAILURE_MESSAGE_LENGTH = 4000
# Gives the rows of some manifest files.
RowReader = Callable[[DataFrame], DataFrame]


@dataclass
class StatementBatch:
    """Everything one batch computes, as lazily built DataFrames.

    ``files`` are the batch's manifest rows; ``ledger`` is the ledger as it
    stands before the batch (without rows of the batch's own files). ``master``
    lists the known taxpayer ids; see ``conform.flag_in_master``.
    """

    files: DataFrame
    rows: DataFrame
    manifest: DataFrame
    ledger: DataFrame
    master: DataFrame
    ctx: RunContext
    inbox: str
    spec: StatementSpec = STATEMENT_SPEC

    @cached_property
    def file_cols(self) -> DataFrame:
        return self.files.withColumn("root_stmnt_id", F.coalesce("orgnl_stmnt_id", "stmnt_id")).select(*FILE_COLUMNS)

    @cached_property
    def matched(self) -> DataFrame:
        return s.match_rows(self.file_cols, self.rows, self.inbox)

    @cached_property
    def present(self) -> DataFrame:
        return s.files_with_rows(self.matched)

    @cached_property
    def readable(self) -> DataFrame:
        return s.drop_unreadable_files(self.matched)

    @cached_property
    def validated(self) -> DataFrame:
        return q.validate_rows(self.readable, self.spec)

    @cached_property
    def conformed(self) -> DataFrame:
        keep = ("meta_info_seq_id", "line_no", "stmnt_type", "root_stmnt_id", "orgnl_stmnt_id")
        return cf.conform_to_target(self.validated.where(~F.col("invalid")), self.spec, keep)

    @cached_property
    def amendments(self) -> DataFrame:
        return self.conformed.where(F.col("stmnt_type").isin("CB", "DB"))

    @cached_property
    def history(self) -> DataFrame:
        roots = self.file_cols.where(F.col("stmnt_type").isin("CB", "DB")).select("root_stmnt_id")
        return a.history_of_roots(self.ledger, self.manifest, roots)

    @cached_property
    def matched_amendments(self) -> DataFrame:
        return a.match_amendments(self.amendments, a.record_summary(self.history))

    @cached_property
    def amendment_violations(self) -> DataFrame:
        return a.amendment_violations(self.matched_amendments)

    @cached_property
    def error_log(self) -> DataFrame:
        parts = [s.corrupt_counts(self.matched, self.spec.corrupt_code),
                 q.violation_counts(q.explode_violations(self.validated)),
                 q.violation_counts(self.amendment_violations)]
        return s.error_log(parts, self.ctx)

    @cached_property
    def accepted(self) -> DataFrame:
        return s.drop_rejected_files(self.conformed, self.error_log)

    @cached_property
    def newest_corrections(self) -> DataFrame:
        return a.newest_corrections(self.accepted)

    @cached_property
    def ledger_rows(self) -> DataFrame:
        """Accepted rows as ledger rows: typed, master-flagged, version-flagged, stamped."""
        flagged = cf.flag_in_master(a.flag_active_version(self.accepted, self.newest_corrections), self.master)
        return cf.with_audit_columns(flagged, self.ctx).select(*LEDGER_COLUMNS)

    @cached_property
    def retirements(self) -> DataFrame:
        amended = self.accepted.where(F.col("stmnt_type").isin("CB", "DB"))
        return a.superseded_versions(amended, self.history, self.ctx)

    @cached_property
    def missing_events(self) -> DataFrame:
        pending = self.file_cols.select("meta_info_seq_id", "dcrypt_file_name")
        return ev.missing_file_events(pending, self.present, self.ctx)

    @cached_property
    def rejected_events(self) -> DataFrame:
        paths = self.file_cols.select("meta_info_seq_id", F.col("dcrypt_file_name").alias("file_path"))
        return ev.rejected_file_events(self.error_log, self.ctx).join(paths, "meta_info_seq_id", "left")

    def loaded_events(self, ledger_after: DataFrame) -> DataFrame:
        """DPC events with refreshed totals for every file of the families this batch loaded into.

        Files that still wait for a later batch get none, even if a stopped run left rows of theirs.
        """
        roots = self.accepted.select("root_stmnt_id").distinct()
        waiting = m.pending_files(self.manifest).join(self.files, "meta_info_seq_id", "left_anti")
        family = (a.file_roots(self.manifest).join(roots, "root_stmnt_id", "left_semi")
                  .join(waiting, "meta_info_seq_id", "left_anti"))
        totals = control_totals(ledger_after).join(family.select("meta_info_seq_id"), "meta_info_seq_id", "left_semi")
        paths = self.manifest.select("meta_info_seq_id", F.col("dcrypt_file_name").alias("file_path"))
        now = self.ctx.now_col()
        return (totals.join(paths, "meta_info_seq_id", "left")
                .withColumns({"prcs_stage": F.lit(STAGE_LOADED), "prcs_err_desc": F.lit(None).cast("string"),
                              "ttl": F.lit(EVENT_TTL), "job_id": F.lit(self.ctx.job_id),
                              "create_date": now, "create_by": F.lit(self.ctx.user),
                              "update_date": now, "update_by": F.lit(self.ctx.user)}))


def _events(df: DataFrame) -> DataFrame:
    """Aligns any event DataFrame to the event table's columns (absent ones NULL) and its ``batch``."""
    types = {"meta_info_seq_id": "bigint", "job_id": "string", "batch_no": "int", "prcs_stage": "string",
             "prcs_err_desc": "string", "file_path": "string", "ttl": "int", "target_table_meta_id": "bigint",
             "target_table_rsn": "bigint", "create_date": "timestamp_ntz", "create_by": "string",
             "update_date": "timestamp_ntz", "update_by": "string", **{c: "bigint" for c in TOTAL_COLUMNS}}
    df = df.withColumn("batch_no", F.col("batch"))
    return df.select(*[(F.col(c) if c in df.columns else F.lit(None)).cast(types[c]).alias(c)
                       for c in EVENT_COLUMNS], "batch")


class RunFolder:
    """Where one run writes its tables: appended ledger rows, retired keys, replaced
    files, events, error log, and manifest updates. ``error_sinks`` receive the error log as well.

    Rows carry the number ``batch`` of their batch and lie in ``<table>/group=<first batch of its group>``.
    A batch is finished once its manifest update exists. A run that is started again in the same
    folder goes on with what no finished batch did. Its batches get new numbers, so it never
    sees what a stopped batch left.
    """

    def __init__(self, spark: SparkSession, path: str, error_sinks: Sequence[Callable[[DataFrame], None]] = (),
                 ledger_writer: Callable[[DataFrame, str], None] | None = None):
        self.spark, self.path, self.error_sinks, self.ledger_writer = spark, path, error_sinks, ledger_writer
        #: The group of each finished batch.
        self.finished = self._groups("manifest_updates")
        self.batch = max([0, *self.finished, *self._groups("replaced_files")])
        self.group, self.current = self.batch, range(0)

    def _p(self, name: str) -> str:
        return f"{self.path.rstrip('/')}/{name}"

    def _stored(self, name: str, schema: str | None = None) -> DataFrame | None:
        reader = self.spark.read.schema(f"{schema}, batch int") if schema else self.spark.read
        try:
            return reader.parquet(self._p(name))
        except AnalysisException as exc:  # the folder exists only after the first write
            if exc.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                return None
            raise

    def _groups(self, name: str) -> dict[int, int]:
        """The batches with rows in a table, each with its group."""
        stored = self._stored(name)
        return {} if stored is None else {r.batch: r.group for r in stored.select("batch", "group").distinct().collect()}

    def begin(self, batches: range) -> None:
        """Starts a group of batches; those before them are finished."""
        self.current, self.group, self.batch = batches, batches[0], batches[0]

    def append(self, name: str, df: DataFrame) -> None:
        """Adds rows of the current batches to a table."""
        df.write.mode("append").parquet(f"{self._p(name)}/group={self.group}")

    def append_ledger(self, df: DataFrame) -> None:
        if self.ledger_writer is not None:
            self.ledger_writer(df, f"{self._p('ledger_appends')}/group={self.group}")
        else:
            self.append("ledger_appends", df)

    def finish(self, batch: int, updates: DataFrame) -> None:
        """Ends a batch of the current group with its manifest updates."""
        self.batch = batch
        self.append("manifest_updates", updates)
        self.finished[batch] = self.group

    def of_batch(self, name: str, batch: int) -> DataFrame | None:
        """What a finished batch wrote to a table, None if nothing."""
        stored = self._stored(name)
        own = (F.col("group") == self.finished[batch]) & (F.col("batch") == batch)
        return None if stored is None else stored.where(own).drop("batch", "group")

    def read(self, name: str, schema: str, current: bool = False) -> DataFrame:
        """What the run has written to a table so far, or only its current batches."""
        stored = self._stored(name, schema)
        if stored is None:
            return self.spark.createDataFrame([], schema)
        names = self.spark.createDataFrame([], schema).columns
        return stored.where(_is_any(F.col("batch"), self.current if current else {*self.finished, *self.current})).select(*names)


def _is_any(number: Column, wanted: Iterable[int]) -> Column:
    """Whether a number is one of ``wanted``, compared with runs of consecutive ones."""
    runs: list[list[int]] = []
    for n in sorted(wanted):
        if runs and n == runs[-1][1] + 1:
            runs[-1][1] = n
        else:
            runs.append([n, n])
    return reduce(Column.__or__, (number.between(*run) for run in runs), F.lit(False))


LEDGER_SCHEMA = ("meta_info_seq_id bigint, rsn bigint, fin_year_id int, name string, pan string, "
                 "adhar_num string, mobile_no string, email_id string, acnt_num string, acnt_type string, "
                 "intrst_amount bigint, valid_pan_flag string, status_flag string, create_date timestamp_ntz, "
                 "create_by string, update_date timestamp_ntz, update_by string")
EVENT_SCHEMA = ("meta_info_seq_id bigint, job_id string, batch_no int, prcs_stage string, prcs_err_desc string, "
                "file_path string, ttl int, target_table_meta_id bigint, target_table_rsn bigint, "
                + ", ".join(f"{c} bigint" for c in TOTAL_COLUMNS)
                + ", create_date timestamp_ntz, create_by string, update_date timestamp_ntz, update_by string")
KEY_SCHEMA = "target_table_meta_id bigint, target_table_rsn bigint"
HISTORY_SCHEMA = LEDGER_SCHEMA + ", root_stmnt_id bigint, stmnt_type string"
FILE_ID_SCHEMA = "meta_info_seq_id bigint"
ERROR_SCHEMA = "meta_info_seq_id bigint, vldtn_id int, rec_count bigint, create_date timestamp_ntz, create_by string"


class FamilyLedger:
    """The ledger rows of all families with pending files, each family stored for the batch that needs it next.

    ``plan`` has the pending files with their ``batch``; ``files`` is the family file list
    (``meta_info_seq_id``, ``root_stmnt_id``). A family that no batch needs any more is stored for batch 0.
    """

    def __init__(self, plan: DataFrame, files: DataFrame):
        self.spark, self.files = plan.sparkSession, files
        self.path = scratch_path(self.spark, "family-ledger")
        by_batch = Window.partitionBy("root_stmnt_id").orderBy("batch")
        self.visits = plan.select("root_stmnt_id", "batch", F.lead("batch", 1, 0).over(by_batch).alias("next_batch"))

    def start(self, ledger: DataFrame) -> None:
        """Stores the families' rows as they are before the run's first batch."""
        self._store(0, ledger, self.visits.groupBy("root_stmnt_id").agg(F.min("batch").alias("next_batch")))

    def hand_on(self, batch: int, rows: DataFrame) -> DataFrame:
        """Stores the rows of a batch's families as the batch leaves them, and returns them."""
        self._store(batch, rows, self.visits.where(F.col("batch") == batch).drop("batch"))
        return self._rows(F.col("after") == batch)

    def needed_by(self, batch: int) -> DataFrame:
        """The rows of the families that a batch works on, as earlier batches left them."""
        return self._rows(F.col("next_batch") == batch)

    def finished(self) -> DataFrame:
        """The rows of all families that have no further batch."""
        return self._rows(F.col("next_batch") == 0)

    def _store(self, after: int, rows: DataFrame, onward: DataFrame) -> None:
        # Stored first: the list of files is small, so the ledger rows needn't be shuffled to meet it.
        routes = stored(self.files.join(onward, "root_stmnt_id").select("meta_info_seq_id", "next_batch"), "routes")
        (rows.select(*LEDGER_COLUMNS).join(routes, "meta_info_seq_id")
         .write.mode("overwrite").partitionBy("next_batch").parquet(f"{self.path}/after={after}"))

    def _rows(self, condition: Column) -> DataFrame:
        stored = self.spark.read.schema(f"{LEDGER_SCHEMA}, after int, next_batch int").parquet(self.path)
        return stored.where(condition).select(*LEDGER_COLUMNS)


@dataclass
class LedgerState:
    """The ledger as a base table plus this run's written deltas; ``families`` is the part that the run works on."""

    base: DataFrame
    run: RunFolder
    families: FamilyLedger | None = None

    def view(self) -> DataFrame:
        """Current ledger: base rows of files not replaced by this run, plus appended rows,
        with retired versions flagged inactive."""
        replaced = self.run.read("replaced_files", FILE_ID_SCHEMA).distinct()
        base = self.base.select(*LEDGER_COLUMNS).join(replaced, "meta_info_seq_id", "left_anti")
        current = base.unionByName(self.run.read("ledger_appends", LEDGER_SCHEMA))
        return ch.retire_versions(current, self.run.read("retired_keys", KEY_SCHEMA))


def run_batches(numbers: range, files: DataFrame, matched: DataFrame, manifest: DataFrame, state: LedgerState,
                master: DataFrame, ctx: RunContext, inbox: str, spec: StatementSpec = STATEMENT_SPEC,
                amendments: bool = True, after_batch: Callable[[int], None] | None = None) -> None:
    """Processes a group of batches and writes their outputs, the manifest update of each batch last.

    ``files`` are the pending files with their ``batch``, no two of one family. ``matched``, the
    rows of these files, is a stored table, so every step sees the same rows. Batches without
    corrections or deletions (``amendments=False``) skip the history. If the ledger append fails, each
    file that had rows gets a DPF event with the error text and the manifest is
    updated from those events before the error is raised again.
    """
    run, tables = state.run, ScratchTables(state.run.spark, "batches")
    run.begin(numbers)
    ids = files.select("meta_info_seq_id")
    # A family's earlier files belong to the batch that works on the family.
    members = bounded_broadcast(tables.store(state.families.files.join(files.select("root_stmnt_id", "batch"), "root_stmnt_id")
                                             .select("meta_info_seq_id", "batch").distinct()), BROADCAST_FILES)
    in_batch = lambda df: df.join(members, "meta_info_seq_id")
    # Rows of these files left by a stopped run are replaced, never added to.
    before = state.families.needed_by(numbers[0]).join(ids, "meta_info_seq_id", "left_anti")
    batch = StatementBatch(files=bounded_broadcast(files, BROADCAST_FILES), rows=matched, manifest=manifest,
                           ledger=before, master=master, ctx=ctx, inbox=inbox, spec=spec)
    batch.__dict__["matched"] = matched
    # Validate the rows once, and fix the history before anything is written. Small tables are stored
    # before the rows meet them: Spark then broadcasts them, and the rows themselves aren't shuffled.
    readable = batch.__dict__["readable"] = s.drop_unreadable_files(matched, tables.store(s.unreadable_files(matched)))
    duplicates = tables.store(q.duplicate_codes(readable, spec, tables.store(q.repeated_hashes(readable, spec))))
    batch.__dict__["validated"] = tables.store(q.validate_rows(readable, spec, duplicates))
    if amendments:
        batch.__dict__["history"] = tables.store(batch.history)
    else:
        batch.__dict__["history"] = run.spark.createDataFrame([], HISTORY_SCHEMA)
    errors = batch.__dict__["error_log"] = tables.store(batch.error_log)
    batch.__dict__["newest_corrections"] = tables.store(batch.newest_corrections)

    run.append("replaced_files", files.select("meta_info_seq_id", "batch"))
    try:
        run.append_ledger(in_batch(batch.ledger_rows))
    except Exception as exc:
        affected = files.join(batch.present, "meta_info_seq_id", "left_semi")
        run.append("events", _events(in_batch(ev.failure_events(affected, str(exc), FAILURE_MESSAGE_LENGTH, ctx))))
        update = ch.apply_failures(manifest.join(affected.select("meta_info_seq_id"), "meta_info_seq_id", "left_semi"),
                                   run.read("events", EVENT_SCHEMA, current=True), ctx)
        run.append("manifest_updates", in_batch(update).withColumn("batch_no", F.col("batch")))
        raise
    run.append("error_log", in_batch(errors))
    for sink in run.error_sinks:
        sink(errors)
    run.append("events", _events(in_batch(batch.missing_events)).unionByName(_events(in_batch(batch.rejected_events))))
    if amendments:
        retire = tables.store(in_batch(batch.retirements))
        run.append("events", _events(retire))
        run.append("retired_keys", retire.select("target_table_meta_id", "target_table_rsn", "batch"))
    after = ch.retire_versions(before.unionByName(run.read("ledger_appends", LEDGER_SCHEMA, current=True)),
                               run.read("retired_keys", KEY_SCHEMA, current=True))
    run.append("events", _events(in_batch(batch.loaded_events(state.families.hand_on(numbers[0], after)))))

    events = run.read("events", EVENT_SCHEMA, current=True)
    touched = events.where(F.col("prcs_stage") != "DMI").select("meta_info_seq_id").distinct()
    update = ch.apply_outcomes(manifest.join(touched, "meta_info_seq_id", "left_semi"), ch.one_outcome_per_file(events), ctx)
    updates = tables.store(in_batch(update).withColumn("batch_no", F.col("batch")).repartition("batch").sortWithinPartitions("batch"))
    for n in numbers:
        run.finish(n, updates.where(F.col("batch") == n).coalesce(1))
        if after_batch is not None:
            after_batch(n)
    tables.remove()


def current_manifest(base: DataFrame, run: RunFolder) -> DataFrame:
    """The manifest with this run's latest update of each file applied."""
    cols = base.columns
    updates = run._stored("manifest_updates")
    if updates is None:
        return base
    latest = (updates.groupBy("meta_info_seq_id")
              .agg(F.max_by(F.struct(*[c for c in cols if c != "meta_info_seq_id"]), F.col("batch_no")).alias("u"))
              .select("meta_info_seq_id", "u.*"))
    return base.join(latest, "meta_info_seq_id", "left_anti").unionByName(latest.select(*cols))


def plan_rounds(pending: DataFrame, batch_size: int) -> DataFrame:
    """Round and batch per pending file.

    Within a root, files rank by (update_date, file id), NULL dates last;
    round k holds each root's k-th file, so a batch never holds two files of
    one root. Within a round, files are cut into batches of ``batch_size``
    oldest first. Kinds are planned separately.
    """
    per_root = Window.partitionBy("stmnt_type", "root_stmnt_id").orderBy(*m.queue_order())
    with_round = (pending.withColumn("root_stmnt_id", F.coalesce("orgnl_stmnt_id", "stmnt_id"))
                  .withColumn("round_no", F.row_number().over(per_root)))
    return (m.numbered(with_round, ("stmnt_type", "round_no"), "rank")
            .withColumn("batch_no", F.ceil(F.col("rank") / F.lit(batch_size)).cast("int")).drop("rank"))


def plan_batches(pending: DataFrame, kinds: Sequence[str], batch_size: int, start: int = 0) -> tuple[DataFrame, list[tuple[range, str]]]:
    """The pending files with their number ``batch`` in the run, from ``start`` + 1, and the batches and kind of each group.

    All batches of one kind come before those of the next, and within a kind round by round. The
    batches of a round share no family and form groups, numbered in ``group`` by their first
    batch. Only the distinct batches reach Spark's driver.
    """
    planned = stored(plan_rounds(pending, batch_size), "batches-planned")
    key = ["stmnt_type", "round_no", "batch_no"]
    found = sorted((kinds.index(r.stmnt_type), r.round_no, r.batch_no) for r in planned.select(*key).distinct().collect())
    most, steps, groups = max(1, BROADCAST_FILES // batch_size), [], []
    for n, (kind, round_no, batch_no) in enumerate(found, start + 1):
        if not steps or steps[-1][2:4] != (kinds[kind], round_no) or len(groups[-1][0]) == most:
            groups.append((range(n, n), kinds[kind]))
        groups[-1] = (range(groups[-1][0].start, n + 1), kinds[kind])
        steps.append((n, groups[-1][0].start, kinds[kind], round_no, batch_no))
    numbers = planned.sparkSession.createDataFrame(steps, "batch int, group int, stmnt_type string, round_no int, batch_no int")
    return planned.join(F.broadcast(numbers), key).drop("round_no", "batch_no"), groups


def _stored_by_group(plan: DataFrame, rows: DataFrame, inbox: str) -> DataFrame:
    """The planned files' rows, stored by group."""
    spark, path = plan.sparkSession, scratch_path(plan.sparkSession, "pending-rows")
    files = bounded_broadcast(plan.select(*FILE_COLUMNS, "group"), BROADCAST_FILES)
    matched = s.match_rows(files, rows, inbox)
    matched.write.partitionBy("group").parquet(path)
    return spark.read.schema(matched.schema).parquet(path)


def load_statements(kinds: Sequence[str], manifest: DataFrame, rows: DataFrame | RowReader, ledger: DataFrame,
                    master: DataFrame, ctx: RunContext, inbox: str, run: RunFolder,
                    batch_size: int, after_batch: Callable[[int], None] | None = None) -> LedgerState:
    """Runs the given kinds in order (new, then corrections, then deletions) until none is pending.

    Corrections run before any deletion whatever their arrival order. ``rows`` is a table of
    scanned rows, or a function that reads the rows of the files it is given.
    ``after_batch`` is called with the number of each batch once that is finished.
    """
    kinds, now = list(kinds), current_manifest(manifest, run)
    plan, groups = plan_batches(m.pending_files(now, kinds=kinds), kinds, batch_size, run.batch)
    family = a.file_roots(manifest).join(plan.select("root_stmnt_id").distinct(), "root_stmnt_id", "left_semi")
    state = LedgerState(ledger, run)
    state.families = FamilyLedger(plan.select("root_stmnt_id", F.col("group").alias("batch")),
                                  stored(family.select("meta_info_seq_id", "root_stmnt_id"), "family-files"))
    state.families.start(state.view() if run.finished else ledger)
    master = cf.known_keys(master)
    by_group = None if callable(rows) or not groups else _stored_by_group(plan, rows, inbox)
    for numbers, kind in groups:
        own = F.col("group") == numbers[0]
        files = plan.where(own).drop("group")
        if by_group is None:
            matched = snapshot(s.match_rows(bounded_broadcast(files.select(*FILE_COLUMNS), BROADCAST_FILES), rows(files), inbox))
        else:
            matched = by_group.where(own).drop("group")
        run_batches(numbers, files, matched, current_manifest(manifest, run), state, master, ctx, inbox,
                    amendments=kind in ("CB", "DB"), after_batch=after_batch)
    return state
