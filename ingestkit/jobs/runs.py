"""End-to-end statement runs over the input tables.

Each job runs the statement job on a fresh run folder under the session's
checkpoint folder, then reads back what the run wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestkit.jobs.tables import BATCH_RUN, BATCH_SIZE, STATEMENT_INBOX, table
from ingestkit.jobs.validation import ROW_COLUMNS
from ingestkit.operators import amend as a
from ingestkit.operators import manifest as m
from ingestkit.operators import repair as rp
from ingestkit.operators.totals import TOTAL_COLUMNS, control_totals
from ingestkit.plans.database import StatementDatabase, file_outcomes, run_backlog_on_database, waiting_files
from ingestkit.plans.inbox import load_statement_inbox
from ingestkit.plans.publish import PublishedBuckets, PublishedTables
from ingestkit.plans.statements import (LEDGER_SCHEMA, LedgerState, RunFolder, StatementBatch,
                                        current_manifest, load_statements)
from ingestkit.session import scratch_path

DRAIN_BATCH_SIZE = 500


def run_statements(spark: SparkSession, tables_dir: str, kinds, batch_size: int = BATCH_SIZE,
                   run: RunFolder | None = None) -> tuple[LedgerState, RunFolder]:
    run = run or RunFolder(spark, scratch_path(spark, "statement-run"))
    state = load_statements(kinds, table(spark, tables_dir, "stmt_files"),
                            table(spark, tables_dir, "stmt_rows").select(*ROW_COLUMNS),
                            table(spark, tables_dir, "stmt_ledger"), table(spark, tables_dir, "pan_master"),
                            BATCH_RUN, STATEMENT_INBOX, run, batch_size)
    return state, run


def load_new_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads every pending new statement, all or nothing per file; returns the appended ledger rows."""
    _, run = run_statements(spark, tables_dir, ("NB",))
    return run.read("ledger_appends", LEDGER_SCHEMA)


def _ledger_of_pending_roots(spark, tables_dir, state: LedgerState, kind: str) -> DataFrame:
    manifest = table(spark, tables_dir, "stmt_files")
    roots = m.pending_roots(m.pending_files(manifest, kinds=(kind,))).select("root_stmnt_id")
    files = a.file_roots(manifest).join(roots, "root_stmnt_id", "left_semi").select("meta_info_seq_id")
    return (state.view().join(files, "meta_info_seq_id", "left_semi")
            .select("meta_info_seq_id", "rsn", "pan", "intrst_amount", "valid_pan_flag", "status_flag"))


def apply_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies pending corrections round by round; returns the ledger of their families afterwards."""
    state, _ = run_statements(spark, tables_dir, ("CB",))
    return _ledger_of_pending_roots(spark, tables_dir, state, "CB")


def apply_deletions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies pending deletions to the ledger as it stands; returns the ledger of their families afterwards."""
    state, _ = run_statements(spark, tables_dir, ("DB",))
    return _ledger_of_pending_roots(spark, tables_dir, state, "DB")


def apply_amendment_rounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all pending corrections, then all deletions; reports each touched record's active version."""
    manifest = table(spark, tables_dir, "stmt_files")
    pending = m.pending_files(manifest, kinds=("CB", "DB"))
    b = StatementBatch(files=pending, rows=table(spark, tables_dir, "stmt_rows").select(*ROW_COLUMNS),
                       manifest=manifest, ledger=table(spark, tables_dir, "stmt_ledger"),
                       master=table(spark, tables_dir, "pan_master"), ctx=BATCH_RUN, inbox=STATEMENT_INBOX)
    records = b.conformed.select("root_stmnt_id", "rsn").where(F.col("rsn").isNotNull()).distinct()
    state, _ = run_statements(spark, tables_dir, ("CB", "DB"))
    active = (state.view().where(F.col("status_flag") == "A")
              .join(a.file_roots(manifest), "meta_info_seq_id", "inner")
              .groupBy("root_stmnt_id", "rsn")
              .agg(F.max("meta_info_seq_id").alias("active_meta_info_seq_id"),
                   F.count(F.lit(1)).alias("active_versions")))
    return (records.join(active, ["root_stmnt_id", "rsn"], "left")
            .select("root_stmnt_id", "rsn", "active_meta_info_seq_id",
                    F.coalesce("active_versions", F.lit(0)).cast("bigint").alias("active_versions")))


def _final_outcomes(spark, tables_dir, run: RunFolder, kinds) -> DataFrame:
    manifest = table(spark, tables_dir, "stmt_files")
    return (current_manifest(manifest, run)
            .join(m.pending_files(manifest, kinds=kinds).select("meta_info_seq_id"), "meta_info_seq_id",
                  "left_semi"))


def resume_interrupted_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reruns the new-statement load after a stop; each pending file's outcome and its ledger rows."""
    state, run = run_statements(spark, tables_dir, ("NB",))
    final = _final_outcomes(spark, tables_dir, run, ("NB",))
    rows = state.view().groupBy("meta_info_seq_id").agg(F.count(F.lit(1)).alias("ledger_rows"))
    return (final.join(rows, "meta_info_seq_id", "left")
            .select("meta_info_seq_id", "prcs_stage",
                    F.coalesce("ledger_rows", F.lit(0)).cast("bigint").alias("ledger_rows")))


def drain_statement_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Processes all pending statement work in batches of 500; each file's final state and totals."""
    state, run = run_statements(spark, tables_dir, ("NB", "CB", "DB"), batch_size=DRAIN_BATCH_SIZE)
    final = _final_outcomes(spark, tables_dir, run, ("NB", "CB", "DB"))
    totals = control_totals(state.view())
    out = final.select("meta_info_seq_id", "prcsng_status", "prcs_stage").join(totals, "meta_info_seq_id", "left")
    loaded = F.col("prcs_stage") == "DPC"
    return out.select("meta_info_seq_id", "prcsng_status", "prcs_stage",
                      *[F.when(loaded, F.col(c)).alias(c) for c in TOTAL_COLUMNS])


def ledger_snapshot_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Processes all pending statement work and publishes the ledger and manifest for the next run; returns that ledger."""
    state, run = run_statements(spark, tables_dir, ("NB", "CB", "DB"), batch_size=DRAIN_BATCH_SIZE)
    published = PublishedTables(spark, scratch_path(spark, "published"))
    published.publish(state.view(), current_manifest(table(spark, tables_dir, "stmt_files"), run))
    return published.ledger().select("root_stmnt_id", "meta_info_seq_id", "rsn", "fin_year_id", "pan", "intrst_amount",
                                     "valid_pan_flag", "status_flag", "create_date")


def process_statement_inbox(spark: SparkSession, tables_dir: str, inbox: str) -> DataFrame:
    """Loads all pending statements from the files in the folder ``inbox``; the ledger rows these files have afterwards."""
    manifest = table(spark, tables_dir, "stmt_files")
    state = load_statement_inbox(spark, inbox, manifest, table(spark, tables_dir, "stmt_ledger"), table(spark, tables_dir, "pan_master"),
                                 BATCH_RUN, RunFolder(spark, scratch_path(spark, "inbox-run")), DRAIN_BATCH_SIZE)
    return (state.view().join(m.pending_files(manifest).select("meta_info_seq_id"), "meta_info_seq_id", "left_semi")
            .drop("create_date", "create_by", "update_date", "update_by"))


def drain_database_backlog(spark: SparkSession, tables_dir: str, url: str, properties: dict[str, str]) -> DataFrame:
    """Processes all statement work pending in a database; what its tables say about these files afterwards."""
    database = StatementDatabase(spark, url, properties)
    waiting = waiting_files(database)
    run_backlog_on_database(database, table(spark, tables_dir, "stmt_rows").select(*ROW_COLUMNS), table(spark, tables_dir, "pan_master"), BATCH_RUN,
                            STATEMENT_INBOX, RunFolder(spark, scratch_path(spark, "database-run")), DRAIN_BATCH_SIZE)
    return file_outcomes(database, waiting, BATCH_RUN)


def repair_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Puts the ledger in order after faulty reruns; removed rows, changed flags and the manifest's new totals are stored beside it."""
    manifest, path = table(spark, tables_dir, "stmt_files"), scratch_path(spark, "repair")
    repair = rp.repair_ledger(table(spark, tables_dir, "stmt_ledger"), manifest, table(spark, tables_dir, "pan_master"))
    repair.removed.write.parquet(f"{path}/removed")
    repair.reflagged.write.parquet(f"{path}/reflagged")
    repair.ledger.write.parquet(f"{path}/ledger")
    rp.with_new_totals(manifest, repair.totals).write.parquet(f"{path}/manifest")
    return spark.read.parquet(f"{path}/ledger").select("meta_info_seq_id", "rsn", "pan", "intrst_amount", "valid_pan_flag", "status_flag", "create_date")


def family_totals(state: LedgerState) -> DataFrame:
    """Control totals of every file of the families that a finished run worked on, files of earlier runs included.

    Corrections and deletions change what such files still contribute, so their active records and
    amount before the run are given too.
    """
    before = control_totals(state.base.join(state.families.files, "meta_info_seq_id", "left_semi"))
    measures = ("upd_total_rec_count", "upd_total_amount")
    return (control_totals(state.families.finished())
            .join(before.select("meta_info_seq_id", *(F.col(c).alias(f"prev_{c}") for c in measures)), "meta_info_seq_id", "left")
            .withColumns({f"prev_{c}": F.coalesce(f"prev_{c}", F.lit(0)).cast("bigint") for c in measures}))


def refresh_family_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Processes all pending statement work; the totals of every file of its families afterwards."""
    state, _ = run_statements(spark, tables_dir, ("NB", "CB", "DB"), batch_size=DRAIN_BATCH_SIZE)
    return family_totals(state)


def publish_changed_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publishes the ledger, applies the pending deletions to it and publishes the buckets that they changed; each bucket's version and rows."""
    published = PublishedBuckets(spark, scratch_path(spark, "published-buckets"))
    published.publish(table(spark, tables_dir, "stmt_ledger"), table(spark, tables_dir, "stmt_files"))
    publish_deletions(published, table(spark, tables_dir, "stmt_rows").select(*ROW_COLUMNS), table(spark, tables_dir, "pan_master"))
    return published.ledger().groupBy("bucket", "version").agg(
        F.count("*").alias("ledger_rows"), F.count_if(F.col("status_flag") == "A").alias("active_rows"))


def publish_deletions(published: PublishedBuckets, rows: DataFrame, master: DataFrame) -> int:
    """Applies the deletions pending in the published manifest; the number of the new publication, 0 if nothing changed."""
    manifest, run = published.manifest(), RunFolder(published.spark, scratch_path(published.spark, "deletion-run"))
    state = load_statements(("DB",), manifest, rows, published.ledger(), master, BATCH_RUN, STATEMENT_INBOX, run, BATCH_SIZE)
    return published.publish(state.families.finished(), current_manifest(manifest, run), state.families.files)
