"""Jobs that run one step of the statement batch over every pending file.

All pending statement files (new, correction and deletion) form one batch,
checked against the ledger and master as given, before anything is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestkit.jobs.tables import BATCH_RUN, STATEMENT_INBOX, table
from ingestkit.jobs.validation import ROW_COLUMNS
from ingestkit.operators import amend as a
from ingestkit.operators import conform as cf
from ingestkit.operators import manifest as m
from ingestkit.operators import quality as q
from ingestkit.operators import screen as s
from ingestkit.operators.totals import control_totals as totals_of
from ingestkit.plans.statements import StatementBatch
from ingestkit.spec import STATEMENT_SPEC


def pending_batch(spark: SparkSession, tables_dir: str, kinds=("NB", "CB", "DB")) -> StatementBatch:
    manifest = table(spark, tables_dir, "stmt_files")
    return StatementBatch(files=m.pending_files(manifest, kinds=kinds),
                          rows=table(spark, tables_dir, "stmt_rows").select(*ROW_COLUMNS),
                          manifest=manifest, ledger=table(spark, tables_dir, "stmt_ledger"),
                          master=table(spark, tables_dir, "pan_master"), ctx=BATCH_RUN,
                          inbox=STATEMENT_INBOX)


def conform_to_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid rows of every readable manifest file, cast to the ledger's typed columns."""
    from ingestkit.jobs.validation import validated_rows
    valid = validated_rows(spark, tables_dir).where(~F.col("invalid"))
    return cf.conform_to_target(valid, STATEMENT_SPEC)


def flag_in_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid rows marked Y or N by whether their taxpayer id is in the master list."""
    rows = conform_to_target(spark, tables_dir).select("meta_info_seq_id", "line_no", "pan")
    return cf.flag_in_master(rows, cf.known_keys(table(spark, tables_dir, "pan_master")))


def error_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The error log of a batch of all pending files."""
    return pending_batch(spark, tables_dir).error_log


def drop_rejected_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of pending files with no error-log entry."""
    b = pending_batch(spark, tables_dir)
    return s.drop_rejected_files(b.validated, b.error_log).select("meta_info_seq_id", "line_no")


def flag_active_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active or inactive status of each accepted pending row."""
    b = pending_batch(spark, tables_dir)
    kept = s.drop_rejected_files(b.validated, b.error_log)
    return a.flag_active_version(kept).select("meta_info_seq_id", "line_no", "status_flag")


def missing_file_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """DPF events for pending files that are missing, empty or header-only."""
    return pending_batch(spark, tables_dir).missing_events


def rejected_file_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """DVF events for the files in the pending batch's error log."""
    return s_rejected(pending_batch(spark, tables_dir))


def s_rejected(b: StatementBatch) -> DataFrame:
    from ingestkit.operators.events import rejected_file_events as rejected
    return rejected(b.error_log, b.ctx)


def match_amendments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid row of a pending correction or deletion with its record's history."""
    b = pending_batch(spark, tables_dir, kinds=("CB", "DB"))
    return b.matched_amendments.select("meta_info_seq_id", "line_no", "root_stmnt_id", "rsn", "versions",
                                       "any_active", "original_meta_info_seq_id")


def check_record_exists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code 49: amendment rows naming a record with no loaded version."""
    return a.check_record_exists(pending_batch(spark, tables_dir, kinds=("CB", "DB")).matched_amendments)


def check_record_active(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code 50: amendment rows whose record has versions but none active."""
    return a.check_record_active(pending_batch(spark, tables_dir, kinds=("CB", "DB")).matched_amendments)


def check_delete_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code 51: deletion rows whose values differ from the record's original version."""
    return a.check_delete_matches(pending_batch(spark, tables_dir, kinds=("CB", "DB")).matched_amendments)


def amendment_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History-check codes of pending amendment rows, numbered in the order 51, 49, 50."""
    return pending_batch(spark, tables_dir, kinds=("CB", "DB")).amendment_violations


def superseded_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """DMI events for the versions accepted corrections and deletions replace."""
    return pending_batch(spark, tables_dir, kinds=("CB", "DB")).retirements


def retire_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger with the versions replaced by accepted amendments set inactive."""
    from ingestkit.operators.changes import retire_versions as retire
    keys = superseded_versions(spark, tables_dir)
    ledger = table(spark, tables_dir, "stmt_ledger")
    return retire(ledger, keys).select("meta_info_seq_id", "rsn", "intrst_amount", "valid_pan_flag",
                                       "status_flag")


def family_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger versions of the families pending corrections and deletions touch."""
    manifest = table(spark, tables_dir, "stmt_files")
    family = m.statement_family(manifest, m.pending_roots(m.pending_files(manifest)))
    family = family.where(F.col("for_kind").isin("CB", "DB"))
    ledger = table(spark, tables_dir, "stmt_ledger").select("meta_info_seq_id", "rsn", "status_flag",
                                                            "intrst_amount")
    return a.family_history(ledger, family).select("for_kind", "meta_info_seq_id", "rsn", "root_stmnt_id",
                                                   "stmnt_type", "status_flag", "intrst_amount")


def control_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight control totals of every file in the ledger."""
    return totals_of(table(spark, tables_dir, "stmt_ledger"))
