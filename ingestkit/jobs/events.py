"""Jobs over the statement event history: staged keys and manifest updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestkit.jobs.tables import BATCH_RUN, table
from ingestkit.operators import changes as ch
from ingestkit.operators import events as ev
from ingestkit.operators.totals import control_totals


def staged_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger keys the latest retiring run staged, as a distinct key set."""
    events = table(spark, tables_dir, "stmt_events")
    job = ev.latest_job(events, "job_id", F.col("prcs_stage") == "DMI")
    return ev.staged_keys(events, job)


def apply_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The manifest with the latest loading run's outcomes and control totals applied."""
    events = table(spark, tables_dir, "stmt_events")
    job = ev.latest_job(events, "job_id", F.col("prcs_stage") == "DPC")
    run = ev.of_job(events, job, "job_id").where(F.col("prcs_stage") != "DMI")
    outcomes = ch.one_outcome_per_file(run)
    loaded = outcomes.where(F.col("prcs_stage") == "DPC").select("meta_info_seq_id")
    ledger = table(spark, tables_dir, "stmt_ledger").join(loaded, "meta_info_seq_id", "left_semi")
    outcomes = outcomes.join(control_totals(ledger), "meta_info_seq_id", "left")
    return ch.apply_outcomes(table(spark, tables_dir, "stmt_files"), outcomes, BATCH_RUN).select(
        "meta_info_seq_id", "prcsng_status", "prcs_stage", "prcs_err_desc", "prcs_date", "update_date", "update_by",
        "total_rec_count", "total_amount", "total_vld_pan_rec_count", "total_vld_pan_amount", "upd_total_rec_count",
        "upd_total_amount", "upd_total_vld_pan_rec_count", "upd_total_vld_pan_amount")


def apply_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The manifest with the latest failing run's DPF events applied."""
    events = table(spark, tables_dir, "stmt_events")
    job = ev.latest_job(events, "job_id", F.col("prcs_stage") == "DPF")
    return ch.apply_failures(table(spark, tables_dir, "stmt_files"), ev.of_job(events, job, "job_id"),
                             BATCH_RUN).select("meta_info_seq_id", "prcsng_status", "prcs_stage", "prcs_err_desc",
                                               "prcs_date", "update_date", "update_by")


def delete_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger without rows a stopped run left for files still pending."""
    files = table(spark, tables_dir, "stmt_files").select(
        "meta_info_seq_id", F.lit(True).alias("_known"),
        ((F.col("prcsng_status") == "U") & (F.col("prcs_stage") == "FVC")).alias("_pending"))
    ledger = table(spark, tables_dir, "stmt_ledger")
    j = ledger.join(files, "meta_info_seq_id", "left")
    return ch.delete_rows(j, F.col("_known") & F.col("_pending")).select("meta_info_seq_id", "rsn", "status_flag")


def insert_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger plus the rows a new-statement load appends."""
    from ingestkit.jobs.runs import load_new_statements
    new = load_new_statements(spark, tables_dir)
    return ch.insert_rows(table(spark, tables_dir, "stmt_ledger"), new).select(
        "meta_info_seq_id", "rsn", "intrst_amount", "status_flag", "create_by")
