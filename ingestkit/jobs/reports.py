"""Reconciliation and monitoring reports over the whole ledger, manifest and raw feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ingestkit.jobs.batch import error_log
from ingestkit.jobs.tables import BATCH_RUN, table
from ingestkit.operators import reports as r
from ingestkit.operators.manifest import pending_feed_files
from ingestkit.plans.feeds import feed_batch


def record_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every loaded record's versions, active versions, files, latest file and deletion."""
    return r.record_version_history(table(spark, tables_dir, "stmt_ledger"), table(spark, tables_dir, "stmt_files"))


def find_double_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records loaded more than once into the ledger."""
    return r.find_double_loads(table(spark, tables_dir, "stmt_ledger"))


def approx_distinct_pans_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct taxpayer ids with active records per year."""
    return r.approx_distinct_pans_per_year(table(spark, tables_dir, "stmt_ledger"))


def approx_interest_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated interest quantiles of active records per year."""
    return r.approx_interest_quantiles(table(spark, tables_dir, "stmt_ledger"))


def top_reported_pans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 taxpayer ids on the most active records."""
    return r.top_reported_pans(table(spark, tables_dir, "stmt_ledger"), table(spark, tables_dir, "pan_master"))


def feed_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw registration and return feed quality before loading."""
    reg = r.feed_quality(table(spark, tables_dir, "gst_registrations_raw"), "GSTNDT",
                         ["reg_start_dt", "reg_end_dt"], [])
    amounts = ["b2b_taxable", "b2c_l_taxable", "b2c_s_taxable", "exp_taxable", "sez_taxable", "de_taxable",
               "nil_taxable", "ngst_taxable", "tot_tax_tover", "tot_tover", "rcm_taxable"]
    r1 = r.feed_quality(table(spark, tables_dir, "gst_r1_raw"), "FILDTLR1", ["filing_dt", "rtn_prd"], amounts)
    return reg.unionByName(r1)


def manifest_ledger_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files whose manifest state disagrees with the ledger."""
    return r.manifest_ledger_mismatches(table(spark, tables_dir, "stmt_files"), table(spark, tables_dir, "stmt_ledger"))


def statement_family_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each original statement with its amendments: files, loaded files, records, active totals."""
    return r.statement_family_totals(table(spark, tables_dir, "stmt_files"), table(spark, tables_dir, "stmt_ledger"))


def taxpayer_interest_statement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each known taxpayer's interest per year over all accepted statements."""
    return r.taxpayer_interest_statement(table(spark, tables_dir, "stmt_ledger"), table(spark, tables_dir, "stmt_files"),
                                         table(spark, tables_dir, "pan_master"))


def correction_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each loaded correction changed, field by field."""
    return r.correction_changes(table(spark, tables_dir, "stmt_ledger"), table(spark, tables_dir, "stmt_files"))


def rejected_file_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected files of a batch of all pending files, per reporting code and kind, with their errors by frequency."""
    return r.rejected_file_summary(error_log(spark, tables_dir), table(spark, tables_dir, "stmt_files"))


def ledger_validity_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The period in which each record version of the ledger was in force."""
    return r.ledger_validity_periods(table(spark, tables_dir, "stmt_ledger"), table(spark, tables_dir, "stmt_files"))


def taxpayer_turnover_and_interest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each known taxpayer's turnover, from the tax returns in pending feed files, beside their reported interest."""
    pending = pending_feed_files(table(spark, tables_dir, "feed_requests"), table(spark, tables_dir, "feed_files"), "FILDTLR1")
    returns = feed_batch("FILDTLR1", pending, table(spark, tables_dir, "gst_r1_raw"), BATCH_RUN).loaded_rows
    return r.taxpayer_turnover_and_interest(returns, taxpayer_interest_statement(spark, tables_dir), table(spark, tables_dir, "pan_master"))
