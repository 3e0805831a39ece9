"""User SQL steps over the manifest and ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestkit.jobs.tables import table
from ingestkit.operators import manifest as m
from ingestkit.operators import sqlsteps as q

MANIFEST_COUNTS_SQL = ("SELECT sft_code, stmnt_type, prcsng_status, COUNT(*) AS files FROM manifest "
                       "GROUP BY sft_code, stmnt_type, prcsng_status")

# The batch query of the statement job: the oldest pending files of a kind and
# reporting code, as many as the batch size.
NEXT_BATCH_SQL = """
SELECT meta_info_seq_id, update_date,
       CAST(row_number() OVER (ORDER BY update_date ASC NULLS LAST, meta_info_seq_id) AS INT) AS rank_pos
FROM (
    SELECT meta_info_seq_id, update_date FROM stmt_files
    WHERE prcsng_status = 'U' AND prcs_stage = 'FVC' AND stmnt_type = :kind AND sft_code = :code
    ORDER BY update_date ASC NULLS LAST, meta_info_seq_id
    LIMIT :n
)
"""


def sql_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manifest file counts per code, kind and status, named manifest_counts."""
    return q.sql_view(spark, MANIFEST_COUNTS_SQL, "manifest_counts",
                      {"manifest": table(spark, tables_dir, "stmt_files")})


def sql_with_params(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The next 50 pending corrections, selected by a stored query with bound parameters."""
    return q.sql_with_params(spark, NEXT_BATCH_SQL, {"kind": "CB", "code": "SFT-016", "n": 50},
                             {"stmt_files": table(spark, tables_dir, "stmt_files")})


def key_set_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger rows of files in the families of pending corrections."""
    manifest = table(spark, tables_dir, "stmt_files")
    keys = m.statement_family(manifest, m.pending_roots(m.pending_files(manifest))).where(
        F.col("for_kind") == "CB")
    ledger = table(spark, tables_dir, "stmt_ledger").select("meta_info_seq_id", "rsn", "status_flag", "intrst_amount")
    return q.key_set_filter(ledger, keys, "meta_info_seq_id")
