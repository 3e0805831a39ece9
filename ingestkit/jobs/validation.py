"""Jobs that match statement rows to their files and validate them.

Validation jobs cover every manifest file that rows belong to (any kind or
status), so their work grows with the whole row table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestkit.jobs.tables import STATEMENT_INBOX, table
from ingestkit.operators import manifest as m
from ingestkit.operators import quality as q
from ingestkit.operators import screen as s
from ingestkit.spec import STATEMENT_COLUMNS, STATEMENT_SPEC

FILE_COLUMNS = ("meta_info_seq_id", "dcrypt_file_name", "fin_year_id", "stmnt_type",
                "stmnt_id", "orgnl_stmnt_id")
ROW_COLUMNS = ("source_file", "line_no", *STATEMENT_COLUMNS, "bad_line")


def manifest_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "stmt_files").select(*FILE_COLUMNS)


def statement_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "stmt_rows").select(*ROW_COLUMNS)


def matched_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of every manifest file, with the file's manifest columns."""
    return s.match_rows(manifest_files(spark, tables_dir), statement_rows(spark, tables_dir),
                        STATEMENT_INBOX)


def readable_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return s.drop_unreadable_files(matched_rows(spark, tables_dir))


def with_source_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct source URI with the manifest-relative file name it stands for."""
    uris = table(spark, tables_dir, "stmt_rows").select("source_file").distinct()
    return s.with_source_path(uris, STATEMENT_INBOX)


def attach_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of pending new-statement files, plus one empty row per file without rows."""
    files = m.pending_files(table(spark, tables_dir, "stmt_files"), kinds=("NB",))
    rows = table(spark, tables_dir, "stmt_rows").select("source_file", "line_no", "rsn", "bad_line")
    out = s.attach_manifest(files.select("meta_info_seq_id", "dcrypt_file_name"), rows, STATEMENT_INBOX)
    return out.select("meta_info_seq_id", "dcrypt_file_name", "line_no", "rsn", "bad_line")


def drop_unreadable_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of pending new-statement files that exist and have no malformed line."""
    files = m.pending_files(table(spark, tables_dir, "stmt_files"), kinds=("NB",))
    rows = table(spark, tables_dir, "stmt_rows").select("source_file", "line_no", "bad_line")
    matched = s.match_rows(files.select("meta_info_seq_id", "dcrypt_file_name"), rows, STATEMENT_INBOX)
    return s.drop_unreadable_files(matched).select("meta_info_seq_id", "line_no")


def corrupt_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Malformed lines per manifest file, as code 12."""
    files = table(spark, tables_dir, "stmt_files").select("meta_info_seq_id", "dcrypt_file_name")
    rows = table(spark, tables_dir, "stmt_rows").select("source_file", "bad_line")
    return s.corrupt_counts(s.match_rows(files, rows, STATEMENT_INBOX))


def field_rule_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per broken field rule of every readable row."""
    return q.field_rule_violations(readable_rows(spark, tables_dir), STATEMENT_SPEC)


def flag_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows repeating another row's key within their file, per uniqueness check."""
    return q.flag_duplicates(readable_rows(spark, tables_dir), STATEMENT_SPEC)


def validated_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.validate_rows(readable_rows(spark, tables_dir), STATEMENT_SPEC)


def validate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every readable row with its ordered error codes and invalid flag."""
    return validated_rows(spark, tables_dir).select("meta_info_seq_id", "line_no", "codes", "invalid")


def explode_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per invalid row and code."""
    return q.explode_violations(validated_rows(spark, tables_dir))


def violation_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations per file and code."""
    return q.violation_counts(q.explode_violations(validated_rows(spark, tables_dir)))


def error_code_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files and rows breaking each rule, per financial year and code."""
    files = manifest_files(spark, tables_dir)
    matched = s.match_rows(files, statement_rows(spark, tables_dir), STATEMENT_INBOX)
    counts = s.corrupt_counts(matched).unionByName(
        q.violation_counts(q.explode_violations(
            q.validate_rows(s.drop_unreadable_files(matched), STATEMENT_SPEC))))
    return (counts.join(files.select("meta_info_seq_id", "fin_year_id"), "meta_info_seq_id")
            .groupBy("fin_year_id", "vldtn_id")
            .agg(F.count_distinct("meta_info_seq_id").alias("files"),
                 F.sum("rec_count").cast("bigint").alias("rec_count")))
