"""Matching scanned rows to manifest files and setting aside unusable files.

Rows reach the library as a table with the reader's ``source_file`` URI, a
``line_no`` and a ``bad_line`` column that holds the raw text of a malformed
line. A file is *readable* when it produced rows and none is malformed;
anything else is set aside whole, never half-loaded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ingestkit.functions.paths import relative_name
from ingestkit.spec import STATEMENT_SPEC, RunContext


def with_source_path(rows: DataFrame, prefix: str, col: str = "file_name") -> DataFrame:
    """Adds the manifest-relative file name of each row's ``source_file``."""
    return rows.withColumn(col, relative_name(F.col("source_file"), prefix))


def match_rows(files: DataFrame, rows: DataFrame, prefix: str) -> DataFrame:
    """Rows of the given manifest files, each with its file's manifest columns.

    An inner equi-join on the decoded file name. The manifest side is the
    small one; Catalyst broadcasts it when its size allows and falls back to a
    shuffled join otherwise, so the large row table is never shuffled just to
    find its file.
    """
    named = with_source_path(rows, prefix)
    return named.join(files, named["file_name"] == files["dcrypt_file_name"], "inner").drop("file_name")


def files_with_rows(matched: DataFrame) -> DataFrame:
    """Distinct file ids that produced at least one row (partial aggregation per task)."""
    return matched.select("meta_info_seq_id").distinct()


def attach_manifest(files: DataFrame, rows: DataFrame, prefix: str) -> DataFrame:
    """Every row of the given files with its manifest entry; a file with no rows
    keeps one row with NULL row columns.

    Written as an inner join plus the files absent from it, because a hash join
    can broadcast only the non-preserved side of an outer join and the
    manifest is the small side.
    """
    matched = match_rows(files, rows, prefix)
    empty = (files.join(files_with_rows(matched), "meta_info_seq_id", "left_anti"))
    row_cols = [c for c in rows.columns if c not in files.columns]
    padded = empty.select(*files.columns, *[F.lit(None).cast(rows.schema[c].dataType).alias(c)
                                            for c in row_cols])
    return matched.unionByName(padded)


def corrupt_counts(matched: DataFrame, code: int = STATEMENT_SPEC.corrupt_code) -> DataFrame:
    """Malformed lines per file, reported under ``code``."""
    return (matched.where(F.col("bad_line").isNotNull())
            .groupBy("meta_info_seq_id")
            .agg(F.count(F.lit(1)).alias("rec_count"))
            .select("meta_info_seq_id", F.lit(code).cast("int").alias("vldtn_id"), "rec_count"))


def unreadable_files(matched: DataFrame) -> DataFrame:
    """Distinct ids of files with a malformed line."""
    return matched.where(F.col("bad_line").isNotNull()).select("meta_info_seq_id").distinct()


def drop_unreadable_files(matched: DataFrame, unreadable: DataFrame | None = None) -> DataFrame:
    """Rows of files with no malformed line. ``matched`` holds only real rows, so
    missing files are already absent; one malformed line drops its whole file.

    ``unreadable`` is what ``unreadable_files`` gives. If it is passed as a stored table, Spark
    sees that it is small and doesn't shuffle the rows.
    """
    return matched.join(unreadable_files(matched) if unreadable is None else unreadable, "meta_info_seq_id", "left_anti")


def drop_rejected_files(rows: DataFrame, errors: DataFrame) -> DataFrame:
    """All-or-nothing acceptance: rows of files with no error-log entry."""
    return rows.join(errors.select("meta_info_seq_id").distinct(), "meta_info_seq_id", "left_anti")


def error_log(parts: list[DataFrame], ctx: RunContext) -> DataFrame:
    """Distinct union of per-file (code, count) parts, stamped with the run.

    Each (file, code) comes from one part only: malformed-line counts,
    rule counts and history-check counts never share a code.
    """
    cols = ["meta_info_seq_id", "vldtn_id", "rec_count"]
    union = parts[0].select(*cols)
    for p in parts[1:]:
        union = union.unionByName(p.select(*cols))
    return (union.distinct()
            .withColumn("create_date", ctx.now_col())
            .withColumn("create_by", F.lit(ctx.user)))
