"""Corrections and deletions against the versioned ledger.

A logical record is ``(root, rsn)``. The ledger holds one row per loaded
version; a correction adds an active version and retires the others, a
deletion is stored inactive and retires every earlier version. Incoming
rows are checked against the history as it was before the run writes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ingestkit.spec import (AMENDMENT_CODE_ORDER, CODE_DELETE_MISMATCH, CODE_RECORD_INACTIVE,
                            CODE_RECORD_UNKNOWN, STAGE_RETIRE, RunContext)

# Ledger columns a deletion must repeat from the record's original version.
DELETE_COMPARE = ("fin_year_id", "name", "pan", "adhar_num", "mobile_no", "email_id",
                  "acnt_num", "acnt_type", "intrst_amount")


def file_roots(manifest: DataFrame) -> DataFrame:
    """File id to family root and kind."""
    return manifest.select("meta_info_seq_id",
                           F.coalesce("orgnl_stmnt_id", "stmnt_id").alias("root_stmnt_id"),
                           "stmnt_type")


def family_history(ledger: DataFrame, family: DataFrame) -> DataFrame:
    """Ledger versions (active or not) of the given family files, tagged with root and kind.

    ``family`` has ``meta_info_seq_id``, ``root_stmnt_id``, ``stmnt_type`` and
    optionally ``for_kind``. The family list is small next to the ledger, so
    the join is a broadcast when it fits and never shuffles the ledger otherwise
    more than once.
    """
    return ledger.join(family, "meta_info_seq_id", "inner")


def history_of_roots(ledger: DataFrame, manifest: DataFrame, roots: DataFrame) -> DataFrame:
    """Ledger rows whose file's root is one of ``roots`` (column ``root_stmnt_id``).

    Rows of files the manifest does not know are ignored.
    """
    tagged = ledger.join(file_roots(manifest), "meta_info_seq_id", "inner")
    return tagged.join(roots.select("root_stmnt_id").distinct(), "root_stmnt_id", "left_semi")


def record_summary(history: DataFrame, compare: Sequence[str] = DELETE_COMPARE) -> DataFrame:
    """Per record: version count, whether any is active, and its original (new-statement) version.

    A group-by with partial aggregation; the original's values travel as one
    struct chosen by ``min_by`` so no second join to the ledger is needed.
    """
    is_nb = F.col("stmnt_type") == "NB"
    return (history.groupBy("root_stmnt_id", "rsn")
            .agg(F.count(F.lit(1)).alias("versions"),
                 F.bool_or(F.col("status_flag") == "A").alias("any_active"),
                 F.min(F.when(is_nb, F.col("meta_info_seq_id"))).alias("original_meta_info_seq_id"),
                 F.min_by(F.struct(*compare),
                          F.when(is_nb, F.struct("meta_info_seq_id", "create_date"))).alias("original")))


def match_amendments(incoming: DataFrame, summary: DataFrame) -> DataFrame:
    """Each incoming row (with ``root_stmnt_id`` and typed ``rsn``) and its record's history.

    A record without versions gets ``versions = 0`` and ``any_active = false``.
    """
    joined = incoming.join(summary, ["root_stmnt_id", "rsn"], "left")
    return (joined.withColumn("versions", F.coalesce("versions", F.lit(0)).cast("bigint"))
            .withColumn("any_active", F.coalesce("any_active", F.lit(False))))


def _code_columns(matched: DataFrame, compare: Sequence[str]) -> dict[int, F.Column]:
    differs = F.lit(False)
    for c in compare:
        differs = differs | ~F.col(c).eqNullSafe(F.col(f"original.{c}"))
    return {
        CODE_DELETE_MISMATCH: (F.col("stmnt_type") == "DB") & F.col("original_meta_info_seq_id").isNotNull()
        & differs,
        CODE_RECORD_UNKNOWN: F.col("versions") == 0,
        CODE_RECORD_INACTIVE: (F.col("versions") > 0) & ~F.col("any_active"),
    }


def amendment_violations(matched: DataFrame, compare: Sequence[str] = DELETE_COMPARE) -> DataFrame:
    """One row per (incoming row, history code) with the code's place in the order 51, 49, 50.

    Codes are computed per row and numbered with ``posexplode``: no shuffle.
    """
    codes = _code_columns(matched, compare)
    arr = F.array_compact(F.array(*[F.when(codes[c], F.lit(c)) for c in AMENDMENT_CODE_ORDER]))
    return matched.select("meta_info_seq_id", "line_no",
                          F.posexplode(arr).alias("pos", "vldtn_id")).select(
        "meta_info_seq_id", "line_no", F.col("vldtn_id").cast("int").alias("vldtn_id"),
        (F.col("pos") + 1).cast("int").alias("rank_pos"))


def check_record_exists(matched: DataFrame) -> DataFrame:
    return matched.where(F.col("versions") == 0).select(
        "meta_info_seq_id", "line_no", F.lit(CODE_RECORD_UNKNOWN).alias("vldtn_id"))


def check_record_active(matched: DataFrame) -> DataFrame:
    return matched.where((F.col("versions") > 0) & ~F.col("any_active")).select(
        "meta_info_seq_id", "line_no", F.lit(CODE_RECORD_INACTIVE).alias("vldtn_id"))


def check_delete_matches(matched: DataFrame, compare: Sequence[str] = DELETE_COMPARE) -> DataFrame:
    code = _code_columns(matched, compare)[CODE_DELETE_MISMATCH]
    return matched.where(code).select("meta_info_seq_id", "line_no",
                                      F.lit(CODE_DELETE_MISMATCH).alias("vldtn_id"))


def superseded_versions(accepted: DataFrame, history: DataFrame, ctx: RunContext) -> DataFrame:
    """Retirement (DMI) events: each version of an accepted row's record held by another file.

    ``accepted`` has ``meta_info_seq_id``, ``root_stmnt_id`` and ``rsn``;
    ``history`` is the ledger before this run, tagged with roots.
    """
    a = accepted.select("meta_info_seq_id", "root_stmnt_id", "rsn").distinct()
    h = history.select(F.col("meta_info_seq_id").alias("target_table_meta_id"),
                       "root_stmnt_id", F.col("rsn").alias("target_table_rsn"))
    pairs = a.join(h, (a["root_stmnt_id"] == h["root_stmnt_id"]) & (a["rsn"] == h["target_table_rsn"]),
                   "inner").where(F.col("target_table_meta_id") != F.col("meta_info_seq_id"))
    now = ctx.now_col()
    return (pairs.select("meta_info_seq_id", "target_table_meta_id", "target_table_rsn").distinct()
            .select("meta_info_seq_id", "target_table_meta_id", "target_table_rsn",
                    F.lit(STAGE_RETIRE).alias("prcs_stage"), F.lit(ctx.job_id).alias("job_id"),
                    now.alias("create_date"), F.lit(ctx.user).alias("create_by"),
                    now.alias("update_date"), F.lit(ctx.user).alias("update_by")))


def newest_corrections(rows: DataFrame) -> DataFrame:
    """The newest CB file (``_newest``) of each original statement (``_statement``) among the accepted rows."""
    cb = rows.where((F.col("stmnt_type") == "CB") & F.col("orgnl_stmnt_id").isNotNull())
    return cb.groupBy(F.col("orgnl_stmnt_id").alias("_statement")).agg(F.max("meta_info_seq_id").alias("_newest"))


def flag_active_version(rows: DataFrame, newest: DataFrame | None = None) -> DataFrame:
    """``status_flag`` per accepted row: NB active; CB active only for the newest CB file of
    its original statement among the accepted rows; DB inactive.

    The newest file per statement comes from a group-by joined back, not a
    window, so one huge statement does not land in a single task. Rows that
    amend no statement are spread by their file instead of meeting in one task.
    ``newest`` is what ``newest_corrections`` gives, if that is stored already.
    """
    newest = newest_corrections(rows) if newest is None else newest
    spread = F.when(F.col("orgnl_stmnt_id").isNull(), F.col("meta_info_seq_id")).otherwise(F.lit(0))
    joined = (rows.withColumn("_spread", spread)
              .join(newest.withColumn("_none", F.lit(0)),
                    (F.col("orgnl_stmnt_id") == F.col("_statement")) & (F.col("_spread") == F.col("_none")), "left"))
    flag = (F.when(F.col("stmnt_type") == "NB", F.lit("A"))
            .when((F.col("stmnt_type") == "CB") & (F.col("meta_info_seq_id") == F.col("_newest")), F.lit("A"))
            .otherwise(F.lit("I")))
    return joined.withColumn("status_flag", flag).drop("_statement", "_newest", "_spread", "_none")
