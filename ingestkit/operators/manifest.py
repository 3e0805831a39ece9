"""Selecting and ordering the work a manifest describes.

The statement manifest has one row per uploaded file; a file is pending while
its status is ``U`` and its stage ``FVC``. Corrections and deletions point at
the statement they amend, so a file's *root* is
``coalesce(orgnl_stmnt_id, stmnt_id)`` and a *family* is every file of a root.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ingestkit.session import stored
from ingestkit.spec import (STAGE_PENDING, STATEMENT_KINDS, STATEMENT_SFT_CODE, STATUS_PENDING,
                            FEED_PENDING)

PENDING_COLUMNS = ("meta_info_seq_id", "stmnt_id", "orgnl_stmnt_id", "stmnt_type", "fin_year_id",
                   "dcrypt_file_name", "update_date")


def root_of(df: DataFrame) -> F.Column:
    return F.coalesce(df["orgnl_stmnt_id"], df["stmnt_id"])


def pending_files(manifest: DataFrame, kinds: Sequence[str] = STATEMENT_KINDS,
                  sft_code: str = STATEMENT_SFT_CODE) -> DataFrame:
    """Manifest rows waiting to be processed: status U, stage FVC, the code and one of ``kinds``.

    Plain equality filters, so Parquet and JDBC scans receive them as pushed filters.
    """
    return (manifest
            .where((F.col("prcsng_status") == STATUS_PENDING) & (F.col("prcs_stage") == STAGE_PENDING)
                   & (F.col("sft_code") == sft_code) & F.col("stmnt_type").isin(list(kinds)))
            .select(*PENDING_COLUMNS))


def pending_roots(pending: DataFrame) -> DataFrame:
    """Distinct (kind, root) pairs with pending work."""
    return pending.select("stmnt_type", root_of(pending).alias("root_stmnt_id")).distinct()


def statement_family(manifest: DataFrame, roots: DataFrame,
                     sft_code: str = STATEMENT_SFT_CODE) -> DataFrame:
    """Every manifest file of the given roots, whatever its status.

    ``roots`` has ``stmnt_type`` (the kind the root is pending for) and
    ``root_stmnt_id``. A file belongs to root r when its ``orgnl_stmnt_id`` or
    its ``stmnt_id`` is r; the OR is split into two equi-joins so neither side
    needs a nested-loop join.
    """
    files = manifest.where(F.col("sft_code") == sft_code).select(
        "meta_info_seq_id", "stmnt_id", "orgnl_stmnt_id", "stmnt_type")
    r = roots.select(F.col("stmnt_type").alias("for_kind"), "root_stmnt_id")
    by_original = files.join(r, files["orgnl_stmnt_id"] == r["root_stmnt_id"], "inner")
    by_own = files.join(r, files["stmnt_id"] == r["root_stmnt_id"], "inner")
    cols = ["for_kind", "meta_info_seq_id", "root_stmnt_id", "stmnt_type"]
    return by_original.select(*cols).unionByName(by_own.select(*cols)).distinct()


def backlog_summary(pending: DataFrame, batch_size: int) -> DataFrame:
    """Pending files and the number of batches of ``batch_size`` they need, per kind."""
    return (pending.groupBy("stmnt_type").agg(F.count(F.lit(1)).alias("pending_files"))
            .withColumn("batches", F.ceil(F.col("pending_files") / F.lit(batch_size)).cast("bigint")))


def queue_order() -> list[Column]:
    """Least recently updated files first, undated ones last."""
    return [F.col("update_date").asc_nulls_last(), F.col("meta_info_seq_id").asc()]


def numbered(files: DataFrame, groups: Sequence[str], name: str, order: Sequence[Column] | None = None) -> DataFrame:
    """Adds the place (from 1) of each file in its group's queue, by ``order`` or else by ``queue_order``.

    Files are sorted across tasks, and each task's places follow those of the
    tasks before it, so no task has to hold a whole group.
    """
    order = order or queue_order()
    placed = stored(files.repartitionByRange(*groups, *order).sortWithinPartitions(*groups, *order)
                    .withColumn("_task", F.spark_partition_id()).withColumn("_at", F.monotonically_increasing_id()), "queue")
    before = Window.partitionBy(*groups).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy(*groups, "_task").agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
              .withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n"))
    return (placed.join(F.broadcast(starts), [*groups, "_task"])
            .withColumn(name, (F.col("_at") - F.col("_first") + F.col("_before") + 1).cast("int"))
            .drop("_task", "_at", "_first", "_before"))


def oldest_pending(pending: DataFrame, n: int) -> DataFrame:
    """The ``n`` least recently updated pending files of each kind (NULL dates last)."""
    queue = Window.partitionBy("stmnt_type").orderBy(*queue_order())  # each task passes on its first n files only
    return (pending.withColumn("rank_pos", F.row_number().over(queue)).where(F.col("rank_pos") <= n)
            .select("stmnt_type", "meta_info_seq_id", "update_date", F.col("rank_pos").cast("int").alias("rank_pos")))


def assign_batches(pending: DataFrame, n: int) -> DataFrame:
    """A batch number for every pending file, oldest first, ``n`` files per batch and kind.

    Computed once over the manifest, so successive batches never overlap or
    skip a file even when earlier batches fail.
    """
    return numbered(pending, ["stmnt_type"], "rank").select(
        "stmnt_type", "meta_info_seq_id", F.ceil(F.col("rank") / F.lit(n)).cast("int").alias("batch_no"))


def join_manifest_levels(requests: DataFrame, files: DataFrame) -> DataFrame:
    """Each feed file with its request's feed type and date; files of unknown requests drop out."""
    r = requests.select("gstn_l1_seq_id", "return_type", "req_date")
    return files.join(r, "gstn_l1_seq_id", "inner").select(
        "gstn_l2_seq_id", "gstn_l1_seq_id", "return_type", "req_date", "file_path",
        "process_status", "td_counts", "updated_date")


def pending_feed_files(requests: DataFrame, files: DataFrame, return_type: str | Sequence[str],
                       on_date=None) -> DataFrame:
    """Pending files (status 2) of one or more feed types, and of one request date when given.

    A NULL request date never equals a given date.
    """
    types = [return_type] if isinstance(return_type, str) else list(return_type)
    r = requests.where(F.col("return_type").isin(types))
    if on_date is not None:
        r = r.where(F.col("req_date") == F.lit(on_date))
    f = files.where(F.col("process_status") == FEED_PENDING)
    return (f.join(r.select("gstn_l1_seq_id", "return_type"), "gstn_l1_seq_id", "inner")
            .select("gstn_l2_seq_id", "gstn_l1_seq_id", "return_type", "file_path", "updated_date"))
