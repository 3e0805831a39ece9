"""Status events: the append-only record of what happened to each file in a run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ingestkit.spec import (EVENT_TTL, FEED_LOADED, FEED_MALFORMED, FEED_MISSING, MSG_FEED_MALFORMED,
                            MSG_NOT_FOUND, MSG_REJECTED, STAGE_FAILED, STAGE_REJECTED, RunContext)


def _stamp(df: DataFrame, ctx: RunContext) -> DataFrame:
    now = ctx.now_col()
    return df.withColumns({"create_date": now, "create_by": F.lit(ctx.user),
                           "update_date": now, "update_by": F.lit(ctx.user)})


def missing_file_events(pending: DataFrame, present: DataFrame, ctx: RunContext) -> DataFrame:
    """One DPF event per pending file that produced no rows (absent, empty or header-only).

    ``present`` holds the ids of files that produced rows.
    """
    missing = pending.join(present, "meta_info_seq_id", "left_anti")
    now = ctx.now_col()
    return missing.select(
        "meta_info_seq_id", F.col("dcrypt_file_name").alias("file_path"),
        F.lit(STAGE_FAILED).alias("prcs_stage"), F.lit(MSG_NOT_FOUND).alias("prcs_err_desc"),
        F.lit(EVENT_TTL).alias("ttl"), now.alias("create_date"), F.lit(ctx.user).alias("create_by"),
        now.alias("update_date"), F.lit(ctx.user).alias("update_by"), F.lit(ctx.job_id).alias("job_id"))


def rejected_file_events(errors: DataFrame, ctx: RunContext) -> DataFrame:
    """One DVF event per file in the error log, not one per code."""
    return errors.select("meta_info_seq_id").distinct().select(
        "meta_info_seq_id", F.lit(STAGE_REJECTED).alias("prcs_stage"),
        F.lit(MSG_REJECTED).alias("prcs_err_desc"), F.lit(EVENT_TTL).alias("ttl"),
        F.lit(ctx.job_id).alias("job_id"), ctx.now_col().alias("create_date"),
        F.lit(ctx.user).alias("create_by"))


def failure_events(affected: DataFrame, message: str, max_len: int, ctx: RunContext,
                   stage: str = STAGE_FAILED) -> DataFrame:
    """A failure event per affected statement file with the error text cut to ``max_len``."""
    now = ctx.now_col()
    return affected.select("meta_info_seq_id", "dcrypt_file_name").distinct().select(
        "meta_info_seq_id", F.col("dcrypt_file_name").alias("file_path"), F.lit(stage).alias("prcs_stage"),
        F.substring(F.lit(message), 1, max_len).alias("prcs_err_desc"), F.lit(EVENT_TTL).alias("ttl"),
        now.alias("create_date"), F.lit(ctx.user).alias("create_by"), now.alias("update_date"),
        F.lit(ctx.user).alias("update_by"), F.lit(ctx.job_id).alias("job_id"))


def _feed_event(files: DataFrame, status: int, desc, ctx: RunContext, td_counts=None) -> DataFrame:
    now = ctx.now_col()
    cols = [F.col("gstn_l2_seq_id"), F.col("file_path"), F.col("return_type").alias("file_type"),
            F.lit(status).alias("process_status"), F.lit(0).alias("nfs_counts")]
    if td_counts is not None:
        cols.append(td_counts.cast("bigint").alias("td_counts"))
    cols += [F.lit(desc).cast("string").alias("status_desc"), now.alias("created_date"),
             now.alias("updated_date"), F.lit(ctx.job_id).alias("spark_job_id")]
    return files.select(*cols)


def feed_missing_events(missing: DataFrame, ctx: RunContext) -> DataFrame:
    """A 2005 event per pending feed file that produced no rows."""
    return _feed_event(missing, FEED_MISSING, MSG_NOT_FOUND, ctx, td_counts=F.lit(0))


def corrupt_file_events(malformed: DataFrame, ctx: RunContext) -> DataFrame:
    """A 2008 event per pending feed file with a malformed line."""
    return _feed_event(malformed, FEED_MALFORMED, MSG_FEED_MALFORMED, ctx)


def loaded_file_events(loaded: DataFrame, ctx: RunContext) -> DataFrame:
    """One success event per loaded feed file with its row count (``rows``), no message."""
    return _feed_event(loaded, FEED_LOADED, None, ctx, td_counts=F.col("rows"))


def feed_failure_events(files: DataFrame, message: str, code: int, max_len: int,
                        ctx: RunContext) -> DataFrame:
    """A coded failure event per feed file being written, message cut to ``max_len``."""
    return _feed_event(files, code, None, ctx).withColumn(
        "status_desc", F.substring(F.lit(message), 1, max_len))


def of_job(events: DataFrame, job, job_col: str) -> DataFrame:
    """Events of one run; ``job`` is a job id or a one-row DataFrame holding it in ``job_col``
    (so a run picked from the data is applied by a broadcast semi-join, not collected)."""
    if isinstance(job, str):
        return events.where(F.col(job_col) == job)
    return events.join(F.broadcast(job.select(job_col)), job_col, "left_semi")


def worst_status(events: DataFrame, job) -> DataFrame:
    """One status per file for a run: the highest status and the largest count (0 if none)."""
    return (of_job(events, job, "spark_job_id")
            .groupBy("gstn_l2_seq_id")
            .agg(F.max("process_status").alias("process_status"),
                 F.coalesce(F.max("td_counts"), F.lit(0)).cast("bigint").alias("td_counts")))


def latest_feed_status(events: DataFrame) -> DataFrame:
    """Each feed file's latest event (by time, then status, then numeric job id) and its event count.

    ``max_by`` over a struct ordering reduces each file to one row inside
    partial aggregation, so a file with very many events costs no more
    than a few rows of shuffle.
    """
    order = F.struct("updated_date", "process_status",
                     F.col("spark_job_id").try_cast("decimal(38,0)").alias("job_num"))
    latest = F.max_by(F.struct("process_status", "status_desc", "spark_job_id", "updated_date"), order)
    return (events.groupBy("gstn_l2_seq_id")
            .agg(latest.alias("e"), F.count(F.lit(1)).alias("events"))
            .select("gstn_l2_seq_id", "e.process_status", "e.status_desc", "e.spark_job_id",
                    "e.updated_date", "events"))


def staged_keys(events: DataFrame, job, stage: str = "DMI",
                cols=("target_table_meta_id", "target_table_rsn")) -> DataFrame:
    """The distinct key set a run staged under ``stage``; stays a DataFrame, never collected."""
    return (of_job(events, job, "job_id").where(F.col("prcs_stage") == stage)
            .select(*cols).distinct())


def latest_job(events: DataFrame, job_col: str = "job_id", where=None) -> DataFrame:
    """One-row DataFrame with the numerically largest job id (as text) in ``events``."""
    e = events if where is None else events.where(where)
    return e.agg(F.max_by(F.col(job_col), F.col(job_col).try_cast("decimal(38,0)")).alias(job_col))
