"""Table changes computed as the table's next state.

Parquet folders cannot be updated in place, so each operator returns the
next version of a table as a DataFrame (to be written to a new location),
or, for the ledger, the small delta that a view applies at read time.
Updates are joins against a per-key change set, never one statement per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ingestkit.operators.totals import TOTAL_COLUMNS
from ingestkit.spec import STAGE_FAILED, STAGE_LOADED, STAGE_REJECTED, STATUS_ACCEPTED, STATUS_REJECTED, RunContext


def retire_versions(ledger: DataFrame, keys: DataFrame, file_col: str = "target_table_meta_id",
                    rsn_col: str = "target_table_rsn") -> DataFrame:
    """Soft delete: ``status_flag = 'I'`` for ledger rows whose (file, rsn) is a key.

    Row count and every other value are unchanged; applying the same keys
    twice gives the same table. Keys are reduced to distinct pairs so a
    repeated key cannot multiply rows.
    """
    k = (keys.select(F.col(file_col).alias("_k_file"), F.col(rsn_col).alias("_k_rsn")).distinct()
         .withColumn("_retire", F.lit(True)))
    joined = ledger.join(k, (ledger["meta_info_seq_id"] == k["_k_file"]) & (ledger["rsn"] == k["_k_rsn"]),
                         "left")
    return (joined.withColumn("status_flag", F.when(F.col("_retire"), F.lit("I")).otherwise(F.col("status_flag")))
            .drop("_k_file", "_k_rsn", "_retire").select(*ledger.columns))


def insert_rows(table: DataFrame, rows: DataFrame) -> DataFrame:
    """The table plus ``rows``; columns the new rows lack are NULL."""
    return table.unionByName(rows.select(*[c for c in rows.columns if c in table.columns]),
                             allowMissingColumns=True)


def delete_rows(table: DataFrame, condition: Column) -> DataFrame:
    """Rows for which ``condition`` is not true; a NULL (undecided) condition keeps the row."""
    return table.where(~F.coalesce(condition, F.lit(False)))


def delete_by_keys(table: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Rows whose key is not in ``keys`` (anti-join; a NULL key never matches)."""
    return table.join(keys.select(*on).distinct(), list(on), "left_anti")


def _priority() -> Column:
    """DPF over DVF over DPC when a file has several outcomes in one batch."""
    return (F.when(F.col("prcs_stage") == STAGE_FAILED, F.lit(3))
            .when(F.col("prcs_stage") == STAGE_REJECTED, F.lit(2))
            .when(F.col("prcs_stage") == STAGE_LOADED, F.lit(1)).otherwise(F.lit(0)))


def one_outcome_per_file(events: DataFrame) -> DataFrame:
    """Reduce a run's non-DMI events to one per file: latest batch, then DPF over DVF over DPC."""
    batch = F.col("batch_no") if "batch_no" in events.columns else F.lit(0)
    payload = [c for c in ("prcs_stage", "prcs_err_desc", *TOTAL_COLUMNS) if c in events.columns]
    return (events.where(F.col("prcs_stage") != "DMI")
            .groupBy("meta_info_seq_id")
            .agg(F.max_by(F.struct(*payload), F.struct(batch.alias("b"), _priority().alias("p"),
                                                      F.col("prcs_err_desc").alias("m"))).alias("e"))
            .select("meta_info_seq_id", "e.*"))


def apply_outcomes(manifest: DataFrame, outcomes: DataFrame, ctx: RunContext) -> DataFrame:
    """Update-from-join of the manifest with one outcome per file.

    A file with an outcome takes its stage and message (a NULL message
    overwrites), status R for DVF and A for DPC (unchanged for DPF), the run's
    time and user, and the eight totals for DPC (NULL otherwise). Every other
    row is unchanged, with NULL totals.
    """
    o = outcomes.select("meta_info_seq_id", F.col("prcs_stage").alias("_stage"),
                        F.col("prcs_err_desc").alias("_msg"),
                        *[F.col(c).alias(f"_{c}") for c in TOTAL_COLUMNS if c in outcomes.columns],
                        F.lit(True).alias("_hit"))
    j = manifest.join(o, "meta_info_seq_id", "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    now = ctx.now_col()
    status = (F.when(hit & (F.col("_stage") == STAGE_REJECTED), F.lit(STATUS_REJECTED))
              .when(hit & (F.col("_stage") == STAGE_LOADED), F.lit(STATUS_ACCEPTED))
              .otherwise(F.col("prcsng_status")))
    out = j.withColumns({
        "prcsng_status": status,
        "prcs_stage": F.when(hit, F.col("_stage")).otherwise(F.col("prcs_stage")),
        "prcs_err_desc": F.when(hit, F.col("_msg")).otherwise(F.col("prcs_err_desc")),
        "prcs_date": F.when(hit, now).otherwise(F.col("prcs_date")),
        "update_date": F.when(hit, now).otherwise(F.col("update_date")),
        "update_by": F.when(hit, F.lit(ctx.user)).otherwise(F.col("update_by")),
    })
    for c in TOTAL_COLUMNS:
        src = F.col(f"_{c}") if f"_{c}" in j.columns else F.lit(None)
        out = out.withColumn(c, F.when(hit & (F.col("_stage") == STAGE_LOADED), src).cast("bigint"))
    return out.select(*manifest.columns, *TOTAL_COLUMNS)


def apply_failures(manifest: DataFrame, failures: DataFrame, ctx: RunContext) -> DataFrame:
    """Copies stage and message of DPF failure events; status and totals stay.

    With several differing messages for a file, the largest is taken.
    """
    f = (failures.where(F.col("prcs_stage") == STAGE_FAILED).groupBy("meta_info_seq_id")
         .agg(F.max("prcs_err_desc").alias("_msg")).withColumn("_hit", F.lit(True)))
    j = manifest.join(f, "meta_info_seq_id", "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    now = ctx.now_col()
    return j.withColumns({
        "prcs_stage": F.when(hit, F.lit(STAGE_FAILED)).otherwise(F.col("prcs_stage")),
        "prcs_err_desc": F.when(hit, F.col("_msg")).otherwise(F.col("prcs_err_desc")),
        "prcs_date": F.when(hit, now).otherwise(F.col("prcs_date")),
        "update_date": F.when(hit, now).otherwise(F.col("update_date")),
        "update_by": F.when(hit, F.lit(ctx.user)).otherwise(F.col("update_by")),
    }).select(*manifest.columns)


def apply_feed_status(files: DataFrame, worst: DataFrame, ctx: RunContext | None = None) -> DataFrame:
    """Feed manifest with each outcome's status and count and its time: ``updated_date`` of ``worst``, or the run's."""
    when = ctx.now_col() if ctx else F.col("updated_date")
    w = worst.select("gstn_l2_seq_id", F.col("process_status").alias("_st"),
                     F.col("td_counts").alias("_td"), when.alias("_when"), F.lit(True).alias("_hit"))
    j = files.join(w, "gstn_l2_seq_id", "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    return j.withColumns({
        "process_status": F.when(hit, F.col("_st")).otherwise(F.col("process_status")),
        "td_counts": F.when(hit, F.col("_td")).otherwise(F.col("td_counts")),
        "updated_date": F.when(hit, F.col("_when")).otherwise(F.col("updated_date")),
    }).select(*files.columns)
