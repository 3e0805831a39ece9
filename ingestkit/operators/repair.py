"""Putting a ledger in order after faulty reruns."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ingestkit.operators.conform import flag_in_master, known_keys
from ingestkit.operators.totals import TOTAL_COLUMNS, control_totals
from ingestkit.session import snapshot
from ingestkit.spec import STATUS_ACCEPTED

NOT_ACCEPTED, COPY = "file not accepted", "copy of a version"


class LedgerRepair(NamedTuple):
    """The repaired ledger, the rows taken out of it with their ``reason``, the rows whose master flag
    changed with the ``old_flag``, and new control totals of the accepted files that any of this touched."""

    ledger: DataFrame
    removed: DataFrame
    reflagged: DataFrame
    totals: DataFrame


def repair_ledger(ledger: DataFrame, manifest: DataFrame, master: DataFrame) -> LedgerRepair:
    """Removes rows of files that aren't accepted, renews the master flags and leaves one copy per version.

    Rows of files that the manifest lacks stay. Copies agree in every column but ``create_date`` and
    ``update_date``; the earliest one stays. Every row of ``ledger`` is in the repaired ledger or in
    ``removed``, and repairing the result again changes nothing.
    """
    columns = ledger.columns
    status = manifest.select("meta_info_seq_id", F.col("prcsng_status").alias("_status"))
    renewed = flag_in_master(ledger.withColumn("old_flag", F.col("valid_pan_flag")), known_keys(master))
    version = [*(c for c in columns if c not in ("create_date", "update_date")), "_refused"]
    same = Window.partitionBy(*version)
    # Dealt anew, or copies would be sought where the master join left the rows: all with one placeholder id in one task.
    marked = (renewed.join(status, "meta_info_seq_id", "left")
              .withColumn("_refused", F.coalesce(F.col("_status") != STATUS_ACCEPTED, F.lit(False)))
              .repartition(*version)
              .withColumn("_copy", F.row_number().over(same.orderBy("create_date", "update_date", "old_flag"))))
    reason = F.when(F.col("_refused"), NOT_ACCEPTED).when(F.col("_copy") > 1, COPY)
    marked = snapshot(marked.select(*columns, "old_flag", "_status", reason.alias("reason")))

    kept = marked.where("reason IS NULL")
    reflagged = kept.where(~F.col("old_flag").eqNullSafe(F.col("valid_pan_flag")))
    touched = marked.where((F.col("_status") == STATUS_ACCEPTED) & (F.col("reason").isNotNull() | ~F.col("old_flag").eqNullSafe(F.col("valid_pan_flag"))))
    totals = control_totals(kept.join(touched.select("meta_info_seq_id").distinct(), "meta_info_seq_id", "left_semi"))
    taken = marked.where("reason IS NOT NULL").withColumn("valid_pan_flag", F.col("old_flag"))
    return LedgerRepair(kept.select(columns), taken.select(*columns, "reason"), reflagged.select(*columns, "old_flag"), totals)


def with_new_totals(manifest: DataFrame, totals: DataFrame) -> DataFrame:
    """The manifest with these control totals; those of other files stay, or are NULL where it had none."""
    new = totals.select("meta_info_seq_id", F.struct(*TOTAL_COLUMNS).alias("_new"))
    own = {c: F.when(F.col("_new").isNotNull(), F.col(f"_new.{c}")).otherwise(F.col(c) if c in manifest.columns else F.lit(None)) for c in TOTAL_COLUMNS}
    return manifest.join(new, "meta_info_seq_id", "left").withColumns(own).drop("_new")
