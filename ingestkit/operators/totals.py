"""Control totals: what a loaded file contributes to the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOTAL_COLUMNS = ("total_rec_count", "total_amount", "total_vld_pan_rec_count", "total_vld_pan_amount",
                 "upd_total_rec_count", "upd_total_amount", "upd_total_vld_pan_rec_count",
                 "upd_total_vld_pan_amount")


def control_totals(ledger: DataFrame) -> DataFrame:
    """Eight measures per file in one aggregation: count and amount over all rows,
    master-matched rows, active rows, and active master-matched rows."""
    amt = F.col("intrst_amount")
    pan_ok = F.col("valid_pan_flag") == "Y"
    active = F.col("status_flag") == "A"

    def cond_sum(cond):
        return F.coalesce(F.sum(F.when(cond, amt)), F.lit(0)).cast("bigint")

    return ledger.groupBy("meta_info_seq_id").agg(
        F.count(F.lit(1)).alias("total_rec_count"),
        F.sum(amt).cast("bigint").alias("total_amount"),
        F.count_if(pan_ok).alias("total_vld_pan_rec_count"),
        cond_sum(pan_ok).alias("total_vld_pan_amount"),
        F.count_if(active).alias("upd_total_rec_count"),
        cond_sum(active).alias("upd_total_amount"),
        F.count_if(active & pan_ok).alias("upd_total_vld_pan_rec_count"),
        cond_sum(active & pan_ok).alias("upd_total_vld_pan_amount"),
    )
