"""Reconciliation and monitoring reports over the ledger, manifest and raw feeds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ingestkit.functions.casts import parse_decimal, parse_iso_date
from ingestkit.operators.amend import DELETE_COMPARE, file_roots
from ingestkit.session import snapshot


def record_version_history(ledger: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per record (root, rsn): versions, active versions, files, latest file, and whether deleted."""
    tagged = ledger.select("meta_info_seq_id", "rsn", "status_flag").join(file_roots(manifest),
                                                                          "meta_info_seq_id", "inner")
    return tagged.groupBy("root_stmnt_id", "rsn").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_if(F.col("status_flag") == "A").alias("active_versions"),
        F.count_distinct("meta_info_seq_id").alias("files"),
        F.max("meta_info_seq_id").alias("latest_meta_info_seq_id"),
        F.coalesce(F.bool_or(F.col("stmnt_type") == "DB"), F.lit(False)).alias("deleted"))


def find_double_loads(ledger: DataFrame) -> DataFrame:
    """(file, rsn) groups loaded more than once, with first/last load time and whether copies agree.

    Copies agree when each other column has one distinct value in the group,
    NULL counted as a value; checked with per-column min/max and null
    counts, so no group is ever collected.
    """
    others = [c for c in ledger.columns if c not in ("meta_info_seq_id", "rsn", "create_date", "update_date")]
    aggs = [F.count(F.lit(1)).alias("copies"), F.min("create_date").alias("first_create_date"),
            F.max("create_date").alias("last_create_date")]
    same = F.lit(True)
    for c in others:
        nulls, vmin, vmax = f"_n_{c}", f"_lo_{c}", f"_hi_{c}"
        aggs += [F.count_if(F.col(c).isNull()).alias(nulls), F.min(c).alias(vmin), F.max(c).alias(vmax)]
        all_null = F.col(nulls) == F.col("copies")
        none_null_one_value = (F.col(nulls) == 0) & (F.col(vmin) == F.col(vmax))
        same = same & (all_null | none_null_one_value)
    grouped = ledger.groupBy("meta_info_seq_id", "rsn").agg(*aggs).where(F.col("copies") > 1)
    return grouped.select("meta_info_seq_id", "rsn", "copies", "first_create_date", "last_create_date",
                          same.alias("same_values"))


def approx_distinct_pans_per_year(ledger: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct taxpayer ids of active records per year."""
    return (ledger.where(F.col("status_flag") == "A").groupBy("fin_year_id")
            .agg(F.approx_count_distinct("pan", rsd).cast("double").alias("distinct_pans")))


def approx_interest_quantiles(ledger: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile interest of active records per year (Greenwald-Khanna sketch)."""
    q = F.percentile_approx("intrst_amount", [0.5, 0.9, 0.99], accuracy)
    return (ledger.where((F.col("status_flag") == "A") & F.col("intrst_amount").isNotNull())
            .groupBy("fin_year_id").agg(q.alias("q"))
            .select("fin_year_id", F.col("q")[0].cast("double").alias("p50"),
                    F.col("q")[1].cast("double").alias("p90"), F.col("q")[2].cast("double").alias("p99")))


def top_reported_pans(ledger: DataFrame, master: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` taxpayer ids on the most active records, ties by id, and whether each is known.

    Counts aggregate partially per task before the shuffle, so a placeholder
    id on a third of all rows costs one counter per task. The top-n is a
    global sort with a limit, which Spark runs as a per-partition top-n.
    """
    counts = (ledger.where((F.col("status_flag") == "A") & F.col("pan").isNotNull())
              .groupBy("pan").agg(F.count(F.lit(1)).alias("records")))
    top = counts.orderBy(F.col("records").desc(), F.col("pan").asc()).limit(n)
    known = master.select("pan").distinct().withColumn("in_master", F.lit(True))
    ranked = top.join(F.broadcast(known.join(top.select("pan"), "pan", "left_semi")), "pan", "left")
    w = Window.orderBy(F.col("records").desc(), F.col("pan").asc())
    return ranked.select(F.row_number().over(w).cast("int").alias("rank_pos"), "pan", "records",
                         F.coalesce("in_master", F.lit(False)).alias("in_master"))


def feed_quality(raw: DataFrame, feed: str, date_cols, amount_cols) -> DataFrame:
    """Rows, malformed lines, and date or amount values that will load as NULL, for one raw feed."""
    def lost(cols, rule):
        if not cols:
            return F.lit(0).cast("bigint")
        return sum((F.count_if(F.col(c).isNotNull() & rule(F.col(c)).isNull()) for c in cols), F.lit(0)).cast("bigint")
    return raw.agg(F.count(F.lit(1)).alias("row_count"),
                   F.count_if(F.col("bad_line").isNotNull()).alias("malformed"),
                   lost(date_cols, parse_iso_date).alias("lost_dates"),
                   lost(amount_cols, parse_decimal).alias("lost_amounts")).select(
        F.lit(feed).alias("feed"), "row_count", "malformed", "lost_dates", "lost_amounts")


def manifest_ledger_mismatches(manifest: DataFrame, ledger: DataFrame) -> DataFrame:
    """Files whose manifest state disagrees with the ledger, and ledger files the manifest lacks."""
    rows = ledger.groupBy("meta_info_seq_id").agg(F.count(F.lit(1)).alias("ledger_rows"))
    files = manifest.select("meta_info_seq_id", "prcsng_status", "prcs_stage", F.lit(True).alias("_known"))
    j = files.join(rows, "meta_info_seq_id", "full_outer")
    n = F.coalesce("ledger_rows", F.lit(0))
    accepted = F.coalesce(F.col("prcsng_status") == "A", F.lit(False))
    problem = (F.when(F.col("_known").isNull(), F.lit("unknown_file"))
               .when(accepted & (n == 0), F.lit("accepted_without_rows"))
               .when(~accepted & (n > 0), F.lit("rows_without_acceptance")))
    return (j.withColumn("problem", problem).where(F.col("problem").isNotNull())
            .select("meta_info_seq_id", "prcsng_status", "prcs_stage", n.cast("bigint").alias("ledger_rows"),
                    "problem"))


def statement_family_totals(manifest: DataFrame, ledger: DataFrame, sft_code: str = "SFT-016") -> DataFrame:
    """Per original statement: files, loaded files, distinct records, active records and their amount."""
    files = file_roots(manifest.where(F.col("sft_code") == sft_code)).select("meta_info_seq_id", "root_stmnt_id")
    per_file = (ledger.groupBy("meta_info_seq_id")
                .agg(F.count_if(F.col("status_flag") == "A").alias("active_records"),
                     F.sum(F.when(F.col("status_flag") == "A", F.col("intrst_amount"))).alias("active_amount"),
                     F.lit(True).alias("loaded")))
    rsns = ledger.select("meta_info_seq_id", "rsn").distinct().join(files, "meta_info_seq_id", "inner") \
        .groupBy("root_stmnt_id").agg(F.count_distinct("rsn").alias("records"))
    fam = (files.join(per_file, "meta_info_seq_id", "left").groupBy("root_stmnt_id")
           .agg(F.count(F.lit(1)).alias("files"), F.count_if(F.col("loaded")).alias("loaded_files"),
                F.coalesce(F.sum("active_records"), F.lit(0)).cast("bigint").alias("active_records"),
                F.coalesce(F.sum("active_amount"), F.lit(0)).cast("bigint").alias("active_amount")))
    return (fam.join(rsns, "root_stmnt_id", "left")
            .select("root_stmnt_id", "files", "loaded_files",
                    F.coalesce("records", F.lit(0)).cast("bigint").alias("records"), "active_records",
                    "active_amount"))


def taxpayer_interest_statement(ledger: DataFrame, manifest: DataFrame, master: DataFrame) -> DataFrame:
    """Interest reported per known taxpayer and year: active rows of accepted files, double loads counted once."""
    accepted = manifest.where(F.col("prcsng_status") == "A")
    rows = (ledger.where(F.col("status_flag") == "A")
            .select("meta_info_seq_id", "rsn", "pan", "fin_year_id", "acnt_type", "acnt_num", "intrst_amount")
            .join(master.select("pan").distinct(), "pan", "left_semi").distinct()
            .join(file_roots(accepted), "meta_info_seq_id"))
    return rows.groupBy("pan", "fin_year_id").agg(
        F.count("*").alias("records"), F.count_distinct("root_stmnt_id").alias("statements"),
        F.count_distinct("acnt_num").alias("accounts"),
        F.coalesce(F.sum("intrst_amount"), F.lit(0)).cast("bigint").alias("interest_total"))


def correction_changes(ledger: DataFrame, manifest: DataFrame, fields: Sequence[str] = DELETE_COMPARE) -> DataFrame:
    """What each loaded correction changed in its record: one row per field, with its old and new value.

    A correction is compared with the version loaded just before it. Copies of a
    version within one file count once; a record whose copies disagree is left out,
    because it has no single old or new value.
    """
    files = file_roots(manifest.where((F.col("prcsng_status") == "A") & F.col("stmnt_type").isin("NB", "CB")))
    values = F.struct(*fields)
    versions = (ledger.join(files, "meta_info_seq_id").groupBy("root_stmnt_id", "rsn", "meta_info_seq_id", "stmnt_type")
                .agg(F.min("create_date").alias("loaded"), F.min(values).alias("new"), F.max(values).alias("other")))
    record = Window.partitionBy("root_stmnt_id", "rsn")
    in_order = record.orderBy("loaded", "meta_info_seq_id")
    compared = (versions.withColumn("clear", F.bool_and(F.col("new").eqNullSafe(F.col("other"))).over(record))
                .withColumn("old", F.lag("new").over(in_order))
                .withColumn("replaced_meta_info_seq_id", F.lag("meta_info_seq_id").over(in_order))
                .where(F.col("clear") & (F.col("stmnt_type") == "CB") & F.col("replaced_meta_info_seq_id").isNotNull()))
    changes = F.array_compact(F.array(*(
        F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.struct(
            F.lit(c).alias("field"), F.col(f"old.{c}").cast("string").alias("old_value"),
            F.col(f"new.{c}").cast("string").alias("new_value"))) for c in fields)))
    return compared.withColumn("change", F.explode(changes)).select(
        "root_stmnt_id", "rsn", "meta_info_seq_id", "change.field", "replaced_meta_info_seq_id",
        "change.old_value", "change.new_value")


def rejected_file_summary(errors: DataFrame, manifest: DataFrame) -> DataFrame:
    """Rejected files per reporting code and kind, with each error code's files, rows and rank by rows.

    ``errors`` is the error log of one run: a row per file and error code.
    """
    group = ["sft_code", "stmnt_type"]
    found = snapshot(errors.join(manifest.select("meta_info_seq_id", *group), "meta_info_seq_id")
                     .select("meta_info_seq_id", *group, "vldtn_id", "rec_count"))
    files = found.groupBy(*group).agg(F.count_distinct("meta_info_seq_id").alias("rejected_files"))
    codes = found.groupBy(*group, "vldtn_id").agg(F.count_distinct("meta_info_seq_id").alias("files"),
                                                  F.sum("rec_count").alias("rec_count"))
    by_rows = Window.partitionBy(*group).orderBy(F.desc("rec_count"), "vldtn_id")
    return codes.join(files, group).select(*group, "vldtn_id", F.row_number().over(by_rows).alias("rank_pos"),
                                           "rejected_files", "files", "rec_count")


def ledger_validity_periods(ledger: DataFrame, manifest: DataFrame) -> DataFrame:
    """When each record version of the accepted files was in force: from its load until the next version's.

    Copies of a version within one file are one version, loaded when the first copy was. A deletion
    ends its record, so neither it nor what was loaded after it has a period.
    """
    kinds = F.array(F.lit("NB"), F.lit("CB"), F.lit("DB"))
    files = file_roots(manifest.where(F.col("prcsng_status") == "A")).withColumn("kind", F.array_position(kinds, F.col("stmnt_type"))).where("kind > 0")
    record = ["root_stmnt_id", "rsn"]
    versions = (ledger.select("meta_info_seq_id", "rsn", "create_date").join(files, "meta_info_seq_id")
                .groupBy(*record, "meta_info_seq_id", "kind").agg(F.min("create_date").alias("valid_from")))
    in_order = Window.partitionBy(*record).orderBy("valid_from", "kind", "meta_info_seq_id")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (versions.withColumns({"valid_to": F.lead("valid_from").over(in_order), "replaced_by": F.lead("meta_info_seq_id").over(in_order),
                                  "latest_kind": F.max("kind").over(so_far)})
            .where("latest_kind < 3").select(*record, "meta_info_seq_id", "valid_from", "valid_to", "replaced_by"))


def taxpayer_turnover_and_interest(returns: DataFrame, interest: DataFrame, master: DataFrame) -> DataFrame:
    """Filed turnover beside reported interest for every known taxpayer who has either.

    ``returns`` are loaded tax returns; one that several files repeat counts once. The taxpayer is
    part of the business id. ``interest`` has a row per taxpayer and year, as ``taxpayer_interest_statement`` gives it.
    """
    filed = (returns.where(F.length("gstin") == 15).select("gstin", "arn", "rtn_prd", "tot_tover").distinct()
             .withColumn("pan", F.substring("gstin", 3, 10)).join(master.select("pan").distinct(), "pan", "left_semi")
             .groupBy("pan").agg(F.count("*").alias("returns"), F.coalesce(F.sum("tot_tover"), F.lit(0)).cast("decimal(28,2)").alias("turnover")))
    earned = interest.groupBy("pan").agg(F.sum("interest_total").alias("interest_total"))
    return filed.join(earned, "pan", "full_outer").select("pan", "returns", "turnover", "interest_total")
