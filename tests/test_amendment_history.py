"""Corrections and deletions applied round by round to a small, made-up statement family."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from ingestkit.jobs import runs
from ingestkit.plans.statements import LEDGER_SCHEMA, current_manifest

INBOX = "file:/data/inbound/sft016/"
T0 = datetime(2024, 1, 1)
# Invented taxpayer details shared by every row of the family.
BASE = dict(fy="2023", name="Test Person", pan="ABCDE1234F", aadhaar="123412341234", mobile="9876543210",
            email="t@example.com", account_type="S")


def _manifest_row(fid, stmnt, orig, kind, status, stage, day):
    return (fid, stmnt, orig, kind, "SFT-016", 2023, f"f{fid}.csv", status, stage, None, None,
            datetime(2024, 1, day), "u")


@pytest.fixture(scope="module")
def family_dir(spark, tmp_path_factory):
    d = str(tmp_path_factory.mktemp("family"))
    manifest = [
        _manifest_row(1, 100, None, "NB", "A", "DPC", 1),
        _manifest_row(2, 200, 100, "CB", "U", "FVC", 2),
        _manifest_row(3, 300, 100, "CB", "U", "FVC", 3),
        _manifest_row(4, 400, 100, "DB", "U", "FVC", 4),
        _manifest_row(5, 500, 100, "DB", "U", "FVC", 5),
        _manifest_row(11, 110, None, "NB", "A", "DPC", 1),
        _manifest_row(7, 700, 110, "CB", "U", "FVC", 6),
        _manifest_row(8, 800, 110, "CB", "U", "FVC", 7),
    ]
    spark.createDataFrame(manifest, "meta_info_seq_id bigint, stmnt_id bigint, orgnl_stmnt_id bigint, stmnt_type string, "
                          "sft_code string, fin_year_id int, dcrypt_file_name string, prcsng_status string, "
                          "prcs_stage string, prcs_err_desc string, prcs_date timestamp_ntz, update_date timestamp_ntz, "
                          "update_by string").write.parquet(f"{d}/stmt_files.parquet")
    files = {2: [(1, 150)], 3: [(2, 250), (9, 900)], 4: [(1, 150)], 5: [(1, 100)], 7: [(2, 210), (3, 310)], 8: [(2, 220)]}
    rows = []
    for fid, rs in files.items():
        for i, (rsn, amt) in enumerate(rs):
            rows.append((f"{INBOX}f{fid}.csv", i + 2, str(rsn), BASE["fy"], BASE["name"], BASE["pan"], BASE["aadhaar"],
                         BASE["mobile"], BASE["email"], f"AC{rsn}", BASE["account_type"], str(amt), None))
    spark.createDataFrame(rows, "source_file string, line_no int, rsn string, fy string, name string, pan string, "
                          "aadhaar string, mobile string, email string, account_number string, account_type string, "
                          "interest string, bad_line string").write.parquet(f"{d}/stmt_rows.parquet")
    ledger = [(fid, rsn, 2023, BASE["name"], BASE["pan"], BASE["aadhaar"], BASE["mobile"], BASE["email"],
               f"AC{rsn}", BASE["account_type"], amt, "Y", "A", T0, "u", T0, "u")
              for fid, rsn, amt in [(1, 1, 100), (1, 2, 200), (1, 3, 300), (11, 2, 20), (11, 3, 30)]]
    spark.createDataFrame(ledger, LEDGER_SCHEMA).write.parquet(f"{d}/stmt_ledger.parquet")
    spark.createDataFrame([("ABCDE1234F", "ACTIVE", "x", T0)], "pan string, pan_status string, holder_name string, "
                          "last_updated timestamp_ntz").write.parquet(f"{d}/pan_master.parquet")
    return d


def test_rounds_corrections_then_deletions(spark, family_dir):
    state, run = runs.run_statements(spark, family_dir, ("CB", "DB"))
    ledger = {(r["meta_info_seq_id"], r["rsn"]): r["status_flag"] for r in state.view().collect()}
    assert ledger == {(1, 1): "I", (1, 2): "A", (1, 3): "A", (2, 1): "I", (5, 1): "I",
                      (11, 2): "I", (11, 3): "I", (7, 2): "I", (7, 3): "A", (8, 2): "A"}
    errors = {(r["meta_info_seq_id"], r["vldtn_id"], r["rec_count"]) for r in
              spark.read.parquet(f"{run.path}/error_log").collect()}
    assert errors == {(3, 49, 1), (4, 51, 1)}
    final = {r["meta_info_seq_id"]: (r["prcsng_status"], r["prcs_stage"]) for r in
             current_manifest(spark.read.parquet(f"{family_dir}/stmt_files.parquet"), run).collect()}
    assert final[2] == ("A", "DPC") and final[3] == ("R", "DVF") and final[4] == ("R", "DVF")
    assert final[5] == ("A", "DPC") and final[7] == ("A", "DPC") and final[8] == ("A", "DPC")


def test_amendment_rounds_report(spark, family_dir):
    got = {(r["root_stmnt_id"], r["rsn"]): (r["active_meta_info_seq_id"], r["active_versions"])
           for r in runs.apply_amendment_rounds(spark, family_dir).collect()}
    assert got == {(100, 1): (None, 0), (100, 2): (1, 1), (100, 9): (None, 0), (110, 2): (8, 1), (110, 3): (7, 1)}


def test_rerun_changes_nothing(spark, family_dir):
    first, _ = runs.run_statements(spark, family_dir, ("CB", "DB"))
    second, _ = runs.run_statements(spark, family_dir, ("CB", "DB"))
    cols = ["meta_info_seq_id", "rsn", "status_flag", "intrst_amount"]
    assert sorted(first.view().select(cols).collect()) == sorted(second.view().select(cols).collect())
    assert first.view().where(F.col("status_flag") == "A").count() == 4
