"""Reports over small tables that are made up for the tests."""

from datetime import datetime
from decimal import Decimal

from ingestkit.operators.conform import flag_in_master, known_keys
from ingestkit.operators.reports import correction_changes, ledger_validity_periods, rejected_file_summary, taxpayer_turnover_and_interest

MANIFEST = "meta_info_seq_id long, stmnt_id long, orgnl_stmnt_id long, stmnt_type string, sft_code string, prcsng_status string"


def test_rejected_files_and_their_codes(spark):
    files = spark.createDataFrame([(1, 1, None, "NB", "S", "U"), (2, 2, None, "NB", "S", "U"), (3, 3, 1, "CB", "S", "U")], MANIFEST)
    errors = spark.createDataFrame([(1, 20, 5), (1, 21, 2), (2, 21, 3), (3, 49, 1)], "meta_info_seq_id long, vldtn_id int, rec_count long")
    assert sorted(map(tuple, rejected_file_summary(errors, files).collect())) == [
        ("S", "CB", 49, 1, 1, 1, 1), ("S", "NB", 20, 1, 2, 1, 5), ("S", "NB", 21, 2, 2, 2, 5)]


def test_changes_of_corrections(spark):
    files = spark.createDataFrame([(1, 10, None, "NB", "S", "A"), (2, 20, 10, "CB", "S", "A"), (3, 30, 10, "CB", "S", "A"),
                                   (4, 40, 10, "CB", "S", "R")], MANIFEST)
    day = lambda d: datetime(2024, 1, d)
    ledger = spark.createDataFrame([
        (1, 1, "Test Person", 100, day(1)), (2, 1, "Test Person", 150, day(2)), (2, 1, "Test Person", 150, day(4)),
        (3, 1, None, 150, day(3)), (4, 1, "Rejected", 1, day(5)),
        (2, 2, "No earlier version", 1, day(2)),
        (1, 3, "Copies", 1, day(1)), (1, 3, "Copies", 2, day(1)), (2, 3, "Copies", 3, day(2)),
    ], "meta_info_seq_id long, rsn long, name string, intrst_amount long, create_date timestamp_ntz")
    assert sorted(map(tuple, correction_changes(ledger, files, ["name", "intrst_amount"]).collect())) == [
        (10, 1, 2, "intrst_amount", 1, "100", "150"), (10, 1, 3, "name", 2, "Test Person", None)]


def test_master_flag_neither_drops_nor_repeats_rows(spark):
    master = spark.createDataFrame([("A",), ("A",), (None,), ("b",)], "pan string")
    rows = spark.createDataFrame([(1, "A"), (2, "B"), (3, None), (4, "A")], "id long, pan string")
    got = flag_in_master(rows, known_keys(master)).collect()
    assert sorted((r.id, r.valid_pan_flag) for r in got) == [(1, "Y"), (2, "N"), (3, "N"), (4, "Y")]


def test_periods_end_with_the_next_version_or_a_deletion(spark):
    files = spark.createDataFrame([(1, 10, None, "NB", "S", "A"), (2, 20, 10, "CB", "S", "A"), (3, 30, 10, "DB", "S", "A"),
                                   (4, 40, 10, "CB", "S", "A"), (5, 50, 10, "CB", "S", "R")], MANIFEST)
    day = lambda d: datetime(2024, 1, d)
    ledger = spark.createDataFrame([(1, 1, day(1)), (2, 1, day(3)), (2, 1, day(2)), (3, 1, day(4)), (4, 1, day(5)), (5, 1, day(1)),
                                    (1, 2, day(1)), (2, 2, day(1)), (3, 3, day(1))], "meta_info_seq_id long, rsn long, create_date timestamp_ntz")
    assert sorted(tuple(r)[1:] for r in ledger_validity_periods(ledger, files).collect()) == [
        (1, 1, day(1), day(2), 2), (1, 2, day(2), day(4), 3), (2, 1, day(1), day(1), 2), (2, 2, day(1), None, None)]


def test_turnover_beside_interest(spark):
    # Taxpayer and business ids are made up for the test.
    ids = lambda pan: f"27{pan}1Z5"
    returns = spark.createDataFrame([(ids("AAAAA0000A"), "x", None, Decimal(5))] * 2 + [
        (ids("AAAAA0000A"), "y", None, None), (ids("BBBBB0000B"), "x", None, None), (ids("aaaaa0000a"), "x", None, Decimal(1)),
        (ids("AAAAA0000A") + " ", "z", None, Decimal(1)), (None, "x", None, Decimal(1))], "gstin string, arn string, rtn_prd date, tot_tover decimal(18,2)")
    interest = spark.createDataFrame([("AAAAA0000A", 2023, 3), ("AAAAA0000A", 2024, 4), ("CCCCC0000C", 2024, 0)], "pan string, fin_year_id int, interest_total long")
    master = spark.createDataFrame([("AAAAA0000A",), ("AAAAA0000A",), ("BBBBB0000B",), ("CCCCC0000C",), (None,)], "pan string")
    assert sorted(tuple(r) for r in taxpayer_turnover_and_interest(returns, interest, master).collect()) == [
        ("AAAAA0000A", 2, Decimal(5), 7), ("BBBBB0000B", 1, Decimal(0), None), ("CCCCC0000C", None, None, 0)]
